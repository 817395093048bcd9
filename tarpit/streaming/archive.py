"""An archive of typed events by date in which every event is kept once.

It starts from the event log and grows with the JSON feed. An event is known by a digest of
its fields, so a micro-batch is compared with narrow rows and only on the dates it touches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarpit.functions import utc_date
from tarpit.schema import TYPED_EVENT_SCHEMA
from tarpit.sources import feed as FD
from tarpit.sources.tables import path_exists
from tarpit.streaming.jobs import BatchTable, feed_stream, run

FIELDS = tuple(f.name for f in TYPED_EVENT_SCHEMA.fields if f.name not in ("seq", "label"))
STORED = ", ".join(
    ["batch_id int, source string, source_id long, event_date date, digest string"]
    + [f"{f.name} {f.dataType.simpleString()}" for f in TYPED_EVENT_SCHEMA.fields if f.name in FIELDS]
)
#: Events of one date that are compared in one task, about.
PART_ROWS = 500_000
#: Where the log stands among the micro-batches: before the first.
LOG_BATCH = -1


def event_digest() -> Column:
    """Equal for typed events that are equal in all ``FIELDS``, null counting as equal to null."""
    exact = [F.unix_micros(c).alias(c) if c == "event_time" else F.col(c) for c in FIELDS]
    return F.sha2(F.to_json(F.struct(*exact)), 256).alias("digest")


def distinct_events(events: DataFrame, source: str, id_col: str) -> DataFrame:
    """One row per different event, with its smallest id, its UTC date and its digest.

    Equal events have one date and one digest. Events are dealt by date and by parts of a
    date, so they move once, without their digests, and lie as the archive's folders need them.
    """
    date = utc_date("event_time").alias("event_date")
    most = events.groupBy(date).count().agg(F.max("count")).first()[0] or 1
    part = F.pmod(F.xxhash64(event_digest()), F.lit(math.ceil(most / PART_ROWS))).alias("part")
    dealt = events.select(F.col(id_col).alias("source_id"), *FIELDS, date, part).repartition("event_date", "part")
    first = dealt.groupBy("event_date", "part", event_digest()).agg(F.min(F.struct("source_id", *FIELDS)).alias("event"))
    return first.select("event.*", "event_date", "digest").select(
        F.lit(source).alias("source"), "source_id", "event_date", *FIELDS, "digest"
    )


def archive_events(
    spark: SparkSession, log: DataFrame, feed_source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Archives the typed ``log``, then every event that the feed adds; returns the archive.

    A run into the same ``out_dir`` goes on where the last one stopped. Feed lines that are
    no JSON object go to ``feed_quarantine``.
    """
    archive = BatchTable(spark, f"{out_dir}/archive", "event_date", STORED)
    rejected = BatchTable(spark, f"{out_dir}/feed_quarantine")
    if not path_exists(spark, f"{archive.path}/batch_id={LOG_BATCH}/_SUCCESS"):
        archive.write(distinct_events(log, "log", "seq"), LOG_BATCH)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = distinct_events(FD.parse(batch).where("__valid"), "feed", "line_id").persist()
        dates = [r[0] for r in events.select("event_date").distinct().collect()]
        same_dates = F.col("event_date").isin([d for d in dates if d]) | F.col("event_date").isNull()
        # As bytes, digests take half the room of their text.
        known = archive.before(batch_id).where(same_dates).select(F.unhex("digest").alias("known"))
        added = events.join(known, F.unhex(events["digest"]) == F.col("known"), "left_anti")
        archive.write(added.hint("rebalance", "event_date"), batch_id)
        events.unpersist()
        rejected.write(batch.where(FD.document(F.col("payload")).isNull()), batch_id)

    run(feed_stream(spark, feed_source, max_files_per_trigger), handle, out_dir, "archive").finish()
    return archive.read().select("source", "source_id", "event_date", *FIELDS)
