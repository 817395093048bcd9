"""Behaviour features of sessions and source IPs, in two modes.

*Totals* count over the whole log (what an offline training set sees).
*Running* count over the events that arrived so far, the current one
included (what a live scorer sees). Both modes share the counter
definitions below.

Running counts never put a whole key into one task. Rows are split into
arrival-order buckets of at most ``bucket_rows`` consecutive ``seq`` values;
a window computes the count inside each (key, bucket) and a small aggregate
per (key, bucket) carries the totals of the key's earlier buckets forward.
A scanner IP holding a third of all events is therefore spread over many
tasks, each bounded by ``bucket_rows`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarpit.functions import key_or_empty, non_empty
from tarpit.schema import COMMAND_INPUT, FILE_DOWNLOAD, IP_COUNTERS, LOGIN_FAILED, LOGIN_SUCCESS

DEFAULT_BUCKET_ROWS = 1 << 20
MAX_BUCKETS = 1 << 16
#: Ranges that a numbering cuts its rows into.
MAX_RANGES = 1 << 12


def _is(eventid: str) -> Column:
    return F.coalesce(F.col("eventid") == F.lit(eventid), F.lit(False)).cast("long")


def session_counters(distinct_credentials: bool = False) -> dict[str, Column]:
    """Per-event 0/1 contributions to the session counters.

    Credentials count each time they occur or, with ``distinct_credentials``, only where
    ``with_first_tries`` marked a value as new to its session.
    """
    username = F.col("new_username") if distinct_credentials else non_empty("username").cast("long")
    password = F.col("new_password") if distinct_credentials else non_empty("password").cast("long")
    return {
        "session_event_count": F.lit(1).cast("long"),
        "login_attempt_count": _is(LOGIN_FAILED),
        "login_success_count": _is(LOGIN_SUCCESS),
        "cmd_count": _is(COMMAND_INPUT),
        "unique_username_count": username,
        "unique_password_count": password,
    }


def first_tries(events: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``(__key, column, value, seq)``: where sessions try a username or password for the first time.

    ``known`` (the first three columns) are values that the sessions tried before these events.
    """
    texts = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in ("username", "password")])
    tries = events.select("seq", key_or_empty("session").alias("__key"), F.inline(texts)).where(non_empty("value"))
    first = tries.groupBy("__key", "column", "value").agg(F.min("seq").alias("seq"))
    return first if known is None else first.join(known, ["__key", "column", "value"], "left_anti")


def with_first_tries(events: DataFrame, tries: DataFrame | None = None) -> DataFrame:
    """Adds ``new_username`` and ``new_password``: 1 where a session tries that text for the first time.

    First tries are found by an aggregate per (session, text) and joined back by ``seq``,
    so a session with very many events is spread over many tasks.
    """
    names = ("new_username", "new_password")
    found = tries if tries is not None else first_tries(events)
    first = found.groupBy("seq").agg(*[F.count_if(F.col("column") == n.removeprefix("new_")).alias(n) for n in names])
    return events.join(first, "seq", "left").select(
        *[events[c] for c in events.columns], *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names]
    )


def ip_counters(session_first: Column) -> dict[str, Column]:
    """Per-event contributions to the IP counters; ``session_first`` marks a session's first event."""
    return {
        "ip_total_events": F.lit(1).cast("long"),
        "ip_total_sessions": session_first.cast("long"),
        "ip_total_login_fail": _is(LOGIN_FAILED),
        "ip_total_login_ok": _is(LOGIN_SUCCESS),
        "ip_total_downloads": _is(FILE_DOWNLOAD),
    }


def seq_bucket_rows(df: DataFrame, order_col: str = "seq", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> int:
    """Bucket width that cuts the bulk of the order values into at most ``MAX_BUCKETS``.

    The outermost hundredths on both sides do not count, so a few stray values cannot
    widen the buckets until one holds nearly all rows.
    """
    bounds = df.approxQuantile(order_col, [0.01, 0.99], 0.001)
    span = int(bounds[1] - bounds[0]) + 1 if bounds else 1
    return max(bucket_rows, math.ceil(span / MAX_BUCKETS))


def _bucket(order_col: str, bucket_rows: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(bucket_rows))


def bucket_sums(
    df: DataFrame, key: Column, counters: Mapping[str, Column], order_col: str = "seq", bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Sums of the counters per key and arrival-order bucket (``__key``, ``__b``)."""
    return df.groupBy(key.alias("__key"), _bucket(order_col, bucket_rows).alias("__b")).agg(*[F.sum(c).alias(n) for n, c in counters.items()])


def running_counts(
    df: DataFrame,
    key: Column,
    counters: Mapping[str, Column],
    order_col: str = "seq",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    bucket_totals: DataFrame | None = None,
) -> DataFrame:
    """Adds, per row, the sum of each counter over earlier rows of the same key and itself.

    ``order_col`` must be unique. The result keeps every input column.

    A window on (key, bucket) gives the running sums inside each bucket. The
    totals per (key, bucket) - computed here by a hash aggregate of the input,
    or passed in as ``bucket_totals`` (columns ``__key``, ``__b`` and one per
    counter) - are offset over the key's earlier buckets and joined back.
    """
    names = list(counters)
    x = df.withColumn("__key", key).withColumn("__b", _bucket(order_col, bucket_rows))
    if bucket_totals is None:
        bucket_totals = bucket_sums(df, key, counters, order_col, bucket_rows)
    earlier = Window.partitionBy("__key").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_totals.select(
        "__key", "__b", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"__c_{n}") for n in names]
    )
    inside = Window.partitionBy("__key", "__b").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = x.select("*", *[F.sum(counters[n]).over(inside).alias(f"__w_{n}") for n in names])
    joined = within.join(carried, ["__key", "__b"])
    return joined.select(
        *df.columns, *[(F.col(f"__w_{n}") + F.col(f"__c_{n}")).cast("long").alias(n) for n in names]
    )


def ip_bucket_totals(events: DataFrame, bucket_rows: int) -> DataFrame:
    """IP counter totals per (IP key, bucket), straight from the raw events.

    Sessions started from an IP are counted from one row per session key: its
    first event's arrival number and IP (a map-side combinable aggregate), so
    these totals never wait for the session counters.
    """
    c = ip_counters(F.lit(0))
    plain = [n for n in IP_COUNTERS if n != "ip_total_sessions"]
    per_event = events.select(
        key_or_empty("src_ip").alias("__key"), _bucket("seq", bucket_rows).alias("__b"), *[c[n].alias(n) for n in plain]
    ).groupBy("__key", "__b").agg(*[F.sum(n).alias(n) for n in plain], F.lit(0).cast("long").alias("ip_total_sessions"))
    firsts = events.groupBy(key_or_empty("session").alias("__s")).agg(
        F.min("seq").alias("__seq0"), F.min_by(key_or_empty("src_ip"), F.col("seq")).alias("__ip0")
    )
    started = firsts.groupBy(F.col("__ip0").alias("__key"), _bucket("__seq0", bucket_rows).alias("__b")).agg(
        *[F.lit(0).cast("long").alias(n) for n in plain], F.count(F.lit(1)).alias("ip_total_sessions")
    )
    both = per_event.unionByName(started)
    return both.groupBy("__key", "__b").agg(*[F.sum(n).alias(n) for n in IP_COUNTERS])


def running_session_features(
    events: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS, distinct_credentials: bool = False
) -> DataFrame:
    """Running session counters on every event; null and empty session are one key."""
    counters = session_counters(distinct_credentials)
    rows = with_first_tries(events) if distinct_credentials else events
    counted = running_counts(rows, key_or_empty("session"), counters, bucket_rows=bucket_rows)
    return counted.select(*events.columns, *counters)


def running_features(
    events: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS, distinct_credentials: bool = False
) -> DataFrame:
    """Running session and IP counters on every event.

    The IP's session count counts events that were their session's first, so
    it follows the session counters of the same events.
    """
    with_session = running_session_features(events, bucket_rows, distinct_credentials)
    first = F.col("session_event_count") == F.lit(1)
    totals = ip_bucket_totals(events, bucket_rows)
    return running_counts(
        with_session, key_or_empty("src_ip"), ip_counters(first), bucket_rows=bucket_rows, bucket_totals=totals
    )


def session_totals(events: DataFrame) -> DataFrame:
    """Whole-log counters per non-null, non-empty session; credentials counted distinct."""
    c = session_counters()
    s = events.where(non_empty("session"))
    return s.groupBy("session").agg(
        *[F.sum(c[n]).cast("long").alias(n) for n in ("login_attempt_count", "login_success_count", "cmd_count")],
        F.count(F.lit(1)).alias("session_event_count"),
        F.count_distinct(F.when(non_empty("username"), F.col("username"))).alias("unique_username_count"),
        F.count_distinct(F.when(non_empty("password"), F.col("password"))).alias("unique_password_count"),
    )


def ip_totals(events: DataFrame) -> DataFrame:
    """Whole-log counters per non-null, non-empty source IP."""
    c = ip_counters(F.lit(0))
    s = events.where(non_empty("src_ip"))
    return s.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("ip_total_events"),
        F.count_distinct(F.when(non_empty("session"), F.col("session"))).alias("ip_total_sessions"),
        *[F.sum(c[n]).cast("long").alias(n) for n in ("ip_total_login_fail", "ip_total_login_ok", "ip_total_downloads")],
    )


def with_totals(events: DataFrame) -> DataFrame:
    """Every event with its session's and IP's whole-log counters; no match gives 0.

    Two left joins against one-row-per-key aggregates. A hot key on the event
    side is split by adaptive execution's skew-join handling.
    """
    st = session_totals(events)
    it = ip_totals(events)
    names = [c for c in st.columns if c != "session"] + [c for c in it.columns if c != "src_ip"]
    joined = events.join(st, "session", "left").join(it, "src_ip", "left")
    return joined.select(*events.columns, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def _in_ranges(df: DataFrame, order_col: str, bucket_rows: int) -> DataFrame:
    """Adds ``__b``, the number of the row's range of order values.

    Ranges end at quantiles, so each holds about ``bucket_rows`` rows however the values are
    scattered, and there are never more than ``MAX_RANGES``.
    """
    ranges = min(MAX_RANGES, math.ceil(df.count() / bucket_rows))
    cuts = df.approxQuantile(order_col, [i / ranges for i in range(1, ranges)], 0.25 / ranges) if ranges > 1 else []
    if not cuts:
        return df.withColumn("__b", F.lit(0.0))
    borders = [-math.inf, *sorted(set(cuts)), math.inf]
    return Bucketizer(splits=borders, inputCol=order_col, outputCol="__b").transform(df)


def dense_ordinal(
    df: DataFrame, order_col: str = "seq", out: str = "ordinal", bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """1-based position of each row by a unique order column, with no gaps.

    Avoids a one-partition window: rows are numbered inside ranges of the order column and
    each range is offset by the sizes of the ranges before it.
    """
    x = _in_ranges(df, order_col, bucket_rows)
    numbered = x.withColumn("__r", F.row_number().over(Window.partitionBy("__b").orderBy(order_col)))
    joined = numbered.join(_bucket_offsets(x), "__b")
    return joined.select(*df.columns, (F.col("__off") + F.col("__r")).cast("long").alias(out))


def _bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """(__b, __n, __off): rows of each bucket and of all buckets before it."""
    sizes = bucketed.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("__b", "__n", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__off"))


def page(
    df: DataFrame, skip: int, limit: int, order_col: str = "seq", out: str = "ordinal", bucket_rows: int | None = None
) -> DataFrame:
    """The rows whose position by a unique order column lies in ``skip + 1 .. skip + limit``.

    Bucket sizes tell which order values the page can hold; only those rows are read and numbered.
    """
    width = bucket_rows or seq_bucket_rows(df, order_col)
    offsets = _bucket_offsets(df.select(_bucket(order_col, width).alias("__b")))
    touched = offsets.where((F.col("__off") < skip + limit) & (F.col("__off") + F.col("__n") > skip)).agg(
        F.min("__b").alias("first"), F.max("__b").alias("last"), F.min("__off").alias("before")
    ).first()
    if touched["first"] is None:
        return df.where(F.lit(False)).withColumn(out, F.lit(0).cast("long"))
    near = df.where(F.col(order_col).between(touched["first"] * width, (touched["last"] + 1) * width - 1))
    position = F.col(out) + F.lit(touched["before"])
    return dense_ordinal(near, order_col, out, width).withColumn(out, position).where(
        (F.col(out) > skip) & (F.col(out) <= skip + limit)
    )


def count_window_id(ordinal: Column, size: int) -> Column:
    """Tumbling count window of ``size`` events, numbered from 1."""
    return (F.floor((ordinal - F.lit(1)) / F.lit(size)) + F.lit(1)).cast("long")
