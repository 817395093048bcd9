"""Ingest jobs: type the raw event export, hand events between stages as CSV,
and validate and parse the raw JSON feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarpit.functions import attack_label, json_record, parse_number, parse_port
from tarpit.operators.common import attach_totals, rows_from_structs
from tarpit.operators.serving import cast_error
from tarpit.plans import sql_parts as S
from tarpit.schema import OPTIONAL_FIELDS, TYPED_EVENT_SCHEMA
from tarpit.session import run_folder
from tarpit.sources import feed as FD
from tarpit.sources.csv_io import read_csv, write_csv
from tarpit.sources.tables import read_raw_events, read_table

TYPED_COLUMNS = [f.name for f in TYPED_EVENT_SCHEMA.fields]


def typed_events(raw: DataFrame) -> DataFrame:
    """Types every field of the raw export and labels it; text passes unchanged."""
    return raw.select(
        "seq",
        "eventid",
        F.col("timestamp").alias("event_time"),
        "session",
        "src_ip",
        parse_port("src_port").alias("src_port"),
        "dst_ip",
        parse_port("dst_port").alias("dst_port"),
        "protocol",
        parse_number("duration").alias("duration"),
        "username",
        "password",
        "input",
        "url",
        "outfile",
        "shasum",
        attack_label().alias("label"),
        cast_error().alias("cast_error"),
    )


def ingest_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reads the export under an explicit schema, writes the typed event table and
    a quarantine table of rows whose numeric text does not parse, and returns the
    typed table (every input row, with its ``cast_error``)."""
    out = out_dir or run_folder(spark, "ingest")
    typed = typed_events(read_raw_events(spark, data_dir))
    typed.write.mode("errorifexists").parquet(f"{out}/events")
    written = spark.read.parquet(f"{out}/events")
    raw = read_raw_events(spark, data_dir)
    bad = raw.select("*", cast_error().alias("cast_error")).where(F.col("cast_error").isNotNull())
    bad.select("seq", "cast_error", json_record(*raw.columns).alias("event")).write.mode("errorifexists").parquet(
        f"{out}/quarantine"
    )
    return written


def _cast_error_sql() -> str:
    checks = [
        f"CASE WHEN coalesce(src_port, '') <> '' AND {S.port('src_port')} IS NULL THEN 'src_port' END",
        f"CASE WHEN coalesce(dst_port, '') <> '' AND {S.port('dst_port')} IS NULL THEN 'dst_port' END",
        f"CASE WHEN coalesce(duration, '') <> '' AND {S.number('duration')} IS NULL THEN 'duration' END",
    ]
    return f"nullif(concat_ws(',', {', '.join(checks)}), '')"


INGEST_EVENTS_SQL = f"""
SELECT seq, eventid, "timestamp" AS event_time, session, src_ip, {S.port('src_port')} AS src_port, dst_ip,
  {S.port('dst_port')} AS dst_port, protocol, {S.number('duration')} AS duration, username, password, input,
  url, outfile, shasum, {S.label()} AS label, {_cast_error_sql()} AS cast_error
FROM honeypot_events
"""


def export_events_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the typed events as CSV with a header and reads them back unchanged."""
    out = out_dir or run_folder(spark, "csv-export")
    typed = typed_events(read_raw_events(spark, data_dir)).select(*TYPED_COLUMNS)
    write_csv(typed, f"{out}/events_csv")
    back = read_csv(spark, f"{out}/events_csv", TYPED_EVENT_SCHEMA)
    return back.select(
        "seq", "eventid", "event_time", "session", "src_ip", "src_port", "dst_port", "protocol", "duration",
        "username", "password", "input", "label",
    )


EXPORT_EVENTS_CSV_SQL = f"""
SELECT seq, nullif(eventid, '') AS eventid, "timestamp" AS event_time, nullif(session, '') AS session,
  nullif(src_ip, '') AS src_ip, {S.port('src_port')} AS src_port, {S.port('dst_port')} AS dst_port,
  nullif(protocol, '') AS protocol, {S.number('duration')} AS duration, nullif(username, '') AS username,
  nullif(password, '') AS password, nullif(input, '') AS input, {S.label()} AS label
FROM honeypot_events
"""


# ---------------------------------------------------------------- the JSON feed


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_feed")


def validate_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of every feed line; writes the status table and a quarantine of ERROR lines."""
    out = out_dir or run_folder(spark, "feed-validation")
    checked = FD.validate(feed(spark, data_dir)).select(
        *FD.VALIDATION_COLUMNS, F.when(F.col("status") == FD.ERROR, F.col("payload")).alias("payload")
    )
    checked.write.mode("errorifexists").parquet(f"{out}/status")
    status = spark.read.parquet(f"{out}/status")
    bad = status.where(F.col("status") == FD.ERROR).select("line_id", "page_no", "payload")
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return status.select(*FD.VALIDATION_COLUMNS)


def _doc_sql() -> str:
    return (
        r"(json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND regexp_matches(payload, '\}\s*$'))"
    )


def _present_sql(k: str) -> str:
    return f"coalesce(json_extract_string(payload, '$.{k}') <> '', FALSE)"


VALIDATE_FEED_SQL = f"""
WITH p AS (SELECT *, {_doc_sql()} AS ok FROM event_feed),
q AS (SELECT *, CASE WHEN ok THEN list_filter(['eventid', 'src_ip', 'session', 'timestamp'],
        lambda k, i: NOT [{_present_sql('eventid')}, {_present_sql('src_ip')}, {_present_sql('session')},
                      {_present_sql('timestamp')}][i]) END AS missing FROM p)
SELECT line_id, page_no,
  CASE WHEN NOT ok THEN 'ERROR' WHEN len(missing) > 0 THEN 'WARNING' ELSE 'OK' END AS status,
  missing AS missing_fields,
  CASE WHEN ok THEN json_extract_string(payload, '$.eventid') END AS eventid,
  CASE WHEN ok THEN json_extract_string(payload, '$.session') END AS session,
  CASE WHEN ok THEN json_extract_string(payload, '$.src_ip') END AS src_ip,
  CASE WHEN ok THEN TRY_CAST(json_extract_string(payload, '$.timestamp') AS TIMESTAMPTZ) END AS event_time,
  CASE WHEN ok THEN {_present_sql('protocol')} END AS has_proto,
  CASE WHEN ok THEN {_present_sql('input')} END AS has_input,
  CASE WHEN ok THEN {_present_sql('url')} END AS has_url
FROM q
"""


def parse_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed event rows of the valid feed lines; other lines go to a quarantine table."""
    out = out_dir or run_folder(spark, "feed-parse")
    parsed = FD.parse(feed(spark, data_dir))
    parsed.select(*FD.PARSED_COLUMNS, "__valid", F.when(~F.col("__valid"), F.col("payload")).alias("payload")).write.mode(
        "errorifexists"
    ).parquet(f"{out}/parsed")
    back = spark.read.parquet(f"{out}/parsed")
    back.where(~F.col("__valid")).select("line_id", "payload").write.mode("errorifexists").parquet(
        f"{out}/quarantine"
    )
    return back.where(F.col("__valid")).select(*FD.PARSED_COLUMNS)


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """OK, WARNING and ERROR lines per page, plus one total row with a null page."""
    v = FD.validate(feed(spark, data_dir))
    per_page = v.groupBy("page_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == FD.OK).alias("ok"),
        F.count_if(F.col("status") == FD.WARNING).alias("warning"),
        F.count_if(F.col("status") == FD.ERROR).alias("error"),
    )
    total = per_page.agg(
        F.lit(None).cast("long").alias("page_no"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("lines", "ok", "warning", "error")],
    )
    return per_page.unionByName(total)


VALIDATION_SUMMARY_SQL = f"""
WITH v AS ({VALIDATE_FEED_SQL})
SELECT page_no, count(*) AS lines, count(*) FILTER (WHERE status = 'OK') AS ok,
  count(*) FILTER (WHERE status = 'WARNING') AS warning, count(*) FILTER (WHERE status = 'ERROR') AS error
FROM v GROUP BY ROLLUP (page_no)
"""


def field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among OK lines, how many carry each optional field."""
    v = FD.validate(feed(spark, data_dir)).where(F.col("status") == FD.OK)
    one = v.agg(
        F.count(F.lit(1)).alias("__ok"), *[F.count_if(F.col(f"__has_{f}")).alias(f"__p_{f}") for f in OPTIONAL_FIELDS]
    )
    structs = [
        F.struct(F.lit(f).alias("field"), F.col(f"__p_{f}").alias("present"), F.col("__ok").alias("ok_lines"))
        for f in OPTIONAL_FIELDS
    ]
    return rows_from_structs(one, structs)


FIELD_PRESENCE_SQL = f"""
WITH v AS ({VALIDATE_FEED_SQL}), o AS (SELECT e.payload FROM v JOIN event_feed e USING (line_id) WHERE status = 'OK')
""" + " UNION ALL ".join(
    f"SELECT '{f}' AS field, count(*) FILTER (WHERE {_present_sql(f)}) AS present, count(*) AS ok_lines FROM o"
    for f in OPTIONAL_FIELDS
)


def ingested_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event types among OK and WARNING lines, busiest first within each status."""
    v = FD.validate(feed(spark, data_dir)).where(F.col("status") != FD.ERROR)
    usable = F.coalesce(F.nullif(F.col("eventid"), F.lit("")), F.lit("-"))
    counts = v.groupBy("status", usable.alias("eventid")).agg(F.count(F.lit(1)).alias("lines"))
    rank = F.row_number().over(Window.partitionBy("status").orderBy(F.desc("lines"), F.asc("eventid")))
    return counts.select("status", "eventid", "lines", rank.cast("int").alias("rank"))


INGESTED_TYPE_COUNTS_SQL = f"""
WITH v AS ({VALIDATE_FEED_SQL}),
c AS (SELECT status, coalesce(nullif(eventid, ''), '-') AS eventid, count(*) AS lines FROM v
      WHERE status <> 'ERROR' GROUP BY 1, 2)
SELECT status, eventid, lines,
  CAST(row_number() OVER (PARTITION BY status ORDER BY lines DESC, eventid) AS INTEGER) AS rank FROM c
"""


def reconcile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source lines against lines that got a status, with the shortfall."""
    src = feed(spark, data_dir)
    v = FD.validate(src)
    one = v.agg(
        F.count(F.col("status")).alias("received"),
        F.count_if(F.col("status") == FD.OK).alias("ok"),
        F.count_if(F.col("status") == FD.WARNING).alias("warning"),
        F.count_if(F.col("status") == FD.ERROR).alias("error"),
    )
    source = src.agg(F.count(F.lit(1)).alias("source_lines"))
    both = attach_totals(source, one)
    short = F.col("source_lines") - F.col("received")
    return both.select(
        "source_lines", "received", short.alias("shortfall"), (short == 0).alias("complete"), "ok", "warning", "error"
    )


RECONCILE_FEED_SQL = f"""
WITH v AS ({VALIDATE_FEED_SQL})
SELECT (SELECT count(*) FROM event_feed) AS source_lines, count(status) AS received,
  (SELECT count(*) FROM event_feed) - count(status) AS shortfall,
  (SELECT count(*) FROM event_feed) - count(status) = 0 AS complete,
  count(*) FILTER (WHERE status = 'OK') AS ok, count(*) FILTER (WHERE status = 'WARNING') AS warning,
  count(*) FILTER (WHERE status = 'ERROR') AS error
FROM v
"""
