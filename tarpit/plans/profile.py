"""Exploration jobs over the raw honeypot event log.

Each function takes a Spark session and the folder holding the tables and
returns a DataFrame. Every count is over the whole table: redelivered copies
count each time, as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarpit.functions import attack_label, parse_port, utc_date, utc_hour, utc_hour_start, utc_month
from tarpit.operators import profile as P
from tarpit.operators.common import top_n
from tarpit.plans import sql_parts as S
from tarpit.session import run_folder
from tarpit.sources.reports import read_report, write_report
from tarpit.sources.tables import read_raw_events
from tarpit.schema import FILE_DOWNLOAD, LOGIN_FAILED, LOGIN_SUCCESS

NUMERIC_FIELDS = ("src_port", "dst_port", "duration")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_events(spark, data_dir)


# ---------------------------------------------------------------- labels


def label_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule label of every event: 1 for the six attack types, else 0."""
    return events(spark, data_dir).select("seq", "eventid", attack_label().alias("label"))


LABEL_EVENTS_SQL = f"SELECT seq, eventid, {S.label()} AS label FROM honeypot_events"


def event_types_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type (null type included) with the class the rule gives it."""
    df = events(spark, data_dir)
    counts = df.groupBy("eventid").agg(F.count(F.lit(1)).alias("events"))
    return counts.select("eventid", attack_label().alias("label"), "events")


EVENT_TYPES_BY_LABEL_SQL = (
    f"SELECT eventid, {S.label()} AS label, count(*) AS events FROM honeypot_events GROUP BY eventid"
)


# ---------------------------------------------------------------- counts


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per non-null type and the number of types."""
    return P.value_counts_with_total(events(spark, data_dir), "eventid", "events", "types")


EVENT_TYPE_COUNTS_SQL = """
SELECT eventid, count(*) AS events, count(*) OVER () AS types
FROM honeypot_events WHERE eventid IS NOT NULL GROUP BY eventid
"""


def source_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per non-null source IP (exact text) and the number of IPs."""
    return P.value_counts_with_total(events(spark, data_dir), "src_ip", "events", "ips")


SOURCE_IP_COUNTS_SQL = """
SELECT src_ip, count(*) AS events, count(*) OVER () AS ips
FROM honeypot_events WHERE src_ip IS NOT NULL GROUP BY src_ip
"""


def login_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login events per exact type, selected by 'login' in any case."""
    return P.value_counts(P.login_events(events(spark, data_dir)), "eventid", "eventid")


LOGIN_OUTCOMES_SQL = """
SELECT eventid, count(*) AS events FROM honeypot_events
WHERE lower(eventid) LIKE '%login%' GROUP BY eventid
"""


def dst_port_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per parsed destination port, 22 and 22.0 being one port."""
    return P.value_counts(events(spark, data_dir), parse_port("dst_port"), "dst_port")


DST_PORT_COUNTS_SQL = f"""
SELECT {S.port('dst_port')} AS dst_port, count(*) AS events FROM honeypot_events
WHERE {S.port('dst_port')} IS NOT NULL GROUP BY 1
"""


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC hour of day; hours without events are absent."""
    return P.value_counts(events(spark, data_dir), utc_hour("timestamp"), "hour")


HOURLY_ACTIVITY_SQL = f"""
SELECT {S.utc_hour('"timestamp"')} AS hour, count(*) AS events FROM honeypot_events
WHERE "timestamp" IS NOT NULL GROUP BY 1
"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC date of the event's own timestamp."""
    return P.value_counts(events(spark, data_dir), utc_date("timestamp"), "day")


DAILY_TREND_SQL = f"""
SELECT {S.utc_date('"timestamp"')} AS day, count(*) AS events FROM honeypot_events
WHERE "timestamp" IS NOT NULL GROUP BY 1
"""


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its UTC hour, month and date."""
    return events(spark, data_dir).select(
        "seq",
        "timestamp",
        utc_hour("timestamp").alias("hour"),
        utc_month("timestamp").alias("month"),
        utc_date("timestamp").alias("day"),
    )


CALENDAR_PARTS_SQL = f"""
SELECT seq, "timestamp", {S.utc_hour('"timestamp"')} AS hour,
  CAST(month({S.utc_date('"timestamp"')}) AS INTEGER) AS month, {S.utc_date('"timestamp"')} AS day
FROM honeypot_events
"""


# ---------------------------------------------------------------- top-k


def top_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent event types."""
    return P.top_values(events(spark, data_dir), "eventid", "eventid")


def _top_sql(expr: str, name: str, count_col: str = "events", where: str = "TRUE") -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {count_col} DESC, {name}) AS INTEGER) AS rank, {name}, {count_col}
FROM (SELECT {expr} AS {name}, count(*) AS {count_col} FROM honeypot_events
      WHERE ({where}) AND {expr} IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10
"""


TOP_EVENT_TYPES_SQL = _top_sql("eventid", "eventid")


def top_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest source IPs by event count."""
    return P.top_values(events(spark, data_dir), "src_ip", "src_ip")


TOP_ATTACKERS_SQL = _top_sql("src_ip", "src_ip")


def top_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten usernames tried most in login events (exact text)."""
    logins = P.login_events(events(spark, data_dir))
    return P.top_values(logins, "username", "username", count_col="attempts")


TOP_USERNAMES_SQL = _top_sql("username", "username", "attempts", "lower(eventid) LIKE '%login%'")


def top_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten passwords tried most in login events (exact text, empty included)."""
    logins = P.login_events(events(spark, data_dir))
    return P.top_values(logins, "password", "password", count_col="attempts")


TOP_PASSWORDS_SQL = _top_sql("password", "password", "attempts", "lower(eventid) LIKE '%login%'")


def top_source_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent parsed source ports."""
    return P.top_values(events(spark, data_dir), parse_port("src_port"), "src_port")


TOP_SOURCE_PORTS_SQL = _top_sql(S.port("src_port"), "src_port")


def attacker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest source IPs with their sessions, logins, downloads and attacks.

    One aggregate per IP, then a distributed top-k. Distinct sessions of a hot
    IP are deduplicated by the partial aggregation before the shuffle.
    """
    df = events(spark, data_dir).where(F.col("src_ip").isNotNull())
    per_ip = df.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(F.col("session") != "", F.col("session"))).alias("sessions"),
        F.count_if(F.col("eventid") == LOGIN_FAILED).alias("login_fail"),
        F.count_if(F.col("eventid") == LOGIN_SUCCESS).alias("login_ok"),
        F.count_if(F.col("eventid") == FILE_DOWNLOAD).alias("downloads"),
        F.sum(attack_label()).cast("bigint").alias("attack_events"),
    )
    ranked = top_n(per_ip, [F.desc("events"), F.asc("src_ip")], 10)
    return ranked.select(
        "rank", "src_ip", "events", "sessions", "login_fail", "login_ok", "downloads", "attack_events"
    )


ATTACKER_PROFILE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY events DESC, src_ip) AS INTEGER) AS rank, *
FROM (SELECT src_ip, count(*) AS events,
        count(DISTINCT CASE WHEN session <> '' THEN session END) AS sessions,
        count(*) FILTER (WHERE eventid = 'cowrie.login.failed') AS login_fail,
        count(*) FILTER (WHERE eventid = 'cowrie.login.success') AS login_ok,
        count(*) FILTER (WHERE eventid = 'cowrie.session.file_download') AS downloads,
        CAST(sum({S.label()}) AS BIGINT) AS attack_events
      FROM honeypot_events WHERE src_ip IS NOT NULL GROUP BY src_ip)
ORDER BY rank LIMIT 10
"""


# ---------------------------------------------------------------- shape


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every column of the raw log."""
    return P.column_profile(events(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every column with nulls, highest first."""
    return P.missing_values(events(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the port and duration values that parse as numbers."""
    return P.describe_numeric(events(spark, data_dir), NUMERIC_FIELDS)


def _describe_sql(field: str) -> str:
    x = S.number(field)
    return f"""
SELECT '{field}' AS field, count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS stddev,
  min({x}) AS min, quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50,
  quantile_cont({x}, 0.75) AS p75, max({x}) AS max
FROM honeypot_events"""


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(_describe_sql(f) for f in NUMERIC_FIELDS)


def duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the durations present, before missing ones become 0."""
    return P.duration_stats(events(spark, data_dir))


DURATION_STATS_SQL = f"""
SELECT count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT {S.number('duration')} AS x FROM honeypot_events)
"""

MISSING_VALUES_SQL = (
    "SELECT column_name, missing, missing_pct, CAST(row_number() OVER (ORDER BY missing DESC, column_name) "
    "AS INTEGER) AS rank FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS missing, "
        f"{S.half_even(f'count(*) FILTER (WHERE \"{c}\" IS NULL)', 'count(*)', 2, 100)} AS missing_pct "
        "FROM honeypot_events"
        for c in (
            "seq", "eventid", "timestamp", "session", "src_ip", "src_port", "dst_ip", "dst_port",
            "protocol", "duration", "username", "password", "input", "url", "outfile", "shasum",
        )
    )
    + ") WHERE missing > 0"
)


def _pct_missing_sql(c: str) -> str:
    return S.half_even(f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '')", "count(*)", 2, 100)


PROFILE_EVENTS_SQL = f"""
SELECT count(*) AS "rows", CAST(19 AS INTEGER) AS columns,
  count(DISTINCT eventid) AS event_types,
  (SELECT eventid FROM honeypot_events WHERE eventid IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    AS top_event_type,
  count(DISTINCT src_ip) AS source_ips,
  (SELECT src_ip FROM honeypot_events WHERE src_ip IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    AS top_source_ip,
  avg({S.number('duration')}) AS mean_duration,
  {_pct_missing_sql('src_port')} AS src_port_missing_pct,
  {_pct_missing_sql('duration')} AS duration_missing_pct
FROM honeypot_events
"""


def profile_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profiles the log, writes its reports and returns the one-row dataset summary.

    Written under ``out_dir`` (a new run folder by default): missing values,
    event-type counts, the top-10 reports, hourly and daily activity, the
    summary as a JSON report, and the events with hour, month and date added.
    """
    out = out_dir or run_folder(spark, "profile")
    df = events(spark, data_dir)
    # One scan of the log counts every report dimension; the reports and the
    # summary are then read from those (much smaller) counts.
    P.profile_counts(df).write.mode("errorifexists").parquet(f"{out}/value_counts")
    counts = spark.read.parquet(f"{out}/value_counts")
    for name, report in P.reports_from_counts(counts, len(df.columns)).items():
        report.repartition(1).write.mode("errorifexists").parquet(f"{out}/{name}")
    calendar = df.select(
        "*",
        utc_hour("timestamp").alias("hour"),
        utc_month("timestamp").alias("month"),
        utc_date("timestamp").alias("day"),
    )
    calendar.write.mode("errorifexists").parquet(f"{out}/profiled_events")
    summary = P.summary_from_counts(counts, len(calendar.columns))
    write_report(summary, f"{out}/summary")
    return read_report(spark, f"{out}/summary", summary.schema)


# ---------------------------------------------------------------- paging


def preview_events(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` events in arrival order."""
    df = events(spark, data_dir).select(
        "seq", "eventid", "timestamp", "session", "src_ip", "username", "password", "input"
    )
    ranked = top_n(df, [F.asc("seq")], n)
    return ranked.select("rank", *[c for c in ranked.columns if c != "rank"])


PREVIEW_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY seq) AS INTEGER) AS rank, seq, eventid, "timestamp", session,
  src_ip, username, password, input
FROM honeypot_events ORDER BY seq LIMIT 5
"""


def sample_events(spark: SparkSession, data_dir: str, n: int = 100_000) -> DataFrame:
    """The first ``n`` events in arrival order with every field, for exploration."""
    return events(spark, data_dir).orderBy("seq").limit(n)


SAMPLE_EVENTS_SQL = "SELECT * FROM honeypot_events ORDER BY seq LIMIT 100000"


def source_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events in the source log with the first and last arrival number."""
    return events(spark, data_dir).agg(
        F.count(F.lit(1)).alias("events"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )


SOURCE_COUNT_SQL = "SELECT count(*) AS events, min(seq) AS first_seq, max(seq) AS last_seq FROM honeypot_events"



# ---------------------------------------------------------------- attacker behaviour


def credential_pairs(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most tried (username, password) pairs among login events, as exact text."""
    logins = P.login_events(events(spark, data_dir)).where(
        F.col("username").isNotNull() & F.col("password").isNotNull()
    )
    counts = logins.groupBy("username", "password").agg(F.count(F.lit(1)).alias("attempts"))
    ranked = top_n(counts, [F.desc("attempts"), F.asc("username"), F.asc("password")], n)
    return ranked.select("rank", "username", "password", "attempts")


CREDENTIAL_PAIRS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY attempts DESC, username, password) AS INTEGER) AS rank,
  username, password, attempts
FROM (SELECT username, password, count(*) AS attempts FROM honeypot_events
      WHERE lower(eventid) LIKE '%login%' AND username IS NOT NULL AND password IS NOT NULL
      GROUP BY username, password)
ORDER BY rank LIMIT 10
"""


def top_commands(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent shell commands of command events, as exact text."""
    cmds = events(spark, data_dir).where(F.col("eventid") == "cowrie.command.input")
    return P.top_values(cmds, "input", "input", n)


TOP_COMMANDS_SQL = _top_sql("input", "input", where="eventid = 'cowrie.command.input'")


def top_downloads(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most fetched download URLs of file-download events, with how many
    source IPs fetched each and how many distinct file hashes it served."""
    downloads = events(spark, data_dir).where((F.col("eventid") == FILE_DOWNLOAD) & F.col("url").isNotNull())
    per_url = downloads.groupBy("url").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.nullif(F.col("src_ip"), F.lit(""))).alias("source_ips"),
        F.count_distinct(F.nullif(F.col("shasum"), F.lit(""))).alias("hashes"),
    )
    return top_n(per_url, [F.desc("events"), F.asc("url")], n).select("rank", "url", "events", "source_ips", "hashes")


TOP_DOWNLOADS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY events DESC, url) AS INTEGER) AS rank, url, events, source_ips, hashes
FROM (SELECT url, count(*) AS events, count(DISTINCT nullif(src_ip, '')) AS source_ips,
        count(DISTINCT nullif(shasum, '')) AS hashes
      FROM honeypot_events WHERE eventid = 'cowrie.session.file_download' AND url IS NOT NULL GROUP BY url)
ORDER BY rank LIMIT 10
"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-empty session: events, source IPs, first and last event time, span and attacks."""
    df = events(spark, data_dir).where(F.col("session") != "")
    per = df.groupBy("session").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(F.col("src_ip") != "", F.col("src_ip"))).alias("src_ips"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.sum(attack_label()).cast("bigint").alias("attack_events"),
    )
    span = (F.unix_micros("last_seen") - F.unix_micros("first_seen")) / F.lit(1_000_000.0)
    return per.select("session", "events", "src_ips", "first_seen", "last_seen", span.alias("span_seconds"),
                      "attack_events")


SESSION_SUMMARY_SQL = f"""
SELECT session, count(*) AS events, count(DISTINCT CASE WHEN src_ip <> '' THEN src_ip END) AS src_ips,
  min("timestamp") AS first_seen, max("timestamp") AS last_seen,
  (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000000.0 AS span_seconds,
  CAST(sum({S.label()}) AS BIGINT) AS attack_events
FROM honeypot_events WHERE session <> '' GROUP BY session
"""


def ip_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and attack events per source IP and UTC hour of event time.

    Follows each scanner through the log hour by hour. A hash aggregate on
    (IP, hour) with map-side partial counts, so an IP sending a third of all
    events is split across every scan task before the shuffle.
    """
    df = events(spark, data_dir)
    return df.groupBy(F.col("src_ip"), utc_hour_start("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(attack_label()).cast("bigint").alias("attack_events"),
    )


IP_ACTIVITY_WINDOWS_SQL = f"""
SELECT src_ip, date_trunc('hour', "timestamp") AS hour_start, count(*) AS events,
  CAST(sum({S.label()}) AS BIGINT) AS attack_events
FROM honeypot_events GROUP BY ALL
"""
