"""What attackers did, for the people who follow up: bursts of alerts, break-ins,
shared command scripts and groups of IPs that deliver the same malware."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarpit.functions import is_anomaly, non_empty
from tarpit.operators.components import components
from tarpit.plans.evaluate import flagged
from tarpit.schema import COMMAND_INPUT, LOGIN_FAILED, LOGIN_SUCCESS
from tarpit.session import run_folder
from tarpit.sources.tables import read_raw_events, read_table, stored

#: Parts into which the logins of one IP are dealt, so that a busy scanner fills many tasks.
LOGIN_PARTS = 32


def alert_incidents(spark: SparkSession, data_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Alerts of one source IP as incidents: bursts with at most ``gap_minutes`` between alerts.

    Alerts of an IP that fall into the same slice of time as long as the gap always belong
    together. They are added up first, so ordering works on slices instead of alerts.
    Alerts without an event time form one incident per IP.
    """
    gap = max(int(gap_minutes * 60_000_000), 1)
    at = F.unix_micros("event_time")
    slices = (
        flagged(read_table(spark, data_dir, "scored_results"))
        .groupBy(F.struct("src_ip", F.floor(at / F.lit(gap)).alias("slice")).alias("part"), "session_id")
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count(F.lit(1)).alias("alerts"),
            F.count_if(is_anomaly("label_knn") & is_anomaly("label_lr")).alias("both"),
        )
    )
    bounds = slices.groupBy("part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("part.src_ip").orderBy("part.slice")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opens = F.when(pause.isNull() | (pause > gap), F.col("first"))
    started = bounds.select("part", opens.alias("opens"), "first").select(
        "part", F.last("opens", ignorenulls=True).over(in_order).alias("started_at")
    )
    return (
        slices.join(started, "part")
        .groupBy(F.col("part.src_ip").alias("src_ip"), "started_at")
        .agg(
            F.max("last").alias("ended_at"),
            F.sum("alerts").alias("alerts"),
            F.sum("both").alias("both_models"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )


ALERT_INCIDENTS_SQL = """
WITH f AS (
  SELECT *, CASE WHEN epoch_us(event_time) - epoch_us(lag(event_time) OVER w) <= 1800000000 THEN 0 ELSE 1 END AS opens
  FROM scored_results WHERE label_knn = 'anomali' OR label_lr = 'anomali'
  WINDOW w AS (PARTITION BY src_ip ORDER BY event_time, id)),
i AS (SELECT *, sum(opens) OVER (PARTITION BY src_ip ORDER BY event_time, id ROWS UNBOUNDED PRECEDING) AS n FROM f)
SELECT src_ip, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS alerts,
  count(*) FILTER (WHERE label_knn = 'anomali' AND label_lr = 'anomali') AS both_models,
  count(DISTINCT session_id) AS sessions
FROM i GROUP BY src_ip, n
"""


def break_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source IP that got in: its first successful login by event time and what it took."""
    logins = read_raw_events(spark, data_dir).where(
        F.col("eventid").isin(LOGIN_FAILED, LOGIN_SUCCESS) & non_empty("src_ip") & F.col("timestamp").isNotNull()
    )
    entry = F.min(F.struct("timestamp", "seq", "session", "username", "password")).alias("entry")
    entries = logins.where(F.col("eventid") == LOGIN_SUCCESS).groupBy("src_ip").agg(entry)
    parts = F.explode(F.sequence(F.lit(0), F.lit(LOGIN_PARTS - 1))).alias("part")
    before = (
        logins.select(
            "src_ip", F.struct("timestamp", "seq").alias("at"), (F.col("eventid") == LOGIN_FAILED).alias("failed"),
            F.pmod("seq", F.lit(LOGIN_PARTS)).cast("int").alias("part"),
        )
        .join(entries.select("src_ip", F.struct("entry.timestamp", "entry.seq").alias("until"), parts), ["src_ip", "part"])
        .where("at <= until")
        .groupBy("src_ip", "part")
        .agg(F.count_if("failed").alias("failed"), F.min("at.timestamp").alias("first_try"))
        .groupBy("src_ip")
        .agg(F.sum("failed").alias("failed_before"), F.min("first_try").alias("first_try"))
    )
    taken = F.unix_micros("entry.timestamp") - F.unix_micros("first_try")
    return entries.join(before, "src_ip").select(
        "src_ip", F.col("entry.timestamp").alias("broke_in_at"), "entry.session", "entry.username", "entry.password",
        "failed_before", (taken / F.lit(1e6)).alias("seconds_to_break_in"),
    )


BREAK_INS_SQL = """
WITH l AS (
  SELECT * FROM honeypot_events WHERE eventid IN ('cowrie.login.failed', 'cowrie.login.success')
    AND src_ip <> '' AND "timestamp" IS NOT NULL),
n AS (
  SELECT *, min("timestamp") OVER (PARTITION BY src_ip) AS first_try,
    count(*) FILTER (WHERE eventid = 'cowrie.login.failed')
      OVER (PARTITION BY src_ip ORDER BY "timestamp", seq ROWS UNBOUNDED PRECEDING) AS failed_before FROM l)
SELECT src_ip, "timestamp" AS broke_in_at, session, username, password, failed_before,
  (epoch_us("timestamp") - epoch_us(first_try)) / 1e6 AS seconds_to_break_in
FROM n WHERE eventid = 'cowrie.login.success'
QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY "timestamp", seq) = 1
"""


def command_playbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct command lists of sessions, and how many sessions and IPs ran each.

    A command that was delivered again (same session, time and text) counts once, as it
    first arrived. Sessions meet by a digest of their list, not by the list itself.
    """
    commands = (
        read_raw_events(spark, data_dir)
        .where((F.col("eventid") == COMMAND_INPUT) & F.col("input").isNotNull() & non_empty("session"))
        .groupBy("session", "timestamp", "input")
        .agg(F.min(F.struct("seq", "src_ip")).alias("arrived"))
    )
    step = F.struct(F.col("timestamp").isNull().alias("late"), "timestamp", "arrived.seq", "input")
    sessions = commands.groupBy("session").agg(
        F.sort_array(F.collect_list(step))["input"].alias("commands"),
        F.min("timestamp").alias("first_seen"),
        F.collect_set(F.when(non_empty("arrived.src_ip"), F.col("arrived.src_ip"))).alias("ips"),
    )
    # One row per session and IP; only the first row of a session counts as a session.
    per_ip = sessions.select(
        F.sha2(F.to_json("commands"), 256).alias("playbook"), "session", "commands", "first_seen",
        F.posexplode_outer("ips").alias("pos", "ip"),
    )
    per_ip = per_ip.groupBy("playbook", "ip").agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("sessions"), F.min("session").alias("session"),
        F.any_value("commands").alias("commands"), F.min("first_seen").alias("first_seen"),
    )
    return per_ip.groupBy("playbook").agg(
        F.min("session").alias("first_session"), F.any_value("commands").alias("commands"),
        F.sum("sessions").alias("sessions"), F.count("ip").alias("source_ips"), F.min("first_seen").alias("first_seen"),
    ).drop("playbook")


COMMAND_PLAYBOOKS_SQL = """
WITH c AS (
  SELECT session, "timestamp" AS ran_at, input, min(seq) AS seq, arg_min(coalesce(src_ip, ''), seq) AS ip
  FROM honeypot_events WHERE eventid = 'cowrie.command.input' AND input IS NOT NULL AND session <> '' GROUP BY ALL),
s AS (SELECT session, list(input ORDER BY ran_at NULLS LAST, seq) AS commands FROM c GROUP BY session)
SELECT min(session) AS first_session, commands, count(DISTINCT session) AS sessions,
  count(DISTINCT nullif(ip, '')) AS source_ips, min(ran_at) AS first_seen
FROM s JOIN c USING (session) GROUP BY commands
"""


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source IPs grouped by the malware they delivered, directly or through other IPs.

    Each file links its IPs to the smallest of them, so a file that everybody delivers
    adds one link per IP. An IP that shares no file is a campaign of its own.
    """
    folder = run_folder(spark, "campaigns")
    events = read_raw_events(spark, data_dir).where(non_empty("src_ip") & non_empty("shasum"))
    deliveries = stored(
        events.groupBy("src_ip", "shasum").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")),
        folder, "deliveries",
    )
    files = deliveries.groupBy("shasum").agg(F.min("src_ip").alias("b"))
    links = deliveries.join(files, "shasum").select(F.col("src_ip").alias("a"), "b")
    linked = components(links, folder)
    ips = deliveries.groupBy("src_ip").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    member = stored(
        ips.join(linked.withColumnRenamed("id", "src_ip"), "src_ip", "left").select(
            "src_ip", F.coalesce("component", "src_ip").alias("campaign"), "first", "last"
        ),
        folder, "members",
    )
    payloads = (
        files.join(member.select(F.col("src_ip").alias("b"), "campaign"), "b")
        .groupBy("campaign").agg(F.count(F.lit(1)).alias("campaign_payloads"))
    )
    campaigns = member.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("campaign_ips"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )
    return member.select("src_ip", "campaign").join(campaigns.join(payloads, "campaign"), "campaign").select(
        "src_ip", "campaign", "campaign_ips", "campaign_payloads", "first_seen", "last_seen"
    )


ATTACK_CAMPAIGNS_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT src_ip, shasum FROM honeypot_events WHERE src_ip <> '' AND shasum <> ''),
f AS (SELECT shasum, min(src_ip) AS hub FROM d GROUP BY shasum),
l AS (SELECT DISTINCT src_ip AS a, hub AS b FROM d JOIN f USING (shasum)),
e AS (SELECT a, b FROM l UNION SELECT b, a FROM l),
r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
m AS (SELECT a AS src_ip, min(b) AS campaign FROM r GROUP BY a),
c AS (
  SELECT campaign, count(DISTINCT src_ip) AS campaign_ips, count(DISTINCT shasum) AS campaign_payloads,
    min("timestamp") AS first_seen, max("timestamp") AS last_seen
  FROM honeypot_events JOIN m USING (src_ip) WHERE shasum <> '' GROUP BY campaign)
SELECT src_ip, campaign, campaign_ips, campaign_payloads, first_seen, last_seen FROM m JOIN c USING (campaign)
"""
