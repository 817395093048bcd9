"""What others can block or look for: attacking networks, indicators of compromise and
source IPs that work from one password list."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarpit.functions import attack_label, non_empty
from tarpit.plans.ingest import typed_events
from tarpit.schema import LOGIN_FAILED, LOGIN_SUCCESS
from tarpit.session import run_folder
from tarpit.sources import feed as FD
from tarpit.sources.tables import read_raw_events, read_table, stored
from tarpit.streaming.archive import event_digest

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4 = rf"^{_OCTET}[.]{_OCTET}[.]{_OCTET}[.]{_OCTET}\z"
#: What a shell command line downloads: up to white space, a quote or a shell operator.
URL_IN_TEXT = r"""(?i)(?:https?|ftp)://[^ \t\r\n'"`;|&<>()]+"""

#: Words of 64 marks by which password lists are compared before their passwords are.
MARK_WORDS = 8
MARKS = tuple(f"marks{i}" for i in range(MARK_WORDS))


def plain_ip(ip: Column | str) -> Column:
    """An address without the prefix that marks IPv4 addresses inside IPv6."""
    return F.regexp_replace(ip, r"(?i)^::ffff:", "")


def attack_networks(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Networks of 32, 24, 16 and 8 bits that send at least ``share`` of all attacks.

    Smaller networks come first, and what a listed one sent no longer counts for the larger
    ones around it, so a range is listed only for what its own busy parts don't explain.
    Events are added up per address once; each size of network adds up the one before.
    """
    attacks = read_raw_events(spark, data_dir).where(attack_label() == 1).select(plain_ip("src_ip").alias("ip"))
    octets = F.split("ip", "[.]")
    found = stored(
        attacks.where(F.col("ip").rlike(IPV4)).groupBy(octets.alias("octets"))
        .agg(F.count("*").alias("events")).select("octets", "events", F.col("events").alias("own_events"), F.lit(1).cast("long").alias("addresses")),
        run_folder(spark, "networks"), "addresses",
    )
    least = F.lit(Decimal(str(share)) * (found.agg(F.sum("events")).first()[0] or 0))
    listed = None
    for size in (4, 3, 2, 1):
        if size < 4:
            found = found.groupBy(F.slice("octets", 1, size).alias("octets")).agg(*[F.sum(c).alias(c) for c in ("events", "own_events", "addresses")])
        notable = (F.col("own_events") >= least) & (F.col("own_events") > 0)
        address = F.array_join(F.concat("octets", F.array_repeat(F.lit("0"), 4 - size)), ".")
        level = found.where(notable).select(F.concat(address, F.lit(f"/{8 * size}")).alias("network"), "events", "own_events", "addresses")
        listed = level if listed is None else listed.unionByName(level)
        found = found.withColumn("own_events", F.when(notable, 0).otherwise(F.col("own_events")))
    return listed


ATTACK_NETWORKS_SQL = r"""
WITH e AS (
  SELECT regexp_replace(src_ip, '^::ffff:', '', 'i') AS ip FROM honeypot_events
  WHERE eventid IN ('cowrie.login.failed', 'cowrie.login.success', 'cowrie.command.input', 'cowrie.session.file_download',
    'cowrie.session.file_upload', 'cowrie.direct-tcpip.request')),
a AS (
  SELECT ip, string_split(ip, '.') AS o, count(*) AS n FROM e
  WHERE regexp_full_match(ip, '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)') GROUP BY ALL),
p AS (SELECT *, o[1] || '.' || o[2] || '.' || o[3] AS p24, o[1] || '.' || o[2] AS p16, o[1] AS p8, sum(n) OVER () AS total FROM a),
l32 AS (SELECT *, n * 100 >= total AS in32 FROM p),
l24 AS (SELECT *, sum(CASE WHEN in32 THEN 0 ELSE n END) OVER (PARTITION BY p24) AS own24 FROM l32),
l16 AS (SELECT *, sum(CASE WHEN in32 OR own24 * 100 >= total THEN 0 ELSE n END) OVER (PARTITION BY p16) AS own16 FROM l24),
l8 AS (
  SELECT *, sum(CASE WHEN in32 OR own24 * 100 >= total OR own16 * 100 >= total THEN 0 ELSE n END) OVER (PARTITION BY p8) AS own8 FROM l16)
SELECT ip || '/32' AS network, n AS events, n AS own_events, 1 AS addresses FROM l8 WHERE in32
UNION ALL SELECT p24 || '.0/24', sum(n), any_value(own24), count(*) FROM l8 GROUP BY p24 HAVING any_value(own24 * 100 >= total)
UNION ALL SELECT p16 || '.0.0/16', sum(n), any_value(own16), count(*) FROM l8 GROUP BY p16 HAVING any_value(own16 * 100 >= total)
UNION ALL SELECT p8 || '.0.0.0/8', sum(n), any_value(own8), count(*) FROM l8 GROUP BY p8 HAVING any_value(own8 * 100 >= total)
"""


def threat_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attacking IP, malware URL and file hash in the log and the feed.

    An event that was delivered several times, in either of them, counts once.
    """
    used = ["eventid", "event_time", "session", "src_ip", "input", "url", "shasum"]
    log = typed_events(read_raw_events(spark, data_dir))
    fed = FD.parse(read_table(spark, data_dir, "event_feed")).where("__valid")
    events = log.select(event_digest(), *used).unionByName(fed.select(event_digest(), *used)).dropDuplicates(["digest"])

    def named(kind: str, values: Column) -> Column:
        return F.transform(F.filter(values, lambda v: v != ""), lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("indicator")))

    urls = F.concat(F.array("url"), F.coalesce(F.regexp_extract_all("input", F.lit(URL_IN_TEXT), 0), F.array().cast("array<string>")))
    attacker = F.array(F.when(attack_label() == 1, plain_ip("src_ip")))
    held = F.array_distinct(F.concat(named("ip", attacker), named("file", F.array(F.lower("shasum"))), named("url", urls)))
    return (
        events.select("event_time", F.when(non_empty("session"), F.col("session")).alias("session"), F.explode(held).alias("held"))
        .groupBy("held.kind", "held.indicator")
        .agg(
            F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
            F.count("*").alias("events"), F.count_distinct("session").alias("sessions"),
        )
    )


def _bit(number: Column) -> Column:
    """A word with one bit set, which the number's last six bits choose."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(number, F.lit(64)).cast("int"))


def _marks(word: int) -> Column:
    """One of the words in which each password of a group flips one bit.

    Passwords that two groups share flip the same bits, so the words of both differ in no
    more bits than the groups in passwords.
    """
    code = F.xxhash64(F.lit("mark"), "password")
    bit = _bit(F.shiftrightunsigned(code, 8))
    return F.bit_xor(F.when(F.pmod(code, F.lit(MARK_WORDS)) == word, bit).otherwise(F.lit(0).cast("long")))


def shared_wordlists(spark: SparkSession, data_dir: str, similarity: float = 0.5, least: int = 5) -> DataFrame:
    """Pairs of source IPs whose sets of tried passwords have a Jaccard similarity of at least ``similarity``.

    IPs with fewer than ``least`` passwords are left out. Equal lists are compared as one.
    Passwords are put in order of rarity: two similar lists must share one of their first few,
    so lists meet at rare passwords only. Each list carries a few words of marks, one mark for
    each password, that tell a least number of passwords by which two lists differ. Nearly all
    lists that meet differ by too many. What these marks leave is counted exactly, 64 passwords
    at a time: passwords are numbered by how common they are, so long lists fill their words.
    """
    folder = run_folder(spark, "wordlists")
    logins = read_raw_events(spark, data_dir).where(
        F.col("eventid").isin(LOGIN_FAILED, LOGIN_SUCCESS) & non_empty("src_ip") & F.col("password").isNotNull()
    )
    tried = stored(logins.select("src_ip", "password").distinct(), folder, "tried")
    names = [F.bit_xor(F.xxhash64(F.lit(i), "password")).alias(f"name{i}") for i in range(2)]
    marks = [_marks(i).alias(f"marks{i}") for i in range(MARK_WORDS)]
    sizes = tried.groupBy("src_ip").agg(F.count("*").alias("n"), *names, *marks).where(F.col("n") >= least)
    same = Window.partitionBy("n", "name0", "name1")
    ips = stored(sizes.select("src_ip", "n", F.min("src_ip").over(same).alias("list"), F.array(*MARKS).alias("marks")), folder, "ips")
    lists = tried.join(ips.where("src_ip = list").select("src_ip", "n"), "src_ip").withColumnRenamed("src_ip", "list")
    common = lists.groupBy("password").agg(F.count("*").alias("lists")).where("lists > 1")
    common = stored(common.orderBy(F.desc("lists"), "password").withColumn("number", F.monotonically_increasing_id()), folder, "common")
    # A list's passwords that no other has come first in its order, so they use up its prefix.
    shared = stored(lists.join(common, "password"), folder, "shared")
    alone = F.col("n") - F.count("*").over(Window.partitionBy("list"))
    place = alone + F.row_number().over(Window.partitionBy("list").orderBy("lists", "password"))
    # Passwords of the list from this one on. What two lists share begins where they first meet.
    rest = F.col("n") - place + 1
    starts = shared.select("list", "n", "password", rest.alias("rest")).where(F.col("rest") >= F.col("n") * similarity - 1e-9)
    marked = ips.where("src_ip = list").select("list", *[F.col("marks")[i].alias(name) for i, name in enumerate(MARKS)])
    starts = stored(starts.join(marked, "list"), folder, "starts")

    # Of n_a + n_b passwords, similar lists share this part at least and differ by the others at most.
    part, both_sizes = similarity / (1 + similarity), F.col("n_a") + F.col("n_b")
    differ = sum((F.bit_count(F.col(f"{name}_a").bitwiseXOR(F.col(f"{name}_b"))) for name in MARKS), F.lit(0))
    smaller = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b")))
    near = smaller & (F.least("rest_a", "rest_b") >= both_sizes * part - 1e-9) & (differ <= both_sizes * (1 - 2 * part) + 1e-9)
    # Few bytes make many comparisons here, so the number of tasks doesn't follow from the bytes.
    tasks = 4 * spark.sparkContext.defaultParallelism
    one, other = (
        df.select("password", F.col("list").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("n", "rest", *MARKS)]).repartition(tasks, "password")
        for x, df in (("a", starts.where(F.col("rest") >= F.col("n") * 2 * part - 1e-9)), ("b", starts))
    )
    met = stored(one.join(other, "password").where(near).select("a", "b", "n_a", "n_b").distinct(), folder, "met")
    packed = shared.groupBy("list", F.shiftright("number", 6).alias("word")).agg(F.bit_or(_bit(F.col("number"))).alias("bits"))
    packed = stored(packed, folder, "packed")
    of_a, of_b = (packed.select(F.col("list").alias(x), "word", F.col("bits").alias(f"bits_{x}")) for x in "ab")
    counted = (
        met.join(of_a, "a").join(of_b, ["b", "word"]).groupBy("a", "b", "n_a", "n_b")
        .agg(F.sum(F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b")))).alias("shared"))
    )
    alike = F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))
    itself = ips.groupBy(F.col("list").alias("a")).agg(F.count("*").alias("ips"), F.min("n").alias("n")).where("ips > 1")
    pairs = counted.where(alike >= similarity).select("a", "b", "shared").unionByName(
        itself.select("a", F.col("a").alias("b"), F.col("n").alias("shared"))
    )
    one, two = (ips.select(F.col("list").alias(x), F.col("src_ip").alias(f"ip_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    both = pairs.join(one, "a").join(two, "b").where("a <> b or ip_a < ip_b")
    first = F.col("ip_a") < F.col("ip_b")
    return both.select(
        F.least("ip_a", "ip_b").alias("ip_a"), F.greatest("ip_a", "ip_b").alias("ip_b"),
        F.when(first, F.col("n_a")).otherwise(F.col("n_b")).alias("passwords_a"),
        F.when(first, F.col("n_b")).otherwise(F.col("n_a")).alias("passwords_b"),
        "shared", alike.alias("similarity"),
    )


SHARED_WORDLISTS_SQL = """
WITH t AS (
  SELECT DISTINCT src_ip, password FROM honeypot_events
  WHERE eventid IN ('cowrie.login.failed', 'cowrie.login.success') AND src_ip <> '' AND password IS NOT NULL),
n AS (SELECT src_ip, count(*) AS n FROM t GROUP BY src_ip HAVING count(*) >= 5),
s AS (
  SELECT a.src_ip AS ip_a, b.src_ip AS ip_b, count(*) AS shared
  FROM t a JOIN t b ON a.password = b.password AND a.src_ip < b.src_ip GROUP BY ALL)
SELECT ip_a, ip_b, a.n AS passwords_a, b.n AS passwords_b, shared, shared / (a.n + b.n - shared) AS similarity
FROM s JOIN n a ON a.src_ip = ip_a JOIN n b ON b.src_ip = ip_b WHERE shared * 2 >= a.n + b.n - shared
"""
