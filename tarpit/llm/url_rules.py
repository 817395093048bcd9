"""Allowing or blocking page addresses by host rules and by mined token combinations.

Method: association-rule filtering. Addresses are split into tokens: parts of the host,
the words of the path and the names of query parameters. FP-growth finds the combinations
that labelled addresses share; those that mostly lead to unwanted pages, occur often enough and
do so beyond chance become rules. An inverted index from the rarest token of each rule to
the rule finds the addresses that hold a whole combination. Given host rules take precedence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarpit.llm.columns import lower_ascii
from tarpit.llm.tables import lookup, new_run, stored
from tarpit.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
_UNWANTED = "is:unwanted"
#: Standard deviations by which a rule must beat the share of unwanted pages among all. It is
#: high because thousands of combinations are tried, and some look good by chance.
CERTAINTY = 4.0

#: Verdict, host and path of the rules applied to crawled pages.
HOST_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(url: Column) -> Column:
    """Distinct parts of an address that other addresses can share; plain numbers are left out."""
    named = lambda kind, parts: F.transform(F.filter(parts, lambda x: ~x.rlike(r"^\d*$")), lambda x: F.concat(F.lit(kind), x))
    query = F.regexp_extract_all(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit(r"([^&=]+)(?:=[^&]*)?"), 1)
    return F.coalesce(
        F.array_sort(
            F.array_distinct(
                F.concat(named("host:", F.split(host(url), r"\.")), named("path:", F.split(path(url), r"[/.]")), named("query:", query))
            )
        ),
        F.array().cast("array<string>"),
    )


def mine_rules(
    labelled: DataFrame, url_col: str = "url", bad_col: str = "unwanted", support: float = 0.002, confidence: float = 0.6, least: int = 10
) -> DataFrame:
    """``(tokens, confidence, support)``: combinations that mark unwanted addresses.

    ``support`` is the least share of labelled addresses that hold the combination and
    are unwanted, ``least`` their least number, and ``confidence`` the least share of
    unwanted ones among its holders. The lower end of that share's confidence interval must
    also lie above the share of unwanted ones among all labelled addresses. Combinations that
    contain a shorter rule are left out. ``tokens`` begins with the rarest.

    Repeated rows count each time. Rows without a label are ignored; without labelled rows
    there are no rules.
    """
    known = labelled.where(F.col(bad_col).isNotNull()).select(tokens(F.col(url_col)).alias("tokens"), F.col(bad_col).cast("boolean").alias("bad"))
    folder = new_run(labelled, "url-rules")
    baskets = known.select(F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(_UNWANTED)))).otherwise(F.col("tokens")).alias("items"), "bad")
    baskets = stored(baskets, folder, "baskets")
    rows, unwanted = baskets.agg(F.count("*"), F.count_if("bad")).first()
    if not unwanted:
        return baskets.sparkSession.createDataFrame([], "tokens array<string>, confidence double, support double")
    found = FPGrowth(itemsCol="items", minSupport=max(support, (least - 0.5) / rows), minConfidence=confidence).fit(baskets).associationRules
    holders = F.col("support") * rows / F.col("confidence")
    rules = stored(
        found.where((F.col("consequent") == F.array(F.lit(_UNWANTED))) & (_lower_end(F.col("confidence"), holders) > unwanted / rows))
        .select(F.array_sort("antecedent").alias("all"), "confidence", "support"),
        folder,
        "rules",
    )
    shorter = rules.select(F.col("all").alias("part"))
    each = rules.select("all", F.explode("all").alias("token"))
    longer = each.join(shorter.withColumn("token", F.col("part")[0]), "token")
    longer = longer.where((F.size("part") < F.size("all")) & (F.size(F.array_except("part", "all")) == 0))
    common = baskets.select(F.explode("items").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    ordered = each.join(common, "token").groupBy("all").agg(F.sort_array(F.collect_list(F.struct("n", "token")))["token"].alias("tokens"))
    return rules.join(longer.select("all").distinct(), "all", "left_anti").join(ordered, "all").select("tokens", "confidence", "support")


def _lower_end(share: Column, n: Column) -> Column:
    """The lower end of Wilson's interval for a share seen in ``n`` cases."""
    z2 = CERTAINTY**2
    reach = CERTAINTY * F.sqrt(share * (1 - share) / n + z2 / (4 * n * n))
    return (share + z2 / (2 * n) - reach) / (1 + z2 / n)


def judge(
    pages: DataFrame, mined: DataFrame, host_rules: Sequence[tuple[str, str, str]] = (), url_col: str = "url"
) -> DataFrame:
    """One row per input row: ``row`` (the input row as a struct), ``host``, ``path``,
    ``rule``, ``verdict`` and ``tokens`` (the mined combination that matched, if any).

    A host rule ``(verdict, host, path)`` fits its host and all subdomains where the
    address's path starts with the rule's; the longest wins. Without one, an address that
    holds a mined combination is blocked and any other allowed.

    Of several combinations in one address the one with the highest confidence is named,
    and of equally good ones the last in order of their tokens.

    A null address, or one without ``://``, has an empty host and path and is allowed.
    Repeated rows each give a row; an empty table gives an empty result.
    """
    folder = new_run(pages, "url-verdicts")
    url = F.col(url_col)
    split = pages.select(F.struct("*").alias("row"), host(url).alias("host"), path(url).alias("path"), tokens(url).alias("all"))
    session = pages.sparkSession
    given = session.createDataFrame(list(host_rules), "verdict string, suffix string, start string")
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    by_host = lookup(
        split.select("host")
        .distinct()
        .select("host", F.explode(suffixes).alias("suffix"))
        .join(given, "suffix")
        .groupBy("host")
        .agg(
            F.sort_array(
                F.collect_list(F.struct((F.length("suffix") + F.length("start")).alias("size"), "suffix", "start", "verdict")), asc=False
            ).alias("rules")
        ),
        folder,
        "hosts",
    )
    index = lookup(mined.select(F.col("tokens")[0].alias("token"), F.col("tokens").alias("rule_tokens"), "confidence"), folder, "index")
    by_tokens = lookup(
        split.select("all")
        .distinct()
        .select("all", F.explode("all").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("rule_tokens", "all")) == 0)
        .groupBy("all")
        .agg(F.max(F.struct("confidence", "rule_tokens")).alias("best")),
        folder,
        "combinations",
    )
    fitting = F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["start"]))
    decided = split.join(by_host, "host", "left").join(by_tokens, "all", "left").withColumn("rule", F.get(fitting, F.lit(0)))
    return decided.select(
        "row",
        "host",
        "path",
        F.concat("rule.suffix", "rule.start").alias("rule"),
        F.coalesce("rule.verdict", F.when(F.col("best").isNotNull(), BLOCK).otherwise(ALLOW)).alias("verdict"),
        F.col("best.rule_tokens").alias("tokens"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by its address alone.

    Rules are mined from pages whose document was labelled: the number in an address's path is
    that of the document that was taken from it. Low quality or toxic is unwanted.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(path(F.col("url")), r"/([0-9]+)", 1).try_cast("bigint")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    labelled = pages.select("url", number.alias("doc_id")).join(labels, "doc_id").select("url", "unwanted")
    return judge(pages, mine_rules(labelled), HOST_RULES).select("row.page_id", "host", "path", "rule", "verdict", "tokens")
