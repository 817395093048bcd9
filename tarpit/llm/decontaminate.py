"""Documents that contain passages of benchmark items.

Method: a prefix-filtered set join. A window of ``width`` item words can only occur in a
document that holds its rarest word, so that one word is the window's join prefix. Words
are ordered by how often the documents use them, and only places with a prefix word are
looked at. There the window's offset and length bound where it could start, and the words
are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarpit.llm.columns import lower_ascii
from tarpit.llm.tables import document_key, lookup, new_run, stored
from tarpit.sources.tables import read_table

#: Everything in ASCII but digits and letters separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATORS), "")


def item_windows(items: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``(item, window)`` for every run of ``width`` words; a shorter item is one window."""
    tokens = items.select(F.col(id_col).cast("string").alias("item"), F.transform(words(F.col(text_col)), lower_ascii).alias("words")).where(
        "size(words) > 0"
    )
    size = F.least(F.size("words"), F.lit(width))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    return tokens.select(
        F.coalesce("item", F.lit("")).alias("item"), F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window")
    ).distinct()


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 13,
) -> DataFrame:
    """One row per document that shares a window: ``key``, ``n_hit`` and ``items``.

    ``key`` holds the document's id and a hash of its text, ``n_hit`` counts the words
    inside any shared window and ``items`` lists the item ids as sorted text.

    Null texts and texts without words share nothing. A repeated row is one document and
    a repeated item one item; an item without an id is listed as empty text. With an
    empty table on either side the result is empty.
    """
    folder = new_run(docs, "contamination")
    windows = lookup(item_windows(items, item_id_col, item_text_col, width), folder, "windows")
    tokens = docs.select(document_key(id_col, text_col).alias("key"), words(F.col(text_col)).alias("words"))
    index = lookup(_prefixes(tokens, windows, folder), folder, "prefixes")
    # Enough words around each place for any window through it, so that no join moves whole texts.
    lead = F.least("at", F.lit(width - 1))
    places = tokens.select("key", "words", F.posexplode_outer("words").alias("at", "word")).select(
        "key", "at", F.lower("word").alias("word"), lead.alias("lead"), F.slice("words", F.col("at") - lead + 1, lead + width).alias("around")
    )
    first = F.greatest(F.col("lead") - F.col("offset") + 1, F.lit(1))
    near = (
        places.join(index, "word")
        .where("lead >= offset")
        .select("key", (F.col("at") - F.col("offset") + 1).alias("start"), F.slice("around", first, F.col("length")).alias("found"), "length", "hash")
        .where((F.size("found") == F.col("length")) & (_loose_hash(F.col("found")) == F.col("hash")))
        .select("key", "start", "found")
    )
    exact = stored(near, folder, "near").select("key", "start", F.transform("found", lower_ascii).alias("window"))
    found = stored(exact.join(windows.select("window").distinct(), "window", "left_semi"), folder, "found")
    covered = found.select("key", F.explode(F.sequence("start", F.col("start") + F.size("window") - 1)).alias("at")).distinct()
    by_item = (
        found.select("key", "window")
        .distinct()
        .join(windows, "window")
        .groupBy("key", "item")
        .agg(F.count("*"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    return covered.groupBy("key").agg(F.count("*").alias("n_hit")).join(by_item, "key")


def _prefixes(tokens: DataFrame, windows: DataFrame, folder: str) -> DataFrame:
    """Each window under its rarest word; windows with a word no document has are left out.

    Words are looked up in full lower case, which costs less than lowering A to Z alone
    and can only bring more places to compare.
    """
    distinct = windows.select("window").distinct()
    placed = distinct.select("window", F.posexplode(F.transform("window", F.lower)).alias("offset", "word"))
    counts = (
        tokens.select(F.explode_outer("words").alias("word"))
        .select(F.lower("word").alias("word"))
        .join(lookup(placed.select("word").distinct(), folder, "vocabulary"), "word")
        .groupBy("word")
        .agg(F.count("*").alias("uses"))
    )
    return (
        placed.join(counts, "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word", "offset")).alias("rarest"))
        .where("rarest.uses > 0")
        .select("rarest.word", "rarest.offset", F.size("window").alias("length"), _loose_hash(F.col("window")).alias("hash"))
    )


def _loose_hash(window: Column) -> Column:
    return F.xxhash64(F.lower(F.array_join(window, " ")))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies in a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def judged(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` for every row."""
    found = contamination(docs, items, id_col, text_col)
    sizes = docs.select(document_key(id_col, text_col).alias("key"), F.size(words(F.col(text_col))).cast("long").alias("n_words"))
    hit = F.coalesce("n_hit", F.lit(0))
    return sizes.join(found, "key", "left").select(
        "key",
        "n_words",
        hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        is_contaminated(hit, F.col("n_words")).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows that are not contaminated."""
    dirty = judged(docs, items, id_col, text_col).where("contaminated").select("key").distinct()
    keyed = docs.select(document_key(id_col, text_col).alias("key"), F.struct("*").alias("row"))
    return keyed.join(stored(dirty, new_run(docs, "contaminated"), "keys"), "key", "left_anti").select("row.*")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document how many of its words are benchmark passages, and of which items."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return judged(docs, read_table(spark, sf_dir, "benchmark")).select(
        F.col("key.id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
