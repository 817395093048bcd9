"""Removal of runs of lines that occurred earlier in the corpus.

Method: winnowing over line hashes. Of every window of consecutive lines the smallest hash
is selected, so two places that share a run of that length always select the same line.
Shorter windows count too when they hold many words: a long line, or two, is a passage of
its own, while short lines often meet by chance. Only windows whose selected line is
selected elsewhere too are extended to the full run and compared. Of equal runs the first
stays, in order of document id and position; overlapping runs grow into one, and the lines
of all later ones go.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tarpit.llm.tables import document_key, new_run, packed, stored
from tarpit.llm.text import slices
from tarpit.sources.tables import read_table


#: Words of 64 bits in the bitmap of documents that lose lines: at most 2 MB, whatever the corpus.
BITMAP_WORDS = 1 << 17


def _word(key: Column) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(BITMAP_WORDS))


def _bit(key: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(key).bitwiseAND(F.lit(63)).cast("int"))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = 3, words: int = 35
) -> DataFrame:
    """Removes each run of at least ``run`` lines or ``words`` words that occurred before.

    Returns one row per input row: ``row`` (the input row as a struct), ``n_lines``,
    ``n_removed`` and ``kept`` (the text that is left). Lines are compared without outer
    white space. Blank lines are not counted and go with the line above them.

    Runs consist of whole lines, and a text may have any number of them. A null text stays
    null. A repeated row (same id and text) is the same document, so it loses the same
    lines and none to its copy. Null ids come first. An empty table gives an empty result.
    """
    folder = new_run(docs, "line-runs")
    lines = F.filter(
        F.transform(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r"))), lambda line: line != ""
    )
    hashed = F.transform(
        lines, lambda line: F.struct(F.xxhash64(line).alias("hash"), F.regexp_count(line, F.lit(r"[^ \t\x0b\f\r]+")).alias("words"))
    )

    def of_length(n: int) -> Column:
        """Every window of ``n`` lines that is long enough, with its first line's number."""

        def counts(i: Column) -> Column:
            inside = (i >= 0) & (i <= F.size("hashes") - n)
            return inside if n == run else inside & (F.aggregate(F.slice("words", i + 1, n), F.lit(0), lambda a, b: a + b) >= words)

        starts = F.filter(F.sequence(F.lit(0), F.size("hashes")), counts)
        return F.transform(starts, lambda i: F.struct(i.alias("at"), F.slice("hashes", i + 1, n).alias("window")))

    windows = stored(
        docs.select(document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
        .select("key", hashed.alias("lines"))
        .select("key", F.col("lines.hash").alias("hashes"), F.col("lines.words").alias("words"))
        .select("key", F.inline(F.concat(*[of_length(n) for n in range(1, run + 1)])))
        .withColumn("selected", F.array_min("window")),
        folder,
        "windows",
    )
    # The last smallest line of the window, counted from the start of the document.
    line_no = F.col("at") + F.size("window") - F.array_position(F.reverse("window"), F.col("selected"))
    place = F.xxhash64("key", line_no)
    shared = windows.groupBy("selected").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low <> high")
    runs = stored(windows.join(shared, "selected", "left_semi").select("key", "at", "window"), folder, "runs")
    first = runs.groupBy("window").agg(F.min(F.struct("key", "at")).alias("first"), F.max(F.struct("key", "at")).alias("last"))
    later = runs.join(first.where("first <> last"), "window").where(F.struct("key", "at") != F.col("first"))
    starts = later.groupBy("key").agg(F.collect_set(F.struct("at", F.size("window").alias("n"))).alias("starts"))

    starts = stored(starts, folder, "starts")
    marks = starts.groupBy(_word(F.col("key")).alias("word")).agg(F.bit_or(_bit(F.col("key"))).alias("bits"))
    marked = packed(docs, id_col, text_col).join(F.broadcast(marks), _word(F.col("key")) == F.col("word"), "left")
    hit = F.coalesce(F.col("bits"), F.lit(0)).bitwiseAND(_bit(F.col("key"))) != 0
    # Most texts lose nothing, and only those that may lose lines are shuffled.
    whole = marked.where(~hit).select("row", F.lit(None).cast(starts.schema["starts"].dataType).alias("starts"))
    full = marked.where(hit).select("key", "row").join(starts, "key", "left").select("row", "starts").unionByName(whole)
    result = T.StructType(
        [full.schema["row"], *(T.StructField(name, T.LongType()) for name in ("n_lines", "n_removed")), T.StructField("kept", T.StringType())]
    )
    names = to_arrow_schema(result).names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "row", text_col)):
            row = part.column("row")
            done = [_without(text, starts) for text, starts in zip(row.field(text_col).to_pylist(), part.column("starts").to_pylist())]
            counts = [pa.array([d[i] for d in done], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([row, *counts, pa.array([d[2] for d in done], pa.string())], names=names)

    return full.select("row", "starts").mapInArrow(cut, result)


def _without(text: str | None, starts: list[dict[str, int]] | None) -> tuple[int, int, str | None]:
    """Number of lines, number removed, and the text without the ``n`` lines from each of ``starts`` on."""
    lines = [] if text is None else text.split("\n")
    total = sum(1 for line in lines if not _blank(line))
    if not starts:
        return total, 0, text
    gone = {line for start in starts for line in range(start["at"], start["at"] + start["n"])}
    kept, at, drop = [], -1, False
    for line in lines:
        if not _blank(line):
            at += 1
            drop = at in gone
        if not drop:
            kept.append(line)
    return total, len(gone), "\n".join(kept)


def _blank(line: str) -> bool:
    return not line.strip(" \t\n\x0b\f\r")


def new_lines_only(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows with repeated runs cut from their text; rows left without any line go."""
    cut = drop_repeated_lines(docs, id_col, text_col).where("n_removed = 0 or n_removed < n_lines")
    return cut.withColumn("row", F.col("row").withField(f"`{text_col}`", F.col("kept"))).select("row.*")


def corpus_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its number of lines, how many repeated earlier ones, and the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("row.doc_id", "n_lines", "n_removed", F.col("kept").alias("text"))
