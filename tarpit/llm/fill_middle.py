"""Documents rearranged so that a model learns to fill in their middle.

Method: content-defined chunk memoisation. A rolling hash cuts texts into chunks at places
that depend on the nearby bytes only, so passages that documents share give the same
chunks. What a chunk adds to the count of words is worked out once and kept under its
content. Adding up the counts of a document's chunks leads straight to the chunk that holds
a cut, and to the place inside it.

A unit is a word with the white space before it; white space that ends a text is a unit too.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarpit.llm.text import SLICE_BYTES, Roller
from tarpit.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: A chunk ends where the hash of the last bytes is a multiple of the average length.
WINDOW, AVERAGE = 16, 256
#: Bytes of chunks that a task remembers.
REMEMBERED = 32 << 20

_ROLLER = Roller(0x9E3779B97F4A7C15)


class Chunk(NamedTuple):
    """What a chunk tells about unit ends, whatever stands before and after it."""

    ends: np.ndarray
    chars: int
    starts_blank: bool
    ends_in_word: bool


def summary(content: bytes) -> Chunk:
    data = np.frombuffer(content, dtype=np.uint8)
    word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    return Chunk(np.flatnonzero(word[:-1] & ~word[1:]) + 1, _chars(data), not word[0], bool(word[-1]))


def _chars(data: np.ndarray) -> int:
    """Code points that begin in a stretch of UTF-8."""
    return int(np.count_nonzero(data & 0xC0 != 0x80))


class Chunks:
    """Chunk summaries by content, the oldest forgotten first."""

    def __init__(self, room: int = REMEMBERED):
        self._room, self._known = room, {}

    def __getitem__(self, content: bytes) -> Chunk:
        if content not in self._known:
            self._known[content] = summary(content)
            self._room -= len(content)
            while self._room < 0:
                self._room += len(oldest := next(iter(self._known)))
                found = self._known.pop(oldest)
                if oldest == content:
                    return found
        return self._known[content]


def chunk_starts(text: bytes) -> list[int]:
    """Where the chunks of a text begin, found block by block."""
    data = np.frombuffer(text, dtype=np.uint8)
    starts = [0]
    for at in range(0, len(data) - WINDOW, SLICE_BYTES):
        block = data[at : at + SLICE_BYTES + WINDOW].astype(np.uint64) + np.uint64(1)
        first = np.arange(len(block) - WINDOW)
        hashes = _ROLLER.hashes(block, first, first + WINDOW)
        starts += (np.flatnonzero(hashes % np.uint64(AVERAGE) == 0) + at + WINDOW).tolist()
    return starts


def located(text: bytes, draws: tuple[int, int], known: Chunks) -> tuple[int, int, int]:
    """Number of units, then the code points before the earlier and before the later cut.

    A draw modulo one more than the number of units tells how many stand before its cut.
    """
    if not text:
        return 0, 0, 0
    bounds = [*chunk_starts(text), len(text)]
    chunks = [known[text[a:b]] for a, b in pairwise(bounds)]
    joints = [False, *(a.ends_in_word and b.starts_blank for a, b in pairwise(chunks))]
    units = [0, *accumulate(len(chunk.ends) + joint for chunk, joint in zip(chunks, joints))]
    chars = [0, *accumulate(chunk.chars for chunk in chunks)]
    n = units[-1] + 1

    def chars_before(cut: int) -> int:
        if cut in (0, n):
            return chars[-1] if cut else 0
        at = bisect_left(units, cut) - 1
        inside = cut - units[at] - joints[at]
        end = int(chunks[at].ends[inside - 1]) if inside else 0
        return chars[at] + _chars(np.frombuffer(text, dtype=np.uint8, count=end, offset=bounds[at]))

    first, second = sorted(draw % (n + 1) for draw in draws)
    return n, chars_before(first), chars_before(second)


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")]))
def _cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    known = Chunks()
    for texts, *draws in batches:
        rows = [
            located(text.as_py().encode() if text.is_valid else b"", pair, known)
            for text, *pair in zip(texts, *(draw.to_pylist() for draw in draws))
        ]
        yield pa.StructArray.from_arrays([pa.array([row[i] for row in rows], pa.int64()) for i in range(3)], names=["n", "first", "second"])


def fill_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, percent: int = 50, percent_suffix_first: int = 80
) -> DataFrame:
    """One row per input row: ``row`` (the input row as a struct), ``n`` units, ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.

    About ``percent`` of the texts are cut at two places and written as prefix, suffix and
    middle (``psm``) or, ``percent_suffix_first`` of them, as suffix, prefix and middle
    (``spm``). The others are ``plain``: their output is the text, without character counts.
    Draws depend on ``seed`` and the document's id only.

    Null and empty texts are plain and have an empty output, and so is any text that holds
    a mark itself, since it could not be read back. Repeated rows get the same output; null
    ids share their draws. Texts of any length are scanned block by block. An empty table
    gives an empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (draw(2) % 100 >= percent), "plain")
        .when(draw(3) % 100 < percent_suffix_first, "spm")
        .otherwise("psm")
    )
    cut = docs.select(F.struct("*").alias("row"), text.alias("text"), form.alias("form"), _cuts(text, draw(0), draw(1)).alias("cut"))
    prefix = F.substr("text", F.lit(1), F.col("cut.first"))
    middle = F.substr("text", F.col("cut.first") + 1, F.col("cut.second") - F.col("cut.first"))
    suffix = F.substr("text", F.col("cut.second") + 1)
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
    )
    changed = F.col("form") != "plain"
    return cut.select(
        "row",
        F.col("cut.n").alias("n"),
        "form",
        F.when(changed, F.col("cut.first")).alias("prefix_chars"),
        F.when(changed, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(form: Column, output: Column) -> Column:
    """The text that an output was made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "plain", output).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.concat(part[1], part[3], part[2]))


def filled_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its form and cuts, with digests of the output and of the text read back from it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return fill_middle(docs).select(
        "row.doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )
