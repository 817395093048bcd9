"""Language identification with character language models.

Method: one interpolated Kneser-Ney model of ``ORDER`` characters per language. Counts come
from all labelled texts; lower orders count in how many contexts a string follows. The
models of all languages share sorted arrays of hashed strings, so one binary search per
character serves them all. The language with the lowest cross-entropy per character wins.

A text's excess is how much worse than plain letter frequencies the winner explains it;
texts in a learned language lie well below zero. A text is rejected when its excess is above
that of all but ``STRICTNESS`` of labelled texts that were kept out of the counts. The
entropy of short texts scatters, so each text is held against those texts, and beginnings of
longer ones, that are about as long as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarpit.llm.tables import new_run, stored
from tarpit.llm.text import SLICE_BYTES, slices
from tarpit.sources.tables import read_table

ORDER = 4
#: Strings seen less often than this times the square root of all that a language has are left
#: to shorter ones. The cut rises more slowly than the text, so models grow with it, yet stay
#: small enough to be held by every task.
RAREST = 1e-3
STRICTNESS = 0.001
#: Rejection is calibrated by length: from 1, 2, 4, ... characters on, up to the longest text
#: that a row can hold.
LENGTHS = 31
#: Texts that a length must have for a bound of its own.
FEWEST = 3
UNKNOWN = "und"

_BITS = 12
_EDGE = (1 << _BITS) - 1
#: Distinct strings a counting task holds per language before it hands them on.
_HELD = 2_000_000
#: Bytes of text judged at once: each character takes a number for every language and order.
_JUDGED_BYTES = SLICE_BYTES // 4


@dataclass
class Models:
    """``keys[k]`` and ``values[k]``: strings of ``k + 1`` characters and their log
    probability in each language; ``contexts`` and ``backoffs`` likewise. ``bounds[i, k]``
    is the highest excess that language ``i`` accepts from ``2**k`` characters on."""

    languages: list[str]
    keys: list[np.ndarray]
    values: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    letters: np.ndarray
    bounds: np.ndarray

    def log_probabilities(self, strings: np.ndarray, order: int = ORDER) -> np.ndarray:
        if order == 0:
            return np.full((len(strings), len(self.languages)), -_BITS * np.log(2), dtype=np.float32)
        at, known = _find(self.keys[order - 1], strings)
        result = self.values[order - 1][at] if len(self.keys[order - 1]) else np.empty((len(strings), len(self.languages)), dtype=np.float32)
        if not known.all():
            rest = strings[~known]
            shorter = self.log_probabilities(rest & ((1 << _BITS * (order - 1)) - 1), order - 1)
            result[~known] = shorter + self.backoff(rest >> _BITS, order)
        return result

    def backoff(self, contexts: np.ndarray, order: int) -> np.ndarray:
        at, known = _find(self.contexts[order - 1], contexts)
        if not len(self.contexts[order - 1]):
            return np.zeros((len(contexts), len(self.languages)), dtype=np.float32)
        return np.where(known[:, None], self.backoffs[order - 1][at], np.float32(0))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """A 12-bit code per character: 0 for all but letters, upper case as lower case.

    Scripts up to Arabic keep a code of their own; later ones share the upper half.
    """
    codes = np.zeros(0x110000, dtype=np.int16)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = ord(c.lower()[0])
            codes[i] = low if low < 0x800 else 0x800 + low % 0x7FE
    return codes


def _strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every text's strings of ``ORDER`` characters, and where each text's begin.

    Stretches without letters count as one character; marks at the start of each text
    keep neighbours apart. Texts without a letter have no strings.
    """
    texts = pc.fill_null(texts, "")
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    first = np.concatenate(([0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False)))).astype(np.int64)
    codes = _letter_codes()[points]
    keep = codes > 0
    letters = np.concatenate(([0], np.cumsum(keep)))
    keep[1:] |= codes[:-1] > 0
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    keep &= (letters[first[1:]] > letters[first[:-1]])[owner]
    codes, owner = codes[keep].astype(np.int64), owner[keep]
    line = np.full(len(codes) + (ORDER - 1) * len(texts), _EDGE, dtype=np.int64)
    at = np.arange(len(codes)) + (ORDER - 1) * (owner + 1)
    line[at] = codes
    strings = line.copy()
    for k in range(1, ORDER):
        strings[k:] |= line[:-k] << (_BITS * k)
    return strings[at], np.searchsorted(owner, np.arange(len(texts) + 1))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def total(lang: str) -> tuple[np.ndarray, np.ndarray]:
        strings, index = np.unique(np.concatenate([s for s, _ in held[lang]]), return_inverse=True)
        return strings, np.bincount(index, weights=np.concatenate([n for _, n in held[lang]])).astype(np.int64)

    def rows(lang: str) -> pa.RecordBatch:
        strings, counts = total(lang)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(strings), pa.string()), pa.array(strings), pa.array(counts)], names=["lang", "string", "n"])

    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            for part in slices(batch.filter(pc.equal(batch.column("lang"), lang)), "text"):
                held.setdefault(lang, []).append(np.unique(_strings(part.column("text"))[0], return_counts=True))
                if sum(len(s) for s, _ in held[lang]) > _HELD:
                    held[lang] = [total(lang)]
                if len(held[lang][0][0]) > _HELD // 2:
                    yield rows(lang)
                    held[lang] = []
    held = {lang: parts for lang, parts in held.items() if parts}
    for lang in held:
        yield rows(lang)


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Models:
    """Learns a model for each language from all rows with a text and a language.

    One text in ten, chosen by a hash of the text, only calibrates the rejection. Without
    any labelled text there are no languages and every prediction is ``und``.
    """
    folder = new_run(labelled, "language-models")
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    tenth = F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    counts = rows.where(~tenth).mapInArrow(_count, "lang string, string long, n long")
    level = stored(counts.groupBy("lang", "string").agg(F.sum("n").alias("n")), folder, f"strings_{ORDER}")
    letters = level.groupBy(F.col("string").bitwiseAND(_EDGE).alias("letter")).agg(F.sum("n").alias("n")).toPandas()
    tables = {}
    for order in range(ORDER, 0, -1):
        tables[order] = _smoothed(level, order)
        if order > 1:
            shorter = F.col("string").bitwiseAND((1 << _BITS * (order - 1)) - 1)
            level = stored(level.groupBy("lang", shorter.alias("string")).agg(F.count("*").alias("n")), folder, f"strings_{order - 1}")
    models = _assemble(tables, letters)
    models.bounds = _bounds(rows.where(tenth), models)
    return models


def _bounds(rows: DataFrame, models: Models) -> np.ndarray:
    """The highest accepted excess by language and length, from labelled texts not counted.

    A text counts as a whole at its own length, and by its beginnings at shorter ones.
    Texts whose label is not the language found are left out, as labels can be wrong.
    """

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", size=_JUDGED_BYTES)):
            strings, first = _strings(part.column("text"))
            right = np.array(_judge(part.column("text"), models)[0].to_pylist()) == np.array(part.column("lang").to_pylist())
            sums = np.zeros((len(strings) + 1, len(models.languages)))
            np.cumsum(models.log_probabilities(strings), axis=0, dtype=np.float64, out=sums[1:])
            plain = np.concatenate(([0], np.cumsum(models.letters[strings & _EDGE])))
            sizes = np.diff(first)
            for k in range(int(sizes.max(initial=0)).bit_length()):
                long = right & (sizes >= 1 << k)
                start, size = first[:-1][long], sizes[long]
                size = np.where(size < 2 << k, size, 1 << k)
                end = start + size
                gain = sums[end] - sums[start]
                excess = (plain[end] - plain[start] - gain.max(axis=1)) / size
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gain.argmax(axis=1), pa.int64()), pa.array(np.full(len(start), k)), pa.array(excess)], names=["language", "length", "excess"]
                )

    bounds = np.full((len(models.languages), LENGTHS), np.nan)
    if not models.languages:
        return bounds
    found = rows.mapInArrow(beginnings, "language long, length long, excess double").groupBy("language", "length")
    for row in found.agg(
        F.percentile_approx("excess", 1 - STRICTNESS, 10_000).alias("bound"),
        F.count("*").alias("n"), F.avg("excess").alias("mean"), F.stddev("excess").alias("spread"),
    ).where(F.col("n") >= FEWEST).collect():
        few = row["n"] * STRICTNESS < 1
        bounds[row["language"], row["length"]] = max(row["bound"], row["mean"] + _reach(row["n"]) * row["spread"]) if few else row["bound"]
    # Between two lengths the looser bound counts.
    bounds[:, :-1] = np.where(np.isnan(bounds[:, :-1]), np.nan, np.fmax(bounds[:, :-1], bounds[:, 1:]))
    # Scatter falls with length. Only the first few characters are easier to foresee than later ones.
    bounds[:, 4:] = np.fmin.accumulate(bounds[:, 4:], axis=1)
    # Where a language has too few texts, the loosest bound of the others holds, then that of shorter texts.
    bounds = np.where(np.isnan(bounds), np.fmax.reduce(bounds, axis=0), bounds)
    for k in range(1, LENGTHS):
        bounds[:, k] = np.where(np.isnan(bounds[:, k]), bounds[:, k - 1], bounds[:, k])
    return np.nan_to_num(bounds, nan=0.0)


def _reach(n: int) -> float:
    """Standard deviations above the mean of ``n`` texts that a further one exceeds with
    probability ``STRICTNESS``: Student's t, by its expansion around the normal distribution.

    Too few texts cannot show so rare a value themselves.
    """
    z, free = NormalDist().inv_cdf(1 - STRICTNESS), n - 1
    t = z + (z**3 + z) / (4 * free) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * free**2)
    return t * (1 + 1 / n) ** 0.5


def _smoothed(level: DataFrame, order: int) -> tuple:
    """Discounted probabilities of frequent strings and the weight each context leaves over.

    What rare strings would have had is part of that weight.
    """
    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    by_lang = level.groupBy("lang").agg(
        (F.sqrt(F.sum("n")) * RAREST).alias("least"), F.when(once * twice > 0, once / (once + 2 * twice)).otherwise(0.5).alias("discount")
    )
    counted = level.withColumn("context", F.shiftright("string", _BITS)).join(F.broadcast(by_lang), "lang")
    frequent = F.col("n") >= F.col("least")
    by_context = (
        counted.groupBy("lang", "context", "least")
        .agg(F.sum("n").alias("total"), F.sum(F.when(frequent, F.col("n") - F.col("discount")).otherwise(0.0)).alias("used"))
        .where("total >= least")
    )
    strings = (
        counted.where(frequent)
        .join(by_context.select("lang", "context", "total"), ["lang", "context"])
        .select("lang", "string", ((F.col("n") - F.col("discount")) / F.col("total")).alias("p"))
    )
    left = by_context.select("lang", F.col("context").alias("string"), (1 - F.col("used") / F.col("total")).alias("p"))
    return strings.toPandas(), left.toPandas()


def _assemble(tables: dict[int, tuple], letters) -> Models:
    languages = sorted(set(tables[1][0]["lang"]))
    number = {lang: i for i, lang in enumerate(languages)}

    def matrix(frame, missing: float) -> tuple[np.ndarray, np.ndarray]:
        keys, index = np.unique(frame["string"].to_numpy(dtype=np.int64), return_inverse=True)
        values = np.full((len(keys), len(languages)), missing)
        values[index, [number[lang] for lang in frame["lang"]]] = frame["p"]
        return keys, values

    background = np.full(1 << _BITS, 1.0)
    background[letters["letter"].to_numpy(dtype=np.int64)] += letters["n"].to_numpy(dtype=np.float64)
    models = Models(languages, [], [], [], [], np.log(background / background.sum()), np.zeros((len(languages), LENGTHS)))
    for order in range(1, ORDER + 1):
        strings, left = tables[order]
        contexts, weights = matrix(left, 1.0)
        models.contexts.append(contexts)
        models.backoffs.append(np.log(weights).astype(np.float32))
        keys, own = matrix(strings, 0.0)
        shorter = models.log_probabilities(keys & ((1 << _BITS * (order - 1)) - 1), order - 1)
        models.keys.append(keys)
        models.values.append(np.log(own + np.exp(shorter + models.backoff(keys >> _BITS, order))).astype(np.float32))
    return models


def predict(docs: DataFrame, models: Models, text_col: str = "text") -> DataFrame:
    """One row per input row: ``row`` (the input row as a struct), ``lang``, ``score``,
    ``excess`` and ``rejected``.

    ``score`` is the winner's share of the evidence, from 0 to 1. ``excess`` is how much
    worse than letter frequencies the winner explains the text, in nats per character.
    Null texts and texts without a letter are ``und`` with score 0, and rejected. Of equally
    good languages the first by name wins. Long texts are judged as a whole. Repeated rows get
    equal results; an empty table gives an empty result.
    """
    packed = docs.select(F.struct("*").alias("row"))
    result = packed.select("row").schema.add("lang", "string").add("score", "double").add("excess", "double").add("rejected", "boolean")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "row", text_col, _JUDGED_BYTES):
                found = _judge(part.column("row").field(text_col), models)
                yield pa.RecordBatch.from_arrays([part.column("row"), *found], names=result.names)

    return packed.mapInArrow(judge, result)


def _judge(texts: pa.Array, models: Models) -> list[pa.Array]:
    n = len(texts)
    best, score, excess, allowed = np.full(n, -1), np.zeros(n), np.full(n, np.nan), np.zeros(n)
    strings, first = _strings(texts)
    some = np.flatnonzero(np.diff(first))
    if len(some) and models.languages:
        sizes = np.diff(first)[some]
        entropy = -np.add.reduceat(models.log_probabilities(strings), first[some], axis=0, dtype=np.float64) / sizes[:, None]
        plain = -np.add.reduceat(models.letters[strings & _EDGE], first[some]) / sizes
        best[some] = entropy.argmin(axis=1)
        behind = entropy - entropy.min(axis=1, keepdims=True)
        score[some] = 1 / np.exp(-behind * np.sqrt(sizes)[:, None]).sum(axis=1)
        excess[some] = entropy.min(axis=1) - plain
        allowed[some] = models.bounds[best[some], np.minimum(np.log2(sizes).astype(int), LENGTHS - 1)]
    names = np.array([*models.languages, UNKNOWN], dtype=object)
    rejected = (best < 0) | (excess > allowed)
    return [pa.array(names[best], pa.string()), pa.array(score), pa.array(excess, from_pandas=True), pa.array(rejected)]


def held_out(id_col: str) -> Column:
    """One document in five is never learned from; neither are documents without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def in_known_language(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The input rows whose text is in one of the languages that the labelled rows have."""
    models = fit(docs.where(~held_out(id_col)))
    return predict(docs, models).where("not rejected").select("row.*")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four documents in five."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    models = fit(docs.where(~held_out("doc_id")))
    found = predict(docs.select("doc_id", "text"), models)
    return found.select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected"
    )
