"""Tokens of two vocabularies aligned over the same text, and how common each pairing is.

Method: minimal perfect hashing of distinct pairs. A first pass over the documents notes
which tokens overlap and in how many documents. Every distinct pair gets a number from a
minimal perfect hash; counts become dense vectors indexed by that number, which are added up
in a tree. The second pass aligns the documents again and looks the counts up. Pairs stored
by number tell a known pair from one that merely hashes like it.

What the second pass broadcasts is bounded: if there are more pairs than that, the most
common ones go there and the rest, which few documents hold, are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tarpit.llm.perfect_hash import PerfectHash
from tarpit.llm.tables import new_run, parts, stored
from tarpit.llm.text import mixed, slices
from tarpit.llm.tokens import Runs, byte_vocabulary, piece_vocabulary, pieces_of, vocabulary_file
from tarpit.sources.tables import read_table

#: Bytes of text aligned at once; the more, the fewer words are met again.
SLICE = 2 << 20
#: Pairs are dealt by their first token, so all partners of a token meet in one shard.
SHARDS = 16
#: Vectors added up in one task.
FAN_IN = 64
#: Pairs that a task of the first pass holds before it writes them out.
HELD_PAIRS = 1 << 20
#: Pairs that the second pass broadcasts, at about 25 bytes each.
LOOKUP_PAIRS = 1 << 21


@dataclass
class Aligned:
    """The texts of a slice as numbers of distinct pieces, and the tokens of these pieces.

    ``shared`` are the bytes, counted over all pieces, where tokens of both sides end.
    """

    texts: Runs
    a: Runs
    b: Runs
    ends_a: np.ndarray
    ends_b: np.ndarray
    shared: np.ndarray
    links: Runs

    def groups(self) -> tuple[pa.Array, np.ndarray]:
        """Per text its groups spelled out, and per piece their number."""
        to_a, to_b = (np.append(0, np.searchsorted(ends, self.shared, side="right")) for ends in (self.ends_a, self.ends_b))
        sides = (_joined(pa.array(side.values).cast(pa.large_string()), to, ",") for side, to in ((self.a, to_a), (self.b, to_b)))
        groups = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
        first = np.searchsorted(to_a, self.a.first)
        pieces = _joined(groups, first, ";")
        return _joined(pieces.take(pa.array(self.texts.values)), self.texts.first, ";"), np.diff(first)


def _joined(items: pa.Array, first: np.ndarray, mark: str) -> pa.Array:
    lists = pa.LargeListArray.from_arrays(pa.array(first, pa.int64()), items)
    return pc.binary_join(lists, pa.scalar(mark, pa.large_string()))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values, kind="stable")
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def aligned(texts: pa.Array, vocabulary_a: bytes, vocabulary_b: bytes) -> Aligned:
    """Aligns space + text; texts that either vocabulary changes have no pieces."""
    a, b = byte_vocabulary(vocabulary_a), piece_vocabulary(vocabulary_b)
    # Chosen between scalars: choosing between null and a slice of strings gives wrong strings in Arrow.
    space = pc.if_else(pc.equal(texts, ""), pa.scalar(None, texts.type), pa.scalar(" ", texts.type))
    pieces = pieces_of(pc.binary_join_element_wise(space, texts, pa.scalar("", texts.type)))
    tokens = [vocabulary.encode(pieces.distinct) for vocabulary in (a, b)]
    same = a.unchanged(pieces.distinct, tokens[0]) & b.unchanged(pieces.distinct, tokens[1])
    tokens_a, tokens_b = tokens if same.all() else (t.take(np.flatnonzero(same)) for t in tokens)
    ends_a, ends_b = np.cumsum(a.token_sizes[tokens_a.values]), np.cumsum(b.token_sizes[tokens_b.values])
    # Each stretch between neighbouring ends lies in one token of either side: one link.
    ends = np.sort(np.concatenate((ends_a, ends_b)), kind="stable")
    again = np.append(False, ends[1:] == ends[:-1])[: len(ends)]
    shared, ends = ends[again], ends[~again]
    pairs = tokens_a.values[np.searchsorted(ends_a, ends)] << 32 | tokens_b.values[np.searchsorted(ends_b, ends)]
    links = Runs(pairs, np.searchsorted(ends, np.append(0, ends_a)[tokens_a.first], side="right"))
    wrong = np.append(0, np.cumsum(~same[pieces.texts.values]))[pieces.texts.first]
    sizes = np.where(np.diff(wrong) > 0, 0, np.diff(pieces.texts.first))
    keep = np.repeat(np.diff(wrong) == 0, np.diff(pieces.texts.first))
    texts_kept = Runs((np.cumsum(same) - 1)[pieces.texts.values[keep]], np.append(0, np.cumsum(sizes)))
    return Aligned(texts_kept, tokens_a, tokens_b, ends_a, ends_b, shared, links)


def document_counts(part: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a slice and the number of its texts that hold each."""
    pairs, index = np.unique(part.links.values, return_inverse=True)
    n = max(1, len(part.a.first) - 1)
    owners = np.repeat(np.arange(len(part.texts.first) - 1), np.diff(part.texts.first))
    owner, piece = np.divmod(_distinct(owners * n + part.texts.values), n)
    held = Runs(index, part.links.first).take(piece)
    once = _distinct(np.repeat(owner, np.diff(held.first)) * max(1, len(pairs)) + held.values)
    counts = np.bincount(once % max(1, len(pairs)), minlength=len(pairs))
    return pairs[counts > 0], counts[counts > 0]


def _added(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
    return pairs[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _shard(pairs: np.ndarray) -> np.ndarray:
    return (mixed((pairs >> 32).astype(np.uint64) + np.uint64(1)) % np.uint64(SHARDS)).astype(np.int64)


def _numbers(blobs: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype=np.int64)


def _count_pass(vocabulary_a: bytes, vocabulary_b: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        shard = _shard(pairs)
        chosen = [(s, shard == s) for s in np.unique(shard).tolist()]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([s for s, _ in chosen], pa.int32()),
                pa.array([pairs[at].tobytes() for _, at in chosen], pa.binary()),
                pa.array([counts[at].tobytes() for _, at in chosen], pa.binary()),
            ],
            names=["shard", "pairs", "counts"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, dtype=np.int64),) * 2
        for part in (part for batch in batches for part in slices(batch, "text", size=SLICE)):
            new = document_counts(aligned(part.column("text"), vocabulary_a, vocabulary_b))
            held = _added(*(np.concatenate(both) for both in zip(held, new)))
            if len(held[0]) > HELD_PAIRS:
                yield rows(*held)
                held = (np.empty(0, dtype=np.int64),) * 2
        yield rows(*held)

    return count


def _in_rounds(vectors: DataFrame, fold: Callable[[pa.Table], np.ndarray], folder: str, name: str) -> DataFrame:
    """Folds the ``(shard, part, vector)`` rows of each shard, at most about ``FAN_IN`` at a time, into one."""
    most = vectors.groupBy("shard").count().agg(F.max("count")).first()[0] or 1

    def combine(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table(
            {"shard": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([key[1].as_py()], pa.int64()), "vector": pa.array([fold(table).tobytes()], pa.binary())}
        )

    turn = 0
    while turn == 0 or most > 1:
        most, turn = parts(most, FAN_IN), turn + 1
        branched = vectors.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(most)))
        vectors = stored(
            branched.groupBy("shard", "part").applyInArrow(combine, "shard int, part long, vector binary"), folder, f"{name}_{turn}"
        )
    return vectors


def count_pairs(docs: DataFrame, text_col: str, vocabulary_a: bytes, vocabulary_b: bytes, folder: str) -> DataFrame:
    """One row per shard: its perfect hash (``sizes``, ``places``) and, by number, ``pairs``,
    ``counts`` and whether a count is the highest of the pair's first token (``best``)."""
    counted = stored(
        docs.select(F.col(text_col).alias("text")).mapInArrow(_count_pass(vocabulary_a, vocabulary_b), "shard int, pairs binary, counts binary"),
        folder,
        "counted",
    ).withColumn("part", F.monotonically_increasing_id())
    distinct = _in_rounds(
        counted.select("shard", "part", F.col("pairs").alias("vector")), lambda t: _distinct(_numbers(t.column("vector"))), folder, "distinct"
    )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, blob in zip(batch.column("shard").to_pylist(), batch.column("vector").to_pylist()):
                keys = np.frombuffer(blob, dtype=np.int64)
                hashed = PerfectHash.of(keys)
                ordered = np.empty_like(keys)
                ordered[hashed.numbers(keys)] = keys
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([hashed.sizes], pa.list_(pa.int64())), pa.array([hashed.places]), pa.array([ordered.tobytes()])],
                    names=["shard", "sizes", "places", "pairs"],
                )

    hashes = stored(distinct.mapInArrow(number, "shard int, sizes array<long>, places binary, pairs binary"), folder, "hashes")

    def dense(key: tuple, table: pa.Table, hashed: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"shard": pa.array([], pa.int32()), "part": pa.array([], pa.int64()), "vector": pa.array([], pa.binary())})
        (sizes,), (places,) = (hashed.column(name).to_pylist() for name in ("sizes", "places"))
        numbering = PerfectHash(sizes, places)
        pairs, counts = _added(_numbers(table.column("pairs")), _numbers(table.column("counts")))
        vector = np.zeros(hashed.column("n")[0].as_py(), dtype=np.int64)
        vector[numbering.numbers(pairs)] = counts
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([key[1].as_py()], pa.int64()), "vector": pa.array([vector.tobytes()])})

    branches = parts(counted.groupBy("shard").count().agg(F.max("count")).first()[0], FAN_IN)
    branched = counted.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(branches)))
    offered = hashes.select(
        "shard",
        "sizes",
        "places",
        (F.octet_length("pairs") / 8).cast("long").alias("n"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(branches - 1).cast("long"))).alias("part"),
    )
    vectors = (
        branched.groupBy("shard", "part")
        .cogroup(offered.groupBy("shard", "part"))
        .applyInArrow(dense, "shard int, part long, vector binary")
    )
    sums = _in_rounds(
        stored(vectors, folder, "vectors"), lambda t: np.sum([np.frombuffer(v, dtype=np.int64) for v in t.column("vector").to_pylist()], axis=0), folder, "sums"
    )

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = []
            for pairs, counts in zip(batch.column("pairs").to_pylist(), batch.column("counts").to_pylist()):
                counts, tokens = np.frombuffer(counts, dtype=np.int64), np.frombuffer(pairs, dtype=np.int64) >> 32
                names, index = np.unique(tokens, return_inverse=True)
                most = np.zeros(len(names), dtype=np.int64)
                np.maximum.at(most, index, counts)
                best.append((counts == most[index]).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.binary())], names=[*batch.schema.names, "best"])

    joined = hashes.join(sums.select("shard", F.col("vector").alias("counts")), "shard")
    return stored(joined.mapInArrow(mark, T.StructType([*joined.schema, T.StructField("best", T.BinaryType())])), folder, "pair_counts")


class PairTable:
    """Counts of pairs, looked up by their numbers and checked against the pairs themselves."""

    def __init__(self, shards: dict[int, tuple]):
        self._shards = {
            shard: (PerfectHash(sizes, places), np.frombuffer(pairs, np.int64), np.frombuffer(counts, np.int64), np.frombuffer(best, bool))
            for shard, (sizes, places, pairs, counts, best) in shards.items()
        }

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts, whether they are their first token's highest, and which pairs are known."""
        counts, best, known = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool), np.zeros(len(pairs), bool)
        owner = _shard(pairs)
        for shard, (numbering, stored_pairs, stored_counts, stored_best) in self._shards.items():
            at = np.flatnonzero(owner == shard)
            number = numbering.numbers(pairs[at])
            same = (number >= 0) & (stored_pairs[number] == pairs[at]) if len(stored_pairs) else number >= 0
            at, number = at[same], number[same]
            counts[at], best[at], known[at] = stored_counts[number], stored_best[number], True
        return counts, best, known


def _common(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The shards' tables with only the pairs that ``least`` documents hold, numbered anew."""
    for batch in batches:
        for row in batch.to_pylist():
            pairs, counts, best = (np.frombuffer(row[name], kind) for name, kind in (("pairs", np.int64), ("counts", np.int64), ("best", bool)))
            at = np.flatnonzero(counts >= least)
            hashed = PerfectHash.of(pairs[at])
            order = at[np.argsort(hashed.numbers(pairs[at]))]
            row |= {"sizes": hashed.sizes, "places": hashed.places, "pairs": pairs[order].tobytes(), "counts": counts[order].tobytes(), "best": best[order].tobytes()}
            yield pa.RecordBatch.from_pylist([row], schema=batch.schema)


def _rows(batches: Iterator[pa.RecordBatch], below: int) -> Iterator[pa.RecordBatch]:
    """The pairs that fewer than ``below`` documents hold, one row each."""
    for batch in batches:
        for row in batch.to_pylist():
            pairs, counts, best = (np.frombuffer(row[name], kind) for name, kind in (("pairs", np.int64), ("counts", np.int64), ("best", bool)))
            at = counts < below
            yield pa.RecordBatch.from_arrays([pa.array(pairs[at]), pa.array(counts[at]), pa.array(best[at].astype(np.int64))], names=["pair", "count", "best"])


def _least_common(table: DataFrame, lookup_pairs: int) -> int:
    """The smallest power of two such that at most ``lookup_pairs`` pairs have that count."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _numbers(batch.column("counts"))
            yield pa.RecordBatch.from_arrays([pa.array([int((counts >= 1 << bit).sum()) for bit in range(63)])], names=["n"]).append_column(
                "bit", pa.array(range(63))
            )

    found = table.select("counts").mapInArrow(sizes, "n long, bit long").groupBy("bit").agg(F.sum("n").alias("n")).collect()
    return min((1 << r.bit for r in found if r.n <= lookup_pairs), default=1)


def align_tokens(docs: DataFrame, vocabulary_a: bytes, vocabulary_b: bytes, text_col: str = "text", lookup_pairs: int = LOOKUP_PAIRS) -> DataFrame:
    """One row per input row: ``row`` (the input row as a struct), ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links``, ``groups``, ``n_best`` and ``count_sum``.

    Both vocabularies encode a space and the text. Where tokens of both end at the same
    byte a group ends; ``groups`` spells them as ``a1,a2|b1;a3|b2,b3``. A link is a pair of
    tokens whose bytes overlap, and its count is the number of rows that hold such a pair.
    ``count_sum`` adds up the counts of all links, ``n_best`` counts the links that are the
    most common ones of their first token, ties included.

    Null and empty texts, and texts that a vocabulary can't spell byte for byte, have no
    tokens: all numbers are 0 and ``groups`` is empty. Repeated rows count as rows of their
    own. Long texts are aligned word by word. An empty table gives an empty result.
    """
    folder = new_run(docs, "token-pairs")
    table = count_pairs(docs, text_col, vocabulary_a, vocabulary_b, folder)
    least = _least_common(table, lookup_pairs)
    common = table if least == 1 else table.mapInArrow(lambda batches: _common(batches, least), table.schema)
    lookup = docs.sparkSession.sparkContext.broadcast(
        {r.shard: (r.sizes, bytes(r.places), bytes(r.pairs), bytes(r.counts), bytes(r.best)) for r in common.collect()}
    )
    packed = docs.select(F.struct("*").alias("row"))
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    schema = T.StructType(
        [
            packed.schema["row"],
            *(T.StructField(name, T.LongType()) for name in numbers),
            T.StructField("groups", T.StringType()),
            T.StructField("rest", T.ArrayType(T.LongType())),
        ]
    )
    names = to_arrow_schema(schema).names

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_pairs = PairTable(lookup.value)
        for part in (part for batch in batches for part in slices(batch, "row", text_col, SLICE)):
            found = aligned(part.column("row").field(text_col), vocabulary_a, vocabulary_b)
            counts, best, known = known_pairs.look_up(found.links.values)
            spelled, n_groups = found.groups()
            pieces, first = found.texts.values, found.texts.first

            def total(per_piece: np.ndarray) -> pa.Array:
                return pa.array(np.diff(np.append(0, np.cumsum(per_piece[pieces], dtype=np.int64))[first]))

            def over_links(values: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[found.links.first])

            missing = Runs(found.links.values[~known], np.append(0, np.cumsum(over_links(~known)))).take(pieces)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("row"),
                    total(np.diff(found.a.first)),
                    total(np.diff(found.b.first)),
                    total(n_groups),
                    total(np.diff(found.links.first)),
                    total(over_links(best)),
                    total(over_links(counts)),
                    spelled.cast(pa.string()),
                    pa.ListArray.from_arrays(pa.array(missing.first[first], pa.int32()), pa.array(missing.values, pa.int64())),
                ],
                names=names,
            )

    result = packed.mapInArrow(look_up, schema)
    if least > 1:
        rare = table.mapInArrow(lambda batches: _rows(batches, least), "pair long, count long, best long")
        result = stored(result, folder, "looked_up").withColumn("number", F.monotonically_increasing_id())
        result = stored(result, folder, "numbered")
        sums = (
            result.select("number", F.explode("rest").alias("pair"))
            .join(stored(rare, folder, "rare"), "pair")
            .groupBy("number")
            .agg(F.sum("best").alias("more_best"), F.sum("count").alias("more"))
        )
        result = (
            result.join(sums, "number", "left")
            .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0)))
        )
    return result.select("row", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")


def aligned_corpus(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document how its tokens in two vocabularies pair up, with a digest of the groups."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    vocabularies = (vocabulary_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return align_tokens(docs, *vocabularies).select(
        F.col("row.doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256")
    )
