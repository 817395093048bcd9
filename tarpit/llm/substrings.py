"""Removal of word passages that occur more than once in a corpus.

Method: fixed-block anchors. A passage of ``width`` words always contains one whole
block of ``(width + 1) // 2`` words whose start is a multiple of that length, so it is
enough to index those non-overlapping blocks and to probe the index with every rolling
window of the same length. Around each hit the passage is extended: the full-width
windows that touch a hit are compared, and runs of repeated windows are the maximal
exact repeats.

Documents are dealt into buckets of about ``BUCKET_BYTES``. Only hashes travel: each
bucket sends every distinct hash once, to the group that owns the hash, and gets back
those found elsewhere. A passage that a third of all documents share therefore costs
one entry per bucket, never a pair of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarpit.llm.tables import document_key, parts
from tarpit.llm.text import Words, words_of
from tarpit.sources.tables import read_table

BUCKET_BYTES = 2 << 20
#: Text behind one group of hashes: about half a million words.
GROUP_BYTES = 3 << 20

_MARKS = "part int, bucket int, hashes binary, flags binary"
_FOUND = "bucket int, part int, hashes binary"
_ANCHOR, _TWICE = 1, 2

#: Block hashes need 32 bits beside the group number, since a chance hit is sorted out
#: by the full window; windows decide, so they carry 96.
_BLOCK = np.dtype([("a", "<u4")])
_WINDOW = np.dtype([("a", "<u8"), ("b", "<u4")])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 35) -> DataFrame:
    """Removes every word that lies in a run of ``width`` words found anywhere else.

    Returns one row per input row: ``row`` (the input row as a struct), ``n_words``,
    ``n_removed`` and ``kept`` (the remaining words joined by one space). All copies of
    a passage go, the first included, and windows are judged on the input text.

    A null or empty text has no words and an empty ``kept``; texts shorter than
    ``width`` words stay whole. Repeated rows are separate texts, so they remove each
    other's passages. An empty table gives an empty result. Ids may be null or repeat.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0]
    buckets, groups = parts(size, BUCKET_BYTES), parts(size, GROUP_BYTES)
    dealt = docs.select(
        F.pmod(F.xxhash64(document_key(id_col, text_col)), F.lit(buckets)).cast("int").alias("bucket"),
        F.struct("*").alias("row"),
    )
    block = (width + 1) // 2
    by_bucket = dealt.groupBy("bucket")

    def texts(table: pa.Table) -> pa.Array:
        return _column(table, "row").field(text_col)

    def send_blocks(key: tuple, table: pa.Table) -> pa.Table:
        return _send(_block_hashes(words_of(texts(table)), block, groups), key[0].as_py(), groups)

    def send_windows(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        words = words_of(texts(table)) if table.num_rows else None
        if words is None or not found.num_rows:
            return _marks_table([])
        starts, values, owner, _ = _block_hashes(words, block, groups)
        hit = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        hit[starts + 1] = _among(values, owner, found, _BLOCK)
        hit = np.cumsum(hit)
        at, values, owner, flags = _window_hashes(words, width, groups)
        near = hit[at + width - block + 1] > hit[at]
        return _send((at[near], values[near], owner[near], flags[near]), key[0].as_py(), groups)

    def remove(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return out.empty_table()
        column = texts(table)
        words = words_of(column)
        cover = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        if found.num_rows:
            at, values, owner, _ = _window_hashes(words, width, groups)
            at = at[_among(values, owner, found, _WINDOW)]
            np.add.at(cover, at, 1)
            np.add.at(cover, at + width, -1)
        gone = np.cumsum(cover)[:-1] > 0
        before = np.concatenate(([0], np.cumsum(gone)))
        removed = before[words.first[1:]] - before[words.first[:-1]]
        kept = [
            " ".join(_remaining(text, gone[a:b] if n else None))
            for text, a, b, n in zip(column.to_pylist(), words.first[:-1], words.first[1:], removed)
        ]
        return pa.table(
            [table.column("row"), pa.array(np.diff(words.first)), pa.array(removed.astype(np.int64)), pa.array(kept, pa.string())],
            names=out.names,
        )

    result = T.StructType(
        [dealt.schema["row"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())]
    )
    out = _arrow_schema(result)
    blocks = by_bucket.applyInArrow(send_blocks, _MARKS)
    found_blocks = blocks.groupBy("part").applyInArrow(_found_again(_BLOCK, anchored=True), _FOUND)
    windows = by_bucket.cogroup(found_blocks.groupBy("bucket")).applyInArrow(send_windows, _MARKS)
    found_windows = windows.groupBy("part").applyInArrow(_found_again(_WINDOW, anchored=False), _FOUND)
    return by_bucket.cogroup(found_windows.groupBy("bucket")).applyInArrow(remove, result)


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name).combine_chunks()
    return column.chunk(0) if isinstance(column, pa.ChunkedArray) else column


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _remaining(text: str | None, gone: np.ndarray | None) -> Iterator[str] | list[str]:
    words = [w.decode() for w in (text or "").encode().split()]
    return words if gone is None else [w for w, g in zip(words, gone.tolist()) if not g]


def _block_hashes(words: Words, block: int, groups: int) -> tuple[np.ndarray, ...]:
    """Start, value, owning group and flags of every rolling window of a block's length."""
    starts, hashes = words.windows(block)
    values = np.empty(len(hashes), dtype=_BLOCK)
    values["a"] = hashes >> np.uint64(32)
    within = starts - words.first[words.text_of(starts)]
    return starts, values, (hashes % np.uint64(groups)).astype(np.int32), np.where(within % block == 0, _ANCHOR, 0).astype(np.uint8)


def _window_hashes(words: Words, width: int, groups: int) -> tuple[np.ndarray, ...]:
    starts, hashes = words.windows(width)
    values = np.empty(len(hashes), dtype=_WINDOW)
    values["a"] = hashes
    values["b"] = words.windows(width, again=True)[1] >> np.uint64(32)
    return starts, values, (hashes % np.uint64(groups)).astype(np.int32), np.zeros(len(hashes), dtype=np.uint8)


def _runs(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by owner and value, and where each distinct pair starts in it."""
    keys = [owner, *(values[name] for name in values.dtype.names)]
    if len(keys) == 2:
        order = np.argsort((owner.astype(np.uint64) << np.uint64(32)) | values["a"])
    else:
        order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for k in keys:
        k = k[order]
        new[1:] |= k[1:] != k[:-1]
    return order, np.flatnonzero(new)


def _send(marks: tuple[np.ndarray, ...], bucket: int, groups: int) -> pa.Table:
    """One row per owning group with the bucket's distinct hashes."""
    _, values, owner, flags = marks
    if not len(values):
        return _marks_table([])
    order, first = _runs(owner, values)
    many = np.diff(np.append(first, len(order))) > 1
    flags = np.bitwise_or.reduceat(flags[order], first) | np.where(many, _TWICE, 0).astype(np.uint8)
    values, owner = values[order[first]], owner[order[first]]
    cuts = np.flatnonzero(np.diff(owner, prepend=-1))
    return _marks_table(
        [(int(owner[a]), bucket, values[a:b].tobytes(), flags[a:b].tobytes()) for a, b in zip(cuts, np.append(cuts[1:], len(owner)))]
    )


def _marks_table(rows: list[tuple]) -> pa.Table:
    kinds = (("part", pa.int32()), ("bucket", pa.int32()), ("hashes", pa.binary()), ("flags", pa.binary()))
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds)})


def _found_again(kind: np.dtype, anchored: bool) -> Callable[[tuple, pa.Table], pa.Table]:
    """For each bucket the hashes that occur at another place too; with ``anchored``
    only those that start an indexed block somewhere."""

    def found(key: tuple, table: pa.Table) -> pa.Table:
        blobs = table.column("hashes").to_pylist()
        values = np.frombuffer(b"".join(blobs), dtype=kind)
        flags = np.frombuffer(b"".join(table.column("flags").to_pylist()), dtype=np.uint8)
        order, first = _runs(np.zeros(len(values), dtype=np.int32), values)
        count = np.diff(np.append(first, len(order)))
        joint = np.bitwise_or.reduceat(flags[order], first)
        good = (count > 1) | (joint & _TWICE > 0)
        if anchored:
            good &= joint & _ANCHOR > 0
        keep = np.zeros(len(values), dtype=bool)
        keep[order] = np.repeat(good, count)
        ends = np.cumsum([len(b) // kind.itemsize for b in blobs])
        rows = []
        for bucket, a, b in zip(table.column("bucket").to_pylist(), np.append([0], ends[:-1]), ends):
            if keep[a:b].any():
                rows.append((bucket, values[a:b][keep[a:b]].tobytes()))
        return pa.table(
            {
                "bucket": pa.array([r[0] for r in rows], pa.int32()),
                "part": pa.array([key[0].as_py()] * len(rows), pa.int32()),
                "hashes": pa.array([r[1] for r in rows], pa.binary()),
            }
        )

    return found


def _among(values: np.ndarray, owner: np.ndarray, found: pa.Table, kind: np.dtype) -> np.ndarray:
    """Which hashes are in the answers of their owning groups."""
    blobs = found.column("hashes").to_pylist()
    known = np.frombuffer(b"".join(blobs), dtype=kind)
    groups = np.repeat(np.array(found.column("part").to_pylist(), dtype=np.int32), [len(b) // kind.itemsize for b in blobs])
    order, first = _runs(np.concatenate((groups, owner)), np.concatenate((known, values)))
    count = np.diff(np.append(first, len(order)))
    has = np.logical_or.reduceat(order < len(known), first)
    hit = np.zeros(len(order), dtype=bool)
    hit[order] = np.repeat(has, count)
    return hit[len(known) :]


def corpus_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its words, how many repeated passages took, and a digest of the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
