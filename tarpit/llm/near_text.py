"""Near-duplicate documents: all pairs with a high Jaccard similarity of word shingles.

Method: MinHash with banding. Each band hashes a document to a few minimum hashes; two
documents meet when they agree on a whole band. Bands are as long as the target recall at
the threshold allows. Documents that meet are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarpit.llm.links import count_links
from tarpit.llm.tables import document_key, new_run, stored
from tarpit.llm.text import Words, mixed, slices, words_of
from tarpit.sources.tables import read_table

TREES, DEPTH = 20, 6


def prefix_length(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest shared prefix that still finds pairs at ``threshold`` with ``recall``."""
    for length in range(depth, 0, -1):
        if 1 - (1 - threshold**length) ** trees >= recall:
            return length
    raise ValueError(f"{trees} trees can't reach recall {recall} at similarity {threshold}")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """One row per input row: ``key``, ``n_links`` and the ``group`` it belongs to.

    ``key`` holds the document's id and a hash of its text. ``n_links`` counts the other
    rows whose set of word shingles has a Jaccard similarity of at least ``threshold``.
    ``group`` is the smallest key that can be reached over such links.

    A text shorter than a shingle is one shingle. Null texts and texts without words
    link with nothing. Repeated rows and exact copies link with each other; they are
    compared as one text. An empty table gives an empty result.
    """
    folder = new_run(docs, "near-duplicates")
    length = prefix_length(threshold, recall)
    texts = docs.select(document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    signed = stored(
        texts.select("key", "text", F.octet_length("text").alias("size")).mapInArrow(
            lambda batches: _sign(batches, shingle, length), _signed_schema(texts)
        ),
        folder,
        "signed",
    )
    nodes = stored(
        signed.where("node is not null")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.min("key").alias("least"), F.max("size").alias("size"), F.first("bands").alias("bands")),
        folder,
        "nodes",
    )

    def attach(cells: DataFrame) -> DataFrame:
        keys = cells.select("node").distinct().join(nodes.select("node", F.col("least").alias("key")), "node")
        return cells.join(texts.join(keys, "key").select("node", "text"), "node")

    links = stored(count_links(nodes, attach, lambda table: _overlap(table, shingle, threshold), folder), folder, "links")
    placed = nodes.join(links, "node", "left").select(
        "node", "least", "copies", F.coalesce("component", "node").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    groups = placed.groupBy("component").agg(F.min("least").alias("group"))
    by_node = placed.join(groups, "component").select("node", "group", (F.col("n_links") + F.col("copies") - 1).alias("n_links"))
    return signed.join(stored(by_node, folder, "by_node"), "node", "left").select(
        "key", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("group", "key").alias("group")
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows without near-duplicates: of each group the smallest id stays.

    Rows without words all stay, but a repeated row stays once.
    """
    keep = near_duplicates(docs, id_col, text_col).where(F.col("key") == F.col("group")).select("key").distinct()
    keyed = docs.select(document_key(id_col, text_col).alias("key"), F.struct("*").alias("row"))
    return keyed.join(keep, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def _signed_schema(texts: DataFrame) -> T.StructType:
    return texts.select("key").schema.add("size", T.LongType()).add("node", T.BinaryType()).add("bands", T.ArrayType(T.LongType()))


def _shingles(words: Words, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in one array, and where each text's begin."""
    starts, hashes = words.windows(shingle)
    owner = words.text_of(starts)
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < shingle))
    owner = np.concatenate((owner, short))
    hashes = np.concatenate((hashes, words.spans(words.first[short], words.first[short + 1])))
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(sizes) + 1))


def _sign(batches: Iterator[pa.RecordBatch], shingle: int, length: int) -> Iterator[pa.RecordBatch]:
    """Adds each text's identity and, per tree, the hash of its minimum-hash prefix."""
    seeds = mixed(np.arange(1, 2 * TREES * length + 1, dtype=np.uint64))
    scale = (seeds[::2] | np.uint64(1)).astype(np.uint32)
    shift = seeds[1::2].astype(np.uint32)
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(part.column("text"))
            some = np.flatnonzero(np.diff(words.first))
            hashes, first = _shingles_with_repeats(words, shingle)
            bands = np.zeros((len(some), TREES), dtype=np.uint64)
            for tree in range(TREES if len(some) else 0):
                for k in range(tree * length, (tree + 1) * length):
                    least = np.minimum.reduceat(hashes * scale[k] + shift[k], first[some])
                    bands[:, tree] = mixed(bands[:, tree] ^ (least.astype(np.uint64) + np.uint64(k + 1)))
            a = words.spans(words.first[some], words.first[some + 1])
            b = words.spans(words.first[some], words.first[some + 1], again=True)
            node = np.full(part.num_rows, None, dtype=object)
            node[some] = [x.tobytes() for x in np.stack((a, b), axis=1)]
            every = np.full(part.num_rows, None, dtype=object)
            every[some] = list(bands.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("size").cast(pa.int64()), pa.array(node, pa.binary()), pa.array(every, pa.list_(pa.int64()))],
                names=["key", "size", "node", "bands"],
            )


def _shingles_with_repeats(words: Words, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """32-bit shingle hashes in text order; repeats don't change a minimum."""
    sizes = np.diff(words.first)
    starts = np.arange(len(words.hashes))
    left = np.repeat(words.first[1:], sizes) - starts
    use = (left >= shingle) | ((starts == np.repeat(words.first[:-1], sizes)) & (left > 0))
    starts, left = starts[use], left[use]
    hashes = words.spans(starts, starts + np.minimum(left, shingle))
    return (hashes >> np.uint64(32)).astype(np.uint32), np.searchsorted(starts, words.first)


def _overlap(table: pa.Table, shingle: int, threshold: float):
    """Exact Jaccard similarity of one text with others, by marking its shingles."""
    words = words_of(table.column("text").combine_chunks())
    hashes, first = _shingles(words, shingle)
    sizes = np.diff(first)
    names, index = np.unique(hashes, return_inverse=True)
    marked = np.zeros(len(names), dtype=np.int32)

    def matches(i: int, js: np.ndarray) -> np.ndarray:
        near = np.minimum(sizes[js], sizes[i]) >= threshold * np.maximum(sizes[js], sizes[i])
        shared = np.zeros(len(js), dtype=np.int64)
        own = index[first[i] : first[i + 1]]
        marked[own] = 1
        if near.sum() * 4 > js[-1] - i:
            stretch = index[first[i] : first[js[-1] + 1]]
            shared = np.add.reduceat(marked[stretch], first[i : js[-1] + 1] - first[i])[js - i].astype(np.int64)
        else:
            for k in np.flatnonzero(near):
                shared[k] = marked[index[first[js[k]] : first[js[k] + 1]]].sum()
        marked[own] = 0
        return near & (shared >= threshold * (sizes[js] + sizes[i] - shared) - 1e-9)

    return matches


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the group of near-duplicates it belongs to and its direct links."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select(
        F.col("key.id").alias("doc_id"), F.col("group.id").alias("group_id"), "n_links", (F.col("key") == F.col("group")).alias("kept")
    )
