"""Training sequences of power-of-two lengths, none of which crosses documents.

Method: the token count of each document is written as a sum of powers of two, the largest
first, and the document is cut into pieces of these lengths. Every piece is a sequence of
its own. Sequences of equal length form a bucket, from which batches of one shape are drawn
without padding and without attention across documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarpit.llm.text import slices
from tarpit.llm.tokens import Runs, blocks, byte_vocabulary, vocabulary_file
from tarpit.sources.tables import read_table

#: Sequence ids of one bucket are a range of this size.
BUCKET_IDS = 1 << 59


def sequences(
    docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text", longest: int = 1024, end_id: int = 0
) -> DataFrame:
    """One row per sequence: ``id`` of its document, ``start``, ``length``, ``doc_tokens``,
    ``ids`` and ``sequence_id``.

    ``ids`` are little-endian unsigned 32-bit numbers; ``start`` counts the document's ids
    before them. ``doc_tokens`` includes the ``end_id`` that closes every document.
    ``longest`` is a power of two up to 2**15. Sequence ids are unique and ordered by
    length, so each bucket is one range of them.

    Null and empty texts are the end id alone. Repeated rows and null ids are documents
    like any other. An empty table gives an empty result. Nothing is shuffled: a text is
    tokenised where it is read, long ones block by block.
    """
    if longest not in (1 << bit for bit in range(16)):
        raise ValueError(f"longest must be a power of two up to 2**15, not {longest}")
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    powers = 2 ** np.arange(longest.bit_length() - 1, -1, -1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_vocabulary(vocabulary, specials=True)
        for part in (part for batch in batches for part in slices(batch, "text")):
            texts = [[i for block in blocks(text or "") for i in tokenizer.encode_text(block)] for text in part.column("text").to_pylist()]
            tokens = Runs.of(texts)
            ends = tokens.first[1:]
            ids = np.insert(tokens.values, ends, end_id).astype("<u4")
            sizes = np.diff(ends, prepend=0) + 1
            counts = np.where(powers == longest, sizes[:, None] // longest, sizes[:, None] // powers % 2)
            lengths = np.repeat(np.tile(powers, len(sizes)), counts.ravel())
            owner = np.repeat(np.arange(len(sizes)), counts.sum(axis=1))
            starts = np.cumsum(lengths) - lengths
            offsets = pa.py_buffer(np.append(starts, len(ids)).astype(np.int64) * 4)
            blobs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, offsets, pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(pa.array(owner)),
                    pa.array(starts - (np.cumsum(sizes) - sizes)[owner]),
                    pa.array(lengths),
                    pa.array(sizes[owner]),
                    blobs.cast(pa.binary()),
                ],
                names=["id", "start", "length", "doc_tokens", "ids"],
            )

    kind = named.schema["id"].dataType.simpleString()
    cuts = named.mapInArrow(cut, f"id {kind}, start long, length long, doc_tokens long, ids binary")
    bucket = F.log2("length").cast("long")
    return cuts.withColumn("sequence_id", bucket * BUCKET_IDS + F.monotonically_increasing_id())


def write_buckets(packed: DataFrame, folder: str) -> None:
    """Writes sequences into one subfolder per length, for loaders that batch by shape.

    Full-length sequences hold most of the tokens; rebalancing splits that bucket over
    many files and gathers the small ones. The folder must not exist yet.
    """
    packed.hint("rebalance", F.col("length")).write.partitionBy("length").parquet(folder)


def packed_corpus(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return sequences(docs, vocabulary_file("byte_bpe_50k.json", tokenizer_dir)).select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )
