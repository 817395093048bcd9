"""Near-duplicate embedding vectors by cosine similarity.

Method: randomised-rotation binary codes. Each unit vector is rotated at random and stored
as its signs, one correction factor and the rotated vector rounded to 16 levels. The signs of
one vector times the levels of another, divided by the factor, estimate their inner product
without bias and with a known spread, by counting bits. Signs of further rotations serve as
bands that bring similar vectors together. There the estimate's confidence bound rules most
pairs out, and only those that remain are recomputed from the vectors in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarpit.llm.links import count_links
from tarpit.llm.tables import new_run, stored
from tarpit.sources.tables import read_table

#: Standard deviations by which an estimate must fall short before a pair is ruled out.
CONFIDENCE = 5.0
#: Least signs in a code. Vectors with fewer components are rotated several times.
CODE_BITS = 64
#: Bits of a rounded component.
LEVEL_BITS = 4


def code_shape(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits in a band, so that unrelated vectors rarely meet, and the bands that reach
    ``recall`` for pairs at ``threshold``."""
    bits = max(8, math.ceil(math.log2(max(rows, 1))) + 4)
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - together))


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95, recall: float = 0.995
) -> DataFrame:
    """One row per input row: ``id``, ``n_links`` and ``component``.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``;
    ``component`` is the smallest id reachable over such links. No pair below the
    threshold links; pairs exactly at it are found with ``recall``, closer ones more
    often.

    Null, empty and zero vectors and those with a null, NaN or infinite component link
    with nothing, nor do vectors of different length. Equal vectors are compared as one
    and all link with each other. An empty table gives an empty result.
    """
    folder = new_run(vectors, "near-vectors")
    bits, bands = code_shape(vectors.count(), threshold, recall)
    named = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    coded = stored(
        named.mapInArrow(
            lambda batches: _encode(batches, bits, bands),
            f"id {named.schema['id'].dataType.simpleString()}, node binary, bands array<bigint>, code binary, vector array<double>",
        ),
        folder,
        "coded",
    )
    nodes = stored(
        coded.where("node is not null")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.min("id").alias("least"), F.first(F.struct("bands", "code", "vector")).alias("first"))
        .select("node", "copies", "least", "first.*")
        .withColumn("size", F.size("vector").cast("long") * 8),
        folder,
        "nodes",
    )
    links = count_links(
        nodes,
        lambda cells: cells.join(nodes.select("node", "code", "vector"), "node"),
        lambda table: _cosine(table, threshold),
        folder,
    )
    placed = nodes.join(stored(links, folder, "links"), "node", "left").select(
        "node", "least", "copies", F.coalesce("component", "node").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    least = placed.groupBy("component").agg(F.min("least").alias("group"))
    by_node = placed.join(least, "component").select("node", "group", (F.col("n_links") + F.col("copies") - 1).alias("n_links"))
    return coded.select("id", "node").join(stored(by_node, folder, "by_node"), "node", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("group", "id").alias("component")
    )


@lru_cache(maxsize=4)
def _rotations(size: int, bits: int) -> np.ndarray:
    """Random orthogonal matrices side by side, enough for ``bits`` signs."""
    source = np.random.default_rng(20_240_607)
    turns = [np.linalg.qr(source.standard_normal((size, size)))[0] for _ in range(math.ceil(bits / size))]
    return np.concatenate(turns, axis=1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _encode(batches: Iterator[pa.RecordBatch], bits: int, bands: int) -> Iterator[pa.RecordBatch]:
    """Adds each vector's identity, bands and code, and scales it to length 1."""
    powers = np.int64(1) << np.arange(bits, dtype=np.int64)
    for batch in batches:
        vectors = [None if v is None else np.array(v, dtype=np.float64) for v in batch.column("vector").to_pylist()]
        good = [v is not None and len(v) > 0 and bool(np.isfinite(v).all()) and bool(v.any()) for v in vectors]
        nodes, values, codes, units = ([None] * len(vectors) for _ in range(4))
        for size in {len(v) for v, ok in zip(vectors, good) if ok}:
            at = [i for i, (v, ok) in enumerate(zip(vectors, good)) if ok and len(v) == size]
            unit = _unit(np.stack([vectors[i] for i in at]))
            length = _code_length(size)
            rotated = unit @ _rotations(size, length + bits * bands)
            signs = rotated[:, length : length + bits * bands] >= 0
            band = signs.reshape(len(at), bands, bits) @ powers ^ (size << bits)
            for i, *parts in zip(at, band, _codes(rotated[:, :length]), unit):
                nodes[i] = _name(vectors[i])
                values[i], codes[i], units[i] = parts
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"), pa.array(nodes, pa.binary()), pa.array(values, pa.list_(pa.int64())),
                pa.array(codes, pa.binary()), pa.array(units, pa.list_(pa.float64())),
            ],
            names=["id", "node", "bands", "code", "vector"],
        )


def _name(vector: np.ndarray) -> bytes:
    return blake2b((vector + 0.0).tobytes(), digest_size=16).digest()


def _code_length(size: int) -> int:
    """Signs in the code of a vector: whole rotations, ``CODE_BITS`` or more."""
    return size * math.ceil(CODE_BITS / size)


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words, filled up with zeros."""
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(np.uint64)


def _codes(rotated: np.ndarray) -> list[bytes]:
    """Per vector: signs, the bits of its levels, then factor, lowest level, step and sum of levels."""
    low = rotated.min(axis=1, keepdims=True)
    step = np.maximum((rotated.max(axis=1, keepdims=True) - low) / ((1 << LEVEL_BITS) - 1), 1e-12)
    # Rounding up or down by a fixed random share keeps the estimate without bias.
    shares = np.random.default_rng(7).random(rotated.shape[1])
    levels = np.minimum(np.floor((rotated - low) / step + shares), (1 << LEVEL_BITS) - 1).astype(np.uint8)
    words = np.concatenate([_words(rotated >= 0), *(_words(levels >> k & 1) for k in range(LEVEL_BITS))], axis=1)
    numbers = np.stack((np.abs(rotated).sum(axis=1), low[:, 0], step[:, 0], levels.sum(axis=1, dtype=np.float64)), axis=1)
    return [row.tobytes() for row in np.concatenate((words, numbers.view(np.uint64)), axis=1)]


def _cosine(table: pa.Table, threshold: float):
    """Vectors of one length at a time; those of different length never share a cell."""
    sizes = pc.list_value_length(table.column("vector")).to_numpy()
    place = np.zeros(len(sizes), dtype=np.int64)
    by_size = {}
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        place[at] = np.arange(len(at))
        own = table.select(["code", "vector"]).take(at).combine_chunks()
        by_size[size] = _cosine_of(
            np.frombuffer(b"".join(own.column("code").to_pylist()), dtype=np.uint64).reshape(len(at), -1),
            own.column("vector").combine_chunks().flatten().to_numpy().reshape(len(at), size),
            threshold,
        )
    return lambda i, js: by_size[sizes[i]](place[i], place[js])


def _cosine_of(codes: np.ndarray, units: np.ndarray, threshold: float):
    size = units.shape[1]
    length = _code_length(size)
    width = -(-length // 64)
    signs = np.ascontiguousarray(codes[:, :width])
    levels = codes[:, width:-4].reshape(len(codes), LEVEL_BITS, width, 1)
    weights = np.repeat(np.float32(2) ** np.arange(LEVEL_BITS, dtype=np.float32), width)
    factor, low, step, total = np.ascontiguousarray(codes[:, -4:]).view(np.float64).T
    balance = 2.0 * np.bitwise_count(signs).sum(axis=1, dtype=np.int64) - length
    share = np.minimum(factor * math.sqrt(size) / length, 1)
    # Only the part of a vector at right angles to the other one scatters the estimate.
    scatter = np.sqrt((1 - threshold**2) * (1 - share**2) / max(1, length - length // size)) / share
    least = (threshold - CONFIDENCE * scatter - 1e-9) * factor
    rounding = CONFIDENCE * math.sqrt(length) / 2 * step
    # A match needs low * balance + step * (2 * weighted - total) >= least - rounding. Solved for
    # the weighted bit count, that is a sum of other vectors' numbers times this one's.
    others = np.stack((least, balance, np.ones(len(codes))), axis=1)
    own = np.stack((np.ones(len(codes)), -low, step * total - rounding), axis=1) / (2 * step[:, None])

    def matches(i: int, js: np.ndarray) -> np.ndarray:
        counts = np.bitwise_count(signs[js].T & levels[i]).reshape(len(weights), len(js))
        result = weights @ counts.astype(np.float32) >= others[js] @ own[i]
        near = np.flatnonzero(result)
        if len(near):
            result[near] = units[js[near]] @ units[i] >= threshold
        return result

    return matches


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per embedding vector its direct links and the group of near-duplicates it is in."""
    found = near_vectors(read_table(spark, sf_dir, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )
