"""Pairs of similar items, found by shared hash bands and counted without listing them.

Items that share a band form a group. Groups with the same members are compared once.
Large groups are split into blocks, and each task compares two blocks, so neither memory
nor the number of rows follows the square of a group. A pair may share several bands; it
counts only in the first band it shares, which both items' bands tell without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarpit.llm.tables import parts, stored
from tarpit.operators.components import components

BLOCK_ITEMS = 1000
BLOCK_BYTES = 8 << 20

#: Given the payload rows of a cell, returns a test of row ``i`` against rows ``js``.
Matcher = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]


def cells_to_compare(items: DataFrame, folder: str) -> DataFrame:
    """``(node, cell, band, block, split)``: each item once for every cell it is compared in.

    A cell is a pair of blocks of one group; ``split`` says that they are two.
    """
    bands = items.select("node", "size", F.posexplode("bands").alias("band", "value"))
    groups = (
        bands.groupBy("band", "value")
        .agg(
            F.count("*").alias("n"),
            F.sum("size").alias("bytes"),
            F.bit_xor(F.xxhash64("node")).alias("members"),
            F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("members_again"),
        )
        .where("n > 1")
        .groupBy("n", "members", "members_again")
        .agg(F.min(F.struct("band", "value")).alias("group"), F.max("bytes").alias("bytes"))
        .select(
            "group.*",
            F.greatest(F.ceil(F.col("n") / BLOCK_ITEMS), F.ceil(F.col("bytes") / BLOCK_BYTES)).cast("int").alias("blocks"),
        )
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = bands.join(stored(groups, folder, "groups"), ["band", "value"]).select(
        "node", "band", "value", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return cells.select(
        "node", F.xxhash64("band", "value", low, high).alias("cell"), "band", "block", (low < high).alias("split")
    )


def count_links(items: DataFrame, attach: Callable[[DataFrame], DataFrame], matcher: Matcher, folder: str) -> DataFrame:
    """``(node, n_links, component)`` for every item that has a match.

    ``items``: ``node`` (a 16-byte id), ``copies`` (rows it stands for), ``size`` in
    bytes, ``bands`` (array of long, same length everywhere). ``attach`` adds the payload
    that ``matcher`` reads. ``n_links`` adds up the copies of all partners; ``component``
    is the smallest node that can be reached.
    """
    cells = stored(cells_to_compare(items, folder).join(items.select("node", "copies", "bands", "size"), "node"), folder, "cells")
    total = cells.agg(F.count("*"), F.sum("size")).first()
    lots = max(parts(total[0], BLOCK_ITEMS), parts(total[1], BLOCK_BYTES))
    found = stored(
        attach(cells.drop("size"))
        .groupBy(F.pmod(F.xxhash64("cell"), F.lit(lots)).alias("lot"))
        .applyInArrow(_compare(matcher), "node binary, n_links long, root binary"),
        folder,
        "found",
    )
    joined = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), folder)
    return found.groupBy("node").agg(F.sum("n_links").alias("n_links")).join(
        joined.withColumnRenamed("id", "node"), "node"
    )


def _compare(matcher: Matcher) -> Callable[[pa.Table], pa.Table]:
    def compare(table: pa.Table) -> pa.Table:
        cell = table.column("cell").to_numpy()
        ids = np.frombuffer(b"".join(table.column("node").to_pylist()), dtype=np.uint64).reshape(-1, 2)
        order = np.lexsort((ids[:, 1], ids[:, 0], cell))
        # The payload of a repeated row comes more than once.
        same = (cell[order][1:] == cell[order][:-1]) & (ids[order][1:] == ids[order][:-1]).all(axis=1)
        table = table.take(order[np.append(True, ~same)])
        n = table.num_rows
        cell, nodes = table.column("cell").to_numpy(), table.column("node")
        copies, block = table.column("copies").to_numpy(), table.column("block").to_numpy()
        band, split = table.column("band").to_numpy(), table.column("split").to_numpy(zero_copy_only=False)
        bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(n, -1)
        ends = np.searchsorted(cell, cell, side="right")
        matches = matcher(table)
        links, root = np.zeros(n, dtype=np.int64), np.arange(n)
        for i in np.flatnonzero(ends > np.arange(n) + 1):
            end, before = ends[i], band[i]
            new = ~(bands[i + 1 : end, :before] == bands[i, :before]).any(axis=1)
            if split[i]:
                new &= block[i + 1 : end] != block[i]
            js = np.flatnonzero(new) + i + 1
            if len(js):
                js = js[matches(i, js)]
            if len(js):
                links[i] += copies[js].sum()
                links[js] += copies[i]
                own = root[i:end]
                together = np.unique(root[np.append(js, i)])
                own[np.isin(own, together)] = together[0]
                root[together[0] : i][np.isin(root[together[0] : i], together)] = together[0]
        at = np.flatnonzero(links)
        return pa.table({"node": nodes.take(at), "n_links": pa.array(links[at]), "root": nodes.take(root[at])})

    return compare
