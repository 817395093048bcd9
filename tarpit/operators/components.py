"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarpit.sources.tables import stored


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``(id, component)`` for every id in ``edges(a, b)``: the smallest id it can reach.

    Alternating large-star and small-star steps: each step links a node's neighbours to
    the smallest of them, which shortens chains geometrically. Every step is two
    aggregates and joins, so a node with very many neighbours is never gathered in one
    place. The loop ends when a step leaves the table as it was.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        folder,
        "links_0",
    )
    mark, turn = _mark(links), 0
    while mark[0]:
        turn += 1
        links = stored(_small_star(_large_star(links)), folder, f"links_{turn}")
        now = _mark(links)
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _mark(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
