"""Mixing sources to target weights by repeating and dropping documents.

Method: Poisson replication. A source's repetition rate is its target share over its
actual share. Every document draws its number of copies from a Poisson distribution with
that mean, by inverting the distribution at a number hashed from the document and a seed.
No document depends on another, so the mix is the same for any partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarpit.llm.columns import uniform
from tarpit.llm.tables import lookup, new_run
from tarpit.operators.common import attach_totals
from tarpit.sources.tables import read_table

#: Larger rates are drawn as a sum of several Poisson numbers of at most this mean.
_MEAN_LIMIT = 32.0
#: Beyond so many copies the distribution's tail is below double precision.
_TAIL = 120


def mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    epochs: float = 1.0,
    seed: int = 1,
    copy_col: str = "copy",
) -> DataFrame:
    """The input rows, each as often as drawn, in random order.

    ``weights`` gives each source's share of the result, in any unit; sources it leaves
    out get none. Without it a source weighs the square root of its rows, which lifts
    small sources and holds back large ones. The expected size is ``epochs`` times the
    input. ``copy_col`` numbers the copies from 1; it replaces an input column of that
    name.

    A null source is a source of its own. Repeated rows draw the same number. Null texts
    are documents like others. An empty table gives an empty result.
    """
    folder = new_run(docs, "mixture")
    rates = lookup(_rates(docs.groupBy(F.struct(F.col(source_col).alias("source")).alias("source")).count(), weights, epochs), folder, "rates")
    kept = [F.col(f"`{name}`") for name in docs.columns if name.lower() != copy_col.lower()]
    keyed = docs.select(
        F.struct(F.col(source_col).alias("source")).alias("source"), F.xxhash64(id_col, text_col).alias("draw"), F.struct(*kept).alias("row")
    )
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")),
        F.lit(0),
        lambda total, k: total + F.size(F.filter("below", lambda p: p <= uniform(F.col("draw"), k, seed))),
    )
    drawn = keyed.join(rates, "source").withColumn("copies", copies).where("copies > 0")
    order = F.xxhash64(F.lit(seed), "draw", "copy")
    return (
        drawn.select("row", "draw", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("order", order)
        .repartition("order")
        .sortWithinPartitions("order")
        .select("row.*", F.col("copy").alias(copy_col))
    )


def _rates(sizes: DataFrame, weights: Mapping[str | None, float] | None, epochs: float) -> DataFrame:
    """Per source how many numbers to draw and their distribution function."""
    weighted = sizes.withColumn("weight", F.sqrt("count") if weights is None else _weight(weights))
    totals = weighted.agg(F.sum("count").alias("rows"), F.sum("weight").alias("weights"))
    rate = F.lit(float(epochs)) * F.col("weight") / F.col("weights") * F.col("rows") / F.col("count")
    rated = attach_totals(weighted, totals).where("weight > 0").select("source", rate.alias("rate"))
    rated = rated.withColumn("draws", F.ceil(F.col("rate") / _MEAN_LIMIT).cast("int")).withColumn("mean", F.col("rate") / F.col("draws"))
    first = F.exp(-F.col("mean"))
    below = F.aggregate(
        F.sequence(F.lit(1), F.lit(_TAIL)),
        F.struct(first.alias("p"), first.alias("sum"), F.array(first).alias("below")),
        lambda a, k: F.struct(
            (a["p"] * F.col("mean") / k).alias("p"),
            (a["sum"] + a["p"] * F.col("mean") / k).alias("sum"),
            F.concat(a["below"], F.array(a["sum"] + a["p"] * F.col("mean") / k)).alias("below"),
        ),
        lambda a: a["below"],
    )
    return rated.select("source", "rate", "draws", below.alias("below"))


def _weight(weights: Mapping[str | None, float]) -> Column:
    name = F.col("source.source")
    column = F.lit(0.0)
    for source, weight in weights.items():
        column = F.when(name.eqNullSafe(F.lit(source)), F.lit(float(weight))).otherwise(column)
    return column


def balanced_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents mixed so that a source weighs the square root of its size."""
    return mix(read_table(spark, sf_dir, "documents"))
