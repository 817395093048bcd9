"""Exact quantiles without gathering a series into one task.

Spark's ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and the final merge of a group runs in one task. Here a
quantile is found by rank instead:

1. rows collapse to one per (group, distinct value) with its multiplicity
   (map-side combined, so a value repeated by a third of the rows is one row);
2. cumulative counts over the distinct values are computed per equi-depth
   value bucket and offset by the earlier buckets of the group;
3. each needed order statistic is the distinct value whose cumulative range
   covers its rank; only those few rows reach the driver.

Interpolation follows Spark's ``percentile``: position p (n - 1), linear
between the order statistics at floor and ceil of the position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarpit.operators.ranking import with_value_buckets


def exact_quantiles(
    values: DataFrame, group: str, value: str, qs: Sequence[float], buckets: int = 256
) -> dict[tuple[str, float], float | None]:
    """{(group, q): quantile} over the non-null values of each group (None when a group is empty)."""
    data = values.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    # The distinct-value table feeds three small jobs; keep it instead of re-aggregating.
    counts = data.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _quantiles(counts, qs, buckets)
    finally:
        counts.unpersist()


def _quantiles(counts: DataFrame, qs: Sequence[float], buckets: int) -> dict[tuple[str, float], float | None]:
    totals = {r["g"]: int(r["total"]) for r in counts.groupBy("g").agg(F.sum("n").alias("total")).collect()}
    needed: dict[str, list[int]] = {}
    for g, total in totals.items():
        ranks = set()
        for q in qs:
            pos = (total - 1) * float(q)
            ranks.update({int(math.floor(pos)), int(math.ceil(pos))})
        needed[g] = sorted(ranks)
    result: dict[tuple[str, float], float | None] = {}
    if not needed:
        return result
    bucketed = with_value_buckets(counts, "v", "b", buckets) if buckets > 1 else counts.withColumn("b", F.lit(0.0))
    per_bucket = bucketed.groupBy("g", "b").agg(F.sum("n").alias("bn"))
    earlier = Window.partitionBy("g").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("g", "b", F.coalesce(F.sum("bn").over(earlier), F.lit(0)).alias("off"))
    inside = Window.partitionBy("g", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = bucketed.select("g", "b", "v", "n", F.sum("n").over(inside).alias("cw")).join(offsets, ["g", "b"])
    upto = F.col("cw") + F.col("off")
    ranks_of = F.create_map(*[x for g, rs in needed.items() for x in (F.lit(g), F.array(*[F.lit(r) for r in rs]))])
    hit = F.filter(F.element_at(ranks_of, F.col("g")), lambda r: (r >= upto - F.col("n")) & (r < upto))
    picks = cum.select("g", "v", F.explode(hit).alias("r")).collect()
    at = {(p["g"], int(p["r"])): float(p["v"]) for p in picks}
    for g, total in totals.items():
        for q in qs:
            pos = (total - 1) * float(q)
            lo, hi = int(math.floor(pos)), int(math.ceil(pos))
            a, b = at[(g, lo)], at[(g, hi)]
            result[(g, float(q))] = a if lo == hi else (hi - pos) * a + (pos - lo) * b
    return result


def quantile_table(
    values: DataFrame, group: str, value: str, qs: Sequence[float], names: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """One row per group with one column per quantile (null for an empty group)."""
    found = exact_quantiles(values, group, value, qs)
    rows = [(g, *[found.get((g, float(q))) for q in qs]) for g in groups]
    schema = ", ".join([f"{group} string"] + [f"{n} double" for n in names])
    return values.sparkSession.createDataFrame(rows, schema)
