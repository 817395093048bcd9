"""Scoring-latency reports: distribution, comparison, histogram and box plot.

Quantiles are exact (linear interpolation between order statistics), found
by rank over value buckets so no task gathers a whole series; the
approximate variant bounds memory further for very large tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarpit.operators.common import rows_from_structs
from tarpit.operators.quantiles import quantile_table

# (series name, latency column)
SERIES = (("knn", "latency_knn_ms"), ("lr", "latency_lr_ms"), ("total", "latency_ms"))
MODEL_SERIES = SERIES[:2]


def _long(df: DataFrame, series: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per (series, non-null value): a narrow projection, no shuffle."""
    pairs = F.array(*[F.struct(F.lit(n).alias("series"), F.col(c).cast("double").alias("value")) for n, c in series])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def latency_stats(df: DataFrame, series: Sequence[tuple[str, str]] = SERIES) -> DataFrame:
    """count, mean, median, sample deviation, min, max, p95, p99 per series (exact quantiles)."""
    aggs = []
    for i, (_, c) in enumerate(series):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("series"),
            F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stddev"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        )
        for i, (name, _) in enumerate(series)
    ]
    moments = rows_from_structs(one, structs)
    q = quantile_table(_long(df, series), "series", "value", (0.5, 0.95, 0.99), ("median", "p95", "p99"),
                       [n for n, _ in series])
    joined = moments.join(F.broadcast(q), "series", "left")
    return joined.select("series", "count", "mean", "median", "stddev", "min", "max", "p95", "p99")


def approx_percentiles(
    df: DataFrame,
    series: Sequence[tuple[str, str]] = SERIES,
    qs: Sequence[float] = (0.5, 0.95, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles (rank error about 1/accuracy) in bounded memory."""
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), [float(q) for q in qs], accuracy).alias(f"a{i}")
        for i, (_, c) in enumerate(series)
    ]
    one = df.agg(*aggs)
    structs = [
        F.struct(F.lit(name).alias("series"), F.lit(float(q)).alias("q"), F.col(f"a{i}")[j].alias("value"))
        for i, (name, _) in enumerate(series)
        for j, q in enumerate(qs)
    ]
    return rows_from_structs(one, structs)


def latency_comparison(df: DataFrame) -> DataFrame:
    """kNN against LR latency on rows that have both; the verdict compares 4-place means."""
    both = df.where(F.col("latency_knn_ms").isNotNull() & F.col("latency_lr_ms").isNotNull())
    k, r = F.col("latency_knn_ms"), F.col("latency_lr_ms")
    one = both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(k).alias("knn_mean"),
        F.avg(r).alias("lr_mean"),
        F.min(k).alias("knn_min"),
        F.min(r).alias("lr_min"),
        F.max(k).alias("knn_max"),
        F.max(r).alias("lr_max"),
        F.stddev_samp(k).alias("knn_stddev"),
        F.stddev_samp(r).alias("lr_stddev"),
    )
    km, lm = F.round(F.col("knn_mean"), 4), F.round(F.col("lr_mean"), 4)
    verdict = F.when(lm < km, F.lit("lr_faster")).when(km < lm, F.lit("knn_faster")).otherwise(F.lit("equal"))
    return one.select("*", (F.col("knn_mean") - F.col("lr_mean")).alias("mean_gap"), verdict.alias("verdict"))


def latency_histogram(
    df: DataFrame, bins: int = 40, series: Sequence[tuple[str, str]] = MODEL_SERIES, trim_q: float = 0.99
) -> DataFrame:
    """Equal-width bins of each series after dropping values at or above its p99.

    Bin b holds [lo + (b-1) w, lo + b w); the last bin also holds the maximum.
    Every bin is present, empty ones with count 0.
    """
    values = _long(df, series)
    cut = quantile_table(values, "series", "value", (trim_q,), ("p",), [n for n, _ in series])
    kept = values.join(F.broadcast(cut), "series").where(F.col("value") < F.col("p"))
    bounds = kept.groupBy("series").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    names = df.sparkSession.createDataFrame([(n,) for n, _ in series], "series string")
    grid = names.join(F.broadcast(bounds), "series", "left").select(
        "series", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = grid.select(
        "series",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
    )
    assigned = kept.join(F.broadcast(bounds), "series").select(
        "series", _bin_of(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin")
    )
    counts = assigned.groupBy("series", "bin").agg(F.count(F.lit(1)).alias("count"))
    out = grid.join(counts, ["series", "bin"], "left")
    return out.select(
        "series", F.col("bin").cast("int").alias("bin"), "lower", "upper",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def _bin_of(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of x, checked against the computed edges so rounding cannot misplace it."""
    w = (hi - lo) / F.lit(float(bins))
    guess = F.least(F.greatest(F.floor((x - lo) / w) + 1, F.lit(1)), F.lit(bins))
    lower = lo + (guess - 1) * w
    upper = lo + guess * w
    fixed = (
        F.when((x < lower) & (guess > 1), guess - 1)
        .when((x >= upper) & (guess < bins), guess + 1)
        .otherwise(guess)
    )
    return F.when(hi == lo, F.lit(1)).otherwise(fixed).cast("int")


def latency_box_stats(df: DataFrame, series: Sequence[tuple[str, str]] = MODEL_SERIES) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and the outlier count per series."""
    values = _long(df, series)
    quart = quantile_table(values, "series", "value", (0.25, 0.5, 0.75), ("q1", "median", "q3"), [n for n, _ in series])
    quart = quart.where(F.col("q1").isNotNull()).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    inside = (F.col("value") >= lo_fence) & (F.col("value") <= hi_fence)
    whiskers = (
        values.join(F.broadcast(quart), "series")
        .groupBy("series")
        .agg(
            F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
            F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
        )
    )
    joined = quart.join(whiskers, "series")
    # Outliers are values outside the whiskers (equivalently outside the fences).
    out_counts = (
        values.join(F.broadcast(joined.select("series", "lower_whisker", "upper_whisker")), "series")
        .groupBy("series")
        .agg(
            F.count_if(
                (F.col("value") < F.col("lower_whisker")) | (F.col("value") > F.col("upper_whisker"))
            ).alias("outliers")
        )
    )
    return joined.join(out_counts, "series").select(
        "series", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )
