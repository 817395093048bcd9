"""Quality metrics of stored predictions against ground truth.

Everything starts from one global aggregate of four conditional counts per
model, so a result table of any size is read once and only a handful of
partial counters cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarpit.functions import is_anomaly, ratio_half_up, safe_ratio
from tarpit.operators.common import rows_from_structs

# (model name, column holding its stored label)
MODELS = (("knn", "label_knn"), ("lr", "label_lr"))
METRICS = ("accuracy", "precision", "recall", "f1")


def with_truth(results: DataFrame) -> DataFrame:
    """Rows whose ground truth is known."""
    return results.where(F.col("ground_truth").isNotNull())


def confusion_counts(results: DataFrame, models: Sequence[tuple[str, str]] = MODELS) -> DataFrame:
    """One row per model: tn, fp, fn, tp over rows with ground truth."""
    df = with_truth(results)
    actual = F.coalesce(F.col("ground_truth") == 1, F.lit(False))
    aggs = []
    for i, (_, label) in enumerate(models):
        predicted = is_anomaly(label)
        aggs += [
            F.count_if(~predicted & ~actual).alias(f"tn{i}"),
            F.count_if(predicted & ~actual).alias(f"fp{i}"),
            F.count_if(~predicted & actual).alias(f"fn{i}"),
            F.count_if(predicted & actual).alias(f"tp{i}"),
        ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("model"),
            F.col(f"tn{i}").alias("tn"),
            F.col(f"fp{i}").alias("fp"),
            F.col(f"fn{i}").alias("fn"),
            F.col(f"tp{i}").alias("tp"),
        )
        for i, (name, _) in enumerate(models)
    ]
    return rows_from_structs(one, structs)


def _rows(c: DataFrame) -> Column:
    return F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")


def binary_metrics(counts: DataFrame, places: int = 4) -> DataFrame:
    """Accuracy and positive-class precision, recall, F1, rounded half up exactly.

    F1 = 2PR / (P + R) equals 2TP / (2TP + FP + FN), a ratio of counts, so it
    is rounded exactly too. A zero denominator gives 0.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "model",
        _rows(counts).alias("rows"),
        ratio_half_up(tp + tn, _rows(counts), places).alias("accuracy"),
        ratio_half_up(tp, tp + fp, places).alias("precision"),
        ratio_half_up(tp, tp + fn, places).alias("recall"),
        ratio_half_up(tp * 2, tp * 2 + fp + fn, places).alias("f1"),
    )


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = _rows(counts)
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    base = counts.select(
        "model",
        n.alias("n"),
        p0.alias("p0"), r0.alias("r0"), _f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), _f1(p1, r1).alias("f1"), s1.alias("s1"),
        safe_ratio(tp + tn, n).alias("acc"),
    )
    p0c, r0c, f0c, s0c, p1c, r1c, f1c, s1c, nc = (
        F.col(c) for c in ("p0", "r0", "f0", "s0", "p1", "r1", "f1", "s1", "n")
    )
    half = F.lit(0.5)

    def weighted(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a * s0c + b * s1c, nc.cast("double")), F.lit(0.0))

    def row(name: str, p, r, f, s) -> Column:
        return F.struct(
            F.col("model"),
            F.lit(name).alias("row_name"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    rows = [
        row("0", p0c, r0c, f0c, s0c),
        row("1", p1c, r1c, f1c, s1c),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), nc),
        row("macro avg", (p0c + p1c) * half, (r0c + r1c) * half, (f0c + f1c) * half, nc),
        row("weighted avg", weighted(p0c, p1c), weighted(r0c, r1c), weighted(f0c, f1c), nc),
    ]
    return base.select(F.inline(F.array(*rows)))


def metrics_long(metrics: DataFrame) -> DataFrame:
    """binary_metrics as one row per (model, metric, value)."""
    return metrics.select(
        "model",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])),
    )


def compare_models(metrics: DataFrame) -> DataFrame:
    """Metrics side by side with difference = knn - lr, from the rounded values."""
    wide = metrics_long(metrics).groupBy("metric").pivot("model", ["knn", "lr"]).agg(F.first("value"))
    return wide.select("metric", "knn", "lr", (F.col("knn") - F.col("lr")).alias("difference"))


def acceptance_gate(metrics: DataFrame, bar: float = 0.90) -> DataFrame:
    """Passes a model only when all four rounded metrics reach ``bar``; lists the rest."""
    failing = F.array_compact(F.array(*[F.when(F.col(m) < F.lit(bar), F.lit(m)) for m in METRICS]))
    return metrics.select("model", (F.size(failing) == 0).alias("passes"), failing.alias("failing"))


def prediction_bias(counts: DataFrame) -> DataFrame:
    """Predicted against true anomaly counts per model."""
    predicted = F.col("tp") + F.col("fp")
    actual = F.col("tp") + F.col("fn")
    return counts.select(
        "model", predicted.alias("predicted"), actual.alias("actual"), (predicted - actual).alias("excess")
    )
