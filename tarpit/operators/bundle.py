"""The stored model bundle: feature order, scaler constants, LR weights, thresholds.

The bundle tables hold one row per feature (19) or per model (2), so they
are read to the driver and applied as column expressions: scaling and the
logistic margin then run inside generated code with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tarpit.sources.tables import path_exists, read_table, table_path


@dataclass(frozen=True)
class Bundle:
    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    coefficients: tuple[float, ...] = ()
    intercept: float = 0.0
    lr_threshold: float = 0.5
    best_k: int = 5
    knn_threshold: float = 0.5
    feature_mode: str = "totals"

    def scaled(self) -> list[Column]:
        """(x - mean) / scale per feature, in bundle order, named by the feature."""
        return [
            ((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(f)
            for f, m, s in zip(self.features, self.means, self.scales)
        ]

    def scaled_array(self) -> Column:
        return F.array(*self.scaled())

    def margin(self, scaled: Column) -> Column:
        """intercept + sum of coefficient * z, summed in feature order."""
        expr = F.lit(self.intercept)
        for i, w in enumerate(self.coefficients):
            expr = expr + F.lit(w) * scaled[i]
        return expr


def read_manifest(manifest: DataFrame) -> tuple[tuple[str, ...], tuple[float, ...], tuple[float, ...], tuple[float, ...]]:
    """Names, means, scales and coefficients; the table has one row per feature."""
    rows = manifest.orderBy("position").collect()
    return (
        tuple(r["feature"] for r in rows),
        tuple(float(r["scaler_mean"]) for r in rows),
        tuple(float(r["scaler_scale"]) for r in rows),
        tuple(float(r["lr_coef"]) for r in rows),
    )


def load_bundle(manifest: DataFrame, offline_metrics: DataFrame | None = None) -> Bundle:
    """Bundle from the manifest table and, when given, the offline metrics table.

    Fails when the metrics lack one of the two models or list it more than once.
    """
    feats, means, scales, coefs = read_manifest(manifest)
    intercept, lr_t, best_k, knn_t, mode = 0.0, 0.5, 5, 0.5, "totals"
    if offline_metrics is not None:
        knn, logistic = (_model_row(offline_metrics, name) for name in ("knn", "logistic_regression"))
        intercept, lr_t = float(logistic["intercept"] or 0.0), float(logistic["threshold"])
        best_k, knn_t = int(knn["best_k"]), float(knn["threshold"])
        mode = knn["feature_mode"] if "feature_mode" in offline_metrics.columns else mode
    return Bundle(feats, means, scales, coefs, intercept, lr_t, best_k, knn_t, mode)


def open_bundle(spark: SparkSession, path: str) -> tuple[Bundle, DataFrame]:
    """A saved bundle and its kNN training vectors; fails with the names of absent parts."""
    parts = ("feature_manifest", "offline_metrics", "protocol_classes", "knn_training_set")
    missing = [name for name in parts if not path_exists(spark, table_path(path, name))]
    if missing:
        raise ValueError(f"the bundle in {path} is incomplete: it lacks {', '.join(missing)}")
    manifest, metrics, _, vectors = (read_table(spark, path, name) for name in parts)
    return load_bundle(manifest, metrics), vectors


def save_bundle(spark: SparkSession, b: Bundle, path: str) -> None:
    """Writes the manifest and metrics tables that ``load_bundle`` takes, into a new folder."""
    manifest = [(i + 1, *row) for i, row in enumerate(zip(b.features, b.means, b.scales, b.coefficients, strict=True))]
    models = [
        ("knn", b.best_k, b.knn_threshold, None, b.feature_mode),
        ("logistic_regression", None, b.lr_threshold, b.intercept, b.feature_mode),
    ]
    for name, rows, schema in (
        ("feature_manifest", manifest, "position int, feature string, scaler_mean double, scaler_scale double, lr_coef double"),
        ("offline_metrics", models, "model string, best_k int, threshold double, intercept double, feature_mode string"),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(f"{path}/{name}.parquet")


def _model_row(offline_metrics: DataFrame, name: str) -> Row:
    rows = offline_metrics.where(F.col("model") == name).take(2)
    if len(rows) != 1:
        raise ValueError(f"the offline metrics need exactly one row for model {name}")
    return rows[0]


def fit_scaler(df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Mean and population deviation per feature in one pass; a 0 deviation scales by 1."""
    one = df.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}") for i, f in enumerate(features)],
    )
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f).alias("feature"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev_pop"),
            F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
        )
        for i, f in enumerate(features)
    ]
    return one.select(F.inline(F.array(*structs)))


def scaler_bundle(scaler: DataFrame) -> Bundle:
    """A bundle holding only the scaler of a ``fit_scaler`` result."""
    rows = scaler.orderBy("position").collect()
    return Bundle(
        tuple(r["feature"] for r in rows),
        tuple(float(r["mean"]) for r in rows),
        tuple(float(r["scale"]) for r in rows),
    )
