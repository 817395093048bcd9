"""How features differ between training and live scoring, over time and by construction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarpit.operators.common import rows_from_structs
from tarpit.operators.encoding import encode
from tarpit.operators.ranking import with_value_buckets
from tarpit.plans.features import running_training_features, serving_sql
from tarpit.plans.training import TOTALS_FEATURES_SQL, totals_features
from tarpit.schema import FEATURES
from tarpit.session import run_folder
from tarpit.sources.tables import read_raw_events, read_table, stored


def _long(rows: DataFrame, training: int) -> DataFrame:
    """(position, value, training, live): one row per feature value, counted for its side."""
    values = F.posexplode(F.array(*[F.col(f).cast("double") for f in FEATURES])).alias("at", "value")
    return rows.select(values).groupBy((F.col("at") + 1).alias("position"), "value").agg(
        (F.count(F.lit(1)) * training).alias("training"), (F.count(F.lit(1)) * (1 - training)).alias("live")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, the largest gap between its distributions in training and in live results.

    Rows are first counted per value. Running shares are then formed within ranges of
    values, each offset by the ranges below it, so no task holds all values of a feature.
    """
    classes = read_table(spark, data_dir, "protocol_classes")
    live = encode(read_table(spark, data_dir, "scored_results"), classes, F.col("protocol"))
    training = read_table(spark, data_dir, "labeled_vectors")
    sides = ("training", "live")
    counts = _long(training, 1).unionByName(_long(live, 0)).groupBy("position", "value").agg(*[F.sum(s).alias(s) for s in sides])
    ranged = with_value_buckets(stored(counts, run_folder(spark, "drift"), "value_counts"), "value", "range")
    ranges = ranged.groupBy("position", "range").agg(*[F.sum(s).alias(s) for s in sides])
    feature, below = Window.partitionBy("position"), Window.partitionBy("position").orderBy("range")
    offsets = ranges.select(
        "position", "range", *[(F.sum(s).over(below) - F.col(s)).alias(f"{s}_below") for s in sides],
        *[F.sum(s).over(feature).alias(f"{s}_rows") for s in sides],
    )
    inside = Window.partitionBy("position", "range").orderBy("value")
    running = ranged.select("position", "range", *[F.sum(s).over(inside).alias(s) for s in sides])
    share = {s: (F.col(s) + F.col(f"{s}_below")) / F.nullif(F.col(f"{s}_rows"), F.lit(0)) for s in sides}
    gaps = running.join(offsets, ["position", "range"]).groupBy("position").agg(
        F.max(F.abs(share["training"] - share["live"])).alias("drift")
    )
    return gaps.join(_means(training, "training_mean").join(_means(live, "live_mean"), ["position", "feature"]), "position").select(
        "position", "feature", "drift", "training_mean", "live_mean"
    )


def _means(rows: DataFrame, name: str) -> DataFrame:
    one = rows.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in FEATURES])
    return rows_from_structs(one, [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("feature"), F.col(f).alias(name)) for i, f in enumerate(FEATURES)
    ])


def _drift_sql(position: int, feature: str) -> str:
    live = "CAST(coalesce(p.code, 0) AS DOUBLE)" if feature == "protocol_encoded" else f"CAST({feature} AS DOUBLE)"
    classes = "(SELECT protocol, min(code) AS code FROM protocol_classes GROUP BY protocol)"
    return f"""
SELECT CAST({position} AS INTEGER) AS position, '{feature}' AS feature, max(abs(t - l)) AS drift,
  (SELECT avg({feature}) FROM labeled_vectors) AS training_mean,
  (SELECT avg({live}) FROM scored_results LEFT JOIN {classes} p USING (protocol)) AS live_mean
FROM (
  SELECT sum(t) OVER w / sum(t) OVER () AS t, sum(l) OVER w / sum(l) OVER () AS l FROM (
    SELECT v, sum(t) AS t, sum(l) AS l FROM (
      SELECT CAST({feature} AS DOUBLE) AS v, 1 AS t, 0 AS l FROM labeled_vectors
      UNION ALL SELECT {live}, 0, 1 FROM scored_results LEFT JOIN {classes} p USING (protocol)) GROUP BY v)
  WINDOW w AS (ORDER BY v))"""


FEATURE_DRIFT_SQL = " UNION ALL ".join(_drift_sql(i + 1, f) for i, f in enumerate(FEATURES))


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, how its value for the same events differs between training and live scoring.

    Training counts over the whole log, live scoring over what has arrived so far, and each
    fills missing values in its own way. Events the live scorer sets aside are not compared.
    """
    served = running_training_features(spark, data_dir).select("seq", *[F.col(f).alias(f"s_{f}") for f in FEATURES])
    both = totals_features(read_raw_events(spark, data_dir)).join(served, "seq")
    means = both.agg(F.count(F.lit(1)).alias("events"), *[
        F.struct(
            F.count_if(F.col(f) != F.col(f"s_{f}")).alias("differing"), F.avg(f).alias("training_mean"),
            F.avg(f"s_{f}").alias("serving_mean"), F.avg(F.abs(F.col(f) - F.col(f"s_{f}"))).alias("mean_gap"),
        ).alias(f)
        for f in FEATURES
    ])
    return rows_from_structs(means, [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("feature"), "events", *[
            F.col(f)[n].alias(n) for n in ("differing", "training_mean", "serving_mean", "mean_gap")
        ])
        for i, f in enumerate(FEATURES)
    ])


TRAINING_SERVING_SKEW_SQL = f"WITH t AS ({TOTALS_FEATURES_SQL}), s AS ({serving_sql()})" + " UNION ALL ".join(
    f"""
SELECT CAST({i + 1} AS INTEGER) AS position, '{f}' AS feature, count(*) AS events, count(*) FILTER (WHERE t.{f} <> s.{f}) AS differing,
  avg(t.{f}) AS training_mean, avg(s.{f}) AS serving_mean, avg(abs(t.{f} - s.{f})) AS mean_gap
FROM t JOIN s USING (seq)"""
    for i, f in enumerate(FEATURES)
)
