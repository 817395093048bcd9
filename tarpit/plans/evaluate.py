"""Evaluation jobs over stored scoring results (and the offline metrics of the bundle).

Reports answer: how good are the stored predictions against ground truth,
how fast was scoring, how often do the two models agree, and how do the
streaming figures compare with the offline ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarpit.functions import format_metric, grade_latency, grade_metric, is_anomaly, pair_label, ratio_half_even
from tarpit.operators import latency as L
from tarpit.operators import metrics as M
from tarpit.operators.common import attach_totals, require_columns, rows_from_structs, top_n
from tarpit.plans import sql_parts as S
from tarpit.schema import ANOMALY, NORMAL
from tarpit.session import run_folder
from tarpit.sources.reports import write_report
from tarpit.sources.tables import read_table

# Offline metric rows of the bundle, by our model name.
OFFLINE_MODEL = {"knn": "knn", "lr": "logistic_regression"}
#: What an evaluation needs of a result table.
EVALUATED_COLUMNS = ("id", "label_knn", "label_lr", "ground_truth", "latency_ms", "latency_knn_ms", "latency_lr_ms")
OFFLINE_FIELDS = {"accuracy": "accuracy", "precision": "precision", "recall": "recall", "f1": "f1_score"}


def results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_results")


def offline(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offline_metrics")


# ---------------------------------------------------------------- quality

_COUNTS_SQL = """
WITH t AS (SELECT * FROM scored_results WHERE ground_truth IS NOT NULL),
c AS (
  SELECT 'knn' AS model,
    count(*) FILTER (WHERE label_knn IS DISTINCT FROM 'anomali' AND ground_truth IS DISTINCT FROM 1) AS tn,
    count(*) FILTER (WHERE label_knn = 'anomali' AND ground_truth IS DISTINCT FROM 1) AS fp,
    count(*) FILTER (WHERE label_knn IS DISTINCT FROM 'anomali' AND ground_truth = 1) AS fn,
    count(*) FILTER (WHERE label_knn = 'anomali' AND ground_truth = 1) AS tp
  FROM t
  UNION ALL
  SELECT 'lr',
    count(*) FILTER (WHERE label_lr IS DISTINCT FROM 'anomali' AND ground_truth IS DISTINCT FROM 1),
    count(*) FILTER (WHERE label_lr = 'anomali' AND ground_truth IS DISTINCT FROM 1),
    count(*) FILTER (WHERE label_lr IS DISTINCT FROM 'anomali' AND ground_truth = 1),
    count(*) FILTER (WHERE label_lr = 'anomali' AND ground_truth = 1)
  FROM t)
"""

_METRICS_SQL = (
    _COUNTS_SQL
    + f""", m AS (
  SELECT model, tn + fp + fn + tp AS "rows",
    {S.half_up('tp + tn', 'tn + fp + fn + tp', 4)} AS accuracy,
    {S.half_up('tp', 'tp + fp', 4)} AS precision,
    {S.half_up('tp', 'tp + fn', 4)} AS recall,
    {S.half_up('2 * tp', '2 * tp + fp + fn', 4)} AS f1
  FROM c)
"""
)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp of each model over rows with ground truth."""
    return M.confusion_counts(results(spark, data_dir))


CONFUSION_MATRIX_SQL = _COUNTS_SQL + "SELECT model, tn, fp, fn, tp FROM c"


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.binary_metrics(M.confusion_counts(results(spark, data_dir)))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of each model, 4 places."""
    return _metrics(spark, data_dir)


BINARY_METRICS_SQL = _METRICS_SQL + "SELECT * FROM m"


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    return M.classification_report(M.confusion_counts(results(spark, data_dir)))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four metrics of both models side by side."""
    return M.compare_models(_metrics(spark, data_dir))


COMPARE_MODELS_SQL = (
    _METRICS_SQL
    + """, l AS (
  SELECT model, 'accuracy' AS metric, accuracy AS v FROM m UNION ALL
  SELECT model, 'precision', precision FROM m UNION ALL
  SELECT model, 'recall', recall FROM m UNION ALL
  SELECT model, 'f1', f1 FROM m)
SELECT k.metric, k.v AS knn, r.v AS lr, k.v - r.v AS difference
FROM l k JOIN l r ON k.metric = r.metric AND k.model = 'knn' AND r.model = 'lr'
"""
)


def acceptance_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass a model only when accuracy, precision, recall and F1 all reach 0.90."""
    return M.acceptance_gate(_metrics(spark, data_dir))


ACCEPTANCE_GATE_SQL = (
    _METRICS_SQL
    + """SELECT model, accuracy >= 0.9 AND precision >= 0.9 AND recall >= 0.9 AND f1 >= 0.9 AS passes,
  list_filter(['accuracy', 'precision', 'recall', 'f1'],
    lambda x, i: [accuracy, precision, recall, f1][i] < 0.9) AS failing
FROM m"""
)


def prediction_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against true anomaly counts per model."""
    return M.prediction_bias(M.confusion_counts(results(spark, data_dir)))


PREDICTION_BIAS_SQL = (
    _COUNTS_SQL + "SELECT model, tp + fp AS predicted, tp + fn AS actual, (tp + fp) - (tp + fn) AS excess FROM c"
)


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per model and stored label over all rows, with their share."""
    df = results(spark, data_dir)
    pairs = F.array(
        F.struct(F.lit("knn").alias("model"), F.col("label_knn").alias("label")),
        F.struct(F.lit("lr").alias("model"), F.col("label_lr").alias("label")),
    )
    counts = df.select(F.inline(pairs)).groupBy("model", "label").agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1)).alias("__all"))
    out = attach_totals(counts, total)
    return out.select("model", "label", "rows", ratio_half_even(F.col("rows"), F.col("__all"), 2, 100).alias("pct"))


PREDICTION_DISTRIBUTION_SQL = f"""
WITH l AS (SELECT 'knn' AS model, label_knn AS label FROM scored_results
           UNION ALL SELECT 'lr', label_lr FROM scored_results)
SELECT model, label, count(*) AS "rows",
  {S.half_even('count(*)', '(SELECT count(*) FROM scored_results)', 2, 100)} AS pct
FROM l GROUP BY model, label
"""


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored results and the alerts they give rise to."""
    df = results(spark, data_dir)
    return df.agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(is_anomaly("label_knn") | is_anomaly("label_lr")).alias("alerts"),
    )


TABLE_COUNTS_SQL = """
SELECT count(*) AS results, count(*) FILTER (WHERE label_knn = 'anomali' OR label_lr = 'anomali') AS alerts
FROM scored_results
"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results, anomalies and their share per model, and mean latency; 0 when empty."""
    df = results(spark, data_dir)
    one = df.agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(is_anomaly("label_knn")).alias("knn_anomalies"),
        F.count_if(is_anomaly("label_lr")).alias("lr_anomalies"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )
    return one.select(
        "results",
        "knn_anomalies",
        ratio_half_even(F.col("knn_anomalies"), F.col("results"), 2, 100).alias("knn_pct"),
        "lr_anomalies",
        ratio_half_even(F.col("lr_anomalies"), F.col("results"), 2, 100).alias("lr_pct"),
        F.coalesce(F.col("mean_latency_ms"), F.lit(0.0)).alias("mean_latency_ms"),
    )


RUN_SUMMARY_SQL = f"""
SELECT count(*) AS results,
  count(*) FILTER (WHERE label_knn = 'anomali') AS knn_anomalies,
  {S.half_even("count(*) FILTER (WHERE label_knn = 'anomali')", 'count(*)', 2, 100)} AS knn_pct,
  count(*) FILTER (WHERE label_lr = 'anomali') AS lr_anomalies,
  {S.half_even("count(*) FILTER (WHERE label_lr = 'anomali')", 'count(*)', 2, 100)} AS lr_pct,
  coalesce(avg(latency_ms), 0.0) AS mean_latency_ms
FROM scored_results
"""


# ---------------------------------------------------------------- agreement

PAIRS = ((1, NORMAL, NORMAL), (2, NORMAL, ANOMALY), (3, ANOMALY, NORMAL), (4, ANOMALY, ANOMALY))


def agreement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of the four kNN/LR label pairs, zero-filled, in fixed order."""
    df = M.with_truth(results(spark, data_dir))
    aggs = [F.count(F.lit(1)).alias("__total")] + [
        F.count_if((F.col("label_knn") == k) & (F.col("label_lr") == r)).alias(f"__p{o}") for o, k, r in PAIRS
    ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(o).cast("int").alias("ord"),
            F.lit(k).alias("label_knn"),
            F.lit(r).alias("label_lr"),
            F.col(f"__p{o}").alias("rows"),
            ratio_half_even(F.col(f"__p{o}"), F.col("__total"), 2, 100).alias("pct"),
            F.lit("agree" if k == r else "disagree").alias("category"),
        )
        for o, k, r in PAIRS
    ]
    return rows_from_structs(one, structs)


AGREEMENT_MATRIX_SQL = f"""
WITH t AS (SELECT * FROM scored_results WHERE ground_truth IS NOT NULL),
p(ord, label_knn, label_lr, category) AS (VALUES (1, 'normal', 'normal', 'agree'),
  (2, 'normal', 'anomali', 'disagree'), (3, 'anomali', 'normal', 'disagree'), (4, 'anomali', 'anomali', 'agree'))
SELECT CAST(p.ord AS INTEGER) AS ord, p.label_knn, p.label_lr,
  (SELECT count(*) FROM t WHERE t.label_knn = p.label_knn AND t.label_lr = p.label_lr) AS "rows",
  {S.half_even('(SELECT count(*) FROM t WHERE t.label_knn = p.label_knn AND t.label_lr = p.label_lr)',
               '(SELECT count(*) FROM t)', 2, 100)} AS pct,
  p.category
FROM p
"""


def agreement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of the rounded pair shares: agreement and disagreement."""
    m = agreement_matrix(spark, data_dir)
    return m.agg(
        F.sum(F.when(F.col("category") == "agree", F.col("pct")).otherwise(0.0)).alias("agreement_pct"),
        F.sum(F.when(F.col("category") == "disagree", F.col("pct")).otherwise(0.0)).alias("disagreement_pct"),
    )


AGREEMENT_RATE_SQL = f"""
WITH m AS ({AGREEMENT_MATRIX_SQL})
SELECT sum(CASE WHEN category = 'agree' THEN pct ELSE 0 END) AS agreement_pct,
  sum(CASE WHEN category = 'disagree' THEN pct ELSE 0 END) AS disagreement_pct FROM m
"""


def offline_vs_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's offline metrics beside its metrics on the stored results."""
    streaming = M.metrics_long(_metrics(spark, data_dir)).withColumnRenamed("value", "streaming")
    off = _offline_long(spark, data_dir)
    joined = streaming.join(F.broadcast(off), ["model", "metric"])
    return joined.select(
        "model", "metric", "offline", "streaming", (F.col("streaming") - F.col("offline")).alias("difference")
    )


def _offline_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline metrics as (model, metric, offline); one row per model and metric."""
    om = offline(spark, data_dir)
    name = F.col("model")
    ours = F.when(name == OFFLINE_MODEL["knn"], F.lit("knn")).when(name == OFFLINE_MODEL["lr"], F.lit("lr"))
    pairs = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(f).cast("double").alias("offline")) for m, f in OFFLINE_FIELDS.items()]
    )
    return om.where(ours.isNotNull()).select(ours.alias("model"), F.inline(pairs))


OFFLINE_VS_STREAMING_SQL = (
    _METRICS_SQL
    + """, s AS (
  SELECT model, 'accuracy' AS metric, accuracy AS v FROM m UNION ALL SELECT model, 'precision', precision FROM m
  UNION ALL SELECT model, 'recall', recall FROM m UNION ALL SELECT model, 'f1', f1 FROM m),
o AS (
  SELECT CASE model WHEN 'knn' THEN 'knn' WHEN 'logistic_regression' THEN 'lr' END AS model, metric, v FROM (
    SELECT model, 'accuracy' AS metric, accuracy AS v FROM offline_metrics UNION ALL
    SELECT model, 'precision', precision FROM offline_metrics UNION ALL
    SELECT model, 'recall', recall FROM offline_metrics UNION ALL
    SELECT model, 'f1', f1_score FROM offline_metrics))
SELECT s.model, s.metric, o.v AS offline, s.v AS streaming, s.v - o.v AS difference
FROM s JOIN o ON s.model = o.model AND s.metric = o.metric
"""
)


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded metrics per model and phase, plus graded mean latencies."""
    streaming = M.metrics_long(_metrics(spark, data_dir)).select(
        "model", F.lit("streaming").alias("phase"), "metric", "value"
    )
    off = _offline_long(spark, data_dir)
    offline_rows = streaming.select("model", "metric").join(F.broadcast(off), ["model", "metric"], "left").select(
        "model", F.lit("offline").alias("phase"), "metric", F.coalesce(F.col("offline"), F.lit(0.0)).alias("value")
    )
    quality = offline_rows.unionByName(streaming).withColumn("grade", grade_metric(F.col("value")))
    lat = M.with_truth(results(spark, data_dir)).agg(
        F.avg("latency_knn_ms").alias("knn"), F.avg("latency_lr_ms").alias("lr")
    )
    lat_rows = rows_from_structs(
        lat,
        [
            F.struct(
                F.lit(m).alias("model"),
                F.lit("streaming").alias("phase"),
                F.lit("mean_latency_ms").alias("metric"),
                F.col(m).alias("value"),
            )
            for m in ("knn", "lr")
        ],
    ).withColumn("grade", grade_latency(F.col("value")))
    return quality.unionByName(lat_rows)


SCORECARD_SQL = (
    _METRICS_SQL
    + """, s AS (
  SELECT model, 'accuracy' AS metric, accuracy AS v FROM m UNION ALL SELECT model, 'precision', precision FROM m
  UNION ALL SELECT model, 'recall', recall FROM m UNION ALL SELECT model, 'f1', f1 FROM m),
o AS (
  SELECT CASE model WHEN 'knn' THEN 'knn' WHEN 'logistic_regression' THEN 'lr' END AS model, metric, v FROM (
    SELECT model, 'accuracy' AS metric, accuracy AS v FROM offline_metrics UNION ALL
    SELECT model, 'precision', precision FROM offline_metrics UNION ALL
    SELECT model, 'recall', recall FROM offline_metrics UNION ALL
    SELECT model, 'f1', f1_score FROM offline_metrics)),
q AS (
  SELECT s.model, 'offline' AS phase, s.metric, coalesce(o.v, 0.0) AS value
  FROM s LEFT JOIN o ON s.model = o.model AND s.metric = o.metric
  UNION ALL SELECT model, 'streaming', metric, v FROM s),
lat AS (
  SELECT 'knn' AS model, avg(latency_knn_ms) AS value FROM scored_results WHERE ground_truth IS NOT NULL
  UNION ALL SELECT 'lr', avg(latency_lr_ms) FROM scored_results WHERE ground_truth IS NOT NULL)
SELECT model, phase, metric, value,
  CASE WHEN round(value, 4) >= 0.9 THEN 'Sangat Baik' WHEN round(value, 4) >= 0.8 THEN 'Baik'
       WHEN round(value, 4) >= 0.7 THEN 'Cukup' ELSE 'Perlu Perbaikan' END AS grade
FROM q
UNION ALL
SELECT model, 'streaming', 'mean_latency_ms', value,
  CASE WHEN value < 1000 THEN 'Sangat Baik' WHEN value < 2000 THEN 'Baik' WHEN value < 3000 THEN 'Cukup'
       ELSE 'Buruk' END
FROM lat
"""
)


# ---------------------------------------------------------------- latency


def latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency distribution of kNN, LR and the total over rows with ground truth."""
    return L.latency_stats(M.with_truth(results(spark, data_dir)))


def _lat_sql(name: str, c: str) -> str:
    return f"""SELECT '{name}' AS series, count({c}) AS count, avg({c}) AS mean, quantile_cont({c}, 0.5) AS median,
  stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max, quantile_cont({c}, 0.95) AS p95,
  quantile_cont({c}, 0.99) AS p99 FROM scored_results WHERE ground_truth IS NOT NULL"""


LATENCY_STATS_SQL = " UNION ALL ".join(_lat_sql(n, c) for n, c in L.SERIES)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 of each latency series, in bounded memory."""
    return L.approx_percentiles(results(spark, data_dir))


def latency_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """kNN against LR latency on the same events, and which is faster."""
    return L.latency_comparison(M.with_truth(results(spark, data_dir)))


LATENCY_COMPARISON_SQL = """
SELECT *, knn_mean - lr_mean AS mean_gap,
  CASE WHEN round(lr_mean, 4) < round(knn_mean, 4) THEN 'lr_faster'
       WHEN round(knn_mean, 4) < round(lr_mean, 4) THEN 'knn_faster' ELSE 'equal' END AS verdict
FROM (SELECT count(*) AS "rows", avg(latency_knn_ms) AS knn_mean, avg(latency_lr_ms) AS lr_mean,
  min(latency_knn_ms) AS knn_min, min(latency_lr_ms) AS lr_min, max(latency_knn_ms) AS knn_max,
  max(latency_lr_ms) AS lr_max, stddev_samp(latency_knn_ms) AS knn_stddev, stddev_samp(latency_lr_ms) AS lr_stddev
  FROM scored_results
  WHERE ground_truth IS NOT NULL AND latency_knn_ms IS NOT NULL AND latency_lr_ms IS NOT NULL)
"""


def latency_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean total latency per count window."""
    return results(spark, data_dir).groupBy("window_id").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("latency_ms").alias("mean_latency_ms")
    )


LATENCY_BY_WINDOW_SQL = """
SELECT window_id, count(*) AS "rows", avg(latency_ms) AS mean_latency_ms FROM scored_results GROUP BY window_id
"""


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty equal-width bins of kNN and LR latency below each series' p99."""
    return L.latency_histogram(M.with_truth(results(spark, data_dir)))


def _hist_sql(name: str, c: str) -> str:
    return f"""
SELECT '{name}' AS series, {c} AS v FROM scored_results
WHERE ground_truth IS NOT NULL AND {c} IS NOT NULL
  AND {c} < (SELECT quantile_cont({c}, 0.99) FROM scored_results WHERE ground_truth IS NOT NULL)"""


LATENCY_HISTOGRAM_SQL = f"""
WITH v AS ({_hist_sql('knn', 'latency_knn_ms')} UNION ALL {_hist_sql('lr', 'latency_lr_ms')}),
b AS (SELECT series, min(v) AS lo, max(v) AS hi FROM v GROUP BY series),
g AS (SELECT b.series, CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / 40.0) AS lower,
        CASE WHEN i = 40 THEN hi ELSE lo + i * ((hi - lo) / 40.0) END AS upper
      FROM b, range(1, 41) r(i)),
a AS (SELECT v.series, g.bin FROM v JOIN b USING (series) JOIN g ON g.series = v.series
      AND ((b.hi = b.lo AND g.bin = 1)
        OR (b.hi > b.lo AND v.v >= g.lower AND (v.v < b.lo + g.bin * ((b.hi - b.lo) / 40.0) OR g.bin = 40))))
SELECT g.series, g.bin, g.lower, g.upper, (SELECT count(*) FROM a WHERE a.series = g.series AND a.bin = g.bin) AS count
FROM g
"""


def latency_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of kNN and LR latency."""
    return L.latency_box_stats(M.with_truth(results(spark, data_dir)))


def _box_sql(name: str, c: str) -> str:
    return f"""
SELECT '{name}' AS series, q1, median, q3, iqr,
  (SELECT min({c}) FROM scored_results WHERE ground_truth IS NOT NULL AND {c} >= q1 - 1.5 * iqr AND {c} <= q3 + 1.5 * iqr)
    AS lower_whisker,
  (SELECT max({c}) FROM scored_results WHERE ground_truth IS NOT NULL AND {c} >= q1 - 1.5 * iqr AND {c} <= q3 + 1.5 * iqr)
    AS upper_whisker,
  (SELECT count(*) FROM scored_results WHERE ground_truth IS NOT NULL AND ({c} < q1 - 1.5 * iqr OR {c} > q3 + 1.5 * iqr))
    AS outliers
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3,
        quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr
      FROM scored_results WHERE ground_truth IS NOT NULL)"""


LATENCY_BOX_STATS_SQL = " UNION ALL ".join(_box_sql(n, c) for n, c in L.MODEL_SERIES)


# ---------------------------------------------------------------- recent rows and alerts


def latest_results(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The newest stored results; ties by larger id first."""
    df = results(spark, data_dir).select(
        "id", "session_id", "src_ip", "label_knn", "label_lr", "ground_truth", "latency_ms", "created_at"
    )
    ranked = top_n(df, [F.desc("created_at"), F.desc("id")], n)
    return ranked.select("rank", *df.columns)


LATEST_RESULTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank, id, session_id, src_ip,
  label_knn, label_lr, ground_truth, latency_ms, created_at
FROM scored_results ORDER BY created_at DESC, id DESC LIMIT 5
"""


def flagged(df: DataFrame) -> DataFrame:
    """Results either model flags as an anomaly."""
    return df.where(is_anomaly("label_knn") | is_anomaly("label_lr"))


def latest_anomalies(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The newest results either model flagged."""
    df = flagged(results(spark, data_dir)).select("id", "src_ip", "label_knn", "label_lr", "created_at")
    ranked = top_n(df, [F.desc("created_at"), F.desc("id")], n)
    return ranked.select("rank", *df.columns)


LATEST_ANOMALIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank, id, src_ip, label_knn,
  label_lr, created_at
FROM scored_results WHERE label_knn = 'anomali' OR label_lr = 'anomali'
ORDER BY created_at DESC, id DESC LIMIT 5
"""


def anomalies_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged results per source IP, split by which model flagged them."""
    k, r = is_anomaly("label_knn"), is_anomaly("label_lr")
    return (
        flagged(results(spark, data_dir))
        .groupBy("src_ip")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count_if(k & ~r).alias("knn_only"),
            F.count_if(~k & r).alias("lr_only"),
            F.count_if(k & r).alias("both"),
        )
    )


ANOMALIES_BY_IP_SQL = """
SELECT src_ip, count(*) AS alerts,
  count(*) FILTER (WHERE label_knn = 'anomali' AND label_lr IS DISTINCT FROM 'anomali') AS knn_only,
  count(*) FILTER (WHERE label_knn IS DISTINCT FROM 'anomali' AND label_lr = 'anomali') AS lr_only,
  count(*) FILTER (WHERE label_knn = 'anomali' AND label_lr = 'anomali') AS both
FROM scored_results WHERE label_knn = 'anomali' OR label_lr = 'anomali' GROUP BY src_ip
"""


def alerts_of(results_df: DataFrame) -> DataFrame:
    """One alert per flagged result, linked by result id; the alert id is the result id."""
    return flagged(results_df).select(
        F.col("id").alias("alert_id"),
        F.col("id").alias("result_id"),
        "src_ip",
        "label_knn",
        "label_lr",
        F.localtimestamp().alias("created_at"),
    )


def write_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Builds and writes the alert table from stored results, and returns it."""
    path = (out_dir or run_folder(spark, "alerts")) + "/alert_log"
    alerts_of(results(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- the whole evaluation


def evaluate_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the evaluation, writes its reports and returns the one-row summary.

    Written under ``out_dir``: label distribution, metric comparison with the
    offline figures, latency statistics and comparison, agreement matrix,
    scorecard, and one nested JSON evaluation report.
    """
    out = out_dir or run_folder(spark, "evaluation")
    # The reports each read a few columns of the results; Parquet column pruning
    # makes those re-reads cheaper than caching every column of a large table.
    res = require_columns(results(spark, data_dir), EVALUATED_COLUMNS, "scored_results")
    counts = M.confusion_counts(res).cache()
    try:
        metrics = M.binary_metrics(counts)
        reports = {
            "label_distribution": prediction_distribution(spark, data_dir),
            "offline_vs_streaming": offline_vs_streaming(spark, data_dir),
            "latency_stats": L.latency_stats(M.with_truth(res)),
            "latency_comparison": L.latency_comparison(M.with_truth(res)),
            "agreement_matrix": agreement_matrix(spark, data_dir).withColumn(
                "pair", pair_label("label_knn", "label_lr")
            ),
            "scorecard": scorecard(spark, data_dir).withColumn("display", format_metric("value", "grade")),
            "binary_metrics": metrics,
        }
        for name, report in reports.items():
            report.coalesce(1).write.mode("errorifexists").option("header", "true").csv(f"{out}/{name}")
        summary = _summary(spark, data_dir, res, metrics)
        # The latency reports are a few rows long; reading them back saves another scan.
        stats, comparison = (
            spark.read.csv(f"{out}/{name}", header=True, schema=reports[name].schema)
            for name in ("latency_stats", "latency_comparison")
        )
        detailed = attach_totals(
            attach_totals(summary, stats.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("statistics"))),
            comparison.agg(F.first(F.struct("*")).alias("comparison")),
        )
        nested = detailed.select(
            F.col("events"),
            F.lit(1).alias("window_size"),
            F.struct(*[F.col(f"knn_{m}").alias(m) for m in M.METRICS]).alias("knn"),
            F.struct(*[F.col(f"lr_{m}").alias(m) for m in M.METRICS]).alias("lr"),
            F.struct("offline_knn_f1", "offline_lr_f1").alias("offline"),
            F.struct("knn_latency_mean", "lr_latency_mean", "latency_verdict", "statistics", "comparison").alias("latency"),
        )
        write_report(nested, f"{out}/evaluation_report")
        summary.coalesce(1).write.mode("errorifexists").parquet(f"{out}/summary")
        return spark.read.parquet(f"{out}/summary")
    finally:
        counts.unpersist()


def _summary(spark: SparkSession, data_dir: str, res: DataFrame, metrics: DataFrame) -> DataFrame:
    wide = metrics.select(
        F.struct(*[F.col(m) for m in M.METRICS]).alias("v"), "model"
    ).groupBy().pivot("model", ["knn", "lr"]).agg(F.first("v"))
    om = offline(spark, data_dir).agg(
        F.max(F.when(F.col("model") == OFFLINE_MODEL["knn"], F.col("f1_score"))).alias("offline_knn_f1"),
        F.max(F.when(F.col("model") == OFFLINE_MODEL["lr"], F.col("f1_score"))).alias("offline_lr_f1"),
    )
    both = res.where(F.col("latency_knn_ms").isNotNull() & F.col("latency_lr_ms").isNotNull())
    lat = both.agg(
        F.round(F.avg("latency_knn_ms"), 4).alias("knn_latency_mean"),
        F.round(F.avg("latency_lr_ms"), 4).alias("lr_latency_mean"),
    )
    events = res.agg(F.count(F.lit(1)).alias("events"))
    one = attach_totals(attach_totals(attach_totals(events, wide), om), lat)
    km, lm = F.col("knn_latency_mean"), F.col("lr_latency_mean")
    verdict = F.when(lm < km, F.lit("lr_faster")).when(km < lm, F.lit("knn_faster")).otherwise(F.lit("equal"))
    return one.select(
        "events",
        *[F.col("knn")[m].alias(f"knn_{m}") for m in M.METRICS],
        *[F.col("lr")[m].alias(f"lr_{m}") for m in M.METRICS],
        "offline_knn_f1",
        "offline_lr_f1",
        "knn_latency_mean",
        "lr_latency_mean",
        verdict.alias("latency_verdict"),
    )


EVALUATE_RESULTS_SQL = (
    _METRICS_SQL
    + """, lat AS (
  SELECT round(avg(latency_knn_ms), 4) AS km, round(avg(latency_lr_ms), 4) AS lm FROM scored_results
  WHERE latency_knn_ms IS NOT NULL AND latency_lr_ms IS NOT NULL)
SELECT (SELECT count(*) FROM scored_results) AS events,
  k.accuracy AS knn_accuracy, k.precision AS knn_precision, k.recall AS knn_recall, k.f1 AS knn_f1,
  r.accuracy AS lr_accuracy, r.precision AS lr_precision, r.recall AS lr_recall, r.f1 AS lr_f1,
  (SELECT max(f1_score) FROM offline_metrics WHERE model = 'knn') AS offline_knn_f1,
  (SELECT max(f1_score) FROM offline_metrics WHERE model = 'logistic_regression') AS offline_lr_f1,
  lat.km AS knn_latency_mean, lat.lm AS lr_latency_mean,
  CASE WHEN lat.lm < lat.km THEN 'lr_faster' WHEN lat.km < lat.lm THEN 'knn_faster' ELSE 'equal' END
    AS latency_verdict
FROM m k, m r, lat WHERE k.model = 'knn' AND r.model = 'lr'
"""
)

