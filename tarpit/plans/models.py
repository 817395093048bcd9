"""Model jobs: scaling with the stored bundle, logistic scoring and fitting,
cut-off and hyper-parameter tuning, exact kNN, SMOTE, split and dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarpit.operators import logistic as LR
from tarpit.operators.bundle import Bundle, fit_scaler as fit_scaler_table, load_bundle
from tarpit.operators.common import rows_from_structs
from tarpit.operators.features import seq_bucket_rows
from tarpit.operators.knn import knn, votes
from tarpit.operators.logistic_fit import fit, fit_grid
from tarpit.operators.sampling import dedup_first, dedup_with_label, smote as smote_rows, stratified_split as split_rows
from tarpit.operators.serving import serving_features, training_rows
from tarpit.schema import FEATURES
from tarpit.sources.tables import read_raw_events, read_table

C_GRID = (0.01, 0.1, 0.5, 1.0, 5.0, 10.0, 50.0, 100.0)
K_GRID = tuple(range(1, 22, 2))


def bundle(spark: SparkSession, data_dir: str) -> Bundle:
    return load_bundle(read_table(spark, data_dir, "feature_manifest"), read_table(spark, data_dir, "offline_metrics"))


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_vectors")


def scaled_vectors(spark: SparkSession, data_dir: str, b: Bundle | None = None) -> DataFrame:
    """labeled_vectors standardised with the stored scaler, as (vec_id, features, label)."""
    b = b or bundle(spark, data_dir)
    return vectors(spark, data_dir).select("vec_id", b.scaled_array().alias("features"), "label")


def serving_queries(spark: SparkSession, data_dir: str, b: Bundle) -> DataFrame:
    """Serving-mode feature rows of the event log, standardised alike: (seq, features, label)."""
    ev = read_raw_events(spark, data_dir)
    classes = read_table(spark, data_dir, "protocol_classes")
    rows = training_rows(serving_features(ev, classes, seq_bucket_rows(ev)))
    return rows.select("seq", b.scaled_array().alias("features"), "label")


def _scaled_sql(table: str = "labeled_vectors") -> str:
    terms = [
        f"(CAST({table}.{f} AS DOUBLE) - (SELECT scaler_mean FROM feature_manifest WHERE feature = '{f}'))"
        f" / (SELECT scaler_scale FROM feature_manifest WHERE feature = '{f}')"
        for f in FEATURES
    ]
    return "[" + ", ".join(terms) + "]"


# ---------------------------------------------------------------- scaling and scoring


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """labeled_vectors standardised and assembled in manifest order."""
    return scaled_vectors(spark, data_dir)


SCALE_FEATURES_SQL = f"SELECT vec_id, {_scaled_sql()} AS features, label FROM labeled_vectors"


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each feature over all labelled vectors."""
    return fit_scaler_table(vectors(spark, data_dir), FEATURES)


FIT_SCALER_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{f}' AS feature, avg({f}) AS mean, stddev_pop({f}) AS stddev_pop, "
    f"CASE WHEN stddev_pop({f}) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS scale FROM labeled_vectors"
    for i, f in enumerate(FEATURES)
)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bundle(spark, data_dir)
    return LR.score(scaled_vectors(spark, data_dir, b), b.coefficients, b.intercept, b.lr_threshold)


def logistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability and predictions of the stored logistic model per vector."""
    return _scored(spark, data_dir).select("vec_id", "margin", "probability", "prediction", "prediction_at_threshold")


def _margin_sql() -> str:
    parts = ["(SELECT intercept FROM offline_metrics WHERE model = 'logistic_regression')"]
    parts += [f"(SELECT lr_coef FROM feature_manifest WHERE position = {i + 1}) * z[{i + 1}]" for i in range(len(FEATURES))]
    return " + ".join(parts)


LOGISTIC_SCORE_SQL = f"""
WITH s AS (SELECT vec_id, label, {_scaled_sql()} AS z FROM labeled_vectors),
m AS (SELECT vec_id, label, {_margin_sql()} AS margin FROM s)
SELECT vec_id, margin, 1.0 / (1.0 + exp(-margin)) AS probability, CAST(margin > 0 AS INTEGER) AS prediction,
  CAST(1.0 / (1.0 + exp(-margin)) >= (SELECT threshold FROM offline_metrics WHERE model = 'logistic_regression')
    AS INTEGER) AS prediction_at_threshold
FROM m
"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the stored logistic model at every distinct probability."""
    return LR.pr_curve(_scored(spark, data_dir))


PR_CURVE_SQL = f"""
WITH s AS (SELECT vec_id, label, {_scaled_sql()} AS z FROM labeled_vectors),
p AS (SELECT label, 1.0 / (1.0 + exp(-({_margin_sql()}))) AS prob FROM s),
d AS (SELECT prob AS threshold, count(*) AS n, count(*) FILTER (WHERE label = 1) AS tp FROM p GROUP BY prob),
c AS (SELECT threshold, sum(n) OVER w AS pp, sum(tp) OVER w AS tp FROM d
      WINDOW w AS (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
r AS (SELECT threshold, tp / pp AS precision,
        coalesce(tp / nullif((SELECT count(*) FROM labeled_vectors WHERE label = 1), 0), 0.0) AS recall FROM c)
SELECT threshold, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM r
"""


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability cut-off with the best F1 for the stored logistic model."""
    return LR.best_threshold(pr_curve(spark, data_dir))


TUNE_THRESHOLD_SQL = f"SELECT * FROM ({PR_CURVE_SQL}) ORDER BY f1 DESC, threshold LIMIT 1"


# ---------------------------------------------------------------- fitting and tuning


def fit_logistic(spark: SparkSession, data_dir: str, c: float = 100.0) -> DataFrame:
    """L2-penalised logistic regression on the standardised vectors: one row per term."""
    b = bundle(spark, data_dir)
    model = fit(scaled_vectors(spark, data_dir, b), c)
    rows = [(0, "intercept", float(model.intercept))] + [
        (i + 1, f, float(w)) for i, (f, w) in enumerate(zip(b.features, model.coefficients))
    ]
    return spark.createDataFrame(rows, "position int, term string, coefficient double")


def tune_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 on the serving-mode rows of the log for each C of the grid; the smallest best C wins.

    The models are fitted on the stored training vectors first; the log is then
    featurised and scanned once, counting every model's hits in one aggregate.
    """
    b = bundle(spark, data_dir)
    train = scaled_vectors(spark, data_dir, b).cache()
    try:
        models = list(zip(C_GRID, fit_grid(train, C_GRID)))
    finally:
        train.unpersist()
    truth = F.col("label") == 1
    aggs = []
    for i, (_, model) in enumerate(models):
        predicted = LR.margin(model.coefficients, model.intercept) > 0
        aggs += [
            F.count_if(predicted & truth).alias(f"tp{i}"),
            F.count_if(predicted & (F.col("label") != 1)).alias(f"fp{i}"),
            F.count_if(~predicted & truth).alias(f"fn{i}"),
        ]
    one = serving_queries(spark, data_dir, b).agg(*aggs)
    per_c = rows_from_structs(one, [
        F.struct(
            F.lit(float(c)).alias("c"),
            LR.f1_rounded(F.col(f"tp{i}"), F.col(f"fp{i}"), F.col(f"fn{i}")).cast("double").alias("f1"),
        )
        for i, (c, _) in enumerate(models)
    ])
    rows = [(float(r["c"]), float(r["f1"])) for r in per_c.collect()]
    best = max(rows, key=lambda r: (r[1], -r[0]))[0]
    return spark.createDataFrame([(c, f, c == best) for c, f in rows], "c double, f1 double, best boolean")


# ---------------------------------------------------------------- nearest neighbours


def _knn_queries(spark: SparkSession, data_dir: str, k_max: int | None = None) -> tuple[DataFrame, Bundle]:
    b = bundle(spark, data_dir)
    train = scaled_vectors(spark, data_dir, b)
    found = knn(serving_queries(spark, data_dir, b), train, k_max or b.best_k, "seq")
    return found, b


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority label of the best_k nearest stored training vectors of each event."""
    found, b = _knn_queries(spark, data_dir)
    v = votes().cast("int")
    return found.select("seq", v.alias("positive_votes"), (v * 2 > b.best_k).cast("int").alias("prediction"))


def knn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of positive neighbours per event, and the prediction at the stored cut-off."""
    found, b = _knn_queries(spark, data_dir)
    p = votes().cast("double") / F.lit(float(b.best_k))
    return found.select(
        "seq", p.alias("probability"), (p >= F.lit(b.knn_threshold)).cast("int").alias("prediction_at_threshold")
    )


def tune_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 for each odd k from 1 to 21 from one neighbour search at k = 21."""
    found, _ = _knn_queries(spark, data_dir, max(K_GRID))
    structs = [
        F.struct(F.lit(k).alias("k"), (votes(k=k) * 2 > k).cast("int").alias("pred")) for k in K_GRID
    ]
    per_k = found.select("label", F.inline(F.array(*structs)))
    counts = per_k.groupBy("k").agg(
        F.count_if((F.col("pred") == 1) & (F.col("label") == 1)).alias("tp"),
        F.count_if((F.col("pred") == 1) & (F.col("label") != 1)).alias("fp"),
        F.count_if((F.col("pred") == 0) & (F.col("label") == 1)).alias("fn"),
    )
    scored = counts.select(F.col("k").cast("int"), LR.f1_rounded(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))
    rows = scored.collect()
    best = max(rows, key=lambda r: (r["f1"], -r["k"]))["k"] if rows else None
    schema = scored.select("*", F.lit(True).alias("best")).schema
    return spark.createDataFrame([(r["k"], r["f1"], r["k"] == best) for r in rows], schema)


def knn_join_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Exact k nearest other embedding vectors of every well-formed embedding."""
    emb = read_table(spark, data_dir, "embeddings")
    ok = emb.where(
        F.col("embedding").isNotNull()
        & (F.size("embedding") == 64)
        & F.forall("embedding", lambda x: x.isNotNull())
    ).select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("features"), "label")
    found = knn(ok, ok, k, "vec_id", exclude_self=True)
    n = F.col("neighbours")
    exploded = found.select("vec_id", F.posexplode(n["ids"]).alias("pos", "neighbor_id"), n)
    return exploded.select(
        "vec_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        "neighbor_id",
        F.element_at(n["distances"], F.col("pos") + 1).alias("distance"),
        F.element_at(n["labels"], F.col("pos") + 1).cast("int").alias("neighbor_label"),
    )


KNN_JOIN_EMBEDDINGS_SQL = """
WITH e AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS x FROM embeddings
           WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64),
p AS (SELECT a.vec_id, b.vec_id AS neighbor_id, b.label AS neighbor_label,
        sqrt(list_reduce(list_transform(list_zip(a.x, b.x), lambda t: (t[1] - t[2]) * (t[1] - t[2])),
             lambda s, v: s + v)) AS distance
      FROM e a JOIN e b ON a.vec_id <> b.vec_id),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbor_id) AS rank FROM p)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance, CAST(neighbor_label AS INTEGER) AS neighbor_label
FROM r WHERE rank <= 5
"""


# ---------------------------------------------------------------- sampling


def smote(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Standardised vectors with the minority grown to parity by SMOTE."""
    return smote_rows(scaled_vectors(spark, data_dir), seed=seed)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """80/20 train/test split of the vectors, exact per class, fixed by the seed."""
    return split_rows(vectors(spark, data_dir).select("vec_id", "label"), "vec_id", seed=seed)


def dedup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row of each distinct feature vector (label ignored) and its copy count."""
    return dedup_first(vectors(spark, data_dir), FEATURES, "vec_id").select("vec_id", "label", "copies")


DEDUP_FEATURES_SQL = f"""
SELECT min(vec_id) AS vec_id, CAST(arg_min(label, vec_id) AS INTEGER) AS label, count(*) AS copies
FROM labeled_vectors GROUP BY {', '.join(FEATURES)}
"""


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct (feature vector, label) and its copy count."""
    return dedup_with_label(vectors(spark, data_dir), FEATURES, "vec_id").select("vec_id", "label", "copies")


DEDUP_ROWS_SQL = f"""
SELECT min(vec_id) AS vec_id, label, count(*) AS copies FROM labeled_vectors GROUP BY {', '.join(FEATURES)}, label
"""



def _knn_sql(k_expr: str, select: str) -> str:
    from tarpit.plans.features import RUNNING_TRAINING_FEATURES_SQL

    def scaled(alias: str, src: str) -> str:
        return ", ".join(
            f"({src}.{f} - (SELECT scaler_mean FROM feature_manifest WHERE feature = '{f}'))"
            f" / (SELECT scaler_scale FROM feature_manifest WHERE feature = '{f}') AS {alias}{i}"
            for i, f in enumerate(FEATURES)
        )

    dist = " + ".join(f"(q.q{i} - t.t{i}) * (q.q{i} - t.t{i})" for i in range(len(FEATURES)))
    return f"""
WITH rt AS ({RUNNING_TRAINING_FEATURES_SQL}),
q AS (SELECT seq, {scaled('q', 'rt')} FROM rt),
t AS (SELECT vec_id, label, {scaled('t', 'labeled_vectors')} FROM labeled_vectors),
p AS (SELECT q.seq, t.vec_id, t.label, sqrt({dist}) AS d FROM q, t),
r AS (SELECT seq, label, row_number() OVER (PARTITION BY seq ORDER BY d, vec_id) AS rn FROM p),
v AS (SELECT seq, CAST(count(*) FILTER (WHERE label = 1) AS INTEGER) AS positive_votes FROM r
      WHERE rn <= {k_expr} GROUP BY seq)
{select}
"""


_BEST_K = "(SELECT best_k FROM offline_metrics WHERE model = 'knn')"

KNN_CLASSIFY_SQL = _knn_sql(
    _BEST_K, f"SELECT seq, positive_votes, CAST(positive_votes * 2 > {_BEST_K} AS INTEGER) AS prediction FROM v"
)

KNN_PROBABILITY_SQL = _knn_sql(
    _BEST_K,
    f"SELECT seq, positive_votes / {_BEST_K} AS probability, CAST(positive_votes / {_BEST_K} >= "
    "(SELECT threshold FROM offline_metrics WHERE model = 'knn') AS INTEGER) AS prediction_at_threshold FROM v",
)
