import numpy as np
import pandas as pd
import pytest
from tarpit.plans import models as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.scale_features, Q.SCALE_FEATURES_SQL),
    (Q.fit_scaler, Q.FIT_SCALER_SQL),
    (Q.logistic_score, Q.LOGISTIC_SCORE_SQL),
    (Q.pr_curve, Q.PR_CURVE_SQL),
    (Q.tune_threshold, Q.TUNE_THRESHOLD_SQL),
    (Q.dedup_features, Q.DEDUP_FEATURES_SQL),
    (Q.dedup_rows, Q.DEDUP_ROWS_SQL),
    (Q.knn_join_embeddings, Q.KNN_JOIN_EMBEDDINGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_medium, query, sql):
    assert_same(query(spark, sf_medium), duck(sf_medium), sql)


@pytest.mark.parametrize("query,sql", [(Q.knn_classify, Q.KNN_CLASSIFY_SQL), (Q.knn_probability, Q.KNN_PROBABILITY_SQL)],
                         ids=["knn_classify", "knn_probability"])
def test_knn_matches_sql(spark, sf_medium, query, sql):
    assert_same(query(spark, sf_medium), duck(sf_medium), sql)


def _brute(q, t, tid, k, exclude=None):
    out = []
    for i, row in enumerate(q):
        d = np.sqrt(((t - row) ** 2).sum(1))
        order = sorted((d[j], tid[j]) for j in range(len(t)) if exclude is None or tid[j] != exclude[i])
        out.append([x[1] for x in order[:k]])
    return out


def _newton(z, y, c):
    n, d = z.shape
    X = np.hstack([np.ones((n, 1)), z])
    w = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(X @ w)))
        g = c * X.T @ (p - y) + reg @ w
        h = c * (X.T * (p * (1 - p))) @ X + reg
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


@pytest.mark.parametrize("c", [1.0, 100.0])
def test_fit_logistic_matches_exact_minimiser(spark, sf_small, c):
    got = {r.term: r.coefficient for r in Q.fit_logistic(spark, sf_small, c=c).collect()}
    pdf = Q.scale_features(spark, sf_small).toPandas()
    z = np.stack(pdf["features"].to_numpy())
    w = _newton(z, pdf["label"].to_numpy().astype(float), c)
    assert got["intercept"] == pytest.approx(w[0], abs=1e-5)
    feats = [k for k in got if k != "intercept"]
    assert len(feats) == 19
    manifest = pd.read_parquet(f"{sf_small}/feature_manifest.parquet").sort_values("position")
    for i, f in enumerate(manifest["feature"]):
        assert got[f] == pytest.approx(w[i + 1], abs=1e-5)


def test_stratified_split_quota_and_determinism(spark, sf_medium):
    a = Q.stratified_split(spark, sf_medium).toPandas()
    b = Q.stratified_split(spark, sf_medium).toPandas()
    assert a.sort_values("vec_id").equals(b.sort_values("vec_id"))
    for label, g in a.groupby("label"):
        assert abs((g["split"] == "test").sum() - round(0.2 * len(g))) <= 1
    assert set(a["split"]) == {"train", "test"}
    c = Q.stratified_split(spark, sf_medium, seed=7).toPandas()
    assert not a.sort_values("vec_id")["split"].reset_index(drop=True).equals(
        c.sort_values("vec_id")["split"].reset_index(drop=True))


def test_smote_parity_and_segments(spark, sf_small):
    out = Q.smote(spark, sf_small).toPandas()
    counts = out.groupby("label").size()
    assert counts.iloc[0] == counts.iloc[1]
    assert out["vec_id"].is_unique
    orig = out[~out["synthetic"]]
    syn = out[out["synthetic"]]
    assert len(orig) == len(pd.read_parquet(f"{sf_small}/labeled_vectors.parquet"))
    minority = orig[orig["label"] == syn["label"].iloc[0]]
    m = np.stack(minority["features"].to_numpy())
    for f in syn["features"].head(50):
        p = np.asarray(f)
        # Each synthetic point lies on a segment between two minority points.
        ok = False
        for a in m:
            diff = p - a
            for b in m:
                seg = b - a
                if np.allclose(diff, 0) or (
                    np.dot(seg, seg) > 0 and np.allclose(diff, seg * np.dot(diff, seg) / np.dot(seg, seg))
                    and 0 <= np.dot(diff, seg) / np.dot(seg, seg) <= 1
                ):
                    ok = True
                    break
            if ok:
                break
        assert ok


def test_tune_k_and_c(spark, sf_small):
    k = Q.tune_k(spark, sf_small).collect()
    assert [r.k for r in sorted(k, key=lambda r: r.k)] == list(range(1, 22, 2))
    assert sum(r.best for r in k) == 1
    c = Q.tune_c(spark, sf_small).collect()
    assert len(c) == 8 and sum(r.best for r in c) == 1


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, data_root, query, sql):
    path = f"{data_root}/odd"
    assert_same(query(spark, path), duck(path), sql)
