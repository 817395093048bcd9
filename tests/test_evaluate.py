import pandas as pd
import pytest

from tarpit.plans import evaluate as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.confusion_matrix, Q.CONFUSION_MATRIX_SQL),
    (Q.binary_metrics, Q.BINARY_METRICS_SQL),
    (Q.compare_models, Q.COMPARE_MODELS_SQL),
    (Q.acceptance_gate, Q.ACCEPTANCE_GATE_SQL),
    (Q.prediction_bias, Q.PREDICTION_BIAS_SQL),
    (Q.prediction_distribution, Q.PREDICTION_DISTRIBUTION_SQL),
    (Q.table_counts, Q.TABLE_COUNTS_SQL),
    (Q.run_summary, Q.RUN_SUMMARY_SQL),
    (Q.agreement_matrix, Q.AGREEMENT_MATRIX_SQL),
    (Q.agreement_rate, Q.AGREEMENT_RATE_SQL),
    (Q.offline_vs_streaming, Q.OFFLINE_VS_STREAMING_SQL),
    (Q.scorecard, Q.SCORECARD_SQL),
    (Q.latency_stats, Q.LATENCY_STATS_SQL),
    (Q.latency_comparison, Q.LATENCY_COMPARISON_SQL),
    (Q.latency_by_window, Q.LATENCY_BY_WINDOW_SQL),
    (Q.latency_histogram, Q.LATENCY_HISTOGRAM_SQL),
    (Q.latency_box_stats, Q.LATENCY_BOX_STATS_SQL),
    (Q.latest_results, Q.LATEST_RESULTS_SQL),
    (Q.latest_anomalies, Q.LATEST_ANOMALIES_SQL),
    (Q.anomalies_by_ip, Q.ANOMALIES_BY_IP_SQL),
    (Q.evaluate_results, Q.EVALUATE_RESULTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_medium, query, sql):
    assert_same(query(spark, sf_medium), duck(sf_medium), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_odd_rows(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    for query, sql in CASES:
        assert_same(query(spark, path), duck(path), sql)


def test_approx_percentiles_rank_error(spark, sf_medium):
    got = Q.approx_latency_percentiles(spark, sf_medium).collect()
    res = pd.read_parquet(f"{sf_medium}/scored_results.parquet")
    cols = {"knn": "latency_knn_ms", "lr": "latency_lr_ms", "total": "latency_ms"}
    assert len(got) == 9
    for r in got:
        values = res[cols[r.series]].dropna().sort_values().to_numpy()
        n = len(values)
        target = int(-(-r.q * n // 1))
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks, r
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def _published_run(spark, tmp_path):
    # Label triples rebuilt from the counts of a published run: the four
    # (kNN, LR) label pairs, each split by ground truth.
    pairs = [
        ("normal", "normal", 100, 6014),
        ("normal", "anomali", 734, 2413),
        ("anomali", "normal", 71, 370),
        ("anomali", "anomali", 7901, 2397),
    ]
    rows = []
    for k, r, pos, neg in pairs:
        rows += [(k, r, 1)] * pos + [(k, r, 0)] * neg
    df = pd.DataFrame(rows, columns=["label_knn", "label_lr", "ground_truth"])
    df.insert(0, "id", range(1, len(df) + 1))
    df["latency_ms"] = 1.0
    df["latency_knn_ms"] = 2.0
    df["latency_lr_ms"] = 1.0
    df["window_id"] = df["id"]
    df["src_ip"] = "10.0.0.1"
    df["session_id"] = "s"
    df["created_at"] = pd.Timestamp("2026-04-01")
    df.to_parquet(tmp_path / "scored_results.parquet")
    offline = pd.DataFrame(
        {
            "model": ["knn", "logistic_regression"],
            "accuracy": [0.9978, 0.998],
            "precision": [0.9236, 0.9187],
            "recall": [0.9732, 0.9866],
            "f1_score": [0.9477, 0.9515],
        }
    )
    offline.to_parquet(tmp_path / "offline_metrics.parquet")
    return str(tmp_path)


def test_published_run(spark, tmp_path):
    d = _published_run(spark, tmp_path)
    m = {r.model: r for r in Q.binary_metrics(spark, d).collect()}
    assert (m["knn"].precision, m["knn"].recall, m["knn"].f1) == (0.7423, 0.9053, 0.8158)
    assert (m["lr"].accuracy, m["lr"].precision, m["lr"].recall, m["lr"].f1) == (0.751, 0.6422, 0.9806, 0.7761)
    assert abs(m["knn"].accuracy - 0.8199) <= 0.0001
    cm = {r.model: (r.tp, r.fp, r.fn, r.tn) for r in Q.confusion_matrix(spark, d).collect()}
    assert cm == {"knn": (7972, 2767, 834, 8427), "lr": (8635, 4810, 171, 6384)}
    assert Q.table_counts(spark, d).first().alerts == 13886
    rate = Q.agreement_rate(spark, d).first()
    assert round(rate.agreement_pct, 2) == 82.06
    pct = {r.ord: r.pct for r in Q.agreement_matrix(spark, d).collect()}
    assert pct[3] == 2.2
    grades = {(r.model, r.phase, r.metric): r.grade for r in Q.scorecard(spark, d).collect()}
    assert grades[("knn", "streaming", "f1")] == "Baik"
    assert grades[("lr", "streaming", "accuracy")] == "Cukup"
    assert grades[("knn", "offline", "f1")] == "Sangat Baik"
    assert grades[("knn", "streaming", "mean_latency_ms")] == "Sangat Baik"


def test_classification_report_sums(spark, tmp_path):
    d = _published_run(spark, tmp_path)
    rows = {(r.model, r.row_name): r for r in Q.classification_report(spark, d).collect()}
    assert rows[("knn", "1")].support == 8806 and rows[("knn", "0")].support == 11194
    assert rows[("knn", "1")].precision == pytest.approx(7972 / 10739)
    assert rows[("knn", "accuracy")].precision is None
    assert rows[("knn", "accuracy")].f1 == pytest.approx(16399 / 20000)
    macro = rows[("lr", "macro avg")]
    assert macro.recall == pytest.approx((8635 / 8806 + 6384 / 11194) / 2)


def test_no_predicted_positives(spark, tmp_path):
    df = pd.DataFrame(
        {"id": [1, 2], "label_knn": ["normal", "normal"], "label_lr": ["normal", "normal"], "ground_truth": [1, 0],
         "latency_ms": [1.0, 2.0]}
    )
    df.to_parquet(tmp_path / "scored_results.parquet")
    m = {r.model: r for r in Q.binary_metrics(spark, str(tmp_path)).collect()}
    assert m["knn"].precision == 0.0 and m["knn"].f1 == 0.0 and m["knn"].accuracy == 0.5
    assert Q.agreement_matrix(spark, str(tmp_path)).count() == 4
