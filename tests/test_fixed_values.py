"""Results worked out by hand, independent of the reference queries."""

import pytest
from pyspark.sql import functions as F

from tarpit.functions.rounding import ratio_half_even, ratio_half_up
from tarpit.operators.bundle import load_bundle
from tarpit.operators.encoding import encode
from tarpit.plans import evaluate


def test_ratios_round_exactly_on_large_counts(spark):
    counts = spark.createDataFrame([(1500, 30_000_001), (1500, 30_000_000), (1, 3), (0, 0)], "n long, d long")
    got = counts.select(ratio_half_up(F.col("n"), F.col("d"), 4), ratio_half_even(F.col("n"), F.col("d"), 4)).collect()
    assert [tuple(r) for r in got] == [(0.0, 0.0), (0.0001, 0.0), (0.3333, 0.3333), (0.0, 0.0)]


def test_bundle_needs_both_models_once(spark, sf_small):
    manifest = spark.read.parquet(f"{sf_small}/feature_manifest.parquet")
    metrics = spark.read.parquet(f"{sf_small}/offline_metrics.parquet")
    assert load_bundle(manifest, metrics).best_k > 0
    for bad in (metrics.where("model = 'knn'"), metrics.unionByName(metrics)):
        with pytest.raises(ValueError, match="exactly one row"):
            load_bundle(manifest, bad)


def test_smallest_code_of_a_repeated_class_counts(spark):
    classes = spark.createDataFrame([(2, "ssh"), (1, "ssh"), (3, "telnet")], "code int, protocol string")
    rows = spark.createDataFrame([("ssh",), ("telnet",), ("SSH",), (None,)], "protocol string")
    got = encode(rows, classes, F.col("protocol")).collect()
    assert {r.protocol: r.protocol_encoded for r in got} == {"ssh": 1, "telnet": 3, "SSH": 0, None: 0}


def test_latency_means_keep_rows_without_truth(spark, sf_small, tmp_path):
    row = evaluate.evaluate_results(spark, sf_small, str(tmp_path / "evaluation")).first()
    both = spark.read.parquet(f"{sf_small}/scored_results.parquet").where("latency_knn_ms is not null and latency_lr_ms is not null")
    assert row.knn_latency_mean == round(both.agg(F.avg("latency_knn_ms")).first()[0], 4)
