import pytest

from tarpit.plans import repair


def test_repaired_tables_fit_together(spark, sf_small, tmp_path):
    out = str(tmp_path / "repair")
    kept = repair.repair_results(spark, sf_small, out)
    total = spark.read.parquet(f"{sf_small}/scored_results.parquet")
    table, alerts, removed = (spark.read.parquet(f"{out}/{n}") for n in ("classification_result", "alert_log", "removed_results"))
    assert table.columns == total.columns and table.count() + removed.count() == total.count()
    assert removed.count() > 0 and removed.join(table, removed.kept_id == table.id).count() == removed.count()
    assert {r.result_id for r in alerts.collect()} == {r.id for r in kept.where("alert").collect()}
    again = tmp_path / "again"
    table.write.parquet(str(again / "scored_results.parquet"))
    assert repair.repair_results(spark, str(again)).where("inserts > 1").count() == 0


def test_repair_names_missing_columns(spark, sf_small, tmp_path):
    rows = spark.read.parquet(f"{sf_small}/scored_results.parquet").drop("ground_truth", "latency_ms")
    rows.write.parquet(str(tmp_path / "scored_results.parquet"))
    with pytest.raises(ValueError, match="ground_truth, latency_ms"):
        repair.repair_results(spark, str(tmp_path))
