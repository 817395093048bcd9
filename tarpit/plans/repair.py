"""Repair of result tables into which retried pages inserted events again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarpit.functions import is_anomaly
from tarpit.operators.common import require_columns
from tarpit.plans.evaluate import EVALUATED_COLUMNS, alerts_of, results
from tarpit.session import run_folder
from tarpit.sources.tables import stored

#: Inserts that agree in these columns are of the same scored event.
SAME_EVENT = ("window_id", "session_id", "src_ip", "session_event_count", "ip_total_events")


def repair_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keeps the first insert of each scored event and returns what was kept.

    Writes into ``out_dir``: ``classification_result`` (the kept rows with all their
    columns), ``alert_log`` (built anew from them) and ``removed_results`` (later inserts,
    with the id that was kept in their place).
    """
    out = out_dir or run_folder(spark, "repair")
    rows = require_columns(results(spark, data_dir), (*SAME_EVENT, *EVALUATED_COLUMNS), "scored_results")
    event = F.struct(*SAME_EVENT)
    groups = stored(
        rows.groupBy(event.alias("event")).agg(
            F.min("id").alias("kept_id"), F.max("id").alias("last_id"), F.count(F.lit(1)).alias("inserts")
        ),
        out, "_events",
    )
    repeated = groups.where("inserts > 1").select("event", "kept_id")
    removed = rows.withColumn("event", event).join(repeated, "event").where("id <> kept_id").drop("event")
    stored(removed, out, "removed_results")
    kept = stored(rows.join(groups.select(F.col("kept_id").alias("id")), "id", "left_semi"), out, "classification_result")
    stored(alerts_of(kept), out, "alert_log")
    return kept.join(groups.withColumnRenamed("kept_id", "id"), "id").select(
        "id", "session_id", "src_ip", "label_knn", "label_lr", "ground_truth", "inserts", "last_id",
        (is_anomaly("label_knn") | is_anomaly("label_lr")).alias("alert"),
    )


REPAIR_RESULTS_SQL = """
WITH g AS (
  SELECT min(id) AS id, count(*) AS inserts, max(id) AS last_id FROM scored_results
  GROUP BY window_id, session_id, src_ip, session_event_count, ip_total_events)
SELECT id, session_id, src_ip, label_knn, label_lr, ground_truth, inserts, last_id,
  coalesce(label_knn = 'anomali', FALSE) OR coalesce(label_lr = 'anomali', FALSE) AS alert
FROM scored_results JOIN g USING (id)
"""
