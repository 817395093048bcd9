"""Grades used by the evaluation scorecard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quality grades: at least 0.90 very good, 0.80 good, 0.70 fair, else needs work.
METRIC_GRADES = ((0.90, "Sangat Baik"), (0.80, "Baik"), (0.70, "Cukup"))
METRIC_GRADE_ELSE = "Perlu Perbaikan"

# Latency grades in ms: under 1000 very good, 2000 good, 3000 fair, else poor.
LATENCY_GRADES = ((1000.0, "Sangat Baik"), (2000.0, "Baik"), (3000.0, "Cukup"))
LATENCY_GRADE_ELSE = "Buruk"


def grade_metric(value: Column) -> Column:
    """Grade of a quality metric, judged on its value rounded to 4 places."""
    v = F.round(value, 4)
    expr = None
    for bound, name in METRIC_GRADES:
        cond = v >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(METRIC_GRADE_ELSE))


def grade_latency(ms: Column) -> Column:
    """Grade of a mean latency in milliseconds."""
    expr = None
    for bound, name in LATENCY_GRADES:
        cond = ms < F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LATENCY_GRADE_ELSE))
