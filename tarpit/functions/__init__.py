"""Column expressions shared by the jobs."""

from tarpit.functions.columns import (
    attack_label,
    class_name,
    format_metric,
    is_anomaly,
    json_record,
    key_or_empty,
    non_empty,
    pair_label,
    parse_number,
    parse_port,
    present_flag,
    trim_space,
    utc_date,
    utc_hour,
    utc_hour_start,
    utc_month,
)
from tarpit.functions.grades import grade_latency, grade_metric
from tarpit.functions.rounding import ratio_half_even, ratio_half_up, safe_ratio

__all__ = [
    "attack_label",
    "class_name",
    "format_metric",
    "grade_latency",
    "grade_metric",
    "is_anomaly",
    "json_record",
    "key_or_empty",
    "non_empty",
    "pair_label",
    "parse_number",
    "parse_port",
    "present_flag",
    "ratio_half_even",
    "ratio_half_up",
    "safe_ratio",
    "trim_space",
    "utc_date",
    "utc_hour",
    "utc_hour_start",
    "utc_month",
]
