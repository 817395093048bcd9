"""Row-level column expressions: labels, number parsing, flags and calendar parts.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarpit.schema import ANOMALY, ATTACK_EVENT_TYPES, NORMAL

# A decimal or exponent number, after outer white space is trimmed.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def attack_label(eventid: Column | str = "eventid") -> Column:
    """1 when the event type is one of the attack types (exact text), else 0, null too."""
    return F.coalesce(_col(eventid).isin(*ATTACK_EVENT_TYPES), F.lit(False)).cast("int")


def trim_space(c: Column | str) -> Column:
    """Removes outer white space of any kind (Spark's ``trim`` only drops blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_number(c: Column | str) -> Column:
    """The finite number a text holds after trimming, else null (empty, NaN, words)."""
    text = trim_space(c)
    value = text.try_cast("double")
    return F.when(
        text.rlike(NUMBER_PATTERN) & value.isNotNull() & (F.abs(value) != F.lit(float("inf"))),
        value,
    )


def parse_port(c: Column | str) -> Column:
    """A parsed number truncated toward zero to an int; null when it does not fit."""
    return parse_number(c).try_cast("int")


def non_empty(c: Column | str) -> Column:
    """True when the text is neither null nor empty."""
    return F.coalesce(_col(c) != F.lit(""), F.lit(False))


def present_flag(c: Column | str) -> Column:
    """0/1 activity flag: the field carries a non-empty value."""
    return non_empty(c).cast("int")


def key_or_empty(c: Column | str) -> Column:
    """Grouping key where null and empty text are one key, the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def class_name(prediction: Column | str) -> Column:
    """0/1 prediction to its stored label text."""
    return F.when(_col(prediction) == 1, F.lit(ANOMALY)).otherwise(F.lit(NORMAL))


def is_anomaly(label: Column | str) -> Column:
    """True when a stored label is exactly the anomaly text; null labels are not."""
    return F.coalesce(_col(label) == F.lit(ANOMALY), F.lit(False))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour a timestamp falls in (an hourly tumbling window)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """Month (1-12) in UTC."""
    return F.month(utc_date(ts))


def pair_label(first: Column | str, second: Column | str) -> Column:
    """Both models' labels as one label, e.g. ``anomali_normal`` (kNN first)."""
    return F.concat_ws("_", _col(first), _col(second))


def json_record(*cols: Column | str) -> Column:
    """The given columns as one JSON object text (nulls kept as JSON null)."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"})


def format_metric(value: Column | str, grade: Column | str) -> Column:
    """A report cell such as ``0.8158 (Baik)``."""
    return F.format_string("%.4f (%s)", _col(value), _col(grade))
