"""Profiling operators over an event DataFrame.

All counts are exact. Grouped counts use hash aggregation with map-side
partial aggregation, so a hot key (one scanner IP sending a third of all
events) costs one partial counter per task, not a skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarpit.functions import parse_number, parse_port, ratio_half_even, utc_date, utc_hour
from tarpit.operators.common import attach_totals, rows_from_structs, top_n
from tarpit.operators.quantiles import quantile_table


def value_counts(df: DataFrame, key: Column | str, name: str, count_col: str = "events") -> DataFrame:
    """Rows per non-null value of ``key``."""
    k = F.col(key) if isinstance(key, str) else key
    return df.where(k.isNotNull()).groupBy(k.alias(name)).agg(F.count(F.lit(1)).alias(count_col))


def value_counts_with_total(
    df: DataFrame, key: str, count_col: str, distinct_col: str
) -> DataFrame:
    """Rows per non-null value plus the number of distinct values on every row."""
    counts = value_counts(df, key, key, count_col)
    total = counts.agg(F.count(F.lit(1)).alias(distinct_col))
    return attach_totals(counts, total)


def top_values(
    df: DataFrame, key: Column | str, name: str, n: int = 10, count_col: str = "events"
) -> DataFrame:
    """The ``n`` most frequent non-null values; ties by value ascending."""
    counts = value_counts(df, key, name, count_col)
    ranked = top_n(counts, [F.desc(count_col), F.asc(name)], n)
    return ranked.select("rank", name, count_col)


def login_events(df: DataFrame) -> DataFrame:
    """Events whose type mentions login in any case."""
    return df.where(F.lower(F.col("eventid")).contains("login"))


def column_profile(df: DataFrame) -> DataFrame:
    """Type and non-null count of every column, in table order."""
    fields = df.schema.fields
    one = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)],
    )
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.col(f"__nn{i}").alias("non_null"),
            F.col("__rows").alias("rows"),
        )
        for i, f in enumerate(fields)
    ]
    return rows_from_structs(one, structs)


def missing_values(df: DataFrame) -> DataFrame:
    """Null count and share of every column that has nulls, most missing first."""
    cols = df.columns
    one = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__m{i}") for i, c in enumerate(cols)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__m{i}").alias("missing"),
            ratio_half_even(F.col(f"__m{i}"), F.col("__rows"), 2, scale=100).alias("missing_pct"),
        )
        for i, c in enumerate(cols)
    ]
    rows = rows_from_structs(one, structs).where(F.col("missing") > 0)
    ranked = top_n(rows, [F.desc("missing"), F.asc("column_name")], len(cols))
    return ranked.select("column_name", "missing", "missing_pct", "rank")


def _stats(x: Column, prefix: str) -> list[Column]:
    return [
        F.count(x).alias(f"{prefix}_count"),
        F.avg(x).alias(f"{prefix}_mean"),
        F.stddev_samp(x).alias(f"{prefix}_stddev"),
        F.min(x).alias(f"{prefix}_min"),
        F.max(x).alias(f"{prefix}_max"),
    ]


def _stats_struct(prefix: str, extra: Sequence[Column] = ()) -> Column:
    return F.struct(
        *extra,
        F.col(f"{prefix}_count").alias("count"),
        F.col(f"{prefix}_mean").alias("mean"),
        F.col(f"{prefix}_stddev").alias("stddev"),
        F.col(f"{prefix}_min").alias("min"),
        F.col(f"{prefix}_max").alias("max"),
    )


QUARTILES = (0.25, 0.5, 0.75)


def describe_numeric(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of numeric text fields.

    One global aggregate computes the moments of every field in one scan; the
    quartiles are exact (linear interpolation between order statistics) and
    found by rank, without gathering a field's values into one task.
    """
    aggs = []
    for i, f in enumerate(fields):
        aggs += _stats(parse_number(f), f"f{i}")
    one = df.agg(*aggs)
    structs = [_stats_struct(f"f{i}", [F.lit(f).alias("field")]) for i, f in enumerate(fields)]
    moments = rows_from_structs(one, structs)
    values = df.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), parse_number(f).alias("value")) for f in fields]))
    )
    quart = quantile_table(values, "field", "value", QUARTILES, ("p25", "p50", "p75"), fields)
    joined = moments.join(F.broadcast(quart), "field", "left")
    return joined.select("field", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def duration_stats(df: DataFrame) -> DataFrame:
    """describe_numeric for the duration texts that parse, in one row."""
    return describe_numeric(df, ["duration"]).drop("field")


# ------------------------------------------------ one-scan profile counts
#
# profile_counts expands every event into (dimension, value) pairs and counts
# them in one hash aggregate, as GROUPING SETS would: the whole profile then
# costs one scan of the log instead of one per report. Values are carried as
# text and typed again when a report is read from the counts.

ALL = "all"
MISSING = "missing"
BLANK = "missing_or_empty"
BLANK_FIELDS = ("src_port", "duration")

# Report dimensions and the type their values have in the reports.
DIMENSION_TYPES = {
    "eventid": "string",
    "src_ip": "string",
    "username": "string",
    "password": "string",
    "src_port": "int",
    "hour": "int",
    "day": "date",
}


def _dimensions() -> dict[str, Column]:
    login = F.lower(F.col("eventid")).contains("login")
    return {
        "eventid": F.col("eventid"),
        "src_ip": F.col("src_ip"),
        "username": F.when(login, F.col("username")),
        "password": F.when(login, F.col("password")),
        "src_port": parse_port("src_port"),
        "hour": utc_hour("timestamp"),
        "day": utc_date("timestamp"),
    }


def profile_counts(df: DataFrame) -> DataFrame:
    """Counts per (dimension, value) for every profile report, in one scan.

    Besides the report dimensions it counts, under ``all``, every row with the
    sum and count of the parsed durations; under ``missing``, each column name
    once per row where that column is null; under ``missing_or_empty``, the
    same for null or empty ``src_port`` and ``duration``. Columns: ``dim``,
    ``value`` (text), ``n``, ``num_sum``, ``num_count``. Partial aggregation
    keeps a hot value to one counter per task before the shuffle.
    """
    def pair(dim: str, value: Column, num: Column = F.lit(None).cast("double")) -> Column:
        return F.struct(F.lit(dim).alias("dim"), value.cast("string").alias("value"), num.alias("num"))

    pairs = [pair(ALL, F.lit(""), parse_number("duration"))]
    pairs += [pair(name, value) for name, value in _dimensions().items()]
    pairs += [pair(MISSING, F.when(F.col(c).isNull(), F.lit(c))) for c in df.columns]
    for c in BLANK_FIELDS:
        pairs.append(pair(BLANK, F.when(F.col(c).isNull() | (F.col(c) == F.lit("")), F.lit(c))))
    return (
        df.select(F.inline(F.array(*pairs)))
        .where(F.col("value").isNotNull())
        .groupBy("dim", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("num").alias("num_sum"), F.count("num").alias("num_count"))
    )


def _dim(counts: DataFrame, name: str, alias: str, count_col: str) -> DataFrame:
    typ = DIMENSION_TYPES.get(name, "string")
    return counts.where(F.col("dim") == F.lit(name)).select(
        F.col("value").cast(typ).alias(alias), F.col("n").alias(count_col)
    )


def reports_from_counts(counts: DataFrame, columns: int) -> dict[str, DataFrame]:
    """The profile reports, each equal to its own one-report job, from ``profile_counts``.

    ``columns`` is the number of columns of the profiled table.
    """

    def top(name: str, count_col: str = "events") -> DataFrame:
        c = _dim(counts, name, name, count_col)
        return top_n(c, [F.desc(count_col), F.asc(name)], 10).select("rank", name, count_col)

    types = _dim(counts, "eventid", "eventid", "events")
    rows = counts.where(F.col("dim") == F.lit(ALL)).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("__rows"))
    missing = attach_totals(_dim(counts, MISSING, "column_name", "missing"), rows).select(
        "column_name", "missing", ratio_half_even(F.col("missing"), F.col("__rows"), 2, scale=100).alias("missing_pct")
    )
    ranked = top_n(missing, [F.desc("missing"), F.asc("column_name")], columns)
    return {
        "missing_values": ranked.select("column_name", "missing", "missing_pct", "rank"),
        "event_type_counts": attach_totals(types, types.agg(F.count(F.lit(1)).alias("types"))),
        "top_event_types": top("eventid"),
        "top_attackers": top("src_ip"),
        "top_usernames": top("username", "attempts"),
        "top_passwords": top("password", "attempts"),
        "top_source_ports": top("src_port"),
        "hourly_activity": _dim(counts, "hour", "hour", "events"),
        "daily_trend": _dim(counts, "day", "day", "events"),
    }


def summary_from_counts(counts: DataFrame, columns: int) -> DataFrame:
    """One-row summary from ``profile_counts``: size, distinct and most frequent type and IP, duration, gaps."""

    def mode(name: str, alias: str) -> DataFrame:
        c = counts.where(F.col("dim") == F.lit(name))
        return c.orderBy(F.desc("n"), F.asc("value")).limit(1).select(F.col("value").alias(alias))

    def blank(c: str) -> Column:
        hit = (F.col("dim") == F.lit(BLANK)) & (F.col("value") == F.lit(c))
        return F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0))

    is_all = F.col("dim") == F.lit(ALL)
    rows = F.coalesce(F.sum(F.when(is_all, F.col("n"))), F.lit(0))
    base = counts.agg(
        rows.alias("rows"),
        F.lit(columns).cast("int").alias("columns"),
        F.count_if(F.col("dim") == F.lit("eventid")).alias("event_types"),
        F.count_if(F.col("dim") == F.lit("src_ip")).alias("source_ips"),
        F.try_divide(F.sum(F.when(is_all, F.col("num_sum"))), F.sum(F.when(is_all, F.col("num_count")))).alias(
            "mean_duration"
        ),
        ratio_half_even(blank("src_port"), rows, 2, scale=100).alias("src_port_missing_pct"),
        ratio_half_even(blank("duration"), rows, 2, scale=100).alias("duration_missing_pct"),
    )
    joined = base.join(F.broadcast(mode("eventid", "top_event_type")), how="left").join(
        F.broadcast(mode("src_ip", "top_source_ip")), how="left"
    )
    return joined.select(
        "rows",
        "columns",
        "event_types",
        "top_event_type",
        "source_ips",
        "top_source_ip",
        "mean_duration",
        "src_port_missing_pct",
        "duration_missing_pct",
    )


__all__ = [
    "column_profile",
    "profile_counts",
    "reports_from_counts",
    "summary_from_counts",
    "describe_numeric",
    "duration_stats",
    "login_events",
    "missing_values",
    "top_values",
    "value_counts",
    "value_counts_with_total",
]
