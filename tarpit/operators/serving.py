"""Serving-mode feature vectors: running counters plus the live scorer's defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarpit.functions import attack_label, non_empty, parse_number, parse_port, present_flag
from tarpit.operators.encoding import encode, protocol_value
from tarpit.operators.features import DEFAULT_BUCKET_ROWS, running_features
from tarpit.schema import FEATURES

NUMERIC_TEXT_FIELDS = ("src_port", "dst_port", "duration")


def cast_error() -> Column:
    """Comma-joined names of non-empty numeric fields that do not parse, else null."""
    failures = [
        F.when(non_empty(c) & (parse_port(c) if c != "duration" else parse_number(c)).isNull(), F.lit(c))
        for c in NUMERIC_TEXT_FIELDS
    ]
    names = F.array_compact(F.array(*failures))
    return F.when(F.size(names) > 0, F.array_join(names, ","))


def serving_values(df: DataFrame) -> DataFrame:
    """Adds the defaulted port, duration and protocol values the live scorer uses."""
    dst = parse_port("dst_port")
    return df.select(
        "*",
        F.coalesce(parse_port("src_port"), F.lit(0)).alias("src_port_value"),
        F.when(dst.isNull() | (dst == 0), F.lit(22)).otherwise(dst).alias("dst_port_value"),
        F.coalesce(parse_number("duration"), F.lit(0.0)).alias("duration_value"),
        protocol_value("protocol").alias("protocol_value"),
        present_flag("input").alias("has_command"),
        present_flag("url").alias("has_download"),
        present_flag("outfile").alias("has_upload"),
        present_flag("shasum").alias("has_malware"),
        attack_label().alias("label"),
        cast_error().alias("cast_error"),
    )


def serving_features(
    events: DataFrame,
    classes: DataFrame,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    distinct_credentials: bool = False,
) -> DataFrame:
    """Every event with running counters, defaults, encoded protocol and its cast error.

    Counters advance for every event, including those whose numeric text does
    not parse; callers set those aside by ``cast_error``.
    """
    # Values come first, so the counters' shuffles carry flags instead of raw text
    # that the caller does not select.
    counted = running_features(serving_values(events), bucket_rows, distinct_credentials)
    return encode(counted, classes, F.col("protocol_value"))


def feature_columns(df: DataFrame) -> list[Column]:
    """The 19 features as doubles, in model order, from a serving_features frame."""
    source = {
        "src_port": "src_port_value",
        "dst_port": "dst_port_value",
        "duration": "duration_value",
    }
    return [F.col(source.get(f, f)).cast("double").alias(f) for f in FEATURES]


def training_rows(features: DataFrame) -> DataFrame:
    """The serving-mode training table: seq, 19 doubles and label, parse failures left out."""
    ok = features.where(F.col("cast_error").isNull())
    return ok.select("seq", *feature_columns(ok), "label")
