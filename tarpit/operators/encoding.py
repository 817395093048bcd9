"""Protocol encoder: fit sorted classes, encode values with a stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def protocol_value(c: str = "protocol") -> Column:
    """The protocol text, with null and empty read as ``unknown``."""
    return F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(UNKNOWN))


def fit_encoder(events: DataFrame, c: str = "protocol") -> DataFrame:
    """Distinct protocol values numbered from 0 in ascending code-point order."""
    classes = events.select(protocol_value(c).alias("protocol")).distinct()
    code = (F.row_number().over(Window.orderBy("protocol")) - F.lit(1)).cast("int")
    return classes.select(code.alias("code"), "protocol")


def encode(
    df: DataFrame,
    classes: DataFrame,
    value: Column,
    out: str = "protocol_encoded",
    unseen: int = 0,
) -> DataFrame:
    """Adds the code of ``value`` from a (code, protocol) table; unseen values get ``unseen``.

    Where a value has several codes the smallest counts. Spark broadcasts a small table.
    """
    lookup = classes.groupBy(F.col("protocol").alias("__value")).agg(F.min("code").alias("__code"))
    joined = df.withColumn("__value", value).join(lookup, "__value", "left")
    return joined.select(*df.columns, F.coalesce(F.col("__code"), F.lit(unseen)).cast("int").alias(out))
