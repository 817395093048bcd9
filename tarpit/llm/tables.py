"""Intermediate tables and document keys shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarpit.session import run_folder
from tarpit.sources.tables import stored


#: Rows in one file of a lookup table.
LOOKUP_ROWS = 200_000


def lookup(df: DataFrame, folder: str, name: str) -> DataFrame:
    """A stored table in as few files as its rows need.

    Hundreds of nearly empty files make a small table look large, and Spark would then
    shuffle the other side of a join instead of broadcasting this one.
    """
    loose = stored(df, folder, f"{name}_loose")
    return stored(loose.repartition(parts(loose.count(), LOOKUP_ROWS)), folder, name)


def new_run(df_or_spark: DataFrame | SparkSession, job: str) -> str:
    spark = df_or_spark if isinstance(df_or_spark, SparkSession) else df_or_spark.sparkSession
    return run_folder(spark, job)


def document_key(id_col: str, text_col: str) -> Column:
    """Identifies a document by id and text: never null, equal only for repeated rows."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text"))


def packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``key``, ``text`` and the whole input row as ``row``.

    Keeping the caller's columns inside one struct leaves no name that could clash
    with an operator's own columns.
    """
    return docs.select(
        document_key(id_col, text_col).alias("key"),
        F.col(text_col).alias("text"),
        F.struct("*").alias("row"),
    )


def parts(amount: float | None, each: int) -> int:
    """How many groups of about ``each`` an amount makes, at least one."""
    return max(1, math.ceil((amount or 0) / each))
