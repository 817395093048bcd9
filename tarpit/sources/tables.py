"""Readers for the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarpit.schema import RAW_EVENT_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a folder laid out as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Writes a table to the shared run folder and reads it back.

    Later steps start from the files: nothing is computed twice, lost executors cost
    no recomputation, and Spark knows the true size when it chooses a join.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw event export under the explicit all-nullable schema; no inference.

    ``fmt`` is any Spark source that can honour a schema (parquet, json, orc or
    a connector). Columns the export lacks come back as nulls.
    """
    return spark.read.schema(RAW_EVENT_SCHEMA).format(fmt).load(path)


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, table_path(data_dir, "honeypot_events"))


def stream_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A path the file stream source accepts for a table: its folder, or a glob
    that matches exactly the single file when the table is one Parquet file."""
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path
