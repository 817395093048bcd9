"""Small reports written and read as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_report(report: DataFrame, path: str) -> None:
    """Writes a small report as JSON lines in one file; fails if ``path`` exists."""
    report.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_report(
    spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = False
) -> DataFrame:
    """Reads a JSON report; an indented single-document file needs ``multi_line``."""
    reader = spark.read.option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
