"""CSV hand-off between stages that round-trips text exactly.

Values may hold quotes, commas, newlines, tabs, outer spaces and non-ASCII
text, and texts such as ``null`` or ``NA`` stay text. The only change a
round trip makes is that an empty string comes back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Microsecond timestamps with an explicit offset, so instants survive any zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# A file whose values hold newlines can't be split, so one task reads all of it.
ROWS_PER_FILE = 250_000

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads CSV written by ``write_csv`` under an explicit schema (no inference)."""
    return spark.read.schema(schema).options(**_OPTIONS).option("multiLine", "true").option(
        "mode", "FAILFAST"
    ).csv(path)
