"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """Lower-cases A to Z and leaves every other character as it is."""
    lowered = F.lower(text)
    return (
        F.when(lowered == text, text)
        .when(F.octet_length(text) == F.length(text), lowered)
        .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    )


def uniform(*values: Column | int) -> Column:
    """A number in [0, 1) that depends only on the values."""
    hashed = F.xxhash64(*(F.lit(v) if isinstance(v, int) else v for v in values))
    return F.pmod(hashed, F.lit(1 << 52)) / F.lit(float(1 << 52))
