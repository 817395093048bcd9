"""Small relational helpers used across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ONE = "__one"


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Adds the columns of a one-row aggregate to every row of ``df``.

    ``totals`` must be a global aggregate (exactly one row), so broadcasting it
    is always safe.
    """
    left = df.withColumn(_ONE, F.lit(1))
    right = F.broadcast(totals.withColumn(_ONE, F.lit(1)))
    return left.join(right, _ONE).drop(_ONE)


def require_columns(df: DataFrame, names: Sequence[str], table: str) -> DataFrame:
    """``df`` itself; fails with the missing names when it lacks a column a job needs."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks the columns {', '.join(missing)}")
    return df


def top_n(
    counts: DataFrame,
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    ``n`` rows), so only ``n`` rows per partition reach the final sort.
    """
    top = counts.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rows_from_structs(one_row: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Turns one wide row into several narrow rows, one per struct."""
    return one_row.select(F.inline(F.array(*structs)))
