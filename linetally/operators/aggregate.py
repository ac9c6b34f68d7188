"""Grouped aggregations and the reading-level steps of the extremes job.

Every aggregate here is decomposable, so Spark computes a partial aggregate in
each task before the hash exchange (a map-side combine) and a hot key adds one
row per task to the shuffle, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.records import MISSING_READING


def _names(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by_key(df: DataFrame, keys: str | Sequence[str], name: str = "cnt") -> DataFrame:
    """Number of rows per key as BIGINT; not a distinct count."""
    return df.groupBy(*_names(keys)).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(
    df: DataFrame, keys: str | Sequence[str], col: str = "cnt", name: str = "cnt"
) -> DataFrame:
    """Sum of a BIGINT column per key."""
    return df.groupBy(*_names(keys)).agg(F.sum(col).cast("long").alias(name))


def extremes_by_key(
    df: DataFrame,
    keys: str | Sequence[str],
    col: str = "reading",
    max_name: str = "max_temp",
    min_name: str = "min_temp",
) -> DataFrame:
    """Greatest and least value of ``col`` per key, in one pass."""
    return df.groupBy(*_names(keys)).agg(
        F.max(col).alias(max_name), F.min(col).alias(min_name)
    )


def pooled_extremes(
    df: DataFrame,
    keys: str | Sequence[str],
    max_col: str = "max_temp",
    min_col: str = "min_temp",
) -> DataFrame:
    """Per key, the greatest and least of the pooled values of two columns."""
    return df.groupBy(*_names(keys)).agg(
        F.max(F.greatest(max_col, min_col)).alias(max_col),
        F.min(F.least(max_col, min_col)).alias(min_col),
    )


def pool_readings(
    df: DataFrame,
    ids: Sequence[str],
    cols: Sequence[str] = ("high", "low"),
    name: str = "reading",
) -> DataFrame:
    """Unpivot ``cols`` into one ``name`` column: one row per column per row in.

    No label says which column a reading came from.
    """
    return df.unpivot(list(ids), list(cols), "_kind", name).drop("_kind")


def drop_missing(df: DataFrame, col: str = "reading", sentinel: float = MISSING_READING) -> DataFrame:
    """Drop readings equal to the missing marker, one reading at a time."""
    return df.where(F.col(col) != F.lit(sentinel))
