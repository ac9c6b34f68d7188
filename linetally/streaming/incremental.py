"""Incremental runs: fold the lines of newly landed files into a stored table.

Each run reads only rows whose ``landed_at`` is after the mark of the newest
commit and at most ``until`` (default: the newest ``landed_at`` present),
aggregates them by key and publishes the aggregate as an update of the stored
table, with the new mark, in one commit. The landed_at filter
reaches the Parquet scan, so row groups and partitions of old files are
skipped. A run that fails before its commit leaves the table as it was, and
running it again reads the same rows; a run after a successful commit finds
nothing new before ``until`` and changes nothing.

A run writes only its own aggregate, so its cost follows the batch, not the
table; the stored rows and the updates combine by key (sum, or max and min)
when the table is read, and are folded into a new base every few updates.
Existing keys are thereby updated and new keys inserted. Malformed lines are
skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import (
    count_by_key,
    drop_missing,
    extremes_by_key,
    parse_access_log,
    parse_counts,
    parse_observations,
    pool_readings,
    sum_by_key,
)
from linetally.streaming.keyed_table import Commit, Rules, extremes_rules, latest_commit, publish, sum_rules

# Name of these jobs as the writer of a table.
WRITER = "incremental runs"


def to_micros(value: datetime | int) -> int:
    """Microseconds since the epoch of a zone-aware datetime, or an int as is."""
    if isinstance(value, int):
        return value
    if value.tzinfo is None:
        raise ValueError("use a datetime with a time zone, or microseconds since the epoch")
    return round(value.timestamp() * 1_000_000)


def landed_after(mark: int | None) -> Column:
    """Rows landed after ``mark`` (microseconds since the epoch); all rows if None.

    ``timestamp_micros`` of a literal folds to a constant, so the filter
    reaches the Parquet scan.
    """
    landed = F.col("landed_at")
    return landed.isNotNull() if mark is None else landed > F.timestamp_micros(F.lit(mark))


def fold_new_lines(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    aggregate: Callable[[DataFrame], DataFrame],
    rules: Rules,
    until: datetime | int | None = None,
) -> Commit | None:
    """Fold lines landed after the stored mark (up to ``until``) into ``table``.

    ``aggregate`` turns a batch of lines into keyed rows; ``rules`` say how
    rows of one key combine. Marks are microseconds since the epoch, so no
    time zone takes part. Returns the newest commit afterwards, or None when
    the table is still empty.
    """
    previous = latest_commit(spark, table)
    if previous and previous.writer != WRITER:
        raise ValueError(f"{table} is written by {previous.writer}; incremental runs need a table of their own")
    mark = int(previous.mark) if previous and previous.mark is not None else None
    if until is None:
        newest = lines.where(landed_after(mark)).agg(F.unix_micros(F.max("landed_at")).alias("m")).first()["m"]
        if newest is None:
            return previous
        upper = int(newest)
    else:
        upper = to_micros(until)
        if mark is not None and upper <= mark:
            return previous
    batch = lines.where(landed_after(mark) & (F.col("landed_at") <= F.timestamp_micros(F.lit(upper))))
    version = 1 if previous is None else previous.version + 1
    return publish(spark, table, aggregate(batch), version, WRITER, upper, rules)


def daily_counts(lines: DataFrame) -> DataFrame:
    """``access_date, cnt`` of a batch of login lines, malformed lines skipped."""
    return count_by_key(parse_access_log(lines, "drop", keep=(), fields=["access_date"]), "access_date")


def key_sums(lines: DataFrame) -> DataFrame:
    """``key, cnt`` sums of a batch of stored count lines, malformed lines skipped."""
    return sum_by_key(parse_counts(lines, "drop", keep=()), "key")


def yearly_reading_extremes(lines: DataFrame) -> DataFrame:
    """``year, max_temp, min_temp`` of a batch of station lines, malformed lines skipped."""
    readings = drop_missing(pool_readings(parse_observations(lines, "drop", keep=()), ["year"]))
    return extremes_by_key(readings, "year")


def daily_access_count_incremental(
    spark: SparkSession, lines: DataFrame, table: str, until: datetime | int | None = None
) -> Commit | None:
    """Add the login lines of newly landed files to a stored per-date count table."""
    return fold_new_lines(spark, lines, table, daily_counts, sum_rules(["access_date"]), until)


def merge_count_tables_incremental(
    spark: SparkSession, lines: DataFrame, table: str, until: datetime | int | None = None
) -> Commit | None:
    """Add newly landed stored count lines to one merged key/count table."""
    return fold_new_lines(spark, lines, table, key_sums, sum_rules(["key"]), until)


def yearly_extremes_incremental(
    spark: SparkSession, lines: DataFrame, table: str, until: datetime | int | None = None
) -> Commit | None:
    """Fold newly landed station summary lines into a stored yearly extremes table."""
    return fold_new_lines(spark, lines, table, yearly_reading_extremes, extremes_rules(["year"]), until)
