"""Stored yearly record jobs: sorting and merging ``year max min`` lines.

Yearly records are outputs of earlier yearly-extremes runs. Values are read at
full precision and nothing is filtered: a stored ``99999.0``, ``-99999.0`` or
``999.0`` stays a value. Sorts keep every record, duplicates included, and
break ties by a row id for range partitioning, so many copies of one record
still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import (
    line_place,
    malformed_extreme_lines,
    parse_extremes,
    pooled_extremes,
    sort_by_key,
    with_position,
)
from linetally.operators.ordering import directed
from linetally.plans.io import read_inputs
from linetally.sources import read_table, write_records, write_table

# Reference SQL (DuckDB) for the reports below, over views named like the tables.
EXTREME_LINE_FIELDS_SQL = r"""
SELECT path, line_offset, value, f[1] AS year,
       CAST(f[2] AS DOUBLE) + 0.0 AS max_temp, CAST(f[3] AS DOUBLE) + 0.0 AS min_temp,
       coalesce(value IS NOT NULL AND len(f) >= 3
                AND regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                AND regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) AS ok
FROM (SELECT path, line_offset, value,
             regexp_split_to_array(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                   '[ \t\n\x0B\f\r]') AS f
      FROM extreme_lines)
"""

PARSED_EXTREMES_SQL = rf"""
SELECT path, line_offset, year, max_temp, min_temp FROM ({EXTREME_LINE_FIELDS_SQL}) WHERE ok
"""

MALFORMED_EXTREME_LINES_SQL = rf"""
SELECT path, line_offset, value FROM ({EXTREME_LINE_FIELDS_SQL}) WHERE NOT ok
"""

SORT_EXTREMES_SQL = rf"""
SELECT row_number() OVER (ORDER BY max_temp, min_temp, year) AS pos, year, max_temp, min_temp
FROM ({PARSED_EXTREMES_SQL}) ORDER BY pos
"""

MERGE_YEARLY_RECORDS_SQL = rf"""
SELECT year, max(greatest(max_temp, min_temp)) AS max_temp, min(least(max_temp, min_temp)) AS min_temp
FROM ({PARSED_EXTREMES_SQL}) GROUP BY year ORDER BY year
"""

RECORD = ("year", "max_temp", "min_temp")


def sort_extremes(
    lines: DataFrame,
    on_malformed: str = "fail",
    by: Sequence[str] = ("max_temp", "min_temp", "year"),
    ascending: bool | Sequence[bool] = True,
) -> DataFrame:
    """``pos, year, max_temp, min_temp``: every stored record in temperature order.

    The default order is the maximum, then the minimum, then the year, all
    ascending; ``by`` and ``ascending`` give another order.
    """
    places = line_place(lines)
    ranked = with_position(parse_extremes(lines, on_malformed, keep=places), directed(by, ascending), places)
    return ranked.select("pos", *RECORD)


def merge_yearly_records(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``year, max_temp, min_temp``: one record per year over pooled stored values."""
    parsed = parse_extremes(lines, on_malformed, keep=())
    return sort_by_key(pooled_extremes(parsed, "year"), "year")


# reports over a folder of tables -------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "extreme_lines")


def parse_extremes_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return parse_extremes(_lines(spark, folder), on_malformed)


def malformed_extreme_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    return malformed_extreme_lines(_lines(spark, folder))


def sort_extremes_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return sort_extremes(_lines(spark, folder), on_malformed)


def merge_yearly_records_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return merge_yearly_records(_lines(spark, folder), on_malformed)


# file-to-file runners ------------------------------------------------------------

def run_sort_extremes(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    on_malformed: str = "fail",
    input_format: str = "text",
) -> None:
    """Write the stored records in temperature order to the new folder ``output``."""
    ranked = sort_extremes(read_inputs(spark, inputs, input_format), on_malformed)
    write_records(ranked, list(RECORD), output)


def run_merge_yearly_records(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    on_malformed: str = "fail",
    input_format: str = "text",
) -> None:
    """Write one merged record per year, in year order, to the new folder ``output``."""
    merged = merge_yearly_records(read_inputs(spark, inputs, input_format), on_malformed)
    write_records(merged, list(RECORD), output)


def run_parse_extremes(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    on_malformed: str = "fail",
    input_format: str = "lines",
) -> None:
    """Write the typed yearly record table (Parquet) to the new folder ``output``."""
    write_table(parse_extremes(read_inputs(spark, inputs, input_format), on_malformed), output)


def run_quarantine_extreme_lines(
    spark: SparkSession, inputs: str | Sequence[str], output: str, input_format: str = "lines"
) -> None:
    """Write the malformed yearly record lines (Parquet) to the new folder ``output``."""
    write_table(malformed_extreme_lines(read_inputs(spark, inputs, input_format)), output)
