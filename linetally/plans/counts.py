"""Stored count table jobs: sorting, merging and re-exporting ``key<TAB>count`` lines.

Count tables are outputs of earlier counting runs. Keys are verbatim (case and
white space matter, the empty key is a key) and counts are 64-bit: negative
values from wrapped 32-bit sums and values above 2^31 are kept as they are.

Sorts that keep every line break ties by a row id for range partitioning, so
a key repeated across many files, or many copies of one line, still spreads
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import (
    line_place,
    malformed_count_lines,
    parse_counts,
    sort_by_key,
    sum_by_key,
    with_position,
)
from linetally.plans.io import read_inputs
from linetally.sources import key_value_lines, read_table, write_key_values, write_lines, write_table

# Reference SQL (DuckDB) for the reports below, over views named like the tables.
COUNT_LINE_FIELDS_SQL = r"""
SELECT path, line_offset, value, key, cnt,
       coalesce(value IS NOT NULL AND instr(line, chr(9)) > 0
                AND regexp_full_match(cnt_text, '[+-]?[0-9]+') AND cnt IS NOT NULL, false) AS ok
FROM (SELECT *, split_part(line, chr(9), 1) AS key, split_part(line, chr(9), 2) AS cnt_text,
             TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) AS cnt
      FROM (SELECT *, rtrim(value, chr(9)) AS line FROM count_lines))
"""

PARSED_COUNT_LINES_SQL = rf"""
SELECT path, line_offset, key, cnt FROM ({COUNT_LINE_FIELDS_SQL}) WHERE ok
"""

MALFORMED_COUNT_LINES_SQL = rf"""
SELECT path, line_offset, value FROM ({COUNT_LINE_FIELDS_SQL}) WHERE NOT ok
"""

ACCESS_TIMES_SORT_SQL = rf"""
SELECT row_number() OVER (ORDER BY cnt, key) AS pos, key, cnt
FROM ({PARSED_COUNT_LINES_SQL}) ORDER BY pos
"""

SORT_COUNTS_BY_KEY_SQL = rf"""
SELECT row_number() OVER (ORDER BY key, cnt) AS pos, key, cnt
FROM ({PARSED_COUNT_LINES_SQL}) ORDER BY pos
"""

MERGE_COUNT_TABLES_SQL = rf"""
SELECT key, CAST(sum(cnt) AS BIGINT) AS cnt FROM ({PARSED_COUNT_LINES_SQL})
GROUP BY key ORDER BY key
"""

MERGED_COUNTS_BY_FREQUENCY_SQL = rf"""
SELECT row_number() OVER (ORDER BY cnt, key) AS pos, key, cnt
FROM ({MERGE_COUNT_TABLES_SQL}) ORDER BY pos
"""

EXPORT_KEY_VALUES_SQL = rf"""
SELECT key || chr(9) || CAST(cnt AS VARCHAR) AS value FROM ({PARSED_COUNT_LINES_SQL})
"""

def access_times_sort(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``pos, key, cnt``: every well-formed line, count ascending, ties by key."""
    places = line_place(lines)
    ranked = with_position(parse_counts(lines, on_malformed, keep=places), ["cnt", "key"], places)
    return ranked.select("pos", "key", "cnt")


def sort_counts_by_key(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``pos, key, cnt``: every well-formed line, key order, ties by count."""
    places = line_place(lines)
    ranked = with_position(parse_counts(lines, on_malformed, keep=places), ["key", "cnt"], places)
    return ranked.select("pos", "key", "cnt")


def merge_count_tables(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``key, cnt``: one row per key with the sum of its counts, in key order."""
    parsed = parse_counts(lines, on_malformed, keep=())
    return sort_by_key(sum_by_key(parsed, "key"), "key")


def merged_counts_by_frequency(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``pos, key, cnt``: merged counts from least to most frequent, ties by key."""
    merged = sum_by_key(parse_counts(lines, on_malformed, keep=()), "key")
    return with_position(merged, ["cnt", "key"]).select("pos", "key", "cnt")


def export_key_values(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Canonical ``key<TAB>count`` text lines, one per well-formed input line.

    Keys are verbatim; counts are plain decimal with no ``+`` and no leading
    zeros. Reading the lines back with :func:`parse_counts` gives the same rows.
    """
    return key_value_lines(parse_counts(lines, on_malformed, keep=()), "key", "cnt")


# reports over a folder of tables -------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "count_lines")


def parse_counts_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return parse_counts(_lines(spark, folder), on_malformed)


def malformed_count_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    return malformed_count_lines(_lines(spark, folder))


def access_times_sort_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return access_times_sort(_lines(spark, folder), on_malformed)


def sort_counts_by_key_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return sort_counts_by_key(_lines(spark, folder), on_malformed)


def merge_count_tables_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return merge_count_tables(_lines(spark, folder), on_malformed)


def merged_counts_by_frequency_report(
    spark: SparkSession, folder: str, on_malformed: str = "drop"
) -> DataFrame:
    return merged_counts_by_frequency(_lines(spark, folder), on_malformed)


def export_key_values_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return export_key_values(_lines(spark, folder), on_malformed)


# file-to-file runners ------------------------------------------------------------

def run_access_times_sort(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    on_malformed: str = "fail",
    input_format: str = "text",
) -> None:
    """Write ``key<TAB>count`` lines, least count first, to the new folder ``output``."""
    ranked = access_times_sort(read_inputs(spark, inputs, input_format), on_malformed)
    write_key_values(ranked, "key", "cnt", output)


def run_merge_count_tables(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    on_malformed: str = "fail",
    input_format: str = "text",
) -> None:
    """Write merged ``key<TAB>count`` lines in key order to the new folder ``output``."""
    merged = merge_count_tables(read_inputs(spark, inputs, input_format), on_malformed)
    write_key_values(merged, "key", "cnt", output)


def run_export_key_values(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    on_malformed: str = "fail",
    input_format: str = "text",
) -> None:
    """Rewrite count lines in canonical form to the new folder ``output``."""
    write_lines(export_key_values(read_inputs(spark, inputs, input_format), on_malformed), output)


def run_merged_counts_by_frequency(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    on_malformed: str = "fail",
    input_format: str = "text",
) -> None:
    """Write merged ``key<TAB>count`` lines, least frequent first, to ``output``."""
    ranked = merged_counts_by_frequency(read_inputs(spark, inputs, input_format), on_malformed)
    write_key_values(ranked, "key", "cnt", output)


def run_parse_counts(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    on_malformed: str = "fail",
    input_format: str = "lines",
) -> None:
    """Write the typed count table (Parquet) to the new folder ``output``."""
    write_table(parse_counts(read_inputs(spark, inputs, input_format), on_malformed), output)


def run_quarantine_count_lines(
    spark: SparkSession, inputs: str | Sequence[str], output: str, input_format: str = "lines"
) -> None:
    """Write the malformed count lines (Parquet) to the new folder ``output``."""
    write_table(malformed_count_lines(read_inputs(spark, inputs, input_format)), output)
