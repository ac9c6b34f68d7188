"""Station summary jobs: yearly temperature extremes and their building blocks.

A daily station summary line has at least 19 whitespace-separated fields after
trimming: field 0 is the station, field 2 the date starting with the year, and
fields 17 and 18 the day's high and low. A reading is the number formed by the
first three characters of its field (``85.9`` reads 85.0, ``102.4*`` reads
102.0, ``-12.9`` reads -12.0), and a reading of 999.0 (from ``9999.9``) is
missing. Missing readings are dropped one at a time, so a day with a missing
high still contributes its low, and highs and lows are pooled: a year's
maximum can come from a low.

Plan shape of the yearly extremes: scan, trim and split, the unpivot of the
two readings and the missing-reading filter all run in one code-generated
stage below the partial aggregate; one hash exchange on the year follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import (
    MISSING_FULL_READING,
    MISSING_READING,
    drop_missing,
    extremes_by_key,
    malformed_observation_lines,
    parse_observations,
    parse_observations_full_precision,
    pool_readings,
    sort_by_key,
    with_position,
)
from linetally.operators.ordering import directed
from linetally.plans.io import read_inputs
from linetally.sources import read_table, record_lines, write_lines, write_records, write_table

# Reference SQL (DuckDB) for the reports below, over views named like the tables.
OBSERVATION_FIELDS_SQL = r"""
SELECT path, line_offset, value, f[1] AS station, substr(f[3], 1, 4) AS year,
       substr(f[18], 1, 3) AS high_text, substr(f[19], 1, 3) AS low_text,
       coalesce(value IS NOT NULL AND len(f) >= 19 AND length(f[3]) >= 4
                AND length(f[18]) >= 3 AND length(f[19]) >= 3
                AND regexp_full_match(substr(f[18], 1, 3), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                AND regexp_full_match(substr(f[19], 1, 3), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'),
                false) AS ok
FROM (SELECT path, line_offset, value,
             regexp_split_to_array(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                   '[ \t\n\x0B\f\r]+') AS f
      FROM weather_lines)
"""

PARSED_OBSERVATIONS_SQL = rf"""
SELECT path, line_offset, year,
       CAST(high_text AS DOUBLE) + 0.0 AS high, CAST(low_text AS DOUBLE) + 0.0 AS low
FROM ({OBSERVATION_FIELDS_SQL}) WHERE ok
"""

MALFORMED_OBSERVATION_LINES_SQL = rf"""
SELECT path, line_offset, value FROM ({OBSERVATION_FIELDS_SQL}) WHERE NOT ok
"""

POOL_READINGS_SQL = rf"""
SELECT path, line_offset, year, high AS reading FROM ({PARSED_OBSERVATIONS_SQL})
UNION ALL
SELECT path, line_offset, year, low AS reading FROM ({PARSED_OBSERVATIONS_SQL})
"""

VALID_READINGS_SQL = rf"""
SELECT * FROM ({POOL_READINGS_SQL}) WHERE reading <> 999.0
"""

YEARLY_EXTREMES_SQL = rf"""
SELECT year, max(reading) AS max_temp, min(reading) AS min_temp
FROM ({VALID_READINGS_SQL}) GROUP BY year ORDER BY year
"""

YEARS_BY_EXTREMES_SQL = rf"""
SELECT row_number() OVER (ORDER BY max_temp, min_temp, year) AS pos, year, max_temp, min_temp
FROM ({YEARLY_EXTREMES_SQL}) ORDER BY pos
"""

STATION_YEARLY_EXTREMES_SQL = rf"""
SELECT station, year, max(reading) AS max_temp, min(reading) AS min_temp
FROM (SELECT station, year, CAST(high_text AS DOUBLE) + 0.0 AS reading FROM ({OBSERVATION_FIELDS_SQL}) WHERE ok
      UNION ALL
      SELECT station, year, CAST(low_text AS DOUBLE) + 0.0 AS reading FROM ({OBSERVATION_FIELDS_SQL}) WHERE ok)
WHERE reading <> 999.0
GROUP BY station, year ORDER BY station, year
"""

YEARLY_EXTREMES_FULL_PRECISION_SQL = r"""
WITH split AS (
  SELECT value, regexp_split_to_array(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                      '[ \t\n\x0B\f\r]+') AS f
  FROM weather_lines),
fields AS (
  SELECT substr(f[3], 1, 4) AS year,
         regexp_replace(f[18], '\*$', '') AS h, regexp_replace(f[19], '\*$', '') AS l,
         coalesce(value IS NOT NULL AND len(f) >= 19 AND length(f[3]) >= 4
                  AND regexp_full_match(regexp_replace(f[18], '\*$', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                  AND regexp_full_match(regexp_replace(f[19], '\*$', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'),
                  false) AS ok
  FROM split)
SELECT year, max(reading) AS max_temp, min(reading) AS min_temp FROM (
  SELECT year, CAST(h AS DOUBLE) + 0.0 AS reading, ok FROM fields WHERE ok
  UNION ALL
  SELECT year, CAST(l AS DOUBLE) + 0.0 AS reading, ok FROM fields WHERE ok)
WHERE reading <> 9999.9
GROUP BY year ORDER BY year
"""

YEARLY_STATION_COVERAGE_SQL = rf"""
SELECT year, count(DISTINCT station) AS stations, count(*) AS days,
       count(*) FILTER (WHERE CAST(high_text AS DOUBLE) = 999.0) AS missing_highs,
       count(*) FILTER (WHERE CAST(low_text AS DOUBLE) = 999.0) AS missing_lows
FROM ({OBSERVATION_FIELDS_SQL}) WHERE ok GROUP BY year ORDER BY year
"""

EXPORT_YEARLY_RECORDS_SQL = rf"""
SELECT row_number() OVER (ORDER BY year) AS pos,
       year || chr(9) || CAST(max_temp AS VARCHAR) || chr(9) || CAST(min_temp AS VARCHAR) AS value
FROM ({YEARLY_EXTREMES_SQL}) ORDER BY pos
"""

_LINE = ("path", "line_offset")


def pooled_readings(lines: DataFrame, on_malformed: str = "fail", keep: Sequence[str] = _LINE) -> DataFrame:
    """``keep..., year, reading``: each line's high and low as two rows, markers kept."""
    observations = parse_observations(lines, on_malformed, keep=keep)
    return pool_readings(observations, [*keep, "year"])


def valid_readings(lines: DataFrame, on_malformed: str = "fail", keep: Sequence[str] = _LINE) -> DataFrame:
    """Pooled readings without the missing marker, judged one reading at a time."""
    return drop_missing(pooled_readings(lines, on_malformed, keep), "reading", MISSING_READING)


def yearly_extremes(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``year, max_temp, min_temp`` over valid pooled readings, in year order.

    A year with no valid reading gives no row, however its lines are split
    over tasks: the missing marker is filtered before any aggregation.
    """
    readings = valid_readings(lines, on_malformed, keep=())
    return sort_by_key(extremes_by_key(readings, "year"), "year")


def station_yearly_extremes(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``station, year, max_temp, min_temp``, ordered by station then year."""
    observations = parse_observations(lines, on_malformed, keep=(), with_station=True)
    readings = drop_missing(pool_readings(observations, ["station", "year"]))
    return sort_by_key(extremes_by_key(readings, ["station", "year"]), "station", "year")


def yearly_extremes_full_precision(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Yearly extremes from whole readings (``102.4*`` reads 102.4), 9999.9 missing."""
    observations = parse_observations_full_precision(lines, on_malformed, keep=())
    readings = drop_missing(pool_readings(observations, ["year"]), "reading", MISSING_FULL_READING)
    return sort_by_key(extremes_by_key(readings, "year"), "year")


def years_by_extremes(
    lines: DataFrame,
    on_malformed: str = "fail",
    by: Sequence[str] = ("max_temp", "min_temp", "year"),
    ascending: bool | Sequence[bool] = True,
) -> DataFrame:
    """``pos, year, max_temp, min_temp``: yearly extremes in temperature order.

    One plan for what otherwise takes two jobs and a file in between. The
    default order is the maximum, then the minimum, then the year, ascending;
    ``by`` and ``ascending`` give another order.
    """
    extremes = extremes_by_key(valid_readings(lines, on_malformed, keep=()), "year")
    ranked = with_position(extremes, directed(by, ascending))
    return ranked.select("pos", "year", "max_temp", "min_temp")


def yearly_station_coverage(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``year, stations, days, missing_highs, missing_lows``, in year order.

    How much data stands behind each yearly extreme: the number of distinct
    stations and of well-formed daily lines in the year, and how many of
    those lines have a missing high or low reading.
    """
    observations = parse_observations(lines, on_malformed, keep=(), with_station=True)
    missing = F.lit(MISSING_READING)
    coverage = observations.groupBy("year").agg(
        F.count_distinct("station").alias("stations"),
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("high") == missing, True)).alias("missing_highs"),
        F.count(F.when(F.col("low") == missing, True)).alias("missing_lows"),
    )
    return sort_by_key(coverage, "year")


def export_yearly_records(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``pos, value``: ``year<TAB>max<TAB>min`` text lines in year order.

    Numbers are in the shortest form that reads back to the same double, with
    at least one digit after the point and no exponent.
    """
    extremes = extremes_by_key(valid_readings(lines, on_malformed, keep=()), "year")
    ranked = with_position(extremes, ["year"])
    return record_lines(ranked, ["year", "max_temp", "min_temp"], keep=["pos"])


# reports over a folder of tables -------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_lines")


def parse_observations_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return parse_observations(_lines(spark, folder), on_malformed)


def malformed_observation_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    return malformed_observation_lines(_lines(spark, folder))


def pool_readings_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return pooled_readings(_lines(spark, folder), on_malformed)


def valid_readings_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return valid_readings(_lines(spark, folder), on_malformed)


def yearly_extremes_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return yearly_extremes(_lines(spark, folder), on_malformed)


def station_yearly_extremes_report(
    spark: SparkSession, folder: str, on_malformed: str = "drop"
) -> DataFrame:
    return station_yearly_extremes(_lines(spark, folder), on_malformed)


def yearly_extremes_full_precision_report(
    spark: SparkSession, folder: str, on_malformed: str = "drop"
) -> DataFrame:
    return yearly_extremes_full_precision(_lines(spark, folder), on_malformed)


def years_by_extremes_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return years_by_extremes(_lines(spark, folder), on_malformed)


def yearly_station_coverage_report(
    spark: SparkSession, folder: str, on_malformed: str = "drop"
) -> DataFrame:
    return yearly_station_coverage(_lines(spark, folder), on_malformed)


def export_yearly_records_report(
    spark: SparkSession, folder: str, on_malformed: str = "drop"
) -> DataFrame:
    return export_yearly_records(_lines(spark, folder), on_malformed)


# file-to-file runners ------------------------------------------------------------

def run_yearly_extremes(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    on_malformed: str = "fail",
    input_format: str = "text",
) -> None:
    """Write ``year<TAB>max<TAB>min`` lines in year order to the new folder ``output``."""
    extremes = yearly_extremes(read_inputs(spark, inputs, input_format), on_malformed)
    write_records(extremes, ["year", "max_temp", "min_temp"], output)


def run_years_by_extremes(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    on_malformed: str = "fail",
    input_format: str = "text",
) -> None:
    """Write ``year<TAB>max<TAB>min`` lines in temperature order to ``output``."""
    ranked = years_by_extremes(read_inputs(spark, inputs, input_format), on_malformed)
    write_records(ranked, ["year", "max_temp", "min_temp"], output)


def run_export_yearly_records(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    on_malformed: str = "fail",
    input_format: str = "text",
) -> None:
    """Write the yearly record lines in year order to the new folder ``output``."""
    lines = export_yearly_records(read_inputs(spark, inputs, input_format), on_malformed)
    write_lines(lines.select("value"), output)


def run_parse_observations(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    on_malformed: str = "fail",
    input_format: str = "lines",
) -> None:
    """Write the typed station table (Parquet) to the new folder ``output``."""
    write_table(parse_observations(read_inputs(spark, inputs, input_format), on_malformed), output)


def run_quarantine_observation_lines(
    spark: SparkSession, inputs: str | Sequence[str], output: str, input_format: str = "lines"
) -> None:
    """Write the malformed station lines (Parquet) to the new folder ``output``."""
    write_table(malformed_observation_lines(read_inputs(spark, inputs, input_format)), output)
