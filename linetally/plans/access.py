"""Login log jobs: accesses per date, per user, per user and date, and days by traffic.

A login line is ``user,date[,...]``. Trailing commas are removed and the line
is split on commas; a line with no comma left is malformed. Both fields are
verbatim: ``2024-01-02`` and `` 2024-01-02`` are different dates, and a header
``user,date`` counts for the date ``date``. Every line counts, so a user's
repeat visits all count.

The parsers use byte-level ``substring_index`` rather than splitting the whole
line, since agent strings can be long and only two fields are used. Counting
has a partial aggregate before the exchange, so a service account that writes
a large share of the lines does not make one task hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import (
    count_by_key,
    malformed_access_lines,
    parse_access_log,
    sort_by_key,
    sum_by_key,
    with_position,
)
from linetally.plans.io import read_inputs
from linetally.sources import read_table, write_key_values, write_table

# Reference SQL (DuckDB) for the reports below, over views named like the tables.
PARSED_ACCESS_LINES_SQL = r"""
SELECT path, line_offset,
       split_part(rtrim(value, ','), ',', 1) AS user_name,
       split_part(rtrim(value, ','), ',', 2) AS access_date
FROM access_log_lines
WHERE value IS NOT NULL AND instr(rtrim(value, ','), ',') > 0
"""

MALFORMED_ACCESS_LINES_SQL = r"""
SELECT path, line_offset, value FROM access_log_lines
WHERE value IS NULL OR instr(rtrim(value, ','), ',') = 0
"""

DAILY_ACCESS_COUNT_SQL = rf"""
SELECT access_date, count(*) AS cnt FROM ({PARSED_ACCESS_LINES_SQL})
GROUP BY access_date ORDER BY access_date
"""

ACCESS_LATENESS_SQL = r"""
SELECT days_late, count(*) AS lines FROM (
  SELECT CAST(CAST(landed_at AT TIME ZONE 'UTC' AS DATE)
              - CAST(try_strptime(g.y || '-' || lpad(g.m, 2, '0') || '-' || lpad(g.d, 2, '0'), '%Y-%m-%d')
                     AS DATE) AS BIGINT) AS days_late
  FROM (SELECT landed_at,
               regexp_extract(trim(split_part(rtrim(value, ','), ',', 2)),
                              '^(\d{4})[-/](\d{1,2})[-/](\d{1,2})$', ['y', 'm', 'd']) AS g
        FROM access_log_lines
        WHERE value IS NOT NULL AND instr(rtrim(value, ','), ',') > 0))
GROUP BY days_late ORDER BY days_late NULLS FIRST
"""

DAYS_BY_TRAFFIC_SQL = rf"""
SELECT row_number() OVER (ORDER BY cnt, access_date) AS pos, access_date, cnt
FROM ({DAILY_ACCESS_COUNT_SQL}) ORDER BY pos
"""

ACCESS_COUNT_BY_USER_SQL = rf"""
SELECT user_name, count(*) AS cnt FROM ({PARSED_ACCESS_LINES_SQL})
GROUP BY user_name ORDER BY user_name
"""

USER_DAILY_ACCESS_COUNT_SQL = rf"""
SELECT user_name, access_date, count(*) AS cnt FROM ({PARSED_ACCESS_LINES_SQL})
GROUP BY user_name, access_date ORDER BY user_name, access_date
"""


# A login date as year, separator, month and day: YYYY-MM-DD or YYYY/M/D.
DATE_PATTERN = r"\A(\d{4})([-/])(\d{1,2})\2(\d{1,2})\z"


def calendar_date(text: Column) -> Column:
    """The DATE a login date string names, or NULL.

    Accepts ``YYYY-MM-DD`` and ``YYYY/M/D`` with one- or two-digit month and
    day, after trimming spaces; anything else, or an impossible day such as
    February 30, gives NULL.
    """
    trimmed = F.trim(text)
    year, month, day = (F.regexp_extract(trimmed, DATE_PATTERN, i) for i in (1, 3, 4))
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(year != "", F.try_to_date(iso, "yyyy-MM-dd"))


def access_lateness(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``days_late, lines``: how many days after its login date each line landed.

    ``days_late`` is the UTC calendar day of ``landed_at`` minus the login
    date, or NULL when the date field is not a calendar date. The spread of
    this number shows how long a daily count keeps changing after its day,
    and so how long a lateness limit would have to be (the streaming and
    incremental counts have none).
    """
    parsed = parse_access_log(lines, on_malformed, keep=("landed_at",), fields=["access_date"])
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / F.lit(86400)).cast("int"))
    late = F.datediff(landed_day, calendar_date(F.col("access_date"))).cast("long")
    counts = count_by_key(parsed.select(late.alias("days_late")), "days_late", name="lines")
    return sort_by_key(counts, "days_late")


def daily_access_count(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``access_date, cnt``: login lines per date, in date order."""
    dates = parse_access_log(lines, on_malformed, keep=(), fields=["access_date"])
    return sort_by_key(count_by_key(dates, "access_date"), "access_date")


def days_by_traffic(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``pos, access_date, cnt``: dates from least to most accessed, ties by date.

    One plan for what otherwise takes two jobs and a file in between: the
    daily count, then the sort by count.
    """
    dates = parse_access_log(lines, on_malformed, keep=(), fields=["access_date"])
    counts = count_by_key(dates, "access_date")
    return with_position(counts, ["cnt", "access_date"]).select("pos", "access_date", "cnt")


def access_count_by_user(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``user_name, cnt``: login lines per verbatim user name, in name order."""
    users = parse_access_log(lines, on_malformed, keep=(), fields=["user_name"])
    return sort_by_key(count_by_key(users, "user_name"), "user_name")


def access_count_by_user_normalized(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``user_name, cnt``: login lines per case-folded user name, in name order.

    Names are folded by Unicode's full case folding, so ``SS`` and ``ß`` are one
    name. Spark has no function for it; the folding runs in Python on the
    distinct names, after their lines have been counted.
    """

    def folded(batches):
        import pyarrow as pa

        for batch in batches:
            names = pa.array([name.casefold() for name in batch.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([names, batch.column(1)], ["user_name", "cnt"])

    users = parse_access_log(lines, on_malformed, keep=(), fields=["user_name"])
    counts = count_by_key(users, "user_name").select("user_name", "cnt")
    return sort_by_key(sum_by_key(counts.mapInArrow(folded, "user_name string, cnt bigint"), "user_name"), "user_name")


def user_daily_access_count(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``user_name, access_date, cnt``, ordered by user then date."""
    parsed = parse_access_log(lines, on_malformed, keep=())
    return sort_by_key(count_by_key(parsed, ["user_name", "access_date"]), "user_name", "access_date")


# reports over a folder of tables -------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_log_lines")


def parse_access_log_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return parse_access_log(_lines(spark, folder), on_malformed)


def malformed_access_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    return malformed_access_lines(_lines(spark, folder))


def access_lateness_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return access_lateness(_lines(spark, folder), on_malformed)


def daily_access_count_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return daily_access_count(_lines(spark, folder), on_malformed)


def days_by_traffic_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return days_by_traffic(_lines(spark, folder), on_malformed)


def access_count_by_user_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return access_count_by_user(_lines(spark, folder), on_malformed)


def access_count_by_user_normalized_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return access_count_by_user_normalized(_lines(spark, folder), on_malformed)


def user_daily_access_count_report(
    spark: SparkSession, folder: str, on_malformed: str = "drop"
) -> DataFrame:
    return user_daily_access_count(_lines(spark, folder), on_malformed)


# file-to-file runners ------------------------------------------------------------

def run_daily_access_count(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    on_malformed: str = "fail",
    input_format: str = "text",
) -> None:
    """Write ``date<TAB>count`` lines in date order to the new folder ``output``."""
    counts = daily_access_count(read_inputs(spark, inputs, input_format), on_malformed)
    write_key_values(counts, "access_date", "cnt", output)


def run_days_by_traffic(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    on_malformed: str = "fail",
    input_format: str = "text",
) -> None:
    """Write ``date<TAB>count`` lines from least to most accessed to ``output``."""
    ranked = days_by_traffic(read_inputs(spark, inputs, input_format), on_malformed)
    write_key_values(ranked, "access_date", "cnt", output)


def run_parse_access_log(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    on_malformed: str = "fail",
    input_format: str = "lines",
) -> None:
    """Write the typed login table (Parquet) to the new folder ``output``."""
    write_table(parse_access_log(read_inputs(spark, inputs, input_format), on_malformed), output)


def run_quarantine_access_lines(
    spark: SparkSession, inputs: str | Sequence[str], output: str, input_format: str = "lines"
) -> None:
    """Write the malformed login lines (Parquet) to the new folder ``output``."""
    write_table(malformed_access_lines(read_inputs(spark, inputs, input_format)), output)
