"""Streams that follow users: their visits, and alerts on unusually many logins.

Both fold each micro-batch into a keyed table with
:func:`linetally.streaming.continuous.fold_stream`, so a restart neither loses
nor repeats anything. What they keep for each key adds up, in whatever order
and batches the rows arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import parse_access_log
from linetally.plans.access import calendar_date
from linetally.plans.events import IDLE_MINUTES, event_sessions, merge_sessions
from linetally.streaming.continuous import StreamHandle, fold_stream, read_line_stream
from linetally.streaming.keyed_table import Rules, read_current, sum_rules

EVENT_SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double"

# An alert needs this many logins on a day, and more than on the days before it together.
MIN_LOGINS = 10
DAYS_BEFORE = 7

# Reference SQL (DuckDB) for the alerts, over a view of the login lines.
LOGIN_BURST_ALERTS_SQL = rf"""
WITH logins AS (
  SELECT user_name, CAST(try_strptime(g.y || '-' || lpad(g.m, 2, '0') || '-' || lpad(g.d, 2, '0'), '%Y-%m-%d') AS DATE) AS day
  FROM (SELECT split_part(line, ',', 1) AS user_name, split_part(line, ',', 2) AS login_date,
               regexp_extract(replace(trim(login_date), '/', '-'), '^(\d{{4}})-(\d{{1,2}})-(\d{{1,2}})$', ['y', 'm', 'd']) AS g
        FROM (SELECT DISTINCT path, line_offset, rtrim(value, ',') AS line FROM access_log_lines)
        WHERE instr(line, ',') > 0 AND NOT (contains(login_date, '-') AND contains(login_date, '/')))),
counts AS (SELECT user_name, day, count(*) AS cnt FROM logins WHERE day IS NOT NULL GROUP BY ALL)
SELECT c.user_name, c.day, c.cnt, CAST(coalesce(sum(b.cnt), 0) AS BIGINT) AS cnt_before
FROM counts c LEFT JOIN counts b ON b.user_name = c.user_name AND b.day BETWEEN c.day - {DAYS_BEFORE} AND c.day - 1
WHERE c.cnt >= {MIN_LOGINS} GROUP BY c.user_name, c.day, c.cnt HAVING c.cnt > cnt_before
"""


def event_sessions_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamHandle:
    """Keep users' visits current in ``table`` while event files (Parquet) land in ``source``.

    Each micro-batch adds the visits among its own events, however old these
    are. :func:`read_sessions` joins the parts of one visit.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rules = sum_rules(["user_id", "session_start", "session_end"])
    return StreamHandle(fold_stream(reader.parquet(source), table, f"{checkpoint}/result", event_sessions, rules, available_now, interval))


def read_sessions(spark: SparkSession, table: str, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """The visits over all events that a stream has folded into ``table``."""
    return merge_sessions(read_current(spark, table), idle_minutes)


def logins_around(logins: DataFrame, days_before: int = DAYS_BEFORE) -> DataFrame:
    """``user_name, day, cnt, cnt_before``: logins of a day, and of the ``days_before`` days before it.

    ``logins`` has a row ``user_name, day`` for each login. A login adds to its
    own day's ``cnt`` and to ``cnt_before`` of the days after it, so both
    numbers add up over any parts of the input.
    """
    def counted(after: Column) -> Column:
        return F.struct(
            F.date_add("day", after).alias("day"), F.when(after == 0, F.col("n")).otherwise(0).alias("cnt"),
            F.when(after == 0, 0).otherwise(F.col("n")).alias("cnt_before"),
        )

    days = F.transform(F.sequence(F.lit(0), F.lit(days_before)), counted)
    return (
        logins.groupBy("user_name", "day").agg(F.count("*").alias("n"))
        .select("user_name", F.inline(days))
        .groupBy("user_name", "day").agg(F.sum("cnt").alias("cnt"), F.sum("cnt_before").alias("cnt_before"))
    )


def bursts(counts: DataFrame, min_logins: int = MIN_LOGINS) -> DataFrame:
    """The rows of :func:`logins_around` that call for an alert."""
    return counts.where((F.col("cnt") >= min_logins) & (F.col("cnt") > F.col("cnt_before")))


def login_burst_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    copies_within: str | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamHandle:
    """Keep users' daily logins current in ``table`` while login log files land in ``source``.

    :func:`read_alerts` lists the current alerts; a late line can add or
    withdraw one. Malformed lines and lines without a calendar date are skipped.

    A line that is delivered again, with the same path, offset and landing
    time, counts once. The stream remembers every line for that. If files land
    in the order of ``landed_at``, ``copies_within`` (such as ``"7 days"``)
    lets it forget lines that landed longer ago than that; a file that then
    comes later than this is skipped.
    """
    lines = read_line_stream(spark, source)
    if copies_within:
        lines = lines.withWatermark("landed_at", copies_within)
    keys = ["path", "line_offset", "landed_at"]
    parsed = parse_access_log(lines, "drop", keep=keys)
    logins = parsed.select(*keys, "user_name", calendar_date(F.col("access_date")).alias("day")).where("day IS NOT NULL")
    rules = Rules(("user_name", "day"), {"cnt": "sum", "cnt_before": "sum"})
    return StreamHandle(fold_stream(logins.dropDuplicates(keys), table, f"{checkpoint}/result", logins_around, rules, available_now, interval))


def read_alerts(spark: SparkSession, table: str, min_logins: int = MIN_LOGINS) -> DataFrame:
    """``user_name, day, cnt, cnt_before`` of every current alert."""
    return bursts(read_current(spark, table), min_logins)
