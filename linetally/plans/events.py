"""Reports over user events: purchases and their clicks, visits, and the daily purchase funnel.

``events`` has one row per event: ``event_id``, ``user_id``, ``ts``,
``event_type`` and ``value``. A user may have a large share of all events, so
no step here sorts a whole user at once. Work is dealt by user and calendar
day, and what must be known of a user's other days is reduced to a row for
each day first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.sources import read_table

IDLE_MINUTES = 30

# Reference SQL (DuckDB) for the reports below, over views named like the tables.
PURCHASE_ATTRIBUTION_SQL = r"""
SELECT p.event_id, p.user_id, p.ts, p.value, c.event_id AS click_id, c.ts AS click_ts
FROM (SELECT * FROM events WHERE event_type = 'purchase') p
ASOF LEFT JOIN (SELECT user_id, ts, max(event_id) AS event_id FROM events
                WHERE event_type = 'click' AND ts IS NOT NULL GROUP BY user_id, ts) c
  ON p.user_id = c.user_id AND p.ts > c.ts
"""

EVENT_SESSIONS_SQL = rf"""
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS cnt
FROM (SELECT user_id, ts, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit
      FROM (SELECT user_id, ts, CASE WHEN ts < lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL {IDLE_MINUTES} MINUTE
                                     THEN 0 ELSE 1 END AS starts
            FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL))
GROUP BY user_id, visit
"""

EVENT_FUNNEL_SQL = r"""
WITH steps AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
views AS (SELECT * FROM steps WHERE event_type = 'view'),
clicked AS (SELECT v.user_id, v.ts, min(c.ts) AS click_ts FROM views v
            JOIN steps c ON c.user_id = v.user_id AND c.event_type = 'click' AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR
            GROUP BY v.user_id, v.ts),
bought AS (SELECT DISTINCT c.user_id, c.ts FROM clicked c
           JOIN steps p ON p.user_id = c.user_id AND p.event_type = 'purchase' AND p.ts > c.click_ts AND p.ts <= c.ts + INTERVAL 24 HOUR)
SELECT CAST(v.ts AS DATE) AS day, count(DISTINCT v.user_id) AS viewed,
       count(DISTINCT c.user_id) AS clicked, count(DISTINCT b.user_id) AS purchased
FROM views v LEFT JOIN clicked c ON c.user_id = v.user_id AND c.ts = v.ts
LEFT JOIN bought b ON b.user_id = v.user_id AND b.ts = v.ts
GROUP BY day ORDER BY day
"""


def purchase_attribution(events: DataFrame) -> DataFrame:
    """``event_id, user_id, ts, value, click_id, click_ts``: each purchase and its user's last click before it.

    Of several clicks at that time the one with the greatest id counts; a
    click at the purchase's own time comes too late. Both click columns are
    NULL without such a click, and for purchases without a user or a time.

    The last click of each user's day is carried to the next day on which the
    user has events, so every purchase finds its click within its own day's rows.
    """
    is_purchase = F.col("event_type") == "purchase"
    rows = events.where(is_purchase | ((F.col("event_type") == "click") & F.col("user_id").isNotNull() & F.col("ts").isNotNull())).select(
        "event_id", "user_id", "ts", "value", F.to_date("ts").alias("day"), is_purchase.alias("purchase")
    )
    click = F.when(~F.col("purchase"), F.struct(F.col("ts").alias("click_ts"), F.col("event_id").alias("click_id")))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.where("user_id IS NOT NULL AND day IS NOT NULL")
        .groupBy("user_id", "day").agg(F.max(click).alias("click"))
        .select("user_id", "day", F.max("click").over(before).alias("click")).where("click IS NOT NULL")
        .select(
            F.col("click.click_id").alias("event_id"), "user_id", F.col("click.click_ts").alias("ts"),
            F.lit(None).cast("double").alias("value"), "day", F.lit(False).alias("purchase"),
        )
    )
    # At one instant purchases come first, so that they don't see its clicks.
    so_far = Window.partitionBy("user_id", "day").orderBy("ts", F.desc("purchase")).rowsBetween(Window.unboundedPreceding, 0)
    # Purchases without a user or time find nothing; they are set apart, since all would meet in one task.
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    found = rows.where(known).unionByName(carried).withColumn("click", F.max(click).over(so_far)).where("purchase")
    columns = ["event_id", "user_id", "ts", "value"]
    return found.select(*columns, "click.click_id", "click.click_ts").unionByName(
        rows.where(~known).select(
            *columns, F.lit(None).cast("long").alias("click_id"), F.lit(None).cast(events.schema["ts"].dataType).alias("click_ts")
        )
    )


def merge_sessions(sessions: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """One row per visit from parts of visits that may touch or overlap, in any order.

    Takes and returns ``user_id, session_start, session_end, cnt``. A part
    belongs to the visit before it if it starts less than ``idle_minutes``
    after everything earlier has ended.
    """
    in_order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    return _merged(sessions, ["user_id"], in_order, idle_minutes)


def _merged(parts: DataFrame, keys: list[str], in_order, idle_minutes: int) -> DataFrame:
    ended = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    goes_on = F.col("session_start") < ended + F.make_dt_interval(mins=F.lit(idle_minutes))
    return (
        parts.withColumn("starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("visit", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "visit")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("cnt").alias("cnt"))
        .select("user_id", "session_start", "session_end", "cnt")
    )


def event_sessions(events: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """``user_id, session_start, session_end, cnt``: each user's visits.

    A visit goes on while each event follows the one before by less than
    ``idle_minutes``. Events without a user or a time are left out, and
    repeated rows count again.

    Events at one instant are counted before anything is sorted. Visits are
    then found within each day of a user, and joined over midnight.
    """
    instants = (
        events.where("user_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy("user_id", "ts").agg(F.count("*").alias("cnt"))
        .select("user_id", F.to_date("ts").alias("day"), F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), "cnt")
    )
    in_order = Window.partitionBy("user_id", "day").orderBy("session_start")
    return merge_sessions(_merged(instants, ["user_id", "day"], in_order, idle_minutes), idle_minutes)


def event_funnel(events: DataFrame) -> DataFrame:
    """``day, viewed, clicked, purchased``: users who view on a day, then click, then purchase within 24 hours.

    Each step must come later than the one before, and all within 24 hours of
    one view. Days without a view have no row, and repeated rows change nothing.

    A day's views can be followed by steps of that day and the next, so each
    click and purchase is looked at on its own day and the day before. Within
    a user's day, rows are passed from the latest to the earliest: the click
    seen last is the next one after a view, and it leads to the next purchase
    after it, which no later click can reach sooner.
    """
    day = F.to_date("ts")
    steps = (
        events.where(F.col("event_type").isin("view", "click", "purchase") & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .select(
            "user_id", "ts", F.col("event_type").alias("step"),
            F.explode(F.when(F.col("event_type") == "view", F.array(day)).otherwise(F.array(day, F.date_sub(day, 1)))).alias("day"),
        )
        .distinct()
    )
    # At one instant views come first and purchases last, so that no step follows another at its own time.
    rank = F.when(F.col("step") == "view", 0).when(F.col("step") == "click", 1).otherwise(2)
    later = Window.partitionBy("user_id", "day").orderBy(F.desc("ts"), rank).rowsBetween(Window.unboundedPreceding, 0)
    purchase = F.min(F.when(F.col("step") == "purchase", F.col("ts"))).over(later)
    click = F.min(F.when(F.col("step") == "click", F.struct("ts", "purchase"))).over(later)
    end = F.col("ts") + F.make_dt_interval(hours=F.lit(24))
    users = (
        steps.withColumn("purchase", purchase).withColumn("click", click).where("step = 'view'")
        .groupBy("day", "user_id")
        .agg(F.max(F.col("click.ts") <= end).alias("clicked"), F.max(F.col("click.purchase") <= end).alias("purchased"))
    )
    return users.groupBy("day").agg(
        F.count("*").alias("viewed"), F.count_if("clicked").alias("clicked"), F.count_if("purchased").alias("purchased")
    ).orderBy("day")


# reports over a folder of tables -------------------------------------------------

def purchase_attribution_report(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_attribution(read_table(spark, folder, "events"))


def event_sessions_report(spark: SparkSession, folder: str) -> DataFrame:
    return event_sessions(read_table(spark, folder, "events"))


def event_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    return event_funnel(read_table(spark, folder, "events"))
