"""User activity reports over login logs, and an audit of the stored daily counts.

A login day is a line's date field where that is a calendar date; lines with
any other date take no part in the per-user reports. A user is a verbatim user
name. Both per-user reports first reduce each user to a set of days or months,
combined in every task before the one shuffle by user, so a service account
with a large share of the lines adds a few rows per task and no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.operators import count_by_key, parse_access_log, parse_counts, sort_by_key, sum_by_key
from linetally.plans.access import DAILY_ACCESS_COUNT_SQL, PARSED_ACCESS_LINES_SQL, calendar_date
from linetally.plans.counts import PARSED_COUNT_LINES_SQL
from linetally.sources import new_folder, read_table

# Lengths in days of the periods over which active users are counted.
PERIODS = (1, 7, 30)
# log2 of the most user names that a month's sketch holds.
SKETCH_BITS = 17
# Where the stored daily counts lie among the stored count tables.
DAILY_COUNTS_PREFIX = "exports/daily_access/"

# Reference SQL (DuckDB) for the reports below, over views named like the tables.
HOURLY_ACCESS_COUNT_SQL = r"""
SELECT split_part(line, ',', 2) AS access_date,
       CASE WHEN regexp_full_match(split_part(line, ',', 3), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(split_part(line, ',', 3)[1:2] AS INTEGER) END AS hour,
       count(*) AS cnt
FROM (SELECT rtrim(value, ',') AS line FROM access_log_lines WHERE value IS NOT NULL)
WHERE instr(line, ',') > 0
GROUP BY ALL ORDER BY access_date, hour NULLS LAST
"""

LOGIN_DAYS_SQL = rf"""
SELECT DISTINCT user_name, day FROM (
  SELECT user_name, CAST(try_strptime(g.y || '-' || lpad(g.m, 2, '0') || '-' || lpad(g.d, 2, '0'), '%Y-%m-%d') AS DATE) AS day
  FROM (SELECT user_name, regexp_extract(replace(trim(access_date), '/', '-'), '^(\d{{4}})-(\d{{1,2}})-(\d{{1,2}})$', ['y', 'm', 'd']) AS g
        FROM ({PARSED_ACCESS_LINES_SQL})
        WHERE NOT (contains(access_date, '-') AND contains(access_date, '/'))))
WHERE day IS NOT NULL
"""

ACTIVE_USERS_SQL = rf"""
WITH logins AS MATERIALIZED ({LOGIN_DAYS_SQL}),
days AS (SELECT DISTINCT CAST(day + n AS DATE) AS day
         FROM (SELECT DISTINCT day FROM logins), (SELECT CAST(unnest(range(30)) AS INTEGER) AS n)
         WHERE day + n <= (SELECT max(day) FROM logins))
SELECT days.day, count(DISTINCT user_name) FILTER (WHERE logins.day = days.day) AS users_1d,
       count(DISTINCT user_name) FILTER (WHERE logins.day > days.day - 7) AS users_7d,
       count(DISTINCT user_name) AS users_30d
FROM days JOIN logins ON logins.day BETWEEN days.day - 29 AND days.day
GROUP BY days.day ORDER BY days.day
"""

LOGIN_RETENTION_SQL = rf"""
WITH months AS (SELECT DISTINCT user_name, date_trunc('month', day) AS month FROM ({LOGIN_DAYS_SQL})),
cohorts AS (SELECT user_name, min(month) AS cohort FROM months GROUP BY user_name)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, count(*) AS users
FROM months JOIN cohorts USING (user_name) GROUP BY ALL ORDER BY ALL
"""

MONTHLY_USER_OVERLAP_SQL = rf"""
WITH months AS (SELECT DISTINCT user_name, strftime(day, '%Y-%m') AS month FROM ({LOGIN_DAYS_SQL})),
names AS (SELECT DISTINCT month FROM months),
shared AS (SELECT a.month AS month_a, b.month AS month_b, count(*) AS n FROM months a JOIN months b USING (user_name) GROUP BY ALL)
SELECT a.month AS month_a, b.month AS month_b, coalesce(n, 0) AS shared_est
FROM names a JOIN names b ON a.month < b.month LEFT JOIN shared s ON s.month_a = a.month AND s.month_b = b.month
"""

AUDIT_DAILY_COUNTS_SQL = rf"""
SELECT coalesce(access_date, key) AS access_date, l.cnt AS log_cnt, s.cnt AS stored_cnt
FROM ({DAILY_ACCESS_COUNT_SQL}) l
FULL JOIN (SELECT key, CAST(sum(cnt) AS BIGINT) AS cnt FROM ({PARSED_COUNT_LINES_SQL})
           WHERE starts_with(path, 'exports/daily_access/') GROUP BY key) s ON access_date = key
WHERE l.cnt IS DISTINCT FROM s.cnt ORDER BY 1
"""


def hourly_access_count(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``access_date, hour, cnt``: login lines per date and hour of day.

    ``hour`` is NULL, and last of its date, for lines without a login time.
    """
    parsed = parse_access_log(lines, on_malformed, keep=(), fields=["access_date", "hour"])
    return sort_by_key(count_by_key(parsed, ["access_date", "hour"]), "access_date", F.col("hour").asc_nulls_last())


def login_days(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``user_name, day`` of every login line whose date field is a calendar date."""
    parsed = parse_access_log(lines, on_malformed, keep=())
    return parsed.select("user_name", calendar_date(F.col("access_date")).alias("day")).where("day IS NOT NULL")


def active_users(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``day, users_1d, users_7d, users_30d``: distinct users in the periods ending with each day.

    Days without logins have a row as long as the 30 days ending with them
    have one; no day is later than the last login day.

    A login makes its user active for the length of a period, or until the
    user's next login takes over. So each login adds one to the count on its
    day and takes one away where its time ends, and the running sum of these
    changes is the exact number of distinct users, without gathering the users
    of any period. The running sum goes over one row per calendar day.
    """
    users = login_days(lines, on_malformed).groupBy("user_name").agg(F.sort_array(F.collect_set("day")).alias("days"))
    logins = users.select(F.posexplode("days").alias("i", "day"), F.get("days", F.col("i") + 1).alias("next"))
    names = [f"users_{n}d" for n in PERIODS]
    change = [F.struct(F.col("day"), F.lit(1).alias("logins"), *[F.lit(1).alias(name) for name in names])]
    for length, name in zip(PERIODS, names):
        end = F.least("next", F.date_add("day", length)).alias("day")
        change.append(F.struct(end, F.lit(0).alias("logins"), *[F.lit(-int(n == name)).alias(n) for n in names]))
    changes = (
        logins.select(F.inline(F.array(*change)))
        .groupBy("day").agg(*[F.sum(n).alias(n) for n in ("logins", *names)])
    )
    past = Window.orderBy("day")
    always = past.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts = changes.select(
        "day",
        F.lead("day").over(past).alias("until"),
        F.max(F.when(F.col("logins") > 0, F.col("day"))).over(always).alias("last"),
        *[F.sum(n).over(past.rowsBetween(Window.unboundedPreceding, 0)).alias(n) for n in names],
    )
    # The counts of a day hold until the next change.
    same = F.sequence("day", F.least(F.date_sub("until", 1), F.col("last")))
    return (
        counts.where((F.col(names[-1]) > 0) & (F.col("day") <= F.col("last")))
        .select(F.explode(same).alias("day"), *names)
        .orderBy("day")
    )


def login_retention(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``cohort, months_after, users``: how many users of each first month log in later on.

    ``cohort`` is the month of a user's first login day (``YYYY-MM``), and
    ``months_after`` counts calendar months from it.
    """
    month = F.year("day") * 12 + F.month("day") - 1
    users = login_days(lines, on_malformed).groupBy("user_name").agg(F.collect_set(month).alias("months"))
    seen = users.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = count_by_key(seen.select("first", (F.col("month") - F.col("first")).alias("months_after")), ["first", "months_after"], "users")
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return counts.select(cohort.alias("cohort"), "months_after", "users").orderBy("cohort", "months_after")


def monthly_users(lines: DataFrame, on_malformed: str = "fail", sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``month, users``: a sketch of the distinct users who logged in during each month (``YYYY-MM``).

    A sketch has at most ``2 ** sketch_bits`` hashes of user names, 8 bytes
    each, and is exact below that number of users.
    """
    logins = login_days(lines, on_malformed)
    return logins.groupBy(F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.theta_sketch_agg("user_name", sketch_bits).alias("users")
    )


def user_overlap(months: DataFrame) -> DataFrame:
    """``month_a, month_b, shared_est``: how many users any two months share, from their sketches alone.

    With the default size, the standard error is 0.3 % of the users of both months together.
    """
    # Each month is sent to every later one; the list of months is short.
    names = months.agg(F.collect_set("month")).scalar()
    later = F.filter(F.col("names"), lambda m: m > F.col("month_a"))
    pairs = months.select(F.col("month").alias("month_a"), F.col("users").alias("a"), names.alias("names")).select(
        "month_a", "a", F.explode(later).alias("month_b")
    )
    both = pairs.join(months.select(F.col("month").alias("month_b"), F.col("users").alias("b")), "month_b")
    shared = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return both.select("month_a", "month_b", shared.alias("shared_est"))


def audit_daily_counts(log_lines: DataFrame, count_lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``access_date, log_cnt, stored_cnt`` of the dates whose stored count is not that of the log.

    A count is NULL where its side lacks the date. Stored counts of one date
    add up. Both sides are counted per date before they meet.
    """
    logins = parse_access_log(log_lines, on_malformed, keep=(), fields=["access_date"])
    recount = count_by_key(logins, "access_date", "log_cnt")
    stored = sum_by_key(parse_counts(count_lines, on_malformed, keep=()), "key", name="stored_cnt")
    both = recount.join(stored.withColumnRenamed("key", "access_date"), "access_date", "full")
    differ = ~F.col("log_cnt").eqNullSafe(F.col("stored_cnt"))
    return sort_by_key(both.where(differ).select("access_date", "log_cnt", "stored_cnt"), "access_date")


# reports over a folder of tables -------------------------------------------------

def hourly_access_count_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return hourly_access_count(read_table(spark, folder, "access_log_lines"), on_malformed)


def active_users_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return active_users(read_table(spark, folder, "access_log_lines"), on_malformed)


def login_retention_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return login_retention(read_table(spark, folder, "access_log_lines"), on_malformed)


def monthly_user_overlap_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    """Users shared by any two months, from monthly sketches that are stored first."""
    stored = new_folder(spark, "monthly-users")
    monthly_users(read_table(spark, folder, "access_log_lines"), on_malformed).write.parquet(stored)
    return user_overlap(spark.read.parquet(stored))


def audit_daily_counts_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    """Audit of the count tables stored below ``DAILY_COUNTS_PREFIX``."""
    stored = read_table(spark, folder, "count_lines").where(F.col("path").startswith(DAILY_COUNTS_PREFIX))
    return audit_daily_counts(read_table(spark, folder, "access_log_lines"), stored, on_malformed)
