"""Typed daily station records, monthly extremes, and what they tell of each station: trends, shifts, quantiles, heat waves."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.operators import (
    drop_missing,
    extremes_by_key,
    parse_daily_observations,
    parse_observations,
    pool_readings,
    sort_by_key,
)
from linetally.plans.io import read_inputs
from linetally.plans.weather import OBSERVATION_FIELDS_SQL
from linetally.sources import new_folder, read_table, write_table

STATION = ("station", "secondary_no")

# A heat wave has at least this many days above the station's 90th percentile.
MIN_HOT_DAYS = 3

# Values in a station's summary of a year; each stands for the days next to it.
SUMMARY_VALUES = 200
YEAR_GROUPS = ((1995, 2004), (2005, 2014), (2015, 2024), (1995, 2024))
PERCENTS = (5, 25, 50, 75, 95)

# Months between two shifts of a station's level.
MIN_PERIOD = 12
# Costs closer than this are equal.
EQUAL_COSTS = 1e-9

# Reference SQL (DuckDB) for the reports below, over views named like the tables.
MONTHLY_EXTREMES_SQL = rf"""
SELECT year, month, max(reading) AS max_temp, min(reading) AS min_temp
FROM (SELECT year, substr(date, 5, 2) AS month, unnest([CAST(high_text AS DOUBLE), CAST(low_text AS DOUBLE)]) + 0.0 AS reading
      FROM (SELECT *, regexp_split_to_array(regexp_replace(value, '^[\x00-\x20]+', ''), '[ \t\n\x0B\f\r]+')[3] AS date
            FROM ({OBSERVATION_FIELDS_SQL}) WHERE ok)
      WHERE length(date) >= 6)
WHERE reading <> 999.0
GROUP BY year, month ORDER BY year, month
"""

DAILY_OBSERVATIONS_SQL = r"""
WITH split AS (
  SELECT path, line_offset, landed_at,
         regexp_split_to_array(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+') AS f
  FROM weather_lines),
fields AS (
  SELECT *, f[1] AS station, f[2] AS secondary_no,
         CASE WHEN regexp_full_match(f[3], '[0-9]{8}') THEN CAST(try_strptime(f[3], '%Y%m%d') AS DATE) END AS obs_date,
         [regexp_replace(x, '\*$', '') FOR x IN [f[4], f[18], f[19]]] AS t
  FROM split WHERE len(f) >= 19),
typed AS (
  SELECT *, [nullif(CAST(x AS DOUBLE) + 0.0, 9999.9) FOR x IN t] AS n FROM fields
  WHERE obs_date IS NOT NULL AND len([x FOR x IN t IF regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')]) = 3)
SELECT station, secondary_no, obs_date, n[1] AS mean_temp, n[2] AS max_temp, n[3] AS min_temp
FROM typed
QUALIFY row_number() OVER (PARTITION BY station, secondary_no, obs_date
                           ORDER BY landed_at DESC, path DESC, line_offset DESC) = 1
"""

HEAT_WAVES_SQL = rf"""
WITH days AS (SELECT * FROM ({DAILY_OBSERVATIONS_SQL}) WHERE max_temp IS NOT NULL),
ranked AS (SELECT station, secondary_no, max_temp, count(*) OVER (PARTITION BY station, secondary_no ORDER BY max_temp) AS upto,
                  count(*) OVER (PARTITION BY station, secondary_no) AS n FROM days),
limits AS (SELECT station, secondary_no, min(max_temp) AS threshold FROM ranked WHERE 10 * upto >= 9 * n GROUP BY ALL),
hot AS (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station, secondary_no ORDER BY obs_date) AS INTEGER) AS run
        FROM days JOIN limits USING (station, secondary_no) WHERE max_temp > threshold)
SELECT station, secondary_no, min(obs_date) AS start_date, count(*) AS days, max(max_temp) AS peak_temp, threshold
FROM hot GROUP BY station, secondary_no, run, threshold HAVING count(*) >= {MIN_HOT_DAYS}
"""


def monthly_extremes(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``year, month, max_temp, min_temp`` over valid pooled readings, in time order."""
    observations = parse_observations(lines, on_malformed, keep=(), with_month=True)
    readings = drop_missing(pool_readings(observations, ["year", "month"]))
    return sort_by_key(extremes_by_key(readings, ["year", "month"]), "year", "month")


def daily_observations(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``station, secondary_no, obs_date, mean_temp, max_temp, min_temp``: one record per station and day.

    If a day was reported more than once, the line that landed last counts, as
    a whole; within one landing time it is the last line of the last file.
    Each task keeps its own latest report of a day before the shuffle.
    """
    order, temps = ("landed_at", "path", "line_offset"), ("mean_temp", "max_temp", "min_temp")
    days = ["station", "secondary_no", "obs_date"]
    parsed = parse_daily_observations(lines, on_malformed, keep=order)
    latest = parsed.groupBy(*days).agg(F.max(F.struct(*order, *temps)).alias("latest"))
    return latest.select(*days, *[F.col("latest")[name].alias(name) for name in temps])


def monthly_anomalies(days: DataFrame) -> DataFrame:
    """``station, secondary_no, year, month, anomaly``: monthly means less the station's normal of that calendar month.

    So neither seasons nor months without data tilt what is made of them. A
    calendar month known from one year only has nothing to be compared with and is left out.
    """
    monthly = (
        days.where("mean_temp IS NOT NULL")
        .groupBy(*STATION, F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
        .agg(F.avg("mean_temp").alias("mean"))
        .repartition(*STATION)  # neither the next step nor a grouping by station needs a further shuffle
    )
    same_month = Window.partitionBy(*STATION, "month")
    return monthly.select(
        *STATION, "year", "month", (F.col("mean") - F.avg("mean").over(same_month)).alias("anomaly"),
        F.count("*").over(same_month).alias("years"),
    ).where("years > 1").drop("years")


def station_temperature_trends(days: DataFrame) -> DataFrame:
    """``station, secondary_no, months, trend``: warming of each station in degrees per decade.

    ``days`` are records as :func:`daily_observations` returns them. The trend
    is the slope of the least-squares line through the station's
    :func:`monthly_anomalies`, ``months`` in number.
    """
    return monthly_anomalies(days).groupBy(*STATION).agg(
        F.count("*").alias("months"), (F.regr_slope("anomaly", F.col("year") + (F.col("month") - 1) / 12) * 10).alias("trend")
    )


def heat_waves(days: DataFrame, min_days: int = MIN_HOT_DAYS) -> DataFrame:
    """``station, secondary_no, start_date, days, peak_temp, threshold``: runs of days that are hot for their station.

    A hot day has a higher ``max_temp`` than at least 90 % of the station's
    days, all seasons together. A run is broken by any other day and by a date
    without a ``max_temp``; it is a heat wave if it has ``min_days`` or more.
    ``days`` are records as :func:`daily_observations` returns them.
    """
    valid = days.where("max_temp IS NOT NULL").select(*STATION, "obs_date", "max_temp")
    counts = valid.groupBy(*STATION, "max_temp").agg(F.count("*").alias("n"))
    warmer = Window.partitionBy(*STATION).orderBy("max_temp")
    limits = (
        counts.select(*STATION, "max_temp", F.sum("n").over(warmer).alias("upto"), F.sum("n").over(Window.partitionBy(*STATION)).alias("n"))
        .where("10 * upto >= 9 * n")
        .groupBy(*STATION).agg(F.min("max_temp").alias("threshold"))
    )
    hot = valid.join(limits, [*STATION]).where("max_temp > threshold")
    # Dates in a row differ from their numbers by the same.
    number = F.row_number().over(Window.partitionBy(*STATION).orderBy("obs_date"))
    return (
        hot.withColumn("run", F.date_sub("obs_date", number))
        .groupBy(*STATION, "threshold", "run")
        .agg(F.min("obs_date").alias("start_date"), F.count("*").alias("days"), F.max("max_temp").alias("peak_temp"))
        .where(F.col("days") >= min_days)
        .select(*STATION, "start_date", "days", "peak_temp", "threshold")
    )


def temperature_summaries(days: DataFrame, values: int = SUMMARY_VALUES) -> DataFrame:
    """``station, secondary_no, year, n, temps``: a small summary of each station's mean temperatures in a year.

    The year's temperatures are sorted and cut into equal groups, ``values`` at
    most; ``temps`` has the middle one of each as ``temp`` and the group's size as
    ``n``. So the number of colder days is known to half a group, also for
    years put together. ``days`` are records as :func:`daily_observations` returns them.
    """
    sorted_temps = (
        days.where("mean_temp IS NOT NULL").groupBy(*STATION, F.year("obs_date").alias("year"))
        .agg(F.sort_array(F.collect_list("mean_temp")).alias("all"))
        .select(*STATION, "year", "all", F.size("all").alias("n"), F.ceil(F.size("all") / values).cast("int").alias("step"))
    )
    n, step = F.col("n"), F.col("step")

    def group(i):
        size = F.least(step, n - i * step)
        return F.struct(F.get("all", (i * step + F.floor(size / 2)).cast("int")).alias("temp"), size.cast("long").alias("n"))

    groups = F.transform(F.sequence(F.lit(0), (F.ceil(n / step) - 1).cast("int")), group)
    return sorted_temps.select(*STATION, "year", n.cast("long").alias("n"), groups.alias("temps"))


def temperature_quantiles(
    summaries: DataFrame, year_groups: Sequence[tuple[int, int]] = YEAR_GROUPS, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """``station, secondary_no, first_year, last_year, percent, days, temp`` from yearly summaries alone.

    ``temp`` is the mean temperature of one of the ``days`` that the station
    has in the years. At most ``percent`` and one more percent of these are
    colder, and the share of warmer days is off by one percent at most, too.
    Groups of years include both ends and may overlap.
    """
    groups = F.array(*[F.struct(F.lit(a).alias("first_year"), F.lit(b).alias("last_year")) for a, b in year_groups])
    mine = F.filter(groups, lambda g: F.col("year").between(g["first_year"], g["last_year"]))
    key = [*STATION, "first_year", "last_year"]
    counts = (
        summaries.select(*STATION, F.inline(mine), "temps").select(*key, F.inline("temps"))
        .groupBy(*key, "temp").agg(F.sum("n").alias("n"))
    )
    colder = Window.partitionBy(*key).orderBy("temp")
    ranked = counts.select(
        *key, "temp", F.sum("n").over(colder).alias("upto"), F.sum("n").over(Window.partitionBy(*key)).alias("days")
    )
    return (
        ranked.withColumn("percent", F.explode(F.lit(list(percents))))
        .where(F.col("upto") * 100 >= F.col("days") * F.col("percent"))
        .groupBy(*key, "percent", "days").agg(F.min("temp").alias("temp"))
        .select(*key, "percent", "days", "temp")
    )


def level_periods(values: Sequence[float], min_period: int = MIN_PERIOD) -> list[int]:
    """Starts of the periods into which a series is best divided, each with a level of its own.

    A period has at least ``min_period`` values and costs the squared
    differences from its mean, plus twice the overall variance times the
    logarithm of the number of values. The cheapest division counts; of equal
    ones, the one with fewer periods, then the one with earlier starts.
    """
    n = len(values)
    if n < 2 * min_period:
        return [0]
    x = np.asarray(values, float) - np.mean(values)
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (x, x * x))
    penalty = 2 * squares[-1] / n * np.log(n)
    # The best division of the first values: its cost and its starts.
    cost, starts = np.full(n + 1, np.inf), [[]] * (n + 1)
    cost[0] = 0.0
    for end in range(min_period, n + 1):
        first = np.arange(end - min_period + 1)
        total = cost[first] + squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first) + penalty
        best = np.flatnonzero(total <= total.min() + EQUAL_COSTS)
        cost[end], starts[end] = total.min(), min(((starts[i] + [int(i)]) for i in best), key=lambda s: (len(s), s))
    return starts[n]


def station_level_shifts(days: DataFrame, min_period: int = MIN_PERIOD) -> DataFrame:
    """``station, secondary_no, start_month, months, shift``: periods between which a station's level jumps.

    The station's :func:`monthly_anomalies` in time order are divided by
    :func:`level_periods`. ``shift`` is a period's mean less that of the period
    before, NULL for the first; ``months`` is its number of anomalies. One
    station's months, a few hundred, are a row in a task.
    """
    series = monthly_anomalies(days).groupBy(*STATION).agg(
        F.sort_array(F.collect_list(F.struct("year", "month", "anomaly"))).alias("months")
    )

    def run(batches):
        for batch in batches:
            found = []
            for station, number, months in zip(*(c.to_pylist() for c in batch.columns)):
                values = [m["anomaly"] for m in months]
                starts = level_periods(values, min_period)
                level = None
                for a, b in zip(starts, [*starts[1:], len(values)]):
                    before, level = level, float(np.mean(values[a:b]))
                    month = f"{months[a]['year']:04d}-{months[a]['month']:02d}"
                    found.append((station, number, month, b - a, None if before is None else level - before))
            names = ["station", "secondary_no", "start_month", "months", "shift"]
            kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.float64()]
            columns = zip(*found) if found else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return series.mapInArrow(run, "station string, secondary_no string, start_month string, months long, shift double")


# reports over a folder of tables -------------------------------------------------

def monthly_extremes_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return monthly_extremes(read_table(spark, folder, "weather_lines"), on_malformed)


def daily_observations_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return daily_observations(read_table(spark, folder, "weather_lines"), on_malformed)


def station_temperature_trends_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return station_temperature_trends(daily_observations_report(spark, folder, on_malformed))


def heat_waves_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return heat_waves(daily_observations_report(spark, folder, on_malformed))


def station_temperature_quantiles_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    """Quantiles for groups of years, from yearly summaries that are stored first."""
    stored = new_folder(spark, "temperature-summaries")
    temperature_summaries(daily_observations_report(spark, folder, on_malformed)).write.parquet(stored)
    return temperature_quantiles(spark.read.parquet(stored))


def station_level_shifts_report(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    return station_level_shifts(daily_observations_report(spark, folder, on_malformed))


# file-to-file runners ------------------------------------------------------------

def run_daily_observations(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    on_malformed: str = "fail",
    input_format: str = "lines",
) -> None:
    """Write the daily station records (Parquet) to the new folder ``output``."""
    lines = read_inputs(spark, inputs, input_format)
    write_table(daily_observations(lines, on_malformed), output)
