"""Physical plans: no Python in the hot path, partial aggregates, pushdown, pruning."""

from __future__ import annotations

import os

import pytest

from linetally.plans import access, counts, extremes, weather, words


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    words.word_count_report,
    words.words_by_frequency_report,
    access.daily_access_count_report,
    access.days_by_traffic_report,
    counts.access_times_sort_report,
    counts.merge_count_tables_report,
    weather.yearly_extremes_report,
    weather.years_by_extremes_report,
    extremes.sort_extremes_report,
    extremes.merge_yearly_records_report,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_no_python_and_partial_aggregation(spark, folder, report):
    df = report(spark, folder)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
    full = df._jdf.queryExecution().toString()
    if "HashAggregate" in full:
        assert "partial_" in full


def test_scan_reads_only_needed_columns(spark, folder):
    df = access.daily_access_count_report(spark, folder)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan or "struct<value:string>" in df._jdf.queryExecution().toString()


def test_one_split_per_station_line(spark, folder):
    df = weather.parse_observations_report(spark, folder)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("split(") == 1


def test_range_exchange_is_shared_for_positions(spark, folder):
    plan = _plan(counts.access_times_sort_report(spark, folder))
    assert "ReusedExchange" in plan or plan.count("rangepartitioning") == 1


def test_incremental_batch_filter_reaches_scan(spark, folder):
    from pyspark.sql import functions as F

    from linetally.sources import read_table
    from linetally.streaming.incremental import landed_after, daily_counts

    lines = read_table(spark, folder, "access_log_lines")
    batch = lines.where(landed_after(1_700_000_000_000_000) & (F.col("landed_at") <= F.timestamp_micros(F.lit(1_710_000_000_000_000))))
    plan = daily_counts(batch)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(landed_at" in plan and "LessThanOrEqual(landed_at" in plan


def test_frequent_words_read_the_input_once(spark, folder):
    df = words.frequent_words_report(spark, folder)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" not in plan  # only the stored summaries are read
