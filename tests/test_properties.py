"""Properties over the sample tables: partitioning, totals, and one-plan chains."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linetally.operators import tokenize
from linetally.plans import access, counts, extremes, weather, words
from linetally.sources import read_table, read_text_files, write_key_values, write_records


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("parts", [1, 13])
def test_results_do_not_depend_on_partitioning(spark, folder, parts):
    text = read_table(spark, folder, "text_lines")
    logs = read_table(spark, folder, "access_log_lines")
    station = read_table(spark, folder, "weather_lines")
    assert _rows(words.word_count(text.repartition(parts))) == _rows(words.word_count(text))
    assert _rows(access.days_by_traffic(logs.repartition(parts), "drop")) == _rows(
        access.days_by_traffic(logs, "drop")
    )
    assert _rows(weather.yearly_extremes(station.repartition(parts), "drop")) == _rows(
        weather.yearly_extremes(station, "drop")
    )


def test_counts_sum_to_tokens_and_lines(spark, folder):
    text = read_table(spark, folder, "text_lines")
    total = words.word_count(text).agg(F.sum("cnt")).first()[0]
    assert total == tokenize(text).count() == words.tokenize_text(text).count()
    logs = read_table(spark, folder, "access_log_lines")
    daily = access.daily_access_count(logs, "drop").agg(F.sum("cnt")).first()[0]
    malformed = access.malformed_access_lines(logs).count()
    assert daily + malformed == logs.count()
    per_user_day = access.user_daily_access_count(logs, "drop").groupBy("access_date").agg(F.sum("cnt").alias("cnt"))
    assert sorted(_rows(per_user_day)) == sorted(_rows(access.daily_access_count(logs, "drop")))


def test_sort_is_an_ordered_permutation(spark, folder):
    lines = read_table(spark, folder, "count_lines")
    ranked = _rows(counts.access_times_sort(lines, "drop"))
    parsed = _rows(counts.parse_counts(lines, "drop").select("key", "cnt"))
    assert sorted((k, c) for _, k, c in ranked) == sorted(parsed)
    assert [p for p, _, _ in ranked] == list(range(1, len(ranked) + 1))
    assert [(c, k.encode()) for _, k, c in ranked] == sorted((c, k.encode()) for _, k, c in ranked)


def _through_files(spark, scratch, first, write, second):
    folder = tempfile.mkdtemp(prefix="chain-", dir=scratch)
    write(first, os.path.join(folder, "out"))
    return second(read_text_files(spark, os.path.join(folder, "out")))


def test_days_by_traffic_equals_two_jobs_through_files(spark, folder, scratch):
    logs = read_table(spark, folder, "access_log_lines")
    two_jobs = _through_files(
        spark, scratch, access.daily_access_count(logs, "drop"),
        lambda df, out: write_key_values(df, "access_date", "cnt", out),
        counts.access_times_sort,
    )
    assert _rows(two_jobs) == _rows(access.days_by_traffic(logs, "drop"))


def test_years_by_extremes_equals_two_jobs_through_files(spark, folder, scratch):
    station = read_table(spark, folder, "weather_lines")
    two_jobs = _through_files(
        spark, scratch, weather.yearly_extremes(station, "drop"),
        lambda df, out: write_records(df, ["year", "max_temp", "min_temp"], out),
        extremes.sort_extremes,
    )
    assert _rows(two_jobs) == _rows(weather.years_by_extremes(station, "drop"))


def test_words_by_frequency_equals_sorted_word_count(spark, folder, scratch):
    text = read_table(spark, folder, "text_lines")
    two_jobs = _through_files(
        spark, scratch, words.word_count(text),
        lambda df, out: write_key_values(df, "word", "cnt", out),
        counts.access_times_sort,
    )
    assert _rows(two_jobs) == _rows(words.words_by_frequency(text))


def test_export_round_trips(spark, folder, scratch):
    lines = read_table(spark, folder, "count_lines")
    exported = counts.export_key_values(lines, "drop")
    again = counts.parse_counts(exported, "drop").select("key", "cnt")
    assert sorted(_rows(again)) == sorted(_rows(counts.parse_counts(lines, "drop").select("key", "cnt")))
    station = read_table(spark, folder, "weather_lines")
    records = weather.export_yearly_records(station, "drop")
    back = extremes.parse_extremes(records.select("value"), "drop")
    assert sorted(_rows(back)) == sorted(_rows(weather.yearly_extremes(station, "drop")))


def test_frequent_words_bounds_on_text_lines(spark, folder):
    text = read_table(spark, folder, "text_lines")
    exact = {r.word: r.cnt for r in words.word_count(text).collect()}
    n = sum(exact.values())
    support, error = words.FREQUENT_WORDS_SUPPORT, words.FREQUENT_WORDS_ERROR
    got = {r.word: r.est_cnt for r in words.frequent_words(text).collect()}
    assert {w for w, c in exact.items() if c >= support * n} <= set(got)
    for word, est in got.items():
        assert exact[word] >= (support - error) * n
        assert exact[word] - error * n <= est <= exact[word]
