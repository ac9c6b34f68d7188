"""Each report against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from linetally.plans import access, activity, climate, counts, events, extremes, keywords, phrases, quality, weather, words

TABLES = ("text_lines", "access_log_lines", "count_lines", "weather_lines", "extreme_lines", "documents", "events")

CASES = {
    "word_count": (words.word_count_report, words.WORD_COUNT_SQL),
    "words_by_frequency": (words.words_by_frequency_report, words.WORDS_BY_FREQUENCY_SQL),
    "word_count_per_file": (words.word_count_per_file_report, words.WORD_COUNT_PER_FILE_SQL),
    "word_count_documents": (words.word_count_documents_report, words.WORD_COUNT_DOCUMENTS_SQL),
    "word_count_all_corpora": (words.word_count_all_corpora_report, words.WORD_COUNT_ALL_CORPORA_SQL),
    "tokenize_text": (words.tokenize_text_report, words.TOKENIZE_TEXT_SQL),
    "parse_access_log": (access.parse_access_log_report, access.PARSED_ACCESS_LINES_SQL),
    "malformed_access_lines": (access.malformed_access_lines_report, access.MALFORMED_ACCESS_LINES_SQL),
    "daily_access_count": (access.daily_access_count_report, access.DAILY_ACCESS_COUNT_SQL),
    "days_by_traffic": (access.days_by_traffic_report, access.DAYS_BY_TRAFFIC_SQL),
    "access_count_by_user": (access.access_count_by_user_report, access.ACCESS_COUNT_BY_USER_SQL),
    "user_daily_access_count": (access.user_daily_access_count_report, access.USER_DAILY_ACCESS_COUNT_SQL),
    "access_lateness": (access.access_lateness_report, access.ACCESS_LATENESS_SQL),
    "parse_counts": (counts.parse_counts_report, counts.PARSED_COUNT_LINES_SQL),
    "malformed_count_lines": (counts.malformed_count_lines_report, counts.MALFORMED_COUNT_LINES_SQL),
    "access_times_sort": (counts.access_times_sort_report, counts.ACCESS_TIMES_SORT_SQL),
    "sort_counts_by_key": (counts.sort_counts_by_key_report, counts.SORT_COUNTS_BY_KEY_SQL),
    "merge_count_tables": (counts.merge_count_tables_report, counts.MERGE_COUNT_TABLES_SQL),
    "merged_counts_by_frequency": (counts.merged_counts_by_frequency_report, counts.MERGED_COUNTS_BY_FREQUENCY_SQL),
    "export_key_values": (counts.export_key_values_report, counts.EXPORT_KEY_VALUES_SQL),
    "parse_observations": (weather.parse_observations_report, weather.PARSED_OBSERVATIONS_SQL),
    "malformed_observation_lines": (weather.malformed_observation_lines_report, weather.MALFORMED_OBSERVATION_LINES_SQL),
    "pool_readings": (weather.pool_readings_report, weather.POOL_READINGS_SQL),
    "valid_readings": (weather.valid_readings_report, weather.VALID_READINGS_SQL),
    "yearly_extremes": (weather.yearly_extremes_report, weather.YEARLY_EXTREMES_SQL),
    "station_yearly_extremes": (weather.station_yearly_extremes_report, weather.STATION_YEARLY_EXTREMES_SQL),
    "yearly_extremes_full_precision": (
        weather.yearly_extremes_full_precision_report,
        weather.YEARLY_EXTREMES_FULL_PRECISION_SQL,
    ),
    "years_by_extremes": (weather.years_by_extremes_report, weather.YEARS_BY_EXTREMES_SQL),
    "export_yearly_records": (weather.export_yearly_records_report, weather.EXPORT_YEARLY_RECORDS_SQL),
    "parse_extremes": (extremes.parse_extremes_report, extremes.PARSED_EXTREMES_SQL),
    "malformed_extreme_lines": (extremes.malformed_extreme_lines_report, extremes.MALFORMED_EXTREME_LINES_SQL),
    "sort_extremes": (extremes.sort_extremes_report, extremes.SORT_EXTREMES_SQL),
    "merge_yearly_records": (extremes.merge_yearly_records_report, extremes.MERGE_YEARLY_RECORDS_SQL),
    "yearly_station_coverage": (weather.yearly_station_coverage_report, weather.YEARLY_STATION_COVERAGE_SQL),
    "hourly_access_count": (activity.hourly_access_count_report, activity.HOURLY_ACCESS_COUNT_SQL),
    "active_users": (activity.active_users_report, activity.ACTIVE_USERS_SQL),
    "login_retention": (activity.login_retention_report, activity.LOGIN_RETENTION_SQL),
    "audit_daily_counts": (activity.audit_daily_counts_report, activity.AUDIT_DAILY_COUNTS_SQL),
    "monthly_extremes": (climate.monthly_extremes_report, climate.MONTHLY_EXTREMES_SQL),
    "daily_observations": (climate.daily_observations_report, climate.DAILY_OBSERVATIONS_SQL),
    "file_keywords": (keywords.file_keywords_report, keywords.FILE_KEYWORDS_SQL),
    "heat_waves": (climate.heat_waves_report, climate.HEAT_WAVES_SQL),
    "monthly_user_overlap": (activity.monthly_user_overlap_report, activity.MONTHLY_USER_OVERLAP_SQL),
    "purchase_attribution": (events.purchase_attribution_report, events.PURCHASE_ATTRIBUTION_SQL),
    "event_sessions": (events.event_sessions_report, events.EVENT_SESSIONS_SQL),
    "event_funnel": (events.event_funnel_report, events.EVENT_FUNNEL_SQL),
    "phrase_search": (phrases.phrase_search_report, phrases.PHRASE_SEARCH_SQL),
    "duplicate_deliveries": (quality.duplicate_deliveries_report, quality.DUPLICATE_DELIVERIES_SQL),
}

# Reports whose rows come in a defined order.
UNORDERED = {"pool_readings", "valid_readings", "tokenize_text", "parse_access_log", "parse_counts",
             "parse_observations", "parse_extremes", "export_key_values", "malformed_access_lines",
             "daily_observations", "file_keywords", "heat_waves", "monthly_user_overlap",
             "purchase_attribution", "event_sessions", "phrase_search", "malformed_count_lines", "malformed_observation_lines", "malformed_extreme_lines"}


def _normal(row):
    return tuple(0.0 if isinstance(v, float) and v == 0 else v for v in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables in {data_dir}")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, duck, name):
    report, sql = CASES[name]
    got = [_normal(tuple(r)) for r in report(spark, folder).collect()]
    want = [_normal(tuple(r)) for r in duck.execute(sql).fetchall()]
    assert len(got) == len(want)
    if name in UNORDERED:
        assert Counter(got) == Counter(want)
    else:
        assert got == want
    for row in got:
        for value in row:
            assert not (isinstance(value, float) and math.isnan(value))


def test_collocations_match_reference_sql(spark, folder, duck):
    got = {(r.first_word, r.second_word): (r.cnt, r.score) for r in phrases.collocations_report(spark, folder).collect()}
    want = {(a, b): (n, pytest.approx(score, rel=1e-9)) for a, b, n, score in duck.execute(phrases.COLLOCATIONS_SQL).fetchall()}
    assert got == want and got
