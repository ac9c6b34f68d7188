"""Small hand-worked cases for every record layout, in both malformed-line modes.

Every line here is made up for these tests, malformed ones included.
"""

from __future__ import annotations

import pytest

from conftest import lines_frame
from linetally.operators import (
    malformed_access_lines,
    malformed_count_lines,
    malformed_extreme_lines,
    malformed_observation_lines,
)
from linetally.plans import access, counts, extremes, weather, words

TEXT = ["to be  or not\tto be", "", '  Be be, "be"\fé', "a\u000bb a b"]
TEXT_EXPECTED = [
    ('"be"', 1), ("Be", 1), ("a\u000bb", 1), ("a b", 1), ("be", 2),
    ("be,", 1), ("not", 1), ("or", 1), ("to", 2), ("é", 1),
]

ACCESS = [
    "u1,2024-01-02", "u2,2024-01-01", "u1,2024-01-02", "u3,2024-01-02,extra",
    ",2024-01-01", "u4, 2024-01-01", "u5,,x", "user,date", '"a,b",2024-01-03',
]
ACCESS_EXPECTED = [
    ("", 1), (" 2024-01-01", 1), ("2024-01-01", 2), ("2024-01-02", 3), ('b"', 1), ("date", 1),
]
ACCESS_MALFORMED = ["", "u1", "u1,", "u1,,"]

COUNTS = [
    "2024-01-03\t10", "2024-01-02\t9", "2024-01-01\t9", "2024-01-02\t9",
    "x\t-1", "y\t+007\textra", "\t3",
]
COUNTS_EXPECTED = [
    ("x", -1), ("", 3), ("y", 7), ("2024-01-01", 9), ("2024-01-02", 9),
    ("2024-01-02", 9), ("2024-01-03", 10),
]
COUNTS_MALFORMED = ["", "k", "k\t", "k\t 7", "k\t7.0", "k 7"]

ZEROS = "0 0 0 0 0 0 0 0 0 0 0 0 0 0"
OBSERVATIONS = [
    line.replace("~", ZEROS)
    for line in [
        "S W 19990101 ~ 85.9 60.2",
        "\t S  W 19990102 ~  102.4*\t45.0* x y z ",
        "S W 19990103 ~ 9999.9 9.5",
        "S W 20000101 ~ -5.7 -12.9",
        "S W 20000102 ~ -0.4 9999.9",
        "S W 20010101 ~ 10.0 50.0",
        "S W 20020101 ~ 9999.9 33.3",
        "S W 20030101 ~ 9999.9 9999.9",
    ]
]
OBSERVATIONS_EXPECTED = [("1999", 102.0, 9.5), ("2000", 0.0, -12.0), ("2001", 50.0, 10.0), ("2002", 33.0, 33.0)]
OBSERVATIONS_MALFORMED = [
    line.replace("~", ZEROS)
    for line in [
        "", "S W 19990101 ~ 85.9", "S W 199 ~ 85.9 60.2", "S W 19990101 ~ 85 60.2",
        "S W 19990101 ~ n/a 60.2", "S W 19990101 ~ inf 60.2", "S W DATE ~ MAX MIN",
    ]
]

RECORDS = [
    "1999\t102.0\t9.5", "2000 0.0 -12.0", " 2001\t50.0\t10.0 ",
    "2002\t50.0\t-3.0\textra", "1998\t50.0\t10.0", "1999\t102.0\t9.5",
]
RECORDS_EXPECTED = [
    ("2000", 0.0, -12.0), ("2002", 50.0, -3.0), ("1998", 50.0, 10.0),
    ("2001", 50.0, 10.0), ("1999", 102.0, 9.5), ("1999", 102.0, 9.5),
]
RECORDS_MALFORMED = ["", "1999 1.0", "1999  1.0 2.0", "1999,1.0,2.0", "1999 hot 2.0"]


def rows(df):
    return [tuple(row) for row in df.collect()]


def test_word_count(spark):
    assert rows(words.word_count(lines_frame(spark, TEXT))) == TEXT_EXPECTED


def test_tokenize_positions(spark):
    got = rows(words.tokenize_text(lines_frame(spark, TEXT)))
    assert [(r[2], r[3]) for r in got if r[1] == 0] == [(1, "to"), (2, "be"), (3, "or"), (4, "not"), (5, "to"), (6, "be")]
    assert len(got) == sum(cnt for _, cnt in TEXT_EXPECTED)


def test_daily_access_count(spark):
    df = lines_frame(spark, ACCESS)
    assert rows(access.daily_access_count(df)) == ACCESS_EXPECTED
    assert rows(access.daily_access_count(df, "drop")) == ACCESS_EXPECTED


def test_access_user_names(spark):
    got = dict(rows(access.access_count_by_user(lines_frame(spark, ACCESS))))
    assert got == {"u1": 2, "u2": 1, "u3": 1, "": 1, "u4": 1, "u5": 1, "user": 1, '"a': 1}


@pytest.mark.parametrize("bad", ACCESS_MALFORMED)
def test_access_malformed(spark, bad):
    df = lines_frame(spark, ACCESS + [bad])
    assert rows(access.daily_access_count(df, "drop")) == ACCESS_EXPECTED
    assert [r[2] for r in rows(malformed_access_lines(df))] == [bad]
    with pytest.raises(Exception, match="malformed line"):
        access.daily_access_count(df, "fail").collect()


def test_access_times_sort(spark):
    got = rows(counts.access_times_sort(lines_frame(spark, COUNTS)))
    assert got == [(i + 1, key, cnt) for i, (key, cnt) in enumerate(COUNTS_EXPECTED)]


@pytest.mark.parametrize("bad", COUNTS_MALFORMED)
def test_counts_malformed(spark, bad):
    df = lines_frame(spark, COUNTS + [bad])
    got = rows(counts.access_times_sort(df, "drop"))
    assert [(k, c) for _, k, c in got] == COUNTS_EXPECTED
    assert [r[2] for r in rows(malformed_count_lines(df))] == [bad]
    with pytest.raises(Exception, match="malformed line"):
        counts.access_times_sort(df).collect()


def test_count_limits(spark):
    # Counts at the edge of 64 bits parse; one past the edge is malformed.
    df = lines_frame(spark, ["a\t9223372036854775807", "b\t-9223372036854775808", "c\t9223372036854775808", "d\t+0000000000000000000000001"])
    assert rows(counts.merge_count_tables(df, "drop")) == [
        ("a", 9223372036854775807), ("b", -9223372036854775808), ("d", 1)
    ]


def test_yearly_extremes(spark):
    assert rows(weather.yearly_extremes(lines_frame(spark, OBSERVATIONS))) == OBSERVATIONS_EXPECTED


def test_yearly_extremes_one_line_per_partition(spark):
    df = lines_frame(spark, OBSERVATIONS).repartition(len(OBSERVATIONS))
    assert rows(weather.yearly_extremes(df)) == OBSERVATIONS_EXPECTED


@pytest.mark.parametrize("bad", OBSERVATIONS_MALFORMED)
def test_observations_malformed(spark, bad):
    df = lines_frame(spark, OBSERVATIONS + [bad])
    assert rows(weather.yearly_extremes(df, "drop")) == OBSERVATIONS_EXPECTED
    assert [r[2] for r in rows(malformed_observation_lines(df))] == [bad]
    with pytest.raises(Exception, match="malformed line"):
        weather.yearly_extremes(df).collect()


def test_full_precision(spark):
    got = rows(weather.yearly_extremes_full_precision(lines_frame(spark, OBSERVATIONS)))
    assert got == [("1999", 102.4, 9.5), ("2000", -0.4, -12.9), ("2001", 50.0, 10.0), ("2002", 33.3, 33.3)]


def test_sort_extremes(spark):
    got = rows(extremes.sort_extremes(lines_frame(spark, RECORDS)))
    assert got == [(i + 1, *record) for i, record in enumerate(RECORDS_EXPECTED)]


@pytest.mark.parametrize("bad", RECORDS_MALFORMED)
def test_records_malformed(spark, bad):
    df = lines_frame(spark, RECORDS + [bad])
    got = rows(extremes.sort_extremes(df, "drop"))
    assert [tuple(r[1:]) for r in got] == RECORDS_EXPECTED
    assert [r[2] for r in rows(malformed_extreme_lines(df))] == [bad]
    with pytest.raises(Exception, match="malformed line"):
        extremes.sort_extremes(df).collect()


def test_merge_yearly_records(spark):
    got = rows(extremes.merge_yearly_records(lines_frame(spark, RECORDS + ["2000 -0.0 -0.0", "2003 99999.0 -99999.0"])))
    assert got == [("1998", 50.0, 10.0), ("1999", 102.0, 9.5), ("2000", 0.0, -12.0), ("2001", 50.0, 10.0), ("2002", 50.0, -3.0), ("2003", 99999.0, -99999.0)]


def test_null_value_is_malformed(spark):
    df = lines_frame(spark, ["u1,2024-01-01", None])
    assert rows(access.daily_access_count(df, "drop")) == [("2024-01-01", 1)]
    assert len(rows(malformed_access_lines(df))) == 1


def test_fail_mode_survives_count(spark):
    # Counting rows prunes every parsed column; the check must still run.
    df = lines_frame(spark, COUNTS + ["k"])
    with pytest.raises(Exception, match="malformed line"):
        counts.access_times_sort(df).count()
    with pytest.raises(Exception, match="malformed line"):
        weather.yearly_extremes(lines_frame(spark, OBSERVATIONS + [""])).count()


def test_sort_extremes_other_order(spark):
    got = rows(extremes.sort_extremes(lines_frame(spark, RECORDS), by=["year", "max_temp"], ascending=[False, True]))
    assert [r[1] for r in got] == ["2002", "2001", "2000", "1999", "1999", "1998"]
    assert [r[0] for r in got] == list(range(1, 7))


def test_access_lateness(spark):
    import datetime as dt

    landed = dt.datetime(2024, 1, 10, 23, 30, tzinfo=dt.timezone.utc)
    rows_in = [
        ("f", 0, "u1,2024-01-09", landed), ("f", 14, "u2,2024/1/3", landed), ("f", 26, "u3, 2024-01-10 ", landed),
        ("f", 42, "u4,2023-02-30", landed), ("f", 56, "user,date", landed), ("f", 66, "bad", landed),
    ]
    df = spark.createDataFrame(rows_in, "path string, line_offset bigint, value string, landed_at timestamp")
    assert rows(access.access_lateness(df, "drop")) == [(None, 2), (0, 1), (1, 1), (7, 1)]


def test_user_names_that_differ_in_case_are_merged(spark):
    lines = ["ABC,2024-01-01", "abc,2024-01-01", "É,2024-01-01", "é,2024-01-01", "ß,2024-01-01", "SS,2024-01-01", " abc,2024-01-01", ",2024-01-01"]
    got = rows(access.access_count_by_user_normalized(lines_frame(spark, lines)))
    assert got == [("", 1), (" abc", 1), ("abc", 2), ("ss", 2), ("é", 2)]
