"""Incremental runs and streaming queries over small line tables built here.

The log, count and station lines below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from linetally.plans import access, weather, words
from linetally.streaming import (
    daily_access_count_incremental,
    daily_access_count_stream,
    latest_commit,
    merge_count_tables_incremental,
    read_current,
    word_count_stream,
    yearly_extremes_incremental,
    yearly_extremes_stream,
)
from linetally.streaming.keyed_table import commits, publish, sum_rules

UTC = dt.timezone.utc
ZEROS = " ".join(["0"] * 14)


def _line_table(spark, files):
    """files: list of (path, landed_at, [lines]); offsets in UTF-8 bytes."""
    rows = []
    for path, landed, lines in files:
        offset = 0
        for value in lines:
            rows.append((path, offset, value, landed))
            offset += len(value.encode()) + 1
    return spark.createDataFrame(rows, "path string, line_offset bigint, value string, landed_at timestamp")


def _day(n):
    return dt.datetime(2024, 1, n, 12, tzinfo=UTC)


ACCESS_FILES = [
    ("logs/a.csv", _day(1), ["user,date", "u1,2024-01-01", "u2,2024-01-01,10:00", "bad"]),
    ("logs/b.csv", _day(2), ["u1,2024-01-02", "u1,2024-01-02", "u3, 2024-01-02", "u4,"]),
    # A file for an old date that lands late, and a copy of a file delivered twice.
    ("logs/late.csv", _day(5), ["u9,2023-12-01", '"a,b",2024-01-01']),
    ("logs/b.csv", _day(2), ["u1,2024-01-02", "u1,2024-01-02", "u3, 2024-01-02", "u4,"]),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_daily_counts(spark, scratch):
    lines = _line_table(spark, ACCESS_FILES)
    table = tempfile.mkdtemp(prefix="inc-", dir=scratch) + "/table"
    expected = _rows(access.daily_access_count(lines, "drop"))
    daily_access_count_incremental(spark, lines, table, until=_day(1))
    assert _rows(read_current(spark, table)) == [("2024-01-01", 2), ("date", 1)]
    daily_access_count_incremental(spark, lines, table, until=_day(1))
    daily_access_count_incremental(spark, lines, table, until=_day(2))
    daily_access_count_incremental(spark, lines, table)
    first = latest_commit(spark, table)
    daily_access_count_incremental(spark, lines, table)
    assert latest_commit(spark, table) == first
    assert _rows(read_current(spark, table)) == expected
    assert [c.version for c in commits(spark, table)] == [1, 2, 3]


def test_unpublished_snapshot_is_ignored(spark, scratch):
    lines = _line_table(spark, ACCESS_FILES)
    table = tempfile.mkdtemp(prefix="inc-", dir=scratch) + "/table"
    daily_access_count_incremental(spark, lines, table, until=_day(1))
    # A failed attempt leaves rows without a commit; readers and reruns ignore them.
    spark.createDataFrame([("2024-01-01", 1000)], "access_date string, cnt bigint").write.parquet(
        table + "/v=000000000002-leftover"
    )
    assert _rows(read_current(spark, table)) == [("2024-01-01", 2), ("date", 1)]
    daily_access_count_incremental(spark, lines, table)
    assert _rows(read_current(spark, table)) == _rows(access.daily_access_count(lines, "drop"))


def test_incremental_counts_and_extremes(spark, scratch):
    count_lines = _line_table(spark, [
        ("exports/r1", _day(1), ["k\t5", "k\t+007", "K\t1", "\t2", "k\t7.0"]),
        ("exports/r2", _day(3), ["k\t-3", "z\t9223372036854775000", "bad"]),
    ])
    table = tempfile.mkdtemp(prefix="inc-", dir=scratch) + "/table"
    merge_count_tables_incremental(spark, count_lines, table, until=_day(2))
    merge_count_tables_incremental(spark, count_lines, table)
    assert _rows(read_current(spark, table)) == [("", 2), ("K", 1), ("k", 9), ("z", 9223372036854775000)]

    weather_lines = _line_table(spark, [
        ("w/1999.op", _day(1), ["STN YEAR", f"1 2 19990101 {ZEROS} 85.9 60.2", f"1 2 19990102 {ZEROS} 9999.9 9.5"]),
        ("w/1999b.op", _day(4), [f"1 2 19990301 {ZEROS} 101.1* -3.0", f"1 2 20000101 {ZEROS} 9999.9 9999.9"]),
    ])
    table = tempfile.mkdtemp(prefix="inc-", dir=scratch) + "/table"
    yearly_extremes_incremental(spark, weather_lines, table, until=_day(2))
    assert _rows(read_current(spark, table)) == [("1999", 85.0, 9.5)]
    yearly_extremes_incremental(spark, weather_lines, table)
    assert _rows(read_current(spark, table)) == [("1999", 101.0, -3.0)]


def _land(lines, landing, files):
    for path, landed, values in files:
        lines([(path, landed, values)]).write.mode("append").parquet(landing)


def test_streams_resume_without_loss_or_double_counting(spark, scratch):
    work = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    landing, table, checkpoint, quarantine = (os.path.join(work, n) for n in ("landing", "table", "cp", "q"))

    def build(files):
        return _line_table(spark, files)

    _land(build, landing, ACCESS_FILES[:2])
    daily_access_count_stream(spark, landing, table, checkpoint, quarantine, max_files_per_trigger=1).await_termination()
    _land(build, landing, ACCESS_FILES[2:])
    # Restart from the checkpoint: only the new files are read.
    daily_access_count_stream(spark, landing, table, checkpoint, quarantine).await_termination()
    everything = _line_table(spark, ACCESS_FILES)
    assert _rows(read_current(spark, table)) == _rows(access.daily_access_count(everything, "drop"))
    bad = sorted(r.value for r in spark.read.parquet(quarantine).collect())
    assert bad == ["bad", "u4,", "u4,"]


def test_word_and_extremes_streams(spark, scratch):
    work = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    text_files = [
        ("t/1.txt", _day(1), ["to be  or not\tto be", ""]),
        ("t/2.txt", _day(2), ['  Be be, "be"\fé', "a\u000bb a b"]),
    ]
    _land(lambda f: _line_table(spark, f), work + "/landing", text_files)
    word_count_stream(spark, work + "/landing", work + "/table", work + "/cp", max_files_per_trigger=1).await_termination()
    assert _rows(read_current(spark, work + "/table")) == _rows(words.word_count(_line_table(spark, text_files)))

    weather_files = [
        ("w/1.op", _day(1), ["STN YEAR", f"1 2 19990101 {ZEROS} 85.9 60.2"]),
        ("w/2.op", _day(2), [f"1 2 19990102 {ZEROS} 9999.9 9.5", "short line"]),
    ]
    _land(lambda f: _line_table(spark, f), work + "/wlanding", weather_files)
    yearly_extremes_stream(spark, work + "/wlanding", work + "/wtable", work + "/wcp", work + "/wq").await_termination()
    assert _rows(read_current(spark, work + "/wtable")) == _rows(
        weather.yearly_extremes(_line_table(spark, weather_files), "drop")
    )
    assert sorted(r.value for r in spark.read.parquet(work + "/wq").collect()) == ["STN YEAR", "short line"]


def test_updates_fold_into_new_bases(spark, scratch):
    from linetally.streaming.keyed_table import publish, sum_rules

    table = tempfile.mkdtemp(prefix="keyed-", dir=scratch) + "/table"
    rules = sum_rules(["key"])
    expected = {}
    for version in range(1, 8):
        rows = [(f"k{version % 3}", version), ("all", 1)]
        for key, cnt in rows:
            expected[key] = expected.get(key, 0) + cnt
        df = spark.createDataFrame(rows, "key string, cnt bigint")
        publish(spark, table, df, version, "test", version, rules, compact_every=3)
        # Repeating a committed version changes nothing.
        publish(spark, table, df, version, "test", version, rules, compact_every=3)
        assert dict(_rows(read_current(spark, table))) == expected
    history = commits(spark, table)
    assert [c.version for c in history] == list(range(1, 8))
    assert [len(c.updates) for c in history] == [0, 1, 2, 0, 1, 2, 0]
    assert len({c.base for c in history}) == 3


def test_another_writer_is_refused(spark, scratch):
    """A new checkpoint or another kind of job would miss or repeat lines of the stored table."""
    work = os.path.join(scratch, "writers")
    lines = spark.createDataFrame(
        [("a", 0, "u,2024-01-01", _day(1))],
        "path string, line_offset bigint, value string, landed_at timestamp",
    )
    lines.write.parquet(work + "/landing")

    def run(checkpoint: str) -> None:
        quarantine = f"{work}/{checkpoint}-bad"
        daily_access_count_stream(
            spark, work + "/landing", work + "/table", f"{work}/{checkpoint}", quarantine
        ).await_termination()

    run("first")
    lines.write.mode("append").parquet(work + "/landing")
    with pytest.raises(Exception, match="needs a table of its own"):
        run("second")
    with pytest.raises(ValueError, match="need a table of their own"):
        daily_access_count_incremental(spark, lines, work + "/table")
    assert [r.cnt for r in read_current(spark, work + "/table").collect()] == [1]
    run("first")
    assert [r.cnt for r in read_current(spark, work + "/table").collect()] == [2]


def test_first_update_combines_repeated_keys(spark, scratch):
    table = os.path.join(scratch, "repeated")
    rows = spark.createDataFrame([("a", 1), ("a", 2)], "key string, cnt bigint")
    publish(spark, table, rows, 1, "test", None, sum_rules(["key"]))
    assert [tuple(r) for r in read_current(spark, table).collect()] == [("a", 3)]
    with pytest.raises(ValueError, match="has no version"):
        publish(spark, table, rows, 4, "test", None, sum_rules(["key"]))
