"""Reading raw text files and writing text output."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest

from linetally.plans import access, counts, words
from linetally.sources import (
    land_raw_lines,
    read_text_files,
    write_key_values,
    write_records,
)


def _folder(scratch):
    return tempfile.mkdtemp(prefix="files-", dir=scratch)


def _write(path, data: bytes):
    with open(path, "wb") as handle:
        handle.write(data)


def _values(df):
    return sorted(r.value for r in df.collect())


def test_line_ends_and_bom(spark, scratch):
    folder = _folder(scratch)
    _write(os.path.join(folder, "a.txt"), b"\xef\xbb\xbfa\r\nb\rc\n\nd")
    got = [r.value for r in read_text_files(spark, folder).collect()]
    assert sorted(got) == sorted(["a", "b", "c", "", "d"]) or sorted(got) == sorted(["﻿a", "b", "c", "", "d"])
    assert len(got) == 5


def test_hidden_files_skipped_and_gzip_read(spark, scratch):
    folder = _folder(scratch)
    _write(os.path.join(folder, "plain.txt"), b"one\n")
    _write(os.path.join(folder, "_SUCCESS"), b"hidden\n")
    _write(os.path.join(folder, ".x"), b"hidden\n")
    _write(os.path.join(folder, "z.gz"), gzip.compress(b"two\nthree\n"))
    assert _values(read_text_files(spark, folder)) == ["one", "three", "two"]


def test_same_input_twice_reads_twice(spark, scratch):
    folder = _folder(scratch)
    _write(os.path.join(folder, "a.txt"), b"x y\n")
    path = os.path.join(folder, "a.txt")
    assert dict(r for r in words.word_count(read_text_files(spark, [path, path])).collect()) == {"x": 2, "y": 2}


def test_invalid_utf8_replaced(spark, scratch):
    # A deliberately corrupted byte, made up for this test.
    folder = _folder(scratch)
    _write(os.path.join(folder, "a.txt"), b"a\xffb\n")
    assert _values(read_text_files(spark, folder)) == ["a�b"]


def test_keys_written_verbatim(spark, scratch):
    out = os.path.join(_folder(scratch), "out")
    df = spark.createDataFrame([('"q"', 1), (" k ", 2), ("", 3)], "key string, cnt bigint")
    write_key_values(df, "key", "cnt", out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(['"q"\t1', " k \t2", "\t3"])


def test_missing_input_and_existing_output_fail(spark, scratch):
    folder = _folder(scratch)
    with pytest.raises(Exception):
        read_text_files(spark, os.path.join(folder, "missing")).collect()
    out = os.path.join(folder, "exists")
    os.makedirs(out)
    df = spark.createDataFrame([("k", 1)], "key string, cnt bigint")
    with pytest.raises(Exception, match="already exists"):
        write_key_values(df, "key", "cnt", out)


def _parts_in_name_order(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as handle:
                lines += handle.read().splitlines()
    return lines


def test_sorted_output_in_part_order(spark, scratch):
    folder = _folder(scratch)
    source = os.path.join(folder, "in")
    os.makedirs(source)
    for i in range(6):
        _write(os.path.join(source, f"f{i}.txt"), " ".join(f"w{(i * 37 + j) % 500}" for j in range(400)).encode())
    out = os.path.join(folder, "out")
    # Keep several small partitions so that several part files are written.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        words.run_word_count(spark, source, out)
        ranked = os.path.join(folder, "ranked")
        counts.run_access_times_sort(spark, out, ranked)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    lines = _parts_in_name_order(out)
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys, key=lambda k: k.encode()) and len(keys) == 500
    assert len([n for n in os.listdir(out) if n.startswith("part-")]) > 1

    pairs = [line.split("\t") for line in _parts_in_name_order(ranked)]
    assert [(int(c), k) for k, c in pairs] == sorted((int(c), k) for k, c in pairs)


def test_empty_input(spark, scratch):
    folder = _folder(scratch)
    _write(os.path.join(folder, "empty.txt"), b"")
    df = access.daily_access_count(read_text_files(spark, folder))
    assert df.collect() == [] and df.columns == ["access_date", "cnt"]


def test_records_format(spark, scratch):
    out = os.path.join(_folder(scratch), "out")
    df = spark.createDataFrame(
        [("1999", 102.0, 9.5), ("2000", 0.0, -12.0), ("2001", 1.0e7, 1.0e-4)],
        "year string, max_temp double, min_temp double",
    )
    write_records(df, ["year", "max_temp", "min_temp"], out)
    assert sorted(_parts_in_name_order(out)) == [
        "1999\t102.0\t9.5", "2000\t0.0\t-12.0", "2001\t10000000.0\t0.0001"
    ]


def test_land_raw_lines_offsets(spark, scratch):
    folder = _folder(scratch)
    os.makedirs(os.path.join(folder, "logs", "d1"))
    content = ["u1,2024-01-01", "", "ü,2024-01-02,x", "last"]
    _write(os.path.join(folder, "logs", "d1", "a.csv"), ("\n".join(content) + "\n").encode())
    _write(os.path.join(folder, "b.csv"), b"x,y\n")
    got = sorted(tuple(r) for r in land_raw_lines(spark, folder).select("path", "line_offset", "value").collect())
    expected, offset = [], 0
    for value in content:
        expected.append(("logs/d1/a.csv", offset, value))
        offset += len(value.encode()) + 1
    expected.append(("b.csv", 0, "x,y"))
    assert got == sorted(expected)


def test_land_raw_lines_line_ends_marks_and_bad_bytes(spark, scratch):
    folder = _folder(scratch)
    files = {
        "ends": b"a\r\nb\rc\n\nd",
        "marked": b"\xef\xbb\xbfone\rtwo\nthree\r\n",
        "marked-open": b"\xef\xbb\xbfone\ntwo",
        "bad": b"x\xffy\nz\n",
    }
    for name, content in files.items():
        _write(os.path.join(folder, name), content)
    with gzip.open(os.path.join(folder, "packed.gz"), "wb") as file:
        file.write(b"one\ntwo\n")
    _write(os.path.join(folder, "empty"), b"")
    want = {
        "ends": [(0, "a"), (3, "b"), (5, "c"), (7, ""), (8, "d")],
        "marked": [(0, "one"), (7, "two"), (11, "three")],
        "marked-open": [(0, "one"), (7, "two")],
        "bad": [(0, "x\ufffdy"), (4, "z")],
        "packed.gz": [(0, "one"), (4, "two")],
    }
    got = sorted(tuple(r) for r in land_raw_lines(spark, folder).select("path", "line_offset", "value").collect())
    assert got == sorted((name, *line) for name, lines in want.items() for line in lines)


def test_typed_and_quarantine_runners(spark, scratch, data_dir):
    from linetally.plans import access, counts, extremes, weather

    folder = _folder(scratch)
    tables = os.path.join(data_dir, "odd")
    cases = [
        (access.run_parse_access_log, access.run_quarantine_access_lines, "access_log_lines"),
        (counts.run_parse_counts, counts.run_quarantine_count_lines, "count_lines"),
        (weather.run_parse_observations, weather.run_quarantine_observation_lines, "weather_lines"),
        (extremes.run_parse_extremes, extremes.run_quarantine_extreme_lines, "extreme_lines"),
    ]
    for parse, quarantine, table in cases:
        source = os.path.join(tables, f"{table}.parquet")
        parse(spark, source, os.path.join(folder, table + "-typed"), on_malformed="drop")
        quarantine(spark, source, os.path.join(folder, table + "-bad"))
        typed = spark.read.parquet(os.path.join(folder, table + "-typed")).count()
        bad = spark.read.parquet(os.path.join(folder, table + "-bad")).count()
        assert typed + bad == spark.read.parquet(source).count()
        with pytest.raises(Exception, match="malformed line"):
            parse(spark, source, os.path.join(folder, table + "-strict"))


def test_word_count_all_corpora_runner(spark, scratch, data_dir):
    folder = _folder(scratch)
    _write(os.path.join(folder, "a.txt"), b"alpha beta\n")
    docs = os.path.join(folder, "docs")
    spark.createDataFrame([(1, "beta\ngamma"), (2, None)], "doc_id long, text string").write.parquet(docs)
    out = os.path.join(folder, "out")
    words.run_word_count_all_corpora(spark, os.path.join(folder, "a.txt"), docs, out)
    assert _parts_in_name_order(out) == ["alpha\t1", "beta\t2", "gamma\t1"]


def test_land_raw_lines_across_splits(spark, scratch):
    folder = _folder(scratch)
    lines = [("w" * (i % 37)) + f" line {i} é" for i in range(3000)] + ["", "last"]
    _write(os.path.join(folder, "big.txt"), ("\n".join(lines) + "\n").encode())
    _write(os.path.join(folder, "small.txt"), b"one\ntwo\n")
    # Small splits: the big file is read by many tasks, several splits per task.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        landed = land_raw_lines(spark, folder).select("path", "line_offset", "value").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    expected, offset = [], 0
    for value in lines:
        expected.append(("big.txt", offset, value))
        offset += len(value.encode()) + 1
    expected += [("small.txt", 0, "one"), ("small.txt", 4, "two")]
    assert sorted(tuple(r) for r in landed) == sorted(expected)


def test_login_runners_in_order(spark, scratch):
    from linetally.plans import access, counts

    folder = _folder(scratch)
    _write(os.path.join(folder, "log1.csv"), b"u1,2024-01-02\nu2,2024-01-01\n")
    _write(os.path.join(folder, "log2.csv"), b"u1,2024-01-02\nbad\n")
    logs, daily = [os.path.join(folder, n) for n in ("log1.csv", "log2.csv")], os.path.join(folder, "daily")
    with pytest.raises(Exception, match="malformed line"):
        access.run_daily_access_count(spark, logs, daily)
    access.run_daily_access_count(spark, logs, daily, on_malformed="drop")
    assert _parts_in_name_order(daily) == ["2024-01-01\t1", "2024-01-02\t2"]
    counts.run_access_times_sort(spark, daily, os.path.join(folder, "ranked"))
    assert _parts_in_name_order(os.path.join(folder, "ranked")) == ["2024-01-01\t1", "2024-01-02\t2"]


def test_spread_only_where_asked(spark):
    from linetally.sources import spread

    df = spark.range(100).coalesce(1)
    assert spread(df) is df
    assert spread(df, 5).rdd.getNumPartitions() == 5


def test_export_and_merge_runners(spark, scratch, data_dir):
    from linetally.plans import counts, extremes
    from linetally.sources import read_table

    folder = _folder(scratch)
    tables = os.path.join(data_dir, "odd")
    exported = os.path.join(folder, "exported")
    counts.run_export_key_values(spark, os.path.join(tables, "count_lines.parquet"), exported,
                                 on_malformed="drop", input_format="lines")
    again = counts.parse_counts(read_text_files(spark, exported), "fail", keep=()).collect()
    original = counts.parse_counts(read_table(spark, tables, "count_lines"), "drop", keep=()).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in original)

    merged = os.path.join(folder, "merged")
    extremes.run_merge_yearly_records(spark, os.path.join(tables, "extreme_lines.parquet"), merged,
                                      on_malformed="drop", input_format="lines")
    written = [line.split("\t") for line in _parts_in_name_order(merged)]
    expected = extremes.merge_yearly_records(read_table(spark, tables, "extreme_lines"), "drop").collect()
    assert [(y, float(a), float(b)) for y, a, b in written] == [tuple(r) for r in expected]
