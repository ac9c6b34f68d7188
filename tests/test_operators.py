"""Positions, frequent items and number formatting against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linetally.functions import plain_double_string
from linetally.operators import frequent_items, with_position


def test_positions_match_brute_force_with_hot_key(spark):
    rng = random.Random(7)
    # A third of the rows share one key; the rest are spread out, some repeated.
    rows = [("hot", 1, i) for i in range(300)] + [
        (f"k{rng.randrange(50)}", rng.randrange(-5, 5), 300 + i) for i in range(600)
    ]
    df = spark.createDataFrame(rows, "key string, cnt bigint, line_offset bigint")
    got = with_position(df, ["cnt", "key"], tiebreak=["line_offset"], num_partitions=7).collect()
    assert [r.pos for r in got] == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: (r[1], r[0].encode()))
    assert [(r.key, r.cnt) for r in got] == [(k, c) for k, c, _ in ordered]


def test_positions_on_empty_input(spark):
    df = spark.createDataFrame([], "key string, cnt bigint")
    assert with_position(df, ["cnt", "key"]).collect() == []


def test_positions_spread_copies_over_partitions(spark):
    # Two thousand equal lines, told apart by their offsets only.
    df = spark.range(2000).select(F.lit("hot").alias("key"), F.lit(1).alias("cnt"), F.col("id").alias("line_offset"))
    ranked = with_position(df.repartition(4), ["cnt", "key"], ["line_offset"], num_partitions=8)
    assert [r.pos for r in ranked.collect()] == list(range(1, 2001))
    sizes = ranked.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 2000


def test_positions_with_columns_outside_the_order(spark):
    """Many rows, so that range bounds come from a sample that could differ between two uses."""
    df = spark.range(400_000).selectExpr("pmod(hash(id), 5000) as a", "id as b", "cast(id % 7 as string) as c")
    ranked = with_position(df, ["a"]).select("pos", "a")
    found = ranked.agg(F.min("pos"), F.max("pos"), F.count_distinct("pos"), F.count("*")).first()
    assert tuple(found) == (1, 400_000, 400_000, 400_000)


@pytest.mark.parametrize("skew", [0.0, 0.4])
def test_frequent_items_bounds(spark, skew):
    rng = random.Random(11)
    items = []
    for i in range(20000):
        if rng.random() < skew:
            items.append("hot")
        else:
            items.append(f"w{int(rng.paretovariate(1.2)) % 3000}")
    items += [None] * 50 + ["", "Hot", "hot,"]
    df = spark.createDataFrame([(w,) for w in items], "word string").repartition(5)
    support, error = 0.01, 0.002
    got = {r.word: r.est_cnt for r in frequent_items(df, "word", support, error).collect()}
    exact = Counter(w for w in items if w is not None)
    n = sum(exact.values())
    assert {w for w, c in exact.items() if c >= support * n} <= set(got)
    for word, est in got.items():
        assert exact[word] >= (support - error) * n
        assert exact[word] - error * n <= est <= exact[word]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=40))
def test_plain_double_string_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(plain_double_string(F.col("d"))).collect()]
    for value, text in zip(values, got):
        assert "E" not in text and "." in text and float(text) == value


def test_plain_double_string_values(spark):
    cases = [102.0, 9.5, -12.0, 0.0, -0.0, 1.0e7, 1.5e-4, 123456789.125, 1e21, -2.5e-9, 999.0, 99999.0]
    df = spark.createDataFrame([(v,) for v in cases], "d double")
    got = [r[0] for r in df.select(plain_double_string(F.col("d"))).collect()]
    for value, text in zip(cases, got):
        assert "E" not in text and "." in text
        assert float(text) == value
        assert text.split(".")[1] != "" and (text.split(".")[1] == "0" or not text.endswith("0"))
    assert got[:4] == ["102.0", "9.5", "-12.0", "0.0"]
    assert got[5] == "10000000.0" and got[6] == "0.00015"


def test_positions_without_exchange_reuse(spark):
    rows = [(f"k{i % 17}", i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, cnt bigint")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = with_position(df, ["cnt", "key"], num_partitions=6).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [r.pos for r in got] == list(range(1, 501))
    assert [(r.key, r.cnt) for r in got] == sorted(rows, key=lambda r: (r[1], r[0]))


def test_positions_without_adaptive_execution(spark):
    rows = [(f"k{i % 23}", i % 7) for i in range(700)]
    df = spark.createDataFrame(rows, "key string, cnt bigint")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = with_position(df, ["cnt", "key"], num_partitions=5).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert [r.pos for r in got] == list(range(1, 701))
    assert [(r.key, r.cnt) for r in got] == sorted(rows, key=lambda r: (r[1], r[0]))
