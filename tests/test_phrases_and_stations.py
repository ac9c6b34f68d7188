"""Phrase search, collocations and station reports on small made-up tables."""

from __future__ import annotations

import datetime
import itertools
import math
import random

import numpy as np
import pytest
from conftest import lines_frame

from linetally.plans import activity, climate, phrases

DAYS = "station string, secondary_no string, obs_date date, mean_temp double, max_temp double"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_phrases_over_line_ends(spark, tmp_path, monkeypatch):
    """Every place of every phrase, with lines numbered in blocks of a few bytes."""
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 20)
    rng = random.Random(6)
    files = {name: [" ".join(rng.choices(["*", "a", "b", "The", "the"], k=rng.randint(0, 5))) for _ in range(60)] for name in ("x", "y")}
    lines = lines_frame(spark, files["x"], "x").union(lines_frame(spark, files["y"], "y"))
    index = f"{tmp_path}/index"
    phrases.index_words(lines.union(lines.where("line_offset % 3 = 0")).repartition(5), index)
    asked = ["* * *", "a  b", "the", "The the a", "nowhere a", " ", "* a"]
    want = []
    for name, texts in files.items():
        offsets = itertools.accumulate((len(t) + 1 for t in texts), initial=0)
        words = [(w, offset, i + 1) for t, offset in zip(texts, offsets) for i, w in enumerate(t.split())]
        for phrase in asked:
            parts = phrase.split()
            for at in range(len(words) - len(parts) + 1):
                if parts and [w for w, _, _ in words[at : at + len(parts)]] == parts:
                    want.append((phrase, name, *words[at][1:]))
    assert _rows(phrases.find_phrases(spark, index, asked)) == sorted(want)
    monkeypatch.setattr(phrases, "MAX_BROADCAST_ROWS", 0)
    assert _rows(phrases.find_phrases(spark, index, asked)) == sorted(want)
    assert _rows(phrases.find_phrases(spark, index, ["nowhere"])) == []


def test_collocations_of_a_few_lines(spark):
    lines = lines_frame(spark, ["New York"] * 6 + ["x y", "y x", "New x", "", "York"] * 4)
    found = phrases.collocations(lines).collect()
    # 18 pairs: 6 of both words, 4 of New before another, 8 without either.
    score = 2 * (6 * math.log(6 / (10 * 6 / 18)) + 4 * math.log(4 / (10 * 12 / 18)) + 8 * math.log(8 / (8 * 12 / 18)))
    assert score < phrases.MIN_SCORE and found == []
    found = phrases.collocations(lines, min_score=1).collect()
    assert [(r.first_word, r.second_word, r.cnt) for r in found] == [("New", "York", 6)]
    assert found[0].score == pytest.approx(score)


def station_days(spark, temps, start=datetime.date(2000, 1, 1), station="s"):
    rows = [(station, "9", start + datetime.timedelta(days=i), t, t) for i, t in enumerate(temps) if t != "gap"]
    return spark.createDataFrame(rows, DAYS)


def test_heat_waves_need_days_in_a_row(spark):
    temps = [50.0] * 80 + [90.0, 91.0, 92.5] + [50.0, 93.0, 94.0, "gap", 95.0, None, 96.0, 96.0, 97.0] + [50.0] * 15
    # 105 days with a temperature: the 95 coolest, 90 % or more, are up to 50 degrees.
    found = _rows(climate.heat_waves(station_days(spark, temps)))
    assert found == [("s", "9", datetime.date(2000, 3, 21), 3, 92.5, 50.0), ("s", "9", datetime.date(2000, 3, 30), 3, 97.0, 50.0)]
    assert _rows(climate.heat_waves(station_days(spark, [70.0] * 40))) == []


def test_quantiles_keep_their_error(spark):
    rng = random.Random(7)
    temps = [round(rng.gauss(50, 15) + 20 * math.sin(i / 58), 1) for i in range(366 * 6)]
    days = station_days(spark, temps).union(station_days(spark, [1.0, None, 3.0], station="t"))
    summaries = climate.temperature_summaries(days)
    assert max(len(r.temps) for r in summaries.collect()) <= climate.SUMMARY_VALUES
    groups = [(2000, 2000), (2001, 2004), (1990, 2030), (1900, 1901)]
    found = climate.temperature_quantiles(summaries, groups, range(1, 100)).collect()
    assert len(found) == 99 * 5  # the second station has days in two of the groups
    years = [(datetime.date(2000, 1, 1) + datetime.timedelta(days=i)).year for i in range(len(temps))]
    for r in found:
        own = [t for t, y in zip(temps, years) if r.first_year <= y <= r.last_year] if r.station == "s" else [1.0, 3.0]
        assert r.days == len(own) and r.temp in own
        assert sum(t < r.temp for t in own) * 100 <= (r.percent + 1) * len(own)
        assert sum(t > r.temp for t in own) * 100 <= (101 - r.percent) * len(own)


def test_periods_match_all_divisions():
    rng = random.Random(8)
    for case in range(120):
        n = rng.randint(1, 13)
        values = [rng.choice((0.0, 1.0, 5.0)) + rng.choice((0, rng.random())) for _ in range(n)] if case % 5 else [2.0] * n
        x = np.array(values) - np.mean(values)
        penalty = 2 * np.mean(x * x) * np.log(n)
        options = []
        for k in range(n):
            for cuts in itertools.combinations(range(1, n), k):
                starts = [0, *cuts]
                parts = [x[a:b] for a, b in zip(starts, [*starts[1:], n])]
                if k == 0 or min(map(len, parts)) >= 3:
                    options.append((sum(((p - p.mean()) ** 2).sum() + penalty for p in parts), len(starts), starts))
        least = min(cost for cost, *_ in options)
        assert climate.level_periods(values, 3) == min(o[1:] for o in options if o[0] <= least + 1e-9)[1]


def test_a_moved_station_shifts_its_level(spark):
    rng = random.Random(9)
    temps = [50 + 20 * math.sin(i / 58.1) + rng.random() + (4 if i >= 366 + 365 * 3 + 59 else 0) for i in range(365 * 8)]
    found = climate.station_level_shifts(station_days(spark, temps)).orderBy("start_month").collect()
    assert [(r.start_month, r.months) for r in found] == [("2000-01", 50), ("2004-03", 46)]
    assert found[0].shift is None and found[1].shift == pytest.approx(4, abs=0.6)
    assert climate.station_level_shifts(station_days(spark, [1.0] * 9)).count() == 0


def test_months_share_users(spark):
    lines = [f"u{i},2024-{m:02d}-05" for m, users in ((1, range(300)), (2, range(200, 900)), (4, range(5000, 5010))) for i in users]
    found = activity.user_overlap(activity.monthly_users(lines_frame(spark, lines * 2 + ["x,never"])))
    assert _rows(found) == [("2024-01", "2024-02", 100), ("2024-01", "2024-04", 0), ("2024-02", "2024-04", 0)]


def test_large_months_keep_the_error(spark):
    """More users than a sketch holds; the bound is 2 % of the users of both months."""
    users = spark.range(400_000).selectExpr("concat('u', id) AS u", "id")
    lines = users.where("id < 250000").selectExpr("concat(u, ',2024-01-05') AS value").union(
        users.where("id >= 100000").selectExpr("concat(u, ',2024-02-05') AS value"))
    found = _rows(activity.user_overlap(activity.monthly_users(lines)))
    assert found[0][:2] == ("2024-01", "2024-02") and abs(found[0][2] - 150_000) <= 8000
