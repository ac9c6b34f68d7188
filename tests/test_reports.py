"""Activity, climate and keyword reports on small hand-worked tables."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from conftest import lines_frame

from linetally.plans import activity, climate, keywords


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _day(text):
    return datetime.date.fromisoformat(text)


def test_hours_of_logins(spark):
    lines = lines_frame(spark, [
        "a,2024-01-01,09:15:00,10.0.0.1", "b,2024-01-01,09:59:59", "a,2024-01-01", "a,2024-01-01,24:00:00",
        "a,2024-01-01, 09:00:00", "a,12:00:00", "a,2024-01-01,00:00:00,,", "nobody",
    ])
    assert _rows(activity.hourly_access_count(lines, "drop")) == [
        ("12:00:00", None, 1), ("2024-01-01", 0, 1), ("2024-01-01", 9, 2), ("2024-01-01", None, 3),
    ]
    with pytest.raises(Exception, match="malformed line"):
        activity.hourly_access_count(lines).collect()


def test_active_users_against_sets(spark):
    rng = random.Random(5)
    first = _day("2024-01-20")
    logins = [(rng.choice("abcdefgh"), first + datetime.timedelta(days=rng.choice((0, 1, 2, 5, 9, 60, 61, 130)))) for _ in range(40)]
    text = [f"{u},{d}" if i % 2 else f"{u}, {d.year}/{d.month}/{d.day} " for i, (u, d) in enumerate(logins)]
    text += ["user,date", "a,2024-02-30", "a,2024-01/20", "a,,2024-01-20"]
    want = []
    for i in range((max(d for _, d in logins) - first).days + 1):
        day = first + datetime.timedelta(days=i)
        counts = [len({u for u, d in logins if 0 <= (day - d).days < n}) for n in (1, 7, 30)]
        if counts[2]:
            want.append((day, *counts))
    lines = lines_frame(spark, text)
    assert _rows(activity.active_users(lines, "drop")) == want
    assert _rows(activity.active_users(lines.where("false"))) == []


def test_retention_by_first_month(spark):
    lines = lines_frame(spark, ["a,2023-12-31", "a,2024-01-01", "a,2024-01-02", "b,2023-12-01", "c,2024-02-01", "c,2025-02-01", "d,never"])
    assert _rows(activity.login_retention(lines)) == [("2023-12", 0, 2), ("2023-12", 1, 1), ("2024-02", 0, 1), ("2024-02", 12, 1)]


def test_audit_lists_differing_dates(spark):
    log = lines_frame(spark, ["a,d1", "b,d1", "a,d2", "a,d3"])
    stored = lines_frame(spark, ["d1\t1", "d1\t1", "d2\t3", "d4\t0"])
    assert _rows(activity.audit_daily_counts(log, stored)) == [("d2", 1, 3), ("d3", 1, None), ("d4", None, 0)]


def _station_line(day, mean, high="50.0", low="40.0*", station="010010"):
    return f" {station} 99999  {day} {mean} 24 " + "0 " * 12 + f"{high} {low} 0.00I 999.9 000000"


def test_later_reports_replace_earlier_ones(spark):
    lines = [
        ("b", 0, _station_line("20240101", "41.0"), 2), ("a", 9, _station_line("20240101", "42.0"), 2),
        ("b", 9, _station_line("20240101", "9999.9", "-0.0", "9999.9"), 2), ("c", 0, _station_line("20240101", "43.0"), 1),
        ("a", 0, _station_line("20240230", "41.0"), 3), ("a", 1, _station_line("20240102", "4x.0"), 3),
        ("a", 2, None, 3), ("a", 3, _station_line("20240102", "39.5"), 3),
    ]
    table = spark.createDataFrame(
        [(p, o, v, datetime.datetime(2024, 2, d)) for p, o, v, d in lines],
        "path string, line_offset long, value string, landed_at timestamp",
    )
    got = _rows(climate.daily_observations(table, "drop").orderBy("obs_date"))
    assert got == [
        ("010010", "99999", _day("2024-01-01"), None, 0.0, None), ("010010", "99999", _day("2024-01-02"), 39.5, 50.0, 40.0),
    ]
    assert math.copysign(1, got[0][4]) == 1


def test_extremes_of_a_month(spark):
    lines = lines_frame(spark, [_station_line(d, "0", h) for d, h in (("20240105", "55.5"), ("202401", "70.1"), ("20240", "99.0"), ("20240201", "9999.9"))])
    assert _rows(climate.monthly_extremes(lines, "drop")) == [("2024", "01", 70.0, 40.0), ("2024", "02", 40.0, 40.0)]


def test_trends_against_numpy(spark):
    rng = random.Random(7)
    days = []
    for station, warming in (("s1", 0.05), ("s2", -0.1)):
        for year in range(2000, 2012):
            for month in range(1, 13):
                if rng.random() < 0.6 and not (month == 7 and year != 2003):
                    for day in range(1, rng.randint(2, 5)):
                        days.append((station, "1", datetime.date(year, month, day), 40 + 20 * math.sin(month) + warming * (year - 2000) + rng.random()))
    days += [("once", "1", _day("2001-01-01"), 5.0), ("s1", "2", _day("2001-01-01"), None)]
    found = climate.station_temperature_trends(
        spark.createDataFrame(days, "station string, secondary_no string, obs_date date, mean_temp double")
    )
    got = {r.station: (r.months, r.trend) for r in found.collect()}

    assert set(got) == {"s1", "s2"}
    for station in got:
        months = defaultdict(list)
        for s, _, d, t in days:
            if s == station and t is not None:
                months[d.year, d.month].append(t)
        means = {key: np.mean(v) for key, v in months.items()}
        normals = {m: [v for (_, n), v in means.items() if n == m] for m in range(1, 13)}
        points = [(y + (m - 1) / 12, v - np.mean(normals[m])) for (y, m), v in means.items() if len(normals[m]) > 1]
        slope = np.polyfit(*zip(*points), 1)[0]
        assert got[station] == (len(points), pytest.approx(10 * slope, abs=1e-6))


def test_keywords_of_files(spark):
    lines = lines_frame(spark, ["the cat", "the cat sat"], "a").union(lines_frame(spark, ["the dog", ""], "b"))
    lines = lines.union(lines.where("path = 'b'")).union(lines_frame(spark, [" "], "c"))
    two = round(2 * math.log(2), 6)
    assert sorted(_rows(keywords.file_keywords(lines, 2))) == [
        ("a", 1, "cat", 2, 1, two), ("a", 2, "sat", 1, 1, round(math.log(2), 6)),
        ("b", 1, "dog", 1, 1, round(math.log(2), 6)), ("b", 2, "the", 1, 2, 0.0),
    ]


def test_keywords_read_the_text_once(spark, data_dir):
    """The counts of words, of files per word and of files share one read of the text."""
    found = keywords.file_keywords_report(spark, data_dir + "/sf0.001")
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReusedExchange [path") >= 2
