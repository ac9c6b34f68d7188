"""Purchases, visits, funnels and login alerts on small made-up tables, batch and stream."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

import pytest
from conftest import lines_frame

from linetally.plans import events
from linetally.streaming import users

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double"
START = datetime.datetime(2024, 1, 1)
MINUTE = datetime.timedelta(minutes=1)


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def random_events():
    """Few users and times, so that events often coincide; one user has most of them."""
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        user = rng.choice([1, 1, 1, 1, 2, 3, 4, None])
        ts = START + MINUTE * rng.choice((rng.randrange(60 * 24 * 9), 10 * rng.randrange(900)))
        rows.append((i, ts if i % 50 else None, user, rng.choice(["view", "click", "purchase", "Click", None]), float(i)))
    return rows + rows[::7]


def test_purchases_go_to_the_last_click(spark, random_events):
    clicks = defaultdict(list)
    for i, ts, user, kind, _ in random_events:
        if kind == "click" and user is not None and ts:
            clicks[user].append((ts, i))
    want = Counter()
    for i, ts, user, kind, value in random_events:
        if kind == "purchase":
            last = max((c for c in clicks[user] if ts and c[0] < ts), default=(None, None))
            want[i, user, ts, value, last[1], last[0]] += 1
    table = spark.createDataFrame(random_events, SCHEMA).repartition(4)
    assert Counter(_rows(events.purchase_attribution(table))) == want
    assert _rows(events.purchase_attribution(table.where("false"))) == []


def visits(rows, idle):
    times = defaultdict(list)
    for _, ts, user, *_ in rows:
        if ts and user is not None:
            times[user].append(ts)
    found = []
    for user, seen in times.items():
        for ts in sorted(seen):
            if found and found[-1][0] == user and ts < found[-1][2] + idle * MINUTE:
                found[-1][2:] = [ts, found[-1][3] + 1]
            else:
                found.append([user, ts, ts, 1])
    return sorted(map(tuple, found))


def test_visits_cross_midnight(spark, random_events):
    table = spark.createDataFrame(random_events, SCHEMA).repartition(4)
    for idle in (10, 30, 60 * 26):
        assert sorted(_rows(events.event_sessions(table, idle))) == visits(random_events, idle)


def test_visits_of_a_stream_with_late_events(spark, random_events, tmp_path):
    """Events land in no order, and the stream stops and goes on."""
    rows = list(random_events)
    random.Random(5).shuffle(rows)
    for part in range(5):
        spark.createDataFrame(rows[part::5], SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        if part != 2:
            users.event_sessions_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/checkpoint", 1).await_termination()
    assert sorted(_rows(users.read_sessions(spark, f"{tmp_path}/table"))) == visits(rows, 30)


def test_funnel_against_all_combinations(spark, random_events):
    steps = defaultdict(set)
    for _, ts, user, kind, _ in random_events:
        if ts and user is not None:
            steps[user, kind].add(ts)
    want = defaultdict(lambda: [set(), set(), set()])
    for (user, kind), views in steps.items():
        for view in views if kind == "view" else ():
            end = view + datetime.timedelta(hours=24)
            clicks = [c for c in steps[user, "click"] if view < c <= end] if (user, "click") in steps else []
            bought = [p for p in steps.get((user, "purchase"), ()) if clicks and min(clicks) < p <= end]
            for reached, at in zip((True, clicks, bought), want[view.date()]):
                if reached:
                    at.add(user)
    table = spark.createDataFrame(random_events, SCHEMA).repartition(4)
    assert _rows(events.event_funnel(table)) == [(d, *map(len, want[d])) for d in sorted(want)]


def test_steps_at_one_instant_do_not_follow_each_other(spark):
    noon = START + 720 * MINUTE
    day = 24 * 60 * MINUTE
    rows = [
        (1, noon, 1, "view", 0.0), (2, noon, 1, "click", 0.0), (3, noon + day, 1, "click", 0.0), (4, noon + day, 1, "purchase", 0.0),
        (5, noon, 2, "view", 0.0), (6, noon + MINUTE, 2, "click", 0.0), (7, noon + day, 2, "purchase", 0.0),
        (8, noon, 3, "view", 0.0), (9, noon + MINUTE, 3, "click", 0.0), (10, noon + day + MINUTE, 3, "purchase", 0.0),
    ]
    assert _rows(events.event_funnel(spark.createDataFrame(rows, SCHEMA))) == [(START.date(), 3, 3, 1)]


def test_login_bursts_come_and_go(spark, tmp_path):
    """Alerts after each landing: a copy changes nothing, and a late file withdraws an alert."""
    def land(day, path, logins):
        lines = lines_frame(spark, [f"{user},{date}" for user, date, n in logins for _ in range(n)], path)
        landed = lines.selectExpr("path", "line_offset", "value", f"timestamp'2024-03-{day:02d} 00:00:00' AS landed_at")
        landed.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")

    def alerts():
        users.login_burst_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/checkpoint", "7 days").await_termination()
        return sorted((r.user_name, str(r.day), r.cnt, r.cnt_before) for r in users.read_alerts(spark, f"{tmp_path}/table").collect())

    land(1, "a", [("ann", "2024-03-01", 9), ("bob", "2024-03-01", 12), ("eve", "never", 30)])
    assert alerts() == [("bob", "2024-03-01", 12, 0)]
    land(1, "a", [("ann", "2024-03-01", 9), ("bob", "2024-03-01", 12), ("eve", "never", 30)])
    land(2, "b", [("ann", "2024-03-08", 10), ("ann", "2024-03-09", 11), ("bob", "2024-03-08", 12)])
    assert alerts() == [("ann", "2024-03-08", 10, 9), ("ann", "2024-03-09", 11, 10), ("bob", "2024-03-01", 12, 0)]
    land(20, "c", [("ann", "2024-03-07", 1), ("ann", "2024-03-01", 1), ("bob", "2024-02-28", 12)])
    assert alerts() == [("ann", "2024-03-01", 10, 0), ("bob", "2024-02-28", 12, 0)]
