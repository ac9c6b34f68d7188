"""Sets of parts bought together, against all intersections of small made-up orders."""

from __future__ import annotations

import os
import random
import uuid
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from linetally.plans import baskets

SCHEMA = "l_orderkey long, l_partkey long"


def closed_sets(rows, min_orders):
    """Every intersection of orders, with the number of orders that hold it."""
    orders = defaultdict(set)
    for order, part in rows:
        if order is not None and part is not None:
            orders[order].add(part)
    sets = set()
    for parts in orders.values():
        sets |= {frozenset(parts)} | {s & parts for s in sets}
    counts = {s: sum(s <= parts for parts in orders.values()) for s in sets if len(s) > 1}
    return {tuple(sorted(s)): n for s, n in counts.items() if n >= min_orders}


def found(df):
    rows = [(tuple(r.parts), r.orders) for r in df.collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.mark.parametrize("min_orders", [1, 2, 4])
def test_sets_are_all_intersections_of_orders(spark, min_orders):
    rng = random.Random(min_orders)
    rows = [(order, rng.choice([1, 2, *range(9)])) for order in range(60) for _ in range(rng.randrange(1, 7))]
    rows += [(order, 50) for order in range(60)] + [(order, part) for order in (70, 71, 72) for part in (50, 60, 61)]
    rows += [(80, None), (None, 1), *rows[::5]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert found(baskets.bought_together(table, min_orders)) == closed_sets(rows, min_orders)


def test_long_equal_orders_give_one_set(spark):
    rows = [(order, part) for order in (1, 2) for part in range(3000)] + [(3, 5), (4, 5), (4, 9000)]
    want = {tuple(range(3000)): 2}
    assert found(baskets.bought_together(spark.createDataFrame(rows, SCHEMA))) == want


def test_nothing_in_common(spark):
    table = spark.createDataFrame([(1, 1), (1, 2), (2, 3), (2, 1)], SCHEMA)
    assert found(baskets.bought_together(table)) == {}
    assert found(baskets.bought_together(table.where("false"))) == {}


def test_more_orders_make_more_tasks_not_larger_ones(spark, tmp_path, monkeypatch):
    # Made-up orders, each of them twice, so every pair of parts of an order is counted and stored.
    rng = random.Random(5)
    orders = [rng.sample(range(3000), 5) for _ in range(1000)]
    table = spark.createDataFrame([(2 * i + j, part) for i, parts in enumerate(orders) for part in parts for j in (0, 1)], SCHEMA)
    monkeypatch.setattr(baskets, "TASK_ROWS", 500, raising=False)
    monkeypatch.setattr(baskets, "new_folder", lambda spark, name: str(tmp_path / uuid.uuid4().hex))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    sets = found(baskets.bought_together(table))
    assert all(sets[tuple(sorted(parts))] >= 2 for parts in orders)
    written = [pq.read_metadata(file).num_rows for file in tmp_path.glob("*/*.parquet")]
    assert sum(written) > 50_000 and max(written) < 1500
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables in {data_dir}")
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW lineitem AS SELECT * FROM read_parquet('{folder}/lineitem.parquet')")
        want = {tuple(parts): n for parts, n in con.execute(baskets.BOUGHT_TOGETHER_SQL).fetchall()}
    assert found(baskets.bought_together_report(spark, folder)) == want and want
