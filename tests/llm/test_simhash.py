"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from linetally.llm import simhash
from linetally.llm.components import connected_components

SCHEMA = "doc_id long, text string"


def plain_fingerprint(text, shingle):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    width = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + width]), 42) for i in range(len(words) - width + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest node reachable from each node."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def brute_force(prints, max_bits):
    ids = sorted(prints)
    return groups(ids, [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits])


def made_up_texts(seed=1):
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma", "delta", "épsilon", "zeta", "eta", "theta", "iota", "kappa"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [t + " tail" for t in texts[:30]] + texts[:10] + [None, "", " \n\t", "a b c", "x " * 20_000]
    return list(enumerate(texts))


@pytest.mark.parametrize("shingle,max_bits", [(4, 4), (2, 7), (3, 0)])
def test_groups_match_brute_force(spark, shingle, max_bits):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA + ", fingerprint string, component int")
    found = {r.id: r for r in simhash.near_duplicates(docs, shingle, max_bits).collect()}
    prints = {i: plain_fingerprint(t, shingle) for i, t in rows}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component for i, r in found.items()} == brute_force(prints, max_bits)


@pytest.mark.parametrize("max_bits", range(8))
def test_anchors_miss_no_link(max_bits):
    rng = np.random.default_rng(max_bits)
    left = rng.integers(0, 2**63, 2000, dtype=np.int64)
    right = left.copy()
    for i in range(len(right)):
        for bit in rng.choice(64, max_bits, replace=False):
            right[i] ^= np.int64(np.uint64(1 << int(bit)).astype(np.int64))
    rows, keys, homes = simhash.anchors(np.concatenate((left, right)), max_bits)
    at_home, reached = ([set() for _ in range(4000)] for _ in range(2))
    for row, key, home in zip(rows.tolist(), keys.tolist(), homes.tolist()):
        reached[row].add(key)
        if home:
            at_home[row].add(key)
    assert all(at_home[i] & reached[i + 2000] for i in range(2000))


def test_large_anchor_is_compared_in_tiles(spark):
    """Many near copies of one text; every tile holds a few rows only."""
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(i, base + f" end{i}") for i in range(150)] + [(200, "other words than those above here")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = simhash.near_duplicates(docs, 4, 4, tile_rows=5).collect()
    prints = {r.id: r.fingerprint % 2**64 for r in found}
    assert len(set(prints.values())) > 10
    assert {r.id: r.component for r in found} == brute_force(prints, 4)


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(3, "one two"), (3, "one two"), (None, "one two"), (5, "one two")], SCHEMA)
    found = sorted((r.id, r.component) for r in simhash.near_duplicates(docs, 4, 4).collect())
    assert found == [(3, 3), (3, 3), (5, 3)]
    kept = simhash.distinct_documents(docs, 4, 4)
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [None, 3, 3]
    assert simhash.near_duplicates(docs.where("false"), 4, 4).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 400)]
    others = [(rng.randint(500, 700), rng.randint(500, 700)) for _ in range(120)]
    links = [*chain, *star, *others, (900, 900), (None, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    links = [(a, b) for a, b in links if a is not None]
    want = groups({n for link in links for n in link}, links)
    assert found == {n: c for n, c in want.items() if n != c}
