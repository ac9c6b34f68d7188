"""Near copies, spelling variants and periodic runs against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from linetally.llm import periodic_runs, setsketch, spelling


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def components(nodes, links):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def shingles(text, width):
    words = lower(text or "").encode().split()
    width = min(width, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def copied(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice("xyz") + str(rng.randrange(99))
    return " ".join(words)


@pytest.mark.parametrize("limits", [{}, {"part_sketches": 10, "part_shingles": 900}])
def test_near_copies_match_brute_force(spark, limits):
    """One large group whose copies are near its original and often not near each other, chains, and odd rows."""
    rng = random.Random(3)
    letters = [f"w{i}" for i in range(400)]
    texts = []
    for group, (size, copies) in enumerate([(120, 60), (40, 12), (300, 5), (9, 8), (60, 1), (60, 1)]):
        base = " ".join(rng.choices(letters, k=size))
        texts += [base] + [copied(rng, base, rng.randint(0, 3)) for _ in range(copies)]
    for _ in range(6):  # each one a copy of the one before
        texts.append(copied(rng, texts[-1], 1))
    texts += ["", " \t ", None, "one", "One", "one two", "one two three", "ONE two three", "ein Wort", "long " * 30_000, "é É", "É é"]
    rng.shuffle(texts)
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 2), (None, texts[0], 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int").repartition(3)
    got = {r.id: (r.size, r.component) for r in setsketch.near_duplicates(docs, 3, 85, **limits).collect()}

    sets = [shingles(t, 3) for t in texts]
    links = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    want = components(range(len(sets)), links)
    assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_no_documents_have_no_copies(spark):
    assert setsketch.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_likelihood_finds_the_overlap():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**64, 3000, np.uint64)
    for a, b in ((slice(0, 2000), slice(200, 2100)), (slice(0, 1000), slice(500, 3000)), (slice(0, 900), slice(0, 1000))):
        one, two = values[a], values[b]
        true = len(np.intersect1d(one, two)) / len(np.union1d(one, two))
        x, y = setsketch.registers(one), setsketch.registers(two)
        counts = np.array([(x > y).sum()]), np.array([(x < y).sum()]), len(one), np.array([len(two)])
        assert setsketch.may_overlap(*counts, true - 0.12)[0] and not setsketch.may_overlap(*counts, true + 0.12)[0]
        assert (setsketch.registers(np.union1d(one, two)) == np.maximum(x, y)).all()


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    short, long = sorted((a[start:], b[start:]), key=len)
    return short == long[1:] or (len(short) == len(long) and short[1:] == long[1:])


def variants(texts, min_letters, min_count, ratio):
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= min_letters)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return rows


def test_variants_match_brute_force(spark):
    """Words of few letters, so that pairs repeat within a word and edits fall everywhere."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abé", k=rng.randint(6, 10))) for _ in range(40)] + ["aaaaaaa", "aaaaaaaa", "abababab", "bababab", "Étéétée"]
    texts = [None, "", "short one", "1aaaaaaa2"]
    for _ in range(900):
        word = rng.choice(words[: rng.randint(1, len(words))])
        if rng.random() < 0.5:
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "B", "é", word[at] + "b"]) + word[at + 1 :]
        texts.append(f"{word}, {word} " * rng.choice((1, 1, 6)))
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    for ratio in (2, 10):
        found = spelling.group_variants(docs, min_ratio=ratio)
        want = variants(texts, 7, 2, ratio)
        assert len(want) > 200 and (ratio > 2 or any(form != root for _, form, root, *_ in want if form))
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
    assert spelling.group_variants(docs.where("false")).count() == 0


def test_the_cheapest_pivots_do_not_overlap():
    rng = random.Random(9)
    for _ in range(300):
        places = sorted(rng.sample(range(12), rng.randint(3, 6)))
        costs = [rng.randint(1, 9) for _ in places]
        cost = dict(zip(places, costs))
        a, b = spelling.pivots(places, costs)
        assert b - a >= 2
        assert cost[a] + cost[b] == min(cost[x] + cost[y] for x in places for y in places if y - x >= 2)


def plain_runs(words, min_words, min_periods):
    n, found = len(words), {}
    for p in range(1, n // min_periods + 1):
        start = 0
        while start < n - p:
            end = start
            while end + p < n and words[end] == words[end + p]:
                end += 1
            if end > start and end + p - start >= max(min_words, min_periods * p):
                found.setdefault((start, end + p - start), p)  # the smallest period comes first
            start = end + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def test_runs_match_brute_force():
    rng = random.Random(10)
    for case in range(1500):
        words = []
        while len(words) < rng.randint(0, 70):
            part = [rng.randrange(rng.choice((1, 2, 4))) for _ in range(rng.randint(1, 9))]
            words += part * rng.choice((1, 1, 2, 3, 5))
        numbers = {}
        words = [numbers.setdefault(w, len(numbers)) for w in words]
        for limits in ((24, 3), (6, 2), (1, 2), (5, 3)):
            assert periodic_runs.find_runs(words, *limits) == plain_runs(words, *limits), (case, limits)


def test_repetitions_collapse(spark):
    often = "so it said and " * 9
    texts = [f"At first {often}then  it\nstopped", often, None, "", "no repetition here", "word " * 50_000, "é é " * 24, "a " * 23]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(1, often, "y")], "doc_id long, text string, runs string")
    rows = [(r.id, [tuple(x) for x in r.runs], r.text) for r in periodic_runs.collapse_repetitions(docs).collect()]
    assert sorted(rows) == [
        (0, [(2, 36, 4)], "At first so it said and then it stopped"), (1, [(0, 36, 4)], "so it said and"), (1, [(0, 36, 4)], "so it said and"),
        (2, [], ""), (3, [], ""), (4, [], "no repetition here"), (5, [(0, 50_000, 1)], "word"), (6, [(0, 24, 1)], "é é"), (7, [], " ".join("a" * 23)),
    ]
    assert periodic_runs.collapse_repetitions(docs.where("false")).count() == 0


def test_the_strongest_run_is_the_first_of_equals(spark):
    rng = random.Random(11)
    runs = [sorted((rng.randrange(50), rng.randint(24, 40), rng.randint(1, 8)) for _ in range(rng.randint(0, 6))) for _ in range(200)]
    table = spark.createDataFrame([(i, r) for i, r in enumerate(runs)], "i int, runs array<struct<start long, length long, period long>>")
    for row in table.select("i", periodic_runs.strongest_run("runs").alias("best")).collect():
        want = min(runs[row.i], key=lambda r: (-Fraction(r[1], r[2]), r), default=None)
        assert (tuple(row.best) if row.best else None) == want


def test_digests_name_every_run(spark):
    docs = spark.createDataFrame([(1, "x y " * 12 + "z " * 30), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic_runs.repetition_digests(docs).collect()}
    sha = {t: docs.select(F.sha2(F.lit(t), 256)).first()[0] for t in ("", "0,24,2\n24,30,1\n", "x y z")}
    assert tuple(found[1]) == (1, 2, 24, 30, 1, 30_000, sha["0,24,2\n24,30,1\n"], sha["x y z"])
    assert tuple(found[2]) == (2, 0, None, None, None, None, sha[""], sha[""])
