"""Licence scan, packing and vector search against plain versions."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from linetally.llm import licenses, packing, vector_search


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(1)
    parts = ["Apache License", "CC BY", "cc-by", "mit", "license", "GNU General", "Public License", "é", "x1", "\n", "MIT license,", "of the"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(150)] + [(900, None), (901, ""), (902, "mit license " * 9000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, phrases string")
    found = {r.id: r for r in licenses.scan_licenses(docs).collect()}
    for i, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        want = {}
        for label, phrase in licenses.PHRASES:
            size = phrase.count(" ") + 1
            if places := [k for k in range(len(words)) if " ".join(words[k : k + size]) == phrase]:
                want[label] = (len(places), places[0], places[-1])
        assert found[i].n_words == len(words)
        assert {p.label: (p.places, p.first, p.last) for p in found[i].phrases} == want


def test_changed_notices_are_found_with_their_span(spark):
    notice = dict(licenses.NOTICES)["bsd"]
    changed = notice.replace("with or without modification", "with or without any modification")
    docs = spark.createDataFrame([(1, f"one two. {changed} end"), (2, notice[:40])], "doc_id long, text string")
    found = {r.id: r.notices for r in licenses.scan_licenses(docs).collect()}
    size = len(re.findall(r"\w+", changed))
    assert [(s.label, s.start, s.end) for s in found[1]] == [("bsd", 2, 2 + size)] and found[1][0].coverage > 0.9
    assert found[2] == []


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_every_token_is_packed_once(spark, tokenizer, monkeypatch):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    words = ["River", "mill,", "J̌X", "ΣΑΣ", "don't", "a\tb", "<|endoftext|>", "x.", "İz.", " ", "99", "…", "Å", "\x1c"]
    rows = [(i, rng.choice(" \n").join(rng.choices(words, k=rng.choice([3, 40, 900, 6000])))) for i in range(60)]
    rows += [(100, None), (101, ""), (7, "repeated id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(3)
    found = packing.pack_documents(docs, tokenizer).collect()
    plain = Tokenizer.from_file(tokenizer)
    want = sorted((i, plain.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows)
    pieces = {}
    for r in sorted(found, key=lambda r: (r.id, r.doc_tokens, r.start)):
        own = pieces.setdefault((r.id, r.doc_tokens), [])
        assert r.start == len(own)
        own.extend(np.frombuffer(r.tokens, "<u4").tolist())
    assert sorted((i, ids) for (i, _), ids in pieces.items()) == want
    windows = {}
    for r in sorted(found, key=lambda r: (r.sequence, r.offset)):
        assert r.offset == windows.get(r.sequence, (0, 0))[0]
        windows[r.sequence] = r.offset + len(r.tokens) // 4, r.window
    assert all(used == size <= 4096 and size & (size - 1) == 0 for used, size in windows.values())
    assert packing.pack_documents(docs.where("false"), tokenizer).count() == 0


def neighbours(rows, k):
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    return {
        q: sorted((-float(v @ usable[q]), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))[:k]
        for q in usable if q % 5 == 0
    }


def test_exact_search_matches_brute_force(spark):
    """Small whole numbers, so that many scores are equal."""
    rng = random.Random(5)
    rows = [(i, [float(rng.randint(-9, 9)) for _ in range(6)]) for i in range(700)]
    rows += [(1000 + i, [5.0] * 6) for i in range(60)] + [(3, rows[3][1]), (2000, None), (2005, []), (2010, [0.0] * 6), (None, [1.0] * 6)]
    rows += [(2015, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2020, [float("nan")] * 6), (2025, [float("inf")] * 6), (2030, [1.0, 2.0])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, id int")
    found = vector_search.nearest_neighbours(docs, F.col("id") % 5 == 0, 8, slack=1, shard_rows=300, task_queries=50)
    got = {}
    for r in found.orderBy("query", "rank").collect():
        got.setdefault(r.query, []).append((-r.score, r.id))
    want = neighbours(rows, 8)
    assert got == {q: v for q, v in want.items() if v}
    assert vector_search.nearest_neighbours(docs.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("longest", [1, 10, 100])
def test_relaxed_search_finds_nine_in_ten(spark, longest):
    """With vectors of about one length, of lengths from 1 to 10, and with one a hundred times longer."""
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 32))
    if longest == 10:
        vectors *= rng.uniform(1, 10, (3000, 1))
    elif longest == 100:
        vectors[7] *= 100
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query, r.id) for r in vector_search.nearest_neighbours(docs, F.col("id") % 100 == 0).collect()}
    want = {(q, i) for q, near in neighbours(rows, 20).items() if q % 100 == 0 for _, i in near}
    assert len(found & want) >= 0.9 * len(want)


def test_one_word_phrases_count_where_they_stand_alone():
    _, places, _ = licenses.LicenseAutomaton([("mit", "mit")], []).scan(b"see MIT here, or mit")
    assert places == {0: [1, 4]}
