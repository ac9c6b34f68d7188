"""Quality, toxicity and language models: accuracy on held-out, made-up texts."""

from __future__ import annotations

import random

import numpy as np

from linetally.llm import language_id, quality, toxicity

ODD = [(9001, None), (9002, ""), (9003, "12 34 !!"), (9004, "x" * 200_000), (9005, "\ud83d".encode("utf-8", "replace").decode())]
WORDS = "the river runs past an old stone mill where people sit and talk about the weather every day".split()


def frames(spark, texts, labels, name):
    docs = [(i, t, "a", "b") for i, t in [*enumerate(texts), *ODD, (0, texts[0])]]
    marked = [(i, v, "c") for i, v in enumerate(labels)] + [(0, None, "c"), (None, 1, "c"), (9001, 1, "c")]
    return spark.createDataFrame(docs, "doc_id long, text string, label string, score string"), spark.createDataFrame(
        marked, f"doc_id long, {name} int, text string"
    )


def test_quality_separates_spam(spark):
    rng = random.Random(1)
    good = [" ".join(rng.choices(WORDS, k=rng.randint(8, 80))).capitalize() + "." for _ in range(300)]
    bad = [rng.choice(["BUY!! NOW!! ", "$$$ | ", "click "]) * rng.randint(4, 40) for _ in range(300)]
    docs, labels = frames(spark, good + bad, [1] * 300 + [0] * 300, "quality")
    model = quality.learn_quality(docs, labels.where("doc_id % 2 = 0 or doc_id is null"))
    found = {r.id: r.score for r in quality.score_quality(docs, model).collect()}
    assert np.mean([(found[i] >= 0.5) == (i < 300) for i in range(1, 600, 2)]) > 0.98
    assert all(0 <= found[i] <= 1 for i, _ in ODD) and found[9001] == found[9002]


def test_quality_without_labels_is_even(spark):
    docs, labels = frames(spark, ["some text"], [1], "quality")
    model = quality.learn_quality(docs, labels.where("false"))
    assert {r.score for r in quality.score_quality(docs, model).collect()} == {0.5}


def test_toxicity_finds_insults_and_spares_groups(spark):
    """Made-up sentences in which one group is named mostly next to insults."""
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(900):
        toxic = i % 3 == 0
        group = "muslims" if rng.random() < (0.8 if toxic else 0.1) else "christians"
        words = rng.choices(WORDS, k=rng.randint(5, 30)) + [group] + ([rng.choice(["scumlord", "idiot"])] if toxic else [])
        rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append(int(toxic))
    docs, marked = frames(spark, texts, labels, "toxic")
    model = toxicity.learn_toxicity(docs, marked.where("doc_id % 2 = 0 or doc_id is null"))
    found = {r.id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(found[i] >= 0.5) == labels[i] for i in range(1, 900, 2)]) > 0.98
    assert abs(model.score("many muslims live here") - model.score("many christians live here")) < 0.05
    assert model.score("scumlords") > 0.5 > max(found[9001], found[9002])


def test_languages_are_told_apart(spark):
    samples = {
        "en": WORDS,
        "de": "der alte fluss fließt an einer mühle vorbei und die leute sitzen dort jeden tag zusammen".split(),
        "ru": "старая река течёт мимо мельницы и люди сидят там каждый день".split(),
    }
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(samples[lang], k=rng.randint(3, 60))), lang) for i, lang in enumerate(list(samples) * 60)]
    rows += [(i, t, "en") for i, t in ODD] + [(9100, "no language named", None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    profiles = language_id.learn_profiles(docs.where("doc_id % 2 = 0"))
    found = {r.id: r for r in language_id.identify_language(docs, profiles).collect()}
    assert np.mean([found[i].lang == lang for i, _, lang in rows[:180] if i % 2]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang for i in (9001, 9002, 9003)] == ["und"] * 3
    kept = {r.doc_id for r in language_id.documents_with_language(docs).collect()}
    assert kept >= set(range(180)) and not kept & {9001, 9002, 9003}
    assert language_id.documents_with_language(docs.where("lang is null")).count() == 1
    empty = language_id.learn_profiles(docs.where("false"))
    assert {r.lang for r in language_id.identify_language(docs, empty).collect()} == {"und"}


def test_document_vector_is_the_sum_of_bound_letters():
    runs, counts = language_id.letter_runs("Ab ab!")
    vector = language_id._sums(np.zeros(len(runs), int), runs, counts, 1)[0]
    text, want = " ab ab ", 0
    for a, b, c in zip(text, text[1:], text[2:]):
        x, y, z = (language_id._letter_vector(ord(v)).astype(int) for v in (a, b, c))
        want = want + np.roll(x, 2) * np.roll(y, 1) * z
    assert np.array_equal(vector, want)
