"""The corpus pipeline on small tables that the test builds, and memory of the tokenizer's words."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from linetally.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "Anna has 12 apples and gives 5 of them to her brother, who then sells 3 apples to a friend at the market for 2 euros"


def sentences(rng, words, n):
    return " ".join(rng.choice(words) + rng.choice(["", "", ",", "."]) for _ in range(n))


def write(spark, folder, rows, items):
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_stages_on_made_up_documents(spark, tokenizer, tmp_path):
    rng = random.Random(1)
    english = "the of and house water people morning garden there would could write river stone green".split()
    german = "der und nicht haus wasser leute morgen garten dort würde könnte schreiben fluss stein grün".split()
    own = {i: sentences(rng, (english, german)[i % 2], 120) for i in range(40)}
    rows = [(i, text, ("en", "de")[i % 2] if i % 5 else None, f"site{i % 9}", None) for i, text in own.items()]
    banner = "Subscribe to our newsletter for more"
    rows += [(100 + i, f"{banner}\n{sentences(rng, english, 120)}", "en", f"site{i}", 1) for i in range(8)]
    rows += [(200, own[2], "en", "other", 1), (201, own[4] + " end", None, None, 1)]  # copies
    rows += [(300, f"{sentences(rng, english, 60)} {ITEM} {sentences(rng, english, 60)}", "en", "x", 1)]
    rows += [(400, None, "en", "x", None), (401, "", None, "x", 0), (402, "12 345 --", "en", "x", 9), (403, own[3], "de", "x", 1), rows[7], rows[7]]
    write(spark, str(tmp_path), rows, [(1, ITEM), (2, None)])

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    languages = {r.doc_id: r.lang for r in corpus_pipeline.known_languages(spark, docs, str(tmp_path)).collect()}
    assert languages == {r[0]: r[2] or ("en", "de")[r[0] % 2 if r[0] < 100 else 0] for r in rows if r[0] not in (400, 401, 402)}

    texts = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "sequence_id", "start").collect():
        assert r.length == len(r.tokens) // 4
        texts.setdefault(r.doc_id, {}).setdefault(r.start, np.frombuffer(r.tokens, "<u4").tolist())
    want = own | {r[0]: r[1] if r[0] == 100 else r[1].removeprefix(banner + "\n") for r in rows if 100 <= r[0] < 200}
    assert texts.keys() == want.keys()
    for doc, pieces in texts.items():
        ids = [t for start in sorted(pieces) for t in pieces[start]]
        assert ids == tokenizer.encode(want[doc], add_special_tokens=False).ids + [2]


def test_an_empty_corpus_gives_no_windows(spark, tokenizer, tmp_path):
    write(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_kept_words_are_bounded_by_bytes(tokenizer, monkeypatch):
    """Texts without spaces and ever new words: made up, as in scripts that put no spaces between words."""
    monkeypatch.setattr(packing, "CACHED_BYTES", 100_000)
    encode = packing.word_tokenizer.__wrapped__(tokenizer.to_str())
    words = next(c.cell_contents for c in encode.__closure__ if isinstance(c.cell_contents, dict))
    rng = random.Random(2)
    for _ in range(60):
        text = " ".join("".join(rng.choices("abcdefgh语言模型", k=rng.choice((5, 9, 400)))) for _ in range(80))
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert max(map(len, words)) <= packing.CACHED_LETTERS
    assert sum(len(w) + len(ids) for w, ids in words.items()) < 110_000 and len(words) < 1500
