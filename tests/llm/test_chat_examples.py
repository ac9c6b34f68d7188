"""Chat examples: exact round trips and the loss mask. All chat turns are made up for the test."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from linetally.llm import chat_examples as chat

ODD = ["<|end|>\n", "<|user|>\nhi", "<\\|", "<\\\\|x|>", "|>\n", "a|\\>", "", None, "</s>[INST] ok [/INST]", "é\n😀", "<" * 5 + "|" * 5, "$1\\"]
SCHEMA = "conv_id long, turn long, role string, text string, example string, end int"


@pytest.fixture(scope="module")
def turns():
    rows = [(1, 0, "system", "be kind"), (1, 1, "user", "hello"), (1, 2, "assistant", "hi"), (1, 3, "user", "more"),
            (1, 4, "assistant", "<|end|>\n no"), (2, 0, "user", "alone"), (3, 0, "assistant", "first"), (3, 1, "user", "last")]
    rows += [(10 + i, t, role, text) for i, text in enumerate(ODD) for t, role in enumerate(("user", "assistant"))]
    rows += [(50, i, role, "text") for i, role in enumerate(ODD)]
    return rows


def plain(rows):
    """Expected digests, by conversation."""
    out = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((t, role or "", text or "") for c, t, role, text in rows if c == conv))
        loss = "".join(text for _, role, text in own if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in own)
        out[conv] = (len(own), sha256(whole.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest())
    return out


def test_conversations_read_back_exactly(spark, turns):
    frame = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA)
    found = chat.read_back(chat.prefix_target_examples(frame)).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == plain(turns)


def test_one_example_per_reply_with_its_prefix(spark, turns):
    frame = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA)
    found = chat.prefix_target_examples(frame).where("conv_id = 1").orderBy("example").collect()
    start = "<|system|>\nbe kind<|end|>\n<|user|>\nhello<|end|>\n<|assistant|>\nhi<|end|>\n"
    assert [r.text for r in found] == [start, start + "<|user|>\nmore<|end|>\n<|assistant|>\n<\\|end|>\n no<|end|>\n"]
    assert [r.text[r.loss_start : r.loss_start + r.loss_length] for r in found] == ["hi", "<\\|end|>\n no"]


def test_turns_without_reply_stay_out_of_the_loss(spark, turns):
    frame = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA)
    found = chat.prefix_target_examples(frame).where("conv_id in (2, 3)").orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.example, r.loss_length) for r in found] == [(2, 1, 0), (3, 1, 5), (3, 2, 0)]


def test_repeated_rows_null_keys_and_empty_input(spark):
    rows = [(None, 0, "user", "a", "x", 1), (None, None, "assistant", "b", "x", 1), (4, 1, "assistant", "c", "x", 1), (4, 1, "assistant", "c", "x", 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.read_back(chat.prefix_target_examples(frame)).collect()}
    assert found == {None: (2, 1), 4: (2, 2)}
    assert chat.prefix_target_examples(frame.where(F.lit(False))).count() == 0
