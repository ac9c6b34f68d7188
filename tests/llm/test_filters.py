"""Line dedup and benchmark decontamination on small made-up tables with odd rows."""

from __future__ import annotations

import random

import pytest

from linetally.llm import common
from linetally.llm.decontamination import contaminated_documents, without_contaminated
from linetally.llm.line_dedup import remove_boilerplate

SCHEMA = "doc_id long, text string, source string, lines string, removed_chars string"


def documents(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_lines_on_many_sites_are_removed(spark):
    body = "a line of its own for page {} which is long enough to stay"
    rows = [(i, f"Accept all cookies \n{body.format(i)}\n\nonly three sites", f"s{i % 3}") for i in range(9)]
    rows += [(20 + i, f"{body.format(i)} too\nAccept all cookies", f"t{i}") for i in range(2)]
    rows += [(40, None, "s9"), (41, "", None), (None, "Accept all cookies", "s8"), (42, "Accept all cookies", None), (42, "kept\nfor sure", None)]
    found = remove_boilerplate(documents(spark, rows), min_sites=5)
    assert found.columns == ["doc_id", "text", "source", "lines", "removed_lines", "removed_chars"]
    got = {(r.doc_id, r.text, r.removed_lines) for r in found.collect()}
    # The first document keeps the line.
    want = {(0, rows[0][1], 0)} | {(i, f"{body.format(i)}\n\nonly three sites", 1) for i in range(1, 9)}
    want |= {(20 + i, f"{body.format(i)} too", 1) for i in range(2)}
    # One part of document 42 holds nothing else.
    want |= {(40, None, 0), (41, "", 0), (None, "Accept all cookies", 0), (42, "Accept all cookies", 0), (42, "kept\nfor sure", 0)}
    assert got == want


def without_shared_lines(rows, min_sites):
    """What should be left of each text, by a plain count of every line's sites."""
    sites, first = {}, {}
    for doc, text, site in rows:
        for line in {x.strip() for x in (text or "").split("\n")} - {""}:
            sites.setdefault(line, set()).add(site or "")
            first[line] = min(first.get(line, doc), doc)
    shared = {line for line, where in sites.items() if len(where) >= min_sites}
    for doc, text, _ in rows:
        lines = (text or "").split("\n")
        if text is None or all(x.strip() in shared for x in lines if x.strip()):
            yield doc, text
        else:
            yield doc, "\n".join(x for x in lines if x.strip() not in shared or first[x.strip()] == doc)


@pytest.mark.parametrize("max_rows", [500_000, 3])
def test_random_pages_match_a_plain_count(spark, monkeypatch, max_rows):
    """Also with tables that are too large to be sent whole."""
    monkeypatch.setattr(common, "MAX_BROADCAST_ROWS", max_rows)
    monkeypatch.setattr(common, "HOT_KEYS", 2)
    rng = random.Random(12)
    lines = ["", " ", "cookie", "cookie ", *(f"line {i}" for i in range(25))]
    rows = [
        (i, "\n".join(rng.choice(lines[: rng.randint(3, len(lines))]) for _ in range(rng.randint(1, 8))), rng.choice(["a", "b", "c", "d", "e", "f", None]))
        for i in range(200)
    ]
    rows += [(200, None, "a"), (201, "cookie\n" * 30_000 + "the end", "b")]
    found = remove_boilerplate(documents(spark, rows).repartition(3), min_sites=6)
    assert sorted((r.doc_id, r.text) for r in found.collect() if r.text) == sorted(r for r in without_shared_lines(rows, 6) if r[1])


def test_spread_is_exact_at_the_threshold(spark):
    own = "some more words so that the rest of the page is longer than the shared line"
    for sites, gone in ((39, 0), (40, 1), (41, 1)):
        rows = [(i, f"shared line\n{own} {i}", f"s{i % sites}") for i in range(sites * 3)]
        found = remove_boilerplate(documents(spark, rows), min_sites=40)
        assert {r.removed_lines for r in found.where("doc_id > 0").collect()} == {gone}
    assert remove_boilerplate(documents(spark, rows).where("false")).count() == 0


ITEM = "Tom buys 5 apples and 3 pears at the market for 12 dollars and gives half of the apples to Anna before lunch"
SCHEMA_ITEMS = "item_id long, text string, id long"


def test_copies_and_new_parameters_are_found(spark):
    filler = " ".join(f"word{chr(97 + i % 26)}" for i in range(300))
    rows = [
        (1, f"{filler} {ITEM} {filler}", "s"),
        (2, ITEM.replace("Tom", "Ben").replace("5", "7").replace("Anna", "Eva").replace("dollars", "euros"), "s"),
        (3, "Tom likes apples and pears, and there is a market where people buy fruit before lunch", "s"),
        (4, None, "s"), (5, "", "s"), (None, ITEM, "s"), (6, filler, "s"), (7, "short item", "s"), (7, "short item", "s"),
    ]
    items = spark.createDataFrame([(1, ITEM, 0), (2, None, 0), (3, "", 0), (None, filler, 0), (4, "short item", 0)], SCHEMA_ITEMS)
    docs = documents(spark, rows)
    found = {(r.id, r.item): (r.coverage, r.exact) for r in contaminated_documents(docs, items).collect()}
    assert found == {(1, 1): (1.0, True), (2, 1): (1.0, False), (7, 4): (1.0, True)}
    kept = without_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "4", "5", "6", "None"]
    assert contaminated_documents(docs.where("false"), items).count() == 0
    assert contaminated_documents(docs, items.where("false")).count() == 0


def test_values_must_be_replaced_consistently(spark):
    item = "add 5 to 5 and then take 5 from the sum before you divide it by 5 again"
    mixed = "add 1 to 2 and then take 3 from the sum before you divide it by 4 again"
    steady = "add 8 to 8 and then take 8 from the sum before you divide it by 8 again"
    docs = documents(spark, [(1, mixed, "s"), (2, steady, "s")])
    items = spark.createDataFrame([(1, item, 0)], SCHEMA_ITEMS)
    assert [(r.id, r.exact) for r in contaminated_documents(docs, items).collect()] == [(2, False)]


def test_copies_in_another_letter_case_are_found(spark):
    item = "Anna Berg and Carl Dahl of Essen Straße 5 met Eva Falk and Gustav Holm in Irland before Jan Kern came"
    filler = "some other words that stand around the copy"
    texts = [item.upper(), item.lower(), item.upper().replace("CARL", "OTTO"), "ANNA BERG AND NOBODY ELSE CAME TO SEE THE TOWN OF ESSEN"]
    docs = documents(spark, [(i, f"{filler} {text} {filler}", "s") for i, text in enumerate(texts)])
    items = spark.createDataFrame([(1, item, 0)], SCHEMA_ITEMS)
    found = {r.id: (r.coverage, r.exact) for r in contaminated_documents(docs, items).collect()}
    assert found[0] == found[1] == (1.0, True)
    assert found.keys() == {0, 1, 2} and found[2][0] < 1


def test_copies_of_items_with_few_words_are_found(spark):
    texts = [
        "What is the capital of Peru", "12 + 7 = 19, 30 - 4 = 26, 8 * 3 = 24", "Anna, Ben, Carl, Dora, Emil, Frida, Georg, Hanna, Ida",
        "小明有五个苹果和三个梨他一共有几个水果", "كم عدد التفاحات التي اشتراها أحمد من السوق صباح اليوم", "just five words of text",
    ]
    around = ["some text before {} and after", "其他的文字{}还有别的"]
    rows = [(10 * i + k, a.format(text), "s") for i, text in enumerate(texts) for k, a in enumerate(around)]
    # Other values, other names and other words.
    rows += [(90, "so 13 + 8 = 21, 31 - 5 = 26, 9 * 3 = 27", "s"), (91, "we know that Lima is the capital of Peru", "s"), (92, "两个词在这里没有问题的文字", "s")]
    items = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], SCHEMA_ITEMS)
    found = {(r.id, r.item, r.coverage, r.exact) for r in contaminated_documents(documents(spark, rows), items).collect()}
    assert found == {(10 * i + k, i, 1.0, True) for i in range(len(texts)) for k in range(2)}


def test_very_short_items_match_whole_documents_only(spark):
    items = ["the", "Yes", "on monday", "who is the king"]
    texts = ["Yes, the shop on the corner opens on Monday", "the", "YES!", "On Monday.", "so who is the king", "who is the king?"]
    docs = documents(spark, [(i, text, "s") for i, text in enumerate(texts)])
    table = spark.createDataFrame([(i, text, 0) for i, text in enumerate(items)], SCHEMA_ITEMS)
    assert {(r.id, r.item) for r in contaminated_documents(docs, table).collect()} == {(1, 0), (2, 1), (3, 2), (5, 3)}
    assert sorted(r.doc_id for r in without_contaminated(docs, table).collect()) == [0, 4]
