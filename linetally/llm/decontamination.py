"""Finding benchmark questions in documents, with their numbers and names changed or not.

Texts are reduced to templates: numbers, capitalised words and units become
typed placeholders. Documents and benchmark items that share a template window
(a run of tokens) are found with a hash join. For each place where an item was
found, the values in the placeholders are then compared: in a copy, and in a
question that was given new numbers and names, each value of the item stands
for one value of the document throughout.

Capitals mark names only where a copy keeps its letter case. Texts therefore have
a second template, of their words in lower case, in which only numbers and units
are placeholders. An item is found by either of the two. Where a run has too few
words for a template, as in sums or short questions, it must be there as it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.common import broadcast_if_small, saved
from linetally.sources.tables import table_path

WINDOW = 8
# A window needs this many tokens that are not placeholders.
MIN_WORDS = 4
# Shorter items are found only where they are the whole document: others hold such words by chance.
MIN_TOKENS = 5
# Share of an item's windows that a contaminated document holds.
MIN_COVERAGE = 0.4
# Share of the placeholders' values that keep one counterpart.
MIN_CONSISTENCY = 0.75

# Letters of scripts that put no spaces between words (Thai to Lao, Burmese, Khmer, Japanese, Chinese).
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
# Each of these letters is a token of its own, so that a copy has the same tokens wherever it stands.
TOKEN = rf"\p{{N}}+(?:[.,:]\p{{N}}+)*|[\p{{L}}&&[^{UNSPACED}]]+|\p{{L}}"
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
    "mg", "g", "kg", "pound", "pounds", "ton", "tons", "ml", "l", "liter", "liters", "litre", "litres",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
    "month", "months", "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros", "percent",
)
NUMBER, NAME, UNIT = 1, 2, 3
# Forms of a text: with names as placeholders, without letter case, and without placeholders.
NAMED, FOLDED, LITERAL = 0, 1, 2


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))


def _canonical(token: Column) -> Column:
    """A placeholder's number, or a hash of the word."""
    return (
        F.when(F.lower(token) != token, NAME)
        .when((F.upper(token) == token) & token.rlike(r"^\p{N}"), NUMBER)
        .when(token.isin(*UNITS), UNIT)
        .otherwise(F.xxhash64(token))
        .cast("long")
    )


def _folded(tokens: Column) -> Column:
    """The tokens without letter case.

    They go by way of capitals, since those of ß are SS, and in two steps, since
    Spark reduces ``lower(upper(x))`` to ``lower(x)``.
    """
    return F.transform(F.transform(tokens, F.upper), F.lower)


def _forms(tokens: Column, literal: bool = True) -> Column:
    """``form, canonical`` for each form of a text, the literal one only if asked for."""
    forms = [F.transform(tokens, _canonical), F.transform(_folded(tokens), _canonical)]
    if literal:
        forms.append(F.transform(_folded(tokens), lambda t: F.xxhash64(t)))
    return F.posexplode(F.array(*forms)).alias("form", "canonical")


def _windows(canonical: str, width: int) -> Column:
    """Hash of each run of ``width`` tokens and the form; null for texts with fewer tokens."""
    def run(i: Column) -> Column:
        return [F.get(canonical, i + k) for k in range(width)]

    starts = F.sequence(F.lit(0), F.size(canonical) - width)
    return F.when(F.size(canonical) >= width, F.transform(starts, lambda i: F.xxhash64("form", *run(i))))


def _is_word(value: Column) -> Column:
    return ~value.isin(NUMBER, NAME, UNIT)


def contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_words: int = MIN_WORDS,
    min_tokens: int = MIN_TOKENS,
    min_coverage: float = MIN_COVERAGE,
    min_consistency: float = MIN_CONSISTENCY,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``id, item, coverage, exact`` for every document that holds a benchmark item.

    ``coverage`` is the share of the item's template windows found in the
    document, at least ``min_coverage``; ``exact`` says that no number, unit or
    name in them was changed, apart from letter case.

    A window with fewer than ``min_words`` words besides placeholders is found
    only with the same values. An item shorter than ``window`` tokens is one
    window; with other names it is found only in a document with no other
    tokens, since a few common words would match anywhere. So is an item with
    fewer than ``min_tokens`` tokens in any form.

    Null and empty texts, and rows without an id, match nothing. Repeated rows
    count once. Other columns are ignored.
    """
    items = saved(
        benchmark.where(F.col(item_col).isNotNull())
        .select(F.col(item_col).alias("item"), _tokens(F.col(item_text_col)).alias("tokens"))
        .select(
            "item", _folded(F.col("tokens")).alias("item_tokens"),
            F.transform("tokens", lambda t: ~_is_word(_canonical(t))).alias("is_value"),
            F.transform(_folded(F.col("tokens")), _canonical).alias("folded"),
            _forms(F.col("tokens")),
        )
    )
    template = F.when(F.col("form") == NAMED, F.col("canonical")).otherwise(F.col("folded"))
    words = F.size(F.filter(F.slice(template, F.col("pos") + 1, F.lit(window)), _is_word))
    width = F.least(F.size("canonical"), F.lit(window))
    windows = F.coalesce(*[F.when(width == w, _windows("canonical", w)) for w in range(1, window + 1)])
    item_windows = (
        items.select("item", "form", "canonical", "folded", width.alias("width"), F.posexplode(windows).alias("pos", "window"))
        .where(
            F.when(F.col("form") == NAMED, words >= F.least(F.lit(min_words), F.col("width")))
            .when(F.col("form") == FOLDED, words >= min_words)
            .otherwise(words < min_words)
        )
        .select("window", "item", "form", "width", "pos")
        .distinct()
    )
    item_windows = broadcast_if_small(item_windows)
    # Documents are cut only into such windows as the items have.
    kinds = {(r.form, r.width) for r in item_windows.select("form", "width").distinct().collect()} | {(NAMED, window)}
    cuts = [
        F.when(
            (F.col("form") == form)
            & (F.lit(width == window or (form != NAMED and width >= min_tokens)) | (F.size("canonical") == width)),
            _windows("canonical", width),
        )
        for form, width in sorted(kinds)
    ]
    # Literal windows stand in for those that the folded template leaves out.
    item_windows = item_windows.withColumn("form", F.least("form", F.lit(FOLDED)))
    tokens = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), _tokens(F.col(text_col)).alias("tokens"))
    found = (
        tokens.select("id", _forms(F.col("tokens"), literal=any(form == LITERAL for form, _ in kinds)))
        .select("id", F.explode(F.array(*cuts)).alias("windows"))
        .select("id", F.posexplode("windows").alias("at", "window"))
        .join(item_windows, "window")
        .groupBy("id", "item", "form", (F.col("at") - F.col("pos")).alias("shift"))
        .agg(F.collect_set("pos").alias("positions"))
    )
    # One row for each place in a document where windows of an item stand in line.
    places = broadcast_if_small(found)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def pair(p: Column) -> Column:
        slot = ~_is_word(F.get("canonical", p))
        return F.struct(
            F.get("item_tokens", p).alias("asked"),
            F.get("tokens", p + F.col("shift")).alias("found"),
            slot.alias("slot"),
            (slot | F.get("is_value", p)).alias("value"),
        )

    pairs = (
        texts.join(places, "id")
        .withColumn("tokens", _folded(_tokens(F.col("text"))))
        .join(items, ["item", "form"])
        .select(
            "id", "item", "form", "positions",
            F.transform(F.sequence(F.array_min("positions"), F.array_max("positions") + window - 1), pair).alias("pairs"),
        )
        .withColumn("pairs", F.array_distinct(F.filter("pairs", lambda p: p["value"] & p["found"].isNotNull())))
    )
    slots = F.filter("pairs", lambda p: p["slot"])
    values = F.array_distinct(F.transform("slots", lambda p: p["asked"]))
    checked = pairs.withColumn("slots", slots).where(F.size(values) >= F.size("slots") * F.lit(min_consistency))
    covered = (
        checked.select(
            "id", "item", "form", F.explode("positions").alias("pos"),
            F.forall("pairs", lambda p: p["asked"] == p["found"]).alias("exact"),
        )
        .groupBy("id", "item", "form")
        .agg(F.count_distinct("pos").alias("covered"), F.min("exact").alias("exact"))
    )
    sizes = item_windows.groupBy("item", "form").agg(F.count("*").alias("windows"))
    return (
        covered.join(sizes, ["item", "form"])
        .withColumn("coverage", F.col("covered") / F.col("windows"))
        .where(F.col("coverage") >= min_coverage)
        .groupBy("id", "item")
        .agg(F.max("coverage").alias("coverage"), F.min("exact").alias("exact"))
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = contaminated_documents(docs, benchmark, id_col=id_col).select(F.col("id").alias(id_col)).distinct()
    return docs.join(broadcast_if_small(found), id_col, "left_anti")


def benchmark_leaks_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, and how much of it."""
    docs, benchmark = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "benchmark"))
    found = contaminated_documents(docs, benchmark)
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "coverage", "exact")
