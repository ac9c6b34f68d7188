"""Packing documents into full training windows of several lengths.

Documents are tokenized and routed by length to tiers of context sizes. Each
tier is packed into windows of its own size, from the longest tier down: a
window starts with a document of its tier, and the gap behind it is filled
with documents of shorter tiers, the last one cut to fit. Documents longer
than the longest window are cut first. Windows are then dealt to step groups
of equal numbers of tokens, so each training step gets the same amount of work.

Every task packs the documents it reads, a bounded number at a time, and
nothing is shuffled. What is left over at the end of a task goes into shorter
and shorter windows, powers of two, so no window needs padding.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import pairwise
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.tables import table_path

TIERS = (256, 512, 1024, 2048, 4096)
END_TOKEN = 2
STEP_WINDOWS = 16  # longest windows' worth of tokens in a step group
TASK_BITS = 33  # below the task's number in a sequence id
# Tokens packed at once.
CHUNK_TOKENS = 1_000_000
# Memory for tokenized words in each Python worker; longer words are not kept.
CACHED_BYTES = 32_000_000
CACHED_LETTERS = 64

_ID = np.dtype("<u4")
_ENTRY = 50  # bytes of a dictionary's entry
_SEEN = 1 << 20  # marks for words that came up once


@cache  # a Python worker keeps its words from task to task
def word_tokenizer(definition: str) -> Callable[[str | None], bytes]:
    """A function from a text to its token ids, as little-endian 32-bit numbers.

    ``definition`` is the JSON of a tokenizer that never joins characters
    across a space or line end. Texts are cut there, and most words are found
    among the first ``CACHED_BYTES`` of words that came up twice, which hold the
    frequent ones. The others are tokenized for each text, every distinct word once. A word in
    letters only, perhaps followed by a stop or comma, is looked up in lower
    case without it if the tokenizer's own normalizer makes no difference.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    ignores_case = tokenizer.encode("Ab", add_special_tokens=False).ids == tokenizer.encode("ab", add_special_tokens=False).ids
    words: dict[str, bytes] = {"": b""}
    free, seen = CACHED_BYTES, bytearray(_SEEN)

    def encode(texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_plain(texts: list[str]) -> list[bytes]:
        """The same for words of letters, which are faster to tokenize as one text."""
        whole = tokenizer.encode(" ".join(texts), add_special_tokens=False)
        numbers = np.array(whole.word_ids, np.int64)
        cuts = [0, *(np.flatnonzero(numbers[1:] != numbers[:-1]) * 4 + 4).tolist(), 4 * len(numbers)]
        if len(cuts) != len(texts) + 1:  # the tokenizer takes some words apart
            return encode(texts)
        ids = array("I", whole.ids).tobytes()
        return [ids[a:b] for a, b in pairwise(cuts)]

    stops = dict(zip(("", ".", ","), encode(["", ".", ","])))

    def learn(new: list[str]) -> dict[str, bytes]:
        """The words' tokens, which are kept as far as there is room."""
        nonlocal free
        parts = []
        for word in new:
            stop = word[-1:] if word[-1:] in (".", ",") else ""
            core = word[: len(word) - len(stop)]
            if core.isalpha() and "Σ" not in core and "İ" not in core:
                parts.append((word, core.lower() if ignores_case else core, stop))
            else:
                parts.append((word, word, ""))
        found = {core: words.get(core) for _, core, _ in parts}
        missing = [core for core, ids in found.items() if ids is None]
        plain = [core for core in missing if core.isalpha()]
        found.update(zip(plain, encode_plain(plain) if plain else ()))
        other = [core for core in missing if not core.isalpha()]
        found.update(zip(other, encode(other) if other else ()))
        found.update([(word, found[core] + stops[stop]) for word, core, stop in parts])
        if free > 0:
            again = [word for word in found if len(word) <= CACHED_LETTERS and word not in words and seen[hash(word) % _SEEN]]
            kept = {word: found[word] for word in again}
            for word in found:
                seen[hash(word) % _SEEN] = 1
            free -= sum(getsizeof(word) + getsizeof(ids) + _ENTRY for word, ids in kept.items())
            words.update(kept)
        return found

    def tokens(text: str | None) -> bytes:
        own = (text or "").replace("\n", " ").split(" ")
        try:
            return b"".join(map(words.__getitem__, own))
        except KeyError:
            new = learn([word for word in set(own) if word not in words])
            return b"".join([new[word] if word in new else words[word] for word in own])

    return tokens


@dataclass
class Packer:
    """Packs documents, given by number and length, into full windows."""

    tiers: tuple[int, ...]
    waiting: dict[int, list[tuple[int, int, int]]] = field(default_factory=dict)  # by tier: document, start, length

    def __post_init__(self) -> None:
        if any(t & (t - 1) for t in self.tiers):
            raise ValueError("context sizes must be powers of two")
        self.tiers = tuple(sorted(self.tiers))
        self.waiting = {t: [] for t in self.tiers}

    def add(self, document: int, start: int, length: int) -> Iterator[list[tuple[int, int, int]]]:
        """Route a document to its tier; yields the longest windows it fills alone."""
        longest = self.tiers[-1]
        while length >= longest:
            yield [(document, start, longest)]
            start, length = start + longest, length - longest
        if length:
            self.waiting[next(t for t in self.tiers if length <= t)].append((document, start, length))

    def pack(self) -> Iterator[list[tuple[int, int, int]]]:
        """Full windows, from the longest tier down, until a gap can't be filled."""
        for size in reversed(self.tiers):
            while self.waiting[size]:
                window = [self.waiting[size].pop()]
                gap = size - window[0][2]
                while gap and (piece := self._take(size, gap)):
                    window.append(piece)
                    gap -= piece[2]
                if gap:
                    for piece in window:
                        list(self.add(*piece))
                    return
                yield window

    def _take(self, size: int, gap: int) -> tuple[int, int, int] | None:
        """A piece for a gap: a whole document if one surely fits, else part of one."""
        shorter = [t for t in self.tiers if t < size and self.waiting[t]] or [t for t in (size,) if self.waiting[t]]
        if not shorter:
            return None
        document, start, length = self.waiting[max((t for t in shorter if t <= gap), default=shorter[0])].pop()
        if length > gap:
            list(self.add(document, start + gap, length - gap))
        return document, start, min(length, gap)

    def finish(self) -> Iterator[list[tuple[int, int, int]]]:
        """What is left, in windows of falling powers of two."""
        left = [piece for t in reversed(self.tiers) for piece in self.waiting[t]][::-1]
        total = sum(length for _, _, length in left)
        while total:
            gap = min(self.tiers[-1], 1 << (total.bit_length() - 1))
            total -= gap
            window = []
            while gap:
                document, start, length = left.pop()
                if length > gap:
                    left.append((document, start + gap, length - gap))
                window.append((document, start, min(length, gap)))
                gap -= window[-1][2]
            yield window
        self.waiting = {t: [] for t in self.tiers}


def step_groups(sizes: list[int], step_tokens: int) -> list[int]:
    """A group for each window, so that groups have nearly equal numbers of tokens.

    The longest windows are dealt first, each to the group with the fewest tokens.
    """
    groups = [(0, g) for g in range(max(1, round(sum(sizes) / step_tokens)))]
    chosen = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, chosen[i] = groups[0]
        heapq.heapreplace(groups, (tokens + sizes[i], chosen[i]))
    return chosen


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    tiers: tuple[int, ...] = TIERS,
    end_token: int = END_TOKEN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of tokenized documents and the windows they stand in.

    ``tokenizer`` is the path of a tokenizer's JSON file on the driver. Every
    document ends with ``end_token``. Returns one row per piece:

    * ``id``, ``start``: the document and the piece's first token in it,
    * ``tokens``: the token ids, 32 bits each, little-endian (binary),
    * ``doc_tokens``: the document's length with its end token,
    * ``sequence``, ``offset``: the window and the piece's place in it,
    * ``window``: the window's length, one of ``tiers`` or, for the last few
      windows of a task, a smaller power of two; always full,
    * ``step``: the step group the window belongs to.

    A null or empty text is its end token only. Repeated rows are packed one
    by one; other columns are ignored. Sequence and step numbers are unique
    and depend on how the input is split into tasks.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    names = ["id", "start", "tokens", "doc_tokens", "sequence", "offset", "window", "step"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer, end = word_tokenizer(definition), Packer(tiers), np.array([end_token], _ID).tobytes()
        held: dict[int, tuple[int | None, bytes]] = {}
        windows: list[list[tuple[int, int, int]]] = []
        next_sequence = next_step = TaskContext.get().partitionId() << TASK_BITS
        number = size = 0

        def written() -> pa.RecordBatch:
            nonlocal next_sequence, next_step
            sizes = [sum(p[2] for p in w) for w in windows]
            steps = step_groups(sizes, STEP_WINDOWS * max(tiers))
            rows = []
            for window, length, step in zip(windows, sizes, steps):
                offset = 0
                for document, start, n in window:
                    doc, tokens = held[document]
                    piece = tokens[4 * start : 4 * (start + n)]
                    rows.append((doc, start, piece, len(tokens) // 4, next_sequence, offset, length, next_step + step))
                    offset += n
                next_sequence += 1
            next_step += max(steps, default=0) + 1
            windows.clear()
            columns = zip(*rows) if rows else [()] * len(names)
            kinds = [pa.binary() if n == "tokens" else pa.int64() for n in names]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held[number] = doc, encode(text.as_py()) + end
                length = len(held[number][1]) // 4
                windows.extend(packer.add(number, 0, length))
                number, size = number + 1, size + length
                if size >= CHUNK_TOKENS:
                    windows.extend(packer.pack())
                    yield written()
                    left = {piece[0] for pieces in packer.waiting.values() for piece in pieces}
                    held, size = {d: held[d] for d in left}, 0
        windows.extend(packer.pack())
        windows.extend(packer.finish())
        yield written()
        pa.default_memory_pool().release_unused()  # the worker lives on

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(
        run,
        "id long, start long, tokens binary, doc_tokens long, sequence long, offset long, window long, step long",
    )


def packed_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The pieces of :func:`pack_documents` with their token ids and a checksum of these.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, path).select(
        F.col("id").alias("doc_id"),
        "start",
        (F.length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        F.col("sequence").alias("sequence_id"),
        "offset",
        "window",
        "step",
        "tokens",
    )


def packed_documents_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training windows of at most 4,096 tokens, without the tokens."""
    return packed_pieces(spark.read.parquet(table_path(folder, "documents"))).drop("tokens")
