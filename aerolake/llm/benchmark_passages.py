"""Find passages of test questions and answers in documents with one Aho-Corasick automaton.

Every window of consecutive words of a benchmark item becomes a pattern over
word numbers. The automaton of all patterns reads each normalised document
once, and hits are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tables import id_and_bytes, settled

#: Benchmark characters whose windows go into one automaton. A larger
#: benchmark is searched block by block, each block with its own scan.
BLOCK_CHARS = 4_000_000
#: A word in the original text, before A-Z are put in lower case.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and turns every ASCII character that no word has into a space.
NORMAL = bytes(x if x > 127 or chr(x).isalnum() else 32 for x in range(256)).lower()
PASSAGES = "array<struct<first_word:long,last_word:long,start:long,end:long>>"
FOUND = f"doc_id long, n_words long, passages {PASSAGES}, items array<string>"


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that ``benchmark`` (``item_id``, ``text``) has too.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in
    lower case. A passage is a run of document words covered by occurrences of
    windows of ``words`` words of an item; an item with fewer words is one
    window. Returns for every row of ``docs``: ``doc_id``, ``n_words``,
    ``passages`` (first and last word, start and end character, end exclusive)
    and ``items``, the sorted distinct ids, as strings, of the items found.
    Null texts have no words; items without words are never found, and items
    without an id mark passages but aren't listed. Empty tables are fine.
    """
    spark = docs.sparkSession
    items = benchmark.select(benchmark["item_id"].cast("string").alias("item_id"),
                             benchmark["text"].cast("string").alias("text")).where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = id_and_bytes(docs).select("doc_id", F.array().cast(PASSAGES).alias("passages"),
                                      F.array().cast("array<string>").alias("items"), "text")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        texts = spark.sparkContext.broadcast([tuple(row) for row in part.collect()])
        if block + 1 < blocks:
            found = settled(found.mapInArrow(_scan(texts, words), f"{FOUND}, text binary"))
    return found.mapInArrow(_scan(texts, words, keep_text=False), FOUND)


def normal_words(text: bytes | None) -> list[bytes]:
    return text.translate(NORMAL).split() if text else []


def window_automaton(items: list[tuple[str | None, str]], words: int) -> tuple[dict[bytes, int], ahocorasick.Automaton]:
    """The number of each benchmark word, and the automaton of all windows with their lengths and items."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str | None]] = {}
    for item, text in items:
        sequence = [numbers.setdefault(word, len(numbers) + 1) for word in normal_words(text.encode())]
        for at in range(max(1, len(sequence) - words + 1) if sequence else 0):
            owners.setdefault(tuple(sequence[at:at + words]), set()).add(item)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for window, own in owners.items():
        automaton.add_word(window, (len(window), own))
    automaton.make_automaton()
    return numbers, automaton


def _scan(texts: Broadcast, words: int, keep_text: bool = True,
          ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, automaton = window_automaton(texts.value, words)
        for batch in batches:
            counts, passages, items = [], [], []
            for text, old, own in zip(*(batch[x].to_pylist() for x in ("text", "passages", "items")), strict=True):
                sequence = tuple(map(numbers.get, normal_words(text), repeat(0)))
                hits = list(automaton.iter(sequence)) if numbers and sequence else []
                if hits:
                    ranges = [(end - length + 1, end) for end, (length, _) in hits]
                    old = _passages(text.decode(), len(sequence),
                                    ranges + [(x["first_word"], x["last_word"]) for x in old])
                    own = sorted({x for _, (_, found) in hits for x in found if x is not None} | set(own))
                counts.append(len(sequence))
                passages.append(old)
                items.append(own)
            found = {"doc_id": batch["doc_id"], "n_words": pa.array(counts, pa.int64()),
                     "passages": pa.array(passages, batch.schema.field("passages").type),
                     "items": pa.array(items, pa.list_(pa.string()))} | ({"text": batch["text"]} if keep_text else {})
            yield pa.RecordBatch.from_arrays(list(found.values()), list(found))

    return scan


def _passages(text: str, count: int, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """The unions of the word ranges, with their places in the original text."""
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, [first for first, _ in ranges], 1)
    np.add.at(steps, [last + 1 for _, last in ranges], -1)
    edges = np.flatnonzero(np.diff(np.r_[0, np.cumsum(steps) > 0, 0]))
    spans = [x.span() for x in WORD.finditer(text)]
    return [{"first_word": int(first), "last_word": int(after) - 1, "start": spans[first][0], "end": spans[after - 1][1]}
            for first, after in zip(edges[::2], edges[1::2], strict=True)]
