"""Exact Jaccard join of documents on word n-grams, by token-combination prefixes.

A document is the set of its distinct word windows (tokens). Two sets link
when their Jaccard similarity reaches the threshold. Tokens are ordered by
rarity. A set of n tokens can miss at most its slack, n minus the smallest
possible overlap, so two linked sets must agree within a short prefix. How
much they must agree on depends on the token's class:

* tokens of one set only can't be shared and use up slack for free;
* a rare token is indexed alone;
* frequent tokens are dealt into small classes, two of one class are needed
  for a match, and the prefix is extended by one token per class for that.

Sets that share an indexed token or pair are candidates, whose whole sets are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.set_links import merge_similar
from aerolake.llm.tables import id_and_bytes, lists, settled
from aerolake.llm.words import STEP, WordHashes, distinct, hashed, shingles, spaced_words

#: Tokens counted together in one task.
TOKENS_PER_SLICE = 4_000_000
#: A token's lowest bits hold the binary logarithm of the number of sets with it.
CLASS_BITS = 6
#: Classes from here on (8 sets or more) are frequent.
FREQUENT = 3


def similar_text_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more.

    Returns per row of ``docs`` (``doc_id``, ``text``; others are ignored):
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable over links. Texts are split at ASCII white space with A-Z in
    lower case. A text of fewer than ``words`` words is one window. A null,
    empty or blank text has no window and stays alone. Repeated rows come
    back repeated. An empty table gives an empty result.
    """
    sets = settled(id_and_bytes(docs).mapInArrow(
        lambda batches: _set_keys(batches, words), "doc_id long, n_shingles long, set_id long"))
    distinct = sets.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("node"))
    total = distinct.agg(F.sum("n_shingles")).first()[0] or 0
    shared = _shared_tokens(docs, words, percent, 1 + total // TOKENS_PER_SLICE)
    nodes = settled(shared.join(distinct, ["set_id", "n_shingles"])
                    .select("node", F.col("n_shingles").alias("n"), "tokens"))
    index = settled(nodes.withColumn("own", F.col("n") - F.size("tokens"))
                    .mapInArrow(lambda batches: _index(batches, percent), "signature long, node long, n long, own long"))
    merged = merge_similar(index, nodes, percent)
    labels = distinct.join(merged, "node", "left").select(
        "set_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return sets.join(labels, ["set_id", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _sets(batch: pa.RecordBatch, words: int, known: WordHashes) -> list[np.ndarray]:
    return [shingles(hashed(spaced_words(text), known), words) for text in batch["text"].to_pylist()]


def _set_id(tokens: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(tokens.tobytes())


def _set_keys(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for batch in batches:
        sets = _sets(batch, words, known)
        ids = np.array([_set_id(x) for x in sets], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([len(x) for x in sets], pa.int64()), pa.array(ids)],
                                         ["doc_id", "n_shingles", "set_id"])


def _shared_tokens(docs: DataFrame, words: int, percent: int, slices: int) -> DataFrame:
    """Per distinct set that can have a partner: its tokens that other sets have too.

    Tokens travel in runs, many sets to a row: by token range to be counted,
    and then by set to be put together again.
    """
    parts = id_and_bytes(docs).select("text").mapInArrow(lambda batches: _sliced(batches, words, slices), Runs.SCHEMA)
    counted = parts.groupBy("part").applyInArrow(lambda part: _keep_shared(part, slices), Runs.SCHEMA)
    return counted.groupBy("part").applyInArrow(lambda part: _whole_sets(part, percent),
                                                "set_id long, n_shingles long, tokens array<long>")


class Runs(NamedTuple):
    """Runs of tokens: the set and the set's size for each run, its length, and all tokens in one array."""

    set_ids: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    SCHEMA = "part long, set_ids array<long>, sizes array<long>, lengths array<long>, tokens array<long>"

    @classmethod
    def of(cls, rows: pa.Table) -> Runs:
        return cls(*(rows[x].combine_chunks().flatten().to_numpy() for x in cls._fields))

    def taken(self, which: np.ndarray) -> Runs:
        """The runs at these places, in this order."""
        lengths = self.lengths[which]
        starts = (np.cumsum(self.lengths) - self.lengths)[which]
        places = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return Runs(self.set_ids[which], self.sizes[which], lengths, self.tokens[places])

    def dealt(self, parts: np.ndarray) -> dict[str, pa.Array]:
        """One row per part, with all runs of that part."""
        order = np.argsort(parts, kind="stable")
        runs, (parts, counts) = self.taken(order), np.unique(parts, return_counts=True)
        ends = np.cumsum(runs.lengths)[np.cumsum(counts) - 1] if len(parts) else counts
        return {"part": pa.array(parts.astype(np.int64)), "set_ids": lists(runs.set_ids, counts),
                "sizes": lists(runs.sizes, counts), "lengths": lists(runs.lengths, counts),
                "tokens": lists(runs.tokens, np.diff(np.r_[0, ends]))}


def _sliced(batches: Iterator[pa.RecordBatch], words: int, slices: int) -> Iterator[pa.RecordBatch]:
    """Each set's tokens cut by token range; copies within a task are sent once."""
    known, seen = WordHashes(), set()
    for batch in batches:
        sets, ids = [], []
        for tokens in _sets(batch, words, known):
            if len(tokens) and (key := _set_id(tokens)) not in seen:
                seen.add(key)
                ids.append(key)
                sets.append(tokens)
        if not sets:
            continue
        sizes = np.array([len(x) for x in sets])
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        part = ((tokens >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])])
        runs = Runs(np.array(ids, np.uint64).view(np.int64)[owner[starts]], sizes[owner[starts]],
                    np.diff(np.r_[starts, len(tokens)]), tokens.view(np.int64))
        yield pa.RecordBatch.from_pydict(runs.dealt(part[starts]))


def _keep_shared(part: pa.Table, homes: int) -> pa.Table:
    """Count in how many sets each token is; drop those of one set, and note the class in the others."""
    runs = Runs.of(part)
    runs = runs.taken(np.unique(runs.set_ids, return_index=True)[1])
    tokens = runs.tokens.view(np.uint64)
    _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    counts = counts[inverse]
    shared = counts > 1
    left = np.add.reduceat(shared, np.cumsum(runs.lengths) - runs.lengths, dtype=np.int64)
    classes = np.log2(counts[shared]).astype(np.uint64)
    tokens = (tokens[shared] >> np.uint64(CLASS_BITS) << np.uint64(CLASS_BITS)) | classes
    runs = runs._replace(lengths=left, tokens=tokens.view(np.int64)).taken(np.flatnonzero(left))
    return pa.table(runs.dealt(runs.set_ids % homes))


def _whole_sets(part: pa.Table, percent: int) -> pa.Table:
    """The shared tokens of each set, if they are enough for a link."""
    runs = Runs.of(part)
    runs = runs.taken(np.argsort(runs.set_ids, kind="stable"))
    ids, first = np.unique(runs.set_ids, return_index=True)
    found, sizes = np.add.reduceat(runs.lengths, first), runs.sizes[first]
    enough = pa.array(found * 100 >= sizes * percent)
    return pa.table({"set_id": ids, "n_shingles": sizes, "tokens": lists(runs.tokens, found)}).filter(enough)


def prefix_signatures(n: int, tokens: np.ndarray, percent: int) -> np.ndarray:
    """What a set of ``n`` tokens is indexed by, given those it shares with other sets."""
    slack = len(tokens) - -(-n * percent // 100) + 1
    classes = tokens & np.uint64((1 << CLASS_BITS) - 1)
    tokens = tokens[np.lexsort((tokens, classes))]
    rare = int((classes < FREQUENT).sum())
    alone, slack, frequent = tokens[:min(rare, slack)], slack - rare, tokens[rare:]
    found = [alone]
    if slack > 0:
        for band in {n.bit_length(), (-(-n * percent // 100)).bit_length()}:
            found.append(_pairs(frequent, slack, band))
    return distinct(np.concatenate(found))


def _pairs(tokens: np.ndarray, slack: int, band: int) -> np.ndarray:
    """Pairs of tokens of one class, from the shortest prefix with ``slack`` tokens beyond the first of each class."""
    classes = (tokens >> np.uint64(CLASS_BITS)) % np.uint64(max(1, (1 << band) // 16))
    first = np.zeros(len(tokens), bool)
    first[np.unique(classes, return_index=True)[1]] = True
    end = int(np.searchsorted(np.cumsum(~first), slack)) + 1
    tokens, classes = tokens[:end], classes[:end]
    order = np.lexsort((tokens, classes))
    tokens, classes, found = tokens[order], classes[order], []
    for gap in range(1, len(tokens)):
        same = classes[gap:] == classes[:-gap]
        if not same.any():
            break
        found.append((tokens[:-gap][same] * STEP + tokens[gap:][same]) * STEP + np.uint64(band))
    return np.concatenate(found) if found else tokens[:0]


def _index(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [prefix_signatures(n, tokens.values.to_numpy().view(np.uint64), percent)
                 for n, tokens in zip(batch["n"].to_pylist(), batch["tokens"], strict=True)]
        if found:
            sizes = np.array([len(x) for x in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)),
                 *(pa.array(np.repeat(batch[x].to_numpy(), sizes)) for x in ("node", "n", "own"))],
                ["signature", "node", "n", "own"])
