"""Language identification by prediction by partial matching (PPM).

For each language, a tree of byte contexts of variable order holds which bytes
followed each context in labelled texts. A byte costs the code length that the
longest known context gives it; where the byte is new to a context, the escape
probability is paid and the next shorter context is asked, down to an even
choice of all bytes. The language in which a text is shortest wins.

Statistics are frozen after training, so each language's tree is laid out as an
automaton: a state per context that the language has, and for each state and
byte the next state and the code length. So the model grows in proportion to
what its languages were taught. Texts are cut into stretches that advance side
by side in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.tables import id_and_bytes

#: Longest context in bytes.
ORDER = 4
#: A context must have occurred this often in the sample to become a state.
LEAST = 4
#: Bytes of text scored together, and steps that each stretch advances.
BATCH_BYTES, STRETCH = 4_000_000, 256
UNKNOWN = "und"


@dataclass
class ContextTree:
    """One language's frozen context tree."""

    symbols: bytes
    width: int
    following: np.ndarray
    costs: np.ndarray

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each text."""
        end = self.width - 1
        stream = np.concatenate([np.frombuffer(x.lower().translate(self.symbols) + bytes([end]), np.uint8)
                                 for x in texts])
        columns = -(-len(stream) // STRETCH)
        padded = np.full(ORDER + columns * STRETCH, end, np.uint8)
        padded[ORDER:ORDER + len(stream)] = stream
        windows = np.lib.stride_tricks.sliding_window_view(padded, ORDER + STRETCH)[::STRETCH].T
        state, places = np.zeros(columns, np.int32), np.empty((STRETCH, columns), np.int32)
        for at, symbols in enumerate(np.ascontiguousarray(windows)):
            place = state * np.int32(self.width) + symbols
            if at >= ORDER:
                places[at - ORDER] = place
            state = self.following[place]
        places = np.ascontiguousarray(places.T).ravel()[:len(stream)]
        starts = np.cumsum([0, *(len(x) + 1 for x in texts[:-1])])
        return np.add.reduceat(self.costs[places], starts, dtype=np.float64)


@dataclass
class LanguageTrees:
    """The context trees of all languages."""

    languages: list[str]
    trees: list[ContextTree]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each text in each language."""
        return np.stack([tree.code_lengths(texts) for tree in self.trees], axis=1)


def train_language_trees(labelled: DataFrame, texts_per_language: int = 400) -> LanguageTrees:
    """Context trees from ``labelled`` (``doc_id``, ``text``, ``lang``).

    Per language, at most ``texts_per_language`` whole texts are learned, those
    with the smallest hash of their id. Rows without text or language are left
    out. Without any rows no language is known.
    """
    rank = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = labelled.where("lang is not null and text is not null")
    chosen = (labelled.select("doc_id", "lang").withColumn("rank", F.row_number().over(rank))
              .where(F.col("rank") <= texts_per_language).select("doc_id", "lang"))
    texts = labelled.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", F.col("text").cast("binary").alias("text"))
    grams = (texts.mapInArrow(_count_grams, "lang string, size int, gram long, n long")
             .groupBy("lang", "size", "gram").agg(F.sum("n").alias("n")).toPandas())
    grams["everywhere"] = grams.groupby(["size", "gram"])["n"].transform("sum")
    own = dict(list(grams.groupby("lang")))
    return LanguageTrees(sorted(own), [build_tree(own[lang]) for lang in sorted(own)])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run of 1 to ``ORDER`` + 1 bytes occurs per language."""
    for batch in batches:
        frame = batch.to_pandas()
        for lang, own in frame.groupby("lang")["text"]:
            joined = [np.frombuffer(x.lower(), np.uint8).astype(np.int64) for x in own]
            for size in range(1, ORDER + 2):
                packed = []
                for text in (x for x in joined if len(x) >= size):
                    gram = text[:len(text) - size + 1]
                    for at in range(1, size):
                        gram = gram << 8 | text[at:len(text) - size + 1 + at]
                    packed.append(gram)
                if packed:
                    grams, counts = np.unique(np.concatenate(packed), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams)), pa.array([size] * len(grams), pa.int32()), pa.array(grams),
                         pa.array(counts)], ["lang", "size", "gram", "n"])


def build_tree(grams: pd.DataFrame) -> ContextTree:
    """A language's states and costs from the counts (``size``, ``gram``, ``n``) of its byte runs.

    A run becomes a state if all languages together have it often enough (``everywhere``).
    """
    seen = np.sort(grams.loc[grams["size"] == 1, "gram"].unique())
    width = len(seen) + 2  # the bytes seen, all other bytes alike, and the end of a text
    symbol = np.full(256, width - 2, np.uint8)
    symbol[seen] = np.arange(len(seen))
    usual = grams[grams["everywhere"] >= LEAST]
    levels = [np.zeros(1, np.int64)] + [np.sort(usual.loc[usual["size"] == size, "gram"]) for size in range(1, ORDER + 1)]
    first = np.cumsum([0, *map(len, levels)])
    following = np.zeros((first[-1], width), np.int32)
    costs = np.full((first[-1], width), 8, np.float32)
    for size, contexts in enumerate(levels):
        own = slice(first[size], first[size + 1])
        if size:
            parents = first[size - 1] + np.searchsorted(levels[size - 1], contexts & ((1 << 8 * (size - 1)) - 1))
            following[own], costs[own] = following[parents], costs[parents]
        if size < ORDER and len(levels[size + 1]):
            longer = levels[size + 1]
            following[first[size] + np.searchsorted(contexts, longer >> 8), symbol[longer & 255]] = (
                first[size + 1] + np.arange(len(longer)))
        next_bytes = grams[grams["size"] == size + 1]
        before = next_bytes["gram"].to_numpy() >> 8
        at = np.minimum(np.searchsorted(contexts, before), max(0, len(contexts) - 1))
        known = contexts[at] == before if len(contexts) else np.zeros(len(at), bool)
        at, counts, after = at[known], next_bytes["n"].to_numpy()[known], symbol[next_bytes["gram"].to_numpy()[known] & 255]
        total, distinct = np.bincount(at, counts, len(contexts)), np.bincount(at, minlength=len(contexts))
        met = np.flatnonzero(total)
        costs[first[size] + met] += np.log2((total + distinct)[met] / distinct[met])[:, None]
        costs[first[size] + at, after] = np.log2((total + distinct)[at] / counts)
    following[:, -1], costs[:, -1] = 0, 0
    return ContextTree(symbol.tobytes(), width, following.ravel(), costs.ravel())


def identify_languages(docs: DataFrame, trees: LanguageTrees) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs`` (``doc_id``, ``text``).

    The score is the posterior probability of the predicted language, all
    languages being equally likely before. A text that is null or has no letter
    gets ``und`` and 0, as does every text when no language was learned. Ties
    go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch["text"].to_pylist()
            found, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            usable = _with_letters(texts) if model.languages else []
            for part in _parts(usable, texts):
                lengths = model.code_lengths([texts[i] for i in part])
                best = lengths.argmin(axis=1)
                scores[part] = 1 / np.exp2(np.maximum(lengths.min(axis=1)[:, None] - lengths, -1000)).sum(axis=1)
                for i, k in zip(part, best, strict=True):
                    found[i] = model.languages[k]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return id_and_bytes(docs).mapInArrow(identify, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, trees: LanguageTrees) -> DataFrame:
    """The rows of ``docs`` (``text`` and any others) whose text has a letter and is in a learned language.

    It is in none if all of them need as many bits as an even choice of bytes,
    or more. When no language was learned, all texts with a letter stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            known, usable = np.zeros(len(texts), bool), _with_letters(texts)
            if model.languages:
                for part in _parts(usable, texts):
                    own = [texts[i] for i in part]
                    known[part] = model.code_lengths(own).min(axis=1) < 8 * np.array([len(x) for x in own])
            else:
                known[usable] = True
            yield batch.filter(pa.array(known))

    return docs.mapInArrow(keep, docs.schema)


def _with_letters(texts: list[bytes | None]) -> list[int]:
    return [i for i, x in enumerate(texts) if x and any(map(str.isalpha, x.decode(errors="replace")))]


def _parts(rows: list[int], texts: list[bytes]) -> Iterator[list[int]]:
    part, size = [], 0
    for i in rows:
        part.append(i)
        size += len(texts[i])
        if size > BATCH_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part
