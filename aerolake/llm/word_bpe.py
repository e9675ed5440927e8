"""Byte-pair encoding in batched numpy merge rounds, and decoding.

Text is cut at white space, and each distinct piece is encoded once per task.
The symbols of all new pieces lie in one flat array. A round looks up the rank
of every adjacent pair by binary search in the sorted pair keys, and merges the
lowest-ranked pair of each word everywhere at once, until no pair has a rank.
Words that are not done after many rounds are very long. In their further rounds
only the pairs beside a merge are looked up.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from aerolake.llm.tables import id_and_bytes, lists

#: Text bytes encoded together, and pieces remembered between such batches.
BATCH_BYTES = 4_000_000
KNOWN_PIECES = 300_000
#: Rounds over all symbols, before the rest are linked.
ROUNDS = 60


class WordBpe:
    """A tokenizer file's BPE model whose words end in a suffix."""

    def __init__(self, definition: str) -> None:
        stated, library = json.loads(definition), Tokenizer.from_str(definition)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        vocabulary, self.suffix = stated["model"]["vocab"], stated["model"]["end_of_word_suffix"] or ""
        self.special = {x["content"]: x["id"] for x in stated["added_tokens"]}
        self.vocabulary = vocabulary
        self.strings = {i: x.encode() for x, i in (vocabulary | self.special).items()}
        self.size = max(self.strings) + 1
        merges = [x.split(" ") if isinstance(x, str) else x for x in stated["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys, self.ranked_keys = keys[self.ranks], keys
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Little-endian 32-bit token ids of each text, without added special tokens."""
        pieces = [text.split() if text else [] for text in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        if new := list(set(chain.from_iterable(pieces)) - self.known.keys()):
            self.known.update(zip(new, self._encode_pieces(new), strict=True))
        return [b"".join(map(self.known.__getitem__, x)) for x in pieces]

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' strings joined by spaces, as for a tokenizer file that names no decoder."""
        return b" ".join(map(self.strings.__getitem__, ids.tolist()))

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        symbols: list[int] = []
        sizes: list[int] = []
        words: list[int] = []
        for piece in pieces:
            before = len(sizes)
            for part in self.specials.split(piece.decode()) if self.special else [piece.decode()]:
                if part in self.special:
                    symbols.append(self.special[part])
                    sizes.append(1)
                elif part:
                    for word, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(part)):
                        own = [*word[:-1], word[-1] + self.suffix]
                        found = [self.vocabulary[x] for x in own if x in self.vocabulary]
                        symbols += found
                        sizes.append(len(found))
            words.append(len(sizes) - before)
        ids, owner = self._merge_rounds(np.array(symbols, np.int64), np.repeat(np.arange(len(sizes)), sizes))
        owner = np.repeat(np.arange(len(pieces)), words)[owner]
        ends = np.searchsorted(owner, np.arange(len(pieces)), side="right") * 4
        data = ids.astype("<u4").tobytes()
        return [data[start:end] for start, end in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist(), strict=True)]

    def _merge_rounds(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols and the word of each. Words that can't merge further leave the working array."""
        none, done = len(self.merged), []
        for _ in range(ROUNDS):
            if not len(symbols):
                break
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = (self.keys[at] == keys) & (owner[1:] == owner[:-1])
            rank = np.r_[np.where(found, self.ranks[at], none), none]
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(symbols)]))
            over = lowest == none
            done.append((symbols[over], owner[over]))
            chosen = (rank == lowest) & ~over
            # In a run such as "aaaa" the pairs overlap: take every other one from the left.
            places = np.arange(len(symbols))
            begun = chosen & ~np.r_[False, chosen[:-1]]
            chosen &= (places - np.maximum.accumulate(np.where(begun, places, 0))) % 2 == 0
            symbols = np.where(chosen, self.merged[np.minimum(lowest, none - 1)], symbols)
            left = ~over & ~np.r_[False, chosen[:-1]]
            symbols, owner = symbols[left], owner[left]
        if len(symbols):
            done.append(self._linked_rounds(symbols, owner))
        if not done:
            return symbols, owner
        symbols, owner = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]

    def _linked_rounds(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_merge_rounds``, with symbols linked to their neighbours and the places of each rank's pairs kept."""
        symbols, places = symbols.copy(), np.arange(len(symbols))
        joined = owner[1:] == owner[:-1]
        after, before = np.r_[np.where(joined, places[1:], -1), -1], np.r_[-1, np.where(joined, places[:-1], -1)]
        there = np.ones(len(symbols), bool)
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def note(places: np.ndarray) -> None:
            places = places[after[places] >= 0]
            keys = symbols[places] * self.size + symbols[after[places]]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[at] == keys
            found, places = self.ranks[at[known]], places[known]
            order = np.argsort(found, kind="stable")
            different, starts = np.unique(found[order], return_index=True)
            for rank, own in zip(different.tolist(), np.split(places[order], starts[1:]), strict=False):
                if rank not in waiting:
                    heapq.heappush(ranks, rank)
                waiting.setdefault(rank, []).append(own)

        note(places)
        while ranks:
            rank = heapq.heappop(ranks)
            places = np.unique(np.concatenate(waiting.pop(rank)))
            places = places[there[places] & (after[places] >= 0)]
            places = places[symbols[places] * self.size + symbols[after[places]] == self.ranked_keys[rank]]
            # As above: of pairs that overlap, every other one from the left.
            turn = np.arange(len(places))
            begun = np.r_[True, after[places[:-1]] != places[1:]][:len(places)]
            places = places[(turn - np.maximum.accumulate(np.where(begun, turn, 0))) % 2 == 0]
            gone = after[places]
            symbols[places], there[gone], after[places] = self.merged[rank], False, after[gone]
            linked = places[after[places] >= 0]
            before[after[linked]] = linked
            note(np.unique(np.r_[places, before[places][before[places] >= 0]]))
        return symbols[there], owner[there]


def encoded_texts(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and token ``ids`` (array) of every row's whole text.

    ``definition`` is the JSON of a word-level BPE tokenizer file. Null and
    empty texts have no ids; repeated rows come back repeated; other columns
    of ``docs`` are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = WordBpe(definition)
        for batch in _small(batches):
            ids = model.encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], lists(np.frombuffer(b"".join(ids), "<i4"), np.array([len(x) // 4 for x in ids]))],
                ["doc_id", "ids"])

    return id_and_bytes(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decoded_texts(encoded: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``ids`` and the decoded ``text`` of every row of ``encoded`` (``doc_id``, ``ids``).

    Special tokens are kept. Null or empty ids give an empty text.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = WordBpe(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [model.decode(x.values.to_numpy() if x.is_valid else np.array([])) for x in part["ids"]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["ids"], pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES`` of text."""
    for batch in batches:
        sizes = np.cumsum([len(x or b"") for x in batch["text"].to_pylist()]) // BATCH_BYTES
        cuts = np.flatnonzero(np.diff(sizes)) + 1 if len(sizes) else []
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(start, end - start)
