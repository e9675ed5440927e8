"""Exact deduplication with compressed radix tries.

Every text, without its white space, is inserted as one whole byte string into
a radix trie whose terminal nodes keep the best owner. Tasks first merge their
own copies, so a text with a million copies crosses the shuffle once per task.
The remaining strings are partitioned and sorted by length and content hash:
strings of one key form one subtree, which is written out and freed as soon as
the next key begins. Memory holds one subtree, whatever the table's size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A task writes out its own trie when the strings in it reach this many bytes.
TRIE_BYTES = 32_000_000


class Owner(NamedTuple):
    """The row that stands for all rows of one text, and how many they are."""

    chars: int
    doc_id: int | None
    rows: int

    def merged(self, other: Owner) -> Owner:
        best = min(self, other, key=lambda x: (-x.chars, x.doc_id is None, x.doc_id or 0))
        return best._replace(rows=self.rows + other.rows)


class OwnerTrie:
    """A radix trie from byte strings to owners. An edge holds all bytes up to the next branch."""

    def __init__(self) -> None:
        self.root: list = [{}, None]
        self.size = 0

    def insert(self, key: bytes, owner: Owner) -> None:
        node, at = self.root, 0
        while at < len(key):
            edge = node[0].get(key[at])
            if edge is None:
                node[0][key[at]] = (key[at:], [{}, owner])
                self.size += len(key) - at
                return
            label, child = edge
            if not key.startswith(label, at):
                same = common_prefix(label, key[at:at + len(label)])
                child = [{label[same]: (label[same:], child)}, None]
                label = label[:same]
                node[0][key[at]] = (label, child)
            node, at = child, at + len(label)
        node[1] = node[1].merged(owner) if node[1] else owner

    def items(self) -> Iterator[tuple[bytes, Owner]]:
        waiting = [(b"", self.root)]
        while waiting:
            start, (edges, owner) = waiting.pop()
            if owner:
                yield start, owner
            waiting.extend((start + label, child) for label, child in edges.values())


def common_prefix(one: bytes, other: bytes) -> int:
    """How many leading bytes are equal, found by halving."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == other[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def exact_copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) the row that stays in its place.

    Texts are equal when they differ only in ASCII white space; a null text
    counts as empty, and bytes that aren't UTF-8 as U+FFFD. Of equal texts the one with the most characters stays,
    then the smallest ``doc_id`` (null last). Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white
    space. Repeated rows of one ``doc_id`` are all marked alike. An empty table
    gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.make_valid_utf8(docs["text"].cast("string")), F.lit(""))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text.alias("text"))
    owners = (rows.select("doc_id", F.length("text").alias("chars"), F.col("text").cast("binary").alias("text"))
              .mapInArrow(_own_copies, "length long, hash long, text binary, chars long, doc_id long, rows long")
              .repartition("length", "hash").sortWithinPartitions("length", "hash")
              .mapInArrow(_owners, "text_sha256 string, keep_id long, group_size long"))
    hashed = rows.select("doc_id", F.sha2(F.regexp_replace("text", r"[ \t-\r]+", "").cast("binary"), 256)
                         .alias("text_sha256"))
    return hashed.join(owners, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _own_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of the task."""
    trie = OwnerTrie()
    for batch in batches:
        for text, chars, doc_id in zip(*(batch[x].to_pylist() for x in ("text", "chars", "doc_id")), strict=True):
            trie.insert(b"".join(text.split()), Owner(chars, doc_id, 1))
            if trie.size > TRIE_BYTES:
                yield _strings(trie)
                trie = OwnerTrie()
    yield _strings(trie)


def _strings(trie: OwnerTrie) -> pa.RecordBatch:
    rows = [(len(key), xxhash.xxh3_64_intdigest(key) - 2**63, key, *owner) for key, owner in trie.items()]
    kinds = {"length": pa.int64(), "hash": pa.int64(), "text": pa.binary(), "chars": pa.int64(), "doc_id": pa.int64(),
             "rows": pa.int64()}
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds.values(), strict=True)],
                                      list(kinds))


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The owner of each text. Rows come sorted by length and hash."""
    trie, current = OwnerTrie(), None
    for batch in batches:
        done = []
        for length, key, text, *owner in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if (length, key) != current:
                done.extend(trie.items())
                trie, current = OwnerTrie(), (length, key)
            trie.insert(text, Owner(*owner))
        yield _decided(done)
    yield _decided(list(trie.items()))


def _decided(owners: list[tuple[bytes, Owner]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([hashlib.sha256(key).hexdigest() for key, _ in owners], pa.string()),
         pa.array([owner.doc_id for _, owner in owners], pa.int64()),
         pa.array([owner.rows for _, owner in owners], pa.int64())], ["text_sha256", "keep_id", "group_size"])
