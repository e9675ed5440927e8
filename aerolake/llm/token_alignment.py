"""Align the tokens of two tokenizers over the same text.

Both tokenizers cut a text into byte intervals. All intervals are sorted by
start, and the running maximum of their ends shows where a group closes: at
the next start that reaches it. Inside a group, each token of one side links to
those of the other side that it overlaps. How often two ids link in the whole
corpus tells how strong a link is.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.tables import lists, settled

#: How the byte-level tokenizer cuts a text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ids take 21 bits, so that two of them and the number of a text fit into 63.
ID_BITS = 21
#: Bytes of text that are aligned together, and the number of id pairs whose counts every task holds.
SLICE, COMMON = 1_000_000, 2**20

ALIGNED = ("row long, doc_id long, ids_a array<int>, ids_b array<int>, sizes_a array<int>, sizes_b array<int>, "
           "pairs array<long>, links array<int>")


def byte_characters() -> dict[str, int]:
    """The characters that stand for single bytes in a byte-level vocabulary: printable ones for themselves, others from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(256 + at): x for at, x in enumerate(others)}


class ByteTokens:
    """A byte-level BPE tokenizer, given as the JSON text of its definition."""

    def __init__(self, definition: str):
        characters = byte_characters()
        described = json.loads(definition)
        special = {x["content"] for x in described["added_tokens"]}
        ranks = {bytes(characters[x] for x in token): at for token, at in described["model"]["vocab"].items()
                 if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.spelled = [b""] * (max(ranks.values()) + 1)
        for token, at in ranks.items():
            self.spelled[at] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(text) for text in texts]


class PieceTokens:
    """A sentence-piece tokenizer with byte fallback, given as the bytes of its model file."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(self.processor.get_piece_size())
        self.spelled = [bytes([int(self.processor.id_to_piece(x)[3:-1], 16)]) if self.processor.is_byte(x)
                        else self.processor.id_to_piece(x).replace("▁", " ").encode() for x in pieces]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


def groups_and_links(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The group of each A and each B token, and the places of both tokens of each link.

    Tokens are given by their sizes in bytes and lie end to end on both sides.
    """
    end_a, end_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    start_a, start_b = end_a - sizes_a, end_b - sizes_b
    starts, ends = np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.concatenate([[0], np.cumsum(starts[order][1:] >= reached[:-1])]) if len(order) else 0
    first, last = np.searchsorted(end_b, start_a, "right"), np.searchsorted(start_b, end_a, "left")
    partners = last - first
    link_a = np.repeat(np.arange(len(end_a)), partners)
    link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(partners) - partners - first, partners)
    return group[:len(end_a)], group[len(end_a):], link_a, link_b


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter((x for own in ids for x in own), np.int32, int(counts.sum())), counts


def _group_sizes(group: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens in each group, in order, and the number of groups of each text."""
    sizes = np.bincount(group)
    heads = np.flatnonzero(np.diff(group, prepend=-1))
    return sizes.astype(np.int32), np.bincount(owner[heads], minlength=texts)


def _aligned(rows: list[int], doc_ids: pa.Array, texts: list[bytes | None], a: ByteTokens, b: PieceTokens) -> pa.RecordBatch:
    read = [(text or b"").decode("utf-8", "replace") for text in texts]
    ids_a, ids_b = a.encode([f" {x}" if x else "" for x in read]), b.encode(read)
    for at, text in enumerate(texts):
        whole = b" " + text if text else b""
        if (b"".join(map(a.spelled.__getitem__, ids_a[at])) != whole
                or b"".join(map(b.spelled.__getitem__, ids_b[at])) != whole):
            ids_a[at], ids_b[at] = [], []
    flat_a, counts_a = _flat(ids_a)
    flat_b, counts_b = _flat(ids_b)
    owner_a, owner_b = np.repeat(np.arange(len(texts)), counts_a), np.repeat(np.arange(len(texts)), counts_b)
    group_a, group_b, link_a, link_b = groups_and_links(a.sizes[flat_a], b.sizes[flat_b])
    sizes_a, groups = _group_sizes(group_a, owner_a, len(texts))
    sizes_b, _ = _group_sizes(group_b, owner_b, len(texts))
    linked = owner_a[link_a] << 2 * ID_BITS | flat_a[link_a].astype(np.int64) << ID_BITS | flat_b[link_b]
    linked, links = np.unique(linked, return_counts=True)
    pairs = np.bincount(linked >> 2 * ID_BITS, minlength=len(texts))
    return pa.RecordBatch.from_arrays(
        [pa.array(rows, pa.int64()), doc_ids, lists(flat_a, counts_a), lists(flat_b, counts_b), lists(sizes_a, groups),
         lists(sizes_b, groups), lists(linked & (1 << 2 * ID_BITS) - 1, pairs), lists(links.astype(np.int32), pairs)],
        ["row", "doc_id", "ids_a", "ids_b", "sizes_a", "sizes_b", "pairs", "links"])


def aligned_texts(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Token ids of each text of ``docs`` (``doc_id``, ``text``) by two tokenizers, and how they fit together.

    ``definition`` is the JSON text of a byte-level BPE tokenizer (A), which
    reads the text after a space; ``model`` is a sentence-piece model (B), which
    adds that space. Strings of special tokens are ordinary text. Returns per row
    ``row`` (a number of its own), ``doc_id``, ``ids_a`` and ``ids_b``; ``sizes_a``
    and ``sizes_b``, how many tokens of each side every group has; ``pairs``, the
    distinct pairs of linked ids (A's id, then B's in the lower 21 bits), and
    ``links``, how many links join each pair. Null and empty texts, and texts that
    one of the tokenizers changes (invalid UTF-8 too), have no tokens. Texts are
    aligned in slices of about a megabyte, longer texts alone; other columns are ignored.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), docs["doc_id"].cast("long").alias("doc_id"),
                       docs["text"].cast("string").cast("binary").alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = ByteTokens(definition), PieceTokens(model)
        for tokens in (a, b):
            tokens.sizes = np.fromiter(map(len, tokens.spelled), np.int64, len(tokens.spelled))
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
            slices = np.cumsum(sizes, dtype=np.int64) // SLICE
            for own in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(slices)) + 1):
                if len(own):
                    part = batch.slice(own[0], len(own))
                    yield _aligned(part["row"].to_pylist(), part["doc_id"], part["text"].to_pylist(), a, b)

    return docs.mapInArrow(align, ALIGNED)


def groups_text(ids_a: np.ndarray, ids_b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> str:
    """Groups as ``a1,a2|b1;a3|b2,b3``, with ids in order."""
    if not len(sizes_a):
        return ""
    lead = np.full(len(ids_a) + len(ids_b), ",", "U1")
    both = np.stack([sizes_a, sizes_b], axis=1).ravel()
    heads = np.cumsum(both) - both
    lead[heads[::2]], lead[heads[1::2]] = ";", "|"
    side_b = np.repeat(np.arange(len(both)) % 2 == 1, both)
    ids = np.empty(len(lead), np.int64)
    ids[~side_b], ids[side_b] = ids_a, ids_b
    return "".join([x for pair in zip(lead.tolist(), map(str, ids.tolist())) for x in pair])[1:]


def group_digests(aligned: DataFrame) -> DataFrame:
    """``aligned`` texts with their groups as counts and a digest: thin rows, to be stored for ``link_strengths``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[x.values.to_numpy() for x in batch[name]] for name in ("ids_a", "ids_b", "sizes_a", "sizes_b")]
            texts = [groups_text(*own) for own in zip(*parts, strict=True)]
            counts = [pa.array(map(len, own), pa.int64()) for own in parts[:3]]
            digests = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], *counts, pa.array(digests, pa.string()), batch["pairs"], batch["links"]],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "links"])

    return aligned.mapInArrow(digest, "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
                                      "pairs array<long>, links array<int>")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, place = np.unique(batch["pairs"].flatten().to_numpy(), return_inverse=True)
        count = np.bincount(place, batch["links"].flatten().to_numpy(), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(count)], ["pair", "count"])


def pair_counts(texts: DataFrame) -> DataFrame:
    """For each ``pair`` of linked ids, its ``count`` of links in all ``texts``, and whether no other A id links ``best`` with the B id."""
    totals = texts.select("pairs", "links").mapInArrow(_counted, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    same_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << ID_BITS) - 1))
    return totals.withColumn("best", F.col("count") == F.max("count").over(same_b))


def _common_counts(counts: DataFrame) -> tuple[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The most frequent pairs, ``COMMON`` at most, as sorted arrays, and the count from which a pair is one of them."""
    power = F.floor(F.log2("count")).cast("int")
    sizes = {x.power: x.pairs for x in counts.groupBy(power.alias("power")).agg(F.count("*").alias("pairs")).collect()}
    least, held = 63, 0
    while least and held + sizes.get(least - 1, 0) <= COMMON:
        least -= 1
        held += sizes.get(least, 0)
    common = counts.where(F.col("count") >= 2**least).toArrow().combine_chunks().sort_by("pair") if held else None
    columns = [common[x].to_numpy() for x in ("pair", "count", "best")] if held else [np.zeros(0, x) for x in (np.int64, np.int64, bool)]
    return least, tuple(columns)


def link_strengths(texts: DataFrame) -> DataFrame:
    """``texts`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``pairs`` and ``links``.

    ``n_best`` counts a text's links whose pair of ids is linked as often in all
    texts as any with that B id; ``count_sum`` sums those counts over its links.
    ``texts`` needs a distinct ``row`` and is read several times, so store it
    first. Counts of frequent pairs are looked up in each task; rows join the
    others by a shuffle, however many there are.
    """
    counts = settled(pair_counts(texts))
    least, common = _common_counts(counts)
    table = texts.sparkSession.sparkContext.broadcast(common)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = table.value
        for batch in batches:
            sizes = batch["pairs"].value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(batch)), sizes)
            pairs, links = batch["pairs"].flatten().to_numpy(), batch["links"].flatten().to_numpy().astype(np.int64)
            place = np.searchsorted(known, pairs)
            found = place < len(known)
            found[found] = known[place[found]] == pairs[found]
            place, own, times = place[found], owner[found], links[found]
            sums = np.zeros((3, len(batch)), np.int64)
            np.add.at(sums[0], owner, links)
            np.add.at(sums[1], own, times * best[place])
            np.add.at(sums[2], own, times * count[place])
            rare = np.bincount(owner[~found], minlength=len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], *map(pa.array, sums), lists(pairs[~found], rare), lists(links[~found].astype(np.int32), rare)],
                ["row", "n_links", "n_best", "count_sum", "pairs", "links"])

    looked = texts.select("row", "pairs", "links").mapInArrow(
        look_up, "row long, n_links long, n_best long, count_sum long, pairs array<long>, links array<int>")
    rare = looked.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("x")).select("row", F.col("x.pairs").alias("pair"), "x.links")
    rare = (rare.join(counts.where(F.col("count") < 2**least), "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("rare_best"),
                 F.sum(F.col("links") * F.col("count")).alias("rare_sum")))
    strengths = looked.drop("pairs", "links").join(rare, "row", "left").select(
        "row", "n_links", (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"))
    return texts.drop("pairs", "links").join(strengths, "row")
