"""Verify candidate sets from an inverted index and merge them into components.

First, every member of an index list is compared with the list's lightest one,
the one with the fewest tokens of its own, and the links found are merged. In
lists that still hold several components, only members of different components
are candidates, and only if their counts of tokens by hash class leave room for
the overlap that a link needs. So a group of thousands of near copies never
turns into all of its pairs, and no link between two components is missed.

Sets with a short stored form travel whole to where their list is searched, and
only links that join two components leave it, fewer than the list has members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.components import connected_components
from aerolake.llm.tables import lists, settled

#: Hash classes by which the tokens of a set are counted, and members of a list compared in one block.
PROFILE, BLOCK = 64, 1000
#: Tokens of whole sets compared in one block, and bits of the outline that rules most pairs out.
BLOCK_TOKENS, OUTLINE = 200_000, 512

#: Turns a column of sets as they are stored into all their distinct tokens, set after set, and the size of each.
Sets = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def token_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sets stored as lists of tokens."""
    return column.flatten().to_numpy(), column.value_lengths().to_numpy()


def merge_similar(index: DataFrame, nodes: DataFrame, percent: int, sets: Sets | None = None) -> DataFrame:
    """``node`` and ``component`` of sets linked by a Jaccard similarity of ``percent`` or more.

    ``index`` (``signature``, ``node``, ``n``, ``own``) lists candidates by
    signature; ``nodes`` (``node``, ``n``, ``tokens``) has each set's size and
    the hashed tokens that it can share. ``own`` is how many it can't. Both
    are read several times and should be stored. ``tokens`` may have a shorter
    form that ``sets`` turns into tokens where they are compared. Components'
    smallest nodes and sets without a link aren't listed.
    """
    hubs = index.groupBy("signature").agg(F.min(F.struct("own", "node", "n")).alias("hub"), F.count("*").alias("members"))
    stars = (index.join(hubs.where("members > 1"), "signature")
             .select(F.col("hub.node").alias("a"), F.col("node").alias("b"), F.col("hub.n").alias("n_a"),
                     F.col("n").alias("n_b")))
    links = settled(_linked(stars, nodes, percent, sets))
    merged = connected_components(links)
    if sets:
        return connected_components(links.unionByName(_links_across(index, merged, nodes, percent, sets)))
    rest = settled(_candidates_across(index, merged, nodes, percent))
    return connected_components(links.unionByName(_linked(rest, nodes, percent, sets)))


def _links_across(index: DataFrame, merged: DataFrame, nodes: DataFrame, percent: int, sets: Sets) -> DataFrame:
    """Links that join components, from lists with several of them. Both members of a list of two are compared already."""
    size = F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_TOKENS)
    blocks = _blocks(index, merged, nodes, size, least=3)
    return blocks.mapInArrow(lambda batches: _joining(batches, percent, sets), "a long, b long")


def _candidates_across(index: DataFrame, merged: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs from lists with several components that their token profiles don't rule out."""
    profiles = nodes.mapInArrow(lambda batches: _profiles(batches, token_lists), "node long, n long, profile array<int>")
    return _blocks(index, merged, profiles, F.count("*") / BLOCK).mapInArrow(
        lambda batches: _possible(batches, percent), "a long, b long, n_a long, n_b long").distinct()


def _blocks(index: DataFrame, merged: DataFrame, contents: DataFrame, size: Column, least: int = 2) -> DataFrame:
    """``members`` of the lists with several components and ``least`` members or more, with their ``contents``.

    A list of more than one block by its ``size`` is cut, and each pair of blocks is searched on its own.
    """
    placed = index.join(merged, "node", "left").select("signature", "node", "n", F.coalesce("component", "node").alias("component"))
    mixed = (placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                             F.count("*").alias("members"), F.ceil(size).alias("blocks"))
             .where((F.col("low") != F.col("high")) & (F.col("members") >= least)).select("signature", "blocks"))
    own, other = F.pmod(F.xxhash64("node"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (placed.drop("n").join(mixed, "signature").withColumns({"own": own}).withColumn("other", other)
            .join(contents, "node")
            .groupBy("signature", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .agg(F.collect_list(F.struct("node", "component", *contents.columns[1:])).alias("members")).select("members"))


def _profiles(batches: Iterator[pa.RecordBatch], sets: Sets) -> Iterator[pa.RecordBatch]:
    """How many tokens of each set fall into each of ``PROFILE`` hash classes."""
    for batch in batches:
        if len(batch):
            tokens, sizes = sets(batch["tokens"])
            classes = np.repeat(np.arange(len(sizes)) * PROFILE, sizes) + (tokens >> 6) % PROFILE
            counts = np.bincount(classes, minlength=len(sizes) * PROFILE).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["node"], batch["n"], lists(counts, np.full(len(sizes), PROFILE))],
                                             ["node", "n", "profile"])


def _possible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of different components whose overlap can be large enough, judged by their profiles."""
    for batch in batches:
        for members in batch["members"]:
            node, component, n, profile = (members.values.field(i) for i in range(4))
            node, component, n = node.to_numpy(), component.to_numpy(), n.to_numpy()
            profile = profile.flatten().to_numpy().reshape(-1, PROFILE)
            names, counts = np.unique(component, return_counts=True)
            minor = np.flatnonzero(component != names[counts.argmax()])
            room = np.zeros((len(minor), len(node)), np.int64)
            for column in profile.T:
                room += np.minimum.outer(column[minor], column)
            a, b = np.nonzero((room * 100 >= (n[minor][:, None] + n - room) * percent)
                              & (component[minor][:, None] != component))
            a = minor[a]
            turned = node[a] > node[b]
            a, b = np.where(turned, b, a), np.where(turned, a, b)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (node[a], node[b], n[a], n[b])],
                                             ["a", "b", "n_a", "n_b"])


def _joining(batches: Iterator[pa.RecordBatch], percent: int, sets: Sets) -> Iterator[pa.RecordBatch]:
    """Links between members of one list that are in different components, each of which joins two of them."""
    for batch in batches:
        members = batch["members"]
        lengths = members.value_lengths().to_numpy()
        tokens = np.add.reduceat(members.flatten().field("n").to_numpy(), np.cumsum(lengths) - lengths) if len(batch) else lengths
        pack = np.maximum(np.cumsum(lengths) // BLOCK, np.cumsum(tokens) // BLOCK_TOKENS)
        for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(pack)) + 1):
            if len(rows):
                own = members.slice(rows[0], len(rows)).flatten()
                node, component, n = (own.field(x).to_numpy() for x in ("node", "component", "n"))
                links = _joining_links(np.repeat(rows, lengths[rows]), component.copy(), n, *sets(own.field("tokens")), percent)
                a, b = np.array(links, np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])


def _joining_links(place: np.ndarray, component: np.ndarray, n: np.ndarray, tokens: np.ndarray, sizes: np.ndarray,
                   percent: int) -> list[tuple[int, int]]:
    """Joining links of members that lie list after list (``place``).

    Each bit of an outline that only the first of two sets has stands for a token
    that the other lacks. Pairs which that doesn't rule out are compared by all tokens.
    """
    owner = np.repeat(np.arange(len(n)), sizes)
    _, number, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = counts > 1
    outline = _bits(owner, tokens % OUTLINE, len(n), OUTLINE)
    whole = _bits(owner[shared[number]], (np.cumsum(shared) - 1)[number[shared[number]]], len(n), int(shared.sum()))
    links = []
    for gap in range(1, int(np.unique(place, return_counts=True)[1].max())):
        a = np.flatnonzero((place[gap:] == place[:-gap]) & (component[gap:] != component[:-gap]))
        b = a + gap
        least = -(-(n[a] + n[b]) * percent // (100 + percent))
        missing = np.bitwise_count(outline[a] & ~outline[b]).sum(axis=1, dtype=np.int64)
        fits = np.minimum(n[a] - missing, n[b]) >= least
        a, b, least = a[fits], b[fits], least[fits]
        alike = np.bitwise_count(whole[a] & whole[b]).sum(axis=1, dtype=np.int64) >= least
        for x, y in zip(a[alike].tolist(), b[alike].tolist(), strict=True):
            if component[x] != component[y]:
                links.append((x, y))
                component[component == component[y]] = component[x]
    return links


def _bits(rows: np.ndarray, columns: np.ndarray, height: int, width: int) -> np.ndarray:
    """One row of 64-bit words per set, with a bit for each of its columns."""
    words = np.zeros((height, width // 64 + 1), np.uint64)
    np.bitwise_or.at(words, (rows, columns >> 6), np.uint64(1) << (columns & 63).astype(np.uint64))
    return words


def _linked(pairs: DataFrame, nodes: DataFrame, percent: int, sets: Sets | None) -> DataFrame:
    """The candidate pairs whose whole sets are similar enough."""
    pairs = pairs.where((F.col("a") != F.col("b")) & (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent))
    pairs = pairs.distinct()
    both = (pairs.join(nodes.select(F.col("node").alias("b"), F.col("tokens").alias("tokens_b")), "b")
            .join(nodes.select(F.col("node").alias("a"), F.col("tokens").alias("tokens_a")), "a"))
    if sets is None:
        both = both.withColumn("common", F.size(F.array_intersect("tokens_a", "tokens_b")))
    else:
        both = both.mapInArrow(lambda batches: _compared(batches, sets), "a long, b long, n_a long, n_b long, common long")
    return both.where("common * 100 >= (n_a + n_b - common) * " + str(percent)).select("a", "b")


def _compared(batches: Iterator[pa.RecordBatch], sets: Sets) -> Iterator[pa.RecordBatch]:
    """How many tokens the two sets of each pair share."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            pairs = batch.slice(start, BLOCK)
            both = []
            for side in ("tokens_a", "tokens_b"):
                tokens, sizes = sets(pairs[side])
                both.append(np.repeat(np.arange(len(pairs)) << 32, sizes) | tokens.astype(np.uint32))
            shared = np.intersect1d(*both, assume_unique=True) >> 32
            yield pa.RecordBatch.from_arrays([*(pairs[x] for x in ("a", "b", "n_a", "n_b")),
                                              pa.array(np.bincount(shared, minlength=len(pairs)))],
                                             ["a", "b", "n_a", "n_b", "common"])
