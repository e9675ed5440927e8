"""Language model scoring by logistic mixing of hashed-context bit predictors.

A text is the sequence of its words, each followed by a space, and one end
sign. Every bit of every byte is predicted from several contexts: none, the last
one to four bytes, and all of the word so far. For a word's first byte, these
reach back across the space into the word before, so a score depends on the
order of the words. A context, hashed into a table of fixed size, holds how
often a 0 and a 1 followed in training.
The predictions are combined in the logistic domain by weights that are chosen
by how far the known contexts reach, learned online over the training words, and
the result is refined by how often such predictions came true.

So a text's bits are those of its parts: of each word after its first byte, and
of each joint, a first byte after the end of the word before. They are computed
once per distinct part of the corpus, and documents look up their parts: common
ones in a table of bounded size that every task has, all others by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tables import lists, settled
from aerolake.llm.words import STEP, spaced_words

#: Contexts: the last 0 to 4 bytes, and the whole word so far or, in a joint, the last ``TAIL`` bytes of the word before.
CONTEXTS, TAIL = 6, 4
#: Binary logarithm of the table size per context, pieces the tables are summed in, and tasks summed up together first.
SLOT_BITS, PIECES, TEAM = 20, 384, 64
#: Common parts that each task knows without a join.
COMMON = 200_000
END = b"\n"
STEPS = 8
GATES, LEVELS, RATE = CONTEXTS * STEPS, 33, 0.2
WORDS_AT_ONCE = 4000


@dataclass
class Mixer:
    """Counts of zeros and ones by slot, weights by gate, and refined probabilities by gate and level."""

    counts: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def bits(self, parts: list[bytes]) -> np.ndarray:
        """Code length of each part in bits."""
        data, owner, keys = context_keys(parts)
        total = np.zeros(len(data))
        for node, bit in bit_path(data):
            inputs, gate = self.inputs(slots(keys, node))
            mixed = squash((inputs * self.weights.T.astype(np.float32)[:, gate]).sum(axis=0))
            chance = (mixed + self.refined[gate, level(mixed)]) / 2
            total -= np.log2(np.where(bit, chance, 1 - chance))
        return np.bincount(owner, total, len(parts))

    def inputs(self, places: np.ndarray, bit: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Stretched predictions and the gate. With ``bit``, the occurrence at hand is left out of the counts."""
        zeros, ones = self.counts[0].take(places), self.counts[1].take(places)
        if bit is not None:
            zeros, ones = (np.maximum(x - own.astype(np.float32), 0) for x, own in ((zeros, ~bit), (ones, bit)))
        known = zeros + ones
        reach = CONTEXTS - 1 - (known[::-1] > 0).argmax(axis=0)
        seen = known[reach, np.arange(known.shape[1])]
        gate = reach * STEPS + np.minimum(np.log2(seen + 1) / 2, STEPS - 1).astype(np.int64)
        return np.log((ones + np.float32(0.2)) / (zeros + np.float32(0.2))), gate


def squash(x: np.ndarray) -> np.ndarray:
    return np.clip(1 / (1 + np.exp(-np.clip(x, -20, 20))), 1e-5, 1 - 1e-5)


def level(chance: np.ndarray) -> np.ndarray:
    """The step of the logistic scale that a probability falls on."""
    return np.clip(np.rint(np.log(chance / (1 - chance)) * 1.5) + LEVELS // 2, 0, LEVELS - 1).astype(np.int64)


def joints(words: list[bytes]) -> list[bytes]:
    """The first byte of each word after the end of the word before and a space, which tells joints from words."""
    return [before[-TAIL:] + b" " + word[:1] for before, word in zip(chain([b""], words), words, strict=False)]


def context_keys(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes that parts stand for, the part of each byte, and its hashed contexts.

    Words stand for what follows their first byte, a space included; joints for their last byte.
    """
    given = np.array([len(x) - 1 if b" " in x else 1 for x in parts])
    parts = [x if x == END or b" " in x else x + b" " for x in parts]
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
    sizes = np.array([len(x) for x in parts])
    owner, starts = np.repeat(np.arange(len(parts)), sizes), np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - starts[owner]
    keys, recent = np.zeros((CONTEXTS, len(data)), np.uint64), np.zeros(len(data), np.uint64)
    for back in range(1, CONTEXTS - 1):
        before = np.zeros(len(data), np.uint64)
        before[back:] = data[:-back]
        recent = recent << np.uint64(8) | np.where(place >= back, before, 0)
        keys[back] = recent + np.uint64(1)
    powers = np.cumprod(np.full(int(sizes.max()), STEP | np.uint64(1)))
    sums = np.cumsum(data * powers[place])
    sums = np.r_[np.uint64(0), sums[:-1]]
    keys[-1] = sums - sums[starts][owner] + place.astype(np.uint64)
    coded = place >= given[owner]
    keys = (keys[:, coded] + np.arange(CONTEXTS, dtype=np.uint64)[:, None]) * STEP
    return data[coded].astype(np.int64), owner[coded], keys ^ (keys >> np.uint64(31))


def bit_path(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the 8 bits of each byte: the bits before it, led by a 1, and the bit itself."""
    for at in range(7, -1, -1):
        yield (data | 256) >> (at + 1), (data >> at & 1).astype(bool)


def slots(keys: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Places in the flat table of all contexts."""
    mixed = (keys + node.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64) + (np.arange(CONTEXTS) << SLOT_BITS)[:, None]


def count_words(docs: DataFrame) -> DataFrame:
    """All words and joints with their counts in the rows of ``docs`` (``text``, ``learn``) to learn from.

    Returns ``word``, ``joint`` (whether it is one) and ``n``, 0 if only other rows have it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text, learn in zip(batch["text"].to_pylist(), batch["learn"].to_pylist(), strict=True):
                own = [*spaced_words(text), END]
                for parts in (own, joints(own)):
                    found.update(parts if learn else dict.fromkeys(parts, 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.array([b" " in x for x in found], pa.bool_()),
                 pa.array(found.values(), pa.int64())], ["word", "joint", "n"])

    return (docs.select(F.col("text").cast("binary").alias("text"), "learn")
            .mapInArrow(count, "word binary, joint boolean, n long").groupBy("word", "joint").agg(F.sum("n").alias("n")))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, WORDS_AT_ONCE):
            part = batch.slice(start, WORDS_AT_ONCE)
            yield part["word"].to_pylist(), part["n"].to_numpy()


def train_mixer(words: DataFrame) -> Mixer:
    """A mixer from counted words and joints (``word``, ``n``). What reaches the driver has a fixed size."""
    size = CONTEXTS << SLOT_BITS
    width = size // PIECES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * size, np.float32)
        for own, n in _batches(batches):
            data, owner, keys = context_keys(own)
            for node, bit in bit_path(data):
                np.add.at(counts, (slots(keys, node) + size * bit).ravel(), np.tile(n[owner].astype(np.float32), CONTEXTS))
        for piece in range(2 * PIECES):
            part = counts[piece * width:(piece + 1) * width]
            where = np.flatnonzero(part)
            if len(where):
                yield pa.RecordBatch.from_arrays([pa.array([piece]), lists(where.astype(np.int32), np.array([len(where)])),
                                                  lists(part[where], np.array([len(where)]))], ["piece", "slots", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        where, counts = (rows[x].combine_chunks().flatten().to_numpy() for x in ("slots", "counts"))
        total = np.bincount(where, counts, width).astype(np.float32)
        where = np.flatnonzero(total)
        return pa.table({"piece": rows["piece"][:1], "slots": lists(where.astype(np.int32), np.array([len(where)])),
                         "counts": lists(total[where], np.array([len(where)]))})

    def packed(rows: pa.Table) -> pa.Table:
        """All counts of a piece as bytes, which reach the driver as they are."""
        where, counts = (add(rows)[x].combine_chunks().flatten().to_numpy() for x in ("slots", "counts"))
        total = np.zeros(width, np.float32)
        total[where] = counts
        return pa.table({"piece": rows["piece"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    words = words.where("n > 0")
    # Tasks are summed up in teams first, so no task reads what all others sent.
    piece = "piece long, slots array<int>, counts array<float>"
    summed = (words.mapInArrow(count, piece).withColumn("team", F.floor(F.spark_partition_id() / TEAM))
              .groupBy("piece", "team").applyInArrow(add, piece)
              .groupBy("piece").applyInArrow(packed, "piece long, counts binary"))
    counts = np.zeros((2 * PIECES, width), np.float32)
    for row in summed.toLocalIterator():
        counts[row.piece] = np.frombuffer(row.counts, np.float32)
    start = np.tile(np.linspace(0, 0.5, CONTEXTS), (GATES, 1))
    mixer = Mixer(counts.reshape(2, size), start, np.full((GATES, LEVELS), 0.5))
    shared = words.sparkSession.sparkContext.broadcast(mixer)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, weights = shared.value, start.copy()
        seen, true, mass = np.zeros((GATES, LEVELS)), np.zeros((GATES, LEVELS)), np.zeros(GATES)
        for own, n in _batches(batches):
            data, owner, keys = context_keys(own)
            times = n[owner].astype(float)
            for node, bit in bit_path(data):
                inputs, gate = model.inputs(slots(keys, node), bit)
                chance = squash((inputs * weights.T.astype(np.float32)[:, gate]).sum(axis=0))
                own_mass = np.bincount(gate, times, GATES)
                error = times * (bit - chance) / own_mass[gate]
                weights += RATE * np.stack([np.bincount(gate, error * x, GATES) for x in inputs], axis=1)
                mass += own_mass
                place = gate * LEVELS + level(chance)
                seen += np.bincount(place, times, GATES * LEVELS).reshape(seen.shape)
                true += np.bincount(place, times * bit, GATES * LEVELS).reshape(seen.shape)
        yield pa.RecordBatch.from_pandas(pd.DataFrame({
            "gate": range(GATES), "mass": mass, "weights": list(weights), "seen": list(seen), "true": list(true)}))

    learned = words.mapInArrow(learn, "gate long, mass double, weights array<double>, seen array<double>, true array<double>")
    add_up = [F.sum(F.col("weights")[i] * F.col("mass")) for i in range(CONTEXTS)] + [
        F.sum(F.col(x)[i]) for x in ("seen", "true") for i in range(LEVELS)]
    for gate, mass, *sums in learned.groupBy("gate").agg(F.sum("mass"), *add_up).collect():
        seen, true = np.array(sums[CONTEXTS:]).reshape(2, LEVELS)
        if mass:
            mixer.weights[gate] = np.array(sums[:CONTEXTS]) / mass
        usual = squash((np.arange(LEVELS) - LEVELS // 2) / 1.5)
        mixer.refined[gate] = np.clip((true + 20 * usual) / (seen + 20), 1e-5, 1 - 1e-5)
    shared.unpersist()
    return mixer


def _least_common(words: DataFrame) -> float:
    """A count that at most ``COMMON`` words reach, a step of a quarter in the binary logarithm."""
    steps = (words.where("n > 0").groupBy(F.ceil(4 * F.log2("n")).alias("step")).count().orderBy(F.desc("step"))).collect()
    total, least = 0, float("inf")
    for step, count in steps:
        total += count
        if total > COMMON:
            break
        least = 2 ** ((step - 1) / 4) + 1e-9
    return least


def text_scores(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id``, ``text``, ``learn``) under two models.

    Both learn from the rows with ``learn``. Words lie between ASCII white
    space, with A-Z in lower case; one end sign follows them. Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (word counts with one added to each) and ``score`` (context
    mixing; minus its bits times log10(2)), and ``bits_per_byte`` of the words
    with a space after each. Null and empty texts have only the end sign.
    ``doc_id`` may be null or repeated; other columns are ignored. Without rows to learn
    from every bit is an even choice or close to it.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"), "learn")
    words = settled(count_words(docs))
    tokens, known = words.where("not joint").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    shared = docs.sparkSession.sparkContext.broadcast(train_mixer(words))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, n in _batches(batches):
            word = np.array([b" " not in x for x in own])
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.binary()), pa.array(word & (n > 0)).cast(pa.int64()),
                 pa.array(np.where(word, np.log10((n + 1) / (tokens + known + 1)), 0)), pa.array(shared.value.bits(own)), pa.array(n)],
                ["word", "known", "base", "bits", "n"])

    rated = settled(words.mapInArrow(rate, "word binary, known long, base double, bits double, n long"))
    common = rated.where(F.col("n") >= _least_common(rated)).toPandas()
    table = docs.sparkSession.sparkContext.broadcast(
        (list(common["word"]), common[["known", "base", "bits"]].to_numpy(float)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, values = table.value
        places, values = {bytes(x): i for i, x in enumerate(names)}, np.r_[values, np.zeros((1, 3))]
        for batch in batches:
            sums, sizes, lengths, others = [], [], [], []
            for text in batch["text"].to_pylist():
                own = [*spaced_words(text), END]
                sizes.append(len(own))
                lengths.append(sum(map(len, own)) + len(own) - 1)
                own += joints(own)
                found = np.fromiter(map(places.get, own, repeat(len(names))), np.int64, len(own))
                sums.append(values[found].sum(axis=0))
                others.append([own[i] for i in np.flatnonzero(found == len(names))])
            sums = np.array(sums).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(lengths, pa.int64()), *map(pa.array, sums.T),
                 pa.array(others, pa.list_(pa.binary()))],
                ["doc_id", "n_tokens", "bytes", "known", "base", "bits", "others"])

    parts = settled(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        look_up, "doc_id long, n_tokens long, bytes long, known double, base double, bits double, others array<binary>")
        .withColumn("row_id", F.monotonically_increasing_id()))
    rare = (parts.select("row_id", F.explode("others").alias("word")).join(rated.drop("n"), "word").groupBy("row_id")
            .agg(*(F.sum(x).alias(f"rare_{x}") for x in ("known", "base", "bits"))))
    both = {x: F.col(x) + F.coalesce(f"rare_{x}", F.lit(0)) for x in ("known", "base", "bits")}
    return parts.join(rare, "row_id", "left").select(
        "doc_id", "n_tokens", both["known"].cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        both["base"].alias("base_score"), (-both["bits"] * float(np.log10(2))).alias("score"),
        (both["bits"] / F.col("bytes")).alias("bits_per_byte"))
