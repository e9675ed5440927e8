"""Mine hard negatives: rows of other labels that score just below an anchor's best partners.

Vectors are rotated and stored as one-bit codes with each code's alignment to
its vector; what one code leaves over is coded again. Bit counts estimate the
score of an anchor and a row, and by the Cauchy-Schwarz inequality the part that
no code covers bounds the error. Only rows whose interval reaches the scores
still wanted are scored in whole numbers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.tables import lists, settled
from aerolake.session import work_dir

#: Anchors that are compared with all rows in one pass, and rows and pairs that a task compares at once.
ANCHORS, ROWS, PAIRS = 4096, 256, 2**16
#: One-bit codes of each vector, and bits of an anchor's components in the estimates.
CODES, PLANES = 4, 8

CODED = "id long, label long, anchor boolean, vector array<long>, codes array<long>, alignments array<double>, rest double, length double"


def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random rotation, which spreads each vector's length evenly over the components."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    padded[:, :bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def coded_vectors(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes of each vector (rows, codes, words), their alignments, and the length of what no code covers."""
    rest = vectors @ turn
    codes, alignments = [], []
    for _ in range(CODES):
        signs = np.where(rest >= 0, 1.0, -1.0) / np.sqrt(rest.shape[1])
        codes.append(_packed(rest >= 0))
        alignments.append((rest * signs).sum(axis=1))
        rest = rest - alignments[-1][:, None] * signs
    return np.stack(codes, axis=1), np.stack(alignments, axis=1), np.linalg.norm(rest, axis=1)


class Anchors:
    """Vectors that all rows are compared with, prepared for bit counts."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, turn: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        turned = vectors @ turn
        self.low = turned.min(axis=1)
        self.step = np.maximum((turned.max(axis=1) - self.low) / (2**PLANES - 1), 1e-12)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [_packed((levels >> at & 1).astype(bool)) for at in range(PLANES)]
        rounded = self.low[:, None] + self.step[:, None] * levels
        self.sum, self.length = rounded.sum(axis=1), np.linalg.norm(rounded, axis=1)
        self.error = np.linalg.norm(turned - rounded, axis=1)
        self.size = turned.shape[1]

    def intervals(self, codes: np.ndarray, alignments: np.ndarray, rest: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that each anchor (row) and vector (column) can have."""
        estimate = np.zeros((len(self.ids), len(codes)))
        for at in range(CODES):
            code = codes[:, at]
            ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
            weighted = np.zeros(estimate.shape, np.int64)
            for bit, plane in enumerate(self.planes):
                for word in range(code.shape[1]):
                    weighted += np.bitwise_count(plane[:, word, None] & code[:, word]).astype(np.int64) << bit
            along = (2 * (self.low[:, None] * ones + self.step[:, None] * weighted) - self.sum[:, None]) / np.sqrt(self.size)
            estimate += along * alignments[:, at]
        across = np.sqrt(np.maximum(self.length[:, None] ** 2 - along**2, 0))
        margin = across * rest + (self.error + 1e-9 * self.length)[:, None] * lengths + 1e-6
        return estimate - margin, estimate + margin


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; components that a list lacks are 0."""
    sizes = column.value_lengths().to_numpy()
    matrix = np.zeros((len(column), width), column.type.value_type.to_pandas_dtype())
    matrix[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = \
        column.flatten().to_numpy()
    return matrix


class Best:
    """The ``count`` highest scores of each anchor in each of its score ranges, ties by smaller id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, count: int):
        self.low, self.high, self.count = low, high, count
        self.least = low.copy()
        self.place, self.score, self.id = np.zeros((3, 0), np.int64)

    def wanted(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether a score between ``low`` and ``high`` can still enter any range."""
        found = np.zeros(low.shape, bool)
        for least, most in zip(self.least.T, self.high.T, strict=True):
            found |= (high >= least[:, None]) & (low <= most[:, None])
        return found

    def add(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        pair, place = np.nonzero((score[:, None] >= self.least[anchor]) & (score[:, None] <= self.high[anchor]))
        place = np.concatenate([self.place, anchor[pair] * self.low.shape[1] + place])
        score, ids = np.concatenate([self.score, score[pair]]), np.concatenate([self.id, ids[pair]])
        order = np.lexsort((ids, -score, place))
        place = place[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        order = order[rank < self.count]
        self.place, self.score, self.id = place[rank < self.count], score[order], ids[order]
        full = rank == self.count - 1
        self.least.ravel()[place[full]] = self.score[np.searchsorted(self.place, place[full]) + self.count - 1]


def _scored(coded: DataFrame, anchors: Anchors, low: np.ndarray, high: np.ndarray, count: int, same_label: bool) -> DataFrame:
    """``place`` (anchor, then range), ``id`` and ``score`` of the ``count`` best rows in each score range, in every task."""
    shared = coded.sparkSession.sparkContext.broadcast((anchors, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high = shared.value
        best, width = Best(low, high, count), anchors.vectors.shape[1]
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = batch.slice(start, ROWS)
                ids, labels, rest, lengths = (rows[x].to_numpy() for x in ("id", "label", "rest", "length"))
                codes = rows["codes"].flatten().to_numpy().view(np.uint64).reshape(len(rows), CODES, -1)
                alignments = rows["alignments"].flatten().to_numpy().reshape(len(rows), CODES)
                near = best.wanted(*anchors.intervals(codes, alignments, rest, lengths))
                near &= (anchors.labels[:, None] == labels) == same_label
                near &= anchors.ids[:, None] != ids
                vectors = _matrix(rows["vector"], width)
                anchor, row = np.nonzero(near)
                for at in range(0, len(anchor), PAIRS):
                    a, r = anchor[at:at + PAIRS], row[at:at + PAIRS]
                    best.add(a, np.einsum("ij,ij->i", anchors.vectors[a], vectors[r]), ids[r])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.place, best.id, best.score)], ["place", "id", "score"])

    found = coded.mapInArrow(search, "place long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def _coded(vectors: DataFrame, turn: np.ndarray) -> DataFrame:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch["vector"], len(turn))
            codes, alignments, rest = coded_vectors(matrix, turn)
            flat = codes.reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays(
                [*(batch[x] for x in ("id", "label", "anchor", "vector")),
                 lists(flat.view(np.int64).ravel(), np.full(len(batch), flat.shape[1])),
                 lists(alignments.ravel(), np.full(len(batch), CODES)), pa.array(rest),
                 pa.array(np.linalg.norm(matrix.astype(float), axis=1))],
                ["id", "label", "anchor", "vector", "codes", "alignments", "rest", "length"])

    return vectors.mapInArrow(code, CODED)


def hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """The hard negatives of each anchor and each of its positives.

    ``vectors`` has ``id``, ``label``, ``anchor`` (boolean) and ``vector``, a list of
    whole numbers. A score is the inner product of two vectors; higher ones come
    first, ties by smaller id. An anchor's positives are its best ``positives``
    other rows of the same label. For each of them, its negatives are the best
    ``negatives`` rows of other labels that score from ``least`` to ``most`` percent of
    it. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``, fewer rows where fewer qualify.

    Rows with a null id, label or vector, or a null component, take no part;
    a null ``anchor`` is no anchor. Components that a shorter vector lacks are 0.
    Rows that share an id are scored one by one, but are never an anchor's
    partners under its own id; of anchors that share one, the lowest by label
    and vector counts. An empty table gives no rows. Scores must fit 64 bits.
    Anchors take turns in blocks of bounded size, each compared with all rows.
    """
    spark = vectors.sparkSession
    vectors = (vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.coalesce("anchor", F.lit(False)).alias("anchor"),
                              F.col("vector").cast("array<long>"))
               .where("id is not null and label is not null and vector is not null and forall(vector, x -> x is not null)"))
    width = max(vectors.agg(F.max(F.size("vector"))).first()[0] or 1, 1)
    turn = rotation(width)
    coded = settled(_coded(vectors, turn))
    blocks = -(-coded.where("anchor").count() // ANCHORS)
    path = work_dir(spark, "hard-negatives")
    result = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    spark.createDataFrame([], result).write.parquet(path)
    for block in range(blocks):
        own = coded.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block))
        own = own.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("x")).select("id", "x.*").toArrow().combine_chunks()
        if not len(own):
            continue
        anchors = Anchors(own["id"].to_numpy(), own["label"].to_numpy(), _matrix(own["vector"].combine_chunks(), width), turn)
        whole = np.full((len(own), 1), 2**62)
        partners = _scored(coded, anchors, -whole, whole, positives, same_label=True).toArrow()
        place = partners["place"].to_numpy() * positives + partners["rank"].to_numpy() - 1
        score, partner = np.zeros((2, len(own) * positives), np.int64)
        score[place], partner[place] = partners["score"].to_numpy(), partners["id"].to_numpy()
        low, high = -(-score * least // 100), score * most // 100
        missing = np.ones(len(score), bool)
        missing[place] = False
        low[missing], high[missing] = 1, 0
        found = _scored(coded, anchors, low.reshape(-1, positives), high.reshape(-1, positives), negatives, same_label=False)
        ranges = spark.createDataFrame(pa.table({"place": np.arange(len(score)), "anchor_id": np.repeat(anchors.ids, positives),
                                                 "positive_id": partner, "positive_score": score}))
        (found.join(ranges, "place")
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score"))
         .write.mode("append").parquet(path))
    return spark.read.schema(result).parquet(path)
