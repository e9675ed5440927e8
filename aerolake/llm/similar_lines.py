"""Drop lines that repeat across documents, also if they differ a little.

A line is the set of its character windows. MinHash signatures are cut into
bands, and lines that agree in one band are candidates; their whole sets are
compared exactly. Lines linked by enough similarity form a component, found by
distributed union-find, of which the first line stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.set_links import merge_similar
from aerolake.llm.tables import id_and_bytes, id_and_text, packed
from aerolake.llm.words import STEP, distinct

#: Bytes per window, bands, and hashes per band. Two lines of similarity 0.8 meet in a band with a chance of 0.9998.
WINDOW, BANDS, ROWS = 5, 16, 4
#: Bits of the table that tells which lines have candidates: 16 MB whatever the input. The fuller it is, the more
#: lines without one are sent along, to be dropped by a join.
SLOTS, PER_ROW = 2**27, 2**15
FACTORS = (np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * STEP >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def text_lines(text: bytes | None) -> list[bytes]:
    """Lines with A-Z in lower case and white space runs as one space; blank ones are empty."""
    return [b" ".join(line.split()) for line in text.lower().split(b"\n")] if text else []


def line_key(line: bytes) -> int:
    return xxhash.xxh3_64_intdigest(line) - 2**63


def windows(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all character windows, line after line, and where each line starts. Short lines are one window."""
    padded = [line.ljust(WINDOW, b"\0") for line in lines]
    data = np.frombuffer(b"".join(padded) + b"\0" * WINDOW, np.uint8).astype(np.uint64)
    sizes = np.array([len(x) for x in padded])
    ends = np.cumsum(sizes)
    packed = data[:ends[-1]].copy()
    for at in range(1, WINDOW):
        packed = packed << np.uint64(8) | data[at:at + ends[-1]]
    whole = np.ones(ends[-1], bool)
    for at in range(1, WINDOW):
        whole[ends - at] = False
    mixed = packed[whole] * STEP
    mixed = (mixed ^ (mixed >> np.uint64(29))) * STEP
    return (mixed >> np.uint64(32)).astype(np.uint32), np.cumsum(sizes - WINDOW + 1) - (sizes - WINDOW + 1)


def band_keys(lines: list[bytes]) -> np.ndarray:
    """One row per line with the key of each band."""
    hashes, starts = windows(lines)
    keys = np.zeros((BANDS, len(lines)), np.uint64)
    for at, factor in enumerate(FACTORS):
        lowest = np.minimum.reduceat(hashes * factor, starts)
        keys[at // ROWS] = (keys[at // ROWS] + lowest) * STEP + np.uint64(at)
    return keys.T


def _new_lines(batch: pa.RecordBatch, seen: set[int]) -> dict[int, bytes]:
    """Lines that the task has not met yet, by key."""
    found = {}
    for text in batch["text"].to_pylist():
        for line in text_lines(text):
            if line and (key := line_key(line)) not in seen:
                seen.add(key)
                found[key] = line
    return found


def _parts(found: dict[int, bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """The lines in parts of about 200,000 characters, which the processor's cache holds."""
    keys, lines, size = [], [], 0
    for key, line in found.items():
        keys.append(key)
        lines.append(line)
        size += len(line)
        if size > 200_000:
            yield keys, lines
            keys, lines, size = [], [], 0
    if lines:
        yield keys, lines


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        for keys, lines in _parts(_new_lines(batch, seen)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(band_keys(lines).ravel().view(np.int64)), pa.array(np.repeat(np.array(keys, np.int64), BANDS))],
                ["signature", "node"])


def marked_slots(nodes: DataFrame) -> np.ndarray:
    """A bit for each of ``SLOTS`` remainders of line keys, set if one of ``nodes`` has it."""
    slot = F.pmod("node", F.lit(SLOTS)) + 1
    rows = nodes.groupBy(F.bitmap_bucket_number(slot).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    marked = np.zeros((SLOTS // PER_ROW, PER_ROW // 8), np.uint8)
    for row, bits in rows.toLocalIterator():
        marked[row - 1] = np.frombuffer(bits, np.uint8)
    return marked.ravel()


def _texts(batches: Iterator[pa.RecordBatch], marked: Broadcast) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        found = _new_lines(batch, seen)
        keys = np.array(list(found), np.int64)
        slots = keys % SLOTS
        wanted = keys[(marked.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)].tolist()
        yield pa.RecordBatch.from_arrays([pa.array(wanted, pa.int64()), pa.array([found[x] for x in wanted], pa.binary())],
                                         ["node", "tokens"])


def window_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct windows of lines, line after line, and how many each has."""
    tokens, sizes = [], []
    for _, lines in _parts(dict(enumerate(column.to_pylist()))):
        hashes, starts = windows(lines)
        owners = np.repeat(np.arange(len(lines)) << 32, np.diff(starts, append=len(hashes)))
        found = distinct(owners | hashes)
        tokens.append(found.astype(np.uint32).view(np.int32))
        sizes.append(np.bincount(found >> 32, minlength=len(lines)))
    return np.concatenate(tokens), np.concatenate(sizes)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(window_sets(batch["tokens"])[1]), batch["tokens"]],
                                             ["node", "n", "tokens"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [text_lines(x) for x in batch["text"].to_pylist()]
        rows = [(row, doc_id, at, line_key(line))
                for row, doc_id, own in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), lines, strict=True)
                for at, line in enumerate(own) if line]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows, strict=True) if rows else [[]] * 4)],
                                         ["row", "doc_id", "line", "node"])


def repeated_lines(docs: DataFrame, percent: int = 80, row: str | None = None) -> DataFrame:
    """Lines of ``docs`` (``doc_id``, ``text``) that repeat an earlier one.

    Returns ``doc_id``, ``line`` (its number from 0), and ``kept_doc_id`` and
    ``kept_line``, the first line by document and number of the component, and
    ``row``, which tells rows of ``docs`` apart if they share a ``doc_id`` or have
    none (these come first). It is the column that the argument ``row`` names, a
    whole number of its own for every row, or else a number given here.
    Lines are compared with A-Z in lower case and white space runs as one
    space, on windows of 5 bytes with a Jaccard similarity of ``percent`` or
    more. Blank lines never repeat; null texts have no lines. An empty table
    gives an empty result; other columns are ignored.
    """
    number = F.monotonically_increasing_id() if row is None else docs[row].cast("long")
    docs, numbered = id_and_bytes(docs), docs.select(number.alias("row"), *id_and_text(docs))
    alike = Window.partitionBy("signature")
    index = packed(docs.select("text").mapInArrow(_index, "signature long, node long")
                    .withColumns({"low": F.min("node").over(alike), "high": F.max("node").over(alike)})
                    .where("low <> high").select("signature", "node"))
    marked = docs.sparkSession.sparkContext.broadcast(marked_slots(index))
    texts = docs.select("text").mapInArrow(lambda batches: _texts(batches, marked), "node long, tokens binary")
    nodes = packed(texts.join(index.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
                    .mapInArrow(_sizes, "node long, n long, tokens binary"))
    merged = merge_similar(index.join(nodes.select("node", "n"), "node").withColumn("own", F.lit(0)), nodes, percent,
                           window_sets)
    places = packed(numbered.mapInArrow(_places, "row long, doc_id long, line long, node long")
                    .join(merged, "node", "left").select("row", "doc_id", "line", F.coalesce("component", "node").alias("component")))
    first = places.groupBy("component").agg(F.min(F.struct("doc_id", "row", "line")).alias("kept"), F.count("*").alias("lines"))
    return (places.join(first.where("lines > 1"), "component").where("row <> kept.row or line <> kept.line")
            .select("doc_id", "line", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line"), "row"))


def without_lines(docs: DataFrame, dropped: DataFrame, row: str | None = None) -> DataFrame:
    """``docs`` without the ``dropped`` lines of ``text``; other rows and columns stay as they are.

    ``row`` is the column that told rows apart when the lines were found. Without it, ``doc_id`` must.
    """
    gone = dropped.groupBy(F.col("row" if row else "doc_id").alias("dropped_row")).agg(F.collect_set("line").alias("dropped_lines"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda x, at: ~F.array_contains("dropped_lines", at.cast("long"))), "\n")
    return (docs.join(gone, docs[row or "doc_id"] == gone["dropped_row"], "left")
            .withColumn("text", F.when(F.col("dropped_lines").isNull(), docs["text"]).otherwise(kept))
            .drop("dropped_row", "dropped_lines"))
