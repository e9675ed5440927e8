"""Small invented corpora for the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, texts, schema=SCHEMA):
    """Documents numbered from 0, as one DataFrame over several partitions."""
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, schema).repartition(3)


def words(rng: random.Random, count: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


#: Rows that every operator has to survive: no text, no words, odd characters, one very long text.
ODD = [None, "", " \n\t ", "?!", "Ünï 😀 İΣ", "one", "a b\x1cc", "long text " * 30_000]
