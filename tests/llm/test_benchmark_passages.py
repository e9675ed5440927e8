import random
import re

import pytest

from aerolake.llm import benchmark_passages as module
from aerolake.llm.benchmark_passages import benchmark_passages
from tests.llm.texts import ODD, SCHEMA, corpus, words

PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def normal(text):
    return PATTERN.findall("".join(x.lower() if x.isascii() else x for x in text or ""))


def brute_force(text, items):
    found, hits, owners = normal(text), set(), set()
    for item, own in items:
        own = normal(own)
        size = min(10, len(own))
        for at in range(len(own) - size + 1 if size else 0):
            for start in range(len(found) - size + 1):
                if found[start:start + size] == own[at:at + size]:
                    hits.update(range(start, start + size))
                    owners |= {str(item)} - {"None"}
    return len(found), hits, sorted(owners)


@pytest.mark.parametrize("block_chars", [4_000_000, 300])
def test_hits_equal_a_search_for_every_window(spark, monkeypatch, block_chars):
    monkeypatch.setattr(module, "BLOCK_CHARS", block_chars)
    rng = random.Random(6)
    items = [(i, " ".join(words(rng, rng.choice([3, 9, 10, 11, 25])))) for i in range(20)]
    items += [(20, items[3][1]), (None, items[4][1]), (21, None), (22, "?!"), (23, "Größe 12 ist, größer als-das")]
    texts = [*ODD[:-1], "zu GRößE  12\nist größer ALS das? Größe"]
    for _ in range(60):
        source = rng.choice(items[:20])[1].split()
        start = rng.randrange(len(source))
        texts.append(", ".join([*words(rng, 5), *source[start:start + rng.randrange(8, 26)], *words(rng, 5)]).title())
    found = benchmark_passages(corpus(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        count, hits, owners = brute_force(texts[row.doc_id], items)
        ranges = [range(x.first_word, x.last_word + 1) for x in row.passages]
        assert (row.n_words, {i for x in ranges for i in x}, row["items"]) == (count, hits, owners)
        for own, place in zip(ranges, row.passages, strict=True):
            assert normal(texts[row.doc_id][place.start:place.end]) == normal(texts[row.doc_id])[own.start:own.stop]


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [x.n_words for x in benchmark_passages(corpus(spark, ["a b"]), nothing).collect()] == [2]
    assert benchmark_passages(spark.createDataFrame([], SCHEMA), nothing).count() == 0
