import random
from itertools import combinations

import numpy as np
import pytest

from aerolake.llm.components import connected_components
from aerolake.llm.similar_texts import CLASS_BITS, prefix_signatures, similar_text_components
from tests.llm.texts import ODD, SCHEMA, corpus, words


def shingle_set(text):
    found = "".join(x.lower() if x.isascii() else x for x in text or "")
    for space in "\t\n\x0b\x0c\r":
        found = found.replace(space, " ")
    found = [x for x in found.split(" ") if x]
    size = min(5, len(found))
    return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if size else set()


def brute_force(texts):
    sets, root = [shingle_set(x) for x in texts], list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {i: (len(sets[i]), top(i)) for i in range(len(texts))}


def near_copies(rng):
    """Families of edited copies, chains of small edits, and texts that share long passages."""
    texts = []
    shared = words(rng, 60)
    for size in (5, 6, 9, 12, 25, 40, 80, 200):
        base = words(rng, size)
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(9)}"
            texts.append(" ".join(copy))
            if rng.random() < 0.3:
                base = copy
    texts += [" ".join(shared + words(rng, count)) for count in (0, 3, 5, 8, 12, 15, 15, 20) for _ in range(3)]
    texts += [" ".join(words(rng, 30)) for _ in range(30)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_those_of_all_pairs(spark, seed):
    texts = near_copies(random.Random(seed)) + ODD
    found = similar_text_components(corpus(spark, texts)).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == brute_force(texts)


def test_linked_sets_share_a_signature_whatever_the_token_classes():
    rng = np.random.default_rng(3)
    for _ in range(2000):
        size = int(rng.integers(5, 120))
        tokens = rng.integers(1, 1 << 62, size * 2, dtype=np.uint64) >> np.uint64(CLASS_BITS) << np.uint64(CLASS_BITS)
        tokens |= rng.integers(0, 9, size * 2, dtype=np.uint64)
        one = tokens[:size]
        gone = int(rng.integers(0, size // 5 + 1))
        new = int(rng.integers(0, size // 5 + 1))
        other = np.r_[one[gone:], tokens[size:size + new]]
        if 100 * (size - gone) >= 80 * (size + new):
            shared = set(prefix_signatures(size, one, 80)) & set(prefix_signatures(len(other), other, 80))
            assert shared, (size, gone, new)


def test_empty_table_and_clashing_columns(spark):
    assert similar_text_components(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = corpus(spark, ["a b c d e f", "a b c d e f"]).selectExpr("*", "1 as component_id", "'x' as tokens", "2 as n")
    assert sorted(map(tuple, similar_text_components(docs).collect())) == [(0, 2, 0), (1, 2, 0)]


def test_long_chains_and_stars_reach_their_smallest_node(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 600)] + [(7, 7), (550, 3)]
    random.Random(5).shuffle(links)
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 100 for i in range(101, 161)} | {i: 3 for i in range(500, 600)}
