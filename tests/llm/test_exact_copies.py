import hashlib
import random
import re

from hypothesis import given
from hypothesis import strategies as st

from aerolake.llm.exact_copies import Owner, OwnerTrie, exact_copies
from tests.llm.texts import ODD, SCHEMA, corpus


@given(st.lists(st.text("ab", max_size=8).map(str.encode), max_size=60))
def test_trie_keeps_the_best_owner_of_every_string(keys):
    trie, best = OwnerTrie(), {}
    for i, key in enumerate(keys):
        trie.insert(key, Owner(i % 3, i, 1))
        best.setdefault(key, []).append((-(i % 3), i))
    assert {key: (owner.doc_id, owner.rows) for key, owner in trie.items()} == {
        key: (min(rows)[1], len(rows)) for key, rows in best.items()}


def test_every_row_learns_who_stays(spark):
    rng = random.Random(4)
    texts = [rng.choice(["a b", "ab ", "a\nb", "abc", "b a", "A b", "a b"]) for _ in range(300)] + ODD + ODD
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append((-len(text or ""), i))
    expected = {i: (min(rows)[1], len(rows), min(rows)[1] == i, hashlib.sha256(key.encode()).hexdigest())
                for key, rows in groups.items() for _, i in rows}
    found = exact_copies(corpus(spark, texts).selectExpr("*", "1 as length", "2 as keep_id")).collect()
    assert len(found) == len(texts)
    assert {x.doc_id: tuple(x)[1:] for x in found} == expected
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0
