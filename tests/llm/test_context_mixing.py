import math
import random
from collections import Counter

import pytest

from aerolake.llm import context_mixing
from aerolake.llm.context_mixing import text_scores
from tests.llm.texts import ODD, corpus


@pytest.mark.parametrize("common", [200_000, 5])
def test_scores(spark, monkeypatch, common):
    monkeypatch.setattr(context_mixing, "COMMON", common)
    rng = random.Random(3)
    parts = ["ba", "lo", "mi", "ter", "son", "ka"]
    def text():
        return " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(rng.randrange(1, 80)))
    texts = [text() for _ in range(120)] + ODD + ["xqzj wvkp jjxq " * 5]
    docs = corpus(spark, texts).selectExpr("*", "doc_id % 4 > 0 as learn", "'x' as word")
    tokens = [(x or "").encode().lower().split() + [b"\n"] for x in texts]
    counts = Counter(y for i, x in enumerate(tokens) if i % 4 for y in x)
    total, distinct = sum(counts.values()), len(counts)
    found = {x.doc_id: x for x in text_scores(docs).collect()}
    assert len(found) == len(texts)
    for i, own in enumerate(tokens):
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(x in counts for x in own), total)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[x] + 1) / (total + distinct + 1)) for x in own))
    held_out = [found[i] for i in range(0, 120, 4)]
    assert sum(x.bits_per_byte for x in held_out) / len(held_out) < 2.2
    assert found[len(texts) - 1].bits_per_byte > 5


def test_rows_with_missing_and_repeated_numbers_keep_their_own_score(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "COMMON", 1)
    docs = corpus(spark, ["a b c", "a", "d e a", "f"]).selectExpr("*", "true as learn")
    expected = sorted(x.base_score for x in text_scores(docs).collect())
    for number in ("cast(null as long)", "7L"):
        found = text_scores(docs.selectExpr(f"{number} as doc_id", "text", "learn")).collect()
        assert sorted(x.base_score for x in found) == pytest.approx(expected)


def test_code_lengths_belong_to_a_probability(spark):
    docs = corpus(spark, ["ab ac ab", "ab b"]).selectExpr("*", "true as learn")
    mixer = context_mixing.train_mixer(context_mixing.count_words(docs))
    signs = [bytes([x]) for x in range(256)]
    for before in (b"", b"ab", b"unknown"):
        following = [before[-context_mixing.TAIL:] + b" " + x for x in signs]
        assert (2.0 ** -mixer.bits(following)).sum() == pytest.approx(1, abs=1e-4)
    possible = [b"a", *(b"a" + x for x in signs if x != b" "), *(b"a" + x + y for x in signs for y in signs if b" " not in x + y)]
    assert 0.3 < (2.0 ** -mixer.bits(possible)).sum() <= 1.0001


def coded_bytes(text):
    """Each byte of a running text with what its contexts can see."""
    before = b""
    for word in [*text.lower().encode().split(), b"\n"]:
        yield before[-4:] + b" ", word[0]
        if word != b"\n":
            for at in range(1, len(word) + 1):
                yield word[:at], (word + b" ")[at]
        before = word


def places(seen, byte):
    """For each bit of a byte, its value and the places of its six counts."""
    for at in range(7, -1, -1):
        node = (byte | 256) >> (at + 1)
        yield byte >> at & 1, [(size, seen[-size:] if size else b"", node) for size in range(5)] + [("all", seen, node)]


def plain_bits(text, learned, mixer):
    """Bits of a text, byte by byte, from counts that no others share."""
    bits = 0
    for seen, byte in coded_bytes(text):
        for bit, own in places(seen, byte):
            zeros, ones = ([learned[x, value] for x in own] for value in (0, 1))
            reach = max((i for i in range(6) if zeros[i] + ones[i]), default=5)
            gate = reach * 8 + min(int(math.log2(zeros[reach] + ones[reach] + 1) / 2), 7)
            total = sum(w * math.log((b + 0.2) / (a + 0.2)) for w, a, b in zip(mixer.weights[gate], zeros, ones, strict=True))
            chance = min(max(1 / (1 + math.exp(-min(max(total, -20), 20))), 1e-5), 1 - 1e-5)
            step = min(max(round(math.log(chance / (1 - chance)) * 1.5) + 16, 0), 32)
            chance = (chance + mixer.refined[gate, step]) / 2
            bits -= math.log2(chance if bit else 1 - chance)
    return bits


def test_scores_equal_a_byte_by_byte_version(spark):
    texts = ["the cat sat on the mat", "The dog sat on a log", "a cat and a dog", "", "on and on and on"]
    docs = corpus(spark, texts).selectExpr("*", "doc_id <> 2 as learn").repartition(1)
    mixer = context_mixing.train_mixer(context_mixing.count_words(docs))
    learned = Counter((x, bit) for i, text in enumerate(texts) if i != 2 for seen, byte in coded_bytes(text)
                      for bit, own in places(seen, byte) for x in own)
    for row in text_scores(docs).collect():
        assert -row.score / math.log10(2) == pytest.approx(plain_bits(texts[row.doc_id], learned, mixer), rel=1e-3)


def test_texts_in_another_order_score_worse(spark):
    rng = random.Random(7)
    after = {"ra": "mo ma mi", "re": "to ta ti", "mo": "ra re", "ma": "re", "mi": "ra", "to": "re", "ta": "ra re", "ti": "ra"}
    def text():
        words = ["ra"]
        while len(words) < 60:
            words.append(rng.choice(after[words[-1]].split()))
        return words
    texts = [text() for _ in range(80)]
    shuffled = [rng.sample(x, len(x)) for x in texts[:20]]
    docs = corpus(spark, [" ".join(x) for x in texts + shuffled]).selectExpr("*", "doc_id between 20 and 79 as learn")
    scores = {x.doc_id: x.score for x in text_scores(docs).collect()}
    assert all(scores[i] > scores[80 + i] + 5 for i in range(20))


def test_nothing_to_learn_from(spark):
    docs = corpus(spark, ["a b", None]).selectExpr("*", "false as learn")
    assert sorted((x.doc_id, x.n_tokens, x.n_known, x.train_tokens, x.base_score) for x in text_scores(docs).collect()) == [
        (0, 3, 0, 0, 0.0), (1, 1, 0, 0, 0.0)]
    assert text_scores(docs.limit(0)).count() == 0
