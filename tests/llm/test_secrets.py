import random
import re
import string
import time

from aerolake.llm.secrets import samples_from_patterns, secret_spans, train_markov_models
from tests.llm.texts import ODD, SCHEMA, corpus, words

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def brute_force(text):
    """Spans of the known forms, each pattern searched by itself and too short finds dropped."""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def made_up_texts(rng):
    """Texts with invented credentials of every form, some too short, and odd characters between them."""
    parts = ["Password: ", "api_key='", "token=", "secret", "=", " ", "😀", "é", '"', "AKIA", "AKIAB", "\n", "a b"]
    def value():
        return "".join(rng.choices(rng.choice(["0123456789abcdef", string.ascii_uppercase + "0123", string.ascii_letters + "+/="]),
                                   k=rng.choice([5, 11, 12, 15, 16, 30])))
    return ["".join(rng.choice(parts) if rng.random() < 0.6 else value() for _ in range(25)) for _ in range(300)]


def test_known_forms_equal_a_plain_search(spark):
    texts = made_up_texts(random.Random(1)) + ODD
    docs = corpus(spark, texts).selectExpr("*", "1 as known")
    found = secret_spans(docs, train_markov_models(samples_from_patterns(docs))).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert [(x.start, x.rank, x.kind, x.end) for x in row.known] == brute_force(text), text
        assert all(text[x.start:x.end].endswith(x.value) for x in [*row.known, *row.judged])
        assert not any(x.start < y.end and y.start < x.end for x in row.known for y in row.judged)


def test_very_long_strings(spark):
    # An invented embedded file: one string of a million characters, beside a short random one.
    rng = random.Random(6)
    long, short = ("".join(rng.choices(string.ascii_letters + string.digits, k=size)) + "7" for size in (1_000_000, 40))
    samples = [("".join(rng.choices(string.ascii_letters + string.digits, k=30)), True) for _ in range(300)]
    samples += [("report_of_the_daily_table_2024", False)] * 50
    models = train_markov_models(spark.createDataFrame(samples, "value string, secret boolean"))
    start = time.monotonic()
    found, = secret_spans(corpus(spark, [f"see {long} and {short}"]), models).collect()
    assert [(x.start, x.end) for x in found.judged] == [(4, 1_000_005), (1_000_010, 1_000_051)]
    assert time.monotonic() - start < 60


def test_random_strings_are_told_from_identifiers(spark):
    rng = random.Random(2)
    letters = string.ascii_letters + string.digits
    names = ["customer", "order", "history", "table", "version", "update", "report", "daily", "station", "measure"]
    def random_string():
        return "".join(rng.choices(letters, k=32)) + "7"
    def identifier():
        return "_".join(rng.choices(names, k=4)) + "_2024"
    # Invented keys and names: half to learn from, half to judge.
    samples = [(random_string(), True) for _ in range(400)] + [(identifier(), False) for _ in range(400)]
    models = train_markov_models(spark.createDataFrame(samples, "value string, secret boolean"))
    texts = [f"see {random_string() if i % 2 else identifier()} here" for i in range(200)]
    found = {x.doc_id: len(x.judged) for x in secret_spans(corpus(spark, texts), models).collect()}
    assert sum(found[i] == i % 2 for i in range(200)) >= 196
    unclear = corpus(spark, texts).selectExpr("if(doc_id % 4 < 2, null, 5) as doc_id", "text")
    assert sorted(len(x.judged) for x in secret_spans(unclear, models).collect()) == sorted(found.values())
    assert secret_spans(spark.createDataFrame([], SCHEMA), models).count() == 0
    assert sum(len(x.judged) for x in secret_spans(corpus(spark, [" ".join(words(rng, 50))]), models).collect()) == 0
