import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aerolake.llm.exact_copies import exact_copies
from aerolake.llm.language_id import LEAST, ORDER, identify_languages, in_known_language, train_language_trees
from tests.conftest import data_dir
from tests.llm.texts import ODD, SCHEMA, corpus


def sample(rng, endings, count):
    return [" ".join(rng.choice("bdklmnrst") + rng.choice(endings) for _ in range(rng.randrange(5, 40))) for _ in range(count)]


def code_length(text, learned, everything):
    """Bits of a text by walking from the longest known context to the shortest, byte by byte."""
    text, bits = text.lower().encode(), 0.0
    for at, byte in enumerate(text):
        for size in range(min(at, ORDER), -1, -1):
            context = text[at - size:at]
            if size and any(everything[context[-n:]] < LEAST for n in range(1, size + 1)):
                continue
            after = learned[context]
            total = sum(after.values())
            if after[byte]:
                bits += math.log2((total + len([x for x in after.values() if x])) / after[byte])
                break
            if total:
                bits += math.log2((total + len([x for x in after.values() if x])) / len([x for x in after.values() if x]))
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_walk_through_the_trees(spark):
    rng = random.Random(9)
    texts = {"aa": sample(rng, ["ano", "eta", "ilo"], 20), "bb": sample(rng, ["uch", "eß", "ilo"], 20)}
    rows = [(i, text, lang, "", 0) for lang, own in texts.items() for i, text in enumerate(own)]
    trees = train_language_trees(spark.createDataFrame(rows, SCHEMA))
    everything = Counter()
    learned = {lang: defaultdict(Counter) for lang in texts}
    for lang, own in texts.items():
        for data in (x.lower().encode() for x in own):
            for at in range(len(data)):
                for size in range(min(at, ORDER) + 1):
                    learned[lang][data[at - size:at]][data[at]] += 1
                    everything[data[at - size:at + 1]] += size < ORDER
    tried = ["bano keta", "kuch meß", "silo", "x", "Zürich 12 " * 60, "milo " * 100]
    found = trees.code_lengths([x.encode() for x in tried])
    for text, bits in zip(tried, found, strict=True):
        assert bits == pytest.approx([code_length(text, learned[x], everything) for x in trees.languages], rel=1e-4)


def test_bytes_that_are_no_text(spark):
    docs = corpus(spark, ["abc def", "abc def", "x"]).withColumn(
        "text", F.when(F.col("doc_id") == 1, F.expr("cast(X'616263FF20' as string)")).otherwise(F.col("text")))
    trees = train_language_trees(docs.where("doc_id <> 1"))
    assert {x.doc_id: x.lang_pred for x in identify_languages(docs, trees).collect()} == {0: "en", 1: "en", 2: "en"}
    assert in_known_language(docs, trees).count() >= 1
    assert {(x.doc_id, x.keep_id) for x in exact_copies(docs).collect()} == {(0, 0), (1, 1), (2, 2)}


def test_model_size_follows_what_each_language_was_taught(spark):
    rng = random.Random(5)
    def size(count):
        """All costs of ``count`` invented languages, each with letters of its own."""
        letters = ["".join(chr(0x4E00 + 64 * lang + at) for at in range(10)) for lang in range(count)]
        rows = [(3 * lang + i, " ".join("".join(rng.choices(own, k=5)) for _ in range(60)), str(lang), "", 0)
                for lang, own in enumerate(letters) for i in range(3)]
        return sum(x.costs.size for x in train_language_trees(spark.createDataFrame(rows, SCHEMA)).trees)
    assert size(8) < 5 * size(2)


def test_held_out_documents_are_recognised(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    trees = train_language_trees(docs.where("doc_id % 3 > 0"), texts_per_language=60)
    found = identify_languages(docs.where("doc_id % 3 = 0"), trees).join(docs, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_and_tables_without_languages(spark):
    docs = corpus(spark, [*ODD, "123 456"]).selectExpr("*", "'x' as lang_pred")
    known = {x.doc_id: x for x in identify_languages(docs, train_language_trees(docs)).collect()}
    assert {i for i, x in known.items() if x.lang_pred == "und"} == {0, 1, 2, 3, 8}
    assert all(x.score == (x.lang_pred != "und") for x in known.values())
    unlabelled = train_language_trees(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {x.lang_pred for x in identify_languages(docs, unlabelled).collect()} == {"und"}
    assert identify_languages(spark.createDataFrame([], SCHEMA), unlabelled).count() == 0
