import random

import numpy as np
from pyspark.sql import functions as F

from aerolake.llm import set_links
from aerolake.llm.similar_lines import repeated_lines, without_lines
from tests.llm.texts import ODD, SCHEMA, corpus, words


def windows(line):
    data = " ".join(line.lower().split(" ")).encode().ljust(5, b"\0")
    return {data[i:i + 5] for i in range(len(data) - 4)}


def test_first_line_of_every_component_stays(spark):
    rng = random.Random(7)
    lines = [" ".join(words(rng, rng.randrange(4, 30), 5000)) for _ in range(60)]
    lines += [x.replace("w1", "w2", 1) for x in lines[:30]] + ["x", "yes", "x"] + lines[40:]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i:i + 6]) for i in range(0, len(lines), 6)]
    places = [(i, at, line) for i, text in enumerate(texts) for at, line in enumerate(text.split("\n"))]
    root = list(range(len(places)))
    sets = [windows(line) for _, _, line in places]
    for b in range(len(places)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    expected = {places[i][:2]: places[x][:2] for i, x in enumerate(root) if i != x}
    docs = corpus(spark, texts).selectExpr("*", "1 as line")
    dropped = repeated_lines(docs)
    assert {(x.doc_id, x.line): (x.kept_doc_id, x.kept_line) for x in dropped.collect()} == expected
    for row in without_lines(docs, dropped).collect():
        assert row.text == "\n".join(x for i, at, x in places if i == row.doc_id and (i, at) not in expected)


def test_lines_of_60_bytes_with_another_middle_character_are_near_copies(spark):
    line = "the quick brown fox jumps over the lazy dog near 12 old barns"
    docs = corpus(spark, [line, line[:30] + "#" + line[31:], "something else that has nothing to do with foxes or barns"])
    assert [tuple(x)[:4] for x in repeated_lines(docs).collect()] == [(1, 0, 0, 0)]


def test_links_join_the_components_of_a_list():
    rng = random.Random(5)
    base = [set(rng.sample(range(10**6), 60)) for _ in range(6)]
    sets = [set(rng.sample(sorted(x), 60 - i % 9)) | {10**6 + i} for i in range(40) for x in base]
    linked = [(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    sizes = np.array([len(x) for x in sets])
    found = set_links._joining_links(np.zeros(len(sets), int), np.arange(len(sets)), sizes,
                                     np.concatenate([sorted(x) for x in sets]), sizes, 80)
    assert set(found) <= set(linked) and len(found) < len(sets)
    def components(links):
        root = list(range(len(sets)))
        for a, b in links:
            root = [root[a] if x == root[b] else x for x in root]
        return {frozenset(i for i, x in enumerate(root) if x == y) for y in root}
    assert components(found) == components(linked)


def test_odd_texts(spark):
    docs = corpus(spark, [*ODD, "one\n\n\none", None])
    assert sorted(tuple(x)[:4] for x in repeated_lines(docs).collect()) == [(8, 0, 5, 0), (8, 3, 5, 0)]
    assert repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_that_share_a_number_are_told_apart(spark):
    texts = corpus(spark, ["same line", "same line\nand another", "same line"])
    for number in (None, 7):
        docs = texts.select(F.lit(number).cast("long").alias("doc_id"), "text", F.col("doc_id").alias("place"))
        assert [tuple(x)[:4] for x in repeated_lines(docs).collect()] == [(number, 0, number, 0)] * 2
        left = without_lines(docs, repeated_lines(docs, row="place"), row="place").orderBy("place")
        assert [x.text for x in left.collect()] == ["same line", "and another", ""]
