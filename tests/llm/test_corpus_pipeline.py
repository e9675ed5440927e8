import corpus_pipeline
from tests.llm.texts import SCHEMA

TEXTS = ["the quick brown fox jumps over the lazy dog and runs away", "the dog sleeps near the old barn all day long"]


def test_texts_in_no_learned_language_are_dropped(spark):
    rows = [(i, text, "en", "", 0) for i, text in enumerate([*TEXTS, "щука плывёт", "123", None])]
    labelled = spark.createDataFrame(rows, SCHEMA).selectExpr("doc_id", "text", "if(doc_id < 2, lang, null) as lang")
    assert {x.doc_id for x in corpus_pipeline.with_language(spark, labelled, "").collect()} == {0, 1}
    unlabelled = labelled.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert {x.doc_id for x in corpus_pipeline.with_language(spark, unlabelled, "").collect()} == {0, 1, 2}


def test_rows_with_missing_and_repeated_numbers_are_told_apart(spark, tmp_path):
    long = " ".join(f"w{i}" for i in range(60))
    item = "this benchmark item has more than ten words so that it can be found"
    texts = [TEXTS[0], TEXTS[0], TEXTS[1], long, long + " end", item, "another clean text"]
    docs = spark.createDataFrame([(number, x, "en", "", 0) for x in texts for number in (None, 7)], SCHEMA)
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for place, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{place}")
        docs = spark.read.parquet(f"{tmp_path}/{place}")
    kept = sorted(x.text.removesuffix(" end") for x in docs.collect())
    assert kept == sorted([*TEXTS, long, "another clean text"])
