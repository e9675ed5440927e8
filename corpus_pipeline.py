"""From raw documents to training tokens, stage by stage.

Each stage reads the whole table that the one before it stored, and stores its
own as Parquet in the cluster's shared folder, so a lost executor or a stopped
run costs one stage at most. Stages that filter drop rows and change nothing
else: language identification drops texts without a language, deduplication
keeps one document per group of copies, decontamination drops documents that
repeat benchmark items. The last stage returns token ids.

The first stage stores a number for each row, ``row_id``, by which the others
tell documents apart, so ``doc_id`` may be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.benchmark_passages import benchmark_passages
from aerolake.llm.exact_copies import exact_copies
from aerolake.llm.language_id import in_known_language, train_language_trees
from aerolake.llm.queries import word_tokenizer
from aerolake.llm.similar_texts import similar_text_components
from aerolake.llm.word_bpe import encoded_texts
from aerolake.session import work_dir


def with_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; all with letters if there are no labels."""
    return in_known_language(docs, train_language_trees(docs)).withColumn("row_id", F.monotonically_increasing_id())


def without_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group with equal texts."""
    return _without(docs, exact_copies(_by_row(docs)).where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group linked by similar texts."""
    return _without(docs, similar_text_components(_by_row(docs)).where("component_id <> doc_id"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    found = benchmark_passages(_by_row(docs), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return _without(docs, found.where("size(passages) > 0"))


def tokenized(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document."""
    return encoded_texts(docs, word_tokenizer())


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts under their row numbers."""
    return docs.select(F.col("row_id").alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose row number isn't among the dropped ones."""
    return docs.join(dropped.select(F.col("doc_id").alias("row_id")), "row_id", "left_anti").select(docs.columns)


STAGES = [
    ("language identification", with_language),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("benchmark decontamination", without_benchmark_passages),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = work_dir(spark, "corpus-pipeline")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
