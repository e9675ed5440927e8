"""Corpus jobs over a folder of tables, each with its operator's production settings.

Every job takes (spark, folder) and reads its whole table, ``documents``,
``pages`` or ``conversations``. Results state texts and spans as digests, which
keeps them small and easy to compare; the operators return the real ones.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import benchmark_passages as passages
from aerolake.llm import language_id, secrets, word_bpe
from aerolake.llm import token_alignment as alignment
from aerolake.llm.context_mixing import text_scores
from aerolake.llm.exact_copies import exact_copies
from aerolake.llm.hard_negatives import hard_negatives
from aerolake.llm.main_text import main_texts
from aerolake.llm.sharding import interleaved_shards
from aerolake.llm.similar_lines import repeated_lines
from aerolake.llm.similar_texts import similar_text_components
from aerolake.llm.tables import settled


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _remainder(divisor: int) -> F.Column:
    """The CRC-32 of the document number's text, modulo ``divisor``: a lasting split into parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's near-duplicate component: 5-word shingles, Jaccard similarity of 0.8 or more."""
    return similar_text_components(_documents(spark, tables))


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    return exact_copies(_documents(spark, tables))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out from training."""
    docs = _documents(spark, tables)
    trees = language_id.train_language_trees(docs.where(_remainder(4) != 2))
    return (language_id.identify_languages(docs, trees)
            .select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats benchmark items, in windows of ten words."""
    found = passages.benchmark_passages(_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, x: n + x["last_word"] - x["first_word"] + 1)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("passages") > 0).alias("contaminated"))


def word_tokenizer() -> str:
    """The definition of the word-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of each document's token ids and of the text decoded from them."""
    definition = word_tokenizer()
    encoded = word_bpe.encoded_texts(_documents(spark, tables), definition)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.values.to_numpy() for x in batch["ids"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], pa.string()),
                 batch["decoded_sha256"]], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    decoded = word_bpe.decoded_texts(encoded, definition).select(
        "doc_id", "ids", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
    return decoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def leaked_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document: known forms counted and digested, and all spans as kind:start:end."""
    docs = _documents(spark, tables)
    found = secrets.secret_spans(docs, secrets.train_markov_models(secrets.samples_from_patterns(docs)))

    def stated(spans: str) -> F.Column:
        return F.expr(f"array_join(transform(array_sort({spans}), x -> concat_ws(':', x.kind, x.start, x.end)), ',')")

    counts = [F.expr(f"cast(size(filter(known, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in secrets.KNOWN]
    return found.select("doc_id", *counts, F.sha2(stated("known").cast("binary"), 256).alias("base_sha256"),
                        stated("concat(known, judged)").alias("spans"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Probability of each document under a word-count and a context-mixing model; a seventh is held out."""
    held_out = _remainder(7) == 2
    docs = _documents(spark, tables)
    return text_scores(docs.withColumn("learn", ~held_out)).withColumn("held_out", held_out)


def article_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of each page."""
    return main_texts(spark.read.parquet(f"{tables}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))


def duplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of all documents that repeat an earlier line, exactly or nearly, and the line that stays."""
    return repeated_lines(_documents(spark, tables))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's place in 40 shards of equal row counts that all have the corpus' mixture of sources."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    documents = settled(_documents(spark, tables).select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")))
    return interleaved_shards(documents, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How two tokenizers' tokens fit together in each document, and how usual their links are in all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as definition:
        with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
            aligned = alignment.aligned_texts(_documents(spark, tables), definition.read(), model.read())
    return alignment.link_strengths(settled(alignment.group_digests(aligned))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def mined_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with every seventh vector's label moved on by one."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").where(finite).select(
        F.col("vec_id").alias("id"), F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        (F.col("vec_id") % 100 == 0).alias("anchor"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return hard_negatives(vectors)
