"""From raw documents to packed training sequences.

Five stages run one after another; each takes the documents that the one before it left
and is written to the shared folder before the next begins:

toxicity          drops documents whose restored wording scores as toxic
quality           drops documents the quality classifier scores as poor
near_duplicates   keeps one document of each group of near duplicates
secrets           masks passwords, keys and other secrets in the texts
packing           places the tokens of what is left in training sequences

    python corpus_pipeline.py <folder of tables> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm import near_dedup, packing, quality_classifier, secret_scan, toxicity
from orderlake.llm.corpus import staged, use_text_batches
from orderlake.llm.queries import training_labels
from orderlake.session import build_session
from orderlake.sources.tables import read_table

MAX_TOXICITY = 0.5
MIN_QUALITY = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scoring below ``MAX_TOXICITY``; null and empty texts stay."""
    use_text_batches(spark)
    examples = docs.select("doc_id", "text").join(training_labels(spark, sf_dir, "toxic"), "doc_id")
    model = toxicity.fit_toxicity(docs, examples)
    return docs.filter(toxicity.toxicity_score("text", model) < MAX_TOXICITY)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scoring at least ``MIN_QUALITY``; null and empty texts are judged by their score as well."""
    use_text_batches(spark)
    vectors = docs.select("doc_id", quality_classifier.document_statistics("text").alias("statistics"))
    model = quality_classifier.fit_quality(vectors.join(training_labels(spark, sf_dir, "quality"), "doc_id"))
    score = quality_classifier.quality_score(quality_classifier.document_statistics("text"), model)
    return docs.filter(score >= MIN_QUALITY)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``docs`` is called that."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_text_keys(docs: DataFrame, text_key: str) -> DataFrame:
    """``docs`` with a column ``text_key`` that differs between different texts.

    It is the doc_id; where one doc_id has several texts, the least keeps it and the others
    get keys above every doc_id. Equal rows of doc_id and text are folded into one.
    """
    repeated = staged(docs.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("rows"))
                      .filter("rows > 1").select("doc_id"), "repeated-keys")
    if repeated.isEmpty():
        return docs.withColumn(text_key, F.col("doc_id"))
    texts = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    least = free_name(docs, "least")
    firsts = texts.groupBy("doc_id").agg(F.min("text").alias(least))
    top = docs.agg(F.max("doc_id")).first()[0]
    keys = F.when(F.col("text").eqNullSafe(F.col(least)), F.col("doc_id")).otherwise(
        F.lit(top) + 1 + F.monotonically_increasing_id())
    keyed = staged(texts.join(firsts, "doc_id").select(*docs.columns, keys.alias(text_key)), "repeated-documents")
    return docs.join(repeated, "doc_id", "left_anti").withColumn(text_key, F.col("doc_id")).unionByName(keyed)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group; rows without a key stay.

    Of rows that repeat both doc_id and text one stays. Different texts under one doc_id are
    documents of their own: each is dropped only if it has a near duplicate that stays.
    """
    use_text_batches(spark)
    text_key = free_name(docs, "text_key")
    keyed = with_text_keys(docs, text_key)
    groups = near_dedup.near_duplicates(keyed.select(text_key, "text"), key=text_key)
    dropped = groups.filter(F.col(text_key) != F.col("component_id")).select(text_key)
    return keyed.join(dropped, text_key, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secret values masked and ``n_chars``, if there, counted again."""
    use_text_batches(spark)
    masked = docs.withColumn("text", secret_scan.redacted("text"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each piece of each document's tokens, and where it lies in the training sequences.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers; the pieces with one
    ``sequence_id``, in the order of ``offset``, are a training sequence.
    """
    use_text_batches(spark)
    return packing.pack_texts(docs).withColumnsRenamed({"key": "doc_id", "key_tokens": "doc_tokens"})


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the last stage's table."""
    table = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = staged(stage(spark, table, sf_dir), f"pipeline-{name}")
    return table


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
