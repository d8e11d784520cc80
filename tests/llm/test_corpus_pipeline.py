"""Stages of the corpus pipeline on small made-up documents."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderlake.llm import packing, queries
from orderlake.llm.corpus import BATCH_SETTING, TEXT_BATCH
from tests.llm.texts import documents, prose


def test_packed_output_holds_the_training_sequences(spark):
    texts = [None, *[prose(n, n) for n in (7, 300, 5000)]]
    library = Tokenizer.from_file(packing.default_tokenizer_path())
    pieces = defaultdict(list)
    for row in corpus_pipeline.pack_tokens(spark, documents(spark, texts), "").collect():
        pieces[row["doc_id"]].append((row["start"], row["tokens"]))
    for doc_id, text in enumerate(texts):
        ids = np.frombuffer(b"".join(tokens for _, tokens in sorted(pieces[doc_id])), dtype="<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]


def test_repeated_keys_lose_copies_but_no_text(spark):
    first, second, third = (" ".join(f"{w}{n}" for w in prose(60, n).split()) for n in (1, 2, 3))
    rows = [(1, first), (1, first), (1, first), (2, second), (3, second), (3, third), (4, third + " end"), (5, None),
            (5, None), (5, ""), (None, first), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(row) for row in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert [row for row in kept if row[0] is None] == [(None, first)] * 2
    kept = [row for row in kept if row[0] is not None]
    assert len(kept) == len(set(kept)) and {(1, first), (2, second), (5, None), (5, "")} <= set(kept)
    assert len([row for row in kept if row[1] in (third, third + " end")]) == 1 and len(kept) == 5


def test_extra_columns_with_clashing_names_come_through(spark, tmp_path):
    texts = [prose(80, 1), prose(80, 1), None, 'password = "hunter2hunter2"']  # an invented credential
    rows = [(i // 2 if i < 2 else i, text, i, "x", 7, "k") for i, text in enumerate(texts)] + [(3, "another text", 9, "y", 7, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key long, least string, count int, label string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "text_key", "least", "count", "label"], name
    kept = {(row["doc_id"], row["text_key"], row["least"], row["count"]) for row in docs.collect()}
    assert kept == {(0, 0, "x", 7), (2, 2, "x", 7), (3, 3, "x", 7), (3, 9, "y", 7)}


@pytest.mark.parametrize("texts", [[], [prose(80, 1), prose(90, 2)]])
def test_all_stages_without_labels(spark, tmp_path, texts):
    docs = documents(spark, [*texts, ""]).filter(f"doc_id < {len(texts)}").select(
        "doc_id", "text", F.length("text").cast("long").alias("n_chars"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    scores = queries.quality_scores(spark, str(tmp_path)).collect()
    assert [row["score"] for row in scores] == [0.5] * len(texts)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.select("doc_id").distinct().count() == len(texts)
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == len(texts)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_send_few_texts_at_a_time_to_python(spark, tmp_path, name, stage):
    @F.pandas_udf("long")
    def batch_rows(ids: pd.Series) -> pd.Series:
        return pd.Series([len(ids)] * len(ids))

    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, "10000")
    try:
        stage(spark, documents(spark, [prose(80, 1)]), str(tmp_path))
        sizes = spark.range(0, 3 * TEXT_BATCH, 1, 1).select(batch_rows("id").alias("rows"))
        assert sizes.agg(F.max("rows")).first()[0] == TEXT_BATCH
    finally:
        spark.conf.set(BATCH_SETTING, before)
