"""Helpers shared by the operators: staged tables, batches of texts and the labelled-fold rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderlake.session import fresh_folder

TEXT_BATCH = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    Later steps then start from stored rows: a lost executor costs one task's reread, and
    a table used twice is computed once.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def use_text_batches(spark: SparkSession) -> None:
    """Have the session send at most ``TEXT_BATCH`` rows at a time to Python.

    Spark's default of 10,000 suits rows of numbers. So many whole texts take much memory in
    the executor and again in its Python workers, which keep it while they wait for work.
    """
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= TEXT_BATCH:
        spark.conf.set(BATCH_SETTING, str(TEXT_BATCH))


def fold(key: Column, folds: int = 5) -> Column:
    """A stable fold number from 0 to ``folds - 1`` for each key (0 for a null key)."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))
