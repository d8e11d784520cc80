"""The raw sales file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from orderlake.schemas import SALES_COLUMNS, SALES_CSV_HEADERS


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered UTF-8 sales CSV by column name, every value as text.

    No schema inference: all 14 columns stay strings, renamed to snake case, so
    validation sees exactly what the file holds.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("encoding", "UTF-8").option("mode", "PERMISSIVE").csv(path))
    present = set(raw.columns)
    return raw.select([
        (F.col(f"`{header}`") if header in present else F.lit(None).cast(T.StringType())).alias(name)
        for header, name in zip(SALES_CSV_HEADERS, SALES_COLUMNS)
    ])
