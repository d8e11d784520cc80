"""Where orders get lost between the sales file, the topics and stored history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from orderlake.functions.text import trimmed

STAGES = ("file_rows", "valid_messages", "stored_events", "shipments")


def order_number(text: Column) -> Column:
    """An order id written in digits, as bigint; null for anything else."""
    return F.when(trimmed(text).rlike("^[0-9]+$"), trimmed(text).try_cast("bigint"))


def order_trail(sales: DataFrame, classified: DataFrame, stored: DataFrame, shipments: DataFrame) -> DataFrame:
    """Rows of each order id in every table, and the first stage that lacks it.

    The tables are read side by side and counted in one aggregation, so an id with very many
    rows in several of them is never multiplied. ``classified`` is ``classified_view``; its
    malformed messages go by their key.
    """
    valid = F.col("dlq_reason").isNull()
    inputs = [
        sales.select(order_number(F.col("order_id")).alias("order_id"), F.lit("file_rows").alias("found")),
        classified.select(F.coalesce("order_id", order_number(F.col("key"))).alias("order_id"),
                          F.when(valid, "valid_messages").otherwise("rejected_messages").alias("found")),
        stored.select("order_id", F.lit("stored_events").alias("found")),
        shipments.select("order_id", F.lit("shipments").alias("found")),
    ]
    counts = reduce(DataFrame.unionByName, inputs).filter("order_id IS NOT NULL").groupBy("order_id").agg(*[
        F.count_if(F.col("found") == name).alias(name)
        for name in ("file_rows", "valid_messages", "rejected_messages", "stored_events", "shipments")])
    return counts.withColumn("first_gap", F.coalesce(*[F.when(F.col(name) == 0, F.lit(name)) for name in STAGES]))
