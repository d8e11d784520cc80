"""Jobs that keep stored history and the marts in order as new data arrives."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.operators import decode, fulfillment, marts, validation
from orderlake.operators.quality import bronze_checks, expect_not_null
from orderlake.plans import jobs
from orderlake.plans.history import FULFILLMENT_HISTORY, ORDER_HISTORY, SALES_ROWS, UTC
from orderlake.plans.messages import ORDER_MESSAGES, SHIPMENT_MESSAGES, valid_events
from orderlake.plans.streams import IngestRun, ingest_dead_letters
from orderlake.schemas import BRONZE_FULFILLMENT_SCHEMA, BRONZE_ORDER_COLUMNS, ORDER_SCHEMA_ID, SALES_COLUMNS
from orderlake.session import fresh_folder
from orderlake.sinks.tables import append_bronze_orders
from orderlake.sinks.upkeep import compact_order_history as compact, quarantine_rows
from orderlake.sources.messages import read_topic
from orderlake.sources.tables import (HistoryFiles, is_stored, latest_partition, read_bronze_fulfillment, read_bronze_orders,
                                      read_table, recovered_root, table_path)
from orderlake.streaming.queries import await_all, start_bronze_orders

SECOND_LOAD = dt.datetime(2024, 5, 8, tzinfo=UTC)


def compact_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history after upkeep: its many small files merged by date, exact copies dropped."""
    history = os.path.join(fresh_folder(spark, "upkeep"), "bronze_orders")
    append_bronze_orders(read_table(spark, folder, ORDER_HISTORY).repartition(8, "event_id"), history)
    compact(spark, history)
    return read_bronze_orders(spark, history)


def incremental_marts(spark: SparkSession, folder: str, second_load: dt.datetime = SECOND_LOAD) -> DataFrame:
    """Marts built from the messages before ``second_load`` and brought up to date with the rest.

    One row per mart and date: whether the second load changed its history, and its rows and totals.
    """
    root = fresh_folder(spark, "incremental")
    history, durations, target = (os.path.join(root, name) for name in ("bronze_orders", "bronze_fulfillment", "marts"))
    orders = valid_events(spark, folder, keep=("timestamp",))
    sent = decode.decode_shipments(read_topic(spark, table_path(folder, SHIPMENT_MESSAGES))).filter("cause = 'valid'")
    pairs = fulfillment.match_shipments(orders, sent, keep=("timestamp",))
    complete = F.greatest(F.col("o.timestamp"), F.col("s.timestamp"))
    cut = F.lit(second_load).cast("timestamp")
    changed = {}
    for load, (arrived, matched) in enumerate([(F.col("timestamp") < cut, complete < cut), (F.col("timestamp") >= cut, complete >= cut)]):
        append_bronze_orders(orders.filter(arrived), history)
        fulfillment.fulfillment(pairs.filter(matched)).write.mode("append").partitionBy("event_date").parquet(durations)
        changed = jobs.update_marts(spark, read_bronze_orders(spark, history), read_bronze_fulfillment(spark, durations),
                                    target, os.path.join(root, f"staging-{load}"))
    published = jobs.published_marts(spark, target)
    return reduce(DataFrame.unionByName, [mart_days(published[name], name, changed[spec.source]) for name, spec in marts.MARTS.items()])


def mart_days(mart: DataFrame, name: str, refreshed: list | None) -> DataFrame:
    """Rows and totals of a mart for each date, and whether the date is among those refreshed (None: all are)."""
    def total(column: str, kind: str):
        return (F.sum(column) if column in mart.columns else F.lit(None)).cast(kind).alias(column)

    touched = F.lit(True) if refreshed is None else F.col("event_date").isin(refreshed)
    return mart.groupBy("event_date").agg(
        F.count("*").alias("mart_rows"), total("order_count", "bigint"), total("total_revenue", "decimal(18,2)")).select(
        F.lit(name).alias("mart"), "event_date", touched.alias("refreshed"), "mart_rows", "order_count", "total_revenue")


def retry_dead_letters(letters: DataFrame, history: str, still_dead: str, schema_ids: tuple[int, ...]) -> DataFrame:
    """Validate dead letters again by their original bytes, accepting all of ``schema_ids``.

    What passes joins the order history at ``history``; what fails again is kept in
    ``still_dead`` with its new reason. Both are stored with the message's position, and a
    position that is there already is left out, so a further run adds nothing. Returns each
    letter's outcome.
    """
    spark, position = letters.sparkSession, ["source_partition", "source_offset"]
    messages = letters.dropDuplicates(position).select(
        F.encode("key", "UTF-8").alias("key"), F.unbase64("raw_value_base64").alias("value"),
        F.struct(F.col("dlq_reason").alias("first_reason"), "source_topic").alias("topic"),
        F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
        F.col("kafka_timestamp").cast("timestamp").alias("timestamp"))
    tried = validation.classify_orders(decode.decode_orders(messages, schema_ids))
    where = [F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset")]
    passed = validation.valid_orders(tried, keep=("partition", "offset")).select(*BRONZE_ORDER_COLUMNS, *where)
    failed = validation.rejected_orders(tried).select(*where, "key", "topic.source_topic", "topic.first_reason",
                                                      F.col("dlq_reason").alias("second_reason"), "value")

    def add(rows: DataFrame, path: str, *partitions: str) -> None:
        if is_stored(spark, path):
            rows = rows.join(spark.read.parquet(path).select(*position), position, "left_anti")
        rows.write.mode("append").partitionBy(*partitions).parquet(path)

    add(passed, recovered_root(history), "event_date")
    add(failed, still_dead)
    outcome = [F.col("topic.first_reason").alias("first_reason"), F.col("dlq_reason").alias("second_reason")]
    recovered = {name: F.when(F.col("dlq_reason").isNull(), column).alias(name)
                 for name, column in zip(BRONZE_ORDER_COLUMNS, validation.typed_event_columns())}
    return tried.select(*where, *outcome, *[recovered[name] for name in ("event_id", "region", "total_revenue", "event_ts", "event_date")])


#: The order schema before the current one; its body has the same fields.
OLD_SCHEMA_ID = 3


def reprocess_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of a second validation of all dead letters, now that the older schema id is accepted."""
    root = fresh_folder(spark, "second-chance")
    return retry_dead_letters(ingest_dead_letters(spark, folder), os.path.join(root, "bronze_orders"),
                              os.path.join(root, "still_dead"), (ORDER_SCHEMA_ID, OLD_SCHEMA_ID))


def quarantine(spark: SparkSession, orders: str, durations: str) -> None:
    """Set aside the stored rows that would fail the hourly gate or the marts' not-null tests."""
    quarantine_rows(spark, HistoryFiles(orders), bronze_checks() + [
        expect_not_null(column) for column in ("country", "item_type", "sales_channel", "order_priority")])
    quarantine_rows(spark, HistoryFiles(durations, BRONZE_FULFILLMENT_SCHEMA),
                    [expect_not_null(column) for column in ("region", "sales_channel")])


def quarantine_and_refresh(spark: SparkSession, orders: str, durations: str, target: str, staging: str) -> DataFrame:
    """Quarantine faulty rows of both histories, then refresh the marts in ``target`` from the others.

    Freshness is judged at the newest order left; without any, nothing is published. Returns
    the rows of each history by date and the reasons they were set aside for (null: they stay).
    """
    quarantine(spark, orders, durations)
    kept = read_bronze_orders(spark, orders)
    newest = latest_partition(kept, allow_empty=True).agg(F.max("event_ts")).first()[0]
    if newest is not None:
        jobs.refresh(spark, kept, read_bronze_fulfillment(spark, durations), target, newest.astimezone(UTC), staging)
    parts = []
    for name, files in ((ORDER_HISTORY, HistoryFiles(orders)), (FULFILLMENT_HISTORY, HistoryFiles(durations, BRONZE_FULFILLMENT_SCHEMA))):
        for rows, reasons in ((files.read(spark), F.lit(None).cast("string")), (files.read_quarantined(spark), F.col("reasons"))):
            parts.append(rows.select(F.lit(name).alias("history"), "event_date", reasons.alias("reasons")))
    return reduce(DataFrame.unionByName, parts).groupBy("history", "event_date", "reasons").agg(F.count("*").alias("rows"))


def quarantine_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of both stored histories that stay and that go to quarantine, by date and reasons."""
    root = fresh_folder(spark, "quarantine")
    orders, durations = os.path.join(root, "bronze_orders"), os.path.join(root, "bronze_fulfillment")
    append_bronze_orders(read_table(spark, folder, ORDER_HISTORY), orders)
    read_table(spark, folder, FULFILLMENT_HISTORY).write.partitionBy("event_date").parquet(durations)
    return quarantine_and_refresh(spark, orders, durations, os.path.join(root, "marts"), os.path.join(root, "staging"))


def backfilled_marts(spark: SparkSession, folder: str) -> DataFrame:
    """The regional sales mart over a history that the stream and a backfill of the sales file share.

    The stream goes on after the backfill, and the marts count the orders of both.
    """
    run = IngestRun(spark, "backfilled-marts")
    run.subscribe(folder, ORDER_MESSAGES, "orders")
    history = run.path("bronze_orders")

    def stream() -> None:
        await_all([start_bronze_orders(run.stream("orders"), history, run.checkpoint("bronze_orders"))])

    stream()
    jobs.backfill(read_table(spark, folder, SALES_ROWS).select(*SALES_COLUMNS), history, run.path("rejects"), jobs.BACKFILL_TIME)
    stream()
    jobs.update_marts(spark, read_bronze_orders(spark, history), spark.createDataFrame([], BRONZE_FULFILLMENT_SCHEMA),
                      run.path("marts"), run.path("staging"))
    return jobs.published_marts(spark, run.path("marts"))["regional_sales"]
