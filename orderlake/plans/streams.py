"""Streaming ingest over stored topics.

Each query streams the stored topic tables (the offline stand-in for the broker) where
they lie, with bounded triggers and a fresh folder below the shared checkpoint root, and
returns what the sinks hold.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderlake.functions.times import utc_date
from orderlake.operators import metrics
from orderlake.operators.monitoring import log_ends
from orderlake.plans import messages as message_plans
from orderlake.plans.history import MINUTE_METRICS, UTC
from orderlake.schemas import DEAD_LETTER_SCHEMA, LIVE_METRIC_KEYS
from orderlake.session import fresh_folder
from orderlake.sinks.tables import VersionedTable, write_messages_as_is
from orderlake.sources.messages import read_stored_topic_stream, read_topic, read_topic_stream
from orderlake.sources.tables import read_bronze_fulfillment, read_bronze_orders, read_table, table_path
from orderlake.streaming import queries as sq
from orderlake.streaming.progress import (ProgressRecorder, read_progress, recorded_positions, stream_measures,
                                          unread_messages)
from orderlake.streaming.replay import replay_in_slices

LIVE_COLUMNS = ["window_start", "window_end", "region", "sales_channel", "order_count", "revenue"]


class IngestRun:
    """Folders of one ingest run: message logs, sinks and per-query checkpoints."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = fresh_folder(spark, purpose)
        self.stored: dict[str, tuple[str, str]] = {}

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def checkpoint(self, query: str) -> str:
        return self.path("checkpoints", query)

    def subscribe(self, folder: str, table: str, topic: str) -> None:
        """Stream ``topic`` from a stored table instead of this run's own message log."""
        self.stored[topic] = (folder, table)

    @property
    def partitions(self) -> int:
        """State partitions for this run's stateful queries: one per core of the cluster
        (the session's shuffle setting where the core count is not visible)."""
        try:
            return self.spark.sparkContext.defaultParallelism
        except Exception:
            return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def stream(self, topic: str) -> DataFrame:
        if topic in self.stored:
            return read_stored_topic_stream(self.spark, *self.stored[topic])
        return read_topic_stream(self.spark, self.path("topics", topic))

    def live_table(self, folder: str) -> VersionedTable:
        """The live serving table, seeded with the stored minute metrics."""
        table = VersionedTable(self.path("live_metrics"), LIVE_METRIC_KEYS)
        table.seed(read_table(self.spark, folder, MINUTE_METRICS).select(*LIVE_COLUMNS))
        return table


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """Dead letters stored as keyed JSON messages, with the JSON fields as columns."""
    stored = spark.read.parquet(path)
    return stored.select("key", F.from_json("value", DEAD_LETTER_SCHEMA).alias("v")).select("key", "v.*")


def ingest_bronze_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stored order history after streaming the whole order topic."""
    run = IngestRun(spark, "bronze-orders")
    run.subscribe(folder, message_plans.ORDER_MESSAGES, "orders")
    q = sq.start_bronze_orders(run.stream("orders"), run.path("bronze_orders"), run.checkpoint("bronze_orders"))
    sq.await_all([q])
    return read_bronze_orders(spark, run.path("bronze_orders"))


def ingest_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters published while streaming the whole order topic."""
    run = IngestRun(spark, "dead-letters")
    run.subscribe(folder, message_plans.ORDER_MESSAGES, "orders")
    q = sq.start_dead_letters(run.stream("orders"), run.path("dead_letters"), run.checkpoint("dead_letters"))
    sq.await_all([q])
    return read_dead_letters(spark, run.path("dead_letters"))


def ingest_live_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The live serving table after upserting per-minute metrics of the whole order topic."""
    run = IngestRun(spark, "live-metrics")
    run.subscribe(folder, message_plans.ORDER_MESSAGES, "orders")
    table = run.live_table(folder)
    q = sq.start_live_metrics(run.stream("orders"), table, run.checkpoint("live_metrics"), partitions=run.partitions)
    sq.await_all([q])
    return table.read(spark).select(*LIVE_COLUMNS)


def ingest_fulfillment(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fulfillment durations after streaming both topics through the interval join."""
    run = IngestRun(spark, "fulfillment")
    run.subscribe(folder, message_plans.ORDER_MESSAGES, "orders")
    run.subscribe(folder, message_plans.SHIPMENT_MESSAGES, "order_shipped")
    q = sq.start_fulfillment(run.stream("orders"), run.stream("order_shipped"),
                             run.path("bronze_fulfillment"), run.checkpoint("fulfillment"), partitions=run.partitions)
    sq.await_all([q])
    return read_bronze_fulfillment(spark, run.path("bronze_fulfillment"))


def start_ingest(run: IngestRun, folder: str) -> list:
    """Start the four ingest queries, each on its own checkpoint."""
    return sq.start_ingest_job(run.stream("orders"), run.stream("order_shipped"), run.root,
                               run.live_table(folder), run.path("checkpoints"), partitions=run.partitions)


def ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole ingest job over both topics and report rows per sink."""
    run = IngestRun(spark, "ingest")
    run.subscribe(folder, message_plans.ORDER_MESSAGES, "orders")
    run.subscribe(folder, message_plans.SHIPMENT_MESSAGES, "order_shipped")
    sq.await_all(start_ingest(run, folder))
    table = VersionedTable(run.path("live_metrics"), LIVE_METRIC_KEYS)
    counts = [
        ("bronze_orders", read_bronze_orders(spark, run.path("bronze_orders")).count()),
        ("dead_letters", spark.read.parquet(run.path("dead_letters")).count()),
        ("live_metrics", table.read(spark).count()),
        ("bronze_fulfillment", read_bronze_fulfillment(spark, run.path("bronze_fulfillment")).count()),
    ]
    return spark.createDataFrame(counts, "sink string, rows bigint")


# The table that each query of the ingest job fills, and the topics it reads.
SINKS = {"bronze_orders": "bronze_orders", "dead_letters": "dead_letters", "live_metrics": "live_metrics",
         "fulfillment": "bronze_fulfillment"}
SUBSCRIPTIONS = [(query, "orders") for query in SINKS] + [("fulfillment", "order_shipped")]


def _sink(column: str = "query") -> Column:
    return F.create_map(*[F.lit(name) for pair in SINKS.items() for name in pair])[F.col(column)].alias("sink")


def stream_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Measures that the four ingest queries recorded about themselves, summed over their batches."""
    run = IngestRun(spark, "metrics")
    run.subscribe(folder, message_plans.ORDER_MESSAGES, "orders")
    run.subscribe(folder, message_plans.SHIPMENT_MESSAGES, "order_shipped")
    with ProgressRecorder(spark, run.path("progress")):
        sq.await_all(start_ingest(run, folder))
    measures = stream_measures(read_progress(spark, run.path("progress")))
    return measures.select(_sink(), "batches", "input_rows", "late_rows", "busy_seconds", "rows_per_second")


MESSAGES_STOP = dt.datetime(2024, 5, 9, 12, tzinfo=UTC)


def ingest_lag(spark: SparkSession, folder: str, stop: dt.datetime = MESSAGES_STOP) -> DataFrame:
    """How far each ingest query is behind after messages went on arriving past its end at ``stop``."""
    run = IngestRun(spark, "lag")
    topics = {"orders": message_plans.ORDER_MESSAGES, "order_shipped": message_plans.SHIPMENT_MESSAGES}
    stored = {topic: read_topic(spark, table_path(folder, table)) for topic, table in topics.items()}
    early = F.col("timestamp") < F.lit(stop).cast("timestamp")
    for topic, messages in stored.items():
        write_messages_as_is(messages.filter(early), run.path("topics", topic))
    with ProgressRecorder(spark, run.path("progress")):
        sq.await_all(start_ingest(run, folder))
    for topic, messages in stored.items():
        write_messages_as_is(messages.filter(~early), run.path("topics", topic))
    return lag_of(run).select(_sink("group_id"), "topic", "partition", "position", "log_end", "lag")


def lag_of(run: IngestRun) -> DataFrame:
    """Unread messages per query, topic and partition, from the positions that ``run`` recorded."""
    logs = [read_topic(run.spark, run.path("topics", topic)).select(F.lit(topic).alias("topic"), "partition", "offset")
            for topic in ("orders", "order_shipped")]
    return unread_messages(recorded_positions(read_progress(run.spark, run.path("progress"))),
                           log_ends(logs[0].unionByName(logs[1])),
                           run.spark.createDataFrame(SUBSCRIPTIONS, "group_id string, topic string"))


def stream_rejection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running outcome counts after streaming the whole order topic."""
    run = IngestRun(spark, "rejection-counts")
    run.subscribe(folder, message_plans.ORDER_MESSAGES, "orders")
    table = VersionedTable(run.path("rejection_counts"), ["dlq_reason"])
    q = sq.start_rejection_counts(run.stream("orders"), table, run.checkpoint("rejection_counts"),
                                  partitions=run.partitions)
    sq.await_all([q])
    return table.read_latest_version(spark).select("dlq_reason", "messages")


REPLAY_SLICES = 12


def live_metrics_late_drops(spark: SparkSession, folder: str, slices: int = REPLAY_SLICES) -> DataFrame:
    """Per-minute windows: events the live stream counted across real micro-batches, all
    valid events of the window, and how many the 1-minute watermark dropped.

    The order topic is replayed in broker-time slices, one bounded run per slice on a
    shared checkpoint, into a serving table seeded with the stored minute metrics.
    ``served_orders`` is the window's count in that table after the run.
    """
    run = IngestRun(spark, "late-drops")
    table = run.live_table(folder)
    topics = {"orders": read_topic(spark, table_path(folder, message_plans.ORDER_MESSAGES))}

    def run_slice(_: int) -> None:
        sq.await_all([sq.start_live_metrics(run.stream("orders"), table, run.checkpoint("live_metrics"),
                                            partitions=run.partitions)])

    replay_in_slices(topics, run.path("topics"), slices, run_slice)
    stored = spark.read.parquet(table.path)
    streamed = (stored.filter(F.col("version") >= 0)
                .groupBy(*LIVE_METRIC_KEYS)
                .agg(F.max_by("order_count", "version").alias("streamed_orders")))
    served = table.read(spark).select(*LIVE_METRIC_KEYS, F.col("order_count").alias("served_orders"))
    everything = metrics.live_metrics(message_plans.valid_events(spark, folder)).select(
        *LIVE_METRIC_KEYS, "window_end", F.col("order_count").alias("all_orders"))
    return (everything.join(streamed, LIVE_METRIC_KEYS, "left").join(served, LIVE_METRIC_KEYS, "left")
            .select(*LIVE_METRIC_KEYS, "window_end", "all_orders",
                    F.coalesce("streamed_orders", F.lit(0)).alias("streamed_orders"),
                    (F.col("all_orders") - F.coalesce("streamed_orders", F.lit(0))).alias("dropped_orders"),
                    "served_orders"))


def fulfillment_late_matches(spark: SparkSession, folder: str, slices: int = REPLAY_SLICES) -> DataFrame:
    """Per order date: matches the batch join finds, those the stream join kept across
    real micro-batches under 2-minute watermarks, and those lost to expired state."""
    run = IngestRun(spark, "late-matches")
    topics = {
        "orders": read_topic(spark, table_path(folder, message_plans.ORDER_MESSAGES)),
        "order_shipped": read_topic(spark, table_path(folder, message_plans.SHIPMENT_MESSAGES)),
    }

    def run_slice(_: int) -> None:
        sq.await_all([sq.start_fulfillment(run.stream("orders"), run.stream("order_shipped"),
                                           run.path("bronze_fulfillment"), run.checkpoint("fulfillment"),
                                           partitions=run.partitions)])

    replay_in_slices(topics, run.path("topics"), slices, run_slice)
    kept = (read_bronze_fulfillment(spark, run.path("bronze_fulfillment"))
            .groupBy("event_date").agg(F.count(F.lit(1)).alias("stream_matches")))
    batch = (message_plans.shipment_matches(spark, folder)
             .groupBy(utc_date(F.col("event_ts")).alias("event_date"))
             .agg(F.count(F.lit(1)).alias("batch_matches")))
    return (batch.join(kept, "event_date", "full")
            .select("event_date",
                    F.coalesce("batch_matches", F.lit(0)).alias("batch_matches"),
                    F.coalesce("stream_matches", F.lit(0)).alias("stream_matches"))
            .withColumn("lost_matches", F.col("batch_matches") - F.col("stream_matches")))
