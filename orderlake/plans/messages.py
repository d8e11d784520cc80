"""Batch queries over the order and shipment topics and the stored consumer positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.operators import decode, fulfillment, marts, metrics, monitoring, trail, validation
from orderlake.plans.history import ORDER_HISTORY, SALES_ROWS
from orderlake.schemas import ORDERS_TOPIC, SHIPMENTS_TOPIC
from orderlake.sources.messages import read_topic
from orderlake.sources.tables import read_table, table_path

ORDER_MESSAGES = "order_messages"
SHIPMENT_MESSAGES = "shipment_messages"
CONSUMER_OFFSETS = "consumer_offsets"


def classified(spark: SparkSession, folder: str) -> DataFrame:
    """Every order message decoded and labelled (all columns kept)."""
    messages = read_topic(spark, table_path(folder, ORDER_MESSAGES))
    return validation.classify_orders(decode.decode_orders(messages))


def valid_events(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid order events with typed times, optionally keeping message columns."""
    return validation.valid_orders(classified(spark, folder), keep)


def shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Valid shipments of the shipment topic."""
    return decode.valid_shipments(read_topic(spark, table_path(folder, SHIPMENT_MESSAGES)))


def classified_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each order message with its key, body ids and the first rule it breaks (null if valid)."""
    return validation.classified_view(classified(spark, folder))


def topic_regional_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily regional sales straight from the order topic: decode, validate, keep the valid
    events and aggregate them as the regional sales mart does over stored history."""
    return marts.regional_sales(valid_events(spark, folder))


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Order messages per outcome: valid, or rejected for each reason."""
    return validation.rejection_summary(classified(spark, folder))


def valid_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded shipment messages with typed shipping time; malformed ones dropped."""
    return shipments(spark, folder)


def shipment_drop_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment messages per cause: bad header, bad body, bad time, or valid."""
    return decode.shipment_drop_summary(read_topic(spark, table_path(folder, SHIPMENT_MESSAGES)))


def shipment_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Valid orders joined to valid shipments shipped within two minutes of the order."""
    return fulfillment.shipment_matches(valid_events(spark, folder), shipments(spark, folder))


def shipment_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per order date, valid order messages and how many found a shipment in time."""
    return fulfillment.shipment_match_rate(valid_events(spark, folder), shipments(spark, folder))


def minute_order_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute valid order counts and revenue by region and channel, in batch."""
    return metrics.live_metrics(valid_events(spark, folder))


def rejections_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected order messages per reason and broker minute, beside the minute's total."""
    return metrics.rejections_by_minute(classified(spark, folder))


def late_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per event date, valid events that reached the broker over a minute late."""
    return metrics.late_order_events(valid_events(spark, folder, keep=("timestamp",)))


def _both_topics(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_topic(spark, table_path(folder, ORDER_MESSAGES)).withColumn("topic", F.lit(ORDERS_TOPIC))
    ships = read_topic(spark, table_path(folder, SHIPMENT_MESSAGES)).withColumn("topic", F.lit(SHIPMENTS_TOPIC))
    return orders.unionByName(ships)


def topic_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per second for each topic over one-minute windows of broker time."""
    return metrics.topic_throughput(_both_topics(spark, folder).select("topic", "timestamp"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Unread messages per consumer group and topic, summed over partitions."""
    messages = _both_topics(spark, folder).select("topic", "partition", "offset")
    return monitoring.consumer_lag(messages, read_table(spark, folder, CONSUMER_OFFSETS))


def batch_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Messages each streaming query consumed per committed micro-batch."""
    return monitoring.batch_progress(read_table(spark, folder, CONSUMER_OFFSETS))


def order_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every order id in the sales file, both topics and stored history, and its first gap."""
    return trail.order_trail(read_table(spark, folder, SALES_ROWS), classified_orders(spark, folder),
                             read_table(spark, folder, ORDER_HISTORY), shipments(spark, folder))
