"""Time-window metrics over events and message logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from orderlake.functions.money import cents
from orderlake.functions.times import utc_date
from orderlake.schemas import LIVE_REVENUE


def live_metrics(orders: DataFrame, size: str = "1 minute") -> DataFrame:
    """Tumbling windows of ``event_ts`` by region and channel: events and exact revenue.

    Works on batch and streaming input alike; on a stream add a watermark first.
    """
    return (orders
            .groupBy(F.window("event_ts", size).alias("window"), "region", "sales_channel")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum(cents(F.col("total_revenue"))).alias("revenue"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "region", "sales_channel", "order_count",
                    F.col("revenue").cast(LIVE_REVENUE).alias("revenue")))


def topic_throughput(messages: DataFrame, size: str = "1 minute", seconds: int = 60) -> DataFrame:
    """Messages per topic and tumbling window of broker time, and their rate per second."""
    return (messages
            .groupBy("topic", F.window("timestamp", size).alias("window"))
            .agg(F.count(F.lit(1)).alias("messages"))
            .select("topic", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "messages",
                    (F.col("messages") / F.lit(float(seconds))).alias("per_second")))


def rejections_by_minute(classified: DataFrame) -> DataFrame:
    """Rejected messages per reason and broker minute, beside all messages of that minute.

    One aggregation by (minute, reason) including the valid rows, then a window sum
    per minute over that small result gives the minute's total.
    """
    per_reason = (classified
                  .groupBy(F.window("timestamp", "1 minute").start.alias("window_start"), "dlq_reason")
                  .agg(F.count(F.lit(1)).alias("n")))
    minute = Window.partitionBy("window_start")
    return (per_reason
            .withColumn("messages", F.sum("n").over(minute))
            .filter(F.col("dlq_reason").isNotNull())
            .select("window_start", "dlq_reason", F.col("n").alias("rejected"), "messages"))


def late_order_events(valid: DataFrame, lateness_seconds: int = 60) -> DataFrame:
    """Per event date: valid events, those reaching the broker over ``lateness_seconds`` late,
    and the greatest delay in whole seconds (truncated toward zero)."""
    delay = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_ts"))
    return (valid.select("event_date", delay.alias("delay_micros"))
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("valid_events"),
                 F.count_if(F.col("delay_micros") > lateness_seconds * 1_000_000).alias("late_events"),
                 F.max("delay_micros").alias("max_delay_micros"))
            .select("event_date", "valid_events", "late_events",
                    F.call_function("div", F.col("max_delay_micros"), F.lit(1_000_000))
                    .cast("bigint").alias("max_delay_seconds")))


def live_vs_bronze(live: DataFrame, history: DataFrame) -> DataFrame:
    """Live per-minute counts against stored rows per day, region and channel.

    Both sides are aggregated before the full outer join, so the join sees one row
    per key and side. Rows with a null region or channel are left out.
    """
    keys = ["event_date", "region", "sales_channel"]
    live_daily = (live.filter(F.col("region").isNotNull() & F.col("sales_channel").isNotNull())
                  .groupBy(utc_date(F.col("window_start")).alias("event_date"), "region", "sales_channel")
                  .agg(F.sum("order_count").alias("live_orders")))
    stored = (history.filter(F.col("region").isNotNull() & F.col("sales_channel").isNotNull())
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("stored_orders")))
    joined = live_daily.join(stored, keys, "full")
    return joined.select(
        *keys,
        F.coalesce(F.col("live_orders"), F.lit(0)).cast("bigint").alias("live_orders"),
        F.coalesce(F.col("stored_orders"), F.lit(0)).cast("bigint").alias("stored_orders"),
    ).withColumn("difference", F.col("stored_orders") - F.col("live_orders"))
