"""Dashboard queries over the live metrics table and the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from orderlake.schemas import MONEY


def recent_windows(live: DataFrame, now: dt.datetime, lookback: str = "30 minutes") -> DataFrame:
    """Rows whose window starts at or after ``now - lookback``, newest window first."""
    since = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {lookback}")
    return live.filter(F.col("window_start") >= since).orderBy(F.col("window_start").desc())


def live_kpis(recent: DataFrame) -> DataFrame:
    """Total orders, exact total revenue and the exact number of distinct windows."""
    return recent.agg(
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        F.count_distinct("window_start").alias("windows"),
    )


def revenue_pivot(recent: DataFrame, regions: list[str]) -> DataFrame:
    """One row per window, one revenue column per listed region, gaps filled with 0.

    Revenue of every other region or spelling is in the column ``Other``, so the columns
    of a window add up to its revenue.
    """
    columns = [*regions, "Other"]
    region = F.when(F.col("region").isin(*regions), F.col("region")).otherwise("Other")
    pivot = recent.withColumn("region", region).groupBy("window_start").pivot("region", columns).agg(F.sum("revenue"))
    return pivot.fillna(0, subset=columns).orderBy("window_start")


def orders_by_channel(recent: DataFrame) -> DataFrame:
    """Summed order counts per channel; 0 when every count is null."""
    return recent.groupBy("sales_channel").agg(
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("orders"))


def live_order_total(live: DataFrame) -> DataFrame:
    """Sum of every window count; 0 for an empty table."""
    return live.agg(F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("total_orders"))


def mart_listing(mart: DataFrame) -> DataFrame:
    """A whole mart, newest date first."""
    return mart.orderBy(F.col("event_date").desc())


def rank_groups(df: DataFrame, by: str, value: Column, name: str, top_n: int | None = None) -> DataFrame:
    """Aggregate ``value`` per non-null ``by``, largest first, ties by ``by``; keep ``top_n`` if given.

    With ``top_n`` Spark plans a bounded top-k (``TakeOrderedAndProject``) instead of
    a full sort.
    """
    ranked = (df.filter(F.col(by).isNotNull()).groupBy(by).agg(value.alias(name))
              .orderBy(F.col(name).desc_nulls_last(), F.col(by).asc()))
    return ranked.limit(top_n) if top_n is not None else ranked


def revenue_by_region(regional_sales: DataFrame) -> DataFrame:
    """Revenue per region over all dates and countries."""
    return rank_groups(regional_sales, "region", F.sum("total_revenue").cast(MONEY), "total_revenue")


def top_items_by_revenue(top_items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` item types with the most revenue over all dates."""
    return rank_groups(top_items, "item_type", F.sum("total_revenue").cast(MONEY), "total_revenue", n)


def mean_fulfillment_by_region(fulfillment_time: DataFrame) -> DataFrame:
    """Unweighted mean of the mart's daily averages per region: each mart row weighs 1."""
    return rank_groups(fulfillment_time, "region", F.avg("avg_fulfillment_seconds").cast("double"),
                       "mean_avg_fulfillment_seconds")


def mean_margin_by_item(profit_margin: DataFrame) -> DataFrame:
    """Unweighted mean of the mart's percentages per item type, not a ratio of sums."""
    pct = F.col("profit_margin_pct")
    mean = (F.sum(pct).cast("decimal(28,3)") / F.count(pct)).cast("double")
    return rank_groups(profit_margin, "item_type", mean, "mean_profit_margin_pct")


def revenue_by_channel(channel_performance: DataFrame) -> DataFrame:
    """Revenue per sales channel over all dates and priorities."""
    return rank_groups(channel_performance, "sales_channel", F.sum("total_revenue").cast(MONEY),
                       "total_revenue")
