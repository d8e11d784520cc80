"""Batch queries over stored history, the live serving table and the sales file."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import events, marts, metrics, quality, serving
from orderlake.schemas import REGIONS
from orderlake.sources.tables import latest_partition as newest_rows, read_table

ORDER_HISTORY = "order_history"
FULFILLMENT_HISTORY = "fulfillment_history"
MINUTE_METRICS = "minute_metrics"
SALES_ROWS = "sales_rows"

UTC = dt.timezone.utc
# Reporting instants of the sample period: the hourly refresh after its last day,
# and the moment the live dashboard is shown.
REFRESH_TIME = dt.datetime(2024, 5, 10, 0, 30, tzinfo=UTC)
DASHBOARD_TIME = dt.datetime(2024, 5, 9, 18, 0, tzinfo=UTC)


def history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDER_HISTORY)


def fulfillment_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FULFILLMENT_HISTORY)


def live_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MINUTE_METRICS)


def regional_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales by region and country over all order history."""
    return marts.regional_sales(history(spark, folder))


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales per country with totals per region and day, shares of the day and the day before."""
    return marts.sales_report(marts.regional_sales(history(spark, folder)))


def top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales by item type over all order history."""
    return marts.top_items(history(spark, folder))


def profit_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Daily profit margin by item type and channel."""
    return marts.profit_margin(history(spark, folder))


def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily events, revenue and average order value by channel and priority."""
    return marts.channel_performance(history(spark, folder))


def fulfillment_time(spark: SparkSession, folder: str) -> DataFrame:
    """Daily fulfillment seconds by region and channel."""
    return marts.fulfillment_time(fulfillment_history(spark, folder))


def fulfillment_days(spark: SparkSession, folder: str) -> DataFrame:
    """Daily days from order date to ship date by region and channel."""
    return marts.fulfillment_days(history(spark, folder))


def latest_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the newest stored event date."""
    return newest_rows(history(spark, folder))


def freshness_check(spark: SparkSession, folder: str, now: dt.datetime = REFRESH_TIME) -> DataFrame:
    """Fails when the newest partition is empty or its newest event is over six hours old."""
    return quality.check_freshness(newest_rows(history(spark, folder), allow_empty=True), now)


def bronze_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 gate checks over the newest stored partition."""
    return quality.quality_report(newest_rows(history(spark, folder)))


def quality_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 gate checks for every stored date at once."""
    return quality.quality_by_partition(history(spark, folder))


def _all_marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All five marts, each aggregated directly: the key tests need only key columns, so
    each branch reads two or three columns and shuffles once."""
    return marts.build_marts(history(spark, folder), fulfillment_history(spark, folder))


def mart_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The 14 not-null tests on mart key columns."""
    built = _all_marts(spark, folder)
    parts = [quality.mart_null_keys(built[name], name, spec.keys) for name, spec in marts.MARTS.items()]
    return reduce(DataFrame.unionByName, parts)


def mart_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The five key-uniqueness tests: mart keys found more than once."""
    built = _all_marts(spark, folder)
    parts = [quality.duplicate_keys(built[name], name, spec.keys) for name, spec in marts.MARTS.items()]
    return reduce(DataFrame.unionByName, parts)


def mart_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Regional sales built from all stored rows against one built from distinct rows."""
    rows = history(spark, folder)
    return quality.snapshot_diff(marts.regional_sales(rows), marts.regional_sales(quality.distinct_history(rows)))


def duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids stored more than once, with their count and distinct full rows."""
    return quality.duplicate_event_ids(history(spark, folder))


def live_vs_bronze_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Live per-minute counts against stored rows per day, region and channel."""
    return metrics.live_vs_bronze(live_table(spark, folder), history(spark, folder))


def live_order_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total orders across all live windows; 0 when there are none."""
    return serving.live_order_total(live_table(spark, folder))


def recent_windows(spark: SparkSession, folder: str, now: dt.datetime = DASHBOARD_TIME) -> DataFrame:
    """Live rows of the last 30 minutes, newest first."""
    return serving.recent_windows(live_table(spark, folder), now)


def live_kpis(spark: SparkSession, folder: str, now: dt.datetime = DASHBOARD_TIME) -> DataFrame:
    """Orders, revenue and windows over the last 30 minutes."""
    return serving.live_kpis(serving.recent_windows(live_table(spark, folder), now))


def orders_by_channel(spark: SparkSession, folder: str, now: dt.datetime = DASHBOARD_TIME) -> DataFrame:
    """Recent order counts per sales channel."""
    return serving.orders_by_channel(serving.recent_windows(live_table(spark, folder), now))


def revenue_pivot(spark: SparkSession, folder: str, now: dt.datetime = DASHBOARD_TIME) -> DataFrame:
    """Recent revenue per window with one column per region."""
    return serving.revenue_pivot(serving.recent_windows(live_table(spark, folder), now), list(REGIONS))


def mart_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The regional sales mart, newest date first."""
    return serving.mart_listing(marts.regional_sales(history(spark, folder)))


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per region over the regional sales mart, largest first."""
    return serving.revenue_by_region(marts.regional_sales(history(spark, folder)))


def top_items_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten item types with the most revenue."""
    return serving.top_items_by_revenue(marts.top_items(history(spark, folder)))


def mean_fulfillment_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of daily average fulfillment seconds per region."""
    return serving.mean_fulfillment_by_region(marts.fulfillment_time(fulfillment_history(spark, folder)))


def mean_margin_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of daily margin percentages per item type."""
    return serving.mean_margin_by_item(marts.profit_margin(history(spark, folder)))


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per sales channel over the channel mart, largest first."""
    return serving.revenue_by_channel(marts.channel_performance(history(spark, folder)))


def contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales rows the event contract refuses, with every offending column."""
    return events.contract_violations(read_table(spark, folder, SALES_ROWS))
