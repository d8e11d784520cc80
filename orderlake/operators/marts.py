"""Daily marts over stored order and fulfillment history.

Every mart key starts with ``event_date``. Group values are compared as exact text
and null forms its own group. Money is summed exactly in cents. The four order
marts are roll-ups of one additive measure set, so a job that builds all of them
can aggregate the history once at the finest grain and roll that up (see
``order_measures`` and ``rollup_orders``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F, types as T

from orderlake.functions.money import cents, ratio_half_up
from orderlake.schemas import MONEY

ORDER_MEASURES = ("order_count", "total_units_sold", "total_revenue", "total_cost", "total_profit")
ORDER_GRAIN = ("event_date", "region", "country", "item_type", "sales_channel", "order_priority")


def order_measures(orders: DataFrame, grain: tuple[str, ...] = ORDER_GRAIN) -> DataFrame:
    """Per-row additive measures at ``grain``: one event, its units and its amounts in cents."""
    return orders.select(
        *grain,
        F.lit(1).cast("bigint").alias("order_count"),
        F.col("units_sold").cast("bigint").alias("total_units_sold"),
        cents(F.col("total_revenue")).alias("total_revenue"),
        cents(F.col("total_cost")).alias("total_cost"),
        cents(F.col("total_profit")).alias("total_profit"),
    )


def rollup_orders(measures: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Sum additive measures up to ``keys``; a group whose amounts are all null stays null."""
    return measures.groupBy(*keys).agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("total_units_sold").cast("bigint").alias("total_units_sold"),
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
        F.sum("total_cost").cast(MONEY).alias("total_cost"),
        F.sum("total_profit").cast(MONEY).alias("total_profit"),
    )


def order_cube(orders: DataFrame) -> DataFrame:
    """History aggregated once at the finest mart grain; every order mart rolls up from it."""
    return rollup_orders(order_measures(orders), ORDER_GRAIN)


def _measures(source: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Accept raw order history or an ``order_cube``."""
    if "order_count" in source.columns:
        return source
    return order_measures(source, keys)


REGIONAL_SALES_KEYS = ("event_date", "region", "country")
TOP_ITEMS_KEYS = ("event_date", "item_type")
PROFIT_MARGIN_KEYS = ("event_date", "item_type", "sales_channel")
CHANNEL_PERFORMANCE_KEYS = ("event_date", "sales_channel", "order_priority")
FULFILLMENT_TIME_KEYS = ("event_date", "region", "sales_channel")


def regional_sales(orders: DataFrame) -> DataFrame:
    """By date, region and country: events, units, revenue and profit."""
    return rollup_orders(_measures(orders, REGIONAL_SALES_KEYS), REGIONAL_SALES_KEYS).select(
        *REGIONAL_SALES_KEYS, "order_count", "total_units_sold", "total_revenue", "total_profit")


def top_items(orders: DataFrame) -> DataFrame:
    """By date and item type: the same four measures; no rank and no limit."""
    return rollup_orders(_measures(orders, TOP_ITEMS_KEYS), TOP_ITEMS_KEYS).select(
        *TOP_ITEMS_KEYS, "order_count", "total_units_sold", "total_revenue", "total_profit")


def profit_margin(orders: DataFrame) -> DataFrame:
    """By date, item type and channel: revenue, cost, profit and the margin of the sums.

    ``profit_margin_pct`` is 100 x profit / revenue, half up to 3 places; null at zero
    or null revenue. Values beyond +-1000 % are kept.
    """
    sums = rollup_orders(_measures(orders, PROFIT_MARGIN_KEYS), PROFIT_MARGIN_KEYS)
    pct = ratio_half_up(F.col("total_profit"), 2, F.col("total_revenue"), 2, 3, factor=100)
    return sums.select(*PROFIT_MARGIN_KEYS, "total_revenue", "total_cost", "total_profit",
                       pct.cast(T.DecimalType(18, 3)).alias("profit_margin_pct"))


def channel_performance(orders: DataFrame) -> DataFrame:
    """By date, channel and priority: events, revenue and average order value (half up to cents)."""
    sums = rollup_orders(_measures(orders, CHANNEL_PERFORMANCE_KEYS), CHANNEL_PERFORMANCE_KEYS)
    avg = ratio_half_up(F.col("total_revenue"), 2, F.col("order_count"), 0, 2)
    return sums.select(*CHANNEL_PERFORMANCE_KEYS, "order_count", "total_revenue",
                       avg.cast(MONEY).alias("avg_order_value"))


def fulfillment_time(fulfillment: DataFrame) -> DataFrame:
    """By date, region and channel: mean, least and greatest fulfillment seconds, and matches."""
    return fulfillment.groupBy(*FULFILLMENT_TIME_KEYS).agg(
        F.avg("fulfillment_seconds").cast("double").alias("avg_fulfillment_seconds"),
        F.min("fulfillment_seconds").cast("bigint").alias("min_fulfillment_seconds"),
        F.max("fulfillment_seconds").cast("bigint").alias("max_fulfillment_seconds"),
        F.count(F.lit(1)).alias("order_count"),
    )


def fulfillment_days(orders: DataFrame) -> DataFrame:
    """The older fulfillment mart from business dates: days from order to ship date.

    Only rows with both dates and ``ship_date >= order_date`` count.
    """
    days = F.datediff(F.col("ship_date"), F.col("order_date"))
    return (orders
            .filter(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()
                    & (F.col("ship_date") >= F.col("order_date")))
            .select(*FULFILLMENT_TIME_KEYS, days.alias("days"))
            .groupBy(*FULFILLMENT_TIME_KEYS).agg(
                F.avg("days").cast("double").alias("avg_fulfillment_days"),
                F.min("days").cast("int").alias("min_fulfillment_days"),
                F.max("days").cast("int").alias("max_fulfillment_days"),
                F.count(F.lit(1)).alias("order_count")))


def sales_report(sales: DataFrame) -> DataFrame:
    """The regional sales mart with totals per region and day, shares and the day before.

    ``level`` tells a total from a line whose region or country is null in the data.
    ``previous_revenue`` is that of the same line on the calendar day before.
    """
    keys = [F.col(name) for name in REGIONAL_SALES_KEYS]
    lines = sales.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.grouping_id().alias("totals"), F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"))
    level = F.when(F.col("totals") == 0, "country").when(F.col("totals") == 1, "region").otherwise("day")
    revenue = F.col("total_revenue").cast("double")
    day = F.max(F.when(F.col("level") == "day", revenue)).over(Window.partitionBy("event_date"))
    line = Window.partitionBy("level", "region", "country").orderBy("event_date")
    follows = F.lag("event_date").over(line) == F.date_sub("event_date", 1)
    return lines.withColumn("level", level).select(
        "event_date", "level", "region", "country", "order_count", "total_revenue",
        F.try_divide(100 * revenue, day).alias("share_pct"),
        F.when(follows, F.lag("total_revenue").over(line)).alias("previous_revenue"))


@dataclass(frozen=True)
class MartSpec:
    """A published mart: how to build it, from which history, its key and column types."""
    name: str
    build: object
    source: str  # "orders" or "fulfillment"
    keys: tuple[str, ...]
    schema: T.StructType


_D, _S, _L = T.DateType(), T.StringType(), T.LongType()
_PCT = T.DecimalType(18, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


MARTS: dict[str, MartSpec] = {
    "regional_sales": MartSpec(
        "regional_sales", regional_sales, "orders", REGIONAL_SALES_KEYS,
        _schema(("event_date", _D), ("region", _S), ("country", _S), ("order_count", _L),
                ("total_units_sold", _L), ("total_revenue", MONEY), ("total_profit", MONEY))),
    "top_items": MartSpec(
        "top_items", top_items, "orders", TOP_ITEMS_KEYS,
        _schema(("event_date", _D), ("item_type", _S), ("order_count", _L),
                ("total_units_sold", _L), ("total_revenue", MONEY), ("total_profit", MONEY))),
    "profit_margin": MartSpec(
        "profit_margin", profit_margin, "orders", PROFIT_MARGIN_KEYS,
        _schema(("event_date", _D), ("item_type", _S), ("sales_channel", _S), ("total_revenue", MONEY),
                ("total_cost", MONEY), ("total_profit", MONEY), ("profit_margin_pct", _PCT))),
    "channel_performance": MartSpec(
        "channel_performance", channel_performance, "orders", CHANNEL_PERFORMANCE_KEYS,
        _schema(("event_date", _D), ("sales_channel", _S), ("order_priority", _S), ("order_count", _L),
                ("total_revenue", MONEY), ("avg_order_value", MONEY))),
    "fulfillment_time": MartSpec(
        "fulfillment_time", fulfillment_time, "fulfillment", FULFILLMENT_TIME_KEYS,
        _schema(("event_date", _D), ("region", _S), ("sales_channel", _S),
                ("avg_fulfillment_seconds", T.DoubleType()), ("min_fulfillment_seconds", _L),
                ("max_fulfillment_seconds", _L), ("order_count", _L))),
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def build_marts(orders: DataFrame, fulfillment: DataFrame, cube: DataFrame | None = None) -> dict[str, DataFrame]:
    """All five marts in their declared types; order marts roll up from ``cube`` when given."""
    order_source = cube if cube is not None else orders
    return {name: conform(spec.build(order_source if spec.source == "orders" else fulfillment), spec.schema)
            for name, spec in MARTS.items()}
