"""Match orders to shipments and measure fulfillment time.

The match is an inner interval join: the shipment names the order's event id and
was shipped no earlier than the order and at most ``within`` after it, both bounds
inclusive. The equality on event ids lets Spark hash- or sort-merge-join on them;
the time bound is a residual filter and, in a stream, bounds the join state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderlake.functions.times import whole_seconds_between

MATCH_WINDOW = "120 seconds"


def match_shipments(orders: DataFrame, shipments: DataFrame, within: str = MATCH_WINDOW,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per matching (order, shipment) pair; copies on either side pair separately.

    ``keep`` names further shipment columns to carry along.

    ``orders`` are valid order events (``event_id``, ``order_id``, ``event_ts``, ...),
    ``shipments`` valid shipments (``event_id``, ``placed_event_id``, ``shipped_ts``).

    Spark takes decoded messages for far smaller than they are and would send millions of
    them to every executor. The hint keeps the join a distributed one.
    """
    o = orders.alias("o")
    s = shipments.select(F.col("event_id").alias("shipment_event_id"), "placed_event_id", "shipped_ts", *keep).alias("s").hint("merge")
    cond = ((F.col("s.placed_event_id") == F.col("o.event_id"))
            & (F.col("s.shipped_ts") >= F.col("o.event_ts"))
            & (F.col("s.shipped_ts") <= F.col("o.event_ts") + F.expr(f"INTERVAL {within}")))
    return o.join(s, cond, "inner")


def shipment_matches(orders: DataFrame, shipments: DataFrame, within: str = MATCH_WINDOW) -> DataFrame:
    """Matched pairs with both event ids, both times and whole fulfillment seconds."""
    return match_shipments(orders, shipments, within).select(
        F.col("o.event_id").alias("order_event_id"),
        F.col("shipment_event_id"),
        F.col("o.order_id").alias("order_id"),
        F.col("o.event_ts").alias("event_ts"),
        F.col("s.shipped_ts").alias("shipped_ts"),
        whole_seconds_between(F.col("o.event_ts"), F.col("s.shipped_ts")).alias("fulfillment_seconds"),
    )


def fulfillment(matched: DataFrame) -> DataFrame:
    """The stored form of a match: the order's date, region and channel, and its seconds."""
    return matched.select(
        F.col("o.event_date").alias("event_date"),
        F.col("o.region").alias("region"),
        F.col("o.sales_channel").alias("sales_channel"),
        whole_seconds_between(F.col("o.event_ts"), F.col("s.shipped_ts")).alias("fulfillment_seconds"),
    )


def shipment_match_rate(orders: DataFrame, shipments: DataFrame, within: str = MATCH_WINDOW) -> DataFrame:
    """Per order date: valid order rows, those in at least one match, and the percentage.

    Copies of an order or a shipment are folded before the join, with the orders' number
    kept, so an event id with very many copies costs one row. A correlated ``EXISTS``,
    planned as an existence join, then flags each order once however many shipments match.
    As in ``match_shipments``, neither side is sent to every executor.
    """
    sent = orders.groupBy("event_date", "event_id", "event_ts").agg(F.count(F.lit(1)).alias("copies"))
    s = shipments.select("placed_event_id", "shipped_ts").distinct().alias("s").hint("merge")
    cond = ((F.col("s.placed_event_id") == F.col("event_id").outer())
            & (F.col("s.shipped_ts") >= F.col("event_ts").outer())
            & (F.col("s.shipped_ts") <= F.col("event_ts").outer() + F.expr(f"INTERVAL {within}")))
    flagged = sent.withColumn("matched", s.where(cond).exists())
    return (flagged.groupBy("event_date")
            .agg(F.sum("copies").alias("valid_orders"),
                 F.sum(F.when(F.col("matched"), F.col("copies")).otherwise(0)).alias("matched_orders"))
            .withColumn("match_pct", F.col("matched_orders") * 100.0 / F.col("valid_orders")))
