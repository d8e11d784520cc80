"""Interval join bounds between orders and shipments."""

import datetime as dt

from orderlake.operators import fulfillment
from tests.messages import BASE

T0 = BASE.replace(tzinfo=None)


def _orders(spark, rows):
    return spark.createDataFrame(rows, "event_id string, order_id bigint, event_ts timestamp, event_date date, "
                                       "region string, sales_channel string")


def _ships(spark, rows):
    return spark.createDataFrame(rows, "event_id string, placed_event_id string, shipped_ts timestamp")


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_bounds_and_truncated_seconds(spark):
    orders = _orders(spark, [
        ("o1", 1, at(0), T0.date(), "Asia", "Online"),
        ("o2", 1, at(0), T0.date(), "Asia", "Online"),
        ("o3", 1, at(0), T0.date(), "Asia", "Online"),
        ("o4", 1, at(0), T0.date(), "Asia", "Online"),
        ("o5", 1, at(0.9), T0.date(), "Asia", "Online"),
        ("o6", 2, at(100), T0.date(), "Asia", "Online"),
    ])
    ships = _ships(spark, [
        ("s1", "o1", at(0)),          # same instant: 0 s
        ("s2", "o2", at(120)),        # upper bound, inclusive: 120 s
        ("s3", "o3", at(120.001)),    # just past the bound: no match
        ("s4a", "o4", at(8)), ("s4b", "o4", at(9)),  # two shipments: two rows
        ("s5", "o5", at(1.1)),        # 00:00:00.9 to 00:00:01.1 is 1 s
        ("s6", "o6", at(99)),         # before its order: no match
        ("s7", "unknown", at(5)),     # unknown order: no match
        ("s8", "o1", at(5)),          # second shipment of o1 within bounds
    ])
    got = sorted((r["order_event_id"], r["shipment_event_id"], r["fulfillment_seconds"])
                 for r in fulfillment.shipment_matches(orders, ships).collect())
    assert got == [("o1", "s1", 0), ("o1", "s8", 5), ("o2", "s2", 120), ("o4", "s4a", 8), ("o4", "s4b", 9),
                   ("o5", "s5", 1)]
    stored = fulfillment.fulfillment(fulfillment.match_shipments(orders, ships))
    assert stored.columns == ["event_date", "region", "sales_channel", "fulfillment_seconds"]
    assert stored.count() == 6


def test_copies_pair_separately_and_match_rate_counts_rows(spark):
    orders = spark.createDataFrame(
        [("o1", 1, at(0), T0.date(), 0, 1), ("o1", 1, at(0), T0.date(), 0, 2), ("o2", 1, at(0), T0.date(), 0, 3)],
        "event_id string, order_id bigint, event_ts timestamp, event_date date, partition int, offset bigint")
    ships = _ships(spark, [("s1", "o1", at(10)), ("s1", "o1", at(10))])
    assert fulfillment.shipment_matches(orders, ships).count() == 4
    rate = fulfillment.shipment_match_rate(orders, ships).first()
    assert (rate["valid_orders"], rate["matched_orders"]) == (3, 2)
    assert abs(rate["match_pct"] - 200 / 3) < 1e-9


def test_decoded_messages_are_not_broadcast(spark):
    # Spark estimates these few rows, like millions of decoded ones, as small enough for every executor.
    orders = _orders(spark, [("o1", 1, at(0), T0.date(), "Asia", "Online")])
    ships = _ships(spark, [("s1", "o1", at(10))])
    for joined in (fulfillment.shipment_matches(orders, ships), fulfillment.shipment_match_rate(orders, ships)):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
