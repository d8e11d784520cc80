"""Hot keys: one event id carries a third of all rows. Results must stay whole and exact
when adaptive execution splits the skewed partitions (broadcast joins are switched off
and skew thresholds lowered so the split actually happens). Rows are made up here."""

import datetime as dt
from collections import Counter

import pytest

from orderlake.operators import fulfillment, marts, quality

TS = dt.datetime(2024, 5, 6, 12, 0)
SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
}


@pytest.fixture
def skewed(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _orders(n_other=600, n_hot=300):
    rows = [(f"e{i}", i % 37, TS + dt.timedelta(seconds=i), TS.date(), "Asia", "Online") for i in range(n_other)]
    rows += [("hot", 999, TS, TS.date(), "Asia", "Online")] * n_hot
    return rows


def test_hot_event_id_in_the_interval_join(skewed):
    spark = skewed
    orders = spark.createDataFrame(_orders(), "event_id string, order_id bigint, event_ts timestamp, "
                                              "event_date date, region string, sales_channel string")
    ship_rows = [(f"s{i}", f"e{i}", TS + dt.timedelta(seconds=i + 10)) for i in range(0, 600, 2)]
    ship_rows += [(f"h{j}", "hot", TS + dt.timedelta(seconds=j % 150)) for j in range(40)]
    ships = spark.createDataFrame(ship_rows, "event_id string, placed_event_id string, shipped_ts timestamp")
    got = Counter((r["order_event_id"], r["fulfillment_seconds"])
                  for r in fulfillment.shipment_matches(orders, ships).collect())
    want = Counter()
    for o in _orders():
        for s in ship_rows:
            if s[1] == o[0] and o[2] <= s[2] <= o[2] + dt.timedelta(seconds=120):
                want[(o[0], int((s[2] - o[2]).total_seconds()))] += 1
    assert got == want and sum(got.values()) > 300 * 30
    rate = fulfillment.shipment_match_rate(orders, ships).first()
    assert (rate["valid_orders"], rate["matched_orders"]) == (900, 300 + 300)


def test_hot_event_id_in_duplicate_ids_and_snapshot_diff(skewed):
    spark = skewed
    schema = ("event_id string, event_date date, region string, country string, units_sold int, "
              "total_revenue double, total_cost double, total_profit double")
    rows = [(f"e{i}", TS.date(), "Asia", "Japan", 1, 1.5, 1.0, 0.5) for i in range(600)]
    rows += [("hot", TS.date(), "Asia", "Japan", 2, 10.0, 9.0, 1.0)] * 290
    rows += [("hot", TS.date(), "Asia", "Japan", 2, float("nan"), None, None)] * 10
    history = spark.createDataFrame(rows, schema)
    dups = {r["event_id"]: (r["n"], r["distinct_rows"]) for r in quality.duplicate_event_ids(history).collect()}
    assert dups == {"hot": (300, 2)}
    a = marts.regional_sales(history).first()
    assert (a["order_count"], a["total_units_sold"], str(a["total_revenue"])) == (900, 1200, "3800.00")
    diff = quality.snapshot_diff(marts.regional_sales(history), marts.regional_sales(history.distinct()))
    sides = sorted((r["side"], r["order_count"]) for r in diff.collect())
    assert sides == [("a", 900), ("b", 602)]
