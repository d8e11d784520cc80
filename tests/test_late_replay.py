"""The broker-time replay against a brute-force model of the watermark.

Each slice is one bounded run; the watermark a run starts with is the greatest valid
event time of all earlier slices minus one minute, and a row is dropped when its
window's end is at or before that watermark. The topic is built here: on-time rows,
rows late but inside the watermark, rows late enough to be dropped, malformed and
re-sent messages. All of it is made up for the test.
"""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from orderlake.plans import messages
from orderlake.plans.streams import live_metrics_late_drops
from orderlake.schemas import MESSAGE_SCHEMA
from orderlake.sources.messages import read_topic
from orderlake.sources.tables import table_path
from orderlake.streaming.replay import broker_time_span
from tests.conftest import data_dir
from tests.messages import BASE, framed, order_body

SLICES = 3


def _topic(spark):
    rng = random.Random(11)
    rows, offset = [], 0
    for minute in range(0, 180, 2):
        broker = BASE + dt.timedelta(minutes=minute, seconds=rng.randint(0, 59))
        delays = [dt.timedelta(seconds=1)]
        if minute % 10 == 4:
            delays.append(dt.timedelta(minutes=30))           # late: dropped after a slice boundary
        if minute % 10 == 8:
            delays.append(dt.timedelta(seconds=90))           # late, but its window is still open
        for delay in delays:
            event = broker - delay
            body = order_body(event_id=f"e{offset}", event_time=event.isoformat(),
                              region=rng.choice(["Asia", "Europe"]))
            value = framed(body)
            copies = 2 if offset % 17 == 0 else 1              # re-sent copies
            for _ in range(copies):
                rows.append((b"1", value, "orders", offset % 3, offset, broker.replace(tzinfo=None)))
                offset += 1
        rows.append((b"1", b"\xff" + value[1:], "orders", 0, offset, broker.replace(tzinfo=None)))
        offset += 1
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_drops_follow_the_watermark_model(spark, tmp_path):
    folder = str(tmp_path)
    _topic(spark).write.parquet(table_path(folder, "order_messages"))
    spark.read.parquet(table_path(data_dir("sf0.001"), "minute_metrics")).write.parquet(
        table_path(folder, "minute_metrics"))
    lo, hi = broker_time_span({"orders": read_topic(spark, table_path(folder, "order_messages"))})
    width = max(1, (hi - lo) // SLICES + 1)
    valid = messages.valid_events(spark, folder, keep=("timestamp",)).select(
        "region", "sales_channel",
        F.unix_micros("event_ts").alias("ev"), F.unix_micros("timestamp").alias("broker")).collect()
    by_slice = {}
    for r in valid:
        by_slice.setdefault((r["broker"] - lo) // width, []).append(r)
    expected, high = Counter(), None
    for k in range(SLICES):
        watermark_ms = (high // 1000 - 60_000) if high is not None else None
        rows = by_slice.get(k, [])
        for r in rows:
            window_end_ms = (r["ev"] // 60_000_000 + 1) * 60_000
            if watermark_ms is not None and window_end_ms <= watermark_ms:
                expected[(window_end_ms, r["region"], r["sales_channel"])] += 1
        if rows:
            high = max([high if high is not None else rows[0]["ev"]] + [r["ev"] for r in rows])
    result = live_metrics_late_drops(spark, folder, slices=SLICES)
    got = Counter()
    for r in result.filter("dropped_orders > 0").collect():
        end_ms = int(r["window_end"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        got[(end_ms, r["region"], r["sales_channel"])] = r["dropped_orders"]
    assert sum(expected.values()) > 0
    assert got == expected
    totals = result.agg(F.sum("all_orders"), F.sum("streamed_orders"), F.sum("dropped_orders")).first()
    assert totals[0] == len(valid) and totals[1] + totals[2] == totals[0]


def test_one_slice_keeps_every_match(spark):
    from orderlake.plans.streams import fulfillment_late_matches
    matches = fulfillment_late_matches(spark, data_dir("sf0.001"), slices=1)
    assert "BroadcastHashJoin [event_id" not in matches._jdf.queryExecution().executedPlan().toString()
    result = matches.collect()
    assert result and all(r["lost_matches"] == 0 and r["stream_matches"] == r["batch_matches"] for r in result)


def test_in_order_topics_lose_no_match_across_batches(spark, tmp_path):
    """Orders and shipments delivered in event-time order: the stream join across several
    micro-batches finds exactly the batch join's matches. Rows are made up for the test."""
    from orderlake.plans.streams import fulfillment_late_matches
    rng = random.Random(5)
    orders, ships = [], []
    for i in range(240):
        placed = BASE + dt.timedelta(seconds=60 * i + rng.randint(0, 50))
        body = order_body(event_id=f"o{i}", event_time=placed.isoformat())
        orders.append((b"1", framed(body), "orders", i % 2, i, placed.replace(tzinfo=None)))
        shipped = placed + dt.timedelta(seconds=rng.choice([5, 30, 90, 119, 125]))
        ship = {"event_id": f"s{i}", "placed_event_id": f"o{i}", "order_id": 1, "shipped_at": shipped.isoformat()}
        ships.append((b"1", framed(ship, schema_id=8), "order_shipped", i % 2, i, shipped.replace(tzinfo=None)))
    folder = str(tmp_path)
    spark.createDataFrame(orders, MESSAGE_SCHEMA).write.parquet(table_path(folder, "order_messages"))
    spark.createDataFrame(ships, MESSAGE_SCHEMA).write.parquet(table_path(folder, "shipment_messages"))
    rows = fulfillment_late_matches(spark, folder, slices=4).collect()
    expected = sum(1 for o, s in zip(orders, ships) if (s[5] - o[5]).total_seconds() <= 120)
    assert sum(r["batch_matches"] for r in rows) == expected
    assert all(r["lost_matches"] == 0 for r in rows)


def _us(value: dt.datetime) -> int:
    return int(value.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) if value.tzinfo is None \
        else int(value.timestamp() * 1_000_000)


def test_join_replay_follows_the_watermark_model(spark, tmp_path):
    """Late orders and shipments across real micro-batches, against a model of the join:
    the watermark is the smaller of the two inputs' (newest time of earlier slices minus
    two minutes, in milliseconds); a row at or behind it is dropped on arrival; an order
    waits in state while its time is after the watermark minus two minutes, a shipment
    while its time is after the watermark. Rows are made up for the test."""
    from orderlake.plans.streams import fulfillment_late_matches
    rng = random.Random(21)
    orders, ships, times = [], [], []
    for i in range(400):
        placed = BASE + dt.timedelta(seconds=30 * i + rng.randint(0, 20), microseconds=rng.randint(1, 999_999))
        shipped = placed + dt.timedelta(seconds=rng.choice([5, 30, 90, 119]), microseconds=rng.randint(0, 999_999))
        o_broker = placed + dt.timedelta(minutes=rng.choice([0, 0, 0, 0, 0, 3, 20, 45]))
        s_broker = shipped + dt.timedelta(minutes=rng.choice([0, 0, 0, 0, 0, 2, 15, 40]))
        orders.append((b"1", framed(order_body(event_id=f"o{i}", event_time=placed.isoformat())), "orders", 0, i,
                       o_broker.replace(tzinfo=None)))
        ship = {"event_id": f"s{i}", "placed_event_id": f"o{i}", "order_id": 1, "shipped_at": shipped.isoformat()}
        ships.append((b"1", framed(ship, schema_id=8), "order_shipped", 0, i, s_broker.replace(tzinfo=None)))
        times.append((_us(placed), _us(shipped), _us(o_broker), _us(s_broker)))
    folder = str(tmp_path)
    spark.createDataFrame(orders, MESSAGE_SCHEMA).write.parquet(table_path(folder, "order_messages"))
    spark.createDataFrame(ships, MESSAGE_SCHEMA).write.parquet(table_path(folder, "shipment_messages"))

    slices, bound, delay = 5, 120_000_000, 120_000_000
    lo = min(min(t[2], t[3]) for t in times)
    hi = max(max(t[2], t[3]) for t in times)
    width = max(1, (hi - lo) // slices + 1)
    slice_of = [((t[2] - lo) // width, (t[3] - lo) // width) for t in times]

    def watermark(k):
        olds = [t[0] for t, s in zip(times, slice_of) if s[0] < k]
        ships_before = [t[1] for t, s in zip(times, slice_of) if s[1] < k]
        if not olds or not ships_before:
            return None
        return min((max(olds) // 1000) * 1000, (max(ships_before) // 1000) * 1000) - delay

    kept = 0
    for (placed, shipped, _, _), (a, b) in zip(times, slice_of):
        wa, wb = watermark(a), watermark(b)
        if wa is not None and placed <= wa:
            continue
        if wb is not None and shipped <= wb:
            continue
        if a < b and wb is not None and placed <= wb - bound:
            continue
        if b < a and wa is not None and shipped <= wa:
            continue
        kept += 1
    rows = fulfillment_late_matches(spark, folder, slices=slices).collect()
    assert sum(r["batch_matches"] for r in rows) == 400
    assert sum(r["stream_matches"] for r in rows) == kept < 400
