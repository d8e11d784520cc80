"""Consumer lag and batch progress against a brute-force computation in Python."""

import datetime as dt
import random

from orderlake.operators import monitoring

POSITIONS = "group_id string, batch_id bigint, topic string, partition int, next_offset bigint, committed_at timestamp"


def _brute_lag(messages, positions):
    ends = {}
    for topic, part, off in messages:
        ends[(topic, part)] = max(ends.get((topic, part), -1), off)
    out = {}
    for g, t in {(p[0], p[2]) for p in positions}:
        parts = {p for (tt, p) in ends if tt == t} | {p[3] for p in positions if p[0] == g and p[2] == t}
        total = behind = 0
        for part in parts:
            committed = [p for p in positions if p[0] == g and p[2] == t and p[3] == part and p[5] is not None]
            pos = max(committed, key=lambda p: p[1])[4] if committed else 0
            lag = (ends[(t, part)] + 1 if (t, part) in ends else 0) - pos
            total += lag
            behind += lag > 0
        out[(g, t)] = (total, behind)
    return out


def test_consumer_lag_matches_brute_force(spark):
    rng = random.Random(7)
    messages = [("orders", p, o) for p in range(4) for o in range(rng.randint(0, 30))]
    positions = []
    when = dt.datetime(2024, 5, 6)
    for g in ("a", "b"):
        for b in range(6):
            for p in range(5):  # partition 4 has no messages
                committed = None if rng.random() < 0.2 else when + dt.timedelta(minutes=b)
                positions.append((g, b, "orders", p, rng.randint(0, 10) * b, committed))
    got = {(r["group_id"], r["topic"]): (r["lag"], r["partitions_behind"]) for r in monitoring.consumer_lag(
        spark.createDataFrame(messages, "topic string, partition int, offset bigint"),
        spark.createDataFrame(positions, POSITIONS)).collect()}
    assert got == _brute_lag(messages, positions)


def test_batch_progress(spark):
    t = dt.datetime(2024, 5, 6)
    positions = [
        ("g", 0, "orders", 0, 5, t), ("g", 0, "orders", 1, 3, t),
        ("g", 1, "orders", 0, 9, None),                      # never committed: ignored
        ("g", 2, "orders", 0, 12, t + dt.timedelta(seconds=5)), ("g", 2, "orders", 1, 3, t),
    ]
    got = sorted(tuple(r) for r in monitoring.batch_progress(spark.createDataFrame(positions, POSITIONS)).collect())
    assert got == [("g", "orders", 0, 8, t, 2), ("g", "orders", 2, 7, t + dt.timedelta(seconds=5), 2)]


def test_previous_value_across_chunks(spark):
    from orderlake.operators.monitoring import previous_value
    rng = random.Random(3)
    rows = []
    for key in ("a", "b"):
        for order in sorted(rng.sample(range(200), 60)):
            rows.append((key, order, rng.randint(0, 1000)))
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint")
    got = {(r["k"], r["o"]): r["previous"] for r in previous_value(df, ["k"], "o", "v", chunk=7).collect()}
    want = {}
    for key in ("a", "b"):
        ordered = [r for r in rows if r[0] == key]
        for i, r in enumerate(ordered):
            want[(key, r[1])] = ordered[i - 1][2] if i else None
    assert got == want


def test_positions_from_progress_feed_lag(spark):
    from orderlake.operators.monitoring import positions_from_progress
    # Progress entries shaped as a Kafka-backed query reports them; made up for the test.
    progress = [
        {"batchId": 0, "timestamp": "2024-05-06T00:00:10.000Z",
         "sources": [{"description": "KafkaV2[Subscribe[orders]]", "endOffset": '{"orders":{"0":5,"1":3}}'}]},
        {"batchId": 1, "timestamp": "2024-05-06T00:00:20.000Z",
         "sources": [{"description": "KafkaV2[Subscribe[orders]]", "endOffset": {"orders": {"0": 9, "1": 3}}}]},
        {"batchId": 2, "timestamp": "2024-05-06T00:00:30.000Z",
         "sources": [{"description": "FileStreamSource[x]", "endOffset": '{"logOffset":4}'}]},
    ]
    positions = positions_from_progress(spark, progress, "live_metrics")
    assert positions.count() == 4
    steps = {r["batch_id"]: r["rows_read"] for r in monitoring.batch_progress(positions).collect()}
    assert steps == {0: 8, 1: 4}
    messages = spark.createDataFrame([("orders", 0, o) for o in range(12)] + [("orders", 1, o) for o in range(3)],
                                     "topic string, partition int, offset bigint")
    lag = monitoring.consumer_lag(messages, positions).first()
    assert (lag["lag"], lag["partitions_behind"]) == (3, 1)
