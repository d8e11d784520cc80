"""Streaming behaviour: late rows across micro-batches, restarts and idempotent upserts."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from orderlake.plans import reference_sql as sql
from orderlake.operators.monitoring import log_ends
from orderlake.plans.streams import IngestRun, ingest_lag, lag_of, start_ingest
from orderlake.schemas import LIVE_METRIC_KEYS, MESSAGE_SCHEMA
from orderlake.sinks.tables import VersionedTable, write_messages_as_is
from orderlake.sources.messages import read_topic, read_topic_stream
from orderlake.sources.tables import table_path
from orderlake.streaming import queries as sq
from orderlake.streaming.progress import (ProgressRecorder, read_progress, recorded_positions, stream_measures, unread_messages,
                                          with_positions)
from tests.conftest import data_dir
from tests.messages import BASE, framed, order_body
from tests.support import duck

UTC = dt.timezone.utc


def _orders_at(spark, times, first_offset):
    rows = []
    for i, t in enumerate(times):
        when = BASE + t
        body = order_body(event_id=f"late-{first_offset + i}", event_time=when.isoformat())
        rows.append((b"1", framed(body), "orders", 0, first_offset + i, when.replace(tzinfo=None)))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _counts(table, spark):
    return {r["window_start"].strftime("%H:%M"): r["order_count"] for r in table.read(spark).collect()}


def test_late_rows_across_restarts(spark, tmp_path):
    """Each step is a separate bounded run on one checkpoint; a late row counts until the
    watermark passes its window's end, then it is dropped."""
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    table = VersionedTable(str(tmp_path / "live"), LIVE_METRIC_KEYS)
    def m(minutes, seconds):
        return dt.timedelta(minutes=minutes, seconds=seconds)

    steps = [
        ([m(0, 10), m(0, 50)], {"00:00": 2}, 0),
        ([m(1, 59)], {"00:00": 2, "00:01": 1}, 0),
        ([m(0, 20)], {"00:00": 3, "00:01": 1}, 0),
        ([m(5, 0)], {"00:00": 3, "00:01": 1, "00:05": 1}, 0),
        ([m(0, 30), m(4, 10)], {"00:00": 3, "00:01": 1, "00:05": 1, "00:04": 1}, 1),
    ]
    offset = 0
    for times, expected, dropped in steps:
        write_messages_as_is(_orders_at(spark, times, offset), log)
        offset += len(times)
        q = sq.start_live_metrics(read_topic_stream(spark, log), table, ckpt)
        sq.await_all([q])
        assert _counts(table, spark) == expected
        assert sq.dropped_by_watermark(q) == dropped


def test_replayed_upsert_changes_nothing(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "t"), ["k"])
    table.seed(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"))
    batch = spark.createDataFrame([("b", 5), ("c", 7)], "k string, v int")
    table.upsert(batch, 0)
    first = sorted(map(tuple, table.read(spark).collect()))
    table.upsert(batch, 0)
    assert sorted(map(tuple, table.read(spark).collect())) == first == [("a", 1), ("b", 5), ("c", 7)]
    assert table.compact(spark) == -1
    assert sorted(map(tuple, table.read(spark).collect())) == first
    table.upsert(spark.createDataFrame([("a", 9)], "k string, v int"), 1)
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 9), ("b", 5), ("c", 7)]
    assert table.compact(spark) == 0
    assert spark.read.parquet(table.path).filter("version < 1").count() > 0
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 9), ("b", 5), ("c", 7)]


def _sink_counts(spark, run):
    table = VersionedTable(run.path("live_metrics"), LIVE_METRIC_KEYS)
    return {
        "bronze_orders": spark.read.parquet(run.path("bronze_orders")).count(),
        "dead_letters": spark.read.parquet(run.path("dead_letters")).count(),
        "live_metrics": table.read(spark).count(),
        "bronze_fulfillment": spark.read.parquet(run.path("bronze_fulfillment")).count(),
    }


def test_ingest_resumes_after_a_stop_without_loss_or_doubles(spark):
    folder = data_dir("sf0.001")
    expected = dict(duck(folder).execute(sql.INGEST_ORDERS_SQL).fetchall())
    orders = read_topic(spark, table_path(folder, "order_messages"))
    ships = read_topic(spark, table_path(folder, "shipment_messages"))
    cut = orders.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    run = IngestRun(spark, "restart-test")
    for step, part in enumerate((F.col("timestamp") < F.lit(cut), F.col("timestamp") >= F.lit(cut))):
        write_messages_as_is(orders.filter(part), run.path("topics", "orders"))
        write_messages_as_is(ships.filter(part), run.path("topics", "order_shipped"))
        sq.await_all(start_ingest(run, folder) if step == 0 else _restart(run))
    got = _sink_counts(spark, run)
    assert got["bronze_orders"] == expected["bronze_orders"]
    assert got["dead_letters"] == expected["dead_letters"]
    assert got["bronze_orders"] + got["dead_letters"] == orders.count()
    # Rows behind the watermark after the stop may be dropped by the stateful queries.
    assert got["bronze_fulfillment"] <= expected["bronze_fulfillment"]
    # A further run with nothing new changes nothing.
    sq.await_all(_restart(run))
    assert _sink_counts(spark, run) == got


def _restart(run):
    table = VersionedTable(run.path("live_metrics"), LIVE_METRIC_KEYS)
    return [
        sq.start_bronze_orders(run.stream("orders"), run.path("bronze_orders"), run.checkpoint("bronze_orders")),
        sq.start_dead_letters(run.stream("orders"), run.path("dead_letters"), run.checkpoint("dead_letters")),
        sq.start_live_metrics(run.stream("orders"), table, run.checkpoint("live_metrics")),
        sq.start_fulfillment(run.stream("orders"), run.stream("order_shipped"),
                             run.path("bronze_fulfillment"), run.checkpoint("fulfillment")),
    ]


def test_running_rejection_counts_never_fall(spark, tmp_path):
    from tests.messages import DROP
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    table = VersionedTable(str(tmp_path / "counts"), ["dlq_reason"])
    batches = [
        [framed(order_body(event_id="a")), b""],
        [framed(order_body(event_id="b", units_sold=-1)), framed(order_body(event_id="c", total_revenue=DROP))],
        [framed(order_body(event_id="d"))],
    ]
    seen, offset = [], 0
    for values in batches:
        rows = [(b"k", v, "orders", 0, offset + i, BASE.replace(tzinfo=None)) for i, v in enumerate(values)]
        offset += len(values)
        write_messages_as_is(spark.createDataFrame(rows, MESSAGE_SCHEMA), log)
        sq.await_all([sq.start_rejection_counts(read_topic_stream(spark, log), table, ckpt)])
        seen.append({r["dlq_reason"]: r["messages"] for r in table.read_latest_version(spark).collect()})
    assert seen[-1] == {None: 2, "malformed_bytes": 2, "negative_value:units_sold": 1}
    for before, after in zip(seen, seen[1:]):
        assert all(after.get(k, 0) >= v for k, v in before.items())


def test_dead_letters_round_trip_through_the_sink(spark, tmp_path):
    import base64
    from orderlake.plans.streams import read_dead_letters
    log, out, ckpt = str(tmp_path / "log"), str(tmp_path / "dlq"), str(tmp_path / "ckpt")
    values = [framed(order_body(unit_price=-1.0)), b"\x00\x00\x00\x00\x03{}", framed(order_body())]
    rows = [(None if i == 1 else b"42", v, "orders", 3, 100 + i, BASE.replace(tzinfo=None)) for i, v in enumerate(values)]
    write_messages_as_is(spark.createDataFrame(rows, MESSAGE_SCHEMA), log)
    sq.await_all([sq.start_dead_letters(read_topic_stream(spark, log), out, ckpt)])
    letters = sorted(read_dead_letters(spark, out).collect(), key=lambda r: r["source_offset"])
    assert [(r["key"], r["dlq_reason"], r["source_partition"], r["source_offset"]) for r in letters] == [
        ("42", "negative_value:unit_price", 3, 100), (None, "malformed_bytes", 3, 101)]
    assert [base64.b64decode(r["raw_value_base64"]) for r in letters] == values[:2]
    assert all(r["source_topic"] == "orders" and r["failed_at"] for r in letters)


def test_one_failing_query_ends_the_ingest(spark, tmp_path):
    folder = data_dir("sf0.001")
    run = IngestRun(spark, "failure-test")
    run.subscribe(folder, "order_messages", "orders")
    run.subscribe(folder, "shipment_messages", "order_shipped")
    blocker = tmp_path / "not_a_folder"
    blocker.write_text("a file where the live table folder should be")
    broken_live = VersionedTable(str(blocker / "live"), LIVE_METRIC_KEYS)
    queries = sq.start_ingest_job(run.stream("orders"), run.stream("order_shipped"), run.root, broken_live,
                                  run.path("checkpoints"), partitions=4)
    with pytest.raises(Exception):
        sq.await_all(queries)
    assert not any(q.isActive for q in queries)
    assert queries[2].exception() is not None


def test_read_keyed_table_plain_and_versioned(spark, tmp_path):
    from orderlake.sources.tables import read_keyed_table
    plain = str(tmp_path / "plain")
    spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int").write.parquet(plain)
    assert sorted(map(tuple, read_keyed_table(spark, plain, ["k"]).collect())) == [("a", 1), ("b", 2)]
    table = VersionedTable(str(tmp_path / "versioned"), ["k"])
    table.seed(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"))
    table.upsert(spark.createDataFrame([("a", 5)], "k string, v int"), 0)
    got = read_keyed_table(spark, table.path, ["k"])
    assert "version" not in got.columns
    assert sorted(map(tuple, got.collect())) == [("a", 5), ("b", 2)]


def test_streams_record_their_measures_and_positions(spark):
    """The recorded positions give the exact lag, and none after a resumed run."""
    folder = data_dir("sf0.001")
    lag = {(r["sink"], r["topic"], r["partition"]): r for r in ingest_lag(spark, folder).collect()}
    con, cut = duck(folder), "TIMESTAMPTZ '2024-05-09 12:00:00+00'"
    for topic, table in (("orders", "order_messages"), ("order_shipped", "shipment_messages")):
        ends = con.execute(f"""SELECT partition, coalesce(max("offset") FILTER (timezone('UTC', "timestamp"::TIMESTAMPTZ) < timezone('UTC', {cut})), -1) + 1,
                               max("offset") + 1 FROM {table} GROUP BY 1""").fetchall()
        for partition, position, end in ends:
            for sink in ("bronze_orders", "dead_letters", "live_metrics", "bronze_fulfillment"):
                if topic == "orders" or sink == "bronze_fulfillment":
                    row = lag.pop((sink, topic, partition))
                    assert (row["position"], row["log_end"], row["lag"]) == (position, end, end - position)
    assert not lag


def test_recorded_measures_survive_a_restart(spark):
    folder = data_dir("sf0.001")
    run = IngestRun(spark, "recorded")
    topics = {topic: read_topic(spark, table_path(folder, table))
              for topic, table in (("orders", "order_messages"), ("order_shipped", "shipment_messages"))}
    for parity in (0, 1):
        for topic, messages in topics.items():
            write_messages_as_is(messages.filter(F.col("offset") % 2 == parity), run.path("topics", topic))
        with ProgressRecorder(spark, run.path("progress")):
            live = VersionedTable(run.path("live_metrics"), LIVE_METRIC_KEYS)
            sq.await_all(sq.start_ingest_job(run.stream("orders"), run.stream("order_shipped"), run.root, live, run.path("checkpoints"), partitions=4))
    assert {r["lag"] for r in lag_of(run).collect()} == {0}
    orders, shipments = (messages.count() for messages in topics.values())
    measures = {r["query"]: r for r in stream_measures(read_progress(spark, run.path("progress"))).collect()}
    assert {query: r["input_rows"] for query, r in measures.items()} == {
        "bronze_orders": orders, "dead_letters": orders, "live_metrics": orders, "fulfillment": orders + shipments}
    assert all(r["batches"] >= 2 and r["rows_per_second"] > 0 for r in measures.values())


def test_positions_are_kept_for_every_partition_of_a_log(spark, tmp_path):
    # The messages are made up for the test.
    log, progress = str(tmp_path / "a log"), str(tmp_path / "progress")
    rows = [(b"k", framed(order_body(event_id=f"e{i}")), "orders", i % 100, i, BASE.replace(tzinfo=None)) for i in range(300)]
    write_messages_as_is(spark.createDataFrame(rows, MESSAGE_SCHEMA), log)
    with ProgressRecorder(spark, progress):
        orders = with_positions(read_topic_stream(spark, log), "orders")
        sq.await_all([sq.start_bronze_orders(orders, str(tmp_path / "bronze"), str(tmp_path / "checkpoint"))])
    positions = recorded_positions(read_progress(spark, progress))
    assert {r["partition"]: r["next_offset"] for r in positions.collect()} == {p: 201 + p for p in range(100)}
    reads = spark.createDataFrame([("bronze_orders", "orders")], "group_id string, topic string")
    lag = unread_messages(positions, log_ends(spark.read.parquet(log)), reads).collect()
    assert len(lag) == 100 and {r["lag"] for r in lag} == {0}
    assert [r["input_rows"] for r in stream_measures(read_progress(spark, progress)).collect()] == [300]


def test_recorder_waits_for_slow_records_but_not_for_silence(spark, tmp_path):
    class Slow(ProgressRecorder):
        def _record(self, progress):
            time.sleep(6)  # as if the batch had read a very long log
            super()._record(progress)

    # The messages are made up for the test.
    log, progress = str(tmp_path / "log"), str(tmp_path / "progress")
    write_messages_as_is(_orders_at(spark, [dt.timedelta(0)], 0), log)
    with Slow(spark, progress, patience=3):
        orders = with_positions(read_topic_stream(spark, log), "orders")
        sq.await_all([sq.start_bronze_orders(orders, str(tmp_path / "bronze"), str(tmp_path / "checkpoint"))])
    assert [r["input_rows"] for r in stream_measures(read_progress(spark, progress)).collect()] == [1]
    with pytest.raises(TimeoutError), ProgressRecorder(spark, progress, patience=0.1) as recorder:
        recorder.running.add("a stream that is never heard of")
