"""What a second run finds: backfills beside streamed history, replays after compaction,
new checkpoints, and logs that already hold messages."""

import datetime as dt

from orderlake.plans import jobs
from orderlake.schemas import LIVE_METRIC_KEYS, MESSAGE_SCHEMA, SALES_COLUMNS
from orderlake.sinks.tables import VersionedTable, write_messages_as_is
from orderlake.sources.messages import read_topic_stream
from orderlake.sources.tables import read_bronze_fulfillment, read_bronze_orders
from orderlake.streaming import queries as sq
from tests.conftest import data_dir
from tests.messages import BASE, framed, order_body

NOON = dt.datetime(2024, 5, 10, 12, tzinfo=dt.timezone.utc)


def _log(spark, path, *bodies, offset=0):
    rows = [(b"1", framed(body), "orders", 0, offset + i, BASE.replace(tzinfo=None)) for i, body in enumerate(bodies)]
    write_messages_as_is(spark.createDataFrame(rows, MESSAGE_SCHEMA), path)


def _sales(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/sales_rows.parquet").select(*SALES_COLUMNS)


def test_backfilled_rows_are_read_with_streamed_history(spark, tmp_path):
    log, bronze = str(tmp_path / "log"), str(tmp_path / "bronze")
    _log(spark, log, order_body(event_id="streamed"))
    sq.await_all([sq.start_bronze_orders(read_topic_stream(spark, log), bronze, str(tmp_path / "ckpt"))])
    assert read_bronze_orders(spark, bronze).count() == 1
    jobs.backfill(_sales(spark), bronze, str(tmp_path / "rejects"), NOON)
    days = read_bronze_orders(spark, bronze).groupBy("event_date").count().collect()
    assert {r["event_date"]: r["count"] > 1 for r in days} == {BASE.date(): False, NOON.date(): True}


def test_sinks_without_a_valid_row_are_empty(spark, tmp_path):
    log = str(tmp_path / "log")
    _log(spark, log, order_body(units_sold=-1))
    stream = read_topic_stream(spark, log)
    bronze, matched = str(tmp_path / "bronze"), str(tmp_path / "matched")
    sq.await_all([sq.start_bronze_orders(stream, bronze, str(tmp_path / "a")),
                  sq.start_fulfillment(stream, stream, matched, str(tmp_path / "b"), partitions=2)])
    assert read_bronze_orders(spark, bronze).count() == 0
    assert read_bronze_fulfillment(spark, matched).count() == 0


def test_replaying_the_last_batch_after_compaction_loses_nothing(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "t"), ["k"])
    batches = [[("a", 1)], [("b", 2)], [("a", 3)]]
    for version, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, "k string, v int"), version)
    assert table.compact(spark) == 1
    table.upsert(spark.createDataFrame(batches[-1], "k string, v int"), 2)
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 3), ("b", 2)]


def test_a_new_checkpoint_still_replaces_older_values(spark, tmp_path):
    log = str(tmp_path / "log")
    table = VersionedTable(str(tmp_path / "live"), LIVE_METRIC_KEYS)
    for run in range(3):
        _log(spark, log, order_body(event_id=f"e{run}", event_time=BASE.isoformat()), offset=run)
        if run < 2:
            sq.await_all([sq.start_live_metrics(read_topic_stream(spark, log), table, str(tmp_path / "first"), partitions=2)])
    sq.await_all([sq.start_live_metrics(read_topic_stream(spark, log), table, str(tmp_path / "second"), partitions=2)])
    assert [r["order_count"] for r in table.read(spark).collect()] == [3]


def test_producing_twice_ships_each_order_once(spark, tmp_path):
    orders, shipments = str(tmp_path / "orders"), str(tmp_path / "shipments")
    for _ in range(2):
        jobs.produce(spark, _sales(spark).limit(50), orders, shipments, NOON)
    stored, shipped = spark.read.parquet(orders), spark.read.parquet(shipments)
    assert stored.count() == shipped.count() > 50
    assert stored.select("partition", "offset").distinct().count() == stored.count()
    assert shipped.select("partition", "offset").distinct().count() == shipped.count()
