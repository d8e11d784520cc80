"""Marts replaced all at once, refreshed by date, and stored history kept in order."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from orderlake.operators import marts, quality
from orderlake.plans import jobs, upkeep
from orderlake.schemas import BRONZE_FULFILLMENT_SCHEMA, BRONZE_ORDER_COLUMNS, MESSAGE_SCHEMA
from orderlake.sinks import upkeep as upkeep_sink
from orderlake.sinks.tables import append_bronze_orders, unsorted_writes, write_messages
from orderlake.sinks.upkeep import compact_order_history, distinct_events, quarantine_rows
from orderlake.sources.messages import read_topic_stream
from orderlake.sources.tables import HistoryFiles, read_bronze_orders
from orderlake.streaming import queries as sq
from tests.conftest import data_dir
from tests.messages import framed, message_rows, order_body


def stored(spark, name):
    return spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")


def same(a, b):
    return quality.snapshot_diff(a, b).isEmpty()


def test_a_release_that_stops_midway_leaves_all_old_marts(spark, tmp_path):
    orders, durations = stored(spark, "order_history").filter("region IS NOT NULL"), stored(spark, "fulfillment_history").filter("region IS NOT NULL")
    target = str(tmp_path / "marts")
    jobs.update_marts(spark, orders, durations, target, str(tmp_path / "staging"))
    before = {name: mart.collect() for name, mart in jobs.published_marts(spark, target).items()}
    built = marts.build_marts(orders.limit(5), durations)
    built["profit_margin"] = built["profit_margin"].withColumn("total_cost", F.raise_error(F.lit("stopped")).cast("decimal(18,2)"))
    with pytest.raises(Exception, match="stopped"):
        jobs.release_marts(spark, built, target, jobs.stored_files(spark, {}))
    assert {name: mart.collect() for name, mart in jobs.published_marts(spark, target).items()} == before


def test_updated_marts_equal_a_full_rebuild_and_read_changed_dates_only(spark, tmp_path, monkeypatch):
    orders = stored(spark, "order_history").filter("region IS NOT NULL")
    durations = stored(spark, "fulfillment_history").filter("region IS NOT NULL")
    history, target = str(tmp_path / "orders"), str(tmp_path / "marts")
    late = (F.col("event_date") == F.lit(dt.date(2024, 5, 6))) & (F.col("units_sold") > 5000)
    for load, rows in enumerate([orders.filter(~late & (F.col("event_date") < F.lit(dt.date(2024, 5, 9)))),
                                 orders.filter(late | (F.col("event_date") >= F.lit(dt.date(2024, 5, 9))))]):
        append_bronze_orders(rows, history)
        changed = jobs.update_marts(spark, read_bronze_orders(spark, history), durations, target, str(tmp_path / f"s{load}"))
    assert sorted(changed["orders"]) == [dt.date(2024, 5, 6), dt.date(2024, 5, 9)] and changed["fulfillment"] == []
    for name, mart in marts.build_marts(orders, durations).items():
        assert same(jobs.published_marts(spark, target)[name], mart), name
    monkeypatch.setattr(jobs, "release_marts", lambda *_: pytest.fail("nothing changed"))
    again = jobs.update_marts(spark, read_bronze_orders(spark, history), durations, target, str(tmp_path / "s2"))
    assert again == {"orders": [], "fulfillment": []}


def test_compaction_merges_files_and_keeps_one_of_each_copy(spark, tmp_path):
    history = str(tmp_path / "orders")
    rows = stored(spark, "order_history").withColumn("unit_cost", F.when(F.col("order_id") % 7 == 0, math.nan).otherwise(F.col("unit_cost")))
    for part in (rows, rows.filter("order_id % 5 = 0"), rows.filter("order_id % 7 = 0").withColumn("units_sold", F.lit(1))):
        append_bronze_orders(part.repartition(6), history)
    before = read_bronze_orders(spark, history)
    expected, old_files = before.distinct(), before.inputFiles()
    dates = compact_order_history(spark, history)
    after = read_bronze_orders(spark, history)
    assert len(after.inputFiles()) == len(dates) < len(old_files)
    assert after.columns == BRONZE_ORDER_COLUMNS and same(after, expected)
    assert compact_order_history(spark, history) == [] and same(read_bronze_orders(spark, history), expected)


def test_copies_are_found_in_small_tasks_and_rows_written_unsorted(spark, tmp_path):
    events = spark.range(4000).selectExpr("string(id % 2000) AS event_id", "id % 2 AS units_sold")
    kept = distinct_events(events, 4000, rows_compared=200)
    sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and len(sizes) == 21 and max(sizes) < 200
    with unsorted_writes(spark):
        events.write.partitionBy("units_sold").parquet(str(tmp_path / "events"))
    assert spark.read.parquet(str(tmp_path / "events")).count() == 4000
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_streams_append_to_compacted_history(spark, tmp_path):
    log, history = str(tmp_path / "log"), str(tmp_path / "orders")
    for step in range(3):
        day = f"2024-05-0{6 + step % 2}T00:00:00Z"
        spark.createDataFrame(message_rows([framed(order_body(event_id=f"e{step}", event_time=day))]), MESSAGE_SCHEMA).write.mode("append").parquet(log)
        sq.await_all([sq.start_bronze_orders(read_topic_stream(spark, log), history, str(tmp_path / "checkpoint"))])
        assert read_bronze_orders(spark, history).count() == step + 1
        assert compact_order_history(spark, history) == [dt.date(2024, 5, 6 + step % 2)]
        assert sorted(r["event_id"] for r in read_bronze_orders(spark, history).collect()) == [f"e{i}" for i in range(step + 1)]
    assert len(HistoryFiles(history).record(spark)[0]) == 3


def test_offsets_have_no_gaps(spark, tmp_path):
    log = str(tmp_path / "log")
    for _ in range(2):
        keys = spark.range(0, 500, 1, 5).selectExpr("CASE WHEN id % 3 = 0 THEN NULL ELSE encode(string(id), 'UTF-8') END AS key",
                                                     "encode(string(id), 'UTF-8') AS value")
        write_messages(keys, log, "orders", partitions=3)
    rows = spark.read.parquet(log).groupBy("partition").agg(F.min("offset"), F.max("offset"), F.count("*"), F.countDistinct("offset")).collect()
    assert sum(r[3] for r in rows) == 1000
    assert all(first == 0 and last + 1 == n == distinct for _, first, last, n, distinct in rows)


def test_incremental_marts_and_compaction_over_stored_tables(spark):
    days = upkeep.incremental_marts(spark, data_dir("sf0.001"))
    assert {r["refreshed"] for r in days.filter("event_date = '2024-05-09'").collect()} == {True}
    rows = stored(spark, "order_history")
    assert same(upkeep.compact_order_history(spark, data_dir("sf0.001")), rows.distinct())


def test_quarantine_lets_the_marts_be_published_and_moves_nothing_twice(spark, tmp_path):
    orders, durations, target = (str(tmp_path / name) for name in ("orders", "durations", "marts"))
    append_bronze_orders(stored(spark, "order_history"), orders)
    stored(spark, "fulfillment_history").write.partitionBy("event_date").parquet(durations)
    compact_order_history(spark, orders)
    whole = read_bronze_orders(spark, orders)
    counts = upkeep.quarantine_and_refresh(spark, orders, durations, target, str(tmp_path / "s0")).collect()
    kept, aside = read_bronze_orders(spark, orders), HistoryFiles(orders).read_quarantined(spark)
    assert aside.count() > 0 and same(kept.unionByName(aside.drop("reasons")), whole)
    for name, mart in marts.build_marts(kept, HistoryFiles(durations, BRONZE_FULFILLMENT_SCHEMA).read(spark)).items():
        assert same(jobs.published_marts(spark, target)[name], mart), name
    assert quarantine_rows(spark, HistoryFiles(orders), quality.bronze_checks()) == []
    append_bronze_orders(stored(spark, "order_history").limit(3), orders)
    compact_order_history(spark, orders)
    assert same(HistoryFiles(orders).read_quarantined(spark), aside)
    assert sum(r["rows"] for r in counts) == whole.count() + stored(spark, "fulfillment_history").count()


def test_a_quarantine_that_stops_midway_moves_nothing(spark, tmp_path, monkeypatch):
    history = str(tmp_path / "orders")
    # Of the two dates one has only faulty rows, the other both kinds.
    sound = stored(spark, "order_history").filter("region = 'Asia' AND event_date = '2024-05-07'").limit(4)
    faulty = sound.withColumn("region", F.lit(None).cast("string"))
    append_bronze_orders(sound.unionByName(faulty).unionByName(faulty.withColumn("event_date", F.lit(dt.date(2024, 5, 6)))), history)
    files, checks = HistoryFiles(history), [quality.expect_not_null("region")]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(upkeep_sink, "switch_files", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            quarantine_rows(spark, files, checks)
    assert files.read(spark).count() == 12 and files.read_quarantined(spark).count() == 0
    assert quarantine_rows(spark, files, checks) == [dt.date(2024, 5, 6), dt.date(2024, 5, 7)]
    assert files.read(spark).count() == 4 and files.read_quarantined(spark).count() == 8
    assert {r["reasons"] for r in files.read_quarantined(spark).collect()} == {"not_null:region"}
