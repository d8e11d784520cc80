"""Batch jobs: the hourly mart refresh, mart export, serving replication, the CSV
backfill and the sales-file producer.

Each job writes below a folder it is given, or below a fresh folder of the shared
checkpoint root, and returns its report or what it wrote.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.operators import decode, events, marts, quality, validation
from orderlake.operators.fulfillment import shipment_matches
from orderlake.plans.history import (FULFILLMENT_HISTORY, MINUTE_METRICS, ORDER_HISTORY,
                                     REFRESH_TIME, SALES_ROWS, UTC)
from orderlake.schemas import (BRONZE_ORDER_COLUMNS, ORDER_EVENT_COLUMNS, ORDERS_TOPIC, SALES_COLUMNS,
                               SHIPMENTS_TOPIC)
from orderlake.session import fresh_folder
from orderlake.sinks import tables as sinks
from orderlake.sinks.releases import Releases
from orderlake.sources.messages import read_topic
from orderlake.sources.tables import latest_partition, read_bronze_orders, read_table

RUN_DATE = dt.date(2024, 5, 10)
BACKFILL_TIME = dt.datetime(2024, 5, 10, 0, 0, tzinfo=UTC)
COVERED = "_covered_files"
REPORT_SCHEMA = "check string, column string, element_count bigint, unexpected_count bigint, success boolean"


class MartTestFailed(RuntimeError):
    """A built mart holds null or repeated keys; nothing was published."""


def gate_report(orders: DataFrame, now: dt.datetime) -> DataFrame:
    """Freshness, then the 13 quality checks, over the newest stored partition, as one
    aggregation over one read of that partition."""
    newest = latest_partition(orders, allow_empty=True)
    return quality.quality_report(newest, [quality.expect_fresh(now), *quality.bronze_checks()])


def build_marts_once(spark: SparkSession, orders: DataFrame, fulfillment: DataFrame,
                     staging: str) -> dict[str, DataFrame]:
    """All five marts, with history read once: the finest-grain order aggregate is written
    to ``staging`` (cutting lineage) and the four order marts roll up from it."""
    cube_path = os.path.join(staging, "order_cube")
    marts.order_cube(orders).write.mode("overwrite").parquet(cube_path)
    return marts.build_marts(orders, fulfillment, cube=spark.read.parquet(cube_path))


def mart_tests(built: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The 14 not-null tests and the duplicate keys of all five marts."""
    nulls = reduce(DataFrame.unionByName, [
        quality.mart_null_keys(built[name], name, spec.keys) for name, spec in marts.MARTS.items()])
    dups = reduce(DataFrame.unionByName, [
        quality.duplicate_keys(built[name], name, spec.keys) for name, spec in marts.MARTS.items()])
    return nulls, dups


def release_marts(spark: SparkSession, built: dict[str, DataFrame], target: str,
                  covered: DataFrame) -> None:
    """Write all marts, test them as written and publish them together.

    ``covered`` lists the stored files they were built from. A failed test publishes nothing
    and raises ``MartTestFailed``, so that stale marts don't pass for fresh ones.
    """
    releases = Releases(target)
    folder = releases.new_folder()
    for name, mart in built.items():
        mart.write.parquet(os.path.join(folder, name))
    covered.write.parquet(os.path.join(folder, COVERED))
    staged = {name: spark.read.schema(marts.MARTS[name].schema).parquet(os.path.join(folder, name)) for name in built}
    nulls, dups = mart_tests(staged)
    failed = [f"{r['mart']}.{r['column']} is null" for r in nulls.filter(~F.col("passed")).collect()]
    failed += [f"{r['mart']} repeats a key ({', '.join(marts.MARTS[r['mart']].keys)})"
               for r in dups.select("mart").distinct().collect()]
    if failed:
        raise MartTestFailed("; ".join(sorted(failed)))
    releases.publish(spark, folder)


def refresh(spark: SparkSession, orders: DataFrame, fulfillment: DataFrame, target: str,
            now: dt.datetime, staging: str) -> DataFrame:
    """Gate, rebuild, test and publish the five marts; returns the gate report.

    History is resolved once, so every mart sees the same files. The order marts roll
    up from one aggregation of history at the finest grain. A failed gate builds nothing;
    readers of ``target`` go from the old marts to the new ones in one step.
    """
    report = spark.createDataFrame(gate_report(orders, now).collect(), REPORT_SCHEMA)
    if quality.gate_passed(report):
        release_marts(spark, build_marts_once(spark, orders, fulfillment, staging), target,
                      stored_files(spark, {"orders": orders, "fulfillment": fulfillment}))
    return report


def stored_files(spark: SparkSession, histories: dict[str, DataFrame]) -> DataFrame:
    """The files each history is read from: names alone, as its own file index holds them."""
    rows = [(source, file) for source, history in histories.items() for file in history.inputFiles()]
    return spark.createDataFrame(rows, "source string, file string")


def changed_dates(spark: SparkSession, histories: dict[str, DataFrame], folder: str) -> dict[str, list | None]:
    """Per history, the dates whose files are no longer those that the marts in ``folder`` cover.

    None stands for all dates: some file doesn't belong to a single one.
    """
    covered = spark.read.parquet(os.path.join(folder, COVERED))
    now = stored_files(spark, histories)
    date = F.regexp_extract("file", r"event_date=(\d{4}-\d{2}-\d{2})/", 1)
    differing = now.exceptAll(covered).unionAll(covered.exceptAll(now)).select("source", date.alias("date")).distinct().collect()
    found: dict[str, list | None] = {source: [] for source in histories}
    for source, date in differing:
        if not date:
            found[source] = None
        elif found[source] is not None:
            found[source].append(dt.date.fromisoformat(date))
    return found


def update_marts(spark: SparkSession, orders: DataFrame, fulfillment: DataFrame, target: str,
                 staging: str) -> dict[str, list | None]:
    """Bring the published marts up to date; returns the dates rebuilt per history (None: all).

    Only history of dates with new or replaced files is read. The mart rows of other dates
    are taken over as they are, and nothing is published if no file changed. The result is
    that of a full rebuild.
    """
    histories = {"orders": orders, "fulfillment": fulfillment}
    current = Releases(target).current(spark)
    changed = changed_dates(spark, histories, current) if current else dict.fromkeys(histories)
    if not any(dates is None or dates for dates in changed.values()):
        return changed
    parts = {source: history if changed[source] is None else history.filter(F.col("event_date").isin(changed[source]))
             for source, history in histories.items()}
    built = build_marts_once(spark, parts["orders"], parts["fulfillment"], staging)
    for name, spec in marts.MARTS.items():
        dates = changed[spec.source]
        if dates is not None:
            kept = spark.read.schema(spec.schema).parquet(os.path.join(current, name))
            built[name] = kept.filter(~F.col("event_date").isin(dates)).unionByName(built[name])
    release_marts(spark, built, target, stored_files(spark, histories))
    return changed


def refresh_marts(spark: SparkSession, folder: str, now: dt.datetime = REFRESH_TIME) -> DataFrame:
    """The hourly refresh over the folder's history: the gate report, one row per check."""
    root = fresh_folder(spark, "refresh")
    return refresh(spark, read_table(spark, folder, ORDER_HISTORY), read_table(spark, folder, FULFILLMENT_HISTORY),
                   os.path.join(root, "marts"), now, os.path.join(root, "staging"))


def published_marts(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The five marts of the release that is current in ``target``, all of the same refresh."""
    folder = Releases(target).current(spark)
    if folder is None:
        raise ValueError(f"no marts have been published in {target}")
    return {name: spark.read.schema(spec.schema).parquet(os.path.join(folder, name)) for name, spec in marts.MARTS.items()}


def export_marts(spark: SparkSession, built: dict[str, DataFrame], root: str, run_date: dt.date,
                 database: str = "warehouse") -> dict[str, DataFrame]:
    """Export every mart as a dated snapshot and load each into ``database.<mart>``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{os.path.join(root, database + '.db')}'")
    loaded = {}
    for name, mart in built.items():
        sinks.export_snapshot(mart, root, name, run_date)
        loaded[name] = sinks.load_snapshot(spark, root, name, run_date, f"{database}.{name}",
                                           os.path.join(root, "warehouse", name))
    return loaded


def export_mart_snapshots(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Export all five marts for ``run_date``; returns the loaded regional sales snapshot."""
    root = fresh_folder(spark, "export")
    built = build_marts_once(spark, read_table(spark, folder, ORDER_HISTORY),
                             read_table(spark, folder, FULFILLMENT_HISTORY), os.path.join(root, "_staging"))
    return export_marts(spark, built, root, run_date)["regional_sales"]


def replicate(spark: SparkSession, live: DataFrame | None, built: dict[str, DataFrame], target: str,
              now: dt.datetime, lookback: str = "24 hours") -> DataFrame:
    """Replace the target's live metrics (last ``lookback``), if given, and five marts; rows per table.

    Each table is replaced and committed on its own; an empty source empties its target.
    """
    since = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {lookback}")
    recent = {} if live is None else {"live_order_metrics": live.filter(F.col("window_start") >= since)}
    tables = {**recent, **built}
    counts = [(name, sinks.replace_counted(df, target, name)) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def publish_cycle(spark: SparkSession, orders: DataFrame, fulfillment: DataFrame, live: DataFrame | None, target: str,
                  root: str, replica: str, now: dt.datetime, database: str = "warehouse") -> str:
    """The hourly refresh, then export and replication of the marts last published.

    Returns ``published``, ``gate_failed`` or ``test_failed``. After a failure the copies are
    made from the older release, so they stay as they were.
    """
    try:
        report = refresh(spark, orders, fulfillment, target, now, f"{fresh_folder(spark, 'cycle')}")
        outcome = "published" if quality.gate_passed(report) else "gate_failed"
    except MartTestFailed as error:
        logging.getLogger(__name__).error("marts not published: %s", error)
        outcome = "test_failed"
    if Releases(target).current(spark):
        last = published_marts(spark, target)
        export_marts(spark, last, root, now.date(), database)
        replicate(spark, live, last, replica, now)
    return outcome


def replicate_serving(spark: SparkSession, folder: str, now: dt.datetime = REFRESH_TIME) -> DataFrame:
    """Replicate the serving store of the folder into a fresh target; rows per table."""
    target = fresh_folder(spark, "replica")
    built = build_marts_once(spark, read_table(spark, folder, ORDER_HISTORY),
                             read_table(spark, folder, FULFILLMENT_HISTORY), f"{target}_staging")
    return replicate(spark, read_table(spark, folder, MINUTE_METRICS), built, target, now)


def backfill(sales: DataFrame, bronze: str, rejects: str, event_time: dt.datetime) -> None:
    """Validate sales rows with the stream's rules and append the valid events to history.

    Refused rows (contract violations) and rejected events are set aside in
    ``rejects`` with their reason.
    """
    typed = events.event_time_of(events.normalize_orders(sales, event_time))
    classified = validation.classify_orders(typed.withColumn("well_formed", F.lit(True)))
    valid = classified.filter(F.col("dlq_reason").isNull()).select(*BRONZE_ORDER_COLUMNS)
    sinks.append_bronze_orders(valid, bronze)
    refused = (events.enforce_contract(sales).filter(F.size("violations") > 0)
               .select(F.concat(F.lit("contract_violation:"), F.concat_ws(",", "violations")).alias("reason"),
                       F.to_json(F.struct(*SALES_COLUMNS)).alias("record")))
    rejected = validation.rejected_orders(classified).select(
        F.col("dlq_reason").alias("reason"), F.to_json(F.struct(*BRONZE_ORDER_COLUMNS)).alias("record"))
    refused.unionByName(rejected).write.mode("append").parquet(rejects)


def backfill_bronze_from_csv(spark: SparkSession, folder: str, event_time: dt.datetime = BACKFILL_TIME) -> DataFrame:
    """Backfill stored history from the sales file; returns the appended history."""
    root = fresh_folder(spark, "backfill")
    bronze = os.path.join(root, "bronze_orders")
    backfill(read_table(spark, folder, SALES_ROWS).select(*SALES_COLUMNS), bronze,
             os.path.join(root, "rejects"), event_time)
    return read_bronze_orders(spark, bronze)


# Shipments follow their order by 5 to 30 seconds.
MIN_SHIP_DELAY_SECONDS = 5
MAX_SHIP_DELAY_SECONDS = 30


def produce(spark: SparkSession, sales: DataFrame, order_log: str, shipment_log: str,
            event_time: dt.datetime | None = None, ship_delay: int | None = None) -> None:
    """Publish one order message per accepted sales row, and one shipment per order message.

    The typed events are stored first and both kinds of message come from them, so each
    shipment names the ``event_id`` its order was published with, and earlier runs into the
    same logs are left alone. Each shipment follows its order by ``ship_delay`` seconds, or else
    by a delay in [5, 30] seconds taken from a hash of the order's event id.
    """
    staged = fresh_folder(spark, "produced-events")
    events.normalize_orders(sales, event_time).write.parquet(staged)
    orders = spark.read.parquet(staged)
    sinks.write_messages(events.encode_order_messages(orders), order_log, ORDERS_TOPIC)
    spread = MAX_SHIP_DELAY_SECONDS - MIN_SHIP_DELAY_SECONDS + 1
    delay = (F.lit(MIN_SHIP_DELAY_SECONDS) + F.pmod(F.xxhash64("event_id"), F.lit(spread)) if ship_delay is None
             else F.lit(ship_delay))
    shipped_at = F.timestamp_seconds(F.unix_seconds("event_ts") + delay)
    ships = events.shipment_events(orders, shipped_at)
    sinks.write_messages(events.encode_shipment_messages(ships), shipment_log, SHIPMENTS_TOPIC)


def produce_order_messages(spark: SparkSession, folder: str, event_time: dt.datetime = BACKFILL_TIME) -> DataFrame:
    """Publish the sales file as order and shipment messages; returns the published
    order events decoded back from the log."""
    root = fresh_folder(spark, "produce")
    order_log, shipment_log = os.path.join(root, "orders"), os.path.join(root, "order_shipped")
    produce(spark, read_table(spark, folder, SALES_ROWS).select(*SALES_COLUMNS), order_log, shipment_log, event_time)
    published = decode.decode_orders(read_topic(spark, order_log)).filter("well_formed")
    typed = {
        "event_time": F.col("event_time").try_cast("timestamp"),
        "order_date": F.col("order_date").try_cast("date"),
        "ship_date": F.col("ship_date").try_cast("date"),
    }
    return published.select("key", *[typed.get(c, F.col(c)).alias(c) for c in ORDER_EVENT_COLUMNS])


REPLAY_TIMES = (BACKFILL_TIME, BACKFILL_TIME + dt.timedelta(minutes=10))
REPLAY_SHIP_DELAY = 10


def replay_sales_file(spark: SparkSession, folder: str, times: tuple[dt.datetime, ...] = REPLAY_TIMES) -> DataFrame:
    """The sales file sent once for each of ``times`` into the same topics, then validated and matched.

    One row per send and order id: its order messages, the valid ones, its shipment messages and
    the matches between them. All are counted in one aggregation.
    """
    root = fresh_folder(spark, "replay-sales")
    order_log, shipment_log = os.path.join(root, "orders"), os.path.join(root, "order_shipped")
    for sent in times:
        produce(spark, read_table(spark, folder, SALES_ROWS).select(*SALES_COLUMNS), order_log, shipment_log, sent,
                REPLAY_SHIP_DELAY)
    orders = validation.classify_orders(decode.decode_orders(read_topic(spark, order_log)))
    shipments = decode.valid_shipments(read_topic(spark, shipment_log))
    ordered = F.col("shipped_ts") - F.expr(f"INTERVAL {REPLAY_SHIP_DELAY} SECONDS")
    outcome = F.when(F.col("dlq_reason").isNull(), "valid").otherwise("rejected")
    found = [(orders, F.col("event_time").try_cast("timestamp"), outcome), (shipments, ordered, F.lit("shipment")),
             (shipment_matches(validation.valid_orders(orders), shipments), F.col("event_ts"), F.lit("match"))]
    tagged = reduce(DataFrame.unionByName, [
        rows.select(time.alias("event_time"), "order_id", kind.alias("kind")) for rows, time, kind in found])
    return tagged.groupBy("event_time", "order_id").agg(*[
        F.count_if(F.col("kind").isin(*kinds)).alias(name) for name, kinds in {
            "order_messages": ("valid", "rejected"), "valid_orders": ("valid",), "shipment_messages": ("shipment",),
            "matches": ("match",)}.items()])
