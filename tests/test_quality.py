"""The gate's checks on hand-made partitions, and the mart tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.operators import marts, quality
from orderlake.plans.jobs import MartTestFailed, published_marts, refresh
from orderlake.sinks.releases import Releases
from orderlake.sources.tables import latest_partition
from tests.conftest import data_dir

UTC = dt.timezone.utc
HISTORY = ("event_id string, event_time string, order_id bigint, region string, country string, "
           "item_type string, sales_channel string, order_priority string, order_date date, ship_date date, "
           "units_sold int, unit_price double, unit_cost double, total_revenue double, total_cost double, "
           "total_profit double, event_ts timestamp, event_date date")


def _row(event_id, **changes):
    base = dict(event_id=event_id, event_time="2024-05-09T10:00:00Z", order_id=1, region="Asia", country="Japan",
                item_type="Fruits", sales_channel="Online", order_priority="M", order_date=dt.date(2012, 1, 1),
                ship_date=dt.date(2012, 1, 5), units_sold=10, unit_price=2.0, unit_cost=1.0,
                total_revenue=20.0, total_cost=10.0, total_profit=10.0,
                event_ts=dt.datetime(2024, 5, 9, 10, 0), event_date=dt.date(2024, 5, 9))
    base.update(changes)
    return tuple(base.values())


def _report(df):
    return {(r["check"], r["column"]): (r["element_count"], r["unexpected_count"], r["success"])
            for r in quality.quality_report(df).collect()}


def test_drill_fails_exactly_two_checks(spark):
    rows = [_row("a"), _row("b", region="asia "), _row("c", unit_price=float("nan")),
            _row("d", order_priority=None), _row("e", ship_date=dt.date(2011, 12, 31))]
    clean = spark.createDataFrame(rows, HISTORY)
    drilled = spark.createDataFrame(rows + [_row("a", unit_price=-50.0), _row("a", region=None)], HISTORY)
    before, after = _report(clean), _report(drilled)
    changed = {k for k in before if before[k][1] != after[k][1]}
    assert changed == {("between", "unit_price"), ("not_null", "region")}
    assert before[("in_set", "region")] == (5, 1, False)
    assert before[("between", "unit_price")] == (5, 0, True)  # NaN is not below 0
    assert before[("pair_order", "ship_date")] == (5, 1, False)
    assert before[("in_set", "order_priority")] == (4, 0, True)
    assert all(after[k][0] - before[k][0] in (0, 1, 2) for k in before)


def test_freshness_boundary(spark):
    df = spark.createDataFrame([_row("a")], HISTORY)
    exactly = dt.datetime(2024, 5, 9, 16, 0, tzinfo=UTC)
    assert quality.check_freshness(df, exactly).first()["success"] is True
    later = exactly + dt.timedelta(microseconds=1)
    assert quality.check_freshness(df, later).first()["unexpected_count"] == 1
    empty = df.limit(0)
    row = quality.check_freshness(empty, exactly).first()
    assert (row["element_count"], row["unexpected_count"], row["success"]) == (0, 1, False)


def test_latest_partition_refuses_an_empty_table(spark):
    import pytest
    with pytest.raises(ValueError):
        latest_partition(spark.createDataFrame([], HISTORY))


def test_duplicate_keys_write_null_as_empty(spark):
    mart = spark.createDataFrame([(dt.date(2024, 5, 9), None), (dt.date(2024, 5, 9), None), (dt.date(2024, 5, 9), "x")],
                                 "event_date date, item_type string")
    got = [tuple(r) for r in quality.duplicate_keys(mart, "top_items", ("event_date", "item_type")).collect()]
    assert got == [("top_items", "2024-05-09|", 2)]


def test_failed_gate_publishes_nothing(spark, tmp_path):
    folder = data_dir("sf0.001")
    history = spark.read.parquet(f"{folder}/order_history.parquet")
    fulfillment = spark.read.parquet(f"{folder}/fulfillment_history.parquet")
    target = tmp_path / "marts"
    report = refresh(spark, history, fulfillment, str(target), dt.datetime(2030, 1, 1, tzinfo=UTC),
                     str(tmp_path / "staging"))
    assert not quality.gate_passed(report) and Releases(str(target)).current(spark) is None


def clean_history(spark):
    """History that passes the gate, and all fulfillment rows."""
    folder = data_dir("sf0.001")
    history = spark.read.parquet(f"{folder}/order_history.parquet").filter("region is not null")
    fulfillment = spark.read.parquet(f"{folder}/fulfillment_history.parquet")
    clean = history.filter("units_sold >= 0 and unit_price >= 0 and total_revenue >= 0 and ship_date >= order_date "
                           "and sales_channel in ('Online','Offline') and order_priority in ('C','H','L','M') "
                           "and region in ('Asia','Australia and Oceania','Central America and the Caribbean',"
                           "'Europe','Middle East and North Africa','North America','Sub-Saharan Africa') "
                           "and order_id is not null and units_sold is not null and unit_price is not null "
                           "and total_revenue is not null")
    return clean, fulfillment


def test_refresh_publishes_identical_marts_twice(spark, tmp_path):
    clean, fulfillment = clean_history(spark)
    now = dt.datetime(2024, 5, 10, 0, 30, tzinfo=UTC)
    for run in ("one", "two"):
        report = refresh(spark, clean, fulfillment, str(tmp_path / run), now, str(tmp_path / f"staging-{run}"))
        assert quality.gate_passed(report)
    for name, spec in marts.MARTS.items():
        a, b = (published_marts(spark, str(tmp_path / run))[name] for run in ("one", "two"))
        assert a.schema == spec.schema
        assert quality.snapshot_diff(a, b).count() == 0


def test_a_null_key_in_an_older_partition_is_an_error(spark, tmp_path):
    clean, fulfillment = clean_history(spark)
    oldest = clean.orderBy("event_ts").limit(1).withColumn("region", F.lit(None).cast("string"))
    target = tmp_path / "marts"
    with pytest.raises(MartTestFailed, match="regional_sales.region is null"):
        refresh(spark, clean.unionByName(oldest), fulfillment, str(target), dt.datetime(2024, 5, 10, 0, 30, tzinfo=UTC),
                str(tmp_path / "staging"))
    assert Releases(str(target)).current(spark) is None


def test_empty_history_fails_the_gate_without_building(spark, tmp_path):
    empty = spark.createDataFrame([], HISTORY)
    fulfillment = spark.createDataFrame([], "event_date date, region string, sales_channel string, "
                                            "fulfillment_seconds bigint")
    target = tmp_path / "marts"
    report = {(r["check"], r["column"]): r for r in refresh(
        spark, empty, fulfillment, str(target), dt.datetime(2024, 5, 10, tzinfo=UTC), str(tmp_path / "s")).collect()}
    assert report[("freshness", "event_ts")]["unexpected_count"] == 1
    assert report[("row_count", "*")]["success"] is False
    assert len(report) == 14 and not target.exists()
