"""From raw sales rows to events and messages, and back."""

import datetime as dt

import pytest

from orderlake.operators import decode, events, validation
from orderlake.plans.jobs import backfill, produce
from orderlake.schemas import SALES_COLUMNS
from orderlake.sources.files import read_sales_csv
from orderlake.sources.messages import read_topic
from orderlake.sources.tables import read_bronze_orders

UTC = dt.timezone.utc
GOOD = dict(region="Sub-Saharan Africa", country="South Africa", item_type="Fruits", sales_channel="Offline",
            order_priority="M", order_date="7/27/2012", order_id="443368995", ship_date="7/28/2012",
            units_sold="1593", unit_price="9.33", unit_cost="6.92", total_revenue="14862.69",
            total_cost="11023.56", total_profit="3839.13")

# Each case changes the good row and names the columns it should be refused for.
CASES = [
    ({}, []),
    ({"region": "  Asia  ", "sales_channel": " online "}, []),
    ({"order_id": None}, ["order_id"]),
    ({"region": "   "}, ["region"]),
    ({"units_sold": "1,593"}, ["units_sold"]),
    ({"units_sold": "N/A", "unit_price": "N/A"}, ["units_sold", "unit_price"]),
    ({"order_date": "2/30/2015"}, ["order_date"]),
    ({"order_date": "2014-03-05", "ship_date": "5.3.2014"}, ["order_date", "ship_date"]),
    ({"total_profit": ""}, ["total_profit"]),
    ({"order_id": "12.5"}, ["order_id"]),
    ({"units_sold": "99999999999"}, ["units_sold"]),
]


def _sales(spark, changes_list):
    rows = [tuple({**GOOD, **c}[k] for k in SALES_COLUMNS) for c in changes_list]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SALES_COLUMNS))


def test_contract_violations(spark):
    df = _sales(spark, [c for c, _ in CASES])
    got = sorted(tuple(r["violations"]) for r in events.contract_violations(df).collect())
    assert got == sorted(tuple(v) for _, v in CASES if v)


def test_text_is_trimmed_but_keeps_case(spark):
    row = events.normalize_orders(_sales(spark, [CASES[1][0]]), dt.datetime(2024, 5, 10, tzinfo=UTC)).first()
    assert (row["region"], row["sales_channel"]) == ("Asia", "online")
    assert row["order_date"] == dt.date(2012, 7, 27) and row["units_sold"] == 1593


def test_produced_messages_decode_back(spark, tmp_path):
    sales = _sales(spark, [c for c, _ in CASES] + [{}])  # a repeated good row gives a second event
    orders_log, ships_log = str(tmp_path / "orders"), str(tmp_path / "ships")
    produce(spark, sales, orders_log, ships_log, dt.datetime(2024, 5, 10, tzinfo=UTC))
    decoded = validation.classify_orders(decode.decode_orders(read_topic(spark, orders_log)))
    accepted = sum(1 for _, v in CASES if not v) + 1
    assert decoded.count() == accepted
    assert decoded.filter("dlq_reason is null").count() == accepted
    assert decoded.select("event_id").distinct().count() == accepted
    first = decoded.first()
    assert first["key"] == "443368995" and first["event_time"] == "2024-05-10T00:00:00Z"
    ships = decode.valid_shipments(read_topic(spark, ships_log))
    pairs = ships.join(decoded, ships["placed_event_id"] == decoded["event_id"])
    assert pairs.count() == accepted
    delays = [r[0] for r in ships.selectExpr("unix_seconds(shipped_ts) - 1715299200").collect()]
    assert all(5 <= d <= 30 for d in delays)


def test_backfill_sets_refused_and_rejected_rows_aside(spark, tmp_path):
    rows = [c for c, _ in CASES] + [{"units_sold": "-5", "total_revenue": "-46.65"}]
    bronze, rejects = str(tmp_path / "bronze"), str(tmp_path / "rejects")
    backfill(_sales(spark, rows), bronze, rejects, dt.datetime(2024, 5, 10, tzinfo=UTC))
    stored = read_bronze_orders(spark, bronze)
    assert stored.count() == sum(1 for _, v in CASES if not v)
    assert {r["event_date"] for r in stored.collect()} == {dt.date(2024, 5, 10)}
    reasons = sorted(r["reason"] for r in spark.read.parquet(rejects).collect())
    assert "negative_value:units_sold" in reasons
    assert sum(r.startswith("contract_violation:") for r in reasons) == sum(1 for _, v in CASES if v)


def test_read_sales_csv_by_header_name(spark, tmp_path):
    path = tmp_path / "sales.csv"
    headers = ["Order ID", "Region", "Country", "Item Type", "Sales Channel", "Order Priority", "Order Date",
               "Ship Date", "Units Sold", "Unit Price", "Unit Cost", "Total Revenue", "Total Cost", "Total Profit"]
    keys = ["order_id", "region", "country", "item_type", "sales_channel", "order_priority", "order_date",
            "ship_date", "units_sold", "unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit"]
    path.write_text(",".join(headers) + "\n" + ",".join(GOOD[k] for k in keys) + "\n", encoding="utf-8")
    df = read_sales_csv(spark, str(path))
    assert df.columns == SALES_COLUMNS
    row = df.first()
    assert row["order_id"] == "443368995" and row["units_sold"] == "1593"
    assert events.contract_violations(df).count() == 0


@pytest.mark.parametrize("value,ok", [("2024-05-06T00:00:00Z", True), ("2024-05-06T00:00:00.5+02:00", True),
                                       ("2024-05-06 00:00", True), ("2024-05-06", False), ("x", False)])
def test_iso_instant(spark, value, ok):
    from pyspark.sql import functions as F
    from orderlake.functions.times import iso_instant
    got = spark.createDataFrame([(value,)], "s string").select(iso_instant(F.col("s"))).first()[0]
    assert (got is not None) == ok


def test_avro_bodies_round_trip_when_the_package_is_present(spark):
    from pyspark.sql.avro.functions import to_avro
    try:
        spark.range(1).select(to_avro(spark.range(1)["id"])).collect()
    except Exception:
        pytest.skip("spark-avro is not on the classpath")
    events_df = events.normalize_orders(_sales(spark, [{}]), dt.datetime(2024, 5, 10, tzinfo=UTC))
    encoded = events.encode_order_messages(events_df, fmt="avro").selectExpr(
        "key", "value", "'orders' as topic", "0 as partition", "0L as offset", "current_timestamp() as timestamp")
    decoded = validation.classify_orders(decode.decode_orders(encoded, fmt="avro"))
    assert decoded.filter("dlq_reason is null").count() == 1


def test_enforce_contract_tags_every_row(spark):
    df = _sales(spark, [c for c, _ in CASES])
    tagged = events.enforce_contract(df)
    assert tagged.count() == len(CASES)
    assert sorted(tuple(r["violations"]) for r in tagged.collect()) == sorted(tuple(v) for _, v in CASES)


def test_sales_csv_with_a_missing_column_and_quoted_commas(spark, tmp_path):
    path = tmp_path / "sales.csv"
    headers = ["Region", "Country", "Item Type", "Sales Channel", "Order Priority", "Order Date",
               "Order ID", "Ship Date", "Units Sold", "Unit Price", "Unit Cost", "Total Revenue", "Total Cost"]
    # Made-up rows: the second has a quoted comma inside the item type and a separator in units.
    lines = [",".join(headers),
             "Asia,Japan,Fruits,Online,M,7/27/2012,1,7/28/2012,10,9.33,6.92,93.30,69.20",
             'Asia,Japan,"Fruits, dried",Online,M,7/27/2012,2,7/28/2012,"1,593",9.33,6.92,93.30,69.20']
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    df = read_sales_csv(spark, str(path))
    assert df.filter("item_type = 'Fruits, dried'").count() == 1
    got = sorted((r["order_id"], tuple(r["violations"])) for r in events.contract_violations(df).collect())
    assert got == [("1", ("total_profit",)), ("2", ("units_sold", "total_profit"))]
