"""The scheduled jobs end to end from the command line: a sales file becomes messages,
the bounded ingest stores them, and the refresh gates and publishes the marts."""

import datetime as dt

from orderlake.__main__ import main
from orderlake.operators.marts import MARTS
from orderlake.plans.jobs import published_marts
from orderlake.schemas import SALES_COLUMNS, SALES_CSV_HEADERS
from tests.conftest import data_dir


def test_sales_file_to_published_marts(spark, tmp_path):
    sales = spark.read.parquet(f"{data_dir('sf0.001')}/sales_rows.parquet")
    csv = str(tmp_path / "sales")
    (sales.select([sales[c].alias(h) for c, h in zip(SALES_COLUMNS, SALES_CSV_HEADERS)])
     .coalesce(1).write.option("header", True).csv(csv))
    orders_log, ships_log, root = str(tmp_path / "orders"), str(tmp_path / "ships"), str(tmp_path / "lake")
    when = "2024-05-10T00:00:00+00:00"
    assert main(["produce", "--csv", csv, "--orders-log", orders_log, "--shipments-log", ships_log,
                 "--event-time", when]) == 0
    assert main(["ingest", "--orders", orders_log, "--shipments", ships_log, "--root", root, "--bounded"]) == 0
    bronze = spark.read.parquet(f"{root}/bronze_orders")
    produced = spark.read.parquet(orders_log).count()
    dead = spark.read.parquet(f"{root}/dead_letters").count()
    assert bronze.count() + dead == produced and bronze.count() > 0
    assert {r[0] for r in bronze.select("event_date").distinct().collect()} == {dt.date(2024, 5, 10)}
    # Shipments follow 5 to 30 seconds later, so every stored order finds its shipment.
    assert spark.read.parquet(f"{root}/bronze_fulfillment").count() == bronze.count()
    target = str(tmp_path / "marts")
    code = main(["refresh", "--history", f"{root}/bronze_orders", "--fulfillment", f"{root}/bronze_fulfillment",
                 "--target", target, "--now", "2024-05-10T01:00:00+00:00"])
    assert code == 0
    replica = str(tmp_path / "replica")
    assert main(["replicate", "--live", f"{root}/live_metrics", "--marts", target, "--target", replica,
                 "--now", "2024-05-10T01:00:00+00:00"]) == 0
    live = spark.read.parquet(f"{replica}/live_order_metrics")
    assert "version" not in live.columns
    assert live.count() == live.select("window_start", "region", "sales_channel").distinct().count() > 0
    for name in MARTS:
        published, copied = published_marts(spark, target)[name], spark.read.parquet(f"{replica}/{name}")
        assert published.count() > 0 and published.exceptAll(copied).isEmpty() and copied.exceptAll(published).isEmpty()
