"""Publishing and reading serving tables over JDBC, against an in-memory Derby database
that lives inside the test's own JVM (no server)."""

import datetime as dt
import uuid

from orderlake.operators import marts
from orderlake.sinks.tables import publish_mart, replace_counted
from orderlake.sources.tables import read_serving_table
from tests.conftest import data_dir


def _options():
    url = f"jdbc:derby:memory:serving{uuid.uuid4().hex[:8]};create=true"
    return {"url": url, "driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_publish_mart_replaces_rows_and_keeps_types(spark):
    options = _options()
    history = spark.read.parquet(f"{data_dir('sf0.001')}/order_history.parquet")
    spec = marts.MARTS["channel_performance"]
    mart = marts.conform(spec.build(history), spec.schema)
    publish_mart(mart, "", "CHANNEL_PERFORMANCE", spec.schema, fmt="jdbc", options=options)
    publish_mart(mart, "", "CHANNEL_PERFORMANCE", spec.schema, fmt="jdbc", options=options)
    back = read_serving_table(spark, "", "CHANNEL_PERFORMANCE", fmt="jdbc", options=options)
    assert back.count() == mart.count()
    assert dict(back.dtypes)["total_revenue"] == "decimal(18,2)"


def test_replace_counted_over_jdbc_and_empty_source(spark):
    options = _options()
    rows = spark.createDataFrame([(dt.date(2024, 5, 9), "Asia", 3)], "event_date date, region string, n bigint")
    assert replace_counted(rows, "", "LIVE_COPY", fmt="jdbc", options=options) == 1
    assert replace_counted(rows.limit(0), "", "LIVE_COPY", fmt="jdbc", options=options) == 0
    assert read_serving_table(spark, "", "LIVE_COPY", fmt="jdbc", options=options).count() == 0
