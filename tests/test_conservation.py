"""Totals that must add up across queries."""

from pyspark.sql import functions as F

from orderlake.plans import history, messages
from tests.conftest import data_dir


def test_valid_plus_rejected_is_every_message(spark):
    folder = data_dir("odd")
    summary = messages.rejection_summary(spark, folder).agg(F.sum("messages")).first()[0]
    total = spark.read.parquet(f"{folder}/order_messages.parquet").count()
    valid = messages.valid_events(spark, folder).count()
    rejected = messages.classified(spark, folder).filter("dlq_reason is not null").count()
    assert summary == total == valid + rejected


def test_mart_counts_add_up_to_stored_rows(spark):
    folder = data_dir("odd")
    stored = spark.read.parquet(f"{folder}/order_history.parquet").count()
    for mart in (history.regional_sales, history.top_items, history.channel_performance):
        assert mart(spark, folder).agg(F.sum("order_count")).first()[0] == stored
    ful = spark.read.parquet(f"{folder}/fulfillment_history.parquet").count()
    assert history.fulfillment_time(spark, folder).agg(F.sum("order_count")).first()[0] == ful


def test_minute_metrics_add_up_to_valid_events(spark):
    folder = data_dir("odd")
    valid = messages.valid_events(spark, folder)
    per_minute = messages.minute_order_metrics(spark, folder).agg(F.sum("order_count")).first()[0]
    assert per_minute == valid.count()
    topic_mart = messages.topic_regional_sales(spark, folder).agg(F.sum("order_count")).first()[0]
    assert topic_mart == valid.count()
