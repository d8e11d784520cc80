"""Every query with a fixed answer equals its reference SQL, on the smallest scale and on
the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from orderlake.plans import history, jobs, messages, reference_sql as sql, streams, upkeep
from tests.conftest import data_dir
from tests.support import diff, duck, duck_rows, spark_rows

PAIRS = [
    (messages.classified_orders, sql.CLASSIFIED_ORDERS_SQL),
    (messages.topic_regional_sales, sql.TOPIC_REGIONAL_SALES_SQL),
    (messages.rejection_summary, sql.REJECTION_SUMMARY_SQL),
    (messages.valid_shipments, sql.VALID_SHIPMENTS_SQL),
    (messages.shipment_drop_summary, sql.SHIPMENT_DROP_SUMMARY_SQL),
    (messages.shipment_matches, sql.SHIPMENT_MATCHES_SQL),
    (messages.shipment_match_rate, sql.SHIPMENT_MATCH_RATE_SQL),
    (messages.minute_order_metrics, sql.MINUTE_ORDER_METRICS_SQL),
    (messages.rejections_by_minute, sql.REJECTIONS_BY_MINUTE_SQL),
    (messages.late_order_events, sql.LATE_ORDER_EVENTS_SQL),
    (messages.topic_throughput, sql.TOPIC_THROUGHPUT_SQL),
    (messages.consumer_lag, sql.CONSUMER_LAG_SQL),
    (messages.batch_progress, sql.BATCH_PROGRESS_SQL),
    (history.regional_sales, sql.REGIONAL_SALES_SQL),
    (history.top_items, sql.TOP_ITEMS_SQL),
    (history.profit_margin, sql.PROFIT_MARGIN_SQL),
    (history.channel_performance, sql.CHANNEL_PERFORMANCE_SQL),
    (history.fulfillment_time, sql.FULFILLMENT_TIME_SQL),
    (history.fulfillment_days, sql.FULFILLMENT_DAYS_SQL),
    (history.latest_partition, sql.LATEST_PARTITION_SQL),
    (history.freshness_check, sql.FRESHNESS_CHECK_SQL),
    (history.bronze_quality_report, sql.BRONZE_QUALITY_REPORT_SQL),
    (history.quality_by_partition, sql.QUALITY_BY_PARTITION_SQL),
    (history.mart_null_keys, sql.MART_NULL_KEYS_SQL),
    (history.mart_duplicate_keys, sql.MART_DUPLICATE_KEYS_SQL),
    (history.mart_snapshot_diff, sql.MART_SNAPSHOT_DIFF_SQL),
    (history.duplicate_event_ids, sql.DUPLICATE_EVENT_IDS_SQL),
    (history.live_vs_bronze_reconciliation, sql.LIVE_VS_BRONZE_RECONCILIATION_SQL),
    (history.live_order_total, sql.LIVE_ORDER_TOTAL_SQL),
    (history.recent_windows, sql.RECENT_WINDOWS_SQL),
    (history.live_kpis, sql.LIVE_KPIS_SQL),
    (history.orders_by_channel, sql.ORDERS_BY_CHANNEL_SQL),
    (history.revenue_pivot, sql.REVENUE_PIVOT_SQL),
    (history.mart_listing, sql.MART_LISTING_SQL),
    (history.revenue_by_region, sql.REVENUE_BY_REGION_SQL),
    (history.top_items_by_revenue, sql.TOP_ITEMS_BY_REVENUE_SQL),
    (history.mean_fulfillment_by_region, sql.MEAN_FULFILLMENT_BY_REGION_SQL),
    (history.mean_margin_by_item, sql.MEAN_MARGIN_BY_ITEM_SQL),
    (history.revenue_by_channel, sql.REVENUE_BY_CHANNEL_SQL),
    (history.sales_report, sql.SALES_REPORT_SQL),
    (messages.order_trail, sql.ORDER_TRAIL_SQL),
    (upkeep.compact_order_history, sql.COMPACT_ORDER_HISTORY_SQL),
    (upkeep.incremental_marts, sql.INCREMENTAL_MARTS_SQL),
    (upkeep.reprocess_dead_letters, sql.REPROCESS_DEAD_LETTERS_SQL),
    (upkeep.quarantine_history, sql.QUARANTINE_HISTORY_SQL),
    (upkeep.backfilled_marts, sql.BACKFILLED_MARTS_SQL),
    (jobs.replay_sales_file, sql.REPLAY_SALES_FILE_SQL),
    (history.contract_violations, sql.CONTRACT_VIOLATIONS_SQL),
    (jobs.refresh_marts, sql.REFRESH_MARTS_SQL),
    (jobs.export_mart_snapshots, sql.EXPORT_MART_SNAPSHOTS_SQL),
    (jobs.replicate_serving, sql.REPLICATE_SERVING_SQL),
    (streams.ingest_bronze_orders, sql.VALID_ORDER_EVENTS_SQL),
    (streams.ingest_live_metrics, sql.INGEST_LIVE_METRICS_SQL),
    (streams.ingest_fulfillment, sql.INGEST_FULFILLMENT_SQL),
    (streams.ingest_orders, sql.INGEST_ORDERS_SQL),
    (streams.stream_rejection_counts, sql.REJECTION_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,reference", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_equals_reference_sql(spark, scale, query, reference):
    folder = data_dir(scale)
    got = spark_rows(query(spark, folder))
    want = duck_rows(duck(folder), reference)
    assert got == want, diff(got, want)


def test_sorted_outputs_keep_their_order(spark):
    folder = data_dir("sf0.001")
    dates = [r["event_date"] for r in history.mart_listing(spark, folder).collect()]
    assert dates == sorted(dates, reverse=True)
    starts = [r["window_start"] for r in history.recent_windows(spark, folder).collect()]
    assert starts == sorted(starts, reverse=True)
    top = [(r["total_revenue"], r["item_type"]) for r in history.top_items_by_revenue(spark, folder).collect()]
    assert top == sorted(top, key=lambda t: (-t[0], t[1])) and len(top) <= 10
