"""Physical-plan properties that the queries rely on for scale."""

import contextlib
import io
import re

from orderlake.plans import history, messages
from tests.conftest import data_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def read_schemas(text: str) -> list[set[str]]:
    return [set(re.findall(r"(\w+):", m)) for m in re.findall(r"ReadSchema: struct<(.*)>", text)]


def test_marts_read_only_the_columns_they_need(spark):
    text = plan_text(history.regional_sales(spark, data_dir("sf0.001")))
    assert read_schemas(text) == [{"region", "country", "units_sold", "total_revenue", "total_profit", "event_date"}]


def test_newest_partition_is_a_pushed_literal_filter(spark):
    text = plan_text(history.bronze_quality_report(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[.*EqualTo\(event_date,", text)
    assert text.count("HashAggregate") <= 4  # one partial and one final aggregation


def test_decoding_happens_once_and_filters_stay_above_it(spark):
    text = plan_text(messages.minute_order_metrics(spark, data_dir("sf0.001")))
    sections = re.split(r"\n(?=\(\d+\) )", text)
    filters = [s for s in sections if re.match(r"\(\d+\) Filter", s)]
    assert all("from_json(" not in s for s in filters)
    assert sum(s.count("from_json(") for s in sections if re.match(r"\(\d+\) ", s)) == 1


def test_match_rate_is_an_existence_join(spark):
    text = plan_text(messages.shipment_match_rate(spark, data_dir("sf0.001")))
    assert "ExistenceJoin" in text


def test_copies_are_folded_before_the_match_and_only_repeated_ids_compared_whole(spark):
    rate = messages.shipment_match_rate(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    join = rate.index("ExistenceJoin")
    assert rate.index("Aggregate", join) > join and rate.count("Aggregate") == 3
    diff = history.mart_snapshot_diff(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in diff and "LeftSemi" in diff


def test_duplicate_ids_group_full_rows_only_for_repeated_ids(spark):
    text = plan_text(history.duplicate_event_ids(spark, data_dir("sf0.001")))
    assert "LeftSemi" in text


def test_pivot_columns_add_up_to_the_revenue_of_all_regions(spark):
    folder = data_dir("sf0.01")
    windows = history.revenue_pivot(spark, folder).drop("window_start").collect()
    assert sum(sum(row) for row in windows) == history.live_kpis(spark, folder).first()["total_revenue"]


def test_topics_are_decoded_without_a_shuffle(spark):
    plan = messages.classified_orders(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
