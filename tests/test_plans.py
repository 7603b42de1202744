"""Physical-plan checks: filters reach the scans, no cartesian products, no Python
outside the loyalty recurrence, and the line table is shuffled once."""

import contextlib
import io
import re

import pytest

from tests.oracle import data_dir
from tillcube.plans import analytics, maintenance, operations
from tillcube.plans import orders as order_jobs

PYTHON = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas")
CARTESIAN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin")


def plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


RELATIONAL = [
    analytics.fact_sales, analytics.rollup_monthly, analytics.drilldown, analytics.dice,
    analytics.rollup_hierarchy, analytics.sales_kpis, analytics.period_top_items,
    analytics.best_sellers_ranked, analytics.report_revenue_total, analytics.format_report,
    operations.customer_tiers, operations.order_list, operations.order_headers, operations.stock_levels,
    order_jobs.validate_orders, order_jobs.price_orders, order_jobs.quote_orders, order_jobs.redeem_points,
    maintenance.restock_history, maintenance.edit_customers,
]


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_no_python_and_no_cartesian(spark, job):
    text = plan(job(spark, data_dir("sf0.01")))
    assert not PYTHON.search(text)
    assert not CARTESIAN.search(text)


def test_line_table_shuffled_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(analytics.rollup_monthly(spark, data_dir("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = re.findall(r"Exchange hashpartitioning\((\w+)#", text) or re.findall(
        r"Arguments: hashpartitioning\((\w+)#", text)
    assert shuffles.count("order_item_id") == 0
    assert "order_id" in shuffles


def test_year_and_day_filters_reach_the_scan(spark):
    text = plan(analytics.dice(spark, data_dir("sf0.01"), year=2024))
    assert "GreaterThanOrEqual(order_date,2024-01-01T00:00)" in text
    assert "LessThan(order_date,2025-01-01T00:00)" in text
    text = plan(operations.daily_kpis(spark, data_dir("sf0.01"), as_of="2025-03-01"))
    assert "GreaterThanOrEqual(order_date,2025-03-01T00:00)" in text


def test_only_needed_columns_are_read(spark):
    text = plan(analytics.top_items(spark, data_dir("sf0.01")))
    header_scan = re.search(r"order_header\.parquet\]\nPushedFilters: .*\nReadSchema: (.*)", text).group(1)
    assert "total_amount" not in header_scan and "customer_id" not in header_scan


def test_pricing_joins_the_menu_by_hash(spark):
    text = plan(order_jobs.price_orders(spark, data_dir("sf0.01")))
    assert "HashJoin" in text and "map_from_entries" not in text


def test_dice_over_the_star_prunes_year_partitions(spark, scratch_dir):
    from tillcube.plans import warehouse as warehouse_jobs
    star = f"{scratch_dir}/star-plan"
    warehouse_jobs.warehouse_load(spark, data_dir("sf0.01"), star).collect()
    text = plan(analytics.dice(spark, data_dir("sf0.01"), year=2024, star=star))
    assert re.search(r"PartitionFilters: \[.*\(year#\d+ = 2024\)", text)
