"""Warehouse queries against independent DuckDB statements of the same results."""

import pytest

from tests.oracle import assert_same, duck
from tillcube.operators import cube, dashboard, reports, warehouse
from tillcube.plans import analytics

CASES = [
    ("sales_extract", warehouse.SALES_EXTRACT_SQL, False),
    ("fact_sales", warehouse.FACT_SALES_SQL, False),
    ("sync_status", warehouse.SYNC_STATUS_SQL, False),
    ("dim_category", warehouse.DIM_CATEGORY_SQL, False),
    ("dim_menu_item", warehouse.DIM_MENU_ITEM_SQL, False),
    ("dim_customer", warehouse.DIM_CUSTOMER_SQL, False),
    ("dim_time", warehouse.DIM_TIME_SQL, False),
    ("rollup_monthly", cube.ROLLUP_MONTHLY_SQL, True),
    ("drilldown", cube.DRILLDOWN_SQL, True),
    ("slice_weekend", cube.SLICE_WEEKEND_SQL, True),
    ("dice", cube.DICE_SQL, True),
    ("rollup_hierarchy", cube.ROLLUP_HIERARCHY_SQL, False),
    ("sales_kpis", dashboard.SALES_KPIS_SQL, False),
    ("best_seller", dashboard.BEST_SELLER_SQL, True),
    ("top_items", dashboard.TOP_ITEMS_SQL, True),
    ("approx_top_items", dashboard.APPROX_TOP_ITEMS_SQL, True),
    ("revenue_by_month", dashboard.REVENUE_BY_MONTH_SQL, True),
    ("revenue_by_category", dashboard.REVENUE_BY_CATEGORY_SQL, False),
    ("revenue_by_payment", dashboard.REVENUE_BY_PAYMENT_SQL, False),
    ("period_top_items", dashboard.PERIOD_TOP_ITEMS_SQL, True),
    ("best_sellers_ranked", dashboard.BEST_SELLERS_RANKED_SQL, True),
    ("report_revenue", reports.REPORT_REVENUE_SQL, True),
    ("report_items", reports.REPORT_ITEMS_SQL, True),
    ("report_payment", reports.REPORT_PAYMENT_SQL, True),
    ("report_revenue_total", reports.REPORT_REVENUE_TOTAL_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sql, ordered, scale):
    from tests.oracle import data_dir
    root = data_dir(scale)
    assert_same(getattr(analytics, name)(spark, root), duck(root), sql, ordered)
