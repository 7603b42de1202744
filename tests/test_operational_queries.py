"""Operational lists against independent DuckDB statements of the same results."""

import pytest

from tests.oracle import assert_same, data_dir, duck
from tillcube.operators import operations as Q
from tillcube.plans import operations

CASES = [
    ("daily_kpis", Q.DAILY_KPIS_SQL, False),
    ("recent_orders", Q.RECENT_ORDERS_SQL, True),
    ("order_list", Q.ORDER_LIST_SQL, True),
    ("order_headers", Q.ORDER_HEADERS_SQL, False),
    ("order_lines", Q.ORDER_LINES_SQL, False),
    ("loyalty_leaderboard", Q.LOYALTY_LEADERBOARD_SQL, True),
    ("customer_tiers", Q.CUSTOMER_TIERS_SQL, True),
    ("customer_summary", Q.CUSTOMER_SUMMARY_SQL, False),
    ("customer_search", Q.CUSTOMER_SEARCH_SQL, True),
    ("menu_search", Q.MENU_SEARCH_SQL, True),
    ("available_menu", Q.AVAILABLE_MENU_SQL, True),
    ("category_list", Q.CATEGORY_LIST_SQL, True),
    ("supplier_list", Q.SUPPLIER_LIST_SQL, True),
    ("stock_levels", Q.STOCK_LEVELS_SQL, True),
    ("low_stock_alerts", Q.LOW_STOCK_ALERTS_SQL, True),
    ("inventory_summary", Q.INVENTORY_SUMMARY_SQL, False),
    ("home_overview", Q.HOME_OVERVIEW_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sql, ordered, scale):
    root = data_dir(scale)
    assert_same(getattr(operations, name)(spark, root), duck(root), sql, ordered)
