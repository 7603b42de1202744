"""Order, stock and master-data queries against DuckDB statements of the same results."""

import pytest

from tests.oracle import assert_same, data_dir, duck
from tillcube.operators import changes, inventory, loyalty, orders
from tillcube.plans import maintenance
from tillcube.plans import orders as order_jobs
from tillcube.plans import warehouse as warehouse_jobs
from tillcube.sources import ingest
from tillcube.streaming import live

CASES = [
    (order_jobs.validate_orders, orders.VALIDATE_ORDERS_SQL),
    (order_jobs.price_orders, orders.PRICE_ORDERS_SQL),
    (order_jobs.redeem_points, orders.REDEEM_POINTS_SQL),
    (order_jobs.quote_orders, orders.QUOTE_ORDERS_SQL),
    (order_jobs.accrue_points, loyalty.ACCRUE_POINTS_SQL),
    (order_jobs.order_cancellation, loyalty.ORDER_CANCELLATION_SQL),
    (maintenance.restock_posting, inventory.RESTOCK_POSTING_SQL),
    (maintenance.restock_history, inventory.RESTOCK_HISTORY_SQL),
    (maintenance.edit_customers, changes.EDIT_CUSTOMERS_SQL),
    (maintenance.reset_points, changes.RESET_POINTS_SQL),
    (maintenance.edit_menu_items, changes.EDIT_MENU_ITEMS_SQL),
    (maintenance.toggle_availability, changes.TOGGLE_AVAILABILITY_SQL),
    (maintenance.delete_menu_items, changes.DELETE_MENU_ITEMS_SQL),
    (maintenance.edit_ingredients, changes.EDIT_INGREDIENTS_SQL),
    (maintenance.master_data_sync, changes.MASTER_DATA_SYNC_SQL),
    (warehouse_jobs.operational_ingest, ingest.OPERATIONAL_INGEST_SQL),
    (live.stream_daily_kpis, live.STREAM_DAILY_KPIS_SQL),
    (live.stream_stock, inventory.STREAM_STOCK_SQL),
    (live.stream_order_outcomes, orders.REQUEST_OUTCOMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    root = data_dir(scale)
    assert_same(job(spark, root), duck(root), sql)
