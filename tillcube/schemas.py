"""Fixed schemas of every table the engine reads or writes.

Schemas are declared, never inferred: a raw export that drifts from them fails
loudly at read time instead of silently changing a column's type.  Money and
stock are exact decimals; timestamps are wall-clock ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql.types import DecimalType, StructType

MONEY = DecimalType(12, 2)
AMOUNT = DecimalType(18, 2)

# Master data: small tables of a fixed size.
CATEGORY = "category_id BIGINT, name STRING"
MENU_ITEM = "item_id BIGINT, name STRING, category_id BIGINT, price DECIMAL(12,2), is_available BOOLEAN"
INGREDIENT = (
    "ingredient_id BIGINT, name STRING, unit STRING, stock_qty DECIMAL(12,2), "
    "reorder_level DECIMAL(12,2)"
)
STOCK_SUPPLIER = "supplier_id BIGINT, name STRING"

# Operational snapshot: grows with the business.
PATRON = (
    "customer_id BIGINT, name STRING, contact STRING, loyalty_points BIGINT, "
    "total_spent DECIMAL(12,2)"
)
ORDER_HEADER = (
    "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, "
    "total_amount DECIMAL(12,2), status STRING"
)
ORDER_ITEM = (
    "order_item_id BIGINT, order_id BIGINT, item_id BIGINT, quantity INT, "
    "unit_price DECIMAL(12,2)"
)
PAYMENT = "payment_id BIGINT, order_id BIGINT, method STRING, amount_paid DECIMAL(12,2)"
RESTOCK_LOG = (
    "restock_id BIGINT, ingredient_id BIGINT, supplier_id BIGINT, qty_added DECIMAL(12,2), "
    "restock_date TIMESTAMP_NTZ"
)

# Request feeds: what the order form, the cancel button, the restock form and
# the master-data screens submit, one row per request.
ORDER_REQUEST = (
    "order_id BIGINT, ts TIMESTAMP_NTZ, customer_id BIGINT, name_type STRING, surname STRING, "
    "firstname STRING, nickname STRING, payment_method STRING, redeem BOOLEAN, "
    "lines ARRAY<STRUCT<item_id: BIGINT, quantity: INT>>"
)
CANCEL_REQUEST = "cancel_id BIGINT, order_id BIGINT, ts TIMESTAMP_NTZ"
RESTOCK_REQUEST = (
    "restock_id BIGINT, ts TIMESTAMP_NTZ, ingredient_id BIGINT, supplier_id BIGINT, "
    "qty_added DECIMAL(12,2)"
)
MASTER_CHANGE = (
    "change_id BIGINT, entity STRING, op STRING, target_id BIGINT, seq BIGINT, ts TIMESTAMP_NTZ, "
    "name STRING, contact STRING, category_id BIGINT, price DECIMAL(12,2), unit STRING, "
    "stock_qty DECIMAL(12,2), reorder_level DECIMAL(12,2)"
)

# Requests that earlier runs have applied, by feed.
APPLIED_REQUEST = "feed STRING, id BIGINT"

# Warehouse (star schema).
DIM_CATEGORY = "category_id BIGINT, category_name STRING"
DIM_MENU_ITEM = "item_id BIGINT, item_name STRING, unit_price DECIMAL(12,2), cost_price DECIMAL(12,2)"
DIM_CUSTOMER = "customer_id BIGINT, customer_name STRING, type STRING"
DIM_PAYMENT_METHOD = "payment_method_id INT, method_name STRING"
DIM_TIME = (
    "time_id INT, full_date DATE, day INT, week INT, month STRING, month_num INT, quarter INT, "
    "year INT, day_of_week STRING, is_weekend BOOLEAN"
)
FACT_SALES = (
    "time_id INT, item_id BIGINT, category_id BIGINT, customer_id BIGINT, payment_method_id INT, "
    "quantity_sold INT, total_revenue DECIMAL(18,2), discount_amount DECIMAL(12,2), "
    "cost_of_goods DECIMAL(18,2), year INT"
)

# Raw operational exports, by table name.
OPERATIONAL = {
    "category": CATEGORY,
    "menu_item": MENU_ITEM,
    "ingredient": INGREDIENT,
    "stock_supplier": STOCK_SUPPLIER,
    "patron": PATRON,
    "order_header": ORDER_HEADER,
    "order_item": ORDER_ITEM,
    "payment": PAYMENT,
    "order_request": ORDER_REQUEST,
    "cancel_request": CANCEL_REQUEST,
    "restock_request": RESTOCK_REQUEST,
    "master_change": MASTER_CHANGE,
    "restock_log": RESTOCK_LOG,
}

WAREHOUSE = {
    "dim_category": DIM_CATEGORY,
    "dim_menu_item": DIM_MENU_ITEM,
    "dim_customer": DIM_CUSTOMER,
    "dim_payment_method": DIM_PAYMENT_METHOD,
    "dim_time": DIM_TIME,
    "fact_sales": FACT_SALES,
}

ALL = {**OPERATIONAL, **WAREHOUSE, "applied_request": APPLIED_REQUEST}


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a ``StructType``."""
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in struct(ddl).fields]
