"""Operational lists and figures read straight from the live tables.

Top-k lists use ``orderBy(...).limit(k)`` so each task keeps only its own k
best rows.  Numbered lists over master data (menu, ingredients; fixed size) use
one window; the customer list, which grows with the business, is numbered with
the distributed ``number_rows``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcube import schemas
from tillcube.functions.calendar import day_range
from tillcube.functions.frames import conform, number_rows, number_small
from tillcube.functions.money import redeemable_pesos
from tillcube.rules import RULES, TRIM_CHARS


def latest_day(order_header: DataFrame) -> dt.date | None:
    """Calendar date of the newest order (a one-value aggregate)."""
    newest = order_header.agg(F.max("order_date")).first()[0]
    return newest.date() if newest is not None else None


def daily_kpis(order_header: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Count and net total of the completed orders dated ``as_of`` (zeros when none)."""
    day = F.to_date(F.lit(str(as_of)))
    done = order_header.filter((F.col("status") == "completed") &
                               day_range(F.col("order_date"), day, F.date_add(day, 1)))
    out = done.agg(F.count(F.lit(1)).alias("total_orders"),
                   F.coalesce(F.sum("total_amount"), F.lit(0)).alias("total_revenue"))
    return conform(out, "total_orders BIGINT, total_revenue DECIMAL(18,2)")


def newest():
    """Newest first: by order date, then order id, descending."""
    return [F.desc("order_date"), F.desc("order_id")]


def with_customer(order_header: DataFrame, patron: DataFrame, name: str = "customer_name") -> DataFrame:
    """Orders with their customer's name; orders of a NULL or unknown customer drop out."""
    return order_header.join(patron.select("customer_id", F.col("name").alias(name)), "customer_id")


def newest_with_customer(order_header: DataFrame, patron: DataFrame, k: int,
                         name: str = "customer_name") -> DataFrame:
    """The k newest orders whose customer exists, with the customer's name.

    Rather than join every order with every customer, take the n newest orders
    (a per-task top-n, no shuffle of the order table), join those few with the
    customers, and widen n until k of them have a customer or the orders run
    out.  Each round is one small job; n grows fourfold.
    """
    n = max(4 * k, 64)
    while True:
        candidates = order_header.orderBy(*newest()).limit(n)
        found = with_customer(candidates, patron, name)
        if found.limit(k).count() >= k or candidates.count() < n:
            return found.orderBy(*newest()).limit(k)
        n *= 4


def recent_orders(order_header: DataFrame, patron: DataFrame, k: int = 8) -> DataFrame:
    """The k newest orders of any status with the customer's name."""
    out = newest_with_customer(order_header, patron, k, "customer")
    return conform(out.orderBy(*newest()),
                   "order_id BIGINT, customer STRING, total_amount DECIMAL(12,2), status STRING, "
                   "order_date TIMESTAMP_NTZ")


def order_list(order_header: DataFrame, patron: DataFrame, order_item: DataFrame,
               status: str = "all", k: int = 20) -> DataFrame:
    """The k newest orders (optionally of one status) with customer name and line count.

    The limit runs before the lines are counted, so only the k orders' lines are
    read: the k ids are a bounded broadcast that filters the line scan.
    """
    orders = order_header if status == "all" else order_header.filter(F.col("status") == status)
    top = newest_with_customer(orders, patron, k)
    lines = (order_item.join(F.broadcast(top.select("order_id")), "order_id", "left_semi")
             .dropDuplicates(["order_item_id"])
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count")))
    out = (top.join(lines, "order_id", "left")
           .withColumn("item_count", F.coalesce("item_count", F.lit(0))))
    return conform(out.orderBy(*newest()),
                   "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, "
                   "total_amount DECIMAL(12,2), status STRING, customer_name STRING, item_count BIGINT")


ORDER_HEADERS = ("order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, total_amount DECIMAL(12,2), "
                 "status STRING, customer_name STRING, payment_method STRING")


def _only(df: DataFrame, order_ids: DataFrame | None) -> DataFrame:
    return df if order_ids is None else df.join(order_ids.select("order_id"), "order_id", "left_semi")


def order_headers(order_header: DataFrame, patron: DataFrame, payment: DataFrame,
                  order_ids: DataFrame | None = None) -> DataFrame:
    """Orders with customer name and payment method (NULL if unpaid; the smallest
    method when there are several payments)."""
    methods = (_only(payment, order_ids).groupBy("order_id")
               .agg(F.min("method").alias("payment_method")))
    out = with_customer(_only(order_header, order_ids), patron).join(methods, "order_id", "left")
    return conform(out, ORDER_HEADERS)


ORDER_LINES = ("order_item_id BIGINT, order_id BIGINT, name STRING, quantity INT, "
               "unit_price DECIMAL(12,2), subtotal DECIMAL(18,2)")


def order_lines(order_item: DataFrame, menu_item: DataFrame,
                order_ids: DataFrame | None = None) -> DataFrame:
    """Distinct order lines with the item's current name, the price on the line and
    the line subtotal; lines of items not on the menu drop out."""
    lines = _only(order_item, order_ids).dropDuplicates(["order_item_id"])
    out = (lines.join(menu_item.select("item_id", "name"), "item_id")
           .withColumn("subtotal", F.col("quantity") * F.col("unit_price")))
    return conform(out, ORDER_LINES)


def order_documents(order_header: DataFrame, order_item: DataFrame, menu_item: DataFrame,
                    payment: DataFrame, patron: DataFrame,
                    order_ids: DataFrame | None = None) -> DataFrame:
    """One JSON document per requested order id: header and lines, or success false.

    Headers and the per-order line lists are both keyed by ``order_id`` and
    joined co-partitioned; each list holds one order's lines.
    """
    wanted = (order_ids.select("order_id").distinct() if order_ids is not None
              else order_header.select("order_id"))
    heads = order_headers(order_header, patron, payment, order_ids).withColumn("_found", F.lit(True))
    lines = (order_lines(order_item, menu_item, order_ids)
             .groupBy("order_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 "order_item_id", "name", "quantity", "unit_price", "subtotal"))).alias("ls")))
    doc = (wanted.join(heads, "order_id", "left").join(lines, "order_id", "left"))
    order = F.struct(
        "order_id", "customer_id",
        F.date_format("order_date", "yyyy-MM-dd HH:mm:ss").alias("order_date"),
        "total_amount", "status", "customer_name", "payment_method")
    items = F.transform(F.coalesce("ls", F.array().cast(
        "array<struct<order_item_id:bigint,name:string,quantity:int,unit_price:decimal(12,2),"
        "subtotal:decimal(18,2)>>")),
        lambda x: F.struct(x["name"].alias("name"), x["quantity"].alias("quantity"),
                           x["unit_price"].alias("unit_price"), x["subtotal"].alias("subtotal")))
    found = F.to_json(F.struct(F.lit(True).alias("success"), order.alias("order"), items.alias("items")),
                      {"ignoreNullFields": "false"})
    json = F.when(F.col("_found"), found).otherwise(F.to_json(F.struct(F.lit(False).alias("success"))))
    return conform(doc.select("order_id", json.alias("json")), "order_id BIGINT, json STRING")


def loyalty_leaderboard(patron: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with the most points."""
    out = patron.orderBy(F.desc("loyalty_points"), "customer_id").limit(k)
    return conform(out.orderBy(F.desc("loyalty_points"), "customer_id"),
                   "customer_id BIGINT, name STRING, loyalty_points BIGINT, total_spent DECIMAL(12,2)")


def tier(points, vip: int = RULES.vip_points, regular: int = RULES.regular_points):
    return (F.when(points >= vip, "VIP").when(points >= regular, "Regular").otherwise("New"))


def customer_tiers(patron: DataFrame, vip: int = RULES.vip_points,
                   regular: int = RULES.regular_points) -> DataFrame:
    """Every customer numbered by points descending, with tier VIP, Regular or New."""
    numbered = number_rows(patron, [F.desc("loyalty_points"), F.asc("customer_id")])
    out = numbered.withColumn("tier", tier(F.col("loyalty_points"), vip, regular))
    return conform(out, "no BIGINT, " + schemas.PATRON + ", tier STRING")


def customer_summary(patron: DataFrame) -> DataFrame:
    """Customer count, outstanding points and the top customer's name ('N/A' if none)."""
    top = F.max_by("name", F.struct(F.col("loyalty_points"), -F.col("customer_id")))
    out = patron.agg(F.count(F.lit(1)).alias("total_customers"),
                     F.coalesce(F.sum("loyalty_points"), F.lit(0)).alias("outstanding_points"),
                     top.alias("top"))
    out = out.withColumn("top_customer", F.when(F.col("total_customers") == 0, F.lit("N/A"))
                         .otherwise(F.col("top")))
    return conform(out, "total_customers BIGINT, outstanding_points BIGINT, top_customer STRING")


def customer_search(patron: DataFrame, text: str = "") -> DataFrame:
    """Customers whose lower-cased name contains the trimmed, lower-cased text
    literally; an empty text lists everyone.  Adds the pesos their points redeem."""
    needle = text.strip(TRIM_CHARS)
    found = patron
    if needle:
        found = patron.filter(F.lower("name").contains(F.lower(F.lit(needle))))
    out = found.withColumn("redeemable", redeemable_pesos(F.col("loyalty_points")))
    return conform(out.orderBy(F.asc_nulls_last("name"), "customer_id"),
                   "customer_id BIGINT, name STRING, loyalty_points BIGINT, redeemable BIGINT")


def menu_search(menu_item: DataFrame, category: DataFrame, search: str | None = None,
                category_id: int | None = None) -> DataFrame:
    """Menu items (available or not) by optional name pattern and category, numbered
    in category-name, item-name order.  ``%`` and ``_`` in the search are wildcards."""
    items = menu_item.join(category.select("category_id", F.col("name").alias("category_name")),
                           "category_id")
    pattern = (search or "").strip(TRIM_CHARS).replace("\\", "\\\\")  # a backslash stands for itself
    if pattern:
        items = items.filter(F.col("name").ilike(f"%{pattern}%"))
    if category_id is not None:
        items = items.filter(F.col("category_id") == F.lit(category_id))
    out = number_small(items, [F.col("category_name"), F.col("name"), F.col("item_id")])
    return conform(out.orderBy("no"), "no BIGINT, " + schemas.MENU_ITEM + ", category_name STRING")


def available_menu(menu_item: DataFrame, category: DataFrame) -> DataFrame:
    """Available items nested under their category, by name then id."""
    items = (menu_item.filter(F.col("is_available"))
             .join(category.select("category_id", F.col("name").alias("category_name")), "category_id"))
    grouped = items.groupBy("category_name").agg(
        F.array_sort(F.collect_list(F.struct("name", "item_id", "price"))).alias("sorted"))
    out = grouped.select("category_name", F.transform(
        "sorted", lambda x: F.struct(x["item_id"].alias("item_id"), x["name"].alias("name"),
                                     x["price"].alias("price"))).alias("items"))
    return conform(out.orderBy("category_name"),
                   "category_name STRING, items ARRAY<STRUCT<item_id: BIGINT, name: STRING, "
                   "price: DECIMAL(12,2)>>")


def lookup_list(df: DataFrame, id_col: str) -> DataFrame:
    """(id, name) pairs sorted by name, then id, for pick lists."""
    out = df.select(F.col(id_col).alias("id"), "name")
    return conform(out.orderBy("name", "id"), "id BIGINT, name STRING")


def low_flag():
    return F.col("stock_qty") <= F.col("reorder_level")


def fill_pct():
    """Stock as a percentage of three times the reorder level, capped at 100."""
    pct = F.round(F.col("stock_qty") * 100 / (F.col("reorder_level") * 3), 0)
    return F.when(F.col("reorder_level") <= 0, F.lit(100)).otherwise(F.least(F.lit(100), pct)).cast("int")


def stock_levels(ingredient: DataFrame) -> DataFrame:
    """All ingredients by stock ascending, numbered, with low flag and fill percentage."""
    out = (number_small(ingredient, [F.col("stock_qty"), F.col("ingredient_id")])
           .withColumn("is_low", low_flag()).withColumn("fill_pct", fill_pct()))
    return conform(out.orderBy("no"),
                   "no BIGINT, ingredient_id BIGINT, name STRING, unit STRING, "
                   "stock_qty DECIMAL(12,2), reorder_level DECIMAL(12,2), is_low BOOLEAN, fill_pct INT")


def low_stock_alerts(ingredient: DataFrame, k: int = 5) -> DataFrame:
    """The k low ingredients with the smallest stock, whatever their unit."""
    out = ingredient.filter(low_flag()).orderBy("stock_qty", "ingredient_id").limit(k)
    return conform(out.orderBy("stock_qty", "ingredient_id"),
                   "ingredient_id BIGINT, name STRING, stock_qty DECIMAL(12,2), "
                   "reorder_level DECIMAL(12,2), unit STRING")


def inventory_summary(ingredient: DataFrame, stock_supplier: DataFrame) -> DataFrame:
    """Ingredient, low-stock and supplier counts."""
    ing = ingredient.agg(F.count(F.lit(1)).alias("total_ingredients"),
                         F.count_if(low_flag()).alias("low_stock"))
    suppliers = stock_supplier.agg(F.count(F.lit(1))).scalar()
    return conform(ing.withColumn("suppliers", suppliers), "total_ingredients BIGINT, low_stock BIGINT, suppliers BIGINT")


def home_overview(order_header: DataFrame, ingredient: DataFrame, stock_supplier: DataFrame,
                  as_of: dt.date | str) -> DataFrame:
    """The home page's headline row for one day."""
    kpis = daily_kpis(order_header, as_of)
    inv = inventory_summary(ingredient, stock_supplier)
    out = inv.select(
        F.to_date(F.lit(str(as_of))).alias("as_of"),
        kpis.select("total_orders").scalar().alias("total_orders"),
        kpis.select("total_revenue").scalar().alias("total_revenue"),
        "total_ingredients", "low_stock", "suppliers")
    return conform(out, "as_of DATE, total_orders BIGINT, total_revenue DECIMAL(18,2), "
                        "total_ingredients BIGINT, low_stock BIGINT, suppliers BIGINT")



# ------------------------------------------------ the same results as DuckDB SQL, for the tests
# Queries that take a day use the calendar day of the newest order.

_LATEST_DAY = "(SELECT CAST(max(order_date) AS DATE) FROM order_header)"

DAILY_KPIS_SQL = f"""
SELECT count(*) AS total_orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS total_revenue
FROM order_header WHERE status = 'completed' AND CAST(order_date AS DATE) = {_LATEST_DAY}
"""

RECENT_ORDERS_SQL = """
SELECT o.order_id, p.name AS customer, o.total_amount, o.status, o.order_date
FROM order_header o JOIN patron p ON p.customer_id = o.customer_id
ORDER BY o.order_date DESC, o.order_id DESC LIMIT 8
"""

ORDER_LIST_SQL = """
WITH top AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, o.status, p.name AS customer_name
  FROM order_header o JOIN patron p ON p.customer_id = o.customer_id
  ORDER BY o.order_date DESC, o.order_id DESC LIMIT 20),
n AS (SELECT order_id, count(DISTINCT order_item_id) AS item_count FROM order_item GROUP BY 1)
SELECT top.*, coalesce(n.item_count, 0) AS item_count
FROM top LEFT JOIN n ON n.order_id = top.order_id
ORDER BY order_date DESC, order_id DESC
"""

ORDER_HEADERS_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, o.status, p.name AS customer_name,
       m.method AS payment_method
FROM order_header o JOIN patron p ON p.customer_id = o.customer_id
LEFT JOIN (SELECT order_id, min(method) AS method FROM payment GROUP BY 1) m ON m.order_id = o.order_id
"""

ORDER_LINES_SQL = """
SELECT l.order_item_id, l.order_id, m.name, l.quantity, l.unit_price,
       CAST(l.quantity * l.unit_price AS DECIMAL(18,2)) AS subtotal
FROM (SELECT DISTINCT * FROM order_item) l JOIN menu_item m ON m.item_id = l.item_id
"""

LOYALTY_LEADERBOARD_SQL = """
SELECT customer_id, name, loyalty_points, total_spent FROM patron
ORDER BY loyalty_points DESC, customer_id LIMIT 5
"""

CUSTOMER_TIERS_SQL = """
SELECT row_number() OVER (ORDER BY loyalty_points DESC, customer_id) AS no, *,
       CASE WHEN loyalty_points >= 500 THEN 'VIP' WHEN loyalty_points >= 100 THEN 'Regular' ELSE 'New' END AS tier
FROM patron ORDER BY no
"""

CUSTOMER_SUMMARY_SQL = """
SELECT count(*) AS total_customers, coalesce(sum(loyalty_points), 0) AS outstanding_points,
       CASE WHEN count(*) = 0 THEN 'N/A'
            ELSE (SELECT name FROM patron ORDER BY loyalty_points DESC, customer_id LIMIT 1) END AS top_customer
FROM patron
"""

CUSTOMER_SEARCH_SQL = """
SELECT customer_id, name, loyalty_points, CAST(floor(loyalty_points / 100) * 10 AS BIGINT) AS redeemable
FROM patron ORDER BY name NULLS LAST, customer_id
"""

MENU_SEARCH_SQL = """
SELECT row_number() OVER (ORDER BY c.name, m.name, m.item_id) AS no, m.item_id, m.name, m.category_id,
       m.price, m.is_available, c.name AS category_name
FROM menu_item m JOIN category c ON c.category_id = m.category_id ORDER BY no
"""

AVAILABLE_MENU_SQL = """
SELECT c.name AS category_name,
       list({'item_id': m.item_id, 'name': m.name, 'price': m.price} ORDER BY m.name, m.item_id) AS items
FROM menu_item m JOIN category c ON c.category_id = m.category_id
WHERE m.is_available GROUP BY 1 ORDER BY 1
"""

CATEGORY_LIST_SQL = "SELECT category_id AS id, name FROM category ORDER BY name, id"

SUPPLIER_LIST_SQL = "SELECT supplier_id AS id, name FROM stock_supplier ORDER BY name, id"

# fill_pct rounds 100 * stock / (3 * reorder) half up, in whole cents: (2a + b) // 2b.
STOCK_LEVELS_SQL = """
SELECT row_number() OVER (ORDER BY stock_qty, ingredient_id) AS no, ingredient_id, name, unit, stock_qty,
       reorder_level, stock_qty <= reorder_level AS is_low,
       CAST(CASE WHEN reorder_level <= 0 THEN 100
                 ELSE least(100, (200 * CAST(stock_qty * 100 AS BIGINT) + 3 * CAST(reorder_level * 100 AS BIGINT))
                                 // (6 * CAST(reorder_level * 100 AS BIGINT))) END AS INTEGER) AS fill_pct
FROM ingredient ORDER BY no
"""

LOW_STOCK_ALERTS_SQL = """
SELECT ingredient_id, name, stock_qty, reorder_level, unit FROM ingredient
WHERE stock_qty <= reorder_level ORDER BY stock_qty, ingredient_id LIMIT 5
"""

INVENTORY_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM ingredient) AS total_ingredients,
       (SELECT count(*) FROM ingredient WHERE stock_qty <= reorder_level) AS low_stock,
       (SELECT count(*) FROM stock_supplier) AS suppliers
"""

HOME_OVERVIEW_SQL = f"""
SELECT {_LATEST_DAY} AS as_of, k.total_orders, k.total_revenue, i.total_ingredients, i.low_stock, i.suppliers
FROM ({DAILY_KPIS_SQL}) k, ({INVENTORY_SUMMARY_SQL}) i
"""
