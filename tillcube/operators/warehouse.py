"""Warehouse load: five dimensions upserted by key and the sales fact rebuilt.

The fact's grain is one line of a completed order per payment row.  The heavy
part is a three-way equi-join of lines, orders and payments on ``order_id``;
all three sides are hash-partitioned on ``order_id`` once and joined without
further exchanges.  Menu items are master data of a fixed size and join by
broadcast.  Calendar and method keys are computed, not looked up: the time
dimension holds every order date by construction and the method list is fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcube import schemas
from tillcube.functions import calendar
from tillcube.functions.frames import conform
from tillcube.functions.money import amount, cost_of
from tillcube.functions.text import strip
from tillcube.rules import CUSTOMER_TYPE, PAYMENT_METHODS, RULES


# ----------------------------------------------------------------- dimensions

def _upsert(new: DataFrame, existing: DataFrame | None, key: str,
            from_new: list[str], keep_old: list[str] = ()) -> DataFrame:
    """Full outer join on ``key``: new keys are inserted, ``from_new`` columns take
    the new value on a match, ``keep_old`` columns keep the existing value, and
    keys missing from ``new`` are kept unchanged."""
    if existing is None:
        return new
    n, o = new.alias("n"), existing.alias("o")
    matched = F.col(f"n.{key}").isNotNull()
    cols = [F.coalesce(F.col(f"n.{key}"), F.col(f"o.{key}")).alias(key)]
    for c in new.columns:
        if c == key:
            continue
        if c in keep_old:
            cols.append(F.when(F.col(f"o.{key}").isNotNull(), F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c))
        else:
            cols.append(F.when(matched, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
    return n.join(o, F.col(f"n.{key}") == F.col(f"o.{key}"), "full").select(*cols)


def dim_category(category: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Category dimension; names are taken as stored."""
    new = category.select("category_id", F.col("name").alias("category_name"))
    return conform(_upsert(new, existing, "category_id", ["category_name"]), schemas.DIM_CATEGORY)


def dim_menu_item(menu_item: DataFrame, existing: DataFrame | None = None,
                  cost_ratio: str = RULES.cost_ratio) -> DataFrame:
    """Item dimension with sale and cost price; a later load renames but keeps first prices."""
    new = menu_item.select(
        "item_id", F.col("name").alias("item_name"), F.col("price").alias("unit_price"),
        cost_of(F.col("price"), cost_ratio).cast("decimal(12,2)").alias("cost_price"))
    out = _upsert(new, existing, "item_id", ["item_name"], keep_old=["unit_price", "cost_price"])
    return conform(out, schemas.DIM_MENU_ITEM)


def dim_customer(patron: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Customer dimension; every customer is typed as a walk-in."""
    new = patron.select("customer_id", F.col("name").alias("customer_name"),
                        F.lit(CUSTOMER_TYPE).alias("type"))
    return conform(_upsert(new, existing, "customer_id", ["customer_name"], keep_old=["type"]),
                   schemas.DIM_CUSTOMER)


def dim_payment_method(spark_or_df, existing: DataFrame | None = None,
                       methods: tuple[str, ...] = PAYMENT_METHODS) -> DataFrame:
    """The fixed method list, keyed by position from 1; inserted only where absent."""
    spark = getattr(spark_or_df, "sparkSession", spark_or_df)
    listed = spark.createDataFrame([(i + 1, m) for i, m in enumerate(methods)], schemas.DIM_PAYMENT_METHOD)
    if existing is None:
        return listed
    missing = listed.join(existing.select("method_name"), "method_name", "left_anti")
    return conform(existing.unionByName(missing), schemas.DIM_PAYMENT_METHOD)


def order_days(order_header: DataFrame) -> DataFrame:
    """Distinct calendar days of the orders (any status), as column ``d``."""
    return order_header.select(F.to_date("order_date").alias("d")).distinct()


def dim_time(order_header: DataFrame, existing: DataFrame | None = None,
             days: DataFrame | None = None) -> DataFrame:
    """One row per distinct order date (any status); existing dates are kept as they are."""
    days = order_days(order_header) if days is None else days
    cal = calendar.calendar_columns(F.col("d"))
    new = days.select(*[c.alias(k) for k, c in cal.items()])
    if existing is not None:
        new = existing.unionByName(new.join(existing.select("time_id"), "time_id", "left_anti"))
    return conform(new, schemas.DIM_TIME)


# ----------------------------------------------------------------- the fact

# Order lines that one task joins, so that its memory does not grow with the history.
LINES_PER_TASK = 1_000_000

# Up to so many partitions, Spark writes shuffled rows straight to disk; for more, each
# writing task first gathers its rows in memory.  Tasks therefore take up to four times
# the lines before a history gets more partitions than this.
DIRECT_PARTS = 200


def join_parts(order_item: DataFrame, lines: int | None = None) -> int | None:
    """Partitions that ``order_item`` needs in the order joins, or None where one per core is enough.

    ``lines`` is the number of its rows, which are counted unless it is given.
    """
    needed = -(-(order_item.count() if lines is None else lines) // LINES_PER_TASK)
    cores = order_item.sparkSession.sparkContext.defaultParallelism
    return max(min(needed, DIRECT_PARTS), -(-needed // 4), cores) if needed > cores else None


def distinct_lines(order_item: DataFrame, parts: int | None = None) -> DataFrame:
    """Order lines with exact copies removed, hash-partitioned on ``order_id``.

    Copies share ``order_item_id`` and therefore ``order_id``, so the dedup runs
    inside the same partitioning the order joins need: one shuffle, not two.  It
    also runs on the rows as those joins sort them, so no task holds a table of
    all its keys.  Without ``parts``, Spark chooses the number of partitions.
    """
    lines = order_item.repartition(*([parts] if parts else []), "order_id")
    copies = Window.partitionBy("order_id", "order_item_id").orderBy("order_item_id")
    return lines.withColumn("copy", F.row_number().over(copies)).filter("copy = 1").drop("copy")


def sales_extract(order_item: DataFrame, order_header: DataFrame, menu_item: DataFrame,
                  payment: DataFrame, parts: int | None = None) -> DataFrame:
    """Completed-order lines joined with their payments and current menu data.

    One row per (line, payment) pair; a line of an unpaid order, or of an item
    not on the menu, gives no row.  Revenue uses the line's own unit price.
    :func:`join_parts` gives the ``parts`` that a long history needs.  Its orders
    and payments are joined part by part as well: well-compressed files can look
    small enough to broadcast while holding millions of rows.
    """
    lines = distinct_lines(order_item, parts)
    orders = (order_header.filter(F.col("status") == "completed")
              .select("order_id", "customer_id", "order_date"))
    pays = payment.select("payment_id", "order_id", "method")
    if parts:
        orders, pays = orders.hint("merge"), pays.hint("merge")
    items = menu_item.select("item_id", F.col("name").alias("item_name"), "category_id")
    joined = lines.join(orders, "order_id").join(pays, "order_id").join(items, "item_id")
    return joined.select(
        "order_item_id", "payment_id", "order_id", "order_date", "item_id", "item_name",
        "category_id", "customer_id", "method", "quantity", "unit_price",
        amount(F.col("quantity") * F.col("unit_price")).alias("revenue"))


SALES_EXTRACT_COLUMNS = (
    "order_item_id BIGINT, payment_id BIGINT, order_id BIGINT, order_date TIMESTAMP_NTZ, "
    "item_id BIGINT, item_name STRING, category_id BIGINT, customer_id BIGINT, method STRING, "
    "quantity INT, unit_price DECIMAL(12,2), revenue DECIMAL(18,2)"
)


def method_key(method: Column, methods: tuple[str, ...] = PAYMENT_METHODS) -> Column:
    """Key of a payment method written in any case and padding; NULL when unknown."""
    m = F.lower(strip(method))
    key = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(methods))):
        key = F.when(m == name.lower(), F.lit(i + 1)).otherwise(key)
    return key


def method_name(key: Column, methods: tuple[str, ...] = PAYMENT_METHODS) -> Column:
    """Method name of a key, as stored in the method dimension."""
    name = F.lit(None).cast("string")
    for i, m in reversed(list(enumerate(methods))):
        name = F.when(key == i + 1, F.lit(m)).otherwise(name)
    return name


def sales_facts(extract: DataFrame, cost_ratio: str = RULES.cost_ratio) -> DataFrame:
    """Fact rows with the analysis columns queries need, before projection.

    Besides the fact's columns this keeps ``sale_date`` (the order's calendar
    date) and the item's current ``item_name``; Catalyst drops whatever a query
    does not read.
    """
    day = F.to_date("order_date")
    return (extract
            .withColumn("payment_method_id", method_key(F.col("method")))
            .filter(F.col("payment_method_id").isNotNull())
            .select(
                calendar.time_id(day).alias("time_id"),
                "item_id", "category_id", "customer_id", "payment_method_id",
                F.col("quantity").alias("quantity_sold"),
                F.col("revenue").alias("total_revenue"),
                F.lit(0).cast("decimal(12,2)").alias("discount_amount"),
                cost_of(F.col("revenue"), cost_ratio).alias("cost_of_goods"),
                F.year(day).alias("year"),
                day.alias("sale_date"),
                "item_name",
            ))


def fact_rejects(extract: DataFrame) -> DataFrame:
    """Extract rows the fact skips because their payment method is not a known one."""
    return (extract.filter(method_key(F.col("method")).isNull())
            .withColumn("reason", F.lit("unknown_method")))


def fact_sales(extract: DataFrame, cost_ratio: str = RULES.cost_ratio) -> DataFrame:
    """The sales fact, with exactly the warehouse's columns."""
    return conform(sales_facts(extract, cost_ratio), schemas.FACT_SALES)


def changed_sales(stored: DataFrame, posted: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Orders whose facts a batch removes or adds, with ``added`` telling which.

    ``stored`` and ``posted`` are the orders before the batch and its own, ``cancelled`` the
    orders that its cancellations name.  An order posted and cancelled in one batch is neither.
    """
    named = cancelled.select("order_id").distinct()
    removed = stored.filter(F.col("status") == "completed").join(named, "order_id", "left_semi")
    added = posted.join(named, "order_id", "left_anti")
    return (removed.withColumn("added", F.lit(False)).unionByName(added.withColumn("added", F.lit(True)))
            .withColumn("status", F.lit("completed")))


def fact_changes(extract: DataFrame, changed: DataFrame) -> DataFrame:
    """Facts removed and added per day, from the extract of the orders in :func:`changed_sales`."""
    facts = (extract.filter(method_key(F.col("method")).isNotNull())
             .join(changed.select("order_id", "added"), "order_id"))
    out = facts.groupBy(F.to_date("order_date").alias("day")).agg(
        F.count_if(~F.col("added")).alias("facts_removed"), F.count_if("added").alias("facts_added"),
        F.sum(F.when(F.col("added"), F.col("revenue")).otherwise(-F.col("revenue"))).alias("revenue_change"))
    return conform(out, "day DATE, facts_removed BIGINT, facts_added BIGINT, revenue_change DECIMAL(18,2)")


def orders_of_days(order_header: DataFrame, days: list) -> DataFrame:
    """Orders dated on one of ``days``; the scan skips what lies outside their range."""
    if not days:
        return order_header.filter(F.lit(False))
    when = F.col("order_date")
    between = (when >= F.lit(min(days)).cast("timestamp_ntz")) & (when < F.date_add(F.lit(max(days)), 1).cast("timestamp_ntz"))
    return order_header.filter(between & F.to_date(when).isin(*days))


def stored_facts(fact: DataFrame, dim_menu_item: DataFrame) -> DataFrame:
    """Analysis-ready facts from a loaded warehouse: the stored fact with its sale
    date (from the time key) and the item's current name (from the item
    dimension, a fixed-size table joined by broadcast).  A filter on ``year``
    prunes the fact's year partitions."""
    day = F.to_date(F.col("time_id").cast("string"), "yyyyMMdd")
    names = dim_menu_item.select("item_id", "item_name")
    return fact.withColumn("sale_date", day).join(names, "item_id")


def build_facts(tables, cost_ratio: str = RULES.cost_ratio, lines: int | None = None) -> DataFrame:
    """Analysis-ready fact rows straight from the operational tables; ``lines``: their order lines, if counted before."""
    extract = sales_extract(tables.order_item, tables.order_header, tables.menu_item, tables.payment,
                            join_parts(tables.order_item, lines))
    return sales_facts(extract, cost_ratio)


def sync_status(order_header: DataFrame, facts: DataFrame) -> DataFrame:
    """Completed orders in the operational data beside rows and newest sale date in the fact."""
    orders = order_header.agg(F.count_if(F.col("status") == "completed")).scalar()
    fact = facts.agg(F.count(F.lit(1)).alias("fact_rows"), F.max("sale_date").alias("last_sale_date"))
    return conform(fact.withColumn("completed_orders", orders),
                   "completed_orders BIGINT, fact_rows BIGINT, last_sale_date DATE")


# ------------------------------------------------ the same results as DuckDB SQL, for the tests
# Independent statements of the same results, used by the tests as oracles.

_STRIP = "' ' || chr(9) || chr(10) || chr(13) || chr(11)"

SALES_EXTRACT_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM order_item)
SELECT l.order_item_id, p.payment_id, o.order_id, o.order_date, l.item_id, m.name AS item_name,
       m.category_id, o.customer_id, p.method, l.quantity, l.unit_price,
       CAST(l.quantity * l.unit_price AS DECIMAL(18,2)) AS revenue
FROM lines l
JOIN order_header o ON o.order_id = l.order_id
JOIN payment p ON p.order_id = o.order_id
JOIN menu_item m ON m.item_id = l.item_id
WHERE o.status = 'completed'
"""

# Analysis-ready facts: the warehouse columns plus sale_date and item_name.
FACTS_SQL = f"""
WITH ex AS ({SALES_EXTRACT_SQL}),
keyed AS (
  SELECT *, CASE lower(trim(method, {_STRIP}))
              WHEN 'cash' THEN 1 WHEN 'gcash' THEN 2 WHEN 'card' THEN 3 END AS payment_method_id
  FROM ex)
SELECT CAST(strftime(CAST(order_date AS DATE), '%Y%m%d') AS INTEGER) AS time_id,
       item_id, category_id, customer_id, payment_method_id,
       quantity AS quantity_sold, revenue AS total_revenue,
       CAST(0 AS DECIMAL(12,2)) AS discount_amount,
       CAST(round(revenue * 0.6, 2) AS DECIMAL(18,2)) AS cost_of_goods,
       CAST(year(order_date) AS INTEGER) AS year,
       CAST(order_date AS DATE) AS sale_date, item_name,
       CASE payment_method_id WHEN 1 THEN 'Cash' WHEN 2 THEN 'GCash' WHEN 3 THEN 'Card' END AS method_name
FROM keyed WHERE payment_method_id IS NOT NULL
"""

FACT_SALES_SQL = f"""
SELECT time_id, item_id, category_id, customer_id, payment_method_id, quantity_sold,
       total_revenue, discount_amount, cost_of_goods, year
FROM ({FACTS_SQL})
"""

SYNC_STATUS_SQL = f"""
SELECT (SELECT count(*) FROM order_header WHERE status = 'completed') AS completed_orders,
       (SELECT count(*) FROM ({FACTS_SQL})) AS fact_rows,
       (SELECT max(sale_date) FROM ({FACTS_SQL})) AS last_sale_date
"""

DIM_CATEGORY_SQL = "SELECT category_id, name AS category_name FROM category"

DIM_MENU_ITEM_SQL = """
SELECT item_id, name AS item_name, price AS unit_price,
       CAST(round(price * 0.6, 2) AS DECIMAL(12,2)) AS cost_price
FROM menu_item
"""

DIM_CUSTOMER_SQL = "SELECT customer_id, name AS customer_name, 'walk-in' AS type FROM patron"

DIM_TIME_SQL = """
WITH d AS (SELECT DISTINCT CAST(order_date AS DATE) AS full_date FROM order_header)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS time_id, full_date,
       CAST(day(full_date) AS INTEGER) AS day, CAST(weekofyear(full_date) AS INTEGER) AS week,
       monthname(full_date) AS month, CAST(month(full_date) AS INTEGER) AS month_num,
       CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(year(full_date) AS INTEGER) AS year,
       dayname(full_date) AS day_of_week, isodow(full_date) >= 6 AS is_weekend
FROM d
"""
