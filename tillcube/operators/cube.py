"""OLAP operations over the sales fact: roll-up, drill-down, slice and dice.

Every operator takes the analysis-ready fact of ``warehouse.sales_facts`` (or
a stored fact with the same columns).  Aggregations run partial-then-final, so
only one small row per group and task crosses the shuffle however skewed the
items are.  Category names come from the category table, a fixed-size master
table that Spark broadcasts on its own size estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcube.functions import calendar
from tillcube.functions.frames import conform
from tillcube.operators.warehouse import FACTS_SQL, method_key, method_name

def revenue_sum():
    """Summed revenue in the wide money type."""
    return F.sum("total_revenue").cast("decimal(18,2)")


def units_sum():
    """Summed units sold."""
    return F.sum("quantity_sold").cast("bigint")


def with_categories(facts: DataFrame, category: DataFrame) -> DataFrame:
    """Facts with their category name; facts with a NULL or unknown category drop out."""
    names = category.select("category_id", F.col("name").alias("category_name"))
    return facts.join(names, "category_id")


def monthly(facts: DataFrame) -> DataFrame:
    """Revenue, units and cost per (year, month_num), unordered."""
    return (facts.groupBy("year", F.month("sale_date").alias("month_num"))
            .agg(revenue_sum().alias("revenue"), units_sum().alias("total_sold"),
                 F.sum("cost_of_goods").cast("decimal(18,2)").alias("total_cost")))


def rollup_monthly(facts: DataFrame, month_order: str = "calendar") -> DataFrame:
    """Revenue and units per year and month; no subtotals.

    Rows run by year, then month in calendar order, or with
    ``month_order='name'`` alphabetically by month name (April first).
    """
    out = monthly(facts).withColumn("month", calendar.month_name_of(F.col("month_num")))
    within = "month" if month_order == "name" else "month_num"
    return conform(out.orderBy("year", within),
                   "year INT, month_num INT, month STRING, revenue DECIMAL(18,2), total_sold BIGINT")


def drilldown(facts: DataFrame, category: DataFrame) -> DataFrame:
    """Units and revenue per category and item name, flagging each category's first row.

    Items sharing a name within a category merge; rows run by category, then
    revenue descending, then name.
    """
    sums = (with_categories(facts, category).groupBy("category_name", "item_name")
            .agg(units_sum().alias("total_sold"), revenue_sum().alias("revenue")))
    # The window runs over the aggregate: one row per (category, name).
    first = Window.partitionBy("category_name").orderBy(F.desc("revenue"), "item_name")
    out = sums.withColumn("first_in_category", F.row_number().over(first) == 1)
    return conform(out.orderBy("category_name", F.desc("revenue"), "item_name"),
                   "category_name STRING, item_name STRING, total_sold BIGINT, "
                   "revenue DECIMAL(18,2), first_in_category BOOLEAN")


def slice_weekend(facts: DataFrame) -> DataFrame:
    """Saturday and Sunday sales per item name, by revenue descending."""
    out = (facts.filter(calendar.is_weekend(F.col("sale_date"))).groupBy("item_name")
           .agg(units_sum().alias("total_sold"), revenue_sum().alias("weekend_revenue")))
    return conform(out.orderBy(F.desc("weekend_revenue"), "item_name"),
                   "item_name STRING, total_sold BIGINT, weekend_revenue DECIMAL(18,2)")


def dice(facts: DataFrame, category: DataFrame, category_name: str = "Meals", year: int = 2025,
         method: str = "Cash") -> DataFrame:
    """Monthly revenue of one category, one year and one payment method.

    Category and method match ignoring case.  The year filter is a range on the
    sale date, which Catalyst pushes down to the order scan, and a filter on
    ``year``, which prunes a stored fact's year partitions.
    """
    cats = (category.filter(F.lower("name") == category_name.lower())
            .select("category_id", F.col("name").alias("category_name")))
    key = method_key(F.lit(method))
    in_year = (F.col("sale_date") >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) & \
              (F.col("sale_date") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))
    in_year = in_year & (F.col("year") == year)
    out = (facts.filter(in_year & (F.col("payment_method_id") == key)).join(cats, "category_id")
           .groupBy("category_name", F.month("sale_date").alias("month_num"), "payment_method_id")
           .agg(revenue_sum().alias("revenue"))
           .withColumn("month", calendar.month_name_of(F.col("month_num")))
           .withColumn("method_name", method_name(F.col("payment_method_id"))))
    return conform(out.orderBy("month_num", "category_name"),
                   "category_name STRING, month_num INT, month STRING, method_name STRING, "
                   "revenue DECIMAL(18,2)")


# Calendar levels a hierarchy can be built from: (level name, column, expression).
CALENDAR_LEVELS = {
    "year": ("year", lambda d: F.year(d)),
    "quarter": ("quarter", lambda d: F.quarter(d)),
    "month": ("month_num", lambda d: F.month(d)),
    "week": ("week", lambda d: calendar.iso_week(d)),
    "day": ("day", lambda d: F.dayofmonth(d)),
}


def rollup_hierarchy(facts: DataFrame, levels: tuple[str, ...] = ("year", "quarter", "month")) -> DataFrame:
    """Revenue and units at every level of a calendar hierarchy, plus a grand total.

    A Spark ``rollup`` over the level columns: a row of level L has the columns
    finer than L set to NULL, and an empty fact gives no rows at all (not even
    the total).  Weeks do not nest in months, so use them as ('year', 'week').
    """
    cols = [CALENDAR_LEVELS[lv][0] for lv in levels]
    base = facts.select("total_revenue", "quantity_sold",
                        *[CALENDAR_LEVELS[lv][1](F.col("sale_date")).alias(c) for lv, c in zip(levels, cols)])
    out = (base.rollup(*cols)
           .agg(revenue_sum().alias("revenue"), units_sum().alias("total_sold"),
                F.grouping_id().alias("gid")))
    # grouping_id sets one bit per rolled-up column, the last column lowest.
    level = F.lit("total")
    for depth in range(1, len(cols) + 1):
        gid = (1 << (len(cols) - depth)) - 1
        level = F.when(F.col("gid") == gid, F.lit(levels[depth - 1])).otherwise(level)
    out = out.withColumn("level", level)
    ddl = "level STRING, " + ", ".join(f"{c} INT" for c in cols) + ", revenue DECIMAL(18,2), total_sold BIGINT"
    return conform(out.orderBy(*[F.col(c).asc_nulls_last() for c in cols]), ddl)


# ------------------------------------------------ the same results as DuckDB SQL, for the tests

ROLLUP_MONTHLY_SQL = f"""
SELECT year, CAST(month(sale_date) AS INTEGER) AS month_num, monthname(sale_date) AS month,
       CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(quantity_sold) AS BIGINT) AS total_sold
FROM ({FACTS_SQL}) f GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

DRILLDOWN_SQL = f"""
WITH s AS (
  SELECT c.name AS category_name, f.item_name, CAST(sum(quantity_sold) AS BIGINT) AS total_sold,
         CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue
  FROM ({FACTS_SQL}) f JOIN category c ON c.category_id = f.category_id GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY revenue DESC, item_name) = 1
          AS first_in_category
FROM s ORDER BY category_name, revenue DESC, item_name
"""

SLICE_WEEKEND_SQL = f"""
SELECT item_name, CAST(sum(quantity_sold) AS BIGINT) AS total_sold,
       CAST(sum(total_revenue) AS DECIMAL(18,2)) AS weekend_revenue
FROM ({FACTS_SQL}) f WHERE isodow(sale_date) >= 6
GROUP BY 1 ORDER BY weekend_revenue DESC, item_name
"""

DICE_SQL = f"""
SELECT c.name AS category_name, CAST(month(sale_date) AS INTEGER) AS month_num,
       monthname(sale_date) AS month, f.method_name, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue
FROM ({FACTS_SQL}) f JOIN category c ON c.category_id = f.category_id
WHERE lower(c.name) = 'meals' AND f.year = 2025 AND lower(f.method_name) = 'cash'
GROUP BY 1, 2, 3, 4 ORDER BY 2
"""

ROLLUP_HIERARCHY_SQL = f"""
WITH f AS (SELECT year, CAST(quarter(sale_date) AS INTEGER) AS quarter,
                  CAST(month(sale_date) AS INTEGER) AS month_num, total_revenue, quantity_sold
           FROM ({FACTS_SQL}))
SELECT CASE WHEN month_num IS NOT NULL THEN 'month' WHEN quarter IS NOT NULL THEN 'quarter'
            WHEN year IS NOT NULL THEN 'year' ELSE 'total' END AS level,
       year, quarter, month_num, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(quantity_sold) AS BIGINT) AS total_sold
FROM f GROUP BY ROLLUP (year, quarter, month_num)
HAVING count(*) > 0
ORDER BY year NULLS LAST, quarter NULLS LAST, month_num NULLS LAST
"""


def sales_reconciliation(order_header: DataFrame, facts: DataFrame) -> DataFrame:
    """Per month: completed orders' net totals beside the fact's gross revenue and rows.

    Both sides are aggregated to one row per month before the (full outer) join.
    """
    done = order_header.filter(F.col("status") == "completed")
    orders = (done.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month_num"))
              .agg(F.count(F.lit(1)).alias("completed_orders"), F.sum("total_amount").alias("orders_net")))
    fact = (facts.groupBy("year", F.month("sale_date").alias("month_num"))
            .agg(F.count(F.lit(1)).alias("fact_rows"), revenue_sum().alias("fact_revenue")))
    out = (orders.join(fact, ["year", "month_num"], "full")
           .fillna(0, ["completed_orders", "orders_net", "fact_rows", "fact_revenue"])
           .withColumn("gap", F.col("fact_revenue") - F.col("orders_net")))
    return conform(out.orderBy("year", "month_num"),
                   "year INT, month_num INT, completed_orders BIGINT, orders_net DECIMAL(18,2), "
                   "fact_rows BIGINT, fact_revenue DECIMAL(18,2), gap DECIMAL(18,2)")


SALES_RECONCILIATION_SQL = f"""
WITH o AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month_num,
         count(*) AS completed_orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS orders_net
  FROM order_header WHERE status = 'completed' GROUP BY 1, 2),
f AS (
  SELECT year, CAST(month(sale_date) AS INTEGER) AS month_num, count(*) AS fact_rows,
         CAST(sum(total_revenue) AS DECIMAL(18,2)) AS fact_revenue
  FROM ({FACTS_SQL}) GROUP BY 1, 2)
SELECT coalesce(o.year, f.year) AS year, coalesce(o.month_num, f.month_num) AS month_num,
       coalesce(completed_orders, 0) AS completed_orders, coalesce(orders_net, 0) AS orders_net,
       coalesce(fact_rows, 0) AS fact_rows, coalesce(fact_revenue, 0) AS fact_revenue,
       CAST(coalesce(fact_revenue, 0) - coalesce(orders_net, 0) AS DECIMAL(18,2)) AS gap
FROM o FULL JOIN f ON o.year = f.year AND o.month_num = f.month_num
ORDER BY 1, 2
"""
