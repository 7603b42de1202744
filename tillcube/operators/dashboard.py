"""Dashboard figures over the sales fact, and the chart series built from them.

Top-k figures are ``orderBy(...).limit(k)`` (a ``TakeOrderedAndProject``:
each task keeps its own k best, only those meet in the final step).  Shares
and ranks are computed after the limit, over at most k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcube.functions import calendar
from tillcube.functions.frames import conform
from tillcube.operators.cube import revenue_sum, units_sum, monthly, with_categories
from tillcube.operators.warehouse import FACTS_SQL, method_name


def sales_kpis(facts: DataFrame, order_header: DataFrame) -> DataFrame:
    """Fact revenue and units beside the live count of completed orders (0 when empty)."""
    orders = order_header.agg(F.count_if(F.col("status") == "completed")).scalar()
    fact = facts.agg(F.coalesce(revenue_sum(), F.lit(0)).alias("total_revenue"),
                     F.coalesce(units_sum(), F.lit(0)).alias("items_sold"))
    return conform(fact.withColumn("total_orders", orders),
                   "total_revenue DECIMAL(18,2), total_orders BIGINT, items_sold BIGINT")


def units_by_name(facts: DataFrame) -> DataFrame:
    """Units per current item name; items sharing a name merge."""
    return facts.groupBy("item_name").agg(units_sum().alias("total_sold"))


def top_items(facts: DataFrame, k: int = 5) -> DataFrame:
    """The k item names with the most units; ties by name."""
    out = units_by_name(facts).orderBy(F.desc("total_sold"), "item_name").limit(k)
    return conform(out, "item_name STRING, total_sold BIGINT")


def best_seller(facts: DataFrame) -> DataFrame:
    """The item name with the most units; no row when there are no facts."""
    out = units_by_name(facts).orderBy(F.desc("total_sold"), "item_name").limit(1)
    return conform(out.withColumnRenamed("total_sold", "total"), "item_name STRING, total BIGINT")


# A hash of an order's id falls into one of so many slots; a sample takes the first ones.
_SLOTS = 1 << 30


def order_sample(tables: dict[str, DataFrame], share: float) -> tuple[dict[str, DataFrame], float]:
    """About ``share`` of all orders, with everything each of ``tables`` has of them, and the exact share of slots.

    The same orders are chosen in every table, before any join, so joins of the samples give
    the joined rows of these orders in full.
    """
    slots = max(1, round(min(1.0, share) * _SLOTS))
    chosen = F.pmod(F.xxhash64("order_id"), F.lit(_SLOTS)) < slots
    return {name: df.filter(chosen) for name, df in tables.items()}, slots / _SLOTS


def approx_top_items(facts: DataFrame, k: int = 5, share: float = 1.0) -> DataFrame:
    """Estimated top item names by units, from the facts of a ``share`` of all orders."""
    out = (facts.groupBy("item_name").agg(F.round(units_sum() / share).cast("bigint").alias("est_sold"))
           .orderBy(F.desc("est_sold"), "item_name").limit(k))
    return conform(out, "item_name STRING, est_sold BIGINT")


def revenue_by_month(facts: DataFrame) -> DataFrame:
    """Monthly revenue labelled like 'January 2025', in calendar order."""
    out = monthly(facts).withColumn(
        "label", F.concat_ws(" ", calendar.month_name_of(F.col("month_num")),
                             F.lpad(F.col("year").cast("string"), 4, "0")))
    return conform(out.orderBy("year", "month_num"),
                   "year INT, month_num INT, label STRING, revenue DECIMAL(18,2)")


def revenue_by_category(facts: DataFrame, category: DataFrame) -> DataFrame:
    """Revenue per category name; unsold categories are absent."""
    out = with_categories(facts, category).groupBy("category_name").agg(revenue_sum().alias("revenue"))
    return conform(out, "category_name STRING, revenue DECIMAL(18,2)")


def revenue_by_payment(facts: DataFrame) -> DataFrame:
    """Revenue per payment method (Cash, GCash, Card)."""
    out = (facts.groupBy("payment_method_id").agg(revenue_sum().alias("revenue"))
           .withColumn("method_name", method_name(F.col("payment_method_id"))))
    return conform(out, "method_name STRING, revenue DECIMAL(18,2)")


def period_top_items(facts: DataFrame, period: str = "all", k: int = 8) -> DataFrame:
    """Top k item names by revenue on weekdays, weekends or all days, with shares.

    The share is of the k rows shown, rounded half up to one decimal.
    """
    weekend = calendar.is_weekend(F.col("sale_date"))
    if period == "weekday":
        facts = facts.filter(~weekend)
    elif period == "weekend":
        facts = facts.filter(weekend)
    top = (facts.groupBy("item_name").agg(units_sum().alias("qty"), revenue_sum().alias("revenue"))
           .orderBy(F.desc("revenue"), "item_name").limit(k))
    shown = F.sum("revenue").over(Window.partitionBy())
    share = F.when(shown > 0, F.round(F.col("revenue") * 100 / shown, 1)).otherwise(F.lit(0))
    out = top.withColumn("share", share)
    return conform(out.orderBy(F.desc("revenue"), "item_name"),
                   "item_name STRING, qty BIGINT, revenue DECIMAL(18,2), share DECIMAL(4,1)")


def best_sellers_ranked(facts: DataFrame, category: DataFrame, k: int = 5) -> DataFrame:
    """Top k (item name, category) pairs by units, ranked 1..k even on ties."""
    order = [F.desc("total_sold"), "item_name", "category_name"]
    top = (with_categories(facts, category).groupBy("item_name", "category_name")
           .agg(units_sum().alias("total_sold"), revenue_sum().alias("revenue"))
           .orderBy(*order).limit(k))
    out = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return conform(out.orderBy("rank"),
                   "rank INT, item_name STRING, category_name STRING, total_sold BIGINT, "
                   "revenue DECIMAL(18,2)")


def sales_cube(facts: DataFrame) -> DataFrame:
    """The fact summed per (year, month, weekend or not, item name, category, method).

    Its size is bounded by the calendar and the menu, not by the number of
    sales.  Each row keeps the earliest ``sale_date`` of its group, which has
    the group's year, month and weekend flag, so every dashboard figure that
    sums revenue or units by those attributes gives the same result on the
    cube as on the fact.  (Row counts differ: the cube is not for those.)
    """
    weekend = calendar.is_weekend(F.col("sale_date"))
    return (facts.groupBy("year", F.month("sale_date").alias("_month"), weekend.alias("_weekend"),
                          "item_name", "category_id", "payment_method_id")
            .agg(F.min("sale_date").alias("sale_date"),
                 revenue_sum().alias("total_revenue"),
                 units_sum().alias("quantity_sold"),
                 F.sum("cost_of_goods").cast("decimal(18,2)").alias("cost_of_goods"))
            .drop("_month", "_weekend"))


def chart_series(df: DataFrame, chart: str, label: str, value: str, order: list) -> DataFrame:
    """One chart as two parallel JSON arrays of labels and values.

    The input is a small aggregate (one row per month, category, method or top
    item); it is folded into one row with ``array_sort`` on the sort keys.
    """
    keyed = df.select(F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)],
                               F.col(label).cast("string").alias("label"),
                               F.col(value).alias("value")).alias("p"))
    folded = keyed.agg(F.array_sort(F.collect_list("p")).alias("ps"))
    return folded.select(
        F.lit(chart).alias("chart"),
        F.to_json(F.transform("ps", lambda p: p["label"])).alias("labels"),
        F.to_json(F.transform("ps", lambda p: p["value"])).alias("data"))


def dashboard_charts(facts: DataFrame, category: DataFrame) -> DataFrame:
    """The four dashboard charts: monthly revenue, revenue by category, top items
    by units and revenue by payment method."""
    months = revenue_by_month(facts)
    cats = revenue_by_category(facts, category)
    top = top_items(facts, 5).withColumn("pos", F.row_number().over(
        Window.orderBy(F.desc("total_sold"), "item_name")))
    pays = revenue_by_payment(facts)
    return (chart_series(months, "revenue_by_month", "label", "revenue", ["year", "month_num"])
            .unionByName(chart_series(cats, "revenue_by_category", "category_name", "revenue",
                                      ["category_name"]))
            .unionByName(chart_series(top, "top_items", "item_name", "total_sold", ["pos"]))
            .unionByName(chart_series(pays, "revenue_by_payment", "method_name", "revenue",
                                      ["method_name"])))


# ------------------------------------------------ the same results as DuckDB SQL, for the tests

SALES_KPIS_SQL = f"""
SELECT CAST(coalesce((SELECT sum(total_revenue) FROM ({FACTS_SQL})), 0) AS DECIMAL(18,2)) AS total_revenue,
       (SELECT count(*) FROM order_header WHERE status = 'completed') AS total_orders,
       CAST(coalesce((SELECT sum(quantity_sold) FROM ({FACTS_SQL})), 0) AS BIGINT) AS items_sold
"""

_UNITS_BY_NAME = f"""
SELECT item_name, CAST(sum(quantity_sold) AS BIGINT) AS total_sold FROM ({FACTS_SQL}) GROUP BY 1
"""

BEST_SELLER_SQL = f"""
SELECT item_name, total_sold AS total FROM ({_UNITS_BY_NAME}) ORDER BY total DESC, item_name LIMIT 1
"""

TOP_ITEMS_SQL = f"""
SELECT item_name, total_sold FROM ({_UNITS_BY_NAME}) ORDER BY total_sold DESC, item_name LIMIT 5
"""

APPROX_TOP_ITEMS_SQL = f"""
SELECT item_name, total_sold AS est_sold FROM ({_UNITS_BY_NAME}) ORDER BY total_sold DESC, item_name LIMIT 5
"""

REVENUE_BY_MONTH_SQL = f"""
SELECT year, CAST(month(sale_date) AS INTEGER) AS month_num,
       monthname(sale_date) || ' ' || lpad(CAST(year AS VARCHAR), 4, '0') AS label,
       CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue
FROM ({FACTS_SQL}) GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT c.name AS category_name, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue
FROM ({FACTS_SQL}) f JOIN category c ON c.category_id = f.category_id GROUP BY 1
"""

REVENUE_BY_PAYMENT_SQL = f"""
SELECT method_name, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue FROM ({FACTS_SQL}) GROUP BY 1
"""

PERIOD_TOP_ITEMS_SQL = f"""
WITH top AS (
  SELECT item_name, CAST(sum(quantity_sold) AS BIGINT) AS qty,
         CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue
  FROM ({FACTS_SQL}) GROUP BY 1 ORDER BY revenue DESC, item_name LIMIT 8)
SELECT item_name, qty, revenue,
       CAST(CASE WHEN sum(revenue) OVER () > 0
                 THEN round(CAST(revenue AS DECIMAL(38,10)) * 100 / sum(revenue) OVER (), 1)
                 ELSE 0 END AS DECIMAL(4,1)) AS share
FROM top ORDER BY revenue DESC, item_name
"""

BEST_SELLERS_RANKED_SQL = f"""
WITH top AS (
  SELECT f.item_name, c.name AS category_name, CAST(sum(quantity_sold) AS BIGINT) AS total_sold,
         CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue
  FROM ({FACTS_SQL}) f JOIN category c ON c.category_id = f.category_id
  GROUP BY 1, 2 ORDER BY total_sold DESC, item_name, category_name LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY total_sold DESC, item_name, category_name) AS INTEGER) AS rank,
       item_name, category_name, total_sold, revenue
FROM top ORDER BY rank
"""
