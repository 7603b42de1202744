"""Questions about past sales: payments that do not add up, combos, returning customers, demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcube.functions.frames import conform
from tillcube.functions.text import strip

METHODS = ("cash", "gcash", "card")

# Days a forecast looks ahead, and back: whole weeks, so every weekday counts equally often.
AHEAD = 28
HISTORY = 364


def completed(order_header: DataFrame) -> DataFrame:
    return order_header.filter(F.col("status") == "completed")


def payment_audit(order_header: DataFrame, payment: DataFrame) -> DataFrame:
    """One row per order and payment issue.

    Payments are summed per order before they meet the orders, so each table is
    shuffled once, on the order id.
    """
    known = F.coalesce(F.lower(strip(F.col("method"))).isin(*METHODS), F.lit(False))
    paid = payment.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount_paid").alias("amount_paid"),
        F.min("amount_paid").alias("_least"), F.max("amount_paid").alias("_most"),
        F.bool_and(known).alias("_known"))
    orders = order_header.select("order_id", F.col("total_amount").alias("order_total"), "status")
    both = orders.join(paid, "order_id", "full")
    has_order, has_payment, total = F.col("status").isNotNull(), F.col("payments").isNotNull(), F.col("order_total")

    def issue(name: str, found: Column) -> Column:
        return F.when(found, F.lit(name))

    issues = F.array_compact(F.array(
        issue("unpaid", ~has_payment & (F.col("status") != "pending")),
        issue("unknown_order", ~has_order),
        issue("paid_repeatedly", F.col("payments") > 1),
        issue("wrong_amount", has_order & ((F.col("_least") != total) | (F.col("_most") != total))),
        issue("unknown_method", ~F.col("_known"))))
    out = (both.select("*", F.explode(issues).alias("issue"))
           .fillna(0, ["payments"]).withColumn("amount_paid", F.coalesce("amount_paid", F.lit(0))))
    return conform(out, "order_id BIGINT, issue STRING, order_total DECIMAL(12,2), payments BIGINT, "
                        "amount_paid DECIMAL(18,2)")


def basket_counts(order_item: DataFrame, order_header: DataFrame, menu_item: DataFrame) -> DataFrame:
    """Baskets by the names they hold: ``(a, b, baskets)`` with names as their smallest item id.

    ``a < b`` counts baskets with both names, ``a = b`` those with one name, and the
    row of nulls counts all baskets.  A basket lists each name once, so its pairs are
    bounded by the menu; pairs are summed within tasks before they are shuffled, and
    the result is bounded by the menu too.
    """
    names = menu_item.select("item_id", F.min("item_id").over(Window.partitionBy("name")).alias("name_id"))
    baskets = (order_item.select("order_id", "item_id").join(names, "item_id")
               .join(completed(order_header).select("order_id"), "order_id", "left_semi")
               .groupBy("order_id").agg(F.sort_array(F.collect_set("name_id")).alias("basket")))
    size = F.size("basket")
    pairs = F.flatten(F.transform("basket", lambda a, i: F.transform(
        F.slice("basket", i + 1, size), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    nothing = F.lit(None).cast("bigint")
    every = F.array(F.struct(nothing.alias("a"), nothing.alias("b")))
    return baskets.select(F.inline(F.concat(pairs, every))).groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))


def bought_together(counts: DataFrame, menu_item: DataFrame) -> DataFrame:
    """Pairs of item names with their baskets and lift, from :func:`basket_counts`."""
    single = (counts.filter("a = b").join(menu_item.select(F.col("item_id").alias("a"), "name"), "a")
              .select(F.col("a").alias("id"), "name", F.col("baskets").alias("orders")))
    total = counts.filter("a IS NULL").agg(F.max("baskets")).scalar()
    one, two = (single.select(*[F.col(c).alias(f"{c}_{i}") for c in single.columns]) for i in (1, 2))
    pairs = (counts.filter("a < b").join(one, F.col("a") == F.col("id_1")).join(two, F.col("b") == F.col("id_2")))
    first = F.col("name_1") < F.col("name_2")
    out = pairs.select(
        F.least("name_1", "name_2").alias("item_a"), F.greatest("name_1", "name_2").alias("item_b"),
        F.when(first, F.col("orders_1")).otherwise(F.col("orders_2")).alias("orders_a"),
        F.when(first, F.col("orders_2")).otherwise(F.col("orders_1")).alias("orders_b"),
        F.col("baskets").alias("orders_both"),
        (F.col("baskets").cast("double") * total / (F.col("orders_1").cast("double") * F.col("orders_2"))).alias("lift"))
    return conform(out, "item_a STRING, item_b STRING, orders_a BIGINT, orders_b BIGINT, orders_both BIGINT, lift DOUBLE")


def customer_retention(order_header: DataFrame, patron: DataFrame) -> DataFrame:
    """Per month of first order and later month: customers who ordered again, and their spend.

    Orders are summed per customer and month within tasks first, so a customer with
    very many orders reaches the shuffle as a few rows.
    """
    month = F.trunc(F.col("order_date").cast("date"), "month")
    monthly = (completed(order_header).groupBy("customer_id", month.alias("month"))
               .agg(F.sum("total_amount").alias("spent"))
               .join(patron.select("customer_id"), "customer_id", "left_semi"))
    cohorts = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    out = (cohorts.groupBy("cohort_month", since.alias("months_since"))
           .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("spent").alias("net_sales")))
    # Every customer of a cohort ordered in its first month.
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    out = out.withColumn("customers", everyone).withColumn("retention", F.col("active_customers") / F.col("customers"))
    return conform(out, "cohort_month DATE, months_since INT, customers BIGINT, active_customers BIGINT, "
                        "net_sales DECIMAL(18,2), retention DOUBLE")


def daily_units(order_item: DataFrame, order_header: DataFrame) -> DataFrame:
    """Units of each item sold per calendar day; bounded by the menu and the calendar."""
    lines = order_item.dropDuplicates(["order_item_id"]).select("order_id", "item_id", "quantity")
    days = completed(order_header).select("order_id", F.col("order_date").cast("date").alias("day"))
    return lines.join(days, "order_id").groupBy("item_id", "day").agg(F.sum("quantity").alias("units"))


def demand_forecast(daily: DataFrame, menu_item: DataFrame, first_day: dt.date | str | None = None) -> DataFrame:
    """Units expected of every menu item on ``first_day`` and the 27 days after it, beside those sold.

    ``daily`` comes from :func:`daily_units`.  An item's mean over the 364 days before
    ``first_day`` is spread over the week as the whole canteen's sales were.  Only
    sales before ``first_day`` are used.  The default ``first_day`` is 27 days before the
    newest sale, which lets the forecast be checked; without any sale there is no such
    day and no row.
    """
    newest = daily.agg(F.max("day")).scalar()
    start = F.to_date(F.lit(str(first_day))) if first_day else F.date_sub(newest, AHEAD - 1)
    past = daily.filter((F.col("day") < start) & (F.col("day") >= F.date_sub(start, HISTORY)))
    means = past.groupBy("item_id").agg((F.sum("units") / HISTORY).alias("mean"))
    week = past.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("units").alias("of_day"))
    week = week.withColumn("factor", 7 * F.col("of_day") / F.sum("of_day").over(Window.partitionBy(F.lit(0))))
    traded = past.limit(1).agg(F.count(F.lit(1))).scalar() > 0
    rows = (menu_item.select("item_id", F.explode(F.sequence(start, F.date_add(start, AHEAD - 1))).alias("day"))
            .join(daily, ["item_id", "day"], "left").join(means, "item_id", "left")
            .withColumn("weekday", F.weekday("day")).join(week, "weekday", "left"))
    # A weekday without any sale in a year of trading is a closing day.
    factor = F.coalesce("factor", F.when(traded, 0.0).otherwise(1.0))
    out = (rows.withColumn("actual_units", F.when(F.col("day") <= newest, F.coalesce("units", F.lit(0))))
           .withColumn("forecast_units", F.coalesce("mean", F.lit(0.0)) * factor))
    return conform(out, "item_id BIGINT, day DATE, actual_units BIGINT, forecast_units DOUBLE")


# ------------------------------------------------ the same results as DuckDB SQL, for the tests

PAYMENT_AUDIT_SQL = """
WITH p AS (SELECT order_id, count(*) AS payments, CAST(sum(amount_paid) AS DECIMAL(18,2)) AS amount_paid
           FROM payment GROUP BY 1)
SELECT o.order_id, 'unpaid' AS issue, o.total_amount AS order_total, 0 AS payments, CAST(0 AS DECIMAL(18,2)) AS amount_paid
FROM order_header o WHERE o.status <> 'pending' AND o.order_id NOT IN (SELECT order_id FROM payment)
UNION ALL
SELECT p.order_id, 'unknown_order', NULL, p.payments, p.amount_paid
FROM p WHERE p.order_id NOT IN (SELECT order_id FROM order_header)
UNION ALL
SELECT p.order_id, 'paid_repeatedly', o.total_amount, p.payments, p.amount_paid
FROM p LEFT JOIN order_header o ON o.order_id = p.order_id WHERE p.payments > 1
UNION ALL
SELECT p.order_id, 'wrong_amount', o.total_amount, p.payments, p.amount_paid
FROM p JOIN order_header o ON o.order_id = p.order_id
WHERE EXISTS (SELECT 1 FROM payment x WHERE x.order_id = p.order_id AND x.amount_paid <> o.total_amount)
UNION ALL
SELECT p.order_id, 'unknown_method', o.total_amount, p.payments, p.amount_paid
FROM p LEFT JOIN order_header o ON o.order_id = p.order_id
WHERE p.order_id IN (SELECT order_id FROM payment
                     WHERE coalesce(lower(trim(method)), '') NOT IN ('cash', 'gcash', 'card'))
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT i.order_id, m.name FROM order_item i JOIN menu_item m ON m.item_id = i.item_id
           JOIN order_header o ON o.order_id = i.order_id AND o.status = 'completed'),
s AS (SELECT name, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.name AS item_a, y.name AS item_b, count(*) AS n
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.name < y.name GROUP BY 1, 2)
SELECT p.item_a, p.item_b, s.n AS orders_a, t.n AS orders_b, p.n AS orders_both,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(s.n AS DOUBLE) * t.n) AS lift
FROM p JOIN s ON s.name = p.item_a JOIN s t ON t.name = p.item_b
"""

CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m, total_amount FROM order_header
           WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM patron)),
c AS (SELECT customer_id, min(m) AS cohort_month FROM o GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS customers FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, o.m) AS INT) AS months_since, n.customers,
       count(DISTINCT o.customer_id) AS active_customers, CAST(sum(o.total_amount) AS DECIMAL(18,2)) AS net_sales,
       count(DISTINCT o.customer_id) / n.customers AS retention
FROM o JOIN c ON c.customer_id = o.customer_id JOIN n ON n.cohort_month = c.cohort_month
GROUP BY c.cohort_month, o.m, n.customers
"""
