"""Revenue, item and payment reports; their display form and CSV export.

Reports are aggregates of bounded size (one row per month, per item name and
category, or per payment method), so numbering their rows and turning them into
cells runs over the aggregate, never over the fact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcube.functions import calendar
from tillcube.functions.frames import conform
from tillcube.functions.money import format_money
from tillcube.operators.cube import revenue_sum, units_sum, monthly, with_categories
from tillcube.operators.warehouse import FACTS_SQL, method_name

REVENUE_REPORT = ("year INT, month_num INT, month STRING, total_revenue DECIMAL(18,2), "
                  "total_sold BIGINT, total_cost DECIMAL(18,2), profit DECIMAL(18,2)")


def report_revenue(facts: DataFrame) -> DataFrame:
    """Monthly profit: revenue, units, cost and revenue minus cost, in calendar order."""
    out = (monthly(facts).withColumnRenamed("revenue", "total_revenue")
           .withColumn("month", calendar.month_name_of(F.col("month_num")))
           .withColumn("profit", F.col("total_revenue") - F.col("total_cost")))
    return conform(out.orderBy("year", "month_num"), REVENUE_REPORT)


def report_items(facts: DataFrame, category: DataFrame) -> DataFrame:
    """Units and revenue per item name and category, by revenue descending."""
    out = (with_categories(facts, category).groupBy("item_name", "category_name")
           .agg(units_sum().alias("total_sold"), revenue_sum().alias("revenue")))
    return conform(out.orderBy(F.desc("revenue"), "item_name", "category_name"),
                   "item_name STRING, category_name STRING, total_sold BIGINT, revenue DECIMAL(18,2)")


def report_payment(facts: DataFrame) -> DataFrame:
    """Fact lines (not orders) and revenue per payment method, by revenue descending."""
    out = (facts.groupBy("payment_method_id")
           .agg(F.count(F.lit(1)).alias("transactions"), revenue_sum().alias("revenue"))
           .withColumn("method_name", method_name(F.col("payment_method_id"))))
    return conform(out.orderBy(F.desc("revenue"), "method_name"),
                   "method_name STRING, transactions BIGINT, revenue DECIMAL(18,2)")


def report_revenue_total(facts: DataFrame) -> DataFrame:
    """The monthly profit report plus a grand-total row (none when there are no months).

    Both levels come from one grouping-sets aggregate over the fact.
    """
    base = facts.select("year", F.month("sale_date").alias("month_num"), "total_revenue",
                        "quantity_sold", "cost_of_goods")
    out = (base.groupingSets([["year", "month_num"], []], "year", "month_num")
           .agg(revenue_sum().alias("total_revenue"), units_sum().alias("total_sold"),
                F.sum("cost_of_goods").cast("decimal(18,2)").alias("total_cost"),
                F.grouping_id().alias("gid"))
           .withColumn("month", calendar.month_name_of(F.col("month_num")))
           .withColumn("profit", F.col("total_revenue") - F.col("total_cost")))
    return conform(out.orderBy("gid", "year", "month_num"), REVENUE_REPORT)


@dataclass(frozen=True)
class ReportLayout:
    title: str
    headers: tuple[str, ...]
    keys: tuple[str, ...]


# Display titles, column headers and source columns of the three reports.
LAYOUTS = {
    "revenue": ReportLayout(
        "Monthly Revenue Report",
        ("Year", "Month", "Revenue (P)", "Items Sold", "Cost (P)", "Profit (P)"),
        ("year", "month", "total_revenue", "total_sold", "total_cost", "profit")),
    "items": ReportLayout(
        "Menu Item Sales Report",
        ("Item Name", "Category", "Qty Sold", "Revenue (P)"),
        ("item_name", "category_name", "total_sold", "revenue")),
    "payment": ReportLayout(
        "Payment Method Report",
        ("Payment Method", "Transactions", "Revenue (P)"),
        ("method_name", "transactions", "revenue")),
}
MONEY_KEYS = ("total_revenue", "revenue", "total_cost", "profit")


def pick_report(facts: DataFrame, category: DataFrame, report_type: str) -> tuple[ReportLayout, DataFrame, list]:
    """(layout, rows, sort order) of a report type; an unknown type raises."""
    if report_type == "revenue":
        return LAYOUTS["revenue"], report_revenue(facts), [F.col("year"), F.col("month_num")]
    if report_type == "items":
        return LAYOUTS["items"], report_items(facts, category), [
            F.desc("revenue"), F.col("item_name"), F.col("category_name")]
    if report_type == "payment":
        return LAYOUTS["payment"], report_payment(facts), [F.desc("revenue"), F.col("method_name")]
    raise ValueError(f"unknown report type: {report_type!r}")


def _cell(key: str, currency: str) -> Column:
    if key in MONEY_KEYS:
        return format_money(F.col(key), currency)
    return F.col(key).cast("string")


def format_report(facts: DataFrame, category: DataFrame, report_type: str = "revenue",
                  currency: str = "") -> DataFrame:
    """A report cell by cell: title, record count, row and column number, header, text."""
    layout, rows, order = pick_report(facts, category, report_type)
    numbered = (rows.withColumn("row_no", F.row_number().over(Window.orderBy(*order)))
                .withColumn("records", F.count(F.lit(1)).over(Window.partitionBy())))
    cells = F.array(*[F.struct(F.lit(i + 1).alias("col_no"), F.lit(h).alias("header"),
                               _cell(k, currency).alias("value"))
                      for i, (h, k) in enumerate(zip(layout.headers, layout.keys))])
    out = (numbered.select("row_no", "records", F.inline(cells))
           .withColumn("title", F.lit(layout.title)))
    return conform(out.orderBy("row_no", "col_no"),
                   "title STRING, records BIGINT, row_no INT, col_no INT, header STRING, value STRING")


def report_lines(facts: DataFrame, category: DataFrame, report_type: str, generated_at: str,
                 preamble: bool = True) -> tuple[ReportLayout, DataFrame]:
    """The report's CSV lines after the banner, as (line_no, fields).

    With the preamble: title, 'Generated:' line, an empty line, then headers
    and rows; without it, headers and rows.  Money has no currency prefix.
    """
    layout, rows, order = pick_report(facts, category, report_type)
    spark = facts.sparkSession
    stamp = F.date_format(F.to_timestamp(F.lit(generated_at)), "MMMM dd, yyyy hh:mm a")
    head = []
    if preamble:
        head = [[F.lit(layout.title)], [F.lit("Generated:"), stamp], []]
    head.append([F.lit(h) for h in layout.headers])
    fixed = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("line_no"), F.array(*fields).cast("array<string>").alias("fields"))
        for i, fields in enumerate(head)])))
    body = rows.select(
        (F.row_number().over(Window.orderBy(*order)) + len(head)).alias("line_no"),
        F.array(*[_cell(k, "") for k in layout.keys]).alias("fields"))
    return layout, conform(fixed.unionByName(body), "line_no INT, fields ARRAY<STRING>")


# ------------------------------------------------ the same results as DuckDB SQL, for the tests

_MONTHLY = f"""
SELECT year, CAST(month(sale_date) AS INTEGER) AS month_num, monthname(sale_date) AS month,
       CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(quantity_sold) AS BIGINT) AS total_sold,
       CAST(sum(cost_of_goods) AS DECIMAL(18,2)) AS total_cost
FROM ({FACTS_SQL}) GROUP BY 1, 2, 3
"""

REPORT_REVENUE_SQL = f"""
SELECT *, CAST(total_revenue - total_cost AS DECIMAL(18,2)) AS profit FROM ({_MONTHLY}) ORDER BY year, month_num
"""

REPORT_ITEMS_SQL = f"""
SELECT f.item_name, c.name AS category_name, CAST(sum(quantity_sold) AS BIGINT) AS total_sold,
       CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue
FROM ({FACTS_SQL}) f JOIN category c ON c.category_id = f.category_id
GROUP BY 1, 2 ORDER BY revenue DESC, item_name, category_name
"""

REPORT_PAYMENT_SQL = f"""
SELECT method_name, count(*) AS transactions, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue
FROM ({FACTS_SQL}) GROUP BY 1 ORDER BY revenue DESC, method_name
"""

REPORT_REVENUE_TOTAL_SQL = f"""
WITH m AS ({REPORT_REVENUE_SQL})
SELECT year, month_num, month, total_revenue, total_sold, total_cost, profit FROM (
  SELECT 0 AS g, * FROM m
  UNION ALL
  SELECT 1, NULL, NULL, NULL, CAST(sum(total_revenue) AS DECIMAL(18,2)), CAST(sum(total_sold) AS BIGINT),
         CAST(sum(total_cost) AS DECIMAL(18,2)), CAST(sum(profit) AS DECIMAL(18,2))
  FROM m HAVING count(*) > 0)
ORDER BY g, year, month_num
"""
