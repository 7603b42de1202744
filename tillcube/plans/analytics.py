"""Warehouse queries as jobs over a folder of operational tables.

Each job opens the tables under ``root`` with their fixed schemas, derives the
sales fact from them (lines, completed orders, payments and the menu) and runs
one operator.  Given ``star``, a folder written by the warehouse load, it
reads the stored fact and dimensions instead: the star schema is far smaller
than the raw tables and its fact is partitioned by year.  Nothing is collected;
the caller gets a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcube.operators import cube, dashboard, reports, warehouse
from tillcube.sources.sinks import open_version, read_facts, read_table
from tillcube.sources.tables import Tables


def facts_for(spark: SparkSession, root: str, wh: str | None = None) -> tuple[Tables, DataFrame]:
    """Tables under ``root`` and analysis-ready facts, derived or read from ``wh``."""
    t = Tables(spark, root)
    if wh is None:
        return t, warehouse.build_facts(t)
    wh = open_version(spark, wh)
    category = read_table(spark, f"{wh}/dim_category", "dim_category").withColumnRenamed("category_name", "name")
    facts = warehouse.stored_facts(read_facts(spark, wh), read_table(spark, f"{wh}/dim_menu_item", "dim_menu_item"))
    return t.replaced(category=category), facts


def sales_extract(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return warehouse.sales_extract(t.order_item, t.order_header, t.menu_item, t.payment, warehouse.join_parts(t.order_item))


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.fact_sales(sales_extract(spark, root))


def sync_status(spark: SparkSession, root: str, star: str | None = None) -> DataFrame:
    t, facts = facts_for(spark, root, star)
    return warehouse.sync_status(t.order_header, facts)


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_category(Tables(spark, root).category)


def dim_menu_item(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_menu_item(Tables(spark, root).menu_item)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_customer(Tables(spark, root).patron)


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_time(Tables(spark, root).order_header)


def rollup_monthly(spark: SparkSession, root: str, month_order: str = "calendar",
                   star: str | None = None) -> DataFrame:
    return cube.rollup_monthly(facts_for(spark, root, star)[1], month_order)


def drilldown(spark: SparkSession, root: str, star: str | None = None) -> DataFrame:
    t, facts = facts_for(spark, root, star)
    return cube.drilldown(facts, t.category)


def slice_weekend(spark: SparkSession, root: str, star: str | None = None) -> DataFrame:
    return cube.slice_weekend(facts_for(spark, root, star)[1])


def dice(spark: SparkSession, root: str, category: str = "Meals", year: int = 2025,
         method: str = "Cash",
         star: str | None = None) -> DataFrame:
    t, facts = facts_for(spark, root, star)
    return cube.dice(facts, t.category, category, year, method)


def rollup_hierarchy(spark: SparkSession, root: str, star: str | None = None) -> DataFrame:
    return cube.rollup_hierarchy(facts_for(spark, root, star)[1])


def sales_kpis(spark: SparkSession, root: str, star: str | None = None) -> DataFrame:
    t, facts = facts_for(spark, root, star)
    return dashboard.sales_kpis(facts, t.order_header)


def best_seller(spark: SparkSession, root: str, star: str | None = None) -> DataFrame:
    return dashboard.best_seller(facts_for(spark, root, star)[1])


def top_items(spark: SparkSession, root: str, k: int = 5,
              star: str | None = None) -> DataFrame:
    return dashboard.top_items(facts_for(spark, root, star)[1], k)


def approx_top_items(spark: SparkSession, root: str, k: int = 5, star: str | None = None,
                     sample_lines: int = 100_000_000) -> DataFrame:
    """Top item names by units, estimated from about ``sample_lines`` order lines.

    The error depends on the size of the sample, not on that of the history: with the default, a
    thousandth of all units is at least four standard errors while orders have a handful of lines.  Orders are chosen
    before the joins, so only the sample is shuffled.  A shorter history is counted whole, as is the stored fact
    of ``star``, which needs no join.
    """
    if star:
        return dashboard.approx_top_items(facts_for(spark, root, star)[1], k)
    t = Tables(spark, root)
    lines = t.order_item.count()
    share = sample_lines / max(1, lines)
    sample, share = dashboard.order_sample({name: t.read(name) for name in ("order_item", "order_header", "payment")}, share)
    return dashboard.approx_top_items(warehouse.build_facts(t.replaced(**sample), lines=min(lines, sample_lines)), k, share)


def revenue_by_month(spark: SparkSession, root: str, star: str | None = None) -> DataFrame:
    return dashboard.revenue_by_month(facts_for(spark, root, star)[1])


def revenue_by_category(spark: SparkSession, root: str, star: str | None = None) -> DataFrame:
    t, facts = facts_for(spark, root, star)
    return dashboard.revenue_by_category(facts, t.category)


def revenue_by_payment(spark: SparkSession, root: str, star: str | None = None) -> DataFrame:
    return dashboard.revenue_by_payment(facts_for(spark, root, star)[1])


def period_top_items(spark: SparkSession, root: str, period: str = "all", k: int = 8,
                     star: str | None = None) -> DataFrame:
    return dashboard.period_top_items(facts_for(spark, root, star)[1], period, k)


def best_sellers_ranked(spark: SparkSession, root: str, k: int = 5,
                        star: str | None = None) -> DataFrame:
    t, facts = facts_for(spark, root, star)
    return dashboard.best_sellers_ranked(facts, t.category, k)


def report_revenue(spark: SparkSession, root: str, star: str | None = None) -> DataFrame:
    return reports.report_revenue(facts_for(spark, root, star)[1])


def report_items(spark: SparkSession, root: str, star: str | None = None) -> DataFrame:
    t, facts = facts_for(spark, root, star)
    return reports.report_items(facts, t.category)


def report_payment(spark: SparkSession, root: str, star: str | None = None) -> DataFrame:
    return reports.report_payment(facts_for(spark, root, star)[1])


def report_revenue_total(spark: SparkSession, root: str, star: str | None = None) -> DataFrame:
    return reports.report_revenue_total(facts_for(spark, root, star)[1])


def format_report(spark: SparkSession, root: str, report_type: str = "revenue",
                  currency: str = "",
                  star: str | None = None) -> DataFrame:
    t, facts = facts_for(spark, root, star)
    return reports.format_report(facts, t.category, report_type, currency)
