"""Operational lists and figures as jobs over a folder of operational tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcube.functions.frames import work_dir
from tillcube.operators import dashboard, operations
from tillcube.plans.analytics import facts_for
from tillcube.sources.sinks import commit, stager, write_tables
from tillcube.sources.tables import Tables


def _day(t: Tables, as_of: dt.date | str | None) -> dt.date | str:
    """``as_of``, or else the calendar day of the newest order."""
    if as_of is not None:
        return as_of
    return operations.latest_day(t.order_header) or dt.date.today()


def daily_kpis(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return operations.daily_kpis(t.order_header, _day(t, as_of))


def recent_orders(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    t = Tables(spark, root)
    return operations.recent_orders(t.order_header, t.patron, k)


def order_list(spark: SparkSession, root: str, status: str = "all", k: int = 20) -> DataFrame:
    t = Tables(spark, root)
    return operations.order_list(t.order_header, t.patron, t.order_item, status, k)


def order_headers(spark: SparkSession, root: str, order_ids: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, root)
    return operations.order_headers(t.order_header, t.patron, t.payment, order_ids)


def order_lines(spark: SparkSession, root: str, order_ids: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, root)
    return operations.order_lines(t.order_item, t.menu_item, order_ids)


def order_document_export(spark: SparkSession, root: str, order_ids: DataFrame | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Write one JSON line per order, ``{"order_id": .., "document": {..}}``, and
    return the documents."""
    t = Tables(spark, root)
    docs = operations.order_documents(t.order_header, t.order_item, t.menu_item, t.payment,
                                      t.patron, order_ids)
    folder = work_dir(spark, out_dir, "order-documents")
    docs = stager(spark, folder)(docs, "documents")
    lines = docs.select(F.concat(F.lit('{"order_id":'), F.col("order_id").cast("string"),
                                 F.lit(',"document":'), F.col("json"), F.lit("}")).alias("value"))
    lines.write.mode("overwrite").text(f"{folder}/order_documents")
    commit(spark, folder, ["order_documents"])
    return docs


def loyalty_leaderboard(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return operations.loyalty_leaderboard(Tables(spark, root).patron, k)


def customer_tiers(spark: SparkSession, root: str, vip: int = 500, regular: int = 100) -> DataFrame:
    return operations.customer_tiers(Tables(spark, root).patron, vip, regular)


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return operations.customer_summary(Tables(spark, root).patron)


def customer_search(spark: SparkSession, root: str, text: str = "") -> DataFrame:
    return operations.customer_search(Tables(spark, root).patron, text)


def menu_search(spark: SparkSession, root: str, search: str | None = None,
                category_id: int | None = None) -> DataFrame:
    t = Tables(spark, root)
    return operations.menu_search(t.menu_item, t.category, search, category_id)


def available_menu(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return operations.available_menu(t.menu_item, t.category)


def category_list(spark: SparkSession, root: str) -> DataFrame:
    return operations.lookup_list(Tables(spark, root).category, "category_id")


def supplier_list(spark: SparkSession, root: str) -> DataFrame:
    return operations.lookup_list(Tables(spark, root).stock_supplier, "supplier_id")


def stock_levels(spark: SparkSession, root: str) -> DataFrame:
    return operations.stock_levels(Tables(spark, root).ingredient)


def low_stock_alerts(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return operations.low_stock_alerts(Tables(spark, root).ingredient, k)


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return operations.inventory_summary(t.ingredient, t.stock_supplier)


def home_overview(spark: SparkSession, root: str, as_of: dt.date | str | None = None,
                  out_dir: str | None = None, star: str | None = None) -> DataFrame:
    """The home page: headline row for the day, plus its four lists written beside it.

    The best-seller list reads the stored star schema when ``star`` is given.
    """
    sales, facts = facts_for(spark, root, star)
    t = Tables(spark, root)
    day = _day(t, as_of)
    folder = work_dir(spark, out_dir, "home")
    lists = {
        "recent_orders": operations.recent_orders(t.order_header, t.patron, 8),
        "loyalty_leaderboard": operations.loyalty_leaderboard(t.patron, 5),
        "low_stock_alerts": operations.low_stock_alerts(t.ingredient, 5),
        "best_sellers_ranked": dashboard.best_sellers_ranked(facts, sales.category, 5),
    }
    lists["home_overview"] = operations.home_overview(t.order_header, t.ingredient, t.stock_supplier, day)
    write_tables({name: df.coalesce(1) for name, df in lists.items()}, folder)
    commit(spark, folder, list(lists))
    return spark.read.parquet(f"{folder}/home_overview")
