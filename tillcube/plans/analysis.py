"""Analyses of past sales, stock and customers as jobs over a folder of operational tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillcube.functions.frames import work_dir
from tillcube.operators import analysis, inventory, next_orders, posting
from tillcube.rules import RULES
from tillcube.sources.sinks import stager
from tillcube.sources.tables import Tables


def payment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments are missing, repeated, of the wrong amount or of an unknown method."""
    t = Tables(spark, root)
    return analysis.payment_audit(t.order_header, t.payment)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """How often two menu items are bought in one order, and how far that exceeds chance."""
    t = Tables(spark, root)
    stage = stager(spark, work_dir(spark, None, "baskets"))
    counts = stage(analysis.basket_counts(t.order_item, t.order_header, t.menu_item), "counts")
    return analysis.bought_together(counts, t.menu_item)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of a month's new customers order again in each later month, and what they spend."""
    t = Tables(spark, root)
    return analysis.customer_retention(t.order_header, t.patron)


def demand_forecast(spark: SparkSession, root: str, first_day: dt.date | str | None = None) -> DataFrame:
    """Units of every menu item to expect on each of 28 days."""
    t = Tables(spark, root)
    stage = stager(spark, work_dir(spark, None, "demand"))
    daily = stage(analysis.daily_units(t.order_item, t.order_header), "daily")
    return analysis.demand_forecast(daily, t.menu_item, first_day)


def return_forecast(spark: SparkSession, root: str, first_day: dt.date | str | None = None) -> DataFrame:
    """How likely each customer is to order again within 28 days."""
    t = Tables(spark, root)
    stage = stager(spark, work_dir(spark, None, "returns"))
    days = next_orders.customer_days(t.order_header, t.patron)
    return next_orders.return_forecast(stage(next_orders.order_periods(days, first_day), "periods"))


def suggested_items(spark: SparkSession, root: str, k: int = 5, first_day: dt.date | str | None = None) -> DataFrame:
    """The k menu items each customer is most likely to buy next."""
    t = Tables(spark, root)
    stage = stager(spark, work_dir(spark, None, "suggestions"))
    days = next_orders.customer_days(t.order_header, t.patron)
    return next_orders.suggested_items(stage(next_orders.item_purchases(t.order_item, days, first_day), "purchases"),
                                       t.menu_item, k)


def stock_movements(spark: SparkSession, root: str) -> DataFrame:
    """Opening stock, accepted restocks and closing stock per ingredient and day."""
    t = Tables(spark, root)
    return inventory.stock_movements(
        inventory.checked_restocks(t.restock_request, t.ingredient, t.stock_supplier), t.ingredient)


def tier_changes(spark: SparkSession, root: str, vip: int = RULES.vip_points,
                 regular: int = RULES.regular_points) -> DataFrame:
    """Customers who enter another tier when the waiting order requests are posted; posts nothing itself."""
    t = Tables(spark, root)
    posted = posting.post_orders(t.order_request, t.menu_item, t.patron,
                                 stage=stager(spark, work_dir(spark, None, "tiers")))
    return posting.tier_changes(t.patron, posted, vip, regular)
