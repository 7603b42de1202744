"""Which customers order again soon, and what each is likely to buy.

Both answers are learned from what happened before ``first_day`` alone, so they can be
checked against the 28 days from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcube.functions.frames import conform
from tillcube.operators.analysis import AHEAD, completed

# A year of periods of 28 days describes a customer; earlier starts of such a year serve as lessons.
PERIODS = 13
LESSONS = 8
# Weight of the plain share of periods with an order, in customers, where few lessons exist.
PRIOR = 50.0


def _start(newest: Column, first_day: dt.date | str | None) -> Column:
    return F.to_date(F.lit(str(first_day))) if first_day else F.date_sub(newest, AHEAD - 1)


def customer_days(order_header: DataFrame, patron: DataFrame) -> DataFrame:
    """Completed orders of known customers with their calendar day."""
    return (completed(order_header).filter(F.col("customer_id").isNotNull())
            .select("order_id", "customer_id", F.to_date("order_date").alias("day"))
            .join(patron.select("customer_id"), "customer_id", "left_semi"))


def order_periods(days: DataFrame, first_day: dt.date | str | None = None) -> DataFrame:
    """One row per customer with an order before ``first_day``: their periods with an order, as bits.

    Bit 0 stands for the 28 days before ``first_day``, bit 1 for the 28 days before those, and so on
    for 62 periods.  Bits combine within tasks, so a customer of any number of orders costs
    the shuffle one row per task.
    """
    newest = days.agg(F.max("day")).scalar()
    start = _start(newest, first_day)
    ago = F.datediff(start, F.col("day"))
    period = F.floor((ago - 1) / AHEAD).cast("int")
    bit = F.when((ago > 0) & (period < 62), F.call_function("shiftleft", F.lit(1).cast("bigint"), period)).otherwise(F.lit(0))
    ahead = (ago <= 0) & (ago > -AHEAD)
    return (days.groupBy("customer_id")
            .agg(F.bit_or(bit).alias("periods"), F.max(F.when(ago > 0, F.col("day"))).alias("last_order"),
                 F.bool_or(ahead).alias("returned"))
            .filter(F.col("last_order").isNotNull())
            .withColumn("returned", F.when(F.date_add(start, AHEAD - 1) <= newest, F.col("returned"))))


def _habit(periods: Column) -> list[Column]:
    """How many of the last 13 periods have an order, and how many passed since the last one that has."""
    year = periods.bitwiseAND(F.lit((1 << PERIODS) - 1))
    since = F.least(F.bit_count(year.bitwiseAND(-year) - 1), F.lit(PERIODS))
    return [F.bit_count(year).alias("active"), since.alias("since")]


def return_forecast(customers: DataFrame) -> DataFrame:
    """How likely each customer of :func:`order_periods` is to order in the 28 days from its first day.

    Customers with the same habit are taken to return as often as customers with that habit
    did in eight earlier periods.  Habits that few had lean on the plain share of periods
    with an order.  There are at most 14 x 14 habits.
    """
    lesson = F.explode(F.sequence(F.lit(1), F.lit(LESSONS))).alias("back")
    earlier = customers.select("periods", lesson).select(
        F.call_function("shiftright", "periods", F.col("back")).alias("known"),
        F.call_function("shiftright", "periods", F.col("back") - 1).bitwiseAND(F.lit(1)).alias("came"))
    habits = (earlier.filter("known <> 0").select(*_habit(F.col("known")), "came")
              .groupBy("active", "since").agg(F.count(F.lit(1)).alias("seen"), F.sum("came").alias("came")))
    plain = F.col("active") / PERIODS
    chance = ((F.coalesce("came", F.lit(0)) + PRIOR * plain) / (F.coalesce("seen", F.lit(0)) + PRIOR))
    out = (customers.select("*", *_habit(F.col("periods"))).join(habits, ["active", "since"], "left")
           .withColumn("chance", chance))
    return conform(out, "customer_id BIGINT, last_order DATE, chance DOUBLE, returned BOOLEAN")


def item_purchases(order_item: DataFrame, days: DataFrame, first_day: dt.date | str | None = None) -> DataFrame:
    """Per customer and item: purchases before ``first_day``, and whether the 28 days from it bring one."""
    lines = order_item.dropDuplicates(["order_item_id"]).select("order_id", "item_id")
    bought = lines.join(days, "order_id")
    start = _start(bought.agg(F.max("day")).scalar(), first_day)
    ago = F.datediff(start, F.col("day"))
    return (bought.groupBy("customer_id", "item_id")
            .agg(F.count_if(ago > 0).alias("before"), F.bool_or((ago <= 0) & (ago > -AHEAD)).alias("bought"),
                 F.max("day").alias("newest"), F.max(start).alias("start")))


def suggested_items(purchases: DataFrame, menu_item: DataFrame, k: int = 5) -> DataFrame:
    """The k available items each customer is most likely to buy next, from :func:`item_purchases`.

    An item's score is the customer's own purchases of it plus its share of all purchases
    times a weight.  The weight is learned: the more often two purchases of one customer
    are of the same item, compared with any two purchases, the less the general taste counts.
    Beside a customer's own items only the k most popular can score that high, so nothing
    larger than the purchases themselves is built.
    """
    past = purchases.filter("before > 0")
    totals = past.groupBy("item_id").agg(F.sum("before").alias("sold"))
    everything = totals.agg(F.sum("sold").alias("n"), F.sum(F.col("sold").cast("double") ** 2).alias("squares"))
    any_two = everything.select(F.col("squares") / F.col("n").cast("double") ** 2).scalar()
    own = past.groupBy("customer_id").agg(
        F.sum("before").alias("n"), F.sum(F.col("before") * (F.col("before") - 1)).alias("same")).filter("n > 1")
    own_two = own.agg(F.sum(F.col("same") / (F.col("n") - 1)) / F.sum("n")).scalar()
    # Without any sign of personal taste, a customer's own purchases only settle ties.
    weight = F.when(own_two > any_two, F.least((1 - own_two) / (own_two - any_two), F.lit(1e9))).otherwise(F.lit(1e9))

    menu = (menu_item.filter("is_available").select("item_id").join(totals, "item_id", "left")
            .select("item_id", F.coalesce("sold", F.lit(0)).alias("sold")))
    popular = menu.orderBy(F.desc("sold"), "item_id").limit(k).agg(F.collect_list("item_id")).scalar()
    customers = past.select("customer_id").distinct().select("customer_id", F.explode(popular).alias("item_id"))
    offers = (purchases.select("customer_id", "item_id", "before", "bought").filter("before > 0 OR bought")
              .unionByName(customers, allowMissingColumns=True)
              .groupBy("customer_id", "item_id")
              .agg(F.coalesce(F.max("before"), F.lit(0)).alias("before"), F.coalesce(F.max("bought"), F.lit(False)).alias("bought")))
    known = F.max("before").over(Window.partitionBy("customer_id")) > 0
    total = totals.agg(F.sum("sold")).scalar()
    scored = (offers.withColumn("known", known).filter("known").join(menu, "item_id")
              .withColumn("score", F.col("before") + weight * F.col("sold") / total))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.desc("sold"), "item_id")
    over = purchases.agg(F.date_add(F.max("start"), AHEAD - 1) <= F.max("newest")).scalar()
    out = (scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
           .withColumn("bought", F.when(over, F.col("bought"))))
    return conform(out, "customer_id BIGINT, rank INT, item_id BIGINT, bought BOOLEAN")
