"""Every past state of the menu, so that a sale can be matched with the menu of its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcube.functions.frames import conform
from tillcube.functions.text import strip

HISTORY = ("item_id BIGINT, added_by BIGINT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, name STRING, "
           "category_id BIGINT, price DECIMAL(12,2), is_available BOOLEAN")


def menu_history(menu_item: DataFrame, changes: DataFrame, order_item: DataFrame) -> DataFrame:
    """One row per item and longest period in which its name, category, price and availability stay the same.

    ``changes`` are distinct.  They act singly, by time, ``seq`` and id: edits set all values, toggles flip the
    availability, and a delete ends an item that was never sold.  Stored items start with their stored state, whose ``valid_from`` is
    null; an added item starts when it is added and is named by that change in ``added_by``, as its id is not known yet.
    A null ``valid_to`` still lasts.  States that last no time give no row.
    """
    values = ("name", "category_id", "price")
    menu = changes.filter(F.col("entity") == "menu_item")
    named = F.struct(strip(F.col("name")).alias("name"), "category_id", "price")
    sold = (order_item.select("item_id").join(menu.filter("op = 'delete'").select(F.col("target_id").alias("item_id")), "item_id", "left_semi")
            .distinct().withColumn("sold", F.lit(True)))
    stored = menu_item.select("item_id", F.lit("start").alias("op"), F.lit(None).cast("timestamp_ntz").alias("ts"),
                              F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("bigint").alias("change_id"), F.struct(*values).alias("edit"))
    known = menu_item.select("item_id", F.col("is_available").alias("at_first"))
    events = (stored.unionByName(menu.filter(F.col("op").isin("edit", "toggle", "delete")).select(
        F.col("target_id").alias("item_id"), "op", "ts", "seq", "change_id", F.when(F.col("op") == "edit", named).alias("edit")))
        .join(known, "item_id").join(sold, "item_id", "left").filter("op <> 'delete' OR sold IS NULL"))

    in_order = Window.partitionBy("item_id").orderBy(F.asc_nulls_first("ts"), F.asc_nulls_first("seq"), F.asc_nulls_first("change_id"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    flips = F.sum((F.col("op") == "toggle").cast("int")).over(so_far)
    states = (events.withColumn("now", F.last("edit", ignorenulls=True).over(so_far))
              .withColumn("is_available", (flips % 2 == 1) != F.col("at_first"))
              .withColumn("valid_to", F.lead("ts").over(in_order))
              .withColumn("ended", F.bool_or(F.col("op") == "delete").over(so_far))
              .filter("NOT ended AND (ts IS NULL OR NOT ts <=> valid_to)"))
    # Neighbouring states that are equal are one period.
    state = F.struct("now", "is_available")
    periods = (states.withColumn("new", F.coalesce(~state.eqNullSafe(F.lag(state).over(in_order)), F.lit(True)))
               .withColumn("period", F.sum(F.col("new").cast("int")).over(so_far))
               .groupBy("item_id", "period").agg(F.min("ts").alias("valid_from"), F.max_by(F.struct("valid_to"), F.struct("ts", "seq", "change_id")).alias("end"),
                                                 F.any_value("now").alias("now"), F.any_value("is_available").alias("is_available"),
                                                 F.bool_or(F.col("ts").isNull()).alias("from_start"))
               .select("item_id", F.lit(None).cast("bigint").alias("added_by"), F.when(~F.col("from_start"), F.col("valid_from")).alias("valid_from"),
                       F.col("end.valid_to").alias("valid_to"), "now.*", "is_available"))
    added = menu.filter("op = 'add'").select(
        F.lit(None).cast("bigint").alias("item_id"), F.col("change_id").alias("added_by"), F.col("ts").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), strip(F.col("name")).alias("name"), "category_id", "price", F.lit(True).alias("is_available"))
    return conform(periods.unionByName(added), HISTORY)
