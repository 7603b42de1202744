"""The order joins behind the sales fact: every task joins a bounded number of lines, and copies count once."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tillcube import schemas
from tillcube.functions.frames import conform
from tillcube.operators import warehouse

ORDERS = 2000


def _tables(spark):
    """Made-up orders of three lines each, every fifth line exported twice."""
    orders = spark.range(ORDERS).withColumnRenamed("id", "order_id")
    lines = orders.select((F.col("order_id") * 3).alias("first"), "order_id", F.explode(F.sequence(F.lit(0), F.lit(2))).alias("item_id"))
    lines = lines.withColumn("order_item_id", F.col("first") + F.col("item_id"))
    found = {"order_item": lines.unionByName(lines.filter("order_item_id % 5 = 0")).withColumns({"quantity": F.lit(2), "unit_price": F.lit(10)}),
             "order_header": orders.withColumns({"customer_id": F.lit(None), "order_date": F.lit("2025-01-04 12:00:00"), "total_amount": F.lit(60),
                                                 "status": F.lit("completed")}),
             "payment": orders.withColumns({"payment_id": F.col("order_id"), "method": F.lit("cash"), "amount_paid": F.lit(60)}),
             "menu_item": spark.range(3).select(F.col("id").alias("item_id"), F.lit("Rice").alias("name"), F.lit(1).alias("category_id"),
                                                F.lit(10).alias("price"), F.lit(True).alias("is_available"))}
    return SimpleNamespace(**{name: conform(df, schemas.ALL[name]) for name, df in found.items()})


def test_longer_histories_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "LINES_PER_TASK", 100, raising=False)
    tasks = warehouse.build_facts(_tables(spark)).groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum("quantity_sold")).collect()
    assert sum(t[1] for t in tasks) == 3 * ORDERS
    assert sum(t[2] for t in tasks) == 6 * ORDERS
    assert max(t[1] for t in tasks) < 250


def test_long_histories_broadcast_no_orders_or_payments(spark, monkeypatch, capsys):
    monkeypatch.setattr(warehouse, "LINES_PER_TASK", 100)
    facts = warehouse.build_facts(_tables(spark)).groupBy("item_name").agg(F.sum("quantity_sold"))
    assert facts.collect() == [("Rice", 6 * ORDERS)]
    facts.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [order_id#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


@pytest.mark.parametrize("millions, parts", [(1, None), (150, 150), (228, 200), (800, 200), (2000, 500)])
def test_partitions_stay_few_enough_to_write_directly(spark, millions, parts):
    assert warehouse.join_parts(spark.range(1), millions * 1_000_000) == parts
