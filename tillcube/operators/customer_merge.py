"""Customers who were registered more than once, brought together under one id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcube import schemas
from tillcube.functions.frames import conform
from tillcube.rules import NO_CONTACT, WALK_IN_NAME

MERGED = "customer_id BIGINT, kept_id BIGINT, loyalty_points BIGINT, total_spent DECIMAL(18,2)"


def comparable(text: Column, placeholder: str) -> Column:
    """``text`` in lower case with single inner spaces and no outer ones; null if it says nothing about a person."""
    plain = F.btrim(F.regexp_replace(F.lower(text), "[ \t\r\n]+", " "))
    return F.when((plain != "") & (plain != placeholder.lower()), plain)


def merged_customers(patron: DataFrame) -> DataFrame:
    """Per customer, the smallest id of the same person, and that person's points and spend.

    Rows are one person if name and contact agree.  Without a name or a contact a row is a person of its own; it
    takes no part in the grouping, so the many walk-ins never meet under one key.
    """
    named = patron.select("customer_id", "loyalty_points", F.col("total_spent").cast("decimal(18,2)").alias("total_spent"),
                          comparable(F.col("name"), WALK_IN_NAME).alias("who"), comparable(F.col("contact"), NO_CONTACT).alias("where"))
    known = F.col("who").isNotNull() & F.col("where").isNotNull()
    people = named.filter(known).groupBy("who", "where").agg(
        F.min("customer_id").alias("kept_id"), F.sum("loyalty_points").alias("loyalty_points"), F.sum("total_spent").alias("total_spent"))
    found = named.filter(known).select("customer_id", "who", "where").join(people, ["who", "where"])
    return conform(found, MERGED).unionByName(conform(named.filter(~known).withColumn("kept_id", F.col("customer_id")), MERGED))


def merged_tables(patron: DataFrame, order_header: DataFrame, merged: DataFrame) -> dict[str, DataFrame]:
    """Customers with one row per person, orders under the kept ids, and each id that was given up with the one that replaces it."""
    given_up = merged.filter("customer_id <> kept_id").select("customer_id", "kept_id")
    balances = merged.filter("customer_id = kept_id").drop("kept_id")
    people = patron.drop("loyalty_points", "total_spent").join(balances, "customer_id")
    orders = order_header.join(given_up, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_id", "customer_id"))
    return {"patron": conform(people, schemas.PATRON), "order_header": conform(orders, schemas.ORDER_HEADER), "replaced_customer": given_up}
