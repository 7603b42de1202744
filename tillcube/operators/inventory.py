"""Stock: restock requests checked, added to stock and appended to the log.

Addition commutes, so the order and lateness of restocks do not matter: new
stock is opening stock plus the per-ingredient sum of accepted quantities,
summed map-side before the shuffle (one ingredient may take a large share of
the restocks without a hot task).  Ingredient and supplier lists are master
data of a fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcube import schemas
from tillcube.functions.frames import conform

OUTCOMES = "restock_id BIGINT, ingredient_id BIGINT, outcome STRING, reason STRING"


def checked_restocks(restock_request: DataFrame, ingredient: DataFrame,
                     stock_supplier: DataFrame) -> DataFrame:
    """Distinct restocks (repeats once) with outcome and reason; first failing check wins."""
    reqs = restock_request.dropDuplicates(["restock_id"])
    ing = ingredient.select("ingredient_id", F.lit(True).alias("_ing"))
    sup = stock_supplier.select("supplier_id", F.lit(True).alias("_sup"))
    joined = reqs.join(ing, "ingredient_id", "left").join(sup, "supplier_id", "left")
    reason = (F.when(F.col("qty_added") <= 0, F.lit("bad_quantity"))
              .when(F.col("_ing").isNull(), F.lit("unknown_ingredient"))
              .when(F.col("_sup").isNull(), F.lit("unknown_supplier")))
    return (joined.withColumn("reason", reason)
            .withColumn("outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
            .drop("_ing", "_sup"))


def restock_outcomes(checked: DataFrame) -> DataFrame:
    return conform(checked, OUTCOMES)


def restocked_ingredients(ingredient: DataFrame, checked: DataFrame) -> DataFrame:
    """Ingredients with accepted quantities added to their stock."""
    added = (checked.filter(F.col("outcome") == "accepted").groupBy("ingredient_id")
             .agg(F.sum("qty_added").alias("_added")))
    out = (ingredient.join(added, "ingredient_id", "left")
           .withColumn("stock_qty", F.col("stock_qty") + F.coalesce("_added", F.lit(0))))
    return conform(out, schemas.INGREDIENT)


def restock_log(checked: DataFrame) -> DataFrame:
    """Accepted restocks as restock-log rows."""
    out = checked.filter(F.col("outcome") == "accepted").withColumnRenamed("ts", "restock_date")
    return conform(out, schemas.RESTOCK_LOG)


def restock_history(checked: DataFrame, ingredient: DataFrame, stock_supplier: DataFrame,
                    k: int = 10) -> DataFrame:
    """The k newest accepted restocks with ingredient name, unit and supplier name."""
    top = (restock_log(checked).orderBy(F.desc("restock_date"), F.desc("restock_id")).limit(k))
    out = (top.join(ingredient.select("ingredient_id", F.col("name").alias("ingredient_name"), "unit"),
                    "ingredient_id")
           .join(stock_supplier.select("supplier_id", F.col("name").alias("supplier_name")), "supplier_id"))
    return conform(out.orderBy(F.desc("restock_date"), F.desc("restock_id")),
                   "restock_id BIGINT, ingredient_id BIGINT, supplier_id BIGINT, qty_added DECIMAL(12,2), "
                   "restock_date TIMESTAMP_NTZ, ingredient_name STRING, supplier_name STRING, unit STRING")


def stock_movements(checked: DataFrame, ingredient: DataFrame) -> DataFrame:
    """Opening stock, accepted quantity and closing stock per ingredient and day with restocks.

    Quantities are summed per day within tasks first; the running sum then covers
    one row per day, however many restocks an ingredient has.
    """
    daily = (checked.filter(F.col("outcome") == "accepted")
             .groupBy("ingredient_id", F.col("ts").cast("date").alias("day"))
             .agg(F.coalesce(F.sum("qty_added"), F.lit(0)).alias("restocked")))
    so_far = F.sum("restocked").over(Window.partitionBy("ingredient_id").orderBy("day"))
    out = (daily.withColumn("_so_far", so_far)
           .join(ingredient.withColumnRenamed("name", "ingredient_name"), "ingredient_id")
           .withColumn("closing_stock", F.col("stock_qty") + F.col("_so_far"))
           .withColumn("opening_stock", F.col("closing_stock") - F.col("restocked")))
    return conform(out, "ingredient_id BIGINT, day DATE, ingredient_name STRING, unit STRING, "
                        "opening_stock DECIMAL(18,2), restocked DECIMAL(18,2), closing_stock DECIMAL(18,2)")


def stock_with_flag(ingredient: DataFrame) -> DataFrame:
    out = ingredient.withColumn("is_low", F.col("stock_qty") <= F.col("reorder_level"))
    return conform(out, "ingredient_id BIGINT, name STRING, unit STRING, stock_qty DECIMAL(18,2), "
                        "reorder_level DECIMAL(12,2), is_low BOOLEAN")


# ------------------------------------------------ the same results as DuckDB SQL, for the tests

CHECKED_RESTOCKS_SQL = """
WITH r AS (SELECT DISTINCT ON (restock_id) * FROM restock_request)
SELECT r.*, CASE WHEN r.qty_added <= 0 THEN 'bad_quantity'
                 WHEN r.ingredient_id NOT IN (SELECT ingredient_id FROM ingredient) THEN 'unknown_ingredient'
                 WHEN r.supplier_id IS NULL OR r.supplier_id NOT IN (SELECT supplier_id FROM stock_supplier)
                 THEN 'unknown_supplier' END AS reason
FROM r
"""

RESTOCK_POSTING_SQL = f"""
SELECT restock_id, ingredient_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason
FROM ({CHECKED_RESTOCKS_SQL})
"""

RESTOCK_HISTORY_SQL = f"""
SELECT c.restock_id, c.ingredient_id, c.supplier_id, c.qty_added, c.ts AS restock_date,
       i.name AS ingredient_name, s.name AS supplier_name, i.unit
FROM ({CHECKED_RESTOCKS_SQL}) c JOIN ingredient i ON i.ingredient_id = c.ingredient_id
JOIN stock_supplier s ON s.supplier_id = c.supplier_id
WHERE c.reason IS NULL ORDER BY c.ts DESC, c.restock_id DESC LIMIT 10
"""

RESTOCKED_INGREDIENTS_SQL = f"""
SELECT i.ingredient_id, i.name, i.unit,
       CAST(i.stock_qty + coalesce((SELECT sum(qty_added) FROM ({CHECKED_RESTOCKS_SQL}) c
                                    WHERE c.reason IS NULL AND c.ingredient_id = i.ingredient_id), 0)
            AS DECIMAL(18,2)) AS stock_qty,
       i.reorder_level
FROM ingredient i
"""

STOCK_MOVEMENTS_SQL = f"""
WITH d AS (SELECT ingredient_id, CAST(ts AS DATE) AS day, sum(qty_added) AS restocked
           FROM ({CHECKED_RESTOCKS_SQL}) c WHERE reason IS NULL GROUP BY 1, 2)
SELECT d.ingredient_id, d.day, i.name AS ingredient_name, i.unit,
       CAST(i.stock_qty + coalesce((SELECT sum(e.restocked) FROM d e WHERE e.ingredient_id = d.ingredient_id
                                    AND e.day < d.day), 0) AS DECIMAL(18,2)) AS opening_stock,
       CAST(d.restocked AS DECIMAL(18,2)) AS restocked,
       CAST(i.stock_qty + (SELECT sum(e.restocked) FROM d e WHERE e.ingredient_id = d.ingredient_id
                           AND e.day <= d.day) AS DECIMAL(18,2)) AS closing_stock
FROM d JOIN ingredient i ON i.ingredient_id = d.ingredient_id
"""

STREAM_STOCK_SQL = f"""
SELECT ingredient_id, name, unit, stock_qty, reorder_level, stock_qty <= reorder_level AS is_low
FROM ({RESTOCKED_INGREDIENTS_SQL})
"""
