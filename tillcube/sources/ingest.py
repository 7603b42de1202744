"""Ingestion of raw operational exports: fixed schemas, exact repeats dropped,
rows with broken references quarantined, counts per table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcube.functions.frames import conform

# References checked on ingestion: (column, referenced table, its key, reason).
REFERENCES = {
    "category": [],
    "menu_item": [("category_id", "category", "category_id", "unknown_category")],
    "patron": [],
    "order_header": [("customer_id", "patron", "customer_id", "unknown_customer")],
    "order_item": [("order_id", "order_header", "order_id", "unknown_order"),
                   ("item_id", "menu_item", "item_id", "unknown_item")],
    "payment": [("order_id", "order_header", "order_id", "unknown_order")],
}

COUNTS = ("table_name STRING, rows_read BIGINT, rows_kept BIGINT, rows_repeated BIGINT, "
          "rows_quarantined BIGINT")


def checked_rows(tables, name: str) -> DataFrame:
    """Distinct rows of one table with ``_reason``: the first broken reference, or NULL.

    A NULL reference is not broken.  Referenced keys are deduplicated before
    the join so each row matches at most once.
    """
    rows = tables.read(name).dropDuplicates()
    reason = F.lit(None).cast("string")
    for i, (col, ref, key, why) in enumerate(REFERENCES[name]):
        keys = tables.read(ref).select(F.col(key).alias(col)).distinct().withColumn(f"_hit{i}", F.lit(True))
        rows = rows.join(keys, col, "left")
    for i, (col, _ref, _key, why) in reversed(list(enumerate(REFERENCES[name]))):
        reason = F.when(F.col(col).isNotNull() & F.col(f"_hit{i}").isNull(), F.lit(why)).otherwise(reason)
    hits = [f"_hit{i}" for i in range(len(REFERENCES[name]))]
    return rows.withColumn("_reason", reason).drop(*hits)


def table_counts(raw: DataFrame, checked: DataFrame, name: str) -> DataFrame:
    kept = checked.agg(F.count(F.lit(1)).alias("_distinct"),
                       F.count_if(F.col("_reason").isNotNull()).alias("rows_quarantined"))
    out = (kept.withColumn("rows_read", raw.agg(F.count(F.lit(1))).scalar())
           .withColumn("table_name", F.lit(name))
           .withColumn("rows_repeated", F.col("rows_read") - F.col("_distinct"))
           .withColumn("rows_kept", F.col("_distinct") - F.col("rows_quarantined")))
    return conform(out, COUNTS)


def quarantine_rows(checked: DataFrame, name: str) -> DataFrame:
    """Quarantined rows of any table in one shape: table, reason and the row as JSON."""
    bad = checked.filter(F.col("_reason").isNotNull())
    return bad.select(F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
                      F.to_json(F.struct(*[c for c in checked.columns if c != "_reason"])).alias("row"))


# ------------------------------------------------ the same results as DuckDB SQL, for the tests

def _ingest_table_sql(name: str) -> str:
    checks = REFERENCES[name]
    broken = " OR ".join(
        f"(d.{col} IS NOT NULL AND d.{col} NOT IN (SELECT {key} FROM {ref}))"
        for col, ref, key, _ in checks) or "false"
    return f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read,
       count(*) FILTER (WHERE NOT ({broken})) AS rows_kept,
       (SELECT count(*) FROM {name}) - count(*) AS rows_repeated,
       count(*) FILTER (WHERE {broken}) AS rows_quarantined
FROM (SELECT DISTINCT * FROM {name}) d
"""


OPERATIONAL_INGEST_SQL = "\nUNION ALL\n".join(_ingest_table_sql(n) for n in REFERENCES)
