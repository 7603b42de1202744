"""Orders stored for look-ups: a request for a few orders opens a few files.

Each table is split and sorted by its key, so a key lies in exactly one file; a small
table lists the first and last key of every file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcube import schemas
from tillcube.functions.frames import work_dir
from tillcube.operators import operations
from tillcube.sources.sinks import open_version, read_table, write_table, write_tables, write_version
from tillcube.sources.tables import Tables

KEYS = {"order_header": "order_id", "order_item": "order_id", "payment": "order_id", "patron": "customer_id"}


def order_archive(spark: SparkSession, root: str, out_dir: str | None = None, files: int | None = None) -> DataFrame:
    """Store orders, lines, payments and customers by key; return each file's first and last key and its rows.

    ``files`` sets the number of files a table is split into; by default it follows from the
    session's partition size.  A new archive below the same ``out_dir`` replaces the
    old one for readers once it is complete.
    """
    t = Tables(spark, root)

    def write(version: str) -> None:
        by_key = {name: (t.read(name).repartitionByRange(files, key) if files else t.read(name).repartitionByRange(key))
                  .sortWithinPartitions(key) for name, key in KEYS.items()}
        write_tables({**by_key, "menu_item": t.menu_item}, version)
        ranges = [read_table(spark, f"{version}/{name}", name)
                  .groupBy(F.lit(name).alias("table_name"), F.col("_metadata.file_name").alias("file_name"))
                  .agg(F.min(key).alias("first_key"), F.max(key).alias("last_key"), F.count(F.lit(1)).alias("rows"))
                  for name, key in KEYS.items()]
        write_table(reduce(DataFrame.unionByName, ranges).coalesce(1), f"{version}/files")

    return spark.read.parquet(f"{write_version(spark, work_dir(spark, out_dir, 'archive'), write)}/files")


def rows_with(spark: SparkSession, version: str, name: str, keys: list[int]) -> DataFrame:
    """Rows of an archived table with one of ``keys``, from the files that can hold them."""
    near = F.exists(F.array(*map(F.lit, keys)).cast("array<bigint>"), lambda k: k.between(F.col("first_key"), F.col("last_key")))
    found = [r[0] for r in spark.read.parquet(f"{version}/files").filter((F.col("table_name") == name) & near)
             .select("file_name").collect()]  # at most one file for each key
    if not found:
        return spark.createDataFrame([], schemas.ALL[name])
    rows = spark.read.schema(schemas.ALL[name]).parquet(*[f"{version}/{name}/{file}" for file in found])
    return rows.filter(F.col(KEYS[name]).isin(*keys))


def archived_orders(spark: SparkSession, archive: str, order_ids: list[int]) -> DataFrame:
    """The documents of a few orders, as :func:`~tillcube.operators.operations.order_documents` gives them.

    ``archive`` is a folder that :func:`order_archive` wrote.  For very many orders use
    ``order_document_export``, which reads the tables as a whole.
    """
    version = open_version(spark, archive)
    header, lines, payment = (rows_with(spark, version, name, order_ids) for name in ("order_header", "order_item", "payment"))
    customers = [r[0] for r in header.filter("customer_id IS NOT NULL").select("customer_id").distinct().collect()]
    return operations.order_documents(
        header, lines, read_table(spark, f"{version}/menu_item", "menu_item"), payment,
        rows_with(spark, version, "patron", customers), spark.createDataFrame([(i,) for i in order_ids], "order_id BIGINT"))
