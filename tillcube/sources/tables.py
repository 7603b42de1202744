"""Scans of the operational exports and the warehouse (parquet, CSV or JDBC).

Every scan applies the table's fixed schema.  Nothing is read until an action
runs, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcube import schemas


class Tables:
    """Lazily opened tables under one root folder, one ``<name>.parquet`` each.

    ``Tables(spark, root).order_item`` returns the scan; repeated access returns
    the same DataFrame object so plans that read a table twice share the scan.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})
        self._open: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def replaced(self, **tables: DataFrame) -> "Tables":
        """The same tables with some replaced by other DataFrames (e.g. new snapshots)."""
        other = Tables(self.spark, self.root, self.fmt, self.options)
        other._open = {**self._open, **tables}
        return other

    def read(self, name: str) -> DataFrame:
        if name not in self._open:
            self._open[name] = read_table(self.spark, self.path(name), name, self.fmt, self.options)
        return self._open[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL:
            raise AttributeError(name)
        return self.read(name)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Scan one table at ``path`` with the fixed schema registered for ``name``."""
    reader = spark.read.schema(schemas.ALL[name])
    if fmt == "csv":
        reader = reader.option("header", "true").option("escape", '"').option("mode", "FAILFAST")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(path)


def read_jdbc(spark: SparkSession, url: str, name: str, partition_column: str | None = None,
              lower: int = 0, upper: int = 0, partitions: int = 1,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read one table of a live database, split into ``partitions`` range reads on
    ``partition_column`` so a large table is fetched by many tasks in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    reader = reader.option("customSchema", schemas.ALL[name])
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column and partitions > 1:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    return reader.load()


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet",
                names: list[str] | None = None) -> dict[str, DataFrame]:
    """Open every table of ``names`` (default: all operational tables) under ``root``."""
    bundle = Tables(spark, root, fmt)
    return {n: bundle.read(n) for n in (names or list(schemas.OPERATIONAL))}
