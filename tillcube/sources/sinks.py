"""Writing tables and snapshots so readers never see a partial result.

A job writes every output table of one run under its own folder and writes a
``_committed`` marker last.  Readers open only committed folders, so a run that
stops part-way is invisible; rerunning it on the same inputs rewrites the same
folder with the same content.  Paths are never written while being read.  The
warehouse, which readers use while it is loaded again, keeps each load in a folder
of its own and a list of finished loads.  An update of single days adds a layer to the
sales fact: readers take every day from the newest layer that holds it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcube import schemas

MARKER = "_committed"
VERSIONS = "_versions"
VERSION_COLUMNS = "number INT, version STRING, layers ARRAY<STRUCT<path: STRING, days: ARRAY<INT>>>"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_tables(outputs: dict[str, DataFrame], folder: str, partition_by: dict[str, list[str]] | None = None,
                 threads: int = 4) -> None:
    """Write several independent tables under ``folder`` as concurrent Spark jobs.

    Each small output is a job whose cost is mostly scheduling; submitting them
    from a few threads lets the scheduler overlap them on the cluster.
    """
    partition_by = partition_by or {}
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(outputs)))) as pool:
        futures = [pool.submit(write_table, df, f"{folder}/{name}", partition_by.get(name))
                   for name, df in outputs.items()]
        for f in futures:
            f.result()


def read_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a table this package wrote, with its registered schema when it has one."""
    reader = spark.read
    if name in schemas.ALL:
        reader = reader.schema(schemas.ALL[name])
    return reader.parquet(path)


def commit(spark: SparkSession, folder: str, tables: list[str]) -> None:
    """Mark ``folder`` complete; call after every table in it is written."""
    marker = spark.createDataFrame([(t,) for t in tables], "table STRING")
    marker.coalesce(1).write.mode("overwrite").json(f"{folder}/{MARKER}")


def current_version(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Number and path of the newest finished version of the tables in ``folder``; ``(0, None)`` without one."""
    try:
        newest = (spark.read.schema("number INT, version STRING").json(f"{folder}/{VERSIONS}")
                  .agg(F.max(F.struct("number", "version"))).first()[0])
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        newest = None
    return (newest["number"], f"{folder}/{newest['version']}") if newest else (0, None)


def write_version(spark: SparkSession, folder: str, write: Callable[[str], object],
                  layers: list | None = None, days: list[int] | None = None) -> str:
    """Let ``write`` fill a fresh folder below ``folder``, then make that the current version.

    A version that renews only some ``days`` of the sales fact continues the ``layers`` of an
    earlier one.  The switch adds one small file and rewrites none, so readers find the old version
    or the new one at any moment, and a run that stops part-way changes nothing.
    """
    version = f"version-{uuid.uuid4().hex[:12]}"
    write(f"{folder}/{version}")
    if days:
        layers = [*layers, (f"{version}/fact_sales", days)]
    number = current_version(spark, folder)[0] + 1
    row = spark.createDataFrame([(number, version, layers)], VERSION_COLUMNS)
    row.coalesce(1).write.mode("append").json(f"{folder}/{VERSIONS}")
    return f"{folder}/{version}"


def open_version(spark: SparkSession, folder: str) -> str:
    """The path of the current version in ``folder``; an error if no run ever finished there."""
    path = current_version(spark, folder)[1]
    if path is None:
        raise ValueError(f"no committed warehouse in {folder}")
    return path


def fact_layers(spark: SparkSession, version: str) -> list[tuple[str, list[int] | None]]:
    """Where the sales fact of a warehouse version lies, oldest first: ``(path below the warehouse, days)``.

    The first layer holds all days of the last full load, later ones the days they replace.
    """
    folder, name = version.rsplit("/", 1)
    row = (spark.read.schema(VERSION_COLUMNS).json(f"{folder}/{VERSIONS}")
           .filter(F.col("version") == name).select("layers").first())
    if row is None or row["layers"] is None:
        return [(f"{name}/fact_sales", None)]
    return [(layer["path"], layer["days"]) for layer in row["layers"]]


def read_facts(spark: SparkSession, version: str) -> DataFrame:
    """The sales fact of a warehouse version, each day from the newest layer that holds it.

    Lists of days are bounded by the calendar.
    """
    folder = version.rsplit("/", 1)[0]
    replaced: set[int] = set()
    parts = []
    for path, days in reversed(fact_layers(spark, version)):
        if days is None or set(days) - replaced:
            layer = read_table(spark, f"{folder}/{path}", "fact_sales")
            parts.append(layer.filter(~F.col("time_id").isin(*sorted(replaced))) if replaced else layer)
        replaced |= set(days or ())
    return reduce(DataFrame.unionByName, parts)


def stager(spark: SparkSession, folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """A ``stage(df, name)`` that writes ``df`` under ``folder`` and reads it back.

    Used for intermediate results several outputs share, so they are computed
    once and their lineage is cut.
    """
    def stage(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/_stage/{name}"
        write_table(df, path)
        return spark.read.parquet(path)
    return stage


def write_lines(df: DataFrame, path: str, column: str, order: list, parts: str) -> None:
    """Write one text column as the single file ``path``, in ``order``, by way of the folder ``parts``."""
    (df.repartition(1).sortWithinPartitions(*order).select(F.col(column))
     .write.mode("overwrite").text(parts))
    spark = df.sparkSession
    conf, hadoop = spark._jsc.hadoopConfiguration(), spark._jvm.org.apache.hadoop.fs
    written, target = hadoop.Path(f"{parts}/part-*"), hadoop.Path(path)
    source = written.getFileSystem(conf)
    hadoop.FileUtil.copy(source, source.globStatus(written)[0].getPath(), target.getFileSystem(conf), target,
                         False, True, conf)


# ----------------------------------------------------------------- tables as a run leaves them

STATE = "_tables"


def save_state(spark: SparkSession, folder: str, paths: dict[str, list[str]]) -> None:
    """Record which files hold each table after a run; written last, so it is also the run's commit."""
    rows = [(name, path) for name, places in paths.items() for path in places]
    spark.createDataFrame(rows, "name STRING, path STRING").coalesce(1).write.mode("overwrite").json(f"{folder}/{STATE}")


def saved_state(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The files of each table after the run that wrote ``folder``; an error if it never finished."""
    paths: dict[str, list[str]] = {}
    for row in spark.read.schema("name STRING, path STRING").json(f"{folder}/{STATE}").collect():
        paths.setdefault(row["name"], []).append(row["path"])
    if not paths:
        raise ValueError(f"no finished run in {folder}")
    return paths


def read_state(spark: SparkSession, paths: dict[str, list[str]]) -> dict[str, DataFrame]:
    return {name: spark.read.schema(schemas.ALL[name]).parquet(*places) for name, places in paths.items()}
