"""Streaming sources and exactly-once sinks shared by the live jobs.

A feed is a folder of parquet files named ``<table>*.parquet``; new files are
new rows.  Sinks and checkpoints belong outside the feed folder.  Sinks run in ``foreachBatch`` and write each micro-batch's output to
``<folder>/batch=<id>`` with overwrite, so a batch replayed after a failure
rewrites the same files instead of adding them twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcube import schemas

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_feed(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A streaming scan of the ``name`` files in ``folder``, with the table's fixed schema."""
    reader = (spark.readStream.schema(schemas.ALL[name])
              .option("pathGlobFilter", f"{name}*.parquet"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def write_batch(df: DataFrame, folder: str, batch_id: int, split_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows; a replay of the batch overwrites them."""
    df.write.mode("overwrite").partitionBy(*split_by).parquet(f"{folder}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    """Everything the sink wrote so far (empty with the schema when nothing was)."""
    try:
        written = spark.read.schema(ddl).parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)
    return written.select(*schemas.column_names(ddl))


def run(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
        available_now: bool = True, name: str | None = None,
        state_partitions: int | None = None, state_on_disk: bool = False) -> StreamingQuery:
    """Start a micro-batch query that hands each batch to ``on_batch``.

    Progress (offsets and operator state) lives in ``checkpoint``; restarting
    with the same checkpoint resumes where the last committed batch ended.  With
    ``available_now`` the query processes what is there and stops.

    Stateful operators keep ``state_partitions`` partitions of state (default:
    the cluster's total cores).  Spark fixes the number when the query first
    starts and keeps it in the checkpoint.  ``state_on_disk`` keeps the state in RocksDB rather than
    in memory, which keyed maps need.  The session's own settings are
    restored as soon as the query has started.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    settings = {"spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism)}
    if state_on_disk:
        settings[STATE_STORE] = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
