"""DataFrame helpers shared by the operators: typed projection, distributed
row numbering, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcube import schemas

# monotonically_increasing_id() keeps the row's position within its partition
# in the low 33 bits and the partition index above them.
_POSITION_BITS = 33


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Project ``df`` onto the columns of ``ddl``, in order, cast to their types."""
    fields = schemas.struct(ddl).fields
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Only a single-machine session (``local`` master) without the setting gets a
    fresh folder of its own; on a cluster the setting is required, since a
    machine-local folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir`` if given, else a fresh folder under the shared checkpoint folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/tillcube/{name}-{uuid.uuid4().hex[:12]}"


def number_rows(df: DataFrame, order: list[Column], name: str = "no",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` without funnelling rows through one task.

    ``order`` must end on a unique key.  Rows are range-partitioned on the full
    order (so even a hot leading key value spreads over many tasks), sorted
    within partitions and tagged with their position; the tagged frame is
    checkpointed so the positions are stable, and each partition's offset is the
    number of rows in the partitions before it.  Rows come out in ``order``.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # Without an explicit count, adaptive execution may merge small neighbouring
    # ranges; merged ranges stay contiguous, so positions remain in order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = (ranged.sortWithinPartitions(*order)
              .withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = (tagged.withColumn("_part", F.shiftright("_rid", _POSITION_BITS))
              .withColumn("_pos", F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    # One row per partition: a bounded table, safe to broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    numbered = tagged.join(F.broadcast(offsets.select("_part", "_off")), "_part")
    return (numbered.withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast("bigint"))
            .drop("_rid", "_part", "_pos", "_off")
            .sortWithinPartitions(name))


def number_small(df: DataFrame, order: list[Column], name: str = "no") -> DataFrame:
    """Row numbers for a table of a fixed, small size (master data), in one task."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
