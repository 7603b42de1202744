"""Live figures kept current as requests arrive (Structured Streaming).

* ``stream_daily_kpis``: completed orders per day, net of cancellations.  Orders and
  cancels that arrived are kept in a table clustered by order id, where each batch
  looks up only the ids it names.  So a cancel arriving at any time (before or after its
  order) takes it back once, and the stream itself keeps no state.
  Each batch's changes are merged into a versioned per-day totals table.
* ``stream_stock``: stock per ingredient from restocks; repeats are dropped by a
  streaming ``dropDuplicates`` and each batch's accepted quantities are added.
* ``stream_order_outcomes``: order requests validated and priced once per id.

Every query runs micro-batches into an idempotent ``foreachBatch`` sink and
equals its batch twin on the same rows, whatever the arrival order.  With
``available_now=False`` it keeps running: its query is returned at once, and the
``live_`` functions read its newest figures from its output folder at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcube import schemas
from tillcube.functions.frames import conform, work_dir
from tillcube.operators import inventory as I
from tillcube.operators import orders as O
from tillcube.sources.tables import Tables
from tillcube.streaming.feeds import read_batches, read_feed, run, write_batch

DAY_DELTAS = "day DATE, d_orders BIGINT, d_cents BIGINT"
DAILY = "day DATE, completed_orders BIGINT, net_revenue DECIMAL(18,2)"


# Orders and cancels as they arrive; ids of one block lie in the same files.
ARRIVED = "order_id BIGINT, day DATE, total_c BIGINT, is_cancel BOOLEAN"
BLOCK_IDS = 1 << 20


def arrivals(orders: DataFrame, cancels: DataFrame) -> DataFrame:
    """Completed orders and cancels as one stream."""
    done = orders.filter(F.col("status") == "completed").select(
        "order_id", F.to_date("order_date").alias("day"),
        (F.col("total_amount") * 100).cast("bigint").alias("total_c"), F.lit(False).alias("is_cancel"))
    return conform(done, ARRIVED).unionByName(conform(cancels.select("order_id", F.lit(None).alias("day"), F.lit(None).alias("total_c"),
                                                                     F.lit(True).alias("is_cancel")), ARRIVED))


def day_changes(arrived: DataFrame, batch_id: int) -> DataFrame:
    """What batch ``batch_id`` of all that ``arrived`` changes on each day.

    An order counts from its arrival until a cancel names it, so per order named in the batch
    the count after the batch less that before it is the change.
    """
    new = arrived.filter(F.col("batch") == batch_id)
    blocks = [r[0] for r in new.select("block").distinct().collect()]
    old = (arrived.filter((F.col("batch") < batch_id) & F.col("block").isin(blocks))
           .join(new.select("order_id").distinct(), "order_id", "left_semi"))
    is_old = F.col("batch") < batch_id
    orders = new.unionByName(old).groupBy("order_id").agg(
        F.max("day").alias("day"), F.max("total_c").alias("total_c"),
        *[(F.bool_or(~F.col("is_cancel") & seen) & ~F.bool_or(F.col("is_cancel") & seen)).cast("bigint").alias(name)
          for name, seen in (("before", is_old), ("after", F.lit(True)))])
    change = F.col("after") - F.col("before")
    return conform(orders.filter(change != 0).select("day", change.alias("d_orders"), (change * F.col("total_c")).alias("d_cents")), DAY_DELTAS)


TOTALS = "day DATE, d_orders BIGINT, d_cents BIGINT"


def merge_totals(previous: DataFrame, deltas: DataFrame) -> DataFrame:
    """Running per-day totals after one more batch of deltas (one row per day)."""
    return conform(previous.unionByName(deltas).groupBy("day")
                   .agg(F.sum("d_orders").alias("d_orders"), F.sum("d_cents").alias("d_cents")), TOTALS)


def daily_totals(totals: DataFrame, least: int = 1) -> DataFrame:
    """Days with at least ``least`` completed orders left, with count and net total."""
    out = (totals.filter(F.col("d_orders") >= least)
           .withColumnRenamed("d_orders", "completed_orders")
           .withColumn("net_revenue", (F.col("d_cents").cast("decimal(20,0)") / 100)))
    return conform(out, DAILY)


def latest_totals(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The newest version of the running totals (older than batch ``before``, if
    given); empty before the first batch."""
    versions = read_batches(spark, folder, TOTALS + ", batch BIGINT")
    if before is not None:
        versions = versions.filter(F.col("batch") < before)
    newest = versions.agg(F.max("batch")).scalar()
    return conform(versions.filter(F.col("batch") == newest), TOTALS)


def stream_daily_kpis(spark: SparkSession, feed: str, out_dir: str | None = None, max_files: int | None = None,
                      available_now: bool = True) -> DataFrame | StreamingQuery:
    """Run the live daily figures over the ``order_header`` and ``cancel_request``
    files in ``feed``; return the per-day totals so far."""
    out = work_dir(spark, out_dir, "stream-daily")
    stream = arrivals(read_feed(spark, feed, "order_header", max_files),
                      read_feed(spark, feed, "cancel_request", max_files))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Version n of the totals is version n-1 plus this batch's changes: a
        # batch costs its own size, the blocks it names and one row per day, and a replayed batch
        # rewrites the same version.
        write_batch(batch.withColumn("block", F.floor(F.col("order_id") / BLOCK_IDS)), f"{out}/arrived", batch_id, split_by=("block",))
        changes = day_changes(read_batches(spark, f"{out}/arrived", ARRIVED + ", block BIGINT, batch BIGINT"), batch_id)
        write_batch(changes.groupBy("day").agg(F.sum("d_orders").alias("d_orders"), F.sum("d_cents").alias("d_cents")), f"{out}/deltas", batch_id)
        changes = read_batches(spark, f"{out}/deltas/batch={batch_id}", DAY_DELTAS)
        totals = merge_totals(latest_totals(spark, f"{out}/totals", before=batch_id), changes)
        write_batch(totals, f"{out}/totals", batch_id)
        current = read_batches(spark, f"{out}/totals/batch={batch_id}", TOTALS)
        # A day whose last order was cancelled is an update too, to zero.
        write_batch(daily_totals(current.join(changes, "day", "left_semi"), least=0), f"{out}/updates", batch_id)

    query = run(stream, on_batch, f"{out}/_checkpoint", available_now)
    if not available_now:
        return query
    query.awaitTermination()
    return live_daily_kpis(spark, out)


def live_daily_kpis(spark: SparkSession, out: str) -> DataFrame:
    """Orders and net total per day, as the stream that writes to ``out`` has them now."""
    return daily_totals(latest_totals(spark, f"{out}/totals")).orderBy("day")


ACCEPTED = "restock_id BIGINT, ingredient_id BIGINT, qty_added DECIMAL(12,2)"


def stream_stock(spark: SparkSession, feed: str, out_dir: str | None = None,
                 max_files: int | None = None, available_now: bool = True,
                 root: str | None = None) -> DataFrame | StreamingQuery:
    """Run live stock over the ``restock_request`` files in ``feed`` against the
    ingredient and supplier tables under ``root`` (default: ``feed``)."""
    out = work_dir(spark, out_dir, "stream-stock")
    t = Tables(spark, root or feed)
    restocks = read_feed(spark, feed, "restock_request", max_files).dropDuplicates(["restock_id"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Written once, so the stateful part of the batch runs once for both outputs.
        write_batch(batch, f"{out}/restocks", batch_id)
        batch = read_batches(spark, f"{out}/restocks/batch={batch_id}", schemas.RESTOCK_REQUEST)
        checked = I.checked_restocks(batch, t.ingredient, t.stock_supplier)
        write_batch(conform(checked.filter("outcome = 'accepted'"), ACCEPTED), f"{out}/accepted", batch_id)
        write_batch(checked.filter("outcome = 'rejected'"), f"{out}/rejects", batch_id)

    query = run(restocks, on_batch, f"{out}/_checkpoint", available_now)
    if not available_now:
        return query
    query.awaitTermination()
    return live_stock(spark, out, t.ingredient)


def live_stock(spark: SparkSession, out: str, ingredient: DataFrame) -> DataFrame:
    """Stock of every ingredient, as the stream that writes to ``out`` has it now."""
    added = read_batches(spark, f"{out}/accepted", ACCEPTED).groupBy("ingredient_id").agg(
        F.sum("qty_added").alias("_added"))
    stock = (ingredient.join(added, "ingredient_id", "left")
             .withColumn("stock_qty", F.col("stock_qty") + F.coalesce("_added", F.lit(0))))
    return I.stock_with_flag(stock)


OUTCOMES = "order_id BIGINT, outcome STRING, reason STRING, subtotal DECIMAL(18,2)"


def request_outcomes(batch: DataFrame, menu_item: DataFrame) -> DataFrame:
    """Validation, then pricing, of a set of distinct requests."""
    checked = O.checked_requests(batch, distinct=False)
    early = conform(checked.filter(F.col("outcome") == "rejected")
                    .withColumn("subtotal", F.lit(None)), OUTCOMES)
    priced = conform(O.priced_requests(checked, menu_item), OUTCOMES)
    return early.unionByName(priced)


def stream_order_outcomes(spark: SparkSession, feed: str, out_dir: str | None = None,
                          max_files: int | None = None, available_now: bool = True,
                          root: str | None = None) -> DataFrame | StreamingQuery:
    """Validate and price the ``order_request`` files in ``feed`` once per order id."""
    out = work_dir(spark, out_dir, "stream-outcomes")
    menu = Tables(spark, root or feed).menu_item
    requests = read_feed(spark, feed, "order_request", max_files).dropDuplicates(["order_id"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/requests", batch_id)
        batch = read_batches(spark, f"{out}/requests/batch={batch_id}", schemas.ORDER_REQUEST)
        write_batch(request_outcomes(batch, menu), f"{out}/outcomes", batch_id)
        outcomes = read_batches(spark, f"{out}/outcomes/batch={batch_id}", OUTCOMES)
        write_batch(outcomes.filter("outcome = 'rejected'"), f"{out}/rejects", batch_id)

    query = run(requests, on_batch, f"{out}/_checkpoint", available_now)
    if not available_now:
        return query
    query.awaitTermination()
    return live_order_outcomes(spark, out)


def live_order_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """Outcomes of all requests that the stream that writes to ``out`` has seen."""
    return read_batches(spark, f"{out}/outcomes", OUTCOMES)


# ------------------------------------------------ the same results as DuckDB SQL, for the tests

STREAM_DAILY_KPIS_SQL = """
SELECT CAST(order_date AS DATE) AS day, count(*) AS completed_orders,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS net_revenue
FROM order_header
WHERE status = 'completed' AND order_id NOT IN (SELECT order_id FROM cancel_request)
GROUP BY 1 ORDER BY 1
"""
