"""Closing many business days in one job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcube.functions.frames import work_dir
from tillcube.operators import days
from tillcube.operators import inventory as I
from tillcube.operators.changes import request_ids
from tillcube.plans.state import FEEDS, appended, open_state
from tillcube.sources.sinks import save_state, stager, write_table, write_tables
from tillcube.sources.tables import Tables


def business_days(spark: SparkSession, root: str, last_day: dt.date | str | None = None, out_dir: str | None = None,
                  after: str | None = None) -> DataFrame:
    """Close every day up to ``last_day`` (default: the newest) and report its orders, sales, points and stock alerts.

    ``after`` is the folder of an earlier close, of one day or many: this one continues from
    the tables it left and skips every request it applied, with the same results as one
    run over all days.  The list of each table's files is written last, so a run that stops part-way
    leaves nothing that a later one would continue from.
    """
    folder = work_dir(spark, out_dir, "business-days")
    stage = stager(spark, folder)
    start = Tables(spark, root)
    t, paths = open_state(spark, root, after)
    limit = F.lit(True) if last_day is None else F.col("day") <= F.lit(str(last_day)).cast("date")
    feeds = {name: stage(days.dated(t.read(name).dropDuplicates([key])).filter(limit), name) for name, key in FEEDS.items()}
    restocks = stage(I.checked_restocks(feeds["restock_request"], t.ingredient, t.stock_supplier), "restocks")
    closed = days.close_days(feeds, {name: start.read(name) for name in FEEDS}, t, restocks, stage)
    write_tables({**closed.tables, **closed.appended, "applied_request": request_ids(feeds)}, folder)
    write_table(closed.report.coalesce(1), f"{folder}/business_days")
    save_state(spark, folder, appended({**paths, **{name: [f"{folder}/{name}"] for name in closed.tables}}, folder,
                                       *closed.appended, "applied_request"))
    return spark.read.schema(days.REPORT).parquet(f"{folder}/business_days")
