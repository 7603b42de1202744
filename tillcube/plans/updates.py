"""Keeping a loaded warehouse current without loading it again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcube.functions.frames import work_dir
from tillcube.operators import warehouse
from tillcube.operators.changes import request_ids
from tillcube.plans.orders import cancel_orders, post_requests
from tillcube.plans.state import appended, open_state
from tillcube.plans.warehouse import DIMENSIONS, load_warehouse
from tillcube.sources.sinks import (fact_layers, open_version, read_state, read_table, save_state, stager, write_table,
                                    write_tables, write_version)


def warehouse_update(spark: SparkSession, root: str, out_dir: str | None = None, star: str | None = None,
                     after: str | None = None) -> DataFrame:
    """Post the waiting orders and cancellations and renew only the days of the sales fact that they change.

    Returns the facts removed and added per day.  ``star`` is the warehouse to bring up
    to date; without it one is first loaded from the stored tables, below ``out_dir``.
    ``after`` is the folder of an earlier posting, close or update to continue from.

    The facts of changed days are derived again from the new orders and written as a layer
    of their own; files of other days are neither read nor written.  Readers switch to
    the new version once it is complete.  Since whole days are replaced, an update that
    stopped at any point can run again.  A full load merges the layers.
    """
    folder = work_dir(spark, out_dir, "update")
    t, paths = open_state(spark, root, after)
    t = t.replaced(order_request=t.order_request.join(t.order_header.select("order_id"), "order_id", "left_anti"))
    if star is None:
        star = f"{folder}/warehouse"
        load_warehouse(spark, t, star)
    before = t.order_header
    write_table(request_ids({"order_request": t.order_request, "cancel_request": t.cancel_request}),
                f"{folder}/applied_request")
    post_requests(spark, t, f"{folder}/posting")
    posted = read_table(spark, f"{folder}/posting/order_header", "order_header")
    paths = appended({**paths, "patron": [f"{folder}/posting/patron"]}, f"{folder}/posting",
                     "order_header", "order_item", "payment")
    t = t.replaced(**read_state(spark, {n: paths[n] for n in ("patron", "order_header", "order_item", "payment")}))
    cancelled = cancel_orders(spark, t, f"{folder}/cancel")
    now = {n: [f"{folder}/cancel/{n}"] for n in ("order_header", "patron")}
    t, paths = t.replaced(**read_state(spark, now)), appended({**paths, **now}, folder, "applied_request")

    stage = stager(spark, folder)
    changed = stage(warehouse.changed_sales(before, posted, cancelled), "changed_sales")
    parts = warehouse.join_parts(t.order_item)
    extract = warehouse.sales_extract(t.order_item, changed, t.menu_item, t.payment, parts)
    changes = stage(warehouse.fact_changes(extract, changed), "fact_changes")
    days = sorted(row["day"] for row in changes.select("day").collect())  # bounded by the calendar
    current = open_version(spark, star)

    def write(version: str) -> None:
        dims = {name: read_table(spark, f"{current}/{name}", name) for name in DIMENSIONS}
        dims["dim_customer"] = warehouse.dim_customer(t.patron, dims["dim_customer"])
        dims["dim_time"] = warehouse.dim_time(posted, dims["dim_time"])
        write_tables(dims, version)
        if days:
            renewed = warehouse.sales_extract(t.order_item, warehouse.orders_of_days(t.order_header, days),
                                              t.menu_item, t.payment, parts)
            write_table(warehouse.fact_sales(renewed), f"{version}/fact_sales", partition_by=["year"])

    write_version(spark, star, write, fact_layers(spark, current), [int(f"{day:%Y%m%d}") for day in days])
    save_state(spark, folder, paths)
    return changes
