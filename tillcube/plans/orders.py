"""Order, cancellation and loyalty jobs over a folder of operational tables.

Jobs that change data write new snapshots of the tables they change to a
fresh folder (``out_dir``, or one under the session's checkpoint folder) and
commit it last; rerunning on the same inputs rewrites the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcube.functions.frames import work_dir
from tillcube.operators import loyalty, orders, posting
from tillcube.operators.changes import request_ids
from tillcube.plans.state import appended, open_state
from tillcube.sources.sinks import commit, read_table, save_state, stager, write_table, write_tables
from tillcube.sources.tables import Tables


def validate_orders(spark: SparkSession, root: str, max_qty: int = 20) -> DataFrame:
    return orders.validate_orders(Tables(spark, root).order_request, max_qty)


def register_walkins(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.register_walkins(orders.checked_requests(t.order_request), t.patron)


def price_orders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.price_orders(orders.checked_requests(t.order_request), t.menu_item)


def redeem_points(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    priced = orders.priced_requests(orders.checked_requests(t.order_request), t.menu_item)
    return orders.redeem_points(priced, t.patron)


def quote_orders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.quote_orders(t.order_request, t.menu_item, t.patron)


def accrue_points(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return loyalty.accrue_points(t.patron, t.order_header)


def loyalty_ledger(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    # Priced orders and events each feed several joins, so they are written once.
    stage = stager(spark, work_dir(spark, None, "ledger"))
    priced = stage(orders.priced_requests(orders.checked_requests(t.order_request), t.menu_item)
                   .select("order_id", "customer_id", "ts", "redeem", "subtotal", "outcome"), "priced")
    events = stage(loyalty.ledger_events(priced, t.cancel_request, t.master_change, t.order_header, t.patron), "events")
    return loyalty.loyalty_ledger(events)


POSTED_TABLES = ("order_header", "order_item", "payment", "patron", "walkins", "order_rejects")


def post_requests(spark: SparkSession, t: Tables, folder: str) -> posting.Posting:
    """Post ``t``'s order requests; write the new rows and balances under ``folder``
    and commit.

    Orders, lines and payments are history: only the batch's new rows are
    written (the stored tables plus these are the new state), so a posting costs
    the size of the batch, not of the history.  Customer balances change in
    place and are written whole.
    """
    last_line = t.order_item.agg(F.max("order_item_id")).first()[0] or 0
    p = posting.post_orders(t.order_request, t.menu_item, t.patron, last_line, stage=stager(spark, folder))
    write_tables({"order_header": p.orders, "order_item": p.lines, "payment": p.payments,
                  "patron": p.patron, "walkins": p.walkins, "order_rejects": p.rejects}, folder)
    commit(spark, folder, list(POSTED_TABLES))
    return p


def order_posting(spark: SparkSession, root: str, out_dir: str | None = None, after: str | None = None) -> DataFrame:
    """Post the order requests and return each request's outcome.

    ``after`` is the folder of an earlier posting or close: this one continues from the
    tables it left and skips requests it applied, so posting a batch onto its own result changes nothing.
    """
    folder = work_dir(spark, out_dir, "posting")
    t, paths = open_state(spark, root, after)
    p = post_requests(spark, t, folder)
    write_table(request_ids({"order_request": t.order_request}), f"{folder}/applied_request")
    save_state(spark, folder, appended({**paths, "patron": [f"{folder}/patron"]}, folder,
                                       "order_header", "order_item", "payment", "applied_request"))
    return p.outcomes


def order_cancellation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cancel the orders named in cancel requests; write the new order and customer tables."""
    return cancel_orders(spark, Tables(spark, root), work_dir(spark, out_dir, "cancellation"))


def cancel_orders(spark: SparkSession, t: Tables, folder: str) -> DataFrame:
    """Apply ``t``'s cancel requests; write orders, balances and what was cancelled under ``folder`` and commit."""
    cancelled = loyalty.cancellations(t.cancel_request, t.order_header)
    write_table(cancelled, f"{folder}/cancellations")
    cancelled = read_table(spark, f"{folder}/cancellations")
    write_table(loyalty.cancelled_orders(t.order_header, cancelled), f"{folder}/order_header")
    write_table(loyalty.reversed_balances(t.patron, cancelled), f"{folder}/patron")
    commit(spark, folder, ["cancellations", "order_header", "patron"])
    return cancelled
