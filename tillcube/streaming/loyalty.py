"""Live loyalty balances from the order, cancel and reset streams.

Events are keyed by customer.  Each micro-batch's events of a customer are
replayed in (ts, kind, id) order against the balance the customer's state
holds, so an event applies when it arrives: a late order redeems against the
balance as it stands then, as a late request at the counter would.

Orders are request streams validated on arrival (once per order id); their lines join the
menu before they reach the state.  A cancel finds its customer through the orders stored
when the query starts or, for later orders, by a stream-stream join with the requests: Spark keeps both
sides, so a cancel that arrives before its order waits for it.  A cancel found both ways is one event.

The state of a customer is the balance and one entry per order: its net total, which a
cancel takes back however late it comes.  An event reads and writes only its own order's entry, and
the state lies on the workers' disks, with changes kept in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tillcube.functions.frames import conform, work_dir
from tillcube.operators import orders as O
from tillcube.operators.balances import CANCEL, ORDER, RESET, cents, from_cents
from tillcube.rules import RULES
from tillcube.sources.tables import Tables
from tillcube.streaming.feeds import read_batches, read_feed, run, write_batch

# An order comes as one row per line; ``amount_c`` is null for an item that cannot be sold.
EVENTS = ("customer_id BIGINT, ts TIMESTAMP_NTZ, kind INT, event_id BIGINT, order_id BIGINT, "
          "amount_c BIGINT, redeem BOOLEAN, stored_total_c BIGINT, open_points BIGINT, open_spent_c BIGINT")
LIVE_LEDGER = ("customer_id BIGINT, seq BIGINT, kind STRING, order_id BIGINT, discount_c BIGINT, "
               "points_used BIGINT, total_c BIGINT, earned BIGINT, points BIGINT, spent_c BIGINT")
_LEDGER_NAMES = [c.strip().split(" ")[0] for c in LIVE_LEDGER.split(",")]
# What the state holds for an order that was cancelled.
_CANCELLED = -1


def live_events(requests: DataFrame, cancels: DataFrame, changes: DataFrame, menu_item: DataFrame,
                order_header: DataFrame, patron: DataFrame) -> DataFrame:
    """One stream of order lines, cancels and resets of known customers, with the
    customer's opening balances attached (a stream-static join)."""
    valid = O.checked_requests(requests, distinct=False).filter(
        (F.col("outcome") == "valid") & F.col("customer_id").isNotNull())
    prices = menu_item.filter("is_available").select("item_id", "price")
    line_events = (valid.select("customer_id", "ts", F.lit(ORDER).alias("kind"), F.col("order_id").alias("event_id"), "order_id",
                                "redeem", F.explode("lines_kept").alias("line"))
                   .withColumn("item_id", F.col("line.item_id")).join(prices, "item_id", "left")
                   .withColumn("amount_c", cents(F.col("price") * F.col("line.quantity"))))
    stored = order_header.filter(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id",
        F.when(F.col("status") == "completed", cents(F.col("total_amount"))).alias("stored_total_c"))
    live = valid.select("order_id", "customer_id").withColumn("stored_total_c", F.lit(None).cast("bigint"))
    cancel_events = (cancels.join(stored, "order_id").select("cancel_id", "ts", "order_id", "customer_id", "stored_total_c")
                     .unionByName(cancels.join(live, "order_id").select("cancel_id", "ts", "order_id", "customer_id", "stored_total_c"))
                     .dropDuplicates(["cancel_id"])
                     .select("customer_id", "ts", F.lit(CANCEL).alias("kind"), F.col("cancel_id").alias("event_id"), "order_id",
                             "stored_total_c"))
    reset_events = (changes.filter((F.col("entity") == "patron") & (F.col("op") == "reset"))
                    .select(F.col("target_id").alias("customer_id"), "ts", F.lit(RESET).alias("kind"),
                            F.col("change_id").alias("event_id")))
    cols = [f.split(" ")[0] for f in EVENTS.split(", ")][:8]

    def shape(df):
        return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).alias(c) for c in cols])

    events = shape(line_events).unionByName(shape(cancel_events)).unionByName(shape(reset_events))
    opening = patron.select("customer_id", F.col("loyalty_points").alias("open_points"),
                            cents(F.col("total_spent")).alias("open_spent_c"))
    # No NULLs reach pandas, so that 64-bit columns stay integers there; -1 stands for them.
    return (conform(events.join(opening, "customer_id"), EVENTS)
            .fillna({"order_id": 0, "amount_c": -1, "redeem": False, "stored_total_c": -1}))


class Balance(StatefulProcessor):
    """One customer's balance, number of events, and net total of each order."""

    def __init__(self, rules=RULES) -> None:
        self.rules = rules

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.balance = handle.getValueState("balance", "points BIGINT, spent_c BIGINT, seq BIGINT")
        self.totals = handle.getMapState("totals", "order_id BIGINT", "total_c BIGINT")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        events = sorted(row for batch in rows for row in zip(*(batch[c].tolist() for c in (
            "ts", "kind", "event_id", "order_id", "redeem", "amount_c", "stored_total_c", "open_points", "open_spent_c"))))
        points, spent, seq = self.balance.get() if self.balance.exists() else (*events[0][-2:], 0)
        out = []
        for (_, kind, _, order_id, redeem), lines in groupby(events, key=lambda e: e[:5]):
            amounts, (stored_total, *_) = zip(*((line[5], line[6]) for line in lines))
            if kind == ORDER:
                if min(amounts) < 0:
                    continue
                discount, used, total, earned = self.price(sum(amounts), points if redeem else 0)
                points, spent = points + earned - used, spent + total
                self.totals.updateValue((order_id,), (total,))
                row = ("order", order_id, discount, used, total, earned)
            elif kind == CANCEL:
                held = self.totals.getValue((order_id,)) if self.totals.containsKey((order_id,)) else None
                total = held[0] if held else stored_total
                if total >= 0:
                    points = max(0, points - total // (self.rules.peso_per_point * 100))
                    spent = max(0, spent - total)
                    self.totals.updateValue((order_id,), (_CANCELLED,))
                row = ("cancel", order_id, None, None, None, None)
            else:
                points = 0
                row = ("reset", None, None, None, None, None)
            seq += 1
            out.append((key[0], seq, *row, points, spent))
        self.balance.update((points, spent, seq))
        yield pd.DataFrame(out, columns=_LEDGER_NAMES, dtype=object)

    def price(self, subtotal: int, points: int) -> tuple[int, int, int, int]:
        """Discount, points used, net total and points earned of an order that may redeem ``points``."""
        block_c = self.rules.pesos_per_block * 100
        discount = min(points // self.rules.points_per_block * block_c, subtotal)
        total = subtotal - discount
        return discount, discount // block_c * self.rules.points_per_block, total, total // (self.rules.peso_per_point * 100)

    def close(self) -> None:
        pass


BALANCES = "customer_id BIGINT, loyalty_points BIGINT, total_spent DECIMAL(18,2)"


def stream_loyalty(spark: SparkSession, feed: str, out_dir: str | None = None,
                   max_files: int | None = None, available_now: bool = True,
                   root: str | None = None) -> DataFrame | StreamingQuery:
    """Run live loyalty over the request, cancel and change files in ``feed``;
    return every customer's balances so far.

    With ``available_now=False`` the stream keeps running and its query is returned at once;
    :func:`live_balances` then reads the balances at any time.
    """
    out = work_dir(spark, out_dir, "stream-loyalty")
    t = Tables(spark, root or feed)
    requests = read_feed(spark, feed, "order_request", max_files).dropDuplicates(["order_id"])
    cancels = read_feed(spark, feed, "cancel_request", max_files).dropDuplicates(["cancel_id"])
    changes = read_feed(spark, feed, "master_change", max_files).dropDuplicates(["change_id"])
    events = live_events(requests, cancels, changes, t.menu_item, t.order_header, t.patron)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/ledger", batch_id)

    ledger = events.groupBy("customer_id").transformWithStateInPandas(Balance(), LIVE_LEDGER, "Append", "None")
    query = run(ledger, on_batch, f"{out}/_checkpoint", available_now, state_on_disk=True)
    if not available_now:
        return query
    query.awaitTermination()
    return live_balances(spark, out, t.patron)


def live_balances(spark: SparkSession, out: str, patron: DataFrame) -> DataFrame:
    """Balances of all of ``patron``, as the stream that writes to ``out`` has them now."""
    ledger = read_batches(spark, f"{out}/ledger", LIVE_LEDGER)
    last = ledger.groupBy("customer_id").agg(F.max_by(F.struct("points", "spent_c"), "seq").alias("_b"))
    return conform(patron.join(last, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("_b.points"), F.col("loyalty_points")).alias("loyalty_points"),
        F.coalesce(from_cents(F.col("_b.spent_c")), F.col("total_spent")).alias("total_spent")), BALANCES)
