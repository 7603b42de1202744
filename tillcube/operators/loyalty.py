"""Loyalty balances: accrual, cancellation and the per-customer event ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcube import schemas
from tillcube.functions.frames import conform
from tillcube.functions.money import points_earned
from tillcube.operators.balances import CANCEL, ORDER, RESET, cents, event_frame, from_cents, opening_events, replay
from tillcube.rules import RULES

KIND_NAMES = {ORDER: "order", CANCEL: "cancel", RESET: "reset"}


# ----------------------------------------------------------------- ledger

LEDGER_COLUMNS = ("customer_id BIGINT, seq BIGINT, kind STRING, order_id BIGINT, discount DECIMAL(18,2), "
                  "points_used BIGINT, total DECIMAL(18,2), earned BIGINT, points BIGINT, "
                  "spent DECIMAL(18,2)")


def order_and_cancel_events(orders: DataFrame, cancels: DataFrame, order_header: DataFrame,
                            at: tuple[str, ...] = ("ts",)) -> DataFrame:
    """Events of priced ``orders (order_id, customer_id, subtotal, redeem, ts)`` and of the ``cancels`` of their customers.

    A cancel is attributed to the customer of the order it names: one of ``orders`` or
    a stored one.  The first cancel of a stored order counts, and only if the order was
    completed; of a new order, the first that does not come before the order by ``at``.  What it takes back is
    known here, unless the order redeems points.
    """
    when = F.struct(*at, "cancel_id")
    placed = orders.select("order_id", "customer_id", F.when(~F.col("redeem"), cents(F.col("subtotal"))).alias("total_c"),
                           F.col("redeem").alias("replayed"), F.struct(*at).alias("placed"))
    stored = order_header.filter(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", F.when(F.col("status") == "completed", cents(F.col("total_amount"))).otherwise(0).alias("total_c"),
        F.lit(False).alias("replayed"), F.lit(None).cast(placed.schema["placed"].dataType).alias("placed"))
    named = (cancels.join(placed.unionByName(stored), "order_id")
             .withColumn("counts", F.col("placed").isNull() | (F.struct(*at) >= F.col("placed"))))
    first = named.filter("counts").groupBy("order_id").agg(F.min(when).alias("first"), F.bool_or("replayed").alias("tracked"))
    acts = F.col("counts") & when.eqNullSafe(F.col("first"))
    cancel_events = (named.join(first.drop("tracked"), "order_id", "left")
                     .withColumn("hist_total_c", F.when(~acts | F.col("first").isNull(), 0).otherwise(F.col("total_c")))
                     .withColumn("kind", F.lit(CANCEL)).withColumn("event_id", F.col("cancel_id")))
    order_events = (orders.join(first.select("order_id", "tracked"), "order_id", "left")
                    .withColumn("kind", F.lit(ORDER)).withColumn("event_id", F.col("order_id"))
                    .withColumn("tracked", F.coalesce("tracked", F.lit(False)))
                    .withColumn("subtotal_c", cents(F.col("subtotal"))))
    return event_frame(order_events).unionByName(event_frame(cancel_events))


def ledger_events(priced: DataFrame, cancel_request: DataFrame, master_change: DataFrame,
                  order_header: DataFrame, patron: DataFrame) -> DataFrame:
    """Orders, cancellations and resets of every customer, plus opening rows."""
    orders = priced.filter((F.col("outcome") == "priced") & F.col("customer_id").isNotNull())
    resets = (master_change.filter((F.col("entity") == "patron") & (F.col("op") == "reset"))
              .dropDuplicates(["change_id"])
              .select(F.col("target_id").alias("customer_id"), "ts", F.lit(RESET).alias("kind"),
                      F.col("change_id").alias("event_id")))
    events = (order_and_cancel_events(orders, cancel_request.dropDuplicates(["cancel_id"]), order_header)
              .unionByName(event_frame(resets)))
    return events.unionByName(opening_events(patron, events))


def loyalty_ledger(events: DataFrame, rules=RULES) -> DataFrame:
    """Each event of each known customer with its effect and the balances after it."""
    kind = F.create_map(*[F.lit(x) for pair in KIND_NAMES.items() for x in pair])
    out = replay(events, rules=rules).each_event()
    return conform(out.select(
        "customer_id", "seq", kind[F.col("kind")].alias("kind"), "order_id", from_cents(F.col("discount_c")).alias("discount"),
        "points_used", from_cents(F.col("total_c")).alias("total"), "earned", "points",
        from_cents(F.col("spent_c")).alias("spent")), LEDGER_COLUMNS)


# ----------------------------------------------------------------- batch rules

def accrue_points(patron: DataFrame, order_header: DataFrame, rules=RULES) -> DataFrame:
    """Balances after completed orders: floor(total / 10) points per order, and the
    total to lifetime spend.  Summed per customer map-side before the shuffle."""
    done = order_header.filter(F.col("status") == "completed")
    per_customer = done.groupBy("customer_id").agg(
        F.sum(points_earned(F.col("total_amount"), rules.peso_per_point)).alias("_pts"),
        F.sum("total_amount").alias("_spent"))
    out = (patron.join(per_customer, "customer_id", "left")
           .withColumn("loyalty_points", F.col("loyalty_points") + F.coalesce("_pts", F.lit(0)))
           .withColumn("total_spent", F.col("total_spent") + F.coalesce("_spent", F.lit(0))))
    return conform(out, "customer_id BIGINT, loyalty_points BIGINT, total_spent DECIMAL(18,2)")


CANCELLATION_COLUMNS = ("order_id BIGINT, customer_id BIGINT, old_status STRING, "
                        "points_reversed BIGINT, spend_reversed DECIMAL(18,2)")


def cancellations(cancel_request: DataFrame, order_header: DataFrame, rules=RULES) -> DataFrame:
    """One row per distinct cancelled order that exists: its old status and what
    the cancellation takes back (only a completed order gives anything back)."""
    targets = cancel_request.select("order_id").distinct()
    hit = order_header.join(targets, "order_id", "left_semi")
    done = F.col("status") == "completed"
    out = hit.select(
        "order_id", "customer_id", F.col("status").alias("old_status"),
        F.when(done, points_earned(F.col("total_amount"), rules.peso_per_point)).otherwise(0)
        .alias("points_reversed"),
        F.when(done, F.col("total_amount")).otherwise(0).alias("spend_reversed"))
    return conform(out, CANCELLATION_COLUMNS)


def cancelled_orders(order_header: DataFrame, cancelled: DataFrame) -> DataFrame:
    """The order table with every cancelled order's status set to 'cancelled'."""
    hit = cancelled.select("order_id", F.lit(True).alias("_hit"))
    out = (order_header.join(hit, "order_id", "left")
           .withColumn("status", F.when(F.col("_hit"), F.lit("cancelled")).otherwise(F.col("status"))))
    return conform(out, schemas.ORDER_HEADER)


def reversed_balances(patron: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Customer balances less the sums of their orders' reversals, floored at 0."""
    per = cancelled.groupBy("customer_id").agg(F.sum("points_reversed").alias("_p"),
                                               F.sum("spend_reversed").alias("_s"))
    out = (patron.join(per, "customer_id", "left")
           .withColumn("loyalty_points", F.greatest(F.lit(0), F.col("loyalty_points") - F.coalesce("_p", F.lit(0))))
           .withColumn("total_spent", F.greatest(F.lit(0), F.col("total_spent") - F.coalesce("_s", F.lit(0)))))
    return conform(out, schemas.PATRON)


# ------------------------------------------------ the same results as DuckDB SQL, for the tests

ACCRUE_POINTS_SQL = """
WITH a AS (SELECT customer_id, sum(CAST(floor(total_amount / 10) AS BIGINT)) AS pts, sum(total_amount) AS spent
           FROM order_header WHERE status = 'completed' GROUP BY 1)
SELECT p.customer_id, p.loyalty_points + coalesce(a.pts, 0) AS loyalty_points,
       CAST(p.total_spent + coalesce(a.spent, 0) AS DECIMAL(18,2)) AS total_spent
FROM patron p LEFT JOIN a ON a.customer_id = p.customer_id
"""

ORDER_CANCELLATION_SQL = """
SELECT o.order_id, o.customer_id, o.status AS old_status,
       CAST(CASE WHEN o.status = 'completed' THEN floor(o.total_amount / 10) ELSE 0 END AS BIGINT) AS points_reversed,
       CAST(CASE WHEN o.status = 'completed' THEN o.total_amount ELSE 0 END AS DECIMAL(18,2)) AS spend_reversed
FROM order_header o WHERE o.order_id IN (SELECT order_id FROM cancel_request)
"""
