"""Posting a batch of order requests into new order, line, payment and customer tables.

Each request is accepted or rejected as a whole; an accepted request becomes a
completed order, one line per kept request line at the current price, and one
payment equal to its net total.  Requests of known customers are replayed per
customer in (ts, order_id) order, so a redemption sees the balance left by that
customer's earlier requests in the batch.  Walk-ins get a new customer each
(also when a later check fails) and start at zero points, so their single order
needs no replay.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcube import schemas
from tillcube.functions.frames import conform, number_rows
from tillcube.functions.money import points_earned
from tillcube.operators import orders as O
from tillcube.operators.balances import ORDER, Replay, cents, event_frame, from_cents, opening_events, replay
from tillcube.operators.operations import tier
from tillcube.rules import RULES

OUTCOME_COLUMNS = ("order_id BIGINT, outcome STRING, reason STRING, customer_id BIGINT, "
                   "subtotal DECIMAL(18,2), discount DECIMAL(18,2), points_used BIGINT, "
                   "total DECIMAL(18,2), earned BIGINT")


@dataclass
class Posting:
    outcomes: DataFrame
    orders: DataFrame
    lines: DataFrame
    payments: DataFrame
    patron: DataFrame
    walkins: DataFrame
    rejects: DataFrame


def post_orders(order_request: DataFrame, menu_item: DataFrame, patron: DataFrame, last_line_id: int = 0, rules=RULES,
                stage: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> Posting:
    """Post a batch of requests against opening customer balances.

    New lines get ids above ``last_line_id``.

    ``stage(df, name)`` may materialise an intermediate result (for instance,
    write it and read it back) so frames used by several outputs are computed
    once.
    """
    checked = stage(O.checked_requests(order_request, rules.max_qty), "checked")
    walkins = stage(O.register_walkins(checked, patron), "walkins")
    priced = O.priced_requests(checked, menu_item)
    walkin_ids = walkins.select("order_id", F.col("customer_id").alias("_walkin_id"))
    priced = stage(priced.join(walkin_ids, "order_id", "left")
                   .withColumn("buyer", F.coalesce("customer_id", "_walkin_id")), "priced")
    ok = priced.filter(F.col("outcome") == "priced")

    # Known customers: replay their requests in order against running balances.
    member_orders = ok.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "ts", F.lit(ORDER).alias("kind"), F.col("order_id").alias("event_id"),
        "order_id", cents(F.col("subtotal")).alias("subtotal_c"), "redeem")
    member_events = event_frame(member_orders)
    replayed = replay(member_events.unionByName(opening_events(patron, member_events)), rules=rules)
    replayed.runs = stage(replayed.runs, "replayed")
    member = members_of(ok.filter(F.col("customer_id").isNotNull()), patron, replayed, rules)

    # Walk-ins start at zero points: nothing to redeem.
    walkin_ok = ok.filter(F.col("customer_id").isNull()).select(
        "order_id", F.lit("accepted").alias("outcome"), F.lit(None).cast("string").alias("reason"),
        F.col("buyer").alias("customer_id"), F.lit(0).cast("decimal(18,2)").alias("discount"),
        F.lit(0).cast("bigint").alias("points_used"), F.col("subtotal").alias("total"),
        points_earned(F.col("subtotal"), rules.peso_per_point).alias("earned"))

    subtotals = ok.select("order_id", "subtotal", "ts", "payment_method", "lines_kept")
    accepted_rows = (member.unionByName(walkin_ok).join(subtotals, "order_id", "left")
                     .withColumn("subtotal", F.when(F.col("outcome") == "accepted", F.col("subtotal")))
                     .withColumn("discount", F.when(F.col("outcome") == "accepted", F.col("discount")))
                     .withColumn("total", F.when(F.col("outcome") == "accepted", F.col("total"))))
    rejected_early = checked.filter(F.col("outcome") == "rejected").select(
        "order_id", F.lit("rejected").alias("outcome"), "reason", "customer_id")
    rejected_price = priced.filter(F.col("outcome") == "rejected").select(
        "order_id", F.lit("rejected").alias("outcome"), "reason", F.col("buyer").alias("customer_id"))
    outcomes = (conform(accepted_rows, OUTCOME_COLUMNS)
                .unionByName(conform(rejected_early, "order_id BIGINT, outcome STRING, reason STRING, "
                                                     "customer_id BIGINT"), allowMissingColumns=True)
                .unionByName(conform(rejected_price, "order_id BIGINT, outcome STRING, reason STRING, "
                                                     "customer_id BIGINT"), allowMissingColumns=True))
    outcomes = stage(conform(outcomes, OUTCOME_COLUMNS), "outcomes")

    accepted = (outcomes.filter(F.col("outcome") == "accepted")
                .join(subtotals.select("order_id", "ts", "payment_method", "lines_kept"), "order_id"))
    new_orders = conform(accepted.select(
        "order_id", "customer_id", F.col("ts").alias("order_date"),
        F.col("total").alias("total_amount"), F.lit("completed").alias("status")), schemas.ORDER_HEADER)
    prices = menu_item.select("item_id", F.col("price").alias("unit_price"))
    new_lines = (accepted.select("order_id", F.posexplode("lines_kept").alias("pos", "x"))
                 .select("order_id", "pos", F.col("x.item_id").alias("item_id"),
                         F.col("x.quantity").alias("quantity"))
                 .join(prices, "item_id"))
    # Numbered in order above all stored lines, so ids never meet and a rerun gives the same ones.
    new_lines = (number_rows(new_lines, [F.col("order_id"), F.col("pos")], "order_item_id")
                 .withColumn("order_item_id", F.col("order_item_id") + last_line_id))
    new_lines = conform(new_lines, schemas.ORDER_ITEM)
    new_payments = conform(accepted.select(
        F.col("order_id").alias("payment_id"), "order_id", F.col("payment_method").alias("method"),
        F.col("total").alias("amount_paid")), schemas.PAYMENT)

    # Closing balances exist only for customers with requests in the batch.
    balances = replayed.balances().select(
        "customer_id", F.col("points").alias("_points"), from_cents(F.col("spent_c")).alias("_spent"))
    members = (patron.join(balances, "customer_id", "left")
               .withColumn("loyalty_points", F.coalesce("_points", "loyalty_points"))
               .withColumn("total_spent", F.coalesce("_spent", "total_spent")))
    gains = outcomes.filter(F.col("outcome") == "accepted").select(
        "order_id", F.col("earned").alias("_earned"), F.col("total").alias("_total"))
    new_walkins = (walkins.join(gains, "order_id", "left")
                   .withColumn("loyalty_points", F.coalesce("_earned", F.lit(0)))
                   .withColumn("total_spent", F.coalesce("_total", F.lit(0))))
    new_patron = conform(members, schemas.PATRON).unionByName(conform(new_walkins, schemas.PATRON))
    rejects = (outcomes.filter(F.col("outcome") == "rejected")
               .join(checked.drop("outcome", "reason", "customer_id", "lines_kept"), "order_id"))
    return Posting(outcomes, new_orders, new_lines, new_payments, new_patron,
                   conform(walkins, O.WALKIN_COLUMNS), rejects)


def members_of(orders: DataFrame, patron: DataFrame, replayed: Replay, rules=RULES) -> DataFrame:
    """Outcome of each priced order with a customer id: accepted if the customer exists.

    Only redeeming orders take their amounts from the replay; others pay what they cost.
    """
    known = patron.select("customer_id", F.lit(True).alias("_known"))
    chained = replayed.chained_orders()
    found = orders.join(known, "customer_id", "left").join(chained, "order_id", "left")
    accepted = F.col("_known").isNotNull()
    amounts = {"discount": F.coalesce(from_cents(F.col("discount_c")), F.lit(0).cast("decimal(18,2)")),
               "points_used": F.coalesce("points_used", F.lit(0)),
               "total": F.coalesce(from_cents(F.col("total_c")), F.col("subtotal")),
               "earned": F.coalesce("earned", points_earned(F.col("subtotal"), rules.peso_per_point))}
    return found.select(
        "order_id", F.when(accepted, "accepted").otherwise("rejected").alias("outcome"),
        F.when(~accepted, F.lit("unknown_customer")).alias("reason"), "customer_id",
        *[F.when(accepted, value).alias(name) for name, value in amounts.items()])


def tier_changes(before: DataFrame, posted: Posting, vip: int = RULES.vip_points,
                 regular: int = RULES.regular_points) -> DataFrame:
    """Customers whose tier differs before and after a posting.

    A walk-in starts at 0 points and is named by the request that registered them.
    """
    after = posted.patron.select("customer_id", F.col("loyalty_points").alias("new_points"))
    known = (before.select("customer_id", F.col("loyalty_points").alias("old_points")).join(after, "customer_id")
             .withColumn("order_id", F.lit(None).cast("bigint")))
    walkins = (posted.walkins.select("order_id", "customer_id").join(after, "customer_id")
               .withColumn("customer_id", F.lit(None).cast("bigint")).withColumn("old_points", F.lit(0).cast("bigint")))
    out = (known.unionByName(walkins)
           .withColumn("old_tier", tier(F.col("old_points"), vip, regular))
           .withColumn("new_tier", tier(F.col("new_points"), vip, regular))
           .filter(F.col("old_tier") != F.col("new_tier")))
    return conform(out, "customer_id BIGINT, order_id BIGINT, old_tier STRING, new_tier STRING, "
                        "old_points BIGINT, new_points BIGINT")
