"""Replaying loyalty events: every customer's balance after each of them.

An order without redemption adds to a balance; a cancellation takes away, down to zero
at most.  Any chain of such changes is again of one form, ``max(low, balance + gain)``,
so it can be summed up without knowing the balance.  Only some events need the balance
itself or one another: redemptions, resets, and cancellations of redeemed orders.

Events are cut into runs, which begin at such a chained event or a new day.  Runs are
summed up per customer and day, so one customer's events are spread over as many tasks
as they have days.  One short row per run then goes through a sequential replay, and
each event's balance follows from that of its run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcube import schemas
from tillcube.rules import RULES

# Event kinds, in the order events of the same instant apply; PLAIN marks a run without a chained event.
PLAIN, OPEN, ORDER, CANCEL, RESET = -2, -1, 0, 1, 2

# ``day``: events of a customer are replayed day by day; null takes the day of ``ts``.
# ``tracked``: an order that a later cancellation without ``hist_total_c`` names.
# ``hist_total_c``: what a cancellation takes back, 0 for nothing; null if only the replay can tell.
EVENT_COLUMNS = (
    "customer_id BIGINT, ts TIMESTAMP_NTZ, kind INT, event_id BIGINT, order_id BIGINT, "
    "subtotal_c BIGINT, redeem BOOLEAN, tracked BOOLEAN, hist_total_c BIGINT, "
    "open_points BIGINT, open_spent_c BIGINT, day DATE"
)

# What a run without a cancellation has as its lowest balance.
_NO_LOW = -(1 << 62)

_RUN_KEY = ["customer_id", "day", "run"]
_REPLAYED = ("customer_id BIGINT, day DATE, run INT, known BOOLEAN, order_id BIGINT, discount_c BIGINT, points_used BIGINT, "
             "total_c BIGINT, earned BIGINT, seq BIGINT, points BIGINT, spent_c BIGINT, points_change BIGINT, "
             "end_points BIGINT, end_spent_c BIGINT, is_last BOOLEAN")
_REPLAYED_NAMES = [c.strip().split(" ")[0] for c in _REPLAYED.split(",")]


def cents(col: Column) -> Column:
    """An exact decimal amount as whole centavos."""
    return (col * 100).cast("bigint")


def from_cents(col: Column) -> Column:
    return (col.cast("decimal(20,0)") / 100).cast("decimal(18,2)")


def event_frame(df: DataFrame) -> DataFrame:
    """Fill in the columns of ``EVENT_COLUMNS`` a partial event frame lacks."""
    cols = []
    for f in schemas.struct(EVENT_COLUMNS).fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def opening_events(patron: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """One opening row per customer carrying the balances the replay starts from.

    With ``events``, only customers that have events get one: a semi join with
    the events' distinct customers, so a batch that touches few customers does
    not shuffle every customer into the replay.
    """
    if events is not None:
        patron = patron.join(events.select("customer_id").distinct(), "customer_id", "left_semi")
    return event_frame(patron.select(
        "customer_id", F.lit(OPEN).alias("kind"), F.col("customer_id").alias("event_id"),
        F.col("loyalty_points").alias("open_points"),
        cents(F.col("total_spent")).alias("open_spent_c")))


@dataclass
class Replay:
    """``events`` with their run and what it has changed up to each of them; ``runs`` as replayed.

    A run's ``points`` and ``spent_c`` are the balances after its chained event, ``end_points`` and
    ``end_spent_c`` those after all of it; ``points_change`` is what the whole run changed.  ``is_last`` marks each
    customer's last run.  ``known`` is false for a customer without an opening row, whose balances are null.
    """
    events: DataFrame
    runs: DataFrame

    def balances(self) -> DataFrame:
        """``customer_id, points, spent_c`` after all events, for known customers that have any."""
        return self.runs.filter("is_last AND known").select("customer_id", F.col("end_points").alias("points"),
                                                            F.col("end_spent_c").alias("spent_c"))

    def chained_orders(self) -> DataFrame:
        """``order_id, discount_c, points_used, total_c, earned`` of every order that the replay had to price."""
        return self.runs.filter("known AND total_c IS NOT NULL").select("order_id", "discount_c", "points_used", "total_c", "earned")

    def each_event(self) -> DataFrame:
        """Every known customer's events with their effect and the balances after them."""
        runs = self.runs.filter("known").select(*_RUN_KEY, *[F.col(c).alias(f"run_{c}") for c in (
            "discount_c", "points_used", "total_c", "earned", "seq", "points", "spent_c")])
        found = self.events.join(runs, _RUN_KEY)
        order = F.col("kind") == ORDER

        def effect(name: str, plain: Column) -> Column:
            return F.when(order, F.when(F.col("chained"), F.col(f"run_{name}")).otherwise(plain)).alias(name)

        return found.select(
            "customer_id", (F.col("run_seq") + F.col("nth") - 1).alias("seq"), "kind",
            F.when(F.col("kind") != RESET, F.col("order_id")).alias("order_id"), effect("discount_c", F.lit(0)),
            effect("points_used", F.lit(0)), effect("total_c", F.col("subtotal_c")), effect("earned", F.col("points_gain")),
            *[(F.greatest(f"run_{c}", f"{c}_low") + F.col(f"{c}_so_far")).alias(c) for c in ("points", "spent_c")])


def _cut(events: DataFrame, order: tuple[str, ...], peso_c: int) -> DataFrame:
    """Events with their ``run``, place in it, and sums of what the run's plain events change."""
    kind = F.col("kind")
    chained = ((kind == RESET) | ((kind == ORDER) & (F.coalesce("redeem", F.lit(False)) | F.coalesce("tracked", F.lit(False))))
               | ((kind == CANCEL) & F.col("hist_total_c").isNull()))
    spent = F.when(F.col("chained"), 0).when(kind == ORDER, F.col("subtotal_c")).otherwise(-F.col("hist_total_c"))
    points = F.floor(F.abs("spent_c_gain") / peso_c).cast("bigint") * F.signum("spent_c_gain").cast("int")
    so_far = [F.asc_nulls_first(c) for c in order]
    in_day = Window.partitionBy("customer_id", "day").orderBy(*so_far).rowsBetween(Window.unboundedPreceding, 0)
    in_run = Window.partitionBy(*_RUN_KEY).orderBy(*so_far).rowsBetween(Window.unboundedPreceding, 0)
    out = (events.withColumn("day", F.coalesce("day", F.to_date("ts"), F.lit("0001-01-01").cast("date"))).withColumn("chained", chained)
           .withColumn("run", F.sum(F.col("chained").cast("int")).over(in_day).cast("int"))
           .withColumn("spent_c_gain", spent).withColumn("points_gain", points)
           .withColumn("nth", F.row_number().over(in_run)))
    for c in ("points", "spent_c"):
        out = out.withColumn(f"{c}_so_far", F.sum(f"{c}_gain").over(in_run))
        # A balance that reaches zero here started, as it were, at what makes up for all changes so far.
        floor = F.when((kind == CANCEL) & ~F.col("chained"), -F.col(f"{c}_so_far"))
        out = out.withColumn(f"{c}_low", F.max(floor).over(in_run))
    return out


def replay(events: DataFrame, order: tuple[str, ...] = ("ts", "kind", "event_id"), rules=RULES) -> Replay:
    """Replay each customer's events day by day, those of a day in ``order``, which must end on a unique key.

    ``events`` has ``EVENT_COLUMNS`` and holds one OPEN row per known customer.  Money is in centavos.
    """
    peso_c = rules.peso_per_point * 100           # centavos per point earned
    block_pts = rules.points_per_block            # points per redemption block
    block_c = rules.pesos_per_block * 100         # centavos per redemption block

    cut = _cut(events.filter(F.col("kind") != OPEN), order, peso_c)
    chain = F.max(F.when(F.col("chained"), F.struct("kind", "order_id", "subtotal_c", "redeem", "tracked")))
    runs = (cut.groupBy(*_RUN_KEY).agg(
        chain.alias("c"), F.count(F.lit(1)).alias("size"),
        *[F.sum(f"{c}_gain").alias(f"{c}_gain") for c in ("points", "spent_c")],
        *[F.coalesce(F.max(f"{c}_low"), F.lit(_NO_LOW)).alias(f"{c}_low") for c in ("points", "spent_c")])
        .select(*_RUN_KEY, F.coalesce("c.kind", F.lit(PLAIN)).alias("kind"), F.coalesce("c.order_id", F.lit(0)).alias("order_id"),
                F.coalesce("c.subtotal_c", F.lit(0)).alias("subtotal_c"), F.coalesce("c.redeem", F.lit(False)).alias("redeem"),
                F.coalesce("c.tracked", F.lit(False)).alias("tracked"), "size", "points_gain", "spent_c_gain", "points_low", "spent_c_low"))
    opening = events.filter(F.col("kind") == OPEN).select(
        "customer_id", F.lit(None).cast("date").alias("day"), F.lit(-1).alias("run"), "kind", F.lit(0).cast("bigint").alias("order_id"),
        F.lit(0).cast("bigint").alias("subtotal_c"), F.lit(False).alias("redeem"), F.lit(False).alias("tracked"),
        F.lit(0).cast("bigint").alias("size"), F.col("open_points").alias("points_gain"), F.col("open_spent_c").alias("spent_c_gain"),
        F.lit(_NO_LOW).alias("points_low"), F.lit(_NO_LOW).alias("spent_c_low"))

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, known, points, spent, seq = None, False, 0, 0, 1
        totals: dict[int, int] = {}
        held = None     # the newest row, until it is clear whether it is its customer's last
        for batch in batches:
            out = []
            for cid, day, run, kind, oid, subtotal, redeem, tracked, size, gain, spent_gain, low, spent_low in zip(
                    *(batch[c].tolist() for c in batch.columns)):
                if cid != current:
                    if held:
                        out.append((*held, True))
                        held = None
                    current, known, points, spent, seq = cid, False, 0, 0, 1
                    totals.clear()
                if kind == OPEN:
                    known, points, spent = True, gain, spent_gain
                    continue
                if held:
                    out.append((*held, False))
                if not known:
                    held = (cid, day, run, False, oid, *[None] * 10)
                    continue
                before = points
                discount = used = total = earned = None
                if kind == ORDER:
                    discount = min((points // block_pts) * block_c, subtotal) if redeem and points >= block_pts else 0
                    used, total = (discount // block_c) * block_pts, subtotal - discount
                    earned = total // peso_c
                    points, spent = points + earned - used, spent + total
                    if tracked:
                        totals[oid] = total
                elif kind == CANCEL:
                    back = totals.pop(oid, 0)
                    points, spent = max(0, points - back // peso_c), max(0, spent - back)
                elif kind == RESET:
                    points = 0
                end, spent_end = max(points, low) + gain, max(spent, spent_low) + spent_gain
                held = (cid, day, run, True, oid, discount, used, total, earned, seq, points, spent, end - before, end, spent_end)
                points, spent, seq = end, spent_end, seq + size
            if out:
                yield pd.DataFrame(out, columns=_REPLAYED_NAMES, dtype=object)
        if held:
            yield pd.DataFrame([(*held, True)], columns=_REPLAYED_NAMES, dtype=object)

    ordered = (opening.unionByName(runs).filter(F.col("customer_id").isNotNull()).repartition("customer_id")
               .sortWithinPartitions("customer_id", F.asc_nulls_first("day"), "run"))
    return Replay(cut, ordered.mapInPandas(fold, _REPLAYED))
