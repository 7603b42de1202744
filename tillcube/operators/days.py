"""Many business days closed in one pass, each on what the days before it left.

Days are not run one after another.  Every rule that looks at an earlier day is
stated as a value that holds from one day on: the menu has a state per item and day,
an order is cancelled on the first day that names it once it is posted, and balances
are replayed day by day.  So the cost follows the number of requests, not of days.

Within a day orders come first, then cancellations, restocks and master-data
changes, which therefore act from the next day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcube import schemas
from tillcube.functions.frames import conform, number_rows
from tillcube.functions.money import points_earned
from tillcube.functions.text import strip, walk_in_name
from tillcube.operators import orders as O
from tillcube.operators.balances import RESET, event_frame, from_cents, opening_events, replay
from tillcube.operators.changes import latest_edits
from tillcube.operators.loyalty import order_and_cancel_events
from tillcube.operators.posting import members_of
from tillcube.rules import NO_CONTACT, RULES

REPORT = ("day DATE, orders_accepted BIGINT, orders_rejected BIGINT, net_sales DECIMAL(18,2), orders_cancelled BIGINT, "
          "restocks_accepted BIGINT, outstanding_points BIGINT, low_stock BIGINT")
# Edits of one day are ordered by seq; a later day's always come later.
_EDIT_ORDER = ("day", "seq", "change_id")


def dated(rows: DataFrame) -> DataFrame:
    """Requests with the calendar ``day`` on which they act."""
    return rows.withColumn("day", F.to_date("ts"))


# ----------------------------------------------------------------- the menu, day by day

def menu_states(menu_item: DataFrame, changes: DataFrame, gone: dict[int, dt.date]) -> DataFrame:
    """Every state of each stored item, with the days ``from_day`` to ``until_day`` on which orders meet it.

    A null ``from_day`` is the stored state, a null ``until_day`` the last one.  ``gone`` has
    the day on which an item was deleted.
    """
    target = F.col("target_id").alias("item_id")
    menu = changes.filter((F.col("entity") == "menu_item") & F.col("op").isin("edit", "toggle"))
    values = F.struct(strip(F.col("name")).alias("name"), "category_id", "price")
    daily = menu.groupBy(target, "day").agg(
        F.max_by(F.when(F.col("op") == "edit", values), F.when(F.col("op") == "edit", F.struct("seq", "change_id"))).alias("edit"),
        F.count_if(F.col("op") == "toggle").alias("toggles"))
    stored = menu_item.select("item_id", F.lit(None).cast("date").alias("day"), F.struct("name", "category_id", "price").alias("edit"),
                              F.lit(0).cast("bigint").alias("toggles"))
    so_far = Window.partitionBy("item_id").orderBy(F.asc_nulls_first("day"))
    known = menu_item.select("item_id", F.col("is_available").alias("at_first"))
    states = (stored.unionByName(daily).join(known, "item_id")
              .withColumn("now", F.last("edit", ignorenulls=True).over(so_far))
              .withColumn("flips", F.sum("toggles").over(so_far))
              .withColumn("until_day", F.lead("day").over(so_far)))
    states = states.select("item_id", "now.*", ((F.col("flips") % 2 == 1) != F.col("at_first")).alias("is_available"),
                           F.date_add("day", 1).alias("from_day"), "until_day")
    if gone:
        deleted = menu_item.sparkSession.createDataFrame(list(gone.items()), "item_id BIGINT, gone DATE")
        states = (states.join(deleted, "item_id", "left")
                  .filter(F.col("gone").isNull() | F.col("from_day").isNull() | (F.col("from_day") <= F.col("gone")))
                  .withColumn("until_day", F.least("until_day", "gone")).drop("gone"))
    return states


def menu_of_each_day(states: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``item_id, day, price, is_available`` for every day from ``first`` to ``last``: a calendar of the menu."""
    start = F.greatest(F.coalesce("from_day", F.lit(first)), F.lit(first))
    end = F.least(F.coalesce("until_day", F.lit(last)), F.lit(last))
    return (states.withColumn("start", start).withColumn("end", end).filter("start <= end")
            .select("item_id", F.explode(F.sequence("start", "end")).alias("day"), "price", "is_available"))


def deleted_items(menu_item: DataFrame, changes: DataFrame, order_item: DataFrame, checked: DataFrame, patron: DataFrame,
                  first: dt.date, last: dt.date) -> dict[int, dt.date]:
    """The day on which each deleted item went.  An item with sales, of that day too, cannot be deleted.

    Stored sales settle nearly all.  For an item never sold before, the days' own orders decide, which
    in turn depend on earlier deletions: only then are orders priced once for each such day.
    The menu is master data, so its deletions fit the driver.
    """
    asked = (changes.filter((F.col("entity") == "menu_item") & (F.col("op") == "delete"))
             .select(F.col("target_id").alias("item_id"), "day").distinct().join(menu_item, "item_id", "left_semi"))
    unsold = asked.join(order_item.select("item_id"), "item_id", "left_anti")
    waiting: dict[dt.date, set[int]] = {}
    for item, day in unsold.collect():
        waiting.setdefault(day, set()).add(item)
    gone: dict[int, dt.date] = {}
    for day in sorted(waiting):
        items = waiting[day] - set(gone)
        if not items:
            continue
        named = checked.filter((F.col("day") <= F.lit(day)) & F.exists("lines_kept", lambda x: x["item_id"].isin(list(items))))
        menu = menu_of_each_day(menu_states(menu_item, changes, gone), first, last)
        ok = O.priced_requests(named, menu, partial(O.price_lines, day="day")).filter(F.col("outcome") == "priced")
        posted = ok.filter("customer_id IS NULL").unionByName(ok.join(patron, "customer_id", "left_semi").select(*ok.columns))
        sold = {r[0] for r in posted.select(F.explode("lines_kept.item_id").alias("item")).filter(F.col("item").isin(list(items)))
                .distinct().collect()}
        gone.update(dict.fromkeys(items - sold, day))
    return gone


# ----------------------------------------------------------------- new keys

def numbered(rows: DataFrame, order: list[str], name: str, taken: list[tuple[DataFrame, str]]) -> DataFrame:
    """Give ``rows`` keys in ``order``, above all that ``taken`` has, tables and requests alike.

    Later days get higher keys, so days closed in several runs get the same as in one.
    """
    top = max(df.agg(F.max(column)).first()[0] or 0 for df, column in taken)
    return number_rows(rows, [F.col(c) for c in order], name).withColumn(name, F.col(name) + F.lit(top))


# ----------------------------------------------------------------- all days at once

@dataclass
class ClosedDays:
    """One row per day, and the tables as the last day leaves them; of orders' lines, payments and restocks, only new rows."""
    report: DataFrame
    tables: dict[str, DataFrame]
    appended: dict[str, DataFrame]


def cancelled_on(cancels: DataFrame, orders: DataFrame) -> DataFrame:
    """``orders (order_id, posted, ...)`` that were cancelled, with the first ``day`` that names them once they are posted."""
    found = cancels.select("order_id", F.col("day").alias("asked")).join(orders, "order_id")
    on_time = found.filter(F.col("posted").isNull() | (F.col("asked") >= F.col("posted")))
    return on_time.groupBy(*orders.columns).agg(F.min("asked").alias("day"))


def low_stock_changes(ingredient: DataFrame, restocks: DataFrame, changes: DataFrame, added: DataFrame) -> DataFrame:
    """``day, low_change``: how many more ingredients are low at each day's end; a null day has those low at first."""
    edits = changes.filter((F.col("entity") == "ingredient") & (F.col("op") == "edit"))
    daily = (restocks.select("ingredient_id", "day", F.col("qty_added").alias("qty"), F.lit(None).cast("struct<level:decimal(12,2)>").alias("edit"),
                             F.lit(None).cast("struct<seq:bigint,change_id:bigint>").alias("at"))
             .unionByName(edits.select(F.col("target_id").alias("ingredient_id"), "day", F.lit(None).cast("decimal(12,2)").alias("qty"),
                                       F.struct(F.col("reorder_level").alias("level")).alias("edit"), F.struct("seq", "change_id").alias("at")))
             .groupBy("ingredient_id", "day").agg(F.sum("qty").alias("qty"), F.max_by("edit", "at").alias("edit")))
    stored = ingredient.select("ingredient_id", F.lit(None).cast("date").alias("day"), F.col("stock_qty").alias("qty"),
                               F.struct(F.col("reorder_level").alias("level")).alias("edit"))
    so_far = Window.partitionBy("ingredient_id").orderBy(F.asc_nulls_first("day"))
    low = F.coalesce(F.sum("qty").over(so_far) <= F.last("edit", ignorenulls=True).over(so_far)["level"], F.lit(False)).cast("int")
    states = (stored.unionByName(daily).join(ingredient.select("ingredient_id"), "ingredient_id", "left_semi")
              .withColumn("low", low).withColumn("low_change", F.col("low") - F.coalesce(F.lag("low").over(so_far), F.lit(0))))
    new = added.select("day", F.coalesce(F.col("stock_qty") <= F.col("reorder_level"), F.lit(False)).cast("int").alias("low_change"))
    return states.select("day", "low_change").unionByName(new).groupBy("day").agg(F.sum("low_change").alias("low_change"))


def edited(stored: DataFrame, key: str, entity: str, columns: list[str], changes: DataFrame) -> DataFrame:
    """``stored`` with each row's last edit, if it has any."""
    new = latest_edits(changes, entity, columns, _EDIT_ORDER).select(F.col("target_id").alias(key), F.struct(*columns).alias("edit"))
    out = stored.join(new, key, "left")

    def value(name: str) -> Column:
        edit = F.col("edit")[name]
        return F.when(F.col("edit").isNotNull(), strip(edit) if name in ("name", "contact", "unit") else edit).otherwise(F.col(name))

    return out.withColumns({name: value(name) for name in columns}).drop("edit")


def close_days(feeds: dict[str, DataFrame], whole_feeds: dict[str, DataFrame], t, restocks: DataFrame, stage, rules=RULES) -> ClosedDays:
    """Apply all requests of ``feeds`` to the tables ``t``, day by day.

    ``feeds`` has the distinct, dated requests to apply; ``whole_feeds`` all there are, whose
    ids new rows must not take.  ``restocks`` are the checked restock requests.  ``stage(df, name)``
    writes an intermediate result that several outputs share.
    """
    changes, cancels = feeds["master_change"], feeds["cancel_request"]
    requests, all_changes = whole_feeds["order_request"], whole_feeds["master_change"]

    def adds(entity: str) -> DataFrame:
        return changes.filter((F.col("entity") == entity) & (F.col("op") == "add"))

    def targets(entity: str) -> tuple[DataFrame, str]:
        return all_changes.filter(F.col("entity") == entity), "target_id"

    # Orders: checked, priced at their day's menu, and replayed with cancellations and resets.
    checked = stage(O.checked_requests(feeds["order_request"], rules.max_qty, distinct=False), "checked")
    first, last = checked.agg(F.min("day"), F.max("day")).first()
    first, last = first or dt.date(2000, 1, 1), last or dt.date(2000, 1, 1)
    gone = deleted_items(t.menu_item, changes, t.order_item, checked, t.patron, first, last)
    states = stage(menu_states(t.menu_item, changes, gone), "menu_states")
    menu = menu_of_each_day(states, first, last)
    priced = stage(O.priced_requests(checked, menu, partial(O.price_lines, day="day")), "priced")
    ok = priced.filter(F.col("outcome") == "priced")
    members = ok.filter(F.col("customer_id").isNotNull())
    resets = (changes.filter((F.col("entity") == "patron") & (F.col("op") == "reset"))
              .select(F.col("target_id").alias("customer_id"), "day", "ts", F.lit(RESET).alias("kind"), F.col("change_id").alias("event_id")))
    events = stage(order_and_cancel_events(members, cancels, t.order_header, at=("day",)).unionByName(event_frame(resets)), "events")
    replayed = replay(events.unionByName(opening_events(t.patron, events)), ("kind", "ts", "event_id"), rules)
    replayed.runs = stage(replayed.runs, "replayed")

    # New customers: walk-ins, and those added by hand after the day's orders.
    walkins = checked.filter((F.col("outcome") == "valid") & F.col("customer_id").isNull()).select(
        "day", F.lit(0).alias("source"), F.col("order_id").alias("source_id"),
        walk_in_name(F.col("name_type"), F.col("surname"), F.col("firstname"), F.col("nickname")).alias("name"), F.lit(NO_CONTACT).alias("contact"))
    people = walkins.unionByName(adds("patron").select(
        "day", F.lit(1).alias("source"), F.col("change_id").alias("source_id"), strip(F.col("name")).alias("name"), strip(F.col("contact")).alias("contact")))
    people = stage(numbered(people, ["day", "source", "source_id"], "customer_id",
                            [(t.patron, "customer_id"), (requests, "customer_id"), targets("patron")]), "new_patrons")
    walkin_ids = people.filter("source = 0").select(F.col("source_id").alias("order_id"), F.col("customer_id").alias("walkin_id"))

    free = ok.filter(F.col("customer_id").isNull()).join(walkin_ids, "order_id").select(
        "order_id", F.lit("accepted").alias("outcome"), F.lit(None).cast("string").alias("reason"), F.col("walkin_id").alias("customer_id"),
        F.lit(0).cast("decimal(18,2)").alias("discount"), F.lit(0).cast("bigint").alias("points_used"), F.col("subtotal").alias("total"),
        points_earned(F.col("subtotal"), rules.peso_per_point).alias("earned"), F.lit(True).alias("walkin"))
    taken = members_of(members, t.patron, replayed, rules).withColumn("walkin", F.lit(False)).unionByName(free)
    refused = (checked.filter(F.col("outcome") == "rejected").select("order_id", "reason", "customer_id")
               .unionByName(priced.filter(F.col("outcome") == "rejected").select("order_id", "reason", "customer_id"))
               .withColumn("outcome", F.lit("rejected")).withColumn("walkin", F.col("customer_id").isNull())
               .join(walkin_ids, "order_id", "left").withColumn("customer_id", F.coalesce("customer_id", "walkin_id")).drop("walkin_id"))
    outcomes = stage(taken.unionByName(refused, allowMissingColumns=True)
                     .join(checked.select("order_id", "day", "ts", "payment_method", "lines_kept"), "order_id"), "outcomes")
    accepted = outcomes.filter(F.col("outcome") == "accepted")

    # Each order is cancelled at most once, whatever its age.
    posted = accepted.select("order_id", F.col("day").alias("posted"), F.lit("completed").alias("status"), "walkin", "earned")
    stored = t.order_header.select("order_id", F.lit(None).cast("date").alias("posted"), "status", F.lit(False).alias("walkin"),
                                   F.lit(0).cast("bigint").alias("earned"))
    cancelled = stage(cancelled_on(cancels, stored.unionByName(posted)), "cancelled")
    added = adds("ingredient").select("day", "change_id", strip(F.col("name")).alias("name"), strip(F.col("unit")).alias("unit"), "stock_qty", "reorder_level")
    received = restocks.filter(F.col("outcome") == "accepted")

    # The report: figures of each day, and running totals from what each day changes.
    accepted_flag = (F.col("outcome") == "accepted").cast("int")
    figures = [
        *[feed.select("day").distinct() for feed in feeds.values()],
        outcomes.groupBy("day").agg(F.sum(accepted_flag).alias("orders_accepted"), F.sum(1 - accepted_flag).alias("orders_rejected"),
                                    F.sum("total").alias("net_sales"), F.sum(F.when(F.col("walkin"), F.col("earned"))).alias("points_change")),
        cancelled.filter("status = 'completed'").groupBy("day").agg(
            F.count(F.lit(1)).alias("orders_cancelled"), (-F.sum(F.when(F.col("walkin"), F.col("earned")))).alias("points_change")),
        received.groupBy("day").agg(F.count(F.lit(1)).alias("restocks_accepted")),
        replayed.runs.filter("known").groupBy("day").agg(F.sum("points_change").alias("points_change")),
        t.patron.agg(F.sum("loyalty_points").alias("points_change")).withColumn("day", F.lit(None).cast("date")),
        low_stock_changes(t.ingredient, received, changes, added),
    ]
    daily = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), figures)
    counts = ("orders_accepted", "orders_rejected", "net_sales", "orders_cancelled", "restocks_accepted", "points_change", "low_change")
    daily = daily.groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    # One row per calendar day: a single task orders them.
    so_far = Window.orderBy(F.asc_nulls_first("day"))
    report = (daily.withColumn("outstanding_points", F.sum("points_change").over(so_far))
              .withColumn("low_stock", F.sum("low_change").over(so_far)).filter("day IS NOT NULL"))

    # The tables as the last day leaves them.
    balances = replayed.balances().select("customer_id", F.col("points").alias("_points"), from_cents(F.col("spent_c")).alias("_spent"))
    members_now = (edited(t.patron, "customer_id", "patron", ["name", "contact"], changes).join(balances, "customer_id", "left")
                   .withColumn("loyalty_points", F.coalesce("_points", "loyalty_points")).withColumn("total_spent", F.coalesce("_spent", "total_spent")))
    kept = accepted.filter("walkin").join(cancelled.select("order_id"), "order_id", "left_anti").select("customer_id", "earned", "total")
    new_people = (people.join(kept, "customer_id", "left").withColumn("loyalty_points", F.coalesce("earned", F.lit(0)))
                  .withColumn("total_spent", F.coalesce("total", F.lit(0))))
    new_items = numbered(adds("menu_item").select("day", "change_id", strip(F.col("name")).alias("name"), "category_id", "price",
                                                  F.lit(True).alias("is_available")), ["day", "change_id"], "item_id",
                         [(t.menu_item, "item_id"), targets("menu_item"), (requests.select(F.explode("lines.item_id").alias("item_id")), "item_id")])
    stock = (edited(t.ingredient, "ingredient_id", "ingredient", ["name", "unit", "reorder_level"], changes)
             .join(received.groupBy("ingredient_id").agg(F.sum("qty_added").alias("_added")), "ingredient_id", "left")
             .withColumn("stock_qty", F.col("stock_qty") + F.coalesce("_added", F.lit(0))))
    new_stock = numbered(added, ["day", "change_id"], "ingredient_id",
                         [(t.ingredient, "ingredient_id"), targets("ingredient"), (whole_feeds["restock_request"], "ingredient_id")])
    headers = t.order_header.unionByName(conform(accepted.select(
        "order_id", "customer_id", F.col("ts").alias("order_date"), F.col("total").alias("total_amount"), F.lit("completed").alias("status")),
        schemas.ORDER_HEADER))
    hit = cancelled.select("order_id", F.lit(True).alias("_hit"))
    lines = (accepted.select("order_id", "day", F.posexplode("lines_kept").alias("pos", "x"))
             .select("order_id", "day", "pos", F.col("x.item_id").alias("item_id"), F.col("x.quantity").alias("quantity"))
             .join(menu.select("item_id", "day", F.col("price").alias("unit_price")), ["item_id", "day"]))
    tables = {
        "patron": conform(members_now, schemas.PATRON).unionByName(conform(new_people, schemas.PATRON)),
        "menu_item": conform(states.filter("until_day IS NULL"), schemas.MENU_ITEM).unionByName(conform(new_items, schemas.MENU_ITEM)),
        "ingredient": conform(stock, schemas.INGREDIENT).unionByName(conform(new_stock, schemas.INGREDIENT)),
        "order_header": conform(headers.join(hit, "order_id", "left")
                                .withColumn("status", F.when(F.col("_hit"), "cancelled").otherwise(F.col("status"))), schemas.ORDER_HEADER),
    }
    appended = {
        "order_item": conform(numbered(lines, ["day", "order_id", "pos"], "order_item_id", [(t.order_item, "order_item_id")]), schemas.ORDER_ITEM),
        "payment": conform(accepted.select(F.col("order_id").alias("payment_id"), "order_id", F.col("payment_method").alias("method"),
                                           F.col("total").alias("amount_paid")), schemas.PAYMENT),
        "restock_log": conform(received.withColumnRenamed("ts", "restock_date"), schemas.RESTOCK_LOG),
    }
    return ClosedDays(conform(report, REPORT), tables, appended)
