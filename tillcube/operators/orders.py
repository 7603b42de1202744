"""Order requests: validation, walk-in registration, pricing, redemption, quotes.

A failed request becomes a row with a reason; one failure never stops a batch.
Requests carry their lines as an array, which validation checks in place; pricing
joins the lines to the menu and sums them per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcube.functions.frames import conform
from tillcube.functions.money import amount, points_earned, redemption
from tillcube.functions.text import walk_in_name
from tillcube.rules import NO_CONTACT, RULES

LINES = "ARRAY<STRUCT<item_id: BIGINT, quantity: INT>>"


def unique_requests(order_request: DataFrame) -> DataFrame:
    """Requests with retries removed (a retry repeats the whole row, same ``order_id``)."""
    return order_request.dropDuplicates(["order_id"])


def _qty(x: Column) -> Column:
    return F.coalesce(x["quantity"], F.lit(0))


def checked_requests(order_request: DataFrame, max_qty: int = RULES.max_qty,
                     distinct: bool = True) -> DataFrame:
    """Distinct requests with ``outcome``, ``reason`` and ``lines_kept``.

    Any line above ``max_qty`` rejects the order; otherwise lines of zero or
    less (NULL counts as 0) are dropped and an order left with none is empty.
    ``distinct=False`` skips removing retries (the caller already did).
    """
    reqs = unique_requests(order_request) if distinct else order_request
    over = F.exists("lines", lambda x: _qty(x) > max_qty)
    kept = F.filter("lines", lambda x: _qty(x) > 0)
    reason = F.when(over, F.lit("qty_over_limit")).when(F.size(kept) == 0, F.lit("empty_order"))
    return (reqs.withColumn("reason", reason)
            .withColumn("outcome", F.when(F.col("reason").isNull(), "valid").otherwise("rejected"))
            .withColumn("lines_kept", F.when(F.col("reason").isNull(), kept)))


def validate_orders(order_request: DataFrame, max_qty: int = RULES.max_qty) -> DataFrame:
    return conform(checked_requests(order_request, max_qty),
                   f"order_id BIGINT, outcome STRING, reason STRING, lines_kept {LINES}")


def new_ids(rows: DataFrame, source_id: str, taken: list[tuple[DataFrame, str]], name: str) -> DataFrame:
    """Give each row a new key above every key of ``taken``, pairs of a table and its column.

    Requests name keys too, also such that do not exist yet: a new row must not get one of them.
    key = max(taken key) + (row's ``source_id`` - min ``source_id``) + 1, so
    keys are distinct, stable on a rerun and need no global numbering pass.
    """
    tops = [df.agg(F.coalesce(F.max(column), F.lit(0))).scalar() for df, column in taken]
    top = F.greatest(*tops) if len(tops) > 1 else tops[0]
    low = rows.agg(F.min(source_id)).scalar()
    return rows.withColumn(name, (top + F.col(source_id) - low + 1).cast("bigint"))


WALKIN_COLUMNS = ("order_id BIGINT, customer_id BIGINT, name STRING, contact STRING, "
                  "loyalty_points BIGINT, total_spent DECIMAL(12,2)")


def register_walkins(checked: DataFrame, patron: DataFrame) -> DataFrame:
    """A new customer for each valid request without a customer id (never merged by name)."""
    walkins = checked.filter((F.col("outcome") == "valid") & F.col("customer_id").isNull())
    out = (new_ids(walkins.drop("customer_id"), "order_id", [(patron, "customer_id"), (checked, "customer_id")], "customer_id")
           .withColumn("name", walk_in_name(F.col("name_type"), F.col("surname"),
                                            F.col("firstname"), F.col("nickname")))
           .withColumn("contact", F.lit(NO_CONTACT))
           .withColumn("loyalty_points", F.lit(0))
           .withColumn("total_spent", F.lit(0)))
    return conform(out, WALKIN_COLUMNS)


# ----------------------------------------------------------------- pricing

def price_lines(requests: DataFrame, menu_item: DataFrame, lines: str = "lines_kept",
                clamp: int | None = None, day: str | None = None) -> DataFrame:
    """Add ``subtotal`` and ``all_available`` to each request from its ``lines`` array.

    ``all_available`` is false when any line names an unknown or unavailable
    item; the subtotal counts only lines with a positive quantity and a known,
    available item (a caller that rejects on ``all_available`` never uses it
    otherwise).  ``clamp`` caps each quantity.  With ``day``, a column of both tables,
    each request takes the menu of its day.  Lines join the menu by hash, so a
    line costs the same whatever the menu's size.
    """
    def qty(x):
        q = _qty(x)
        return F.least(q, F.lit(clamp)) if clamp is not None else q

    by_day = [day] if day else []
    avail = menu_item.filter(F.col("is_available")).select("item_id", "price", *by_day)
    exploded = requests.select("order_id", *by_day, F.posexplode_outer(lines).alias("pos", "x")).withColumn("item_id", F.col("x.item_id"))
    per_line = (exploded.join(avail, ["item_id", *by_day], "left")
                .groupBy("order_id")
                .agg(F.bool_and(F.col("x").isNull() | F.col("price").isNotNull()).alias("all_available"),
                     F.sum(F.when((qty(F.col("x")) > 0) & F.col("price").isNotNull(),
                                  qty(F.col("x")) * F.col("price"))).alias("subtotal")))
    return (requests.join(per_line, "order_id", "left")
            .withColumn("subtotal", F.coalesce(amount(F.col("subtotal")), F.lit(0).cast("decimal(18,2)")))
            .withColumn("all_available", F.coalesce("all_available", F.lit(True))))


def priced_requests(checked: DataFrame, menu_item: DataFrame, price=price_lines) -> DataFrame:
    """Valid requests priced at current menu prices; an unknown or unavailable item
    rejects the order ('item_unavailable')."""
    valid = checked.filter(F.col("outcome") == "valid")
    p = price(valid, menu_item)
    return (p.withColumn("outcome", F.when(F.col("all_available"), "priced").otherwise("rejected"))
            .withColumn("reason", F.when(~F.col("all_available"), F.lit("item_unavailable")))
            .withColumn("subtotal", F.when(F.col("all_available"), F.col("subtotal"))))


def price_orders(checked: DataFrame, menu_item: DataFrame) -> DataFrame:
    return conform(priced_requests(checked, menu_item),
                   "order_id BIGINT, outcome STRING, reason STRING, subtotal DECIMAL(18,2)")


def redeem_points(priced: DataFrame, patron: DataFrame, rules=RULES) -> DataFrame:
    """Discount each priced request of a known customer against the customer's
    opening balance (not chained between requests)."""
    ok = priced.filter(F.col("outcome") == "priced")
    joined = ok.join(patron.select("customer_id", "loyalty_points"), "customer_id")
    discount, used = redemption(F.col("loyalty_points"), F.col("subtotal"), F.col("redeem"), rules)
    out = (joined.withColumn("discount", discount).withColumn("points_used", used)
           .withColumn("total", F.col("subtotal") - F.col("discount")))
    return conform(out, "order_id BIGINT, customer_id BIGINT, subtotal DECIMAL(18,2), "
                        "discount DECIMAL(18,2), points_used BIGINT, total DECIMAL(18,2)")


def quote_orders(order_request: DataFrame, menu_item: DataFrame, patron: DataFrame,
                 rules=RULES) -> DataFrame:
    """What-if prices as the order form previews them; changes nothing.

    Quantities are clamped to the line limit; unusable lines count for nothing.
    """
    reqs = unique_requests(order_request)
    p = price_lines(reqs, menu_item, lines="lines", clamp=rules.max_qty)
    # Walk-ins (no customer id) have no balance to look up: keep them out of the
    # join, where their NULL keys would all land in one partition.
    balance = patron.select("customer_id", F.col("loyalty_points").alias("_points"))
    members = p.filter(F.col("customer_id").isNotNull()).join(balance, "customer_id", "left")
    walkins = p.filter(F.col("customer_id").isNull()).withColumn("_points", F.lit(None).cast("bigint"))
    p = members.unionByName(walkins).withColumn("_points", F.coalesce("_points", F.lit(0)))
    discount, _ = redemption(F.col("_points"), F.col("subtotal"), F.col("redeem"), rules)
    out = (p.withColumn("discount", discount)
           .withColumn("total", F.col("subtotal") - F.col("discount"))
           .withColumn("points_to_earn", points_earned(F.col("total"), rules.peso_per_point)))
    return conform(out, "order_id BIGINT, subtotal DECIMAL(18,2), discount DECIMAL(18,2), "
                        "total DECIMAL(18,2), points_to_earn BIGINT")


# ------------------------------------------------ the same results as DuckDB SQL, for the tests

_DISTINCT_REQUESTS = "SELECT DISTINCT ON (order_id) * FROM order_request"

CHECKED_REQUESTS_SQL = f"""
WITH r AS ({_DISTINCT_REQUESTS}),
c AS (SELECT *, len(list_filter(lines, lambda x: coalesce(x.quantity, 0) > 20)) > 0 AS over,
             list_filter(lines, lambda x: coalesce(x.quantity, 0) > 0) AS kept FROM r)
SELECT *, CASE WHEN over THEN 'qty_over_limit' WHEN len(kept) = 0 THEN 'empty_order' END AS reason,
       CASE WHEN over OR len(kept) = 0 THEN 'rejected' ELSE 'valid' END AS outcome,
       CASE WHEN NOT over AND len(kept) > 0 THEN kept END AS lines_kept
FROM c
"""

VALIDATE_ORDERS_SQL = f"SELECT order_id, outcome, reason, lines_kept FROM ({CHECKED_REQUESTS_SQL})"

PRICED_REQUESTS_SQL = f"""
WITH v AS (SELECT * FROM ({CHECKED_REQUESTS_SQL}) WHERE outcome = 'valid'),
l AS (SELECT v.order_id, u.x.item_id AS item_id, u.x.quantity AS quantity
      FROM v, LATERAL (SELECT unnest(v.lines_kept) AS x) u),
p AS (SELECT l.order_id, bool_and(m.item_id IS NOT NULL) AS ok,
             CAST(sum(l.quantity * m.price) AS DECIMAL(18,2)) AS subtotal
      FROM l LEFT JOIN menu_item m ON m.item_id = l.item_id AND m.is_available
      GROUP BY 1)
SELECT v.*, CASE WHEN p.ok THEN 'priced' ELSE 'rejected' END AS priced_outcome,
       CASE WHEN NOT p.ok THEN 'item_unavailable' END AS priced_reason,
       CASE WHEN p.ok THEN p.subtotal END AS subtotal
FROM v JOIN p ON p.order_id = v.order_id
"""

PRICE_ORDERS_SQL = f"""
SELECT order_id, priced_outcome AS outcome, priced_reason AS reason, subtotal FROM ({PRICED_REQUESTS_SQL})
"""

REDEEM_POINTS_SQL = f"""
WITH d AS (
  SELECT r.order_id, r.customer_id, r.subtotal,
         CAST(CASE WHEN r.redeem AND p.loyalty_points >= 100
                   THEN least(floor(p.loyalty_points / 100) * 10, r.subtotal) ELSE 0 END AS DECIMAL(18,2)) AS discount
  FROM ({PRICED_REQUESTS_SQL}) r JOIN patron p ON p.customer_id = r.customer_id
  WHERE r.priced_outcome = 'priced')
SELECT order_id, customer_id, subtotal, discount, CAST(floor(discount / 10) * 100 AS BIGINT) AS points_used,
       CAST(subtotal - discount AS DECIMAL(18,2)) AS total
FROM d
"""

QUOTE_ORDERS_SQL = f"""
WITH r AS ({_DISTINCT_REQUESTS}),
l AS (SELECT r.order_id, least(coalesce(u.x.quantity, 0), 20) AS q, m.price
      FROM r, LATERAL (SELECT unnest(r.lines) AS x) u
      LEFT JOIN menu_item m ON m.item_id = u.x.item_id AND m.is_available),
s AS (SELECT r.order_id, r.redeem, coalesce(p.loyalty_points, 0) AS points,
             CAST(coalesce((SELECT sum(q * price) FROM l WHERE l.order_id = r.order_id AND q > 0
                            AND price IS NOT NULL), 0) AS DECIMAL(18,2)) AS subtotal
      FROM r LEFT JOIN patron p ON p.customer_id = r.customer_id),
d AS (SELECT *, CAST(CASE WHEN redeem AND points >= 100 THEN least(floor(points / 100) * 10, subtotal)
                          ELSE 0 END AS DECIMAL(18,2)) AS discount FROM s)
SELECT order_id, subtotal, discount, CAST(subtotal - discount AS DECIMAL(18,2)) AS total,
       CAST(floor((subtotal - discount) / 10) AS BIGINT) AS points_to_earn
FROM d
"""

REQUEST_OUTCOMES_SQL = f"""
SELECT order_id, outcome, reason, CAST(NULL AS DECIMAL(18,2)) AS subtotal
FROM ({CHECKED_REQUESTS_SQL}) WHERE outcome = 'rejected'
UNION ALL
{PRICE_ORDERS_SQL}
"""
