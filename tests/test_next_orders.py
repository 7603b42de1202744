"""Forecasts of who orders again and of what they buy, against plain forecasts and small made-up histories."""

import datetime as dt

import pytest

from tests.oracle import data_dir, duck
from tillcube import schemas
from tillcube.operators import next_orders
from tillcube.plans import analysis

FIRST = dt.date(2025, 6, 2)

BOUGHT_SQL = """
CREATE VIEW bought AS
SELECT o.customer_id, i.item_id, CAST(o.order_date AS DATE) AS day
FROM (SELECT DISTINCT * FROM order_item) i JOIN order_header o USING (order_id)
WHERE o.status = 'completed' AND o.customer_id IN (SELECT customer_id FROM patron)
"""


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_return_forecast_is_no_worse_than_the_share_of_periods(spark, scale):
    root = data_dir(scale)
    got = {r.customer_id: r for r in analysis.return_forecast(spark, root).collect()}
    days = {}
    for customer, day in duck(root).execute("""
            SELECT DISTINCT customer_id, CAST(order_date AS DATE) FROM order_header
            WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM patron)""").fetchall():
        days.setdefault(customer, []).append(day)
    first = max(map(max, days.values())) - dt.timedelta(27)
    past = {c: [(first - d).days for d in found if d < first] for c, found in days.items()}
    assert got.keys() == {c for c, ago in past.items() if ago}
    errors = [0.0, 0.0]
    for customer, row in got.items():
        assert row.last_order == first - dt.timedelta(min(past[customer]))
        assert row.returned == (max(days[customer]) >= first) and 0 <= row.chance <= 1
        plain = len({(a - 1) // 28 for a in past[customer] if a <= 364}) / 13
        errors[0] += (row.chance - row.returned) ** 2
        errors[1] += (plain - row.returned) ** 2
    assert errors[0] / len(got) <= errors[1] / len(got) + 0.001


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggestions_are_bought_as_often_as_the_most_popular_items(spark, scale):
    root, con = data_dir(scale), duck(data_dir(scale))
    got = analysis.suggested_items(spark, root).collect()
    con.execute(BOUGHT_SQL)
    first = con.execute("SELECT max(day) - 27 FROM bought").fetchone()[0]
    later = set(con.execute("SELECT customer_id, item_id FROM bought WHERE day >= ?", [first]).fetchall())
    known = {r[0] for r in con.execute("SELECT customer_id FROM bought WHERE day < ?", [first]).fetchall()}
    popular = [r[0] for r in con.execute("""
        SELECT m.item_id FROM menu_item m LEFT JOIN bought b ON b.item_id = m.item_id AND b.day < ?
        WHERE is_available GROUP BY 1 ORDER BY count(b.day) DESC, 1 LIMIT 5""", [first]).fetchall()]
    assert sorted((r.customer_id, r["rank"]) for r in got) == [(c, n) for c in sorted(known) for n in range(1, 6)]
    assert all(r.bought == ((r.customer_id, r.item_id) in later) for r in got)
    assert sum(r.bought for r in got) >= 0.9 * sum((c, i) in later for c in known for i in popular) - 5


def _orders(spark, rows):
    """Made-up completed orders ``(customer, days before the first day, items)``."""
    at = dt.datetime.combine(FIRST, dt.time(12))
    heads = [(n, c, at - dt.timedelta(ago), None, "completed") for n, (c, ago, _) in enumerate(rows)]
    lines = [(100 * n + i, n, item, 1, None) for n, (_, _, items) in enumerate(rows) for i, item in enumerate(items)]
    patron = [(c, "Ana", None, 0, None) for c in {c for c, _, _ in rows} - {None, 99}]  # 99 is not registered
    return (spark.createDataFrame(heads, schemas.ORDER_HEADER), spark.createDataFrame(lines + lines[:2], schemas.ORDER_ITEM),
            spark.createDataFrame(patron, schemas.PATRON))


def test_personal_taste_outweighs_popularity_where_customers_have_one(spark):
    """Each of twenty customers always buys the same item; item 9 is off the menu, customer 99 unknown."""
    past = [(c, 7 * w, [c % 4 + 1]) for c in range(20) for w in range(1, 9)] + [(1, 3, [9]), (99, 5, [3]), (None, 5, [3])]
    later = [(2, -1, [4]), (3, 0, [4]), (50, -2, [1])]
    menu = spark.createDataFrame([(i, f"Dish {i}", 1, None, i != 9) for i in (1, 2, 3, 4, 5, 9)], schemas.MENU_ITEM)
    found = []
    for rows in (past, past + later):
        header, item, patron = _orders(spark, rows)
        purchases = next_orders.item_purchases(item, next_orders.customer_days(header, patron), FIRST)
        found.append({(r.customer_id, r["rank"]): (r.item_id, r.bought) for r in
                      next_orders.suggested_items(purchases, menu, 3).collect()})
    assert {k: v[0] for k, v in found[0].items()} == {k: v[0] for k, v in found[1].items()}
    assert found[0].keys() == {(c, n) for c in range(20) for n in (1, 2, 3)}
    assert all(found[0][c, 1] == (c % 4 + 1, None) for c in range(20))


def test_returns_depend_only_on_earlier_orders(spark):
    """Customer 1 orders every period, 2 stopped a year ago, 3 is new after the first day, 4 is older than the bits reach."""
    past = [(1, 28 * p + 5, [1]) for p in range(24)] + [(2, 28 * p + 5, [1]) for p in range(14, 24)] + [(4, 3000, [1])]
    later = [(2, -3, [1]), (3, 0, [1]), (1, -27, [1])]
    found = []
    for rows in (past, past + later):
        header, _, patron = _orders(spark, rows)
        periods = next_orders.order_periods(next_orders.customer_days(header, patron), FIRST)
        found.append({r.customer_id: r for r in next_orders.return_forecast(periods).collect()})
    assert {c: r.chance for c, r in found[0].items()} == {c: r.chance for c, r in found[1].items()}
    assert found[0].keys() == {1, 2, 4} and found[0][1].chance > 0.9 > 0.1 > found[0][2].chance
    assert [found[0][1].returned, found[1][1].returned, found[1][2].returned, found[1][4].returned] == [None, True, True, False]
    assert found[1][4].last_order == FIRST - dt.timedelta(3000)


def test_no_orders_give_no_rows(spark):
    header, item, menu, patron = (spark.createDataFrame([], s) for s in (
        schemas.ORDER_HEADER, schemas.ORDER_ITEM, schemas.MENU_ITEM, schemas.PATRON))
    days = next_orders.customer_days(header, patron)
    assert next_orders.return_forecast(next_orders.order_periods(days)).count() == 0
    assert next_orders.suggested_items(next_orders.item_purchases(item, days), menu).count() == 0
