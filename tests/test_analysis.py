"""Analyses of past sales against independent statements of the same results."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.oracle import assert_same, data_dir, duck
from tillcube import schemas
from tillcube.operators import analysis as A
from tillcube.operators import inventory
from tillcube.plans import analysis, maintenance, orders

CASES = [
    ("payment_audit", A.PAYMENT_AUDIT_SQL),
    ("bought_together", A.BOUGHT_TOGETHER_SQL),
    ("customer_retention", A.CUSTOMER_RETENTION_SQL),
    ("stock_movements", inventory.STOCK_MOVEMENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sql, scale):
    root = data_dir(scale)
    assert_same(getattr(analysis, name)(spark, root), duck(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_the_plain_mean(spark, scale):
    root = data_dir(scale)
    got = {(r.item_id, r.day): r for r in analysis.demand_forecast(spark, root).collect()}
    con = duck(root)
    plain = dict(con.execute("""
        WITH s AS (SELECT i.item_id, CAST(o.order_date AS DATE) AS day, i.quantity
                   FROM (SELECT DISTINCT * FROM order_item) i JOIN order_header o USING (order_id) WHERE o.status = 'completed')
        SELECT item_id, sum(quantity) / 364 FROM s
        WHERE day < (SELECT max(day) FROM s) - 27 AND day >= (SELECT max(day) FROM s) - 27 - 364 GROUP BY 1""").fetchall())
    items = con.execute("SELECT count(*) FROM menu_item").fetchone()[0]
    assert len(got) == 28 * items
    ours = sum((r.forecast_units - r.actual_units) ** 2 for r in got.values())
    theirs = sum((plain.get(item, 0) - r.actual_units) ** 2 for (item, _), r in got.items())
    assert ours <= 1.02 * theirs


def test_forecast_ignores_what_it_predicts(spark):
    day = dt.date(2025, 3, 3)
    menu = spark.createDataFrame([(1, "Soup", 1, Decimal(5), True), (2, "Rice", 1, Decimal(2), True)], schemas.MENU_ITEM)
    past = [(1, day - dt.timedelta(7 * w), 13) for w in range(1, 53)]
    columns = "item_id BIGINT, day DATE, units BIGINT"
    later = past + [(2, day, 500)]
    found = [{(r.item_id, r.day): (r.forecast_units, r.actual_units) for r in
              A.demand_forecast(spark.createDataFrame(rows, columns), menu, day).collect()} for rows in (past, later)]
    assert {k: v[0] for k, v in found[0].items()} == {k: v[0] for k, v in found[1].items()}
    assert found[1][1, day] == (pytest.approx(13.0), 0)
    assert found[1][2, day] == (0.0, 500)
    assert found[1][1, day + dt.timedelta(1)] == (0.0, None)
    assert A.demand_forecast(spark.createDataFrame([], columns), menu).count() == 0


def test_last_closing_stock_is_the_posted_stock(spark, scratch_dir):
    root = data_dir("odd")
    maintenance.restock_posting(spark, root, f"{scratch_dir}/movements")
    stock = {r.ingredient_id: r.stock_qty for r in spark.read.parquet(f"{scratch_dir}/movements/ingredient").collect()}
    last = {}
    for r in analysis.stock_movements(spark, root).orderBy("day").collect():
        last[r.ingredient_id] = r.closing_stock
    assert last and all(stock[i] == closing for i, closing in last.items())


def test_tier_changes_follow_the_posted_balances(spark, scratch_dir):
    root = data_dir("sf0.01")
    orders.order_posting(spark, root, f"{scratch_dir}/tiers")
    con = duck(root)
    con.execute(f"CREATE VIEW after AS SELECT * FROM read_parquet('{scratch_dir}/tiers/patron/*.parquet')")
    con.execute(f"CREATE VIEW walkins AS SELECT * FROM read_parquet('{scratch_dir}/tiers/walkins/*.parquet')")
    con.execute("CREATE MACRO tier(p) AS CASE WHEN p >= 500 THEN 'VIP' WHEN p >= 100 THEN 'Regular' ELSE 'New' END")
    assert_same(analysis.tier_changes(spark, root), con, """
        WITH c AS (SELECT CASE WHEN w.order_id IS NULL THEN a.customer_id END AS customer_id, w.order_id,
                          coalesce(p.loyalty_points, 0) AS old_points, a.loyalty_points AS new_points
                   FROM after a LEFT JOIN patron p USING (customer_id) LEFT JOIN walkins w USING (customer_id))
        SELECT customer_id, order_id, tier(old_points), tier(new_points), old_points, new_points
        FROM c WHERE tier(old_points) <> tier(new_points)""")


def test_sampled_top_items_are_close_and_join_less(spark):
    """Estimates from a tenth of the lines stay within five standard errors; the sample is chosen in every scan."""
    from tillcube.plans import analytics
    root = data_dir("sf0.1")
    exact = {r["item_name"]: r["total_sold"] for r in analytics.top_items(spark, root, k=1000).collect()}
    lines = spark.read.parquet(f"{root}/order_item.parquet").count()
    sampled = analytics.approx_top_items(spark, root, k=1000, sample_lines=lines // 10)
    found = {r["item_name"]: r["est_sold"] for r in sampled.collect()}
    assert set(found) <= set(exact) and len(found) > 0.9 * len(exact)
    # An order has at most a few dozen units of an item, so its variance is at most 40 a unit.
    assert all(abs(found[name] - exact[name]) <= 5 * (10 * 40 * exact[name]) ** 0.5 for name in found)
    assert found != exact
    plan = sampled._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("xxhash64(order_id") >= 3
    assert {r["item_name"]: r["est_sold"] for r in analytics.approx_top_items(spark, root, k=1000).collect()} == exact
