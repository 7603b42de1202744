"""Properties that hold on any data: totals agree across queries, results do not
depend on partitioning, every request gets one outcome, balances stay >= 0."""

import decimal
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.oracle import data_dir
from tillcube.functions.money import redemption
from tillcube.operators import cube, warehouse
from tillcube.plans import analytics, operations
from tillcube.plans import orders as order_jobs
from tillcube.sources.tables import Tables

D = decimal.Decimal


def total(df, col):
    return sum((r[col] for r in df.collect()), D(0))


def test_revenue_agrees_across_queries(spark):
    root = data_dir("sf0.01")
    kpi = analytics.sales_kpis(spark, root).first()["total_revenue"]
    assert total(analytics.rollup_monthly(spark, root), "revenue") == kpi
    assert total(analytics.revenue_by_payment(spark, root), "revenue") == kpi
    assert total(analytics.report_payment(spark, root), "revenue") == kpi
    assert total(analytics.report_revenue(spark, root), "total_revenue") == kpi
    by_category = total(analytics.revenue_by_category(spark, root), "revenue")
    assert by_category == total(analytics.report_items(spark, root), "revenue")
    assert by_category == total(analytics.drilldown(spark, root), "revenue") <= kpi
    for levels in (("year", "quarter", "month"), ("year", "week"), ("year", "month", "day")):
        out = cube.rollup_hierarchy(warehouse.build_facts(Tables(spark, root)), levels).collect()
        for level in (*levels, "total"):
            assert sum((r["revenue"] for r in out if r["level"] == level), D(0)) == kpi


def test_weekday_and_weekend_make_all_days(spark):
    root = data_dir("sf0.01")
    parts = [analytics.period_top_items(spark, root, period=p, k=100_000) for p in ("weekday", "weekend", "all")]
    weekday, weekend, every = (total(p, "revenue") for p in parts)
    assert weekday + weekend == every


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir("odd")
    runs = []
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        runs.append((sorted(tuple(r) for r in operations.customer_tiers(spark, root).collect()),
                     sorted(tuple(r) for r in order_jobs.loyalty_ledger(spark, root).collect()),
                     sorted(tuple(r) for r in analytics.drilldown(spark, root).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert runs[0] == runs[1]


def test_every_request_has_one_outcome_and_balances_stay_non_negative(spark, scratch_dir):
    root = data_dir("odd")
    out = f"{scratch_dir}/posting-odd"
    outcomes = order_jobs.order_posting(spark, root, out_dir=out).collect()
    ids = [r["order_id"] for r in outcomes]
    distinct = {r["order_id"] for r in Tables(spark, root).order_request.select("order_id").collect()}
    assert len(ids) == len(set(ids)) and set(ids) == distinct
    assert all((r["outcome"] == "accepted") == (r["reason"] is None) for r in outcomes)
    patron = spark.read.parquet(f"{out}/patron").collect()
    assert all(p["loyalty_points"] >= 0 and p["total_spent"] >= 0 for p in patron)
    ledger = order_jobs.loyalty_ledger(spark, root).collect()
    assert all(r["points"] >= 0 and r["spent"] >= 0 for r in ledger)


cases = st.lists(st.tuples(st.integers(0, 5000), st.integers(0, 500_000), st.booleans()),
                 min_size=1, max_size=200)


@settings(max_examples=5, deadline=None)
@given(cases)
def test_redemption_matches_the_rule(spark, rows):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(i, p, D(c) / 100, r) for i, (p, c, r) in enumerate(rows)],
                               "i INT, points BIGINT, subtotal DECIMAL(18,2), redeem BOOLEAN")
    discount, used = redemption(F.col("points"), F.col("subtotal"), F.col("redeem"))
    got = {r["i"]: (r["d"], r["u"]) for r in df.select("i", discount.alias("d"), used.alias("u")).collect()}
    for i, (p, c, r) in enumerate(rows):
        sub = D(c) / 100
        d = min(D(p // 100 * 10), sub) if r and p >= 100 else D(0)
        assert got[i] == (d.quantize(D("0.01")), math.floor(d / 10) * 100)


def test_dashboard_figures_from_the_cube_equal_the_fact(spark):
    from tillcube.operators import dashboard
    t = Tables(spark, data_dir("odd"))
    facts = warehouse.build_facts(t)
    cube_rows = dashboard.sales_cube(facts)
    for f in (lambda x: dashboard.sales_kpis(x, t.order_header), dashboard.best_seller,
              lambda x: dashboard.period_top_items(x, "weekend"), lambda x: dashboard.period_top_items(x, "weekday"),
              lambda x: dashboard.best_sellers_ranked(x, t.category),
              lambda x: dashboard.dashboard_charts(x, t.category)):
        assert sorted(map(tuple, f(cube_rows).collect())) == sorted(map(tuple, f(facts).collect()))


def test_posting_rerun_writes_the_same_tables(spark, scratch_dir):
    root = data_dir("odd")
    first, second = f"{scratch_dir}/post-a", f"{scratch_dir}/post-b"
    order_jobs.order_posting(spark, root, out_dir=first).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    order_jobs.order_posting(spark, root, out_dir=second).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    for name in ("order_header", "order_item", "payment", "patron", "walkins", "order_rejects"):
        a = sorted(map(tuple, spark.read.parquet(f"{first}/{name}").collect()), key=repr)
        b = sorted(map(tuple, spark.read.parquet(f"{second}/{name}").collect()), key=repr)
        assert a == b, name


def test_large_menu_prices(spark):
    from tillcube.operators import orders as O
    menu = spark.range(60_000).selectExpr("id AS item_id", "CAST(id % 90 + 1 AS DECIMAL(12,2)) AS price", "id % 7 <> 0 AS is_available")
    requests = spark.range(300).selectExpr(
        "id AS order_id", "'valid' AS outcome", "array(struct(id * 190 + 1 AS item_id, 2 AS quantity), "
        "struct(id * 3 + 1 AS item_id, 1 AS quantity)) AS lines_kept")
    want = {}
    for i in range(300):
        items = (i * 190 + 1, i * 3 + 1)
        want[i] = None if any(x % 7 == 0 for x in items) else 2 * (items[0] % 90 + 1) + items[1] % 90 + 1
    got = O.priced_requests(requests, menu).select("order_id", "subtotal").collect()
    assert {r[0]: r[1] if r[1] is None else int(r[1]) for r in got} == want


def test_posting_keeps_large_ids_and_long_orders_apart(spark):
    """Made-up requests: ids above 2^53 and an order of 1,500 lines."""
    from tillcube.operators import posting
    first = 2 ** 53 + 1
    requests = spark.createDataFrame([(first + i, 5) for i in range(3)], "order_id BIGINT, customer_id BIGINT").selectExpr(
        "*", "TIMESTAMP_NTZ'2026-01-01 10:00:00' AS ts", "CAST(NULL AS STRING) AS name_type", "CAST(NULL AS STRING) AS surname",
        "CAST(NULL AS STRING) AS firstname", "CAST(NULL AS STRING) AS nickname", "'Cash' AS payment_method", "false AS redeem",
        "array_repeat(struct(CAST(1 AS BIGINT) AS item_id, 1 AS quantity), 1500) AS lines")
    menu = spark.sql("SELECT CAST(1 AS BIGINT) AS item_id, 'Tea' AS name, CAST(1 AS BIGINT) AS category_id, CAST(2 AS DECIMAL(12,2)) AS price, true AS is_available")
    patron = spark.sql("SELECT CAST(5 AS BIGINT) AS customer_id, 'A' AS name, 'N/A' AS contact, CAST(0 AS BIGINT) AS loyalty_points, CAST(0 AS DECIMAL(12,2)) AS total_spent")
    posted = posting.post_orders(requests, menu, patron, 70)
    assert sorted(r[0] for r in posted.orders.select("order_id").collect()) == [first, first + 1, first + 2]
    ids = [r[0] for r in posted.lines.select("order_item_id").collect()]
    assert sorted(ids) == list(range(71, 71 + 4500))


def test_restocked_ingredients_read_back(spark, scratch_dir):
    from tillcube.plans import maintenance
    from tillcube.sources.sinks import read_table
    root, out = data_dir("odd"), f"{scratch_dir}/restocked"
    maintenance.restock_posting(spark, root, out_dir=out).collect()
    before = {r["ingredient_id"]: r["stock_qty"] for r in spark.read.parquet(f"{root}/ingredient.parquet").collect()}
    added = {}
    for r in read_table(spark, f"{out}/restock_log", "restock_log").collect():
        added[r["ingredient_id"]] = added.get(r["ingredient_id"], 0) + r["qty_added"]
    got = {r["ingredient_id"]: r["stock_qty"] for r in read_table(spark, f"{out}/ingredient", "ingredient").collect()}
    assert got == {i: q + added.get(i, 0) for i, q in before.items()}


def test_menu_search_takes_a_backslash_literally(spark):
    from tillcube.operators.operations import menu_search
    menu = spark.createDataFrame([(1, "a\\b", 1, True), (2, "ab", 1, True)], "item_id BIGINT, name STRING, category_id BIGINT, is_available BOOLEAN")
    menu = menu.selectExpr("*", "CAST(1 AS DECIMAL(12,2)) AS price")
    kinds = spark.createDataFrame([(1, "x")], "category_id BIGINT, name STRING")
    for search in ("a\\b", "a\\"):
        assert [r["item_id"] for r in menu_search(menu, kinds, search).collect()] == [1]

