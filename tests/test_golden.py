"""Golden cases on a nine-order canteen built by the test.

Item 4 and 5 share a name; item 7 is unavailable and unsold.  Order 1 falls in
ISO week 1 of the next year, 2 and 3 on a weekend, 4 has an old price, 6 is
cancelled, 7 pending with no lines, 8 unpaid and 9 paid by an unknown method.
"""

import datetime as dt
import decimal
import os

import pytest

from tillcube import schemas
from tillcube.operators import loyalty, orders
from tillcube.plans import analytics, operations
from tillcube.plans import warehouse as warehouse_jobs

D = decimal.Decimal
T = dt.datetime


def ts(s):
    return T.fromisoformat(s)


# Every name, contact and amount below is made up for the test.
ROWS = {
    "category": [(1, "Meals"), (2, "Drinks"), (3, "Snacks"), (4, "Desserts")],
    "menu_item": [(1, "Chicken Rice", 1, D("65.00"), True), (2, "Noodles", 1, D("45.50"), True),
                  (3, "Iced Tea", 2, D("15.00"), True), (4, "Combo", 1, D("80.00"), True),
                  (5, "Combo", 3, D("25.00"), True), (6, "Candy", 3, D("5.00"), True),
                  (7, "Flan", 4, D("30.00"), False)],
    "patron": [(1, "Reyes, Ana", "N/A", 520, D("5200.00")), (2, "Ben", "N/A", 100, D("1000.00")),
               (3, "Cora", "N/A", 99, D("990.00")), (4, "Walk-in Customer", "N/A", 0, D("0.00")),
               (5, "Dee", "N/A", 500, D("5000.00")), (6, "Eli", "N/A", 499, D("4990.00"))],
    "order_header": [(1, 1, ts("2024-12-30 08:00:00"), D("145.00"), "completed"),
                     (2, 2, ts("2025-01-04 12:30:00"), D("81.00"), "completed"),
                     (3, 1, ts("2025-01-05 23:59:59"), D("105.00"), "completed"),
                     (4, 3, ts("2025-02-03 00:00:00"), D("60.00"), "completed"),
                     (5, 4, ts("2025-04-01 09:00:00"), D("90.50"), "completed"),
                     (6, 2, ts("2025-04-01 10:00:00"), D("65.00"), "cancelled"),
                     (7, 3, ts("2025-04-01 11:00:00"), D("0.00"), "pending"),
                     (8, 4, ts("2025-04-01 12:00:00"), D("15.00"), "completed"),
                     (9, 4, ts("2025-04-02 12:00:00"), D("5.00"), "completed")],
    "order_item": [(1, 1, 1, 2, D("65.00")), (2, 1, 3, 1, D("15.00")), (3, 2, 2, 2, D("45.50")),
                   (4, 3, 4, 1, D("80.00")), (5, 3, 5, 1, D("25.00")), (6, 4, 1, 1, D("60.00")),
                   (7, 5, 2, 1, D("45.50")), (8, 5, 3, 3, D("15.00")), (9, 6, 1, 1, D("65.00")),
                   (10, 8, 3, 1, D("15.00")), (11, 9, 6, 1, D("5.00"))],
    "payment": [(1, 1, "Cash", D("145.00")), (2, 2, "GCash", D("81.00")), (3, 3, "Cash", D("105.00")),
                (4, 4, "Card", D("60.00")), (5, 5, "Cash", D("90.50")), (6, 6, "Cash", D("65.00")),
                (7, 9, "Voucher", D("5.00"))],
    "ingredient": [(1, "Rice", "kg", D("50.00"), D("10.00")), (2, "Chicken", "kg", D("5.00"), D("5.00")),
                   (3, "Oil", "L", D("1.50"), D("4.00")), (4, "Salt", "pack", D("0.00"), D("0.00")),
                   (5, "Tea", "pack", D("5.01"), D("5.00"))],
    "stock_supplier": [(1, "North Farm"), (2, "City Wholesale")],
}


@pytest.fixture(scope="module")
def canteen(spark, scratch_dir):
    root = os.path.join(scratch_dir, "canteen")
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, schemas.OPERATIONAL[name]).coalesce(1).write.mode("overwrite") \
            .parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_time_dimension(spark, canteen):
    days = {r["full_date"]: r for r in analytics.dim_time(spark, canteen).collect()}
    assert len(days) == 6
    first = days[dt.date(2024, 12, 30)]
    assert (first["week"], first["quarter"], first["year"], first["day_of_week"]) == (1, 4, 2024, "Monday")
    assert first["time_id"] == 20241230 and first["month"] == "December" and not first["is_weekend"]
    assert days[dt.date(2025, 1, 4)]["is_weekend"] and days[dt.date(2025, 1, 5)]["is_weekend"]


def test_extract_facts_and_rejects(spark, canteen):
    assert analytics.sales_extract(spark, canteen).count() == 9
    assert analytics.fact_sales(spark, canteen).count() == 8
    assert rows(analytics.sync_status(spark, canteen)) == [(7, 8, dt.date(2025, 4, 1))]


def test_kpis_and_reports(spark, canteen):
    assert rows(analytics.sales_kpis(spark, canteen)) == [(D("491.50"), 7, 12)]
    assert rows(analytics.report_revenue(spark, canteen)) == [
        (2024, 12, "December", D("145.00"), 3, D("87.00"), D("58.00")),
        (2025, 1, "January", D("196.00"), 4, D("117.60"), D("78.40")),
        (2025, 2, "February", D("60.00"), 1, D("36.00"), D("24.00")),
        (2025, 4, "April", D("90.50"), 4, D("54.30"), D("36.20"))]
    assert rows(analytics.report_revenue_total(spark, canteen))[-1] == (
        None, None, None, D("491.50"), 12, D("294.90"), D("196.60"))
    assert rows(analytics.report_payment(spark, canteen)) == [
        ("Cash", 6, D("340.50")), ("GCash", 1, D("91.00")), ("Card", 1, D("60.00"))]


def test_olap(spark, canteen):
    assert [(c, i, n, r) for c, i, n, r, _ in rows(analytics.drilldown(spark, canteen))] == [
        ("Drinks", "Iced Tea", 4, D("60.00")), ("Meals", "Chicken Rice", 3, D("190.00")),
        ("Meals", "Noodles", 3, D("136.50")), ("Meals", "Combo", 1, D("80.00")),
        ("Snacks", "Combo", 1, D("25.00"))]
    assert [f for *_, f in rows(analytics.drilldown(spark, canteen))] == [True, True, False, False, True]
    assert rows(analytics.slice_weekend(spark, canteen)) == [("Combo", 2, D("105.00")), ("Noodles", 2, D("91.00"))]
    assert [(m, r) for _, _, m, _, r in rows(analytics.dice(spark, canteen))] == [
        ("January", D("80.00")), ("April", D("45.50"))]
    assert rows(analytics.best_seller(spark, canteen)) == [("Iced Tea", 4)]
    assert sorted(rows(analytics.revenue_by_category(spark, canteen))) == [
        ("Drinks", D("60.00")), ("Meals", D("406.50")), ("Snacks", D("25.00"))]


def test_hierarchy_levels_sum_to_total(spark, canteen):
    out = rows(analytics.rollup_hierarchy(spark, canteen))
    total = [r for r in out if r[0] == "total"]
    assert total == [("total", None, None, None, D("491.50"), 12)]
    for level in ("year", "quarter", "month"):
        assert sum(r[4] for r in out if r[0] == level) == D("491.50")


def test_shares_are_of_the_rows_shown(spark, canteen):
    assert [s for *_, s in rows(analytics.period_top_items(spark, canteen))] == [
        D("38.7"), D("27.8"), D("21.4"), D("12.2")]
    assert [s for *_, s in rows(analytics.period_top_items(spark, canteen, k=2))] == [D("58.2"), D("41.8")]
    weekday = rows(analytics.period_top_items(spark, canteen, period="weekday"))
    weekend = rows(analytics.period_top_items(spark, canteen, period="weekend"))
    assert sum(r[2] for r in weekday) + sum(r[2] for r in weekend) == D("491.50")


def test_operational_figures(spark, canteen):
    assert rows(operations.daily_kpis(spark, canteen, as_of="2025-04-01")) == [(2, D("105.50"))]
    tiers = {r["customer_id"]: r["tier"] for r in operations.customer_tiers(spark, canteen).collect()}
    assert [tiers[i] for i in range(1, 7)] == ["VIP", "Regular", "New", "New", "VIP", "Regular"]
    assert rows(operations.customer_summary(spark, canteen)) == [(6, 1718, "Reyes, Ana")]
    levels = {r["ingredient_id"]: (r["is_low"], r["fill_pct"]) for r in operations.stock_levels(spark, canteen).collect()}
    assert [levels[i] for i in range(1, 6)] == [(False, 100), (True, 33), (True, 13), (True, 100), (False, 33)]


def test_report_cells_and_export(spark, canteen, scratch_dir):
    cells = analytics.format_report(spark, canteen, "payment", "P").collect()
    assert {c["title"] for c in cells} == {"Payment Method Report"}
    assert [c["value"] for c in cells if c["row_no"] == 1] == ["Cash", "6", "P340.50"]
    out = os.path.join(scratch_dir, "export")
    lines = warehouse_jobs.report_export(spark, canteen, "revenue", "2026-03-05 14:07:00", out_dir=out)
    got = sorted((r["line_no"], r["fields"]) for r in lines.collect())
    assert got[:4] == [(1, ["Monthly Revenue Report"]), (2, ["Generated:", "March 05, 2026 02:07 PM"]), (3, []),
                       (4, ["Year", "Month", "Revenue (P)", "Items Sold", "Cost (P)", "Profit (P)"])]
    import csv
    with open(f"{out}/revenue_report_20260305.csv", newline="") as f:
        parsed = list(csv.reader(f))
    assert parsed[1:] == [fields for _, fields in got]


# --------------------------------------------------------------- rule cases

def request_frame(spark, reqs):
    return spark.createDataFrame(reqs, schemas.ORDER_REQUEST)


def test_validation_and_pricing(spark, canteen):
    menu = spark.read.parquet(f"{canteen}/menu_item.parquet")
    t0 = ts("2026-01-01 10:00:00")
    cases = {
        1: ([(1, 20), (3, 0), (2, -1)], ("priced", None, D("1300.00"))),
        2: ([(1, 20), (1, 20)], ("priced", None, D("2600.00"))),
        3: ([(1, 1), (7, 21)], ("rejected", "qty_over_limit", None)),
        4: ([(1, 0)], ("rejected", "empty_order", None)),
        5: ([], ("rejected", "empty_order", None)),
        6: ([(1, 1), (7, 1)], ("rejected", "item_unavailable", None)),
        7: ([(1, 1), (9999, 1)], ("rejected", "item_unavailable", None)),
        8: ([(1, 1), (7, 0)], ("priced", None, D("65.00"))),
        9: ([(1, None), (2, 2)], ("priced", None, D("91.00"))),
    }
    reqs = request_frame(spark, [(oid, t0, 1, None, None, None, None, "Cash", False,
                                  [{"item_id": i, "quantity": q} for i, q in lines])
                                 for oid, (lines, _) in cases.items()])
    checked = orders.checked_requests(reqs)
    early = {r["order_id"]: ("rejected", r["reason"], None)
             for r in checked.filter("outcome = 'rejected'").collect()}
    priced = {r["order_id"]: (r["outcome"], r["reason"], r["subtotal"])
              for r in orders.price_orders(checked, menu).collect()}
    assert {**early, **priced} == {k: v for k, (_, v) in cases.items()}


def test_walk_in_names(spark, canteen):
    patron = spark.read.parquet(f"{canteen}/patron.parquet")
    t0 = ts("2026-01-01 10:00:00")
    line = [{"item_id": 1, "quantity": 1}]
    names = [("full", "Reyes", "Ana", None, "Reyes, Ana"), ("full", None, " Ana\t", None, "Ana"),
             ("full", "", "", "Bo", "Walk-in Customer"), ("nickname", "Reyes", None, "Bo", "Bo"),
             (None, "Reyes", None, " Bo ", "Bo"), ("nickname", None, None, "   ", "Walk-in Customer")]
    reqs = request_frame(spark, [(100 + i, t0, None, nt, s, f, n, "Cash", False, line)
                                 for i, (nt, s, f, n, _) in enumerate(names)])
    out = orders.register_walkins(orders.checked_requests(reqs), patron).collect()
    assert {r["order_id"]: r["name"] for r in out} == {100 + i: e for i, (*_, e) in enumerate(names)}
    ids = [r["customer_id"] for r in out]
    assert len(set(ids)) == len(ids) and min(ids) > 6


REDEMPTION = [  # points, subtotal, redeem -> discount, points_used, total, earned, points_after
    (0, "145.00", False, "0.00", 0, "145.00", 14, 14),
    (99, "91.00", True, "0.00", 0, "91.00", 9, 108),
    (100, "91.00", True, "10.00", 100, "81.00", 8, 8),
    (520, "145.00", True, "50.00", 500, "95.00", 9, 29),
    (520, "145.00", False, "0.00", 0, "145.00", 14, 534),
    (520, "15.00", True, "15.00", 100, "0.00", 0, 420),
    (520, "5.00", True, "5.00", 0, "0.00", 0, 520),
]


def _ledger(spark, opening, events):
    from pyspark.sql import functions as F
    # A made-up customer for the test.
    patron = spark.createDataFrame([(1, "Tess", "N/A", opening, D("0.00"))], schemas.PATRON)
    frames = [loyalty.opening_events(patron)]
    for i, (kind, oid, subtotal, redeem) in enumerate(events):
        stamp = ts("2026-01-01 10:00:00") + dt.timedelta(minutes=i)
        if kind == "order":
            frames.append(spark.createDataFrame(
                [(1, stamp, loyalty.ORDER, oid, oid, int(D(subtotal) * 100), redeem, True)],
                "customer_id BIGINT, ts TIMESTAMP_NTZ, kind INT, event_id BIGINT, order_id BIGINT, "
                "subtotal_c BIGINT, redeem BOOLEAN, tracked BOOLEAN"))
        elif kind == "cancel":
            frames.append(spark.createDataFrame([(1, stamp, loyalty.CANCEL, 1000 + i, oid)],
                                                "customer_id BIGINT, ts TIMESTAMP_NTZ, kind INT, "
                                                "event_id BIGINT, order_id BIGINT"))
        else:
            frames.append(spark.createDataFrame([(1, stamp, loyalty.RESET, 2000 + i)],
                                                "customer_id BIGINT, ts TIMESTAMP_NTZ, kind INT, event_id BIGINT"))
    events_df = frames[0]
    for f in frames[1:]:
        events_df = events_df.unionByName(loyalty.event_frame(f))
    return loyalty.loyalty_ledger(events_df).orderBy(F.col("seq")).collect()


@pytest.mark.parametrize("case", REDEMPTION)
def test_redemption_rule(spark, case):
    points, subtotal, redeem, discount, used, total, earned, after = case
    row = _ledger(spark, points, [("order", 1, subtotal, redeem)])[0]
    assert (row["discount"], row["points_used"], row["total"], row["earned"], row["points"]) == (
        D(discount), used, D(total), earned, after)


def test_ledger_case(spark):
    out = _ledger(spark, 95, [("order", 101, "65.00", False), ("order", 102, "91.00", True),
                              ("cancel", 102, None, None), ("cancel", 102, None, None),
                              ("cancel", 101, None, None), ("order", 103, "45.50", True),
                              ("reset", None, None, None)])
    assert [(r["kind"], r["points"], r["spent"]) for r in out] == [
        ("order", 101, D("65.00")), ("order", 9, D("146.00")), ("cancel", 1, D("65.00")),
        ("cancel", 1, D("65.00")), ("cancel", 0, D("0.00")), ("order", 4, D("45.50")),
        ("reset", 0, D("45.50"))]


def test_order_documents(spark, canteen):
    import json
    from tillcube.operators import operations as ops
    t = {n: spark.read.parquet(f"{canteen}/{n}.parquet") for n in ROWS}
    ids = spark.createDataFrame([(1,), (7,), (99,)], "order_id BIGINT")
    docs = {r["order_id"]: json.loads(r["json"]) for r in ops.order_documents(
        t["order_header"], t["order_item"], t["menu_item"], t["payment"], t["patron"], ids).collect()}
    assert docs[99] == {"success": False}
    assert docs[7]["success"] and docs[7]["items"] == [] and docs[7]["order"]["payment_method"] is None
    assert docs[1]["order"] == {"order_id": 1, "customer_id": 1, "order_date": "2024-12-30 08:00:00",
                                "total_amount": 145.0, "status": "completed", "customer_name": "Reyes, Ana",
                                "payment_method": "Cash"}
    assert docs[1]["items"] == [{"name": "Chicken Rice", "quantity": 2, "unit_price": 65.0, "subtotal": 130.0},
                                {"name": "Iced Tea", "quantity": 1, "unit_price": 15.0, "subtotal": 15.0}]


def test_cancellation_and_its_rerun(spark, canteen):
    from tillcube.operators import loyalty as L
    orders_df = spark.read.parquet(f"{canteen}/order_header.parquet")
    patron = spark.read.parquet(f"{canteen}/patron.parquet")
    cancels = spark.createDataFrame([(1, 1, ts("2025-05-01 09:00:00")), (2, 6, ts("2025-05-01 09:00:00")),
                                     (3, 99, ts("2025-05-01 09:00:00")), (4, 1, ts("2025-05-02 09:00:00"))],
                                    schemas.CANCEL_REQUEST)
    done = L.cancellations(cancels, orders_df)
    assert sorted(rows(done)) == [(1, 1, "completed", 14, D("145.00")), (6, 2, "cancelled", 0, D("0.00"))]
    new_orders, new_patron = L.cancelled_orders(orders_df, done), L.reversed_balances(patron, done)
    balances = {r["customer_id"]: (r["loyalty_points"], r["total_spent"]) for r in new_patron.collect()}
    assert balances[1] == (506, D("5055.00")) and balances[2] == (100, D("1000.00"))
    again = L.cancellations(cancels, new_orders)
    assert sorted(rows(L.reversed_balances(new_patron, again))) == sorted(rows(new_patron))
    assert sorted(rows(L.cancelled_orders(new_orders, again))) == sorted(rows(new_orders))


def test_restock_checks(spark, canteen):
    from tillcube.operators import inventory as I
    ing = spark.read.parquet(f"{canteen}/ingredient.parquet")
    sup = spark.read.parquet(f"{canteen}/stock_supplier.parquet")
    t0 = ts("2026-01-01 07:00:00")
    reqs = spark.createDataFrame([(1, t0, 1, 1, D("10.00")), (1, t0, 1, 1, D("10.00")), (2, t0, 2, 2, D("0.00")),
                                  (3, t0, 9, 1, D("5.00")), (4, t0, 3, None, D("5.00")), (5, t0, 3, 7, D("5.00")),
                                  (6, t0, 3, 2, D("2.50")), (7, t0, 9, None, D("-1.00"))], schemas.RESTOCK_REQUEST)
    checked = I.checked_restocks(reqs, ing, sup)
    assert sorted(rows(I.restock_outcomes(checked))) == [
        (1, 1, "accepted", None), (2, 2, "rejected", "bad_quantity"), (3, 9, "rejected", "unknown_ingredient"),
        (4, 3, "rejected", "unknown_supplier"), (5, 3, "rejected", "unknown_supplier"), (6, 3, "accepted", None),
        (7, 9, "rejected", "bad_quantity")]
    stock = {r["ingredient_id"]: r["stock_qty"] for r in I.restocked_ingredients(ing, checked).collect()}
    assert stock == {1: D("60.00"), 2: D("5.00"), 3: D("4.00"), 4: D("0.00"), 5: D("5.01")}
    assert sorted(r["restock_id"] for r in I.restock_log(checked).collect()) == [1, 6]


def test_month_order_by_name(spark, canteen):
    names = [r["month"] for r in analytics.rollup_monthly(spark, canteen, month_order="name").collect()]
    assert names == ["December", "April", "February", "January"]


def test_document_export_lines_parse(spark, canteen, scratch_dir):
    import glob
    import json
    out = os.path.join(scratch_dir, "docs")
    returned = {r["order_id"]: json.loads(r["json"]) for r in operations.order_document_export(
        spark, canteen, out_dir=out).collect()}
    written = {}
    for path in glob.glob(f"{out}/order_documents/part-*"):
        with open(path) as f:
            for line in f:
                row = json.loads(line)
                written[row["order_id"]] = row["document"]
    assert written == returned and len(written) == 9
