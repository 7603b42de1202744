"""Closing many days at once against a plain model that runs one day after another."""

import math
import os
import shutil
from collections import defaultdict
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.oracle import data_dir
from tillcube.plans.days import business_days
from tillcube.sources.sinks import read_state, saved_state

FEEDS = {"order_request": "order_id", "cancel_request": "cancel_id", "restock_request": "restock_id", "master_change": "change_id"}


def _table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _days(root):
    out = defaultdict(lambda: {feed: [] for feed in FEEDS})
    for feed, key in FEEDS.items():
        for row in {r[key]: r for r in _table(root, feed)}.values():
            out[row["ts"].date()][feed].append(row)
    return sorted(out.items())


def sequential(root):
    """Report of each day, then balances, prices, stock and order states after the last."""
    menu = {m["item_id"]: m for m in _table(root, "menu_item")}
    patrons = {p["customer_id"]: [p["loyalty_points"], p["total_spent"]] for p in _table(root, "patron")}
    stock = {i["ingredient_id"]: [i["stock_qty"], i["reorder_level"]] for i in _table(root, "ingredient")}
    suppliers = {s["supplier_id"] for s in _table(root, "stock_supplier")}
    orders = {o["order_id"]: [o["customer_id"], o["total_amount"], o["status"]] for o in _table(root, "order_header")}
    sold = {line["item_id"] for line in _table(root, "order_item")}
    report = []
    for day, feeds in _days(root):
        accepted = rejected = cancelled = restocked = 0
        net = D(0)
        for r in sorted(feeds["order_request"], key=lambda r: (r["ts"], r["order_id"])):
            lines = [x for x in r["lines"] if (x["quantity"] or 0) > 0]
            who = r["customer_id"]
            valid = lines and all((x["quantity"] or 0) <= 20 for x in r["lines"])
            if valid and who is None:
                who = ("walk-in", r["order_id"])
                patrons[who] = [0, D(0)]
            items = [menu.get(x["item_id"]) for x in lines]
            if not valid or who not in patrons or not all(i and i["is_available"] and i["price"] is not None for i in items):
                rejected += 1
                continue
            total = sum(x["quantity"] * i["price"] for x, i in zip(lines, items))
            points = patrons[who][0]
            discount = min(D(points // 100 * 10), total) if r["redeem"] and points >= 100 else D(0)
            total -= discount
            patrons[who][0] += math.floor(total / 10) - int(discount // 10) * 100
            patrons[who][1] += total
            orders[r["order_id"]] = [who, total, "completed"]
            sold |= {x["item_id"] for x in lines}
            accepted, net = accepted + 1, net + total
        for order_id in {c["order_id"] for c in feeds["cancel_request"]} & set(orders):
            who, total, status = orders[order_id]
            if status == "completed":
                cancelled += 1
                if who in patrons:
                    patrons[who] = [max(0, patrons[who][0] - math.floor(total / 10)), max(D(0), patrons[who][1] - total)]
            orders[order_id][2] = "cancelled"
        for r in feeds["restock_request"]:
            if r["qty_added"] > 0 and r["ingredient_id"] in stock and r["supplier_id"] in suppliers:
                stock[r["ingredient_id"]][0] += r["qty_added"]
                restocked += 1
        changes = sorted(feeds["master_change"], key=lambda c: (c["seq"], c["change_id"]))
        for c in changes:
            key = c["target_id"]
            match c["entity"], c["op"]:
                case "patron", "add":
                    patrons["added", c["change_id"]] = [0, D(0)]
                case "patron", "reset" if key in patrons:
                    patrons[key][0] = 0
                case "ingredient", "add":
                    stock["added", c["change_id"]] = [c["stock_qty"], c["reorder_level"]]
                case "ingredient", "edit" if key in stock:
                    stock[key][1] = c["reorder_level"]
                case "menu_item", "edit" if key in menu:
                    menu[key] = menu[key] | {"price": c["price"], "category_id": c["category_id"]}
                case "menu_item", "toggle" if key in menu:
                    menu[key] = menu[key] | {"is_available": not menu[key]["is_available"]}
        for c in changes:
            if c["entity"] == "menu_item" and c["op"] == "delete" and c["target_id"] not in sold:
                menu.pop(c["target_id"], None)
        low = sum(None not in (q, level) and q <= level for q, level in stock.values())
        report.append((day, accepted, rejected, net, cancelled, restocked, sum(p for p, _ in patrons.values()), low))
    return report, patrons, menu, stock, orders


@pytest.fixture(scope="module")
def new_menu(scratch_dir):
    """A canteen that has never sold some of its items, so that they can be deleted unless an order comes first."""
    root = f"{scratch_dir}/new-menu"
    shutil.copytree(data_dir("sf0.01"), root)
    lines = pq.read_table(f"{root}/order_item.parquet")
    changes = pq.read_table(f"{root}/master_change.parquet")
    deleted = {c["target_id"] for c in changes.to_pylist() if c["entity"] == "menu_item" and c["op"] == "delete"}
    requested = {x["item_id"] for r in _table(root, "order_request") for x in r["lines"]}
    # Made up for the test: later deletes of items that are ordered now and then.
    last = max(changes.to_pylist(), key=lambda c: c["ts"])
    more = [last | {"change_id": 10 ** 9 + i, "entity": "menu_item", "op": "delete", "target_id": i, "ts": c["ts"]}
            for i, c in zip(sorted(requested - deleted)[::25], changes.to_pylist()[::9])]
    for name, table in (("order_item", lines.filter(pc.invert(pc.is_in(lines["item_id"], pa.array(deleted | {c["target_id"] for c in more}))))),
                        ("master_change", pa.concat_tables([changes, pa.Table.from_pylist(more, changes.schema)]))):
        os.chmod(f"{root}/{name}.parquet", 0o644)
        pq.write_table(table, f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "new_menu"])
def test_days_equal_sequential_model(spark, scale, scratch_dir, request):
    root = request.getfixturevalue(scale) if scale == "new_menu" else data_dir(scale)
    out = f"{scratch_dir}/days-{scale}"
    got = sorted(tuple(r) for r in business_days(spark, root, out_dir=out).collect())
    report, patrons, menu, stock, orders = sequential(root)
    assert got == report
    left = read_state(spark, saved_state(spark, out))
    balances = {r.customer_id: [r.loyalty_points, r.total_spent] for r in left["patron"].collect()}
    assert {k: balances[k] for k in patrons if isinstance(k, int)} == {k: v for k, v in patrons.items() if isinstance(k, int)}
    assert len(balances) == len(patrons)
    items = {r.item_id: (r.price, r.category_id, r.is_available) for r in left["menu_item"].collect()}
    known = {m["item_id"] for m in _table(root, "menu_item")}
    assert {k: v for k, v in items.items() if k in known} == {k: (m["price"], m["category_id"], m["is_available"]) for k, m in menu.items()}
    if scale == "new_menu":
        assert 0 < len(known) - len(menu) < len({c["target_id"] for c in _table(root, "master_change") if c["op"] == "delete"} & known)
    levels = {r.ingredient_id: [r.stock_qty, r.reorder_level] for r in left["ingredient"].collect()}
    assert {k: levels[k] for k in stock if isinstance(k, int)} == {k: v for k, v in stock.items() if isinstance(k, int)}
    headers = {r.order_id: (r.total_amount, r.status) for r in left["order_header"].collect()}
    assert headers == {k: (total, status) for k, (_, total, status) in orders.items()}
    ids = [r.order_item_id for r in left["order_item"].select("order_item_id").collect()]
    assert len(set(ids)) == len({line["order_item_id"] for line in _table(root, "order_item")}) + sum(
        len([x for x in r["lines"] if (x["quantity"] or 0) > 0]) for r in {r["order_id"]: r for r in _table(root, "order_request")}.values()
        if r["order_id"] in orders)


def test_stopping_and_continuing_gives_the_same_tables(spark, scratch_dir):
    root = data_dir("odd")
    folders = [f"{scratch_dir}/days-part-{n}" for n in range(4)]
    whole = business_days(spark, root, out_dir=folders[0]).collect()
    first = business_days(spark, root, "2026-02-10", folders[1]).collect()
    rest = business_days(spark, root, out_dir=folders[2], after=folders[1]).collect()
    assert sorted(first + rest) == sorted(whole) and first and rest
    assert business_days(spark, root, out_dir=folders[3], after=folders[2]).collect() == []

    def left(folder):
        return {name: sorted(map(str, table.collect())) for name, table in read_state(spark, saved_state(spark, folder)).items()}
    assert left(folders[2]) == left(folders[0]) == left(folders[3])
