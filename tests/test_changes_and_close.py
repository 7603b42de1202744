"""Master-data additions and the nightly close, checked against plain counts."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from tests.oracle import data_dir
from tillcube.plans import maintenance
from tillcube.plans import warehouse as warehouse_jobs
from tillcube.rules import TRIM_CHARS
from tillcube.sources.sinks import read_state, saved_state


def _table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


ADDS = [(maintenance.add_customers, "patron", "customer_id", ["name", "contact"]),
        (maintenance.add_menu_items, "menu_item", "item_id", ["name"]),
        (maintenance.add_ingredients, "ingredient", "ingredient_id", ["name", "unit"])]


@pytest.mark.parametrize("job,entity,key,texts", ADDS, ids=[a[1] for a in ADDS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_adds_get_new_unique_keys(spark, job, entity, key, texts, scale):
    root = data_dir(scale)
    changes = {c["change_id"]: c for c in _table(root, "master_change")
               if c["entity"] == entity and c["op"] == "add"}
    existing = {r[key] for r in _table(root, entity)}
    rows = job(spark, root).collect()
    assert sorted(r["change_id"] for r in rows) == sorted(changes)
    ids = [r[key] for r in rows]
    assert len(set(ids)) == len(ids) and not set(ids) & existing
    for r in rows:
        for col in texts:
            raw = changes[r["change_id"]][col]
            assert r[col] == (None if raw is None else raw.strip(TRIM_CHARS))
    if entity == "menu_item":
        assert all(r["is_available"] for r in rows)


def test_close_counts_agree(spark, scratch_dir):
    """Requests are posted against the master data after the day's changes; the
    orders they add, then the cancels, decide the completed count."""
    root = data_dir("sf0.01")
    out = f"{scratch_dir}/close"
    got = warehouse_jobs.end_of_day_close(spark, root, out_dir=out).first()
    accepted = {r["order_id"] for r in spark.read.parquet(f"{out}/posting/order_header").collect()}
    status = {o["order_id"]: o["status"] for o in _table(root, "order_header")}
    status.update({oid: "completed" for oid in accepted})
    for c in _table(root, "cancel_request"):
        if c["order_id"] in status:
            status[c["order_id"]] = "cancelled"
    want = sum(1 for s in status.values() if s == "completed")
    assert got["completed_orders"] == want
    assert got["fact_rows"] > 0


def _left(spark, folder):
    """The tables a close left, each as sorted rows."""
    return {name: sorted(map(str, table.collect())) for name, table in read_state(spark, saved_state(spark, folder)).items()}


def test_a_close_continues_from_the_tables_of_the_last_one(spark, scratch_dir):
    root, first = data_dir("odd"), f"{scratch_dir}/first-day"
    shutil.copytree(root, first)
    for feed in warehouse_jobs.FEEDS:
        table = pq.read_table(f"{root}/{feed}.parquet")
        os.chmod(f"{first}/{feed}.parquet", 0o644)
        pq.write_table(table.slice(0, table.num_rows // 2), f"{first}/{feed}.parquet")
    days = [f"{scratch_dir}/close-{n}" for n in range(3)]
    warehouse_jobs.end_of_day_close(spark, first, days[0]).collect()
    two = warehouse_jobs.end_of_day_close(spark, root, days[1], after=days[0]).first()
    again = warehouse_jobs.end_of_day_close(spark, root, days[2], after=days[1]).first()
    assert two == again

    left, repeated = _left(spark, days[1]), _left(spark, days[2])
    assert left.pop("applied_request") == repeated.pop("applied_request")
    assert left == repeated

    # Both halves' restocks are in the stock once, and no order is posted twice.
    state = read_state(spark, saved_state(spark, days[1]))
    ids = [r.order_id for r in state["order_header"].select("order_id").collect()]
    assert len(ids) == len(set(ids)) > len(_table(root, "order_header"))
    stock = {r["ingredient_id"]: r["stock_qty"] for r in _table(root, "ingredient")}
    suppliers = {r["supplier_id"] for r in _table(root, "stock_supplier")}
    for r in {r["restock_id"]: r for r in _table(root, "restock_request")}.values():
        if r["qty_added"] > 0 and r["ingredient_id"] in stock and r["supplier_id"] in suppliers:
            stock[r["ingredient_id"]] += r["qty_added"]
    now = {r.ingredient_id: r.stock_qty for r in state["ingredient"].collect()}
    assert {i: now[i] for i in stock} == stock
