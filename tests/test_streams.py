"""Streams equal their batch twins, across several micro-batches and a restart.

Each feed is the table cut into several files; the first part is processed,
the query stops, the rest arrives and the query resumes from its checkpoint.
"""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_same, data_dir, duck
from tillcube.operators import inventory, orders
from tillcube.plans import orders as order_jobs
from tillcube.streaming import live, loyalty


def cut(root, feed, name, parts, upto=None, key=None):
    """Write ``name`` as ``parts`` files into ``feed`` (only the first ``upto``)."""
    table = pq.read_table(f"{root}/{name}.parquet")
    if key:
        table = table.sort_by(key)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(parts if upto is None else upto):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), f"{feed}/{name}-{i:03d}.parquet")


@pytest.fixture
def feed(scratch_dir, request):
    path = os.path.join(scratch_dir, "feeds", request.node.name.replace("[", "_").replace("]", ""))
    os.makedirs(path, exist_ok=True)
    return path


def outputs(feed):
    """Sink and checkpoint folder of a test, beside (never inside) its feed."""
    return feed + "-out"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_kpis_resume(spark, feed, scale):
    root = data_dir(scale)
    out = outputs(feed)
    for t in ("order_header", "cancel_request"):
        cut(root, feed, t, 4, upto=2)
    live.stream_daily_kpis(spark, feed, out, max_files=1)
    for t in ("order_header", "cancel_request"):
        cut(root, feed, t, 4)
    result = live.stream_daily_kpis(spark, feed, out, max_files=1)
    assert_same(result, duck(root), live.STREAM_DAILY_KPIS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stock_resume(spark, feed, scale):
    root = data_dir(scale)
    out = outputs(feed)
    cut(root, feed, "restock_request", 5, upto=3)
    live.stream_stock(spark, feed, out, max_files=1, root=root)
    cut(root, feed, "restock_request", 5)
    result = live.stream_stock(spark, feed, out, max_files=2, root=root)
    assert_same(result, duck(root), inventory.STREAM_STOCK_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_outcomes_resume(spark, feed, scale):
    root = data_dir(scale)
    out = outputs(feed)
    cut(root, feed, "order_request", 6, upto=2)
    live.stream_order_outcomes(spark, feed, out, max_files=1, root=root)
    cut(root, feed, "order_request", 6)
    result = live.stream_order_outcomes(spark, feed, out, max_files=1, root=root)
    assert_same(result, duck(root), orders.REQUEST_OUTCOMES_SQL)


def _final_balances(ledger_rows, patron_rows):
    last = {}
    for r in ledger_rows:
        if r["customer_id"] not in last or r["seq"] > last[r["customer_id"]]["seq"]:
            last[r["customer_id"]] = r
    out = {}
    for p in patron_rows:
        r = last.get(p["customer_id"])
        out[p["customer_id"]] = (r["points"], r["spent"]) if r else (p["loyalty_points"], p["total_spent"])
    return out


def test_live_loyalty_equals_batch_ledger(spark, feed):
    root = data_dir("sf0.01")
    for t in ("order_request", "cancel_request", "master_change"):
        cut(root, feed, t, 1)
    got = {r["customer_id"]: (r["loyalty_points"], r["total_spent"])
           for r in loyalty.stream_loyalty(spark, feed, outputs(feed), root=root).collect()}
    want = _final_balances(order_jobs.loyalty_ledger(spark, root).collect(),
                           pq.read_table(f"{root}/patron.parquet").to_pylist())
    assert got == want


def cut_by_time(root, feed, names, parts):
    """Write each table as ``parts`` files holding the same time slices.

    A file source takes files in modification-time order, so slice i gets a
    modification time i seconds after the first: files written within one
    clock tick would otherwise be taken in any order.
    """
    import time
    import pyarrow as pa
    import pyarrow.compute as pc
    stamps = pa.concat_arrays([pq.read_table(f"{root}/{n}.parquet").column("ts").combine_chunks()
                               for n in names]).sort()
    bounds = [stamps[len(stamps) * i // parts] for i in range(1, parts)]
    for name in names:
        table = pq.read_table(f"{root}/{name}.parquet")
        lows = [None, *bounds]
        highs = [*bounds, None]
        for i, (lo, hi) in enumerate(zip(lows, highs)):
            keep = pa.array([True] * table.num_rows)
            if lo is not None:
                keep = pc.and_(keep, pc.greater_equal(table.column("ts"), lo))
            if hi is not None:
                keep = pc.and_(keep, pc.less(table.column("ts"), hi))
            path = f"{feed}/{name}-{i:03d}.parquet"
            pq.write_table(table.filter(keep), path)
            stamp = time.time() - 3600 + i
            os.utime(path, (stamp, stamp))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_loyalty_in_time_slices_equals_batch_ledger(spark, feed, scale):
    """The stored tables hold no request: orders and cancels are known only once they arrive."""
    root, stored = data_dir(scale), feed + "-stored"
    os.makedirs(stored)
    for name in ("patron", "menu_item", "order_header"):
        shutil.copyfile(f"{root}/{name}.parquet", f"{stored}/{name}.parquet")
    cut_by_time(root, feed, ("order_request", "cancel_request", "master_change"), 4)
    got = {r["customer_id"]: (r["loyalty_points"], r["total_spent"])
           for r in loyalty.stream_loyalty(spark, feed, outputs(feed), max_files=1, root=stored).collect()}
    want = _final_balances(order_jobs.loyalty_ledger(spark, root).collect(),
                           pq.read_table(f"{root}/patron.parquet").to_pylist())
    assert got == want


def test_a_cancel_counts_once_after_its_order_was_stored(spark, feed):
    """Made-up case: the stream stops, its orders reach the stored table, and then a cancel arrives."""
    import datetime as dt
    import decimal

    import pyarrow as pa
    root, stored = data_dir("sf0.01"), feed + "-stored"
    shutil.copytree(root, stored)
    pq.write_table(pq.read_table(f"{root}/cancel_request.parquet").slice(0, 0), f"{feed}/cancel_request-0.parquet")
    pq.write_table(pq.read_table(f"{root}/master_change.parquet").slice(0, 0), f"{feed}/master_change-0.parquet")
    item = next(m for m in pq.read_table(f"{root}/menu_item.parquet").to_pylist() if m["is_available"] and m["price"] > 20)
    patron = next(p for p in pq.read_table(f"{root}/patron.parquet").to_pylist() if p["loyalty_points"] > 50)
    requests = pq.read_table(f"{root}/order_request.parquet")
    ts = dt.datetime(2026, 4, 1, 9)
    order = requests.to_pylist()[0] | {"order_id": 5 * 10 ** 9, "ts": ts, "customer_id": patron["customer_id"], "redeem": False,
                                       "lines": [{"item_id": item["item_id"], "quantity": 2}, {"item_id": item["item_id"], "quantity": 1}]}
    pq.write_table(pa.Table.from_pylist([order], requests.schema), f"{feed}/order_request-0.parquet")

    def balance():
        return loyalty.stream_loyalty(spark, feed, outputs(feed), root=stored).filter(f"customer_id = {patron['customer_id']}").first()
    total = 3 * item["price"]
    assert balance()["loyalty_points"] == patron["loyalty_points"] + total // 10

    headers = pq.read_table(f"{root}/order_header.parquet")
    row = {"order_id": order["order_id"], "customer_id": patron["customer_id"], "order_date": ts,
           "total_amount": decimal.Decimal(total), "status": "completed"}
    os.chmod(f"{stored}/order_header.parquet", 0o644)
    pq.write_table(pa.concat_tables([headers, pa.Table.from_pylist([row], headers.schema)]), f"{stored}/order_header.parquet")
    cancel = {"cancel_id": 1, "order_id": order["order_id"], "ts": ts + dt.timedelta(hours=1)}
    pq.write_table(pa.Table.from_pylist([cancel], pq.read_table(f"{root}/cancel_request.parquet").schema), f"{feed}/cancel_request-1.parquet")
    assert balance()["loyalty_points"] == patron["loyalty_points"]
    ledger = spark.read.parquet(f"{outputs(feed)}/ledger").filter(f"customer_id = {patron['customer_id']}").collect()
    assert sorted(r["kind"] for r in ledger) == ["cancel", "order"]


def test_a_running_stream_can_be_read_and_stopped(spark, feed):
    root = data_dir("sf0.01")
    for name in ("order_header", "cancel_request"):
        cut(root, feed, name, 1)
    query = live.stream_daily_kpis(spark, feed, outputs(feed), available_now=False)
    assert query.isActive
    query.processAllAvailable()
    assert_same(live.live_daily_kpis(spark, outputs(feed)), duck(root), live.STREAM_DAILY_KPIS_SQL)
    query.stop()
