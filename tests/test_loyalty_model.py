"""Order posting and the loyalty ledger against a plain sequential model.

The model replays requests one at a time in Python, exactly as a cashier's
successive requests would apply; the Spark jobs must give the same results.
"""

import decimal
import math

import pyarrow.parquet as pq
import pytest

from tests.oracle import data_dir
from tillcube.plans import orders as order_jobs

D = decimal.Decimal


def _table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _requests(root):
    seen, out = set(), []
    for r in _table(root, "order_request"):
        if r["order_id"] not in seen:
            seen.add(r["order_id"])
            out.append(r)
    return out


def _check(r, menu):
    """(reason, subtotal) of one request: validation, then pricing."""
    lines = r["lines"] or []
    qty = [(x["quantity"] or 0) for x in lines]
    if any(q > 20 for q in qty):
        return "qty_over_limit", None
    kept = [x for x in lines if (x["quantity"] or 0) > 0]
    if not kept:
        return "empty_order", None
    if any(x["item_id"] not in menu for x in kept):
        return "item_unavailable", None
    return None, sum((D(x["quantity"]) * menu[x["item_id"]] for x in kept), D(0))


def _redeem(points, subtotal, redeem):
    discount = D(0)
    if redeem and points >= 100:
        discount = min(D(points // 100 * 10), subtotal)
    used = int(discount // 10) * 100
    total = subtotal - discount
    return discount, used, total, math.floor(total / 10)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_posting_matches_sequential_model(spark, scale, scratch_dir):
    root = data_dir(scale)
    menu = {m["item_id"]: m["price"] for m in _table(root, "menu_item") if m["is_available"]}
    points = {p["customer_id"]: p["loyalty_points"] for p in _table(root, "patron")}
    want = {}
    for r in sorted(_requests(root), key=lambda r: (r["ts"], r["order_id"])):
        reason, subtotal = _check(r, menu)
        cid = r["customer_id"]
        if reason is None and cid is not None and cid not in points:
            reason = "unknown_customer"
        if reason:
            want[r["order_id"]] = ("rejected", reason, None, None, None, None)
            continue
        balance = points.get(cid, 0) if cid is not None else 0
        discount, used, total, earned = _redeem(balance, subtotal, r["redeem"])
        if cid is not None:
            points[cid] = balance + earned - used
        want[r["order_id"]] = ("accepted", None, subtotal, discount, used, earned)
    out = f"{scratch_dir}/posting-model-{scale}"
    got = {r["order_id"]: (r["outcome"], r["reason"], r["subtotal"], r["discount"], r["points_used"], r["earned"])
           for r in order_jobs.order_posting(spark, root, out_dir=out).collect()}
    assert got == want
    written = {r["customer_id"]: r["loyalty_points"] for r in spark.read.parquet(f"{out}/patron").collect()}
    assert {k: written[k] for k in points} == points


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ledger_matches_sequential_model(spark, scale):
    root = data_dir(scale)
    menu = {m["item_id"]: m["price"] for m in _table(root, "menu_item") if m["is_available"]}
    patrons = {p["customer_id"]: (p["loyalty_points"], p["total_spent"]) for p in _table(root, "patron")}
    stored = {o["order_id"]: o for o in _table(root, "order_header")}
    events, owner = [], {}
    for r in _requests(root):
        reason, subtotal = _check(r, menu)
        if reason is None and r["customer_id"] is not None:
            events.append((r["customer_id"], r["ts"], 0, r["order_id"], ("order", r["order_id"], subtotal, r["redeem"])))
            owner[r["order_id"]] = r["customer_id"]
    seen_cancels = set()
    for c in _table(root, "cancel_request"):
        if c["cancel_id"] in seen_cancels:
            continue
        seen_cancels.add(c["cancel_id"])
        cid = owner.get(c["order_id"])
        if cid is None and c["order_id"] in stored:
            cid = stored[c["order_id"]]["customer_id"]
        if cid is not None:
            events.append((cid, c["ts"], 1, c["cancel_id"], ("cancel", c["order_id"])))
    seen_changes = set()
    for m in _table(root, "master_change"):
        if m["change_id"] in seen_changes or m["entity"] != "patron" or m["op"] != "reset":
            continue
        seen_changes.add(m["change_id"])
        events.append((m["target_id"], m["ts"], 2, m["change_id"], ("reset",)))
    want = []
    state = {}
    for cid, ts, kind, eid, ev in sorted(e for e in events if e[0] in patrons):
        points, spent, seq, live_totals, cancelled = state.get(cid, (*patrons[cid], 0, {}, set()))
        seq += 1
        if ev[0] == "order":
            discount, used, total, earned = _redeem(points, ev[2], ev[3])
            points, spent = points + earned - used, spent + total
            live_totals[ev[1]] = total
            want.append((cid, seq, "order", ev[1], discount, used, total, earned, points, spent))
        elif ev[0] == "cancel":
            oid = ev[1]
            total = live_totals.pop(oid, None)
            if total is None and oid in stored and oid not in cancelled and stored[oid]["status"] == "completed" \
                    and stored[oid]["customer_id"] == cid:
                total = stored[oid]["total_amount"]
                cancelled.add(oid)
            if total is not None:
                points, spent = max(0, points - math.floor(total / 10)), max(D(0), spent - total)
            want.append((cid, seq, "cancel", oid, None, None, None, None, points, spent))
        else:
            points = 0
            want.append((cid, seq, "reset", None, None, None, None, None, points, spent))
        state[cid] = (points, spent, seq, live_totals, cancelled)
    got = sorted(tuple(r) for r in order_jobs.loyalty_ledger(spark, root).collect())
    assert got == sorted(want)


def test_a_busy_customer_is_summed_up_by_day(spark):
    """Made-up events, most of one customer: equal to a plain replay, with few rows left to replay in order."""
    import datetime as dt
    import random

    from tillcube import schemas
    from tillcube.operators import balances as B
    rng = random.Random(2)
    start = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(6000):
        kind = rng.choice([B.ORDER] * 40 + [B.CANCEL] * 8 + [B.RESET])
        redeem = kind == B.ORDER and rng.random() < 0.01
        back = rng.choice([0, 700_000, 12_345]) if kind == B.CANCEL else None
        rows.append((rng.choice([1, 1, 2, 3]), start + dt.timedelta(minutes=rng.randrange(30 * 1440)), kind, i, i,
                     rng.randrange(50_000), redeem, False, back, None, None, None))
    patron = spark.createDataFrame([(1, "A", "", 40, D(7)), (2, "B", "", 0, D(0))], schemas.PATRON)
    events = spark.createDataFrame(rows, B.EVENT_COLUMNS)
    replayed = B.replay(events.unionByName(B.opening_events(patron)))
    want, state = [], {1: [40, 700, 0], 2: [0, 0, 0]}
    for customer, _, kind, _, order_id, subtotal, redeem, _, back, *_ in sorted(rows, key=lambda r: r[:4]):
        if customer not in state:
            continue
        points, spent, seq = state[customer]
        if kind == B.ORDER:
            discount = min(points // 100 * 1000, subtotal) if redeem else 0
            points, spent = points + (subtotal - discount) // 1000 - discount // 1000 * 100, spent + subtotal - discount
        elif kind == B.CANCEL:
            points, spent = max(0, points - back // 1000), max(0, spent - back)
        else:
            points = 0
        state[customer] = [points, spent, seq + 1]
        want.append((customer, seq + 1, points, spent))
    got = replayed.each_event().select("customer_id", "seq", "points", "spent_c").collect()
    assert sorted(map(tuple, got)) == want
    assert {r.customer_id: [r.points, r.spent_c] for r in replayed.balances().collect()} == {k: v[:2] for k, v in state.items()}
    chained = sum(r[0] == 1 and (r[6] or r[2] == B.RESET) for r in rows)
    assert replayed.runs.filter("customer_id = 1").count() <= 30 + chained < len(rows) / 10
