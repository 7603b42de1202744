"""An updated warehouse equals a full load of the new tables, and other days' files stay as they are."""

import os

import pytest

from tests.oracle import assert_same, data_dir, duck, duck_rows, key, spark_rows
from tillcube.operators import warehouse
from tillcube.plans import analytics, updates
from tillcube.plans.warehouse import warehouse_load
from tillcube.sources.sinks import fact_layers, open_version, read_facts, saved_state

CHANGED = ("order_header", "order_item", "payment", "patron")

# Facts of one state of the tables with their order, which the stored fact does not carry.
ORDER_FACTS_SQL = f"""
SELECT order_id, CAST(order_date AS DATE) AS day, revenue FROM ({warehouse.SALES_EXTRACT_SQL})
WHERE lower(trim(method)) IN ('cash', 'gcash', 'card')
"""


def _after(root, state):
    """DuckDB over the tables as a run left them."""
    con = duck(root)
    for name in CHANGED:
        files = [p if p.endswith(".parquet") else f"{p}/*.parquet" for p in state[name]]
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet({files}, union_by_name=true)")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def update(request, spark, scratch_dir):
    root, out = data_dir(request.param), f"{scratch_dir}/update-{request.param}"
    changes = spark_rows(updates.warehouse_update(spark, root, out))
    return root, out, changes


def test_updated_fact_equals_a_fact_of_the_new_tables(spark, update):
    root, out, _ = update
    con = _after(root, saved_state(spark, out))
    version = open_version(spark, f"{out}/warehouse")
    assert_same(read_facts(spark, version), con, warehouse.FACT_SALES_SQL)
    for name, sql in (("dim_time", warehouse.DIM_TIME_SQL), ("dim_customer", warehouse.DIM_CUSTOMER_SQL)):
        assert_same(spark.read.parquet(f"{version}/{name}"), con, sql)


def test_changes_are_the_difference_of_both_facts(spark, update):
    root, out, changes = update
    old, new = duck(root), _after(root, saved_state(spark, out))
    gone, come = dict(), dict()
    for con, other, found in ((old, new, gone), (new, old, come)):
        kept = {r[0] for r in other.execute("SELECT order_id FROM order_header WHERE status = 'completed'").fetchall()}
        for order_id, day, revenue in con.execute(ORDER_FACTS_SQL).fetchall():
            if order_id not in kept:
                found.setdefault(day, []).append(revenue)
    want = [(str(day), len(gone.get(day, [])), len(come.get(day, [])),
             f"{sum(come.get(day, [])) - sum(gone.get(day, [])):.2f}") for day in gone.keys() | come.keys()]
    assert sorted(changes, key=key) == sorted(want, key=key) and changes


def test_same_batch_again_changes_nothing(spark, update):
    root, out, _ = update
    facts = sorted(map(str, read_facts(spark, open_version(spark, f"{out}/warehouse")).collect()))
    again = updates.warehouse_update(spark, root, f"{out}-again", star=f"{out}/warehouse", after=out)
    assert again.count() == 0
    version = open_version(spark, f"{out}/warehouse")
    assert sorted(map(str, read_facts(spark, version).collect())) == facts
    assert len(fact_layers(spark, version)) == 2


def test_a_stopped_update_can_run_again(spark, scratch_dir, monkeypatch):
    root, star = data_dir("odd"), f"{scratch_dir}/update-star"
    warehouse_load(spark, root, star)
    loaded = open_version(spark, star)
    files = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(f"{loaded}/fact_sales") for f in fs}

    def stop(*_):
        raise OSError("stopped before the end")
    with monkeypatch.context() as patch:
        patch.setattr(updates.warehouse, "dim_time", stop)
        with pytest.raises(OSError):
            updates.warehouse_update(spark, root, f"{scratch_dir}/update-stopped", star)
    assert open_version(spark, star) == loaded
    with monkeypatch.context() as patch:
        patch.setattr(updates, "save_state", stop)  # the fact is new, the tables are not yet
        with pytest.raises(OSError):
            updates.warehouse_update(spark, root, f"{scratch_dir}/update-stopped", star)
    updates.warehouse_update(spark, root, f"{scratch_dir}/update-stopped", star)
    con = _after(root, saved_state(spark, f"{scratch_dir}/update-stopped"))
    assert_same(read_facts(spark, open_version(spark, star)), con, warehouse.FACT_SALES_SQL)
    assert files == {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(f"{loaded}/fact_sales") for f in fs}
    assert [r["total_sold"] for r in analytics.top_items(spark, root, star=star).collect()] == [
        int(r[0]) for r in duck_rows(con, f"""
            SELECT sum(quantity_sold) AS n FROM ({warehouse.FACTS_SQL}) GROUP BY item_name ORDER BY n DESC, item_name LIMIT 5""")]
