"""Jobs run again on their own results, or stopped half-way, and keys of new rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import data_dir
from tillcube import schemas
from tillcube.operators import changes, orders
from tillcube.plans import maintenance
from tillcube.plans import orders as order_jobs
from tillcube.sources.sinks import open_version, read_state, saved_state


def _left(spark, folder, leave_out=()):
    state = read_state(spark, saved_state(spark, folder))
    return {name: sorted(map(str, table.collect())) for name, table in state.items() if name not in leave_out}


@pytest.mark.parametrize("job", [order_jobs.order_posting, maintenance.restock_posting], ids=["orders", "restocks"])
def test_posting_a_batch_onto_its_own_result_changes_nothing(spark, scratch_dir, job):
    folders = [f"{scratch_dir}/{job.__name__}-{n}" for n in range(2)]
    assert job(spark, data_dir("odd"), folders[0]).count() > 0
    assert job(spark, data_dir("odd"), folders[1], after=folders[0]).count() == 0
    assert _left(spark, folders[1]) == _left(spark, folders[0])


def test_restocks_after_orders_keep_both(spark, scratch_dir):
    """One posting continues from another; the log has every accepted restock once."""
    root, first, second = data_dir("odd"), f"{scratch_dir}/both-a", f"{scratch_dir}/both-b"
    order_jobs.order_posting(spark, root, first)
    outcomes = maintenance.restock_posting(spark, root, second, after=first)
    state = read_state(spark, saved_state(spark, second))
    assert state["restock_log"].count() == outcomes.filter("outcome = 'accepted'").count() > 0
    assert state["order_header"].count() > pq.read_table(f"{root}/order_header.parquet").num_rows


def test_readers_keep_old_master_data_until_a_sync_is_complete(spark, scratch_dir, monkeypatch):
    out = f"{scratch_dir}/master"
    maintenance.master_data_sync(spark, data_dir("odd"), out)
    before = open_version(spark, out)

    def fail(*_):
        raise OSError("stopped before the end")
    monkeypatch.setattr(maintenance, "commit", fail)
    with pytest.raises(OSError):
        maintenance.master_data_sync(spark, data_dir("odd"), out)
    assert open_version(spark, out) == before
    monkeypatch.undo()
    maintenance.master_data_sync(spark, data_dir("odd"), out)
    after = open_version(spark, out)
    assert after != before
    for name in ("patron", "menu_item", "ingredient"):
        assert sorted(map(str, spark.read.parquet(f"{after}/{name}").collect())) == sorted(map(str, spark.read.parquet(f"{before}/{name}").collect()))


def test_new_customers_get_no_key_that_a_request_names(spark):
    """A made-up request names customer 8, whom nobody knows; the next free key would be theirs."""
    patron = spark.createDataFrame([(7, "Ana", "N/A", 0, None)], schemas.PATRON)
    change = spark.range(1).selectExpr("1 AS change_id", "'patron' AS entity", "'add' AS op", "CAST(NULL AS BIGINT) AS target_id",
                                       "'Ben' AS name", "'N/A' AS contact")
    requests = spark.createDataFrame([(1, 8, "valid"), (2, None, "valid")], "order_id BIGINT, customer_id BIGINT, outcome STRING")
    assert changes.add_customers(change, patron, requests).first()["customer_id"] == 9
    walkins = requests.withColumns({c: F.lit(None).cast("string") for c in ("name_type", "surname", "firstname", "nickname")})
    assert orders.register_walkins(walkins, patron).first()["customer_id"] == 9
