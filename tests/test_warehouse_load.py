"""Warehouse load laws: upserts by key, first prices kept, reruns change nothing."""

import decimal
import os

import pytest

from tests.test_golden import ROWS
from tillcube import schemas
from tillcube.plans import warehouse as warehouse_jobs
from tillcube.sources.sinks import open_version
from tillcube.sources.tables import Tables

D = decimal.Decimal


def write_tables(spark, root, rows, fmt="parquet"):
    for name, data in rows.items():
        df = spark.createDataFrame(data, schemas.OPERATIONAL[name]).coalesce(1)
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", "true").option("escape", '"').csv(f"{root}/{name}.csv")
        else:
            writer.parquet(f"{root}/{name}.parquet")


def table(spark, folder, name):
    return sorted(tuple(r) for r in spark.read.parquet(f"{open_version(spark, folder)}/{name}").collect())


@pytest.fixture(scope="module")
def loads(spark, scratch_dir):
    base = os.path.join(scratch_dir, "wh")
    first, second = f"{base}/in1", f"{base}/in2"
    write_tables(spark, first, ROWS)
    changed = dict(ROWS)
    changed["menu_item"] = [(1, "Chicken Rice Meal", 1, D("70.00"), True)] + \
        [r for r in ROWS["menu_item"] if r[0] not in (1, 7)]
    write_tables(spark, second, changed)
    warehouse_jobs.warehouse_load(spark, first, f"{base}/load1")
    log2 = warehouse_jobs.warehouse_load(spark, second, f"{base}/load2", existing=f"{base}/load1").collect()
    log3 = warehouse_jobs.warehouse_load(spark, second, f"{base}/load3", existing=f"{base}/load2").collect()
    return base, log2, log3


def test_second_load_renames_but_keeps_first_prices(spark, loads):
    base, _, _ = loads
    items = {r[0]: r for r in table(spark, f"{base}/load2", "dim_menu_item")}
    assert items[1] == (1, "Chicken Rice Meal", D("65.00"), D("39.00"))
    assert 7 in items


def test_rerun_changes_nothing(spark, loads):
    base, log2, log3 = loads
    for name in ("dim_category", "dim_menu_item", "dim_customer", "dim_payment_method", "dim_time",
                 "fact_sales"):
        assert table(spark, f"{base}/load2", name) == table(spark, f"{base}/load3", name)
    assert [tuple(r) for r in log2] == [tuple(r) for r in log3]


def test_log_counts(spark, loads):
    _, log2, _ = loads
    assert [(r["step"], r["label"], r["status"], r["rows_processed"]) for r in log2] == [
        (1, "Categories", "success", None), (2, "Menu Items", "success", 6),
        (3, "Customers", "success", 6), (4, "Payment Methods", "success", None),
        (5, "Time Dimension", "success", 6), (6, "Fact Sales", "success", 8)]


def test_fact_is_partitioned_by_year(spark, loads):
    base, _, _ = loads
    years = sorted(d for d in os.listdir(f"{open_version(spark, f'{base}/load2')}/fact_sales") if d.startswith("year="))
    assert years == ["year=2024", "year=2025"]


def test_csv_source_gives_the_same_report(spark, scratch_dir):
    root = os.path.join(scratch_dir, "csv-canteen")
    write_tables(spark, root, ROWS, fmt="csv")
    from tillcube.operators import reports, warehouse
    t = Tables(spark, root, fmt="csv")
    got = reports.report_revenue(warehouse.build_facts(t)).collect()
    assert [(r["month"], r["total_revenue"]) for r in got] == [
        ("December", D("145.00")), ("January", D("196.00")), ("February", D("60.00")), ("April", D("90.50"))]
    assert t.order_header.schema == spark.createDataFrame([], schemas.ORDER_HEADER).schema


def test_queries_over_the_stored_star_equal_the_raw_path(spark, scratch_dir):
    from tillcube.plans import analytics
    from tests.oracle import data_dir
    root = data_dir("odd")
    star = os.path.join(scratch_dir, "star-odd")
    warehouse_jobs.warehouse_load(spark, root, star).collect()
    for job in (analytics.rollup_monthly, analytics.drilldown, analytics.dice, analytics.slice_weekend,
                analytics.sales_kpis, analytics.period_top_items, analytics.best_sellers_ranked,
                analytics.report_revenue_total, analytics.report_items, analytics.report_payment,
                analytics.rollup_hierarchy, analytics.sync_status, analytics.format_report):
        raw = [tuple(r) for r in job(spark, root).collect()]
        stored = [tuple(r) for r in job(spark, root, star=star).collect()]
        assert raw == stored, job.__name__


def test_a_wrong_existing_warehouse_is_an_error(spark, sf0001, scratch_dir):
    with pytest.raises(ValueError, match="no committed warehouse"):
        warehouse_jobs.warehouse_load(spark, sf0001, f"{scratch_dir}/load-wrong", existing=f"{scratch_dir}/no-such-load")


def test_a_load_that_stops_part_way_leaves_the_warehouse_as_it_was(spark, loads, scratch_dir, monkeypatch):
    base, _, _ = loads
    folder = f"{scratch_dir}/load-again"
    warehouse_jobs.warehouse_load(spark, f"{base}/in1", folder)
    before = {n: table(spark, folder, n) for n in ("dim_menu_item", "fact_sales")}

    def stop(extract):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(warehouse_jobs.warehouse, "fact_rejects", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            warehouse_jobs.warehouse_load(spark, f"{base}/in2", folder, existing=folder)
    assert before == {n: table(spark, folder, n) for n in before}
    warehouse_jobs.warehouse_load(spark, f"{base}/in2", folder, existing=folder)
    assert table(spark, folder, "dim_menu_item") == table(spark, f"{base}/load2", "dim_menu_item")
