"""Warehouse jobs: ingestion, the full load, dashboard refresh, report export,
reconciliation and the nightly close."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcube import schemas
from tillcube.functions.frames import conform, work_dir
from tillcube.operators import cube, dashboard, reports, warehouse
from tillcube.plans.analytics import facts_for
from tillcube.plans.maintenance import sync_master_data
from tillcube.plans.orders import cancel_orders, post_requests
from tillcube.plans.state import FEEDS, appended, open_state
from tillcube.operators import inventory as I
from tillcube.operators.changes import request_ids
from tillcube.sources import ingest
from tillcube.sources.sinks import (commit, open_version, read_facts, read_state, read_table, save_state, stager, write_lines,
                                    write_table, write_tables, write_version)
from tillcube.sources.tables import Tables

DIMENSIONS = ("dim_category", "dim_menu_item", "dim_customer", "dim_payment_method", "dim_time")
LOG_COLUMNS = "step INT, label STRING, status STRING, rows_processed BIGINT"


def operational_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Read the six operational exports, drop exact repeats, quarantine rows with
    broken references; write kept rows per table and the quarantine; count."""
    t = Tables(spark, root)
    folder = work_dir(spark, out_dir, "ingest")
    stage = stager(spark, folder)

    def one_table(name: str) -> DataFrame:
        checked = stage(ingest.checked_rows(t, name), f"checked_{name}")
        write_table(conform(checked.filter(F.col("_reason").isNull()), schemas.OPERATIONAL[name]),
                    f"{folder}/{name}")
        return checked

    # The six tables are independent: their jobs run concurrently.
    with ThreadPoolExecutor(max_workers=4) as pool:
        checked = dict(zip(ingest.REFERENCES, pool.map(one_table, ingest.REFERENCES)))
    bad = [ingest.quarantine_rows(checked[n], n) for n in ingest.REFERENCES]
    counts = [ingest.table_counts(t.read(n), checked[n], n) for n in ingest.REFERENCES]
    quarantine = bad[0]
    for q in bad[1:]:
        quarantine = quarantine.unionByName(q)
    write_table(quarantine, f"{folder}/quarantine")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    write_table(out.coalesce(1), f"{folder}/ingest_counts")
    commit(spark, folder, [*ingest.REFERENCES, "quarantine", "ingest_counts"])
    return spark.read.parquet(f"{folder}/ingest_counts")


def load_warehouse(spark: SparkSession, t: Tables, folder: str, existing: str | None = None) -> DataFrame:
    """Upsert the five dimensions into those of ``existing`` (a warehouse folder, if
    any; it may be ``folder`` itself), rebuild the fact and write a new version of the
    warehouse in ``folder``.

    The fact is written whole, partitioned by year; readers switch to the new version
    once all of it is there, so they never see a partial fact.  Returns the step log.
    """
    old = {}
    if existing:
        current = open_version(spark, existing)
        old = {d: read_table(spark, f"{current}/{d}", d) for d in DIMENSIONS}
    # Row counts for the log are observed while the tables are written, without
    # another pass over the input.
    seen = {k: Observation(k) for k in ("menu", "patron", "days", "fact")}

    def counted(df: DataFrame, key: str) -> DataFrame:
        return df.observe(seen[key], F.count(F.lit(1)).alias("rows"))

    parts = warehouse.join_parts(t.order_item)
    days = counted(warehouse.order_days(t.order_header), "days")
    dims = {
        "dim_category": warehouse.dim_category(t.category, old.get("dim_category")),
        "dim_menu_item": warehouse.dim_menu_item(counted(t.menu_item, "menu"), old.get("dim_menu_item")),
        "dim_customer": warehouse.dim_customer(counted(t.patron, "patron"), old.get("dim_customer")),
        "dim_payment_method": warehouse.dim_payment_method(spark, old.get("dim_payment_method")),
        "dim_time": warehouse.dim_time(t.order_header, old.get("dim_time"), days),
    }

    def write(version: str) -> None:
        write_tables(dims, version)
        extract = stager(spark, version)(
            warehouse.sales_extract(t.order_item, t.order_header, t.menu_item, t.payment, parts), "extract")
        write_table(counted(warehouse.fact_sales(extract), "fact"), f"{version}/fact_sales", partition_by=["year"])
        write_table(warehouse.fact_rejects(extract), f"{version}/fact_rejects")

    write_version(spark, folder, write)
    rows = {k: o.get["rows"] for k, o in seen.items()}
    log = [(1, "Categories", "success", None), (2, "Menu Items", "success", rows["menu"]),
           (3, "Customers", "success", rows["patron"]), (4, "Payment Methods", "success", None),
           (5, "Time Dimension", "success", rows["days"]), (6, "Fact Sales", "success", rows["fact"])]
    return spark.createDataFrame(log, LOG_COLUMNS)


def warehouse_load(spark: SparkSession, root: str, out_dir: str | None = None,
                   existing: str | None = None) -> DataFrame:
    return load_warehouse(spark, Tables(spark, root), work_dir(spark, out_dir, "warehouse"), existing)


def sales_reconciliation(spark: SparkSession, root: str, star: str | None = None) -> DataFrame:
    t, facts = facts_for(spark, root, star)
    return cube.sales_reconciliation(t.order_header, facts)


def dashboard_refresh(spark: SparkSession, root: str, out_dir: str | None = None,
                      star: str | None = None) -> DataFrame:
    """Refresh every dashboard figure and return the four chart series.

    One pass over the fact builds the sales cube (bounded by calendar and menu);
    it is written once and every figure is computed from it.
    """
    t, facts = facts_for(spark, root, star)
    folder = work_dir(spark, out_dir, "dashboard")
    facts = stager(spark, folder)(dashboard.sales_cube(facts), "sales_cube")
    figures = {
        "sales_kpis": dashboard.sales_kpis(facts, t.order_header),
        "best_seller": dashboard.best_seller(facts),
        "period_top_items_weekday": dashboard.period_top_items(facts, "weekday"),
        "period_top_items_weekend": dashboard.period_top_items(facts, "weekend"),
        "period_top_items_all": dashboard.period_top_items(facts, "all"),
        "best_sellers_ranked": dashboard.best_sellers_ranked(facts, t.category),
    }
    figures["charts"] = dashboard.dashboard_charts(facts, t.category)
    write_tables({name: df.coalesce(1) for name, df in figures.items()}, folder)
    commit(spark, folder, list(figures))
    return spark.read.parquet(f"{folder}/charts")


# Banner on the first line of every exported report.
REPORT_BANNER = "Canteen Sales Analytics"


def csv_line(fields) -> F.Column:
    """One CSV line: a field is quoted (quotes doubled) when it holds a comma, quote,
    line break, tab or space."""
    def cell(f):
        needs = f.rlike('[,"\\r\\n\\t ]')
        return F.when(needs, F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(f)
    return F.array_join(F.transform(fields, cell), ",")


def report_export(spark: SparkSession, root: str, report_type: str = "revenue",
                  generated_at: dt.datetime | str | None = None, preamble: bool = True,
                  out_dir: str | None = None, star: str | None = None) -> DataFrame:
    """Write one CSV file '<type>_report_<yyyyMMdd>.csv' and return its lines after the banner."""
    t, facts = facts_for(spark, root, star)
    stamp = generated_at or dt.datetime.now().replace(microsecond=0)
    stamp = dt.datetime.fromisoformat(str(stamp))
    _, lines = reports.report_lines(facts, t.category, report_type,
                                    stamp.isoformat(sep=" "), preamble)
    folder = work_dir(spark, out_dir, "reports")
    staged = stager(spark, folder)(lines, f"{report_type}_lines")
    text = staged.select("line_no", csv_line(F.col("fields")).alias("value"))
    if preamble:
        banner = spark.range(1).select(F.lit(0).alias("line_no"), F.lit(REPORT_BANNER).alias("value"))
        text = banner.unionByName(text)
    path = f"{folder}/{report_type}_report_{stamp:%Y%m%d}.csv"
    write_lines(text, path, "value", ["line_no"], f"{folder}/_stage/{report_type}_text")
    return staged


def end_of_day_close(spark: SparkSession, root: str, out_dir: str | None = None,
                     existing_warehouse: str | None = None, after: str | None = None) -> DataFrame:
    """Nightly run: master data, then orders, cancellations and restocks, then a
    warehouse reload; returns the freshness check of the new warehouse.

    ``after`` is the folder of an earlier close: this one continues from the tables and
    the warehouse it left, and skips every request already applied.  Without it, the
    tables under ``root`` are the start.  Each step reads the snapshots the step before
    it committed; the list of each table's files is written last.
    """
    folder = work_dir(spark, out_dir, "close")
    t, paths = open_state(spark, root, after)
    write_table(request_ids({feed: t.read(feed) for feed in FEEDS}), f"{folder}/applied_request")
    paths = appended(paths, folder, "applied_request")

    def now(**places: list[str]) -> Tables:
        paths.update(places)
        return t.replaced(**read_state(spark, places))

    sync_master_data(spark, t, f"{folder}/master")
    t = now(**{n: [f"{folder}/master/{n}"] for n in ("patron", "menu_item", "ingredient")})
    post_requests(spark, t, f"{folder}/posting")
    t = now(patron=[f"{folder}/posting/patron"],
            **{n: [*paths[n], f"{folder}/posting/{n}"] for n in ("order_header", "order_item", "payment")})
    cancel = f"{folder}/cancel"
    cancel_orders(spark, t, cancel)
    t = now(order_header=[f"{cancel}/order_header"], patron=[f"{cancel}/patron"])
    restock = f"{folder}/restock"
    checked = stager(spark, restock)(I.checked_restocks(t.restock_request, t.ingredient, t.stock_supplier),
                                     "checked")
    write_table(I.restocked_ingredients(t.ingredient, checked), f"{restock}/ingredient")
    write_table(I.restock_log(checked), f"{restock}/restock_log")
    commit(spark, restock, ["ingredient", "restock_log"])
    t = now(ingredient=[f"{restock}/ingredient"])
    paths = appended(paths, restock, "restock_log")
    load_warehouse(spark, t, f"{folder}/warehouse", existing_warehouse or (f"{after}/warehouse" if after else None))
    save_state(spark, folder, paths)
    star = open_version(spark, f"{folder}/warehouse")
    facts = warehouse.stored_facts(read_facts(spark, star),
                                   read_table(spark, f"{star}/dim_menu_item", "dim_menu_item"))
    return warehouse.sync_status(t.order_header, facts)
