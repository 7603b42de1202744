"""Stock and master-data jobs over a folder of operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcube.functions.frames import work_dir
from tillcube.operators import changes as C
from tillcube.operators import customer_merge as M
from tillcube.operators import inventory as I
from tillcube.operators import menu_history as H
from tillcube.plans.state import appended, open_state
from tillcube.sources.sinks import commit, save_state, stager, write_table, write_tables, write_version
from tillcube.sources.tables import Tables


def restock_posting(spark: SparkSession, root: str, out_dir: str | None = None, after: str | None = None) -> DataFrame:
    """Post restocks: new ingredient stock and restock-log rows are written together.

    ``after`` is the folder of an earlier posting or close: this one continues from its
    stock, adds to its log and skips restocks it applied.
    """
    folder = work_dir(spark, out_dir, "restock")
    t, paths = open_state(spark, root, after)
    checked = stager(spark, folder)(I.checked_restocks(t.restock_request, t.ingredient,
                                                       t.stock_supplier), "checked")
    write_tables({"ingredient": I.restocked_ingredients(t.ingredient, checked),
                  "restock_log": I.restock_log(checked),
                  "restock_rejects": checked.filter("outcome = 'rejected'"),
                  "applied_request": C.request_ids({"restock_request": checked})}, folder)
    commit(spark, folder, ["ingredient", "restock_log", "restock_rejects"])
    save_state(spark, folder, appended({**paths, "ingredient": [f"{folder}/ingredient"]}, folder, "restock_log", "applied_request"))
    return I.restock_outcomes(checked)


def restock_history(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = Tables(spark, root)
    checked = I.checked_restocks(t.restock_request, t.ingredient, t.stock_supplier)
    return I.restock_history(checked, t.ingredient, t.stock_supplier, k)


def _changes(spark: SparkSession, root: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, root)
    return t, C.distinct_changes(t.master_change)


def add_customers(spark: SparkSession, root: str) -> DataFrame:
    t, ch = _changes(spark, root)
    return C.add_customers(ch, t.patron)


def edit_customers(spark: SparkSession, root: str) -> DataFrame:
    t, ch = _changes(spark, root)
    return C.edit_customers(ch, t.patron)


def reset_points(spark: SparkSession, root: str) -> DataFrame:
    t, ch = _changes(spark, root)
    return C.reset_points(ch, t.patron)


def add_menu_items(spark: SparkSession, root: str) -> DataFrame:
    t, ch = _changes(spark, root)
    return C.add_menu_items(ch, t.menu_item)


def edit_menu_items(spark: SparkSession, root: str) -> DataFrame:
    t, ch = _changes(spark, root)
    return C.edit_menu_items(ch, t.menu_item)


def toggle_availability(spark: SparkSession, root: str) -> DataFrame:
    t, ch = _changes(spark, root)
    return C.toggle_availability(ch, t.menu_item)


def delete_menu_items(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Delete items (refusing items with sales); write the new menu snapshot."""
    t, ch = _changes(spark, root)
    folder = work_dir(spark, out_dir, "menu-delete")
    outcomes = stager(spark, folder)(C.delete_outcomes(ch, t.menu_item, t.order_item), "outcomes")
    write_table(C.delete_menu_items(t.menu_item, outcomes), f"{folder}/menu_item")
    commit(spark, folder, ["menu_item"])
    return outcomes


def add_ingredients(spark: SparkSession, root: str) -> DataFrame:
    t, ch = _changes(spark, root)
    return C.add_ingredients(ch, t.ingredient)


def edit_ingredients(spark: SparkSession, root: str) -> DataFrame:
    t, ch = _changes(spark, root)
    return C.edit_ingredients(ch, t.ingredient)


def customer_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge customers registered more than once; write customers, orders and replaced ids as one new version."""
    t = Tables(spark, root)

    def write(version: str) -> None:
        merged = stager(spark, version)(M.merged_customers(t.patron), "merged")
        write_tables(M.merged_tables(t.patron, t.order_header, merged), version)

    version = write_version(spark, work_dir(spark, out_dir, "customer-merge"), write)
    return spark.read.parquet(f"{version}/_stage/merged")


def menu_history(spark: SparkSession, root: str) -> DataFrame:
    """Every past state of the menu, with the time from and to which it held."""
    t, ch = _changes(spark, root)
    return H.menu_history(t.menu_item, ch, t.order_item)


def sync_master_data(spark: SparkSession, t: Tables, folder: str) -> DataFrame:
    """Apply the change feed; write the three snapshots, then commit them together."""
    ch = C.distinct_changes(t.master_change)
    snaps = C.apply_changes(ch, t.patron, t.menu_item, t.ingredient, t.order_item, t.order_request)
    snaps["change_outcomes"] = C.change_outcomes(ch, t.patron, t.menu_item, t.ingredient, t.order_item)
    write_tables(snaps, folder)
    commit(spark, folder, list(snaps))
    return spark.read.parquet(f"{folder}/change_outcomes")


def master_data_sync(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change feed and return what became of each change.

    The three tables are written as a new version below ``out_dir``; readers who open it with
    ``open_version`` find the old tables until all new ones are there.
    """
    t = Tables(spark, root)
    version = write_version(spark, work_dir(spark, out_dir, "master-sync"), lambda place: sync_master_data(spark, t, place))
    return spark.read.parquet(f"{version}/change_outcomes")
