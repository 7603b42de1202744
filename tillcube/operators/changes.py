"""Master-data change feed applied to customers, menu items and ingredients.

Three shared shapes cover every operation: append (new rows with new keys),
keyed update (the latest edit per key wins, joined onto the snapshot) and
guarded delete.  The latest edit per key is a ``max_by`` aggregate, which
combines map-side, so a key with very many edits never lands whole in one
task.  Text is trimmed; an edit to an unknown key does nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcube import schemas
from tillcube.functions.frames import conform
from tillcube.functions.text import strip
from tillcube.operators.orders import new_ids

# The key of each request feed.
FEEDS = {"order_request": "order_id", "cancel_request": "cancel_id", "restock_request": "restock_id",
         "master_change": "change_id"}

ENTITY_KEYS = {"patron": "customer_id", "menu_item": "item_id", "ingredient": "ingredient_id"}


def distinct_changes(master_change: DataFrame) -> DataFrame:
    """Changes with exact repeats removed (a repeat has the same ``change_id``)."""
    return master_change.dropDuplicates(["change_id"])


def _of(changes: DataFrame, entity: str, op: str) -> DataFrame:
    return changes.filter((F.col("entity") == entity) & (F.col("op") == op))


def _targets(changes: DataFrame, entity: str) -> tuple[DataFrame, str]:
    """The keys that changes of ``entity`` name, for :func:`new_ids`."""
    return changes.filter(F.col("entity") == entity), "target_id"


def latest_edits(changes: DataFrame, entity: str, columns: list[str],
                 order: tuple[str, ...] = ("seq", "change_id")) -> DataFrame:
    """Per target key, the values of the edit that is last in ``order``."""
    edits = _of(changes, entity, "edit")
    best = F.max_by(F.struct(*columns), F.struct(*order))
    return (edits.groupBy("target_id").agg(best.alias("_v"))
            .select("target_id", *[F.col(f"_v.{c}").alias(c) for c in columns]))


def _update(snapshot: DataFrame, key: str, edits: DataFrame, columns: list[str], ddl: str) -> DataFrame:
    """Overwrite ``columns`` of edited keys; untouched keys and columns are kept."""
    e = edits.select(F.col("target_id").alias(key), F.lit(True).alias("_edited"),
                     *[F.col(c).alias(f"_new_{c}") for c in columns])
    out = snapshot.join(e, key, "left")
    for c in columns:
        out = out.withColumn(c, F.when(F.col("_edited"), F.col(f"_new_{c}")).otherwise(F.col(c)))
    return conform(out, ddl)


# ----------------------------------------------------------------- customers

def add_customers(changes: DataFrame, patron: DataFrame, order_request: DataFrame | None = None) -> DataFrame:
    """New customers with zero balances; same names are not merged.

    Their keys are none that ``order_request``, if given, uses for customers nobody knows.
    """
    adds = _of(changes, "patron", "add").select(
        "change_id", strip(F.col("name")).alias("name"), strip(F.col("contact")).alias("contact"),
        F.lit(0).alias("loyalty_points"), F.lit(0).alias("total_spent"))
    taken = [(patron, "customer_id"), _targets(changes, "patron"), *([(order_request, "customer_id")] if order_request is not None else [])]
    return conform(new_ids(adds, "change_id", taken, "customer_id"),
                   "change_id BIGINT, " + schemas.PATRON)


def edit_customers(changes: DataFrame, patron: DataFrame) -> DataFrame:
    edits = latest_edits(changes, "patron", ["name", "contact"])
    edits = edits.withColumn("name", strip(F.col("name"))).withColumn("contact", strip(F.col("contact")))
    return _update(patron, "customer_id", edits, ["name", "contact"], schemas.PATRON)


def reset_points(changes: DataFrame, patron: DataFrame) -> DataFrame:
    """Points to zero for every customer named by a reset; spend is kept."""
    targets = _of(changes, "patron", "reset").select(F.col("target_id").alias("customer_id")).distinct()
    hit = targets.withColumn("_reset", F.lit(True))
    out = (patron.join(hit, "customer_id", "left")
           .withColumn("loyalty_points", F.when(F.col("_reset"), F.lit(0)).otherwise(F.col("loyalty_points"))))
    return conform(out, schemas.PATRON)


# ----------------------------------------------------------------- menu items

def add_menu_items(changes: DataFrame, menu_item: DataFrame) -> DataFrame:
    adds = _of(changes, "menu_item", "add").select(
        "change_id", strip(F.col("name")).alias("name"), "category_id", "price",
        F.lit(True).alias("is_available"))
    return conform(new_ids(adds, "change_id", [(menu_item, "item_id"), _targets(changes, "menu_item")], "item_id"),
                   "change_id BIGINT, " + schemas.MENU_ITEM)


def edit_menu_items(changes: DataFrame, menu_item: DataFrame) -> DataFrame:
    edits = latest_edits(changes, "menu_item", ["name", "category_id", "price"])
    edits = edits.withColumn("name", strip(F.col("name")))
    return _update(menu_item, "item_id", edits, ["name", "category_id", "price"], schemas.MENU_ITEM)


def toggle_availability(changes: DataFrame, menu_item: DataFrame) -> DataFrame:
    """Flip availability once per toggle; an even number of toggles changes nothing."""
    flips = (_of(changes, "menu_item", "toggle").groupBy(F.col("target_id").alias("item_id"))
             .agg((F.count(F.lit(1)) % 2 == 1).alias("_flip")))
    out = (menu_item.join(flips, "item_id", "left")
           .withColumn("is_available", F.when(F.col("_flip"), ~F.col("is_available"))
                       .otherwise(F.col("is_available"))))
    return conform(out, schemas.MENU_ITEM)


def delete_outcomes(changes: DataFrame, menu_item: DataFrame, order_item: DataFrame) -> DataFrame:
    """Per deleted item id: 'unknown_item', 'refused_has_sales' or 'deleted'."""
    targets = _of(changes, "menu_item", "delete").select(F.col("target_id").alias("item_id")).distinct()
    known = menu_item.select("item_id", F.lit(True).alias("_known"))
    sold = (order_item.select("item_id").join(targets, "item_id", "left_semi").distinct()
            .withColumn("_sold", F.lit(True)))
    out = (targets.join(known, "item_id", "left").join(sold, "item_id", "left")
           .withColumn("outcome", F.when(F.col("_known").isNull(), "unknown_item")
                       .when(F.col("_sold"), "refused_has_sales").otherwise("deleted")))
    return conform(out, "item_id BIGINT, outcome STRING")


def delete_menu_items(menu_item: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The menu without the items whose delete went through."""
    gone = outcomes.filter(F.col("outcome") == "deleted").select("item_id")
    return conform(menu_item.join(gone, "item_id", "left_anti"), schemas.MENU_ITEM)


# ----------------------------------------------------------------- ingredients

def add_ingredients(changes: DataFrame, ingredient: DataFrame) -> DataFrame:
    """New ingredients with opening stock; no restock is logged for it."""
    adds = _of(changes, "ingredient", "add").select(
        "change_id", strip(F.col("name")).alias("name"), strip(F.col("unit")).alias("unit"),
        "stock_qty", "reorder_level")
    return conform(new_ids(adds, "change_id", [(ingredient, "ingredient_id"), _targets(changes, "ingredient")], "ingredient_id"),
                   "change_id BIGINT, " + schemas.INGREDIENT)


def edit_ingredients(changes: DataFrame, ingredient: DataFrame) -> DataFrame:
    """Name, unit and reorder level from the latest edit; stock never changes here."""
    edits = latest_edits(changes, "ingredient", ["name", "unit", "reorder_level"])
    edits = edits.withColumn("name", strip(F.col("name"))).withColumn("unit", strip(F.col("unit")))
    return _update(ingredient, "ingredient_id", edits, ["name", "unit", "reorder_level"], schemas.INGREDIENT)


# ----------------------------------------------------------------- applied requests

def request_ids(feeds: dict[str, DataFrame]) -> DataFrame:
    """``feed, id`` of every request in ``feeds``: the record by which a later run skips them."""
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("feed"), F.col(FEEDS[name]).alias("id")).distinct() for name, rows in feeds.items()])


def waiting(rows: DataFrame, feed: str, applied: DataFrame) -> DataFrame:
    """The requests of ``feed`` that no earlier run has applied."""
    done = applied.filter(F.col("feed") == feed).select(F.col("id").alias(FEEDS[feed]))
    return rows.join(done, FEEDS[feed], "left_anti")


# ----------------------------------------------------------------- the whole feed

def change_outcomes(changes: DataFrame, patron: DataFrame, menu_item: DataFrame,
                    ingredient: DataFrame, order_item: DataFrame) -> DataFrame:
    """What became of each distinct change: applied, superseded, unknown_target or
    refused_has_sales."""
    keys = (patron.select(F.lit("patron").alias("entity"), F.col("customer_id").alias("target_id"))
            .unionByName(menu_item.select(F.lit("menu_item").alias("entity"), F.col("item_id").alias("target_id")))
            .unionByName(ingredient.select(F.lit("ingredient").alias("entity"),
                                           F.col("ingredient_id").alias("target_id")))
            .withColumn("_known", F.lit(True)))
    winners = (changes.filter(F.col("op") == "edit").groupBy("entity", "target_id")
               .agg(F.max(F.struct("seq", "change_id")).alias("_win")))
    sold = (order_item.select(F.col("item_id").alias("target_id"))
            .join(changes.filter((F.col("entity") == "menu_item") & (F.col("op") == "delete"))
                  .select("target_id"), "target_id", "left_semi")
            .distinct().withColumn("_sold", F.lit(True)))
    # Only keys some change names matter: a semi join keeps the key tables from
    # being shuffled against the (much smaller) change feed.
    named = changes.select("entity", "target_id").distinct()
    keys = keys.join(named, ["entity", "target_id"], "left_semi")
    out = (changes.join(keys, ["entity", "target_id"], "left")
           .join(winners, ["entity", "target_id"], "left")
           .join(sold, "target_id", "left"))
    targeted = F.col("op").isin("edit", "reset", "toggle", "delete")
    outcome = (F.when(targeted & F.col("_known").isNull(), "unknown_target")
               .when((F.col("op") == "edit") & (F.struct("seq", "change_id") != F.col("_win")), "superseded")
               .when((F.col("entity") == "menu_item") & (F.col("op") == "delete") & F.col("_sold"),
                     "refused_has_sales")
               .otherwise("applied"))
    return conform(out.withColumn("outcome", outcome),
                   "change_id BIGINT, entity STRING, op STRING, target_id BIGINT, outcome STRING")


def apply_changes(changes: DataFrame, patron: DataFrame, menu_item: DataFrame, ingredient: DataFrame,
                  order_item: DataFrame, order_request: DataFrame | None = None) -> dict[str, DataFrame]:
    """New patron, menu_item and ingredient snapshots after the whole feed.

    Edits, resets and toggles apply to existing rows, deletes remove the items
    they may remove, and adds append rows with new keys.
    """
    people = reset_points(changes, edit_customers(changes, patron))
    people = people.unionByName(add_customers(changes, patron, order_request).drop("change_id"))
    menu = toggle_availability(changes, edit_menu_items(changes, menu_item))
    menu = delete_menu_items(menu, delete_outcomes(changes, menu_item, order_item))
    menu = menu.unionByName(add_menu_items(changes, menu_item).drop("change_id"))
    stock = edit_ingredients(changes, ingredient)
    stock = stock.unionByName(add_ingredients(changes, ingredient).drop("change_id"))
    return {"patron": people, "menu_item": menu, "ingredient": stock}


# ------------------------------------------------ the same results as DuckDB SQL, for the tests

_STRIP = "' ' || chr(9) || chr(10) || chr(13) || chr(11)"
_CHANGES = "SELECT DISTINCT ON (change_id) * FROM master_change"


def _latest_edit_sql(entity: str) -> str:
    return f"""
SELECT * FROM ({_CHANGES}) WHERE entity = '{entity}' AND op = 'edit'
QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY seq DESC, change_id DESC) = 1
"""


EDIT_CUSTOMERS_SQL = f"""
SELECT p.customer_id,
       CASE WHEN e.target_id IS NOT NULL THEN trim(e.name, {_STRIP}) ELSE p.name END AS name,
       CASE WHEN e.target_id IS NOT NULL THEN trim(e.contact, {_STRIP}) ELSE p.contact END AS contact,
       p.loyalty_points, p.total_spent
FROM patron p LEFT JOIN ({_latest_edit_sql('patron')}) e ON e.target_id = p.customer_id
"""

RESET_POINTS_SQL = f"""
SELECT customer_id, name, contact,
       CASE WHEN customer_id IN (SELECT target_id FROM ({_CHANGES}) WHERE entity = 'patron' AND op = 'reset')
            THEN 0 ELSE loyalty_points END AS loyalty_points, total_spent
FROM patron
"""

EDIT_MENU_ITEMS_SQL = f"""
SELECT m.item_id,
       CASE WHEN e.target_id IS NOT NULL THEN trim(e.name, {_STRIP}) ELSE m.name END AS name,
       CASE WHEN e.target_id IS NOT NULL THEN e.category_id ELSE m.category_id END AS category_id,
       CASE WHEN e.target_id IS NOT NULL THEN e.price ELSE m.price END AS price, m.is_available
FROM menu_item m LEFT JOIN ({_latest_edit_sql('menu_item')}) e ON e.target_id = m.item_id
"""

TOGGLE_AVAILABILITY_SQL = f"""
WITH t AS (SELECT target_id, count(*) AS n FROM ({_CHANGES}) WHERE entity = 'menu_item' AND op = 'toggle'
           GROUP BY 1)
SELECT m.item_id, m.name, m.category_id, m.price,
       CASE WHEN coalesce(t.n, 0) % 2 = 1 THEN NOT m.is_available ELSE m.is_available END AS is_available
FROM menu_item m LEFT JOIN t ON t.target_id = m.item_id
"""

DELETE_MENU_ITEMS_SQL = f"""
SELECT DISTINCT target_id AS item_id,
       CASE WHEN target_id NOT IN (SELECT item_id FROM menu_item) THEN 'unknown_item'
            WHEN target_id IN (SELECT item_id FROM order_item) THEN 'refused_has_sales'
            ELSE 'deleted' END AS outcome
FROM ({_CHANGES}) WHERE entity = 'menu_item' AND op = 'delete'
"""

EDIT_INGREDIENTS_SQL = f"""
SELECT i.ingredient_id,
       CASE WHEN e.target_id IS NOT NULL THEN trim(e.name, {_STRIP}) ELSE i.name END AS name,
       CASE WHEN e.target_id IS NOT NULL THEN trim(e.unit, {_STRIP}) ELSE i.unit END AS unit,
       i.stock_qty,
       CASE WHEN e.target_id IS NOT NULL THEN e.reorder_level ELSE i.reorder_level END AS reorder_level
FROM ingredient i LEFT JOIN ({_latest_edit_sql('ingredient')}) e ON e.target_id = i.ingredient_id
"""

MASTER_DATA_SYNC_SQL = f"""
WITH c AS ({_CHANGES}),
keys AS (SELECT 'patron' AS entity, customer_id AS target_id FROM patron
         UNION ALL SELECT 'menu_item', item_id FROM menu_item
         UNION ALL SELECT 'ingredient', ingredient_id FROM ingredient),
win AS (SELECT entity, target_id, max((seq, change_id)) AS w FROM c WHERE op = 'edit' GROUP BY 1, 2)
SELECT c.change_id, c.entity, c.op, c.target_id,
       CASE WHEN c.op IN ('edit', 'reset', 'toggle', 'delete')
                 AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.entity = c.entity AND k.target_id = c.target_id)
            THEN 'unknown_target'
            WHEN c.op = 'edit' AND (c.seq, c.change_id) <> (SELECT w FROM win
                                     WHERE win.entity = c.entity AND win.target_id = c.target_id)
            THEN 'superseded'
            WHEN c.entity = 'menu_item' AND c.op = 'delete'
                 AND c.target_id IN (SELECT item_id FROM order_item) THEN 'refused_has_sales'
            ELSE 'applied' END AS outcome
FROM c
"""
