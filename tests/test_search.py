"""Customer search is a literal, case-blind substring test; menu search treats
'%' and '_' as wildcards.  The names are made up for the test."""

import decimal

from tillcube import schemas
from tillcube.operators import operations

D = decimal.Decimal


def patrons(spark):
    rows = [(1, "Reyes, Ana", "N/A", 250, D("0")), (2, "ANA 50% off", "N/A", 99, D("0")),
            (3, None, None, 0, D("0")), (4, "Ánandi", "N/A", 1000, D("0")), (5, "bana_na", "N/A", 100, D("0"))]
    return spark.createDataFrame(rows, schemas.PATRON)


def ids(df, col="customer_id"):
    return [r[col] for r in df.collect()]


def test_customer_search_is_literal_and_case_blind(spark):
    p = patrons(spark)
    assert ids(operations.customer_search(p, "  ana ")) == [2, 1, 5]
    assert ids(operations.customer_search(p, "50%")) == [2]
    assert ids(operations.customer_search(p, "a_n")) == [5]
    assert ids(operations.customer_search(p, "%")) == [2]
    assert ids(operations.customer_search(p, "")) == [2, 1, 5, 4, 3]
    redeem = {r["customer_id"]: r["redeemable"] for r in operations.customer_search(p).collect()}
    assert redeem == {1: 20, 2: 0, 3: 0, 4: 100, 5: 10}


def test_menu_search_wildcards_and_category(spark):
    cats = spark.createDataFrame([(1, "Meals"), (2, "Drinks")], schemas.CATEGORY)
    items = spark.createDataFrame([(1, "Iced Tea", 2, D("15.00"), True), (2, "Milk Tea", 2, D("20.00"), False),
                                   (3, "Tea Rice", 1, D("50.00"), True), (4, "Tiramisu", None, D("9.00"), True),
                                   (5, "Tapa", 9, D("60.00"), True)], schemas.MENU_ITEM)
    assert ids(operations.menu_search(items, cats), "item_id") == [1, 2, 3]
    assert ids(operations.menu_search(items, cats, " TEA "), "item_id") == [1, 2, 3]
    assert ids(operations.menu_search(items, cats, "t_a"), "item_id") == [1, 2, 3]
    assert ids(operations.menu_search(items, cats, "i%tea"), "item_id") == [1, 2]
    assert ids(operations.menu_search(items, cats, "tea", category_id=1), "item_id") == [3]
    assert [r["no"] for r in operations.menu_search(items, cats).collect()] == [1, 2, 3]
