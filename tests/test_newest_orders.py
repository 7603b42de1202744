"""The newest orders with a known customer, when most recent orders have none."""

import datetime as dt
import decimal

from tillcube import schemas
from tillcube.operators import operations


def test_widens_until_enough_customers(spark):
    start = dt.datetime(2025, 1, 1)
    # 300 orders; the newest 250 name customers that do not exist (id 999), and
    # two orders share each timestamp so the id tie-break matters.
    rows = [(i, 1 if i <= 50 else 999, start + dt.timedelta(hours=i // 2), decimal.Decimal("10.00"), "completed")
            for i in range(1, 301)]
    orders = spark.createDataFrame(rows, schemas.ORDER_HEADER)
    # A made-up customer for the test.
    patron = spark.createDataFrame([(1, "Ana", "N/A", 0, decimal.Decimal("0.00"))], schemas.PATRON)
    got = [r["order_id"] for r in operations.newest_with_customer(orders, patron, 5).collect()]
    assert got == [50, 49, 48, 47, 46]
    everyone = [r["order_id"] for r in operations.newest_with_customer(orders, patron, 80).collect()]
    assert everyone == list(range(50, 0, -1))
