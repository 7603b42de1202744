"""Merged customers against a plain grouping, and merging twice."""

import os
import re
from collections import defaultdict

import pytest

from tests.oracle import data_dir
from tillcube import schemas
from tillcube.plans import maintenance
from tillcube.sources.sinks import open_version
from tillcube.sources.tables import Tables


def _person(row):
    def plain(text):
        return re.sub("[ \t\r\n]+", " ", (text or "").lower()).strip(" ")
    name, contact = plain(row["name"]), plain(row["contact"])
    return row["customer_id"] if name in ("", "walk-in customer") or contact in ("", "n/a") else (name, contact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "made_up"])
def test_merge_equals_plain_grouping_and_settles(spark, scale, scratch_dir):
    root = data_dir("odd" if scale == "made_up" else scale)
    if scale == "made_up":
        # Customers made up for the test: one person in several spellings, and placeholders.
        names = ["Reyes, Ana", " reyes,  ANA\t", "Reyes, Ana", "Reyes,\nAna", "Walk-in  Customer", "walk-in customer", None, ""]
        contacts = ["0917", "0917 ", "0918", "0917", "0917", "0917", "0917", "0917"]
        t = Tables(spark, root)
        root = f"{scratch_dir}/made-up"
        spark.createDataFrame([(i + 1, n, c, 10 * i, None) for i, (n, c) in enumerate(zip(names, contacts))], schemas.PATRON) \
            .fillna({"total_spent": 1.5}).write.parquet(f"{root}/patron.parquet")
        t.order_header.write.parquet(f"{root}/order_header.parquet")
    out, again = f"{scratch_dir}/merge-{scale}", f"{scratch_dir}/merge-{scale}-again"
    got = sorted(tuple(r) for r in maintenance.customer_merge(spark, root, out).collect())
    t = Tables(spark, root)
    people = defaultdict(list)
    for r in t.patron.collect():
        people[_person(r)].append(r)
    want = sorted((r["customer_id"], min(x["customer_id"] for x in rows), sum(x["loyalty_points"] for x in rows),
                   sum(x["total_spent"] for x in rows)) for rows in people.values() for r in rows)
    assert got == want
    kept = {customer: keeper for customer, keeper, *_ in got}
    version = open_version(spark, out)
    orders = {r["order_id"]: r["customer_id"] for r in spark.read.parquet(f"{version}/order_header").collect()}
    assert orders == {r["order_id"]: kept.get(r["customer_id"], r["customer_id"]) for r in t.order_header.collect()}

    os.makedirs(f"{scratch_dir}/merged-{scale}")
    for name in ("patron", "order_header"):
        spark.read.parquet(f"{version}/{name}").write.parquet(f"{scratch_dir}/merged-{scale}/{name}.parquet")
    second = maintenance.customer_merge(spark, f"{scratch_dir}/merged-{scale}", again).collect()
    assert len(second) == len(people) and all(r["customer_id"] == r["kept_id"] for r in second)
    assert sum(r["loyalty_points"] for r in second) == sum(r["loyalty_points"] for r in t.patron.collect())
