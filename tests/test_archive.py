"""Documents found in the archive equal those of the whole tables, and few files are opened for them."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import data_dir
from tillcube.operators import operations
from tillcube.plans import archive
from tillcube.sources.sinks import open_version
from tillcube.sources.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_a_few_orders_are_found_in_a_few_files(spark, scratch_dir, scale):
    root, out = data_dir(scale), f"{scratch_dir}/archive-{scale}"
    t = Tables(spark, root)
    files = archive.order_archive(spark, root, out, files=40).collect()
    for name in archive.KEYS:
        assert sum(r["rows"] for r in files if r["table_name"] == name) == t.read(name).count()
    ids = [r[0] for r in t.order_header.orderBy(F.xxhash64("order_id")).select("order_id").limit(6).collect()]
    ids += [-5, 10 ** 15]  # nobody placed these
    want = operations.order_documents(t.order_header, t.order_item, t.menu_item, t.payment, t.patron,
                                      spark.createDataFrame([(i,) for i in ids], "order_id BIGINT"))
    got = {r["order_id"]: r["json"] for r in archive.archived_orders(spark, out, ids).collect()}
    assert got == {r["order_id"]: r["json"] for r in want.collect()} and len(got) == 8
    assert got[-5] == '{"success":false}'
    version = open_version(spark, out)
    for name in ("order_header", "order_item", "payment"):
        stored = sum(r["table_name"] == name for r in files)
        assert len(archive.rows_with(spark, version, name, ids).inputFiles()) <= 6 < 30 < stored


def test_nothing_asked_for_gives_nothing(spark, scratch_dir):
    out = f"{scratch_dir}/archive-none"
    archive.order_archive(spark, data_dir("sf0.001"), out)
    assert archive.archived_orders(spark, out, []).count() == 0
