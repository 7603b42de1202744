"""The command-line runner finds every job and passes keyword parameters."""

import os

from tests.oracle import data_dir
from tillcube.__main__ import jobs, main


def test_every_job_is_found():
    found = jobs()
    for name in ("dice", "customer_tiers", "order_posting", "stream_loyalty", "warehouse_load"):
        assert name in found
    assert "facts_for" not in found


def test_runs_a_job_with_parameters(spark, scratch_dir):
    out = os.path.join(scratch_dir, "cli-dice")
    main(["dice", data_dir("sf0.001"), "category=Snacks", "year=2024", "--out", out])
    rows = spark.read.parquet(out).collect()
    assert rows and {r["category_name"] for r in rows} == {"Snacks"}
    assert {r["method_name"] for r in rows} == {"Cash"}
