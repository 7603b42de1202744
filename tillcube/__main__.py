"""Run one job from the command line, e.g. with spark-submit:

    spark-submit --py-files tillcube.zip tillcube/__main__.py report_revenue /data/canteen --out /data/out/revenue
    python -m tillcube dice /data/canteen category=Snacks year=2025 --show

Arguments after the folder are keyword parameters (``name=value``; integers
are converted).  ``--out`` writes the result as parquet; ``--show`` prints it.
The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are those of the submitting command.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tillcube.plans import analysis, analytics, archive, days, maintenance, operations, orders, updates, warehouse
from tillcube.streaming import live, loyalty

MODULES = (analytics, operations, orders, maintenance, warehouse, updates, archive, days, analysis, live, loyalty)


def jobs() -> dict:
    """Every public job of the form (spark, folder, ...) -> DataFrame, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                params = list(fn.__code__.co_varnames[:2]) if hasattr(fn, "__code__") else []
                returns = str(getattr(fn, "__annotations__", {}).get("return"))
                if params in (["spark", "root"], ["spark", "feed"]) and returns.startswith("DataFrame"):
                    found[name] = fn
    return found


def _value(job, name: str, text: str):
    """``text`` as the type the job's parameter is declared with."""
    declared = str(job.__annotations__.get(name, "str"))
    if "bool" in declared:
        return text.lower() in ("true", "yes", "1")
    return int(text) if "int" in declared else text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillcube", description="Run one tillcube job.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("folder", help="folder holding the <table>.parquet inputs (or a stream feed)")
    parser.add_argument("params", nargs="*", help="keyword parameters as name=value")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("--show", action="store_true", help="print the first rows")
    args = parser.parse_args(argv)
    kwargs = {k: _value(jobs()[args.job], k, v) for k, v in (p.split("=", 1) for p in args.params)}
    spark = SparkSession.builder.appName(f"tillcube-{args.job}").getOrCreate()
    result = jobs()[args.job](spark, args.folder, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
