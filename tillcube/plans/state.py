"""Tables as an earlier run left them, for jobs that continue from one another."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillcube.operators.changes import FEEDS, waiting
from tillcube.sources.sinks import read_state, saved_state
from tillcube.sources.tables import Tables

# Tables that requests change.
CHANGED = ("patron", "menu_item", "ingredient", "order_header", "order_item", "payment")


def open_state(spark: SparkSession, root: str, after: str | None) -> tuple[Tables, dict[str, list[str]]]:
    """The tables and their files: those under ``root``, or as the run that wrote the folder ``after`` left them.

    The request feeds come from ``root`` and hold only what no earlier run has applied.
    """
    t = Tables(spark, root)
    if not after:
        return t, {name: [t.path(name)] for name in CHANGED}
    paths = saved_state(spark, after)
    state = read_state(spark, paths)
    applied = state.pop("applied_request", None)
    t = t.replaced(**state)
    if applied is not None:
        t = t.replaced(**{feed: waiting(t.read(feed), feed, applied) for feed in FEEDS})
    return t, paths


def appended(paths: dict[str, list[str]], folder: str, *names: str) -> dict[str, list[str]]:
    """``paths`` with the new rows that ``folder`` holds for the tables ``names``."""
    return {**paths, **{name: [*paths.get(name, []), f"{folder}/{name}"] for name in names}}
