"""Helpers shared by the corpus operators: staged tables, text keys, components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcube.functions.frames import work_dir


def staged(df: DataFrame, name: str, split_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared checkpoint folder and read it back.

    A filter on ``split_by`` then reads only the rows it keeps.

    Cuts the lineage at files every executor can reach, so a lost executor costs
    only the tasks that were running, and gives Spark the true size for its joins.
    """
    path = work_dir(df.sparkSession, None, name)
    df.write.partitionBy(*split_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A 128-bit key of a text's content; equal texts, and null with empty, share it."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as ``links (a, b)`` of BIGINT nodes.

    Returns ``(node, component)`` for every node that has a link; ``component`` is
    the smallest node reachable.  Each round every node takes the smallest label
    among its neighbours and then its label's own label, so labels travel twice as
    far each time and rounds grow with the logarithm of the longest chain.  Both
    steps are joins on a unique right side: a hub's rows can be split by adaptive
    execution, and the minimum is combined before the shuffle.
    """
    both = staged(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .filter("a <> b").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = staged(labels.select("node", F.least("node", "near").alias("component")), "labels")
    while True:
        offers = (both.join(labels, both["a"] == labels["node"])
                  .groupBy(F.col("b").alias("node")).agg(F.min("component").alias("offer")))
        nearer = labels.join(offers, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "offer").alias("component"))
        parents = labels.select(F.col("node").alias("component"), F.col("component").alias("grand"))
        labels = staged(nearer.join(parents, "component")
                        .select("node", F.least("component", "grand").alias("component"), "old"), "labels")
        if labels.filter("component <> old").isEmpty():
            return labels.drop("old")
        labels = labels.drop("old")
