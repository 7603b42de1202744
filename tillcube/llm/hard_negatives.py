"""Hard negatives for contrastive training: rows of other labels that score close below a positive.

Scores are bounded along a spanning tree of the anchors.  Two anchors' scores of one row
differ by at most the anchors' distance times the row's norm.  So a row's score at one
anchor bounds its scores at that anchor's children, and only rows whose bounds
reach into the wanted window are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcube.functions.frames import work_dir
from tillcube.llm.common import staged

# Anchors on average in a tree, which every task gets whole, and rows scored together.
TREE = 2048
CHUNK = 2048

_TREE_SCHEMA = "anchor_id long, label long, vector array<long>, parent int, edge double, place int"


def spanning_tree(anchors: pd.DataFrame) -> pd.DataFrame:
    """Join ``anchors`` at the least total distance; each gets its ``place``, its parent's and the distance to it."""
    anchors = anchors.sort_values("anchor_id", ignore_index=True)
    points = np.stack(anchors["vector"].to_numpy()).astype(np.float64).reshape(len(anchors), -1)
    nearest = np.full(len(points), np.inf)
    parent = np.full(len(points), -1)
    left = np.ones(len(points), bool)
    place = np.zeros(len(points), int)
    edge = np.zeros(len(points))
    new = 0
    for step in range(len(points)):
        left[new], place[new] = False, step
        distance = np.linalg.norm(points - points[new], axis=1)
        closer = left & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], step
        if step + 1 < len(points):
            new = int(np.argmin(np.where(left, nearest, np.inf)))
            edge[new] = nearest[new]
    return anchors.assign(parent=parent, edge=edge, place=place)[["anchor_id", "label", "vector", "parent", "edge", "place"]]


def exact_product(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point, which is faster, where every sum stays exact there."""
    largest = float(np.abs(rows).max(initial=0)) * float(np.abs(vector).max(initial=0)) * max(1, len(vector))
    if largest < 2 ** 53:
        return (rows.astype(np.float64) @ vector.astype(np.float64)).astype(np.int64)
    return rows @ vector


def search(rows: DataFrame, tree: pd.DataFrame, same_label: bool, best: Callable, low: np.ndarray, high: np.ndarray) -> DataFrame:
    """``anchor_id, vec_id, score`` of the rows that ``best`` chooses for each anchor of ``tree``, in each task.

    Only scores from ``low`` to ``high`` matter.  ``best(place, scores)`` gets an anchor's
    scores in descending order; it returns which of them to keep and the lowest score that still matters.
    """
    tree = tree.sort_values("place")
    ids, labels, parents, edges = (tree[c].to_numpy() for c in ("anchor_id", "label", "parent", "edge"))
    anchors = np.stack(tree["vector"].to_numpy()).reshape(len(tree), -1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Large scores are rounded beside these limits, so each leaves room for that.
        floor, ceiling = np.nextafter(low, -np.inf), np.nextafter(high, np.inf)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ids]
        for batch in batches:
            batch = batch[batch["vector"].map(len) == anchors.shape[1]]
            for start in range(0, len(batch), CHUNK):
                some = batch.iloc[start:start + CHUNK]
                vectors = np.stack(some["vector"].to_numpy()).reshape(len(some), -1)
                row_ids, row_labels = some["vec_id"].to_numpy(), some["label"].to_numpy()
                # A little more than the norm, so that rounding never excludes a row.
                norms = np.linalg.norm(vectors.astype(np.float64), axis=1) * (1 + 1e-9)
                least = np.empty((len(ids), len(some)))
                most = np.empty((len(ids), len(some)))
                for a, parent in enumerate(parents):
                    if parent < 0:
                        least[a], most[a] = -np.inf, np.inf
                    else:
                        reach = edges[a] * norms
                        least[a], most[a] = least[parent] - reach, most[parent] + reach
                    wanted = (most[a] >= floor[a]) & (least[a] <= ceiling[a])
                    wanted &= (row_labels == labels[a]) & (row_ids != ids[a]) if same_label else row_labels != labels[a]
                    near = np.flatnonzero(wanted)
                    if not len(near):
                        continue
                    exact = exact_product(vectors[near], anchors[a])
                    least[a, near] = most[a, near] = exact
                    fits = (exact >= floor[a]) & (exact <= ceiling[a])
                    if fits.any():
                        scores = np.concatenate([found[a][0], exact[fits]])
                        names = np.concatenate([found[a][1], row_ids[near[fits]]])
                        order = np.lexsort((names, -scores))
                        kept, lowest = best(a, scores[order])
                        floor[a] = np.nextafter(np.float64(lowest), -np.inf)
                        found[a] = scores[order][kept], names[order][kept]
        sizes = [len(scores) for scores, _ in found]
        yield pd.DataFrame({"anchor_id": np.repeat(ids, sizes), "vec_id": np.concatenate([names for _, names in found]),
                            "score": np.concatenate([scores for scores, _ in found])})

    return rows.mapInPandas(score, "anchor_id long, vec_id long, score long")


def first(rows: DataFrame, count: int, *group: str, rank: str = "rank") -> DataFrame:
    """The ``count`` rows of each group with the highest scores, ties by smaller ``vec_id``."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn(rank, F.row_number().over(order)).filter(F.col(rank) <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """The hardest negatives of every anchor and positive among ``vectors (vec_id, embedding, label)``.

    Components are scaled by ``scale`` and rounded down; a score is the integer inner
    product of two rows.  Higher scores come first, ties by smaller ``vec_id``.  An anchor's positives are
    its first ``positives`` other rows of the same label.  For each of them, the first ``negatives``
    rows of another label are returned whose score is within ``window``, in percent of the
    positive's: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null id, label, vector or component, or one that is not finite, take no part; neither do
    pairs of vectors of different lengths.  A repeated ``vec_id`` counts once, by its smallest label and vector.  Scores beyond
    64 bits wrap around.  An empty table, or one without anchors, gives no rows.

    Anchors are searched for one tree at a time.  A tree has about ``TREE`` anchors, however many there are, so it
    can be sent to every task, where all rows are read in place.  Only each task's best rows are shuffled.
    """
    sound = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    marked = (vectors.filter(F.coalesce(sound, F.lit(False)))
              .select("vec_id", F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("anchor")).alias("row")))
    rows = staged(marked.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "scaled-vectors")
    anchors = rows.filter("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector", F.size("vector").alias("size"))
    trees = -(-anchors.count() // TREE)
    joined = staged(anchors.withColumn("tree", F.pmod(F.xxhash64("anchor_id"), F.lit(max(1, trees)))).groupBy("tree", "size")
                    .applyInPandas(lambda key, some: spanning_tree(some).assign(tree=key[0], size=key[1]),
                                   f"{_TREE_SCHEMA}, tree long, size int"), "anchor-trees")
    rows = rows.drop("anchor")
    hardest = work_dir(vectors.sparkSession, None, "hard-negatives")
    low_share, high_share = window

    for key in joined.select("tree", "size").distinct().toLocalIterator():
        tree = joined.filter((F.col("tree") == key["tree"]) & (F.col("size") == key["size"])).toPandas().sort_values("place")
        everything = np.full(len(tree), -np.inf), np.full(len(tree), np.inf)

        def closest(_: int, scores: np.ndarray) -> tuple[slice, float]:
            return slice(positives), scores[positives - 1] if len(scores) >= positives else -np.inf

        best = staged(first(search(rows, tree, True, closest, *everything), positives, "anchor_id", rank="nth")
                      .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        # A window of a negative score is empty.
        scores = best.filter("positive_score >= 0").toPandas().groupby("anchor_id")["positive_score"].apply(lambda s: np.sort(s.to_numpy())[::-1])
        limits = [scores.get(anchor, np.empty(0, np.int64)) for anchor in tree["anchor_id"]]
        low = np.array([-(-low_share * int(s[-1]) // 100) if len(s) else np.inf for s in limits], np.float64)
        high = np.array([high_share * int(s[0]) // 100 if len(s) else -np.inf for s in limits], np.float64)

        def below(place: int, found: np.ndarray, limits: list = limits, low: np.ndarray = low) -> tuple[np.ndarray, float]:
            kept = np.zeros(len(found), bool)
            for positive in limits[place]:
                top = int(np.searchsorted(-found, -(high_share * int(positive) // 100)))
                kept[top:top + negatives] = True
            return kept, found[top + negatives - 1] if len(found) >= top + negatives else low[place]

        near = search(rows, tree, False, below, low, high).join(best, "anchor_id")
        # In decimals, since percentages of large scores pass 64 bits.
        score, positive = F.col("score").cast("decimal(20,0)"), F.col("positive_score").cast("decimal(20,0)")
        inside = near.filter((low_share * positive <= 100 * score) & (100 * score <= high_share * positive))
        first(inside, negatives, "anchor_id", "positive_id").write.mode("append").parquet(hardest)

    schema = "anchor_id long, vec_id long, score long, positive_id long, positive_score long, rank int"
    found = vectors.sparkSession.read.schema(schema).parquet(hardest) if trees else vectors.sparkSession.createDataFrame([], schema)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
