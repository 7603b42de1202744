"""Near-duplicate embeddings by p-stable hashing and exact cosine checks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcube.llm.common import components, staged

SEED = 7
# Bucket width of a projection, in units of the distance two linked vectors may have.
WIDTH = 4.0
# Share of linked pairs, at the threshold itself, that no table may bring together.
MISSED = 1e-4
# Vectors with nothing in common that a bucket may hold on average.  Comparing a vector
# with so many costs about as much as moving it to one more table.
CROWD = 1024
_BLOCK = 2048


def collision(distance: float, width: float) -> float:
    """Chance that one quantised Gaussian projection puts two points ``distance`` apart in one bucket."""
    ratio = width / distance
    tail = math.erfc(ratio / math.sqrt(2))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-ratio * ratio / 2))


def table_sizes(vectors: int, threshold: float) -> tuple[int, int, float]:
    """``(tables, projections per table, bucket width)`` for the largest label's ``vectors``.

    More vectors get more projections, which keeps buckets at the same size, and
    more tables, which keeps the share of missed links at the same level.
    """
    near = math.sqrt(2 - 2 * threshold)
    width = WIDTH * near
    projections = max(1, math.ceil(math.log(max(1, vectors / CROWD)) / -math.log(collision(math.sqrt(2), width))))
    met = collision(near, width) ** projections
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-met))), projections, width


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_codes(unit: np.ndarray, tables: int, projections: int, width: float) -> np.ndarray:
    """One hash per row and table, of the quantised random projections of the unit vectors."""
    rng = np.random.default_rng([SEED, unit.shape[1]])
    # Table by table, so that the first tables are the same whatever their number.
    lines = rng.standard_normal((tables, projections, unit.shape[1])).reshape(-1, unit.shape[1]).T
    rng = np.random.default_rng([SEED, unit.shape[1], 1])
    mix = rng.integers(1, 1 << 62, projections) | 1
    shift = rng.uniform(0, width, tables * projections)
    steps = np.floor((unit @ lines + shift) / width).astype(np.int64)
    return (steps.reshape(len(unit), tables, projections) * mix).sum(axis=2)


def hashed(nodes: DataFrame, tables: int, projections: int, width: float) -> DataFrame:
    """Add ``buckets``, the :func:`bucket_codes` of ``embedding``."""
    @F.pandas_udf("array<long>")
    def buckets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            out = np.empty(len(vectors), object)
            size = vectors.map(len).to_numpy()
            for d in np.unique(size):
                at = np.flatnonzero(size == d)
                for i, row in zip(at, bucket_codes(unit_rows(vectors.iloc[at]), tables, projections, width)):
                    out[i] = row
            yield pd.Series(out)
    return nodes.withColumn("buckets", buckets("embedding"))


def block_links(rows: pd.DataFrame, threshold: float, projections: int, width: float) -> pd.DataFrame:
    """Links within blocks of one table's buckets: per vector its number of links and a joined vector.

    In each bucket, rows of part ``low`` meet rows of part ``high``; a pair that shares
    a bucket in an earlier table was counted there.  Earlier buckets are worked out again, for
    linked vectors alone, rather than sent along with every vector.  Only one row per vector leaves,
    whatever the number of pairs.
    """
    table, low, high = (int(rows[c].iloc[0]) for c in ("table", "low", "high"))
    unit, part = unit_rows(rows["embedding"]), rows["part"].to_numpy()
    node, copies, bucket_of = (rows[c].to_numpy() for c in ("node", "copies", "bucket"))
    order = np.argsort(bucket_of, kind="stable")
    ends = np.flatnonzero(np.diff(bucket_of[order])) + 1
    codes = np.empty((len(rows), table), np.int64)
    coded = np.full(len(rows), table == 0)
    pairs = []
    for bucket in np.split(order, ends):
        left, right = bucket[part[bucket] == low], bucket[part[bucket] == high]
        for start in range(0, len(left), 256):
            some = left[start:start + 256]
            i, j = np.nonzero(unit[some] @ unit[right].T >= threshold)
            i, j = some[i], right[j]
            if low == high:
                i, j = i[i < j], j[i < j]
            new = np.unique(np.concatenate([i, j]))
            new = new[~coded[new]]
            if len(new):
                codes[new] = bucket_codes(unit[new], table, projections, width)
                coded[new] = True
            fresh = ~(codes[i] == codes[j]).any(axis=1)
            pairs.append((i[fresh], j[fresh]))
    i, j = (np.concatenate(x) for x in zip(*pairs))
    links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
    group = node.copy()
    while (group[i] != group[j]).any():
        smaller = np.minimum(group[i], group[j])
        np.minimum.at(group, i, smaller)
        np.minimum.at(group, j, smaller)
    met = links > 0
    return pd.DataFrame({"node": node[met], "links": links[met].astype(np.int64), "joined": group[met]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors (vec_id, embedding, label)``.

    Two vectors with equal labels are linked if their cosine, in double precision, is
    at least ``threshold``; ``component_id`` is the smallest ``vec_id`` reachable.
    Null labels, and vectors that are null, empty, zero or hold a null or non-finite
    component, link with nothing; neither do vectors of different lengths.

    Equal vectors of a label are one node with a number of copies.  Unit vectors are
    hashed into several tables by quantised random projections; vectors that share a
    bucket are compared exactly.  Small buckets are compared many at a time; a large one
    is cut into parts, and every two parts meet in a group of their own.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    sound = F.coalesce(
        F.col("label").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Adding 0.0 turns -0.0 into 0.0, so that equal vectors have equal keys: two hashes, 128 bits together.
    vector = F.transform("embedding", lambda x: x + F.lit(0.0)).cast(rows.schema["embedding"].dataType)
    rows = rows.withColumn("embedding", vector)
    keyed = rows.withColumn("key", F.when(sound, F.struct(*[F.xxhash64(F.lit(i), "label", "embedding").alias(f"h{i}") for i in (1, 2)])))
    nodes = staged(keyed.filter("key IS NOT NULL").groupBy("key")
                   .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"),
                        F.any_value("label").alias("label"), F.any_value("embedding").alias("embedding"))
                   .select(F.monotonically_increasing_id().alias("node"), "*"), "vectors")
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    tables, projections, width = table_sizes(largest, threshold)

    # Vectors are joined on last: only those that share a bucket travel, and once for each such bucket.
    spots = (hashed(nodes.select("node", "label", "embedding"), tables, projections, width)
             .select("node", "label", F.size("embedding").alias("dims"), F.posexplode("buckets").alias("table", "bucket")))
    spot = ["label", "dims", "table", "bucket"]
    sizes = spots.groupBy(*spot).agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    parts = F.ceil(F.col("size") / _BLOCK).cast("int")
    blocks = (spots.join(sizes, spot).withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
              .withColumn("batch", F.pmod("bucket", F.lit(math.ceil(largest / _BLOCK) or 1)))
              .drop("size", "other").join(nodes.select("node", "copies", "embedding"), "node"))
    found = staged(blocks.groupBy("label", "dims", "table", "batch", "low", "high")
                   .applyInPandas(lambda block: block_links(block, threshold, projections, width), "node long, links long, joined long"),
                   "vector-links")

    joined = components(found.select(F.col("node").alias("a"), F.col("joined").alias("b")))
    classes = (nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(joined, "node", "left")
               .select("key", "copies", "first_id", F.coalesce("links", F.lit(0)).alias("links"),
                       F.coalesce("component", "node").alias("component")))
    named = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(named, "component").select(
        F.col("key").alias("class"), (F.col("links") + F.col("copies") - 1).alias("links"), "component_id")
    alone = F.col("class").isNull()
    return keyed.join(classes, keyed["key"] == classes["class"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(alone, F.lit(True)).otherwise(F.col("vec_id").eqNullSafe(F.col("component_id"))).alias("kept"))
