"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcube.llm.common import components, staged

BITS = 64
SEED = 42
_VOTES_AT_ONCE = 1 << 16
_TREE_SIZE = 4096


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of one text; see :func:`fingerprint`."""
    words = (text or "").encode().lower().split()  # on bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    shingles = ([b" ".join(words)] if len(words) < shingle
                else map(b" ".join, zip(*(words[i:] for i in range(shingle)))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), "<u8")
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTES_AT_ONCE):
        part = hashes[start:start + _VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of the lower-cased (A-Z) word shingles of ``text`` as a BIGINT.

    A bit is set if it is set in over half of the shingles' XXH64 hashes, repeats
    included.  A text shorter than one shingle counts as a single one; a text
    without words, or null, gives 0.
    """
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = np.array([fingerprint_of(t, shingle) for t in texts], np.uint64)
            yield pd.Series(prints.view(np.int64))
    return simhash(text)


def bk_tree(codes: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """BK-tree of distinct ``codes``: nodes ``(index, [(distance, child node)])``, root first.

    All codes at one distance from a node form that child's subtree, so a tree is
    built by splitting index sets by distance instead of inserting one by one.
    """
    nodes: list[tuple[int, list[tuple[int, int]]]] = []
    pending = [(np.arange(len(codes)), None, 0)] if len(codes) else []
    while pending:
        members, parent, distance = pending.pop()
        nodes.append((int(members[0]), []))
        if parent is not None:
            nodes[parent][1].append((distance, len(nodes) - 1))
        rest = members[1:]
        apart = np.bitwise_count(codes[rest] ^ codes[members[0]])
        pending += [(rest[apart == d], len(nodes) - 1, int(d)) for d in np.unique(apart)]
    return nodes


def linked_groups(codes: np.ndarray, home: np.ndarray, radius: int) -> np.ndarray:
    """For each of ``codes``, the smallest code it is joined to by links found in one tree.

    The tree holds the codes marked ``home``; all codes are searched in it at once.
    A search follows only edges within ``radius`` of the distance to the parent,
    as no other subtree can hold a match.
    """
    own = np.flatnonzero(home)
    tree = bk_tree(codes[own])
    group = codes.copy()
    pending = [(0, np.arange(len(codes)))] if tree else []
    while pending:
        node, searching = pending.pop()
        index, edges = tree[node]
        apart = np.bitwise_count(codes[searching] ^ codes[own[index]]).astype(np.int64)
        met = np.unique(group[np.append(searching[apart <= radius], own[index])])
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
        for distance, child in edges:
            near = searching[np.abs(apart - distance) <= radius]
            if len(near):
                pending.append((child, near))
    return group


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``radius`` bits, directly or in steps.

    ``prints`` holds distinct BIGINT values in column ``print``.  The 64 bits are
    cut into ``radius + 3`` blocks; two values within the radius agree on all but
    ``radius`` of them, so every choice of agreeing blocks gives a set of shards
    and each pair meets in at least one.  Each shard has its own BK-tree.  A shard
    above a fixed tree size is split over several trees, each searched by the whole
    shard, so no task holds more than one tree's members and a shard's searches.
    """
    edges = np.linspace(0, BITS, radius + 4).astype(int)
    blocks = [((1 << int(hi)) - (1 << int(lo))) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, 3)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    shards = prints.select("print", F.posexplode(F.array(*[
        F.col("print").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "shared"))
    sizes = shards.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    trees = F.ceil(F.col("size") / _TREE_SIZE).cast("int")
    searched = (shards.join(sizes, ["mask", "shared"])
                .withColumn("home", F.pmod(F.xxhash64("print"), trees).cast("int"))
                .withColumn("tree", F.explode(F.sequence(F.lit(0), trees - 1))))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        codes = rows["print"].to_numpy().view(np.uint64)
        groups = linked_groups(codes, (rows["home"] == rows["tree"]).to_numpy(), radius)
        linked = codes != groups
        return pd.DataFrame({"a": codes[linked].view(np.int64), "b": groups[linked].view(np.int64)})

    return (searched.select("mask", "shared", "tree", "home", "print")
            .groupBy("mask", "shared", "tree").applyInPandas(search, "a long, b long"))


def near_duplicate_classes(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, print, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable.  Classes are formed over
    distinct fingerprints, so thousands of copies cost one node.  Repeated rows and
    ids keep their rows; null ids take part but never name a class (a class of only
    null ids has a null one).  An empty table gives an empty result.
    """
    prints = staged(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")), "fingerprints")
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    classes = components(fingerprint_links(nodes.select("print"), radius))
    nodes = (nodes.join(classes, nodes["print"] == classes["node"], "left")
             .select("print", "first_id", F.coalesce("component", "print").alias("component")))
    named = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    nodes = nodes.join(named, "component").select("print", "component_id")
    return prints.join(nodes, "print").select("doc_id", "print", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest ``doc_id``.

    All columns are returned unchanged.  Exact repeats of the kept row's id and
    text are dropped too; rows with a null id stay, as nothing names them.
    """
    classes = near_duplicate_classes(docs, shingle, radius)
    names = classes.filter("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.col("doc_id").alias("id"), F.col("text").alias("body"), F.struct("*").alias("row"))
    kept = rows.join(names, F.col("id") == F.col("kept_id"), "left_semi").dropDuplicates(["id", "body"])
    return kept.union(rows.filter("id IS NULL")).select("row.*")
