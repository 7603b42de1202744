"""Hard negatives against a full comparison of all rows."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillcube.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, score long, anchor_id int, row string"


def rows():
    """Made-up vectors in clusters, with ties, repeated rows, nulls, other lengths and very large values."""
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 8))
    out = []
    for i in range(400):
        vector = centres[i % 6] + rng.standard_normal(8) * rng.choice([0.1, 0.5])
        out.append((i, [float(x) for x in np.round(vector, 1)], int(rng.integers(0, 4)), 1, 2, "x"))
    odd = [(1000, None, 1), (1100, [1.0, None], 1), (1200, [math.nan] * 8, 1), (1300, [math.inf] * 8, 2), (1400, [1.0] * 8, None),
           (None, [1.0] * 8, 1), (1500, [1.0, 2.0], 1), (1501, [1.0, 2.5], 1), (1502, [1.0, 1.0], 2), (1600, [], 1), (1601, [], 1),
           (1602, [], 3), (1700, [0.0] * 8, 1), (1800, [3e6] * 8, 0), (1801, [2e6] * 8, 0), (1802, [1e6] * 8, 1), (1900, [1.0, 2.0, 3.0], 8)]
    return [*out, out[0], out[100], *[(*r, None, None, None) for r in odd]]


def brute_force(rows, is_anchor):
    sound = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (vector, label) in sound.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (v, other) in sound.items() if len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fits = [(n, i) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:10], 1)}
    return out


@pytest.mark.parametrize("tree", [2048, 7])
def test_equals_full_comparison(spark, monkeypatch, tree):
    monkeypatch.setattr(hn, "TREE", tree)
    vectors = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    # Few anchors of their own trees are enough where each tree takes its own jobs.
    every = 5 if tree > 100 else 50
    got = hn.mine_hard_negatives(vectors, F.col("vec_id") % every == 0).collect()
    want = brute_force(rows(), lambda i: i % every == 0)
    assert {tuple(r) for r in got} ^ want == set()
    assert len(got) == len(want) > 100


def test_tree_is_shortest():
    """The tree's total distance equals that of joining the closest groups one by one."""
    rng = np.random.default_rng(1)
    points = rng.integers(-50, 50, (40, 3))
    tree = hn.spanning_tree(pd.DataFrame({"anchor_id": range(40), "label": 0, "vector": list(points)}))
    group = list(range(40))
    total = 0.0
    for distance, i, j in sorted((float(np.linalg.norm(points[i] - points[j])), i, j) for i in range(40) for j in range(i)):
        if group[i] != group[j]:
            total += distance
            group = [group[i] if g == group[j] else g for g in group]
    assert tree["edge"].sum() == pytest.approx(total)
    assert (tree["parent"] < tree["place"]).all() and sorted(tree["place"]) == list(range(40))


def test_no_anchors(spark):
    for some in ([], rows()[:20]):
        vectors = spark.createDataFrame(some, SCHEMA)
        assert hn.mine_hard_negatives(vectors, F.col("vec_id") < 0).count() == 0
