"""A quality score for documents: kernel ridge regression on text statistics, calibrated."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcube.llm.common import staged
from tillcube.llm.quality_rules import MEASURES, measure, text_statistics

SEED = 3
FEATURES = 160  # random Fourier features
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
GOOD_FROM = 0.7
# Raw scores are pooled into so many steps from -1 to 2 before calibration.
STEPS = 3000


def fourier_features(values: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised ``values``, whose products approximate a Gaussian kernel."""
    rng = np.random.default_rng(SEED)
    waves = rng.standard_normal((values.shape[1], FEATURES)) / KERNEL_WIDTH
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    # Rare extremes would otherwise turn through many periods.
    standard = np.clip((values - centre) / scale, -8, 8)
    return np.hstack([np.cos(standard @ waves + phases) * np.sqrt(2 / FEATURES), np.ones((len(values), 1))])


def fit_ridge(labelled: DataFrame, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Ridge weights from normal equations, summed within each partition and then over all.

    ``labelled`` has ``values`` and ``good``.  A partition sends one matrix, whose size
    depends on the number of features alone.
    """
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for rows in batches:
            if len(rows):
                inputs = fourier_features(np.stack(rows["values"]), centre, scale)
                both = np.hstack([inputs, rows["good"].to_numpy(float)[:, None]])
                total += both.T @ both
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = (labelled.select("values", "good").mapInPandas(sums, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros((FEATURES + 2) ** 2)
    total[cells["cell"]] = cells["value"]
    total = total.reshape(FEATURES + 2, FEATURES + 2)
    rows = total[-2, -2]
    return np.linalg.solve(total[:-1, :-1] + (RIDGE * rows + 1e-9) * np.eye(FEATURES + 1), total[:-1, -1])


def isotonic(raw: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing curve closest to ``good / count`` over sorted ``raw``, by pooling violators."""
    pools: list[list[float]] = []
    for x, g, n in zip(raw, good, count):
        pools.append([g, n, x, x])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            g2, n2, _, last = pools.pop()
            pools[-1][0] += g2
            pools[-1][1] += n2
            pools[-1][3] = last
    return (np.array([x for p in pools for x in p[2:]]), np.array([p[0] / p[1] for p in pools for _ in (0, 1)]))


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs (doc_id, text)``.

    ``score`` estimates the chance that ``labels.quality`` is 1; ``predicted`` is 1
    from a score of 0.7.  Rows where ``held_out`` is true never teach the model.  Of
    the others one third, by a hash of the id, calibrates the scores and the rest fit
    them.  Only statistics of the text are inputs.  Null and empty texts are scored
    like any others; without labels every score is 0.5.
    """
    values = F.array(*[F.log1p(measure(m)) if of is None or m == "words per line" else measure(m)
                       for m, (_, of) in MEASURES.items()])
    stats = staged(text_statistics(docs).select(
        F.col("document.doc_id").alias("doc_id"), values.alias("values"))
        .withColumn("held_out", F.coalesce(held_out, F.lit(False))), "quality-values")
    known = labels.filter("quality IS NOT NULL").select(F.col("doc_id").alias("id"), (F.col("quality") == 1).cast("int").alias("good"))
    labelled = staged(stats.filter("NOT held_out").join(known, F.col("doc_id") == F.col("id"))
                      .select("values", "good", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("calibrates")), "quality-labelled")
    size = len(MEASURES)
    spread = labelled.agg(*[f(F.col("values")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    if spread[0] is None:
        return stats.select("doc_id", "held_out", F.lit(0.5).alias("score"), F.lit(0).alias("predicted"))
    centre, scale = np.array(spread[:size]), np.maximum(np.array(spread[size:]), 1e-9)
    weights = fit_ridge(labelled.filter("NOT calibrates"), centre, scale)

    @F.pandas_udf("double")
    def raw_score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.clip(fourier_features(np.stack(batch), centre, scale) @ weights, -1, 2) if len(batch) else [], dtype=float)

    steps = (labelled.filter("calibrates").select("good", F.round(raw_score("values") * (STEPS / 3)).alias("step"))
             .groupBy("step").agg(F.sum("good").alias("good"), F.count(F.lit(1)).alias("count")).toPandas().sort_values("step"))
    if not len(steps):
        steps = pd.DataFrame({"step": [0, STEPS / 3], "good": [0, 1], "count": [1, 1]})
    at, share = isotonic(steps["step"].to_numpy(float) * 3 / STEPS, steps["good"].to_numpy(float), steps["count"].to_numpy(float))

    @F.pandas_udf("double")
    def calibrated(raw: pd.Series) -> pd.Series:
        return pd.Series(np.interp(raw, at, share))

    scored = stats.withColumn("score", calibrated(raw_score("values")))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
