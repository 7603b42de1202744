"""Mixing sources, languages and topics to target token shares."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcube.llm.common import staged

# Cues that place a document in a topic; the first topic with a cue wins, others are GENERAL.
TOPICS = {
    "licences": ("License", "Licensed", "rights reserved", "Copyright"),
    "contacts": ("@",),
    "tables": (" | ",),
}
GENERAL = "general"
# Token shares the mix should have; values not listed share what is left as they do today.
TARGETS = {
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
    "topic": {"licences": 0.02, "contacts": 0.05, "tables": 0.05},
}
# Sources count by their tokens to this power, which holds back the largest ones.
SOURCE_POWER = 0.7
_STEPS = 1 << 30


def topic_of(text: Column, topics: Mapping[str, tuple[str, ...]] = TOPICS) -> Column:
    """The first of ``topics`` one of whose cues occurs in ``text``; ``general`` if none does."""
    topic = F.lit(GENERAL)
    for name, cues in reversed(topics.items()):
        found = F.lit(False)
        for cue in cues:
            found = found | F.contains(text, F.lit(cue))
        topic = F.when(found, F.lit(name)).otherwise(topic)
    return topic


def token_weight(text: Column) -> Column:
    """Estimated tokens of ``text``: a quarter of its bytes, at least 1."""
    return F.greatest(F.lit(1.0), F.octet_length(F.coalesce(text, F.lit(""))) / 4.0)


def shares(sizes: Mapping[str | None, float], wanted: Mapping[str, float]) -> dict[str | None, float]:
    """Target share of every value in ``sizes``; the unlisted ones divide what ``wanted`` leaves by size."""
    listed = {v: wanted[v] for v in sizes if v in wanted}
    rest = {v: n for v, n in sizes.items() if v not in wanted}
    left = max(0.0, 1 - sum(wanted.values())) if rest else 0.0
    out = listed | {v: left * n / sum(rest.values()) for v, n in rest.items()}
    total = sum(out.values())
    return {v: s / total for v, s in out.items()} if total else dict.fromkeys(sizes, 1 / len(sizes))


def raked_cells(cells: DataFrame, targets: Mapping[str, Mapping[str, float]] = TARGETS,
                source_power: float = SOURCE_POWER, tolerance: float = 1e-3, rounds: int = 50) -> DataFrame:
    """Add ``factor`` to ``cells (source, lang, topic, tokens)``, so that ``factor * tokens`` meets all targets.

    Iterative proportional fitting: source, language and topic totals are scaled to
    their targets in turn until none is off by more than ``tolerance``.  There may be
    any number of sources, so their factors are computed within Spark, each from its
    own few cells.  Languages and topics are short lists: their totals, one number
    for each combination, are all that reaches the driver.  Targets that cannot all
    hold at once are approached for ``rounds`` rounds.
    """
    spark = cells.sparkSession
    sizes = cells.groupBy("lang", "topic").agg(F.sum("tokens").alias("tokens")).collect()
    if not sizes:
        return cells.withColumn("factor", F.lit(1.0))
    total = sum(r["tokens"] for r in sizes)
    by = {k: {} for k in ("lang", "topic")}
    for r in sizes:
        for k in by:
            by[k][r[k]] = by[k].get(r[k], 0) + r["tokens"]
    wanted = {k: shares(by[k], targets.get(k, {})) for k in by}
    factors = {k: dict.fromkeys(by[k], 1.0) for k in by}

    own = cells.groupBy("source").agg(F.pow(F.sum("tokens"), F.lit(source_power)).alias("aim"))
    all_aims = own.agg(F.sum("aim")).first()[0]
    cells = staged(cells.join(own, cells["source"].eqNullSafe(own["source"]))
                   .select(cells["*"], (F.col("aim") / all_aims).alias("aim"))
                   .repartition("source"), "mixing-cells")

    for _ in range(rounds):
        scale = spark.createDataFrame(
            [(r["lang"], r["topic"], factors["lang"][r["lang"]] * factors["topic"][r["topic"]]) for r in sizes],
            "l string, t string, scale double")
        scaled = cells.join(F.broadcast(scale), F.col("lang").eqNullSafe(F.col("l")) & F.col("topic").eqNullSafe(F.col("t")))
        per_source = scaled.groupBy(F.col("source").alias("s")).agg(F.sum(F.col("tokens") * F.col("scale")).alias("now"))
        raked = (scaled.join(per_source, F.col("source").eqNullSafe(F.col("s")))
                 .withColumn("factor", F.col("aim") * total / F.col("now") * F.col("scale")))
        now = {(r["lang"], r["topic"]): r["share"] for r in raked.groupBy("lang", "topic").agg(
            F.sum(F.col("factor") * F.col("tokens") / total).alias("share")).collect()}
        off = 0.0
        for at, k in enumerate(("lang", "topic")):
            for value, aim in wanted[k].items():
                have = sum(share for cell, share in now.items() if cell[at] == value)
                off = max(off, abs(have - aim))
                step = aim / have if have else 1.0
                factors[k][value] *= step
                now = {cell: share * (step if cell[at] == value else 1) for cell, share in now.items()}
        if off <= tolerance:
            break
    return raked.select("source", "lang", "topic", "tokens", "factor")


def mix_documents(docs: DataFrame, keep: float = 0.7, targets: Mapping[str, Mapping[str, float]] = TARGETS,
                  source_power: float = SOURCE_POWER, seed: int = 11) -> DataFrame:
    """All ``docs`` with their ``topic``, ``tokens``, ``rate``, number of ``copies`` and whether they are ``sampled``.

    The mix has about the share ``keep`` of all tokens.  ``rate`` says how often a
    document should occur in it; where a source, language or topic has fewer tokens
    than its target share needs, that is more than once.  ``copies`` is the rate
    rounded down, or up if a hash of the document's id and text, as a fraction, lies
    below what the rate has above a whole number: the choice is the same on every run
    and for repeated rows.  A document with a copy is ``sampled``.  Null sources,
    languages and texts are values of their own.  The rows come as a struct column
    ``document``, so that no column of theirs can clash.  An empty table gives no rows.
    """
    rows = docs.select(F.struct("*").alias("document"), "source", "lang",
                       topic_of(F.coalesce("text", F.lit(""))).alias("topic"),
                       token_weight(F.col("text")).alias("tokens"),
                       (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(_STEPS)) / _STEPS).alias("draw"))
    cells = rows.groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens"))
    rates = staged(raked_cells(staged(cells, "mixing-sizes"), targets, source_power)
                   .select(F.struct("source", "lang", "topic").alias("cell"), (F.col("factor") * keep).alias("rate")), "mixing-rates")
    rows = rows.withColumn("of", F.struct("source", "lang", "topic"))
    copies = F.floor("rate") + (F.col("draw") < F.col("rate") - F.floor("rate")).cast("long")
    return (rows.join(rates, F.col("of").eqNullSafe(F.col("cell")))
            .select("document", "topic", "tokens", "rate", copies.alias("copies"), (copies > 0).alias("sampled")))
