"""Quality rules: text statistics and a decision list learned from labelled documents."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcube.llm.common import staged

WINDOW = 8  # words in a repeated passage
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Labelled documents the rules are learned from, at most; chosen by a hash of their id.
MAX_LABELLED = 20_000
BINS = 32
MAX_RULES = 12
MAX_CONDITIONS = 4
# Share of the documents a rule rejects that must be bad, among documents it was not grown on.
MIN_PRECISION = 0.95
MIN_REJECTED = 10


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct column ``document``, with counts over the whole text in ``stats``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_lines`` (with a word), ``n_dup_lines`` (of those, equal to an earlier one),
    ``n_repeat_words`` (words in a window of 8 that occurs twice or more), ``n_distinct``
    (different words), ``n_upper`` (A-Z) and ``n_marks`` (``!?``).  A null text is empty.

    Windows are hashed by doubling: pairs of words, then fours, then eights.  Nearly
    all texts have no repeated window and stop there.  In others the windows are
    sorted by hash; equal neighbours are repeats, and each repeated place covers the
    words up to the next one, eight at most.
    """
    def left_after(dropped: str) -> Column:
        return F.length(F.regexp_replace("text", dropped, ""))

    texts = docs.select(F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    # With one kind of space left, words split by plain search instead of a pattern.
    spaced = reduce(lambda text, space: F.replace(text, F.lit(space), F.lit(" ")), "\t\n\v\f\r", F.col("text"))
    counted = texts.withColumn("spaced", spaced).select(
        "document", F.length(F.replace("spaced", F.lit(" "))).alias("word_chars"),
        left_after("[^#*$%&|<>]+").alias("n_symbols"),
        left_after("[^A-Z]+").alias("n_upper"), left_after("[^!?]+").alias("n_marks"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.transform(F.array_remove(F.split("spaced", " "), ""), lambda word: F.xxhash64(word)).alias("words"))
    counted = counted.select(
        "*", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"))
    windows, step = "words", 1
    while step < WINDOW:
        counted = counted.withColumn("next", F.zip_with(
            windows, F.slice(windows, F.lit(step + 1), F.greatest("n_words", F.lit(1))), lambda a, b: F.xxhash64(a, b)))
        windows, step = "grams", 2 * step
        counted = counted.drop("grams").withColumnRenamed("next", "grams")
    counted = counted.withColumn(
        "windows", F.slice("grams", F.lit(1), F.greatest(F.col("n_words") - WINDOW + 1, F.lit(0)))).drop("grams", "words", "lines")
    counted = counted.withColumn("by_hash", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda code, at: F.struct(code.alias("code"), at.alias("at")))))).drop("windows")
    none = F.array().cast("array<int>")
    counted = counted.withColumn("places", F.sort_array(F.array_distinct(F.flatten(F.zip_with(
        "by_hash", F.slice("by_hash", F.lit(2), F.greatest("n_words", F.lit(1))),
        lambda a, b: F.when(a["code"] == b["code"], F.array(a["at"], b["at"])).otherwise(none)))))).drop("by_hash")
    covered = F.aggregate(
        F.zip_with("places", F.slice("places", F.lit(2), F.greatest("n_words", F.lit(1))),
                   lambda a, b: F.least(F.lit(WINDOW), b - a)), F.lit(0), lambda total, n: total + n)
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_distinct", "n_upper", "n_marks")
    stats = F.struct(*[F.col(c).cast("long").alias(c) for c in names],
                     F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    # A filter on plain columns would move below every step above, each time with a copy of
    # all expressions it needs; it stays above a generated row.
    return counted.select("document", F.explode(F.array(stats)).alias("stats"))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return ((F.col("stats.n_words") < MIN_WORDS)
            | (100 * F.col("stats.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("stats.n_words")))


def _share(part: str, of: str) -> Column:
    return F.coalesce(F.try_divide(F.col(f"stats.{part}").cast("double"), F.col(f"stats.{of}")), F.lit(0.0))


# What a learned condition can compare: a count, or its ratio to another.
MEASURES = {
    "words": ("n_words", None),
    "characters per word": ("word_chars", "n_words"),
    "symbols per character": ("n_symbols", "word_chars"),
    "capitals per character": ("n_upper", "word_chars"),
    "marks per word": ("n_marks", "n_words"),
    "words per line": ("n_words", "n_lines"),
    "repeated lines": ("n_dup_lines", "n_lines"),
    "repeated words": ("n_repeat_words", "n_words"),
    "different words": ("n_distinct", "n_words"),
}


def measure(name: str) -> Column:
    part, of = MEASURES[name]
    return _share(part, of) if of else F.col(f"stats.{part}").cast("double")


class Condition(NamedTuple):
    """``measure > limit`` or ``measure <= limit``; ``bin`` is the limit's place in its scale."""

    measure: str
    above: bool
    limit: float
    bin: int

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.limit:.4g}"

    def holds(self) -> Column:
        value = measure(self.measure)
        return value > self.limit if self.above else value <= self.limit

    def holds_binned(self) -> Column:
        place = F.col("bins")[list(MEASURES).index(self.measure)]
        return place > self.bin if self.above else place <= self.bin


Rule = tuple[Condition, ...]


def _all(conditions: Rule) -> Column:
    return reduce(and_, (c.holds_binned() for c in conditions), F.lit(True))


def _grow(rows: DataFrame, scales: list[list[float]]) -> Rule:
    """Add the condition with the best information gain until no good document is caught."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        tallies = (rows.filter(_all(rule)).select("bad", F.posexplode("bins").alias("of", "bin"))
                   .groupBy("of", "bin").agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("all")).collect())
        counts = {(t["of"], t["bin"]): (t["bad"], t["all"] - t["bad"]) for t in tallies}
        bad = sum(b for (of, _), (b, _g) in counts.items() if of == 0)
        good = sum(g for (of, _), (_b, g) in counts.items() if of == 0)
        if not bad or not good:
            break
        best = (0.0, None)
        for of, name in enumerate(MEASURES):
            below_bad = below_good = 0
            for place, limit in enumerate(scales[of]):
                b, g = counts.get((of, place), (0, 0))
                below_bad, below_good = below_bad + b, below_good + g
                for above, p, n in ((False, below_bad, below_good), (True, bad - below_bad, good - below_good)):
                    gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good))) if p else 0.0
                    if gain > best[0] + 1e-9:
                        best = (gain, Condition(name, above, limit, place))
        if best[1] is None:
            break
        rule += (best[1],)
    return rule


def _prune(rule: Rule, rows: DataFrame) -> tuple[Rule, int, int]:
    """The start of ``rule`` that separates best on rows it was not grown on, with the bad and good it rejects."""
    starts = [rule[:n] for n in range(1, len(rule) + 1)]
    sums = rows.agg(*[F.sum(F.when(_all(s), value)) for s in starts for value in (F.col("bad"), 1 - F.col("bad"))]).first()
    tried = [(s, sums[2 * i] or 0, sums[2 * i + 1] or 0) for i, s in enumerate(starts)]
    return max(tried, key=lambda t: ((t[1] - t[2]) / (t[1] + t[2]) if t[1] + t[2] else -1, -len(t[0])))


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Ordered rules that reject bad documents, by sequential covering.

    ``labelled`` has ``stats`` and ``bad`` (0 or 1).  Two thirds of the rows grow each
    rule, the others prune it; rows a rule covers are set aside for the next.  The
    list ends with the first rule that is not precise enough on the pruning rows.
    Every step is an aggregate over the stored rows; only counts per measure and bin
    reach the driver.
    """
    rows = staged(labelled.select(F.col("bad").cast("int").alias("bad"), F.array(*map(measure, MEASURES)).alias("values"),
                                  (F.pmod(F.xxhash64("stats"), F.lit(3)) == 0).alias("prunes")), "labelled-measures")
    probes = [i / BINS for i in range(1, BINS)]
    found = rows.agg(*[F.percentile_approx(F.col("values")[i], probes) for i in range(len(MEASURES))]).first()
    if found[0] is None:
        return []
    scales = [sorted(set(s)) for s in found]
    bins = F.transform(F.arrays_zip("values", F.lit(scales).alias("scale")), lambda m: F.size(
        F.filter(m["scale"], lambda limit: limit < m["values"])))
    rows = staged(rows.select("bad", "prunes", bins.alias("bins")).coalesce(8), "labelled-bins")
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        rule = _grow(rows.filter("NOT prunes"), scales)
        if not rule:
            break
        rule, bad, good = _prune(rule, rows.filter("prunes"))
        if bad + good < MIN_REJECTED or bad < MIN_PRECISION * (bad + good):
            break
        rules.append(rule)
        rows = rows.filter(~_all(rule))
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The text of the first of ``rules`` that rejects a document, or null, as one conditional expression."""
    cases = F.lit(None).cast("string")
    for rule in reversed(rules):
        cases = F.when(reduce(and_, (c.holds() for c in rule)), F.lit(" and ".join(map(str, rule)))).otherwise(cases)
    return cases


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``document`` (the row of ``docs``), ``stats``, ``base_failed``, ``rejected_by`` and ``kept`` for every row.

    A document is rejected if it fails the base rules or a rule learned from
    ``labels (doc_id, quality)``, where quality 0 is bad; ``rejected_by`` says which
    conditions a learned rule found.  Rules are learned from at most ``MAX_LABELLED``
    labelled documents that pass the base rules.  Unlabelled corpora get the base
    rules alone; rows with null columns and repeated rows are judged like others.
    """
    # Bounded by MAX_LABELLED rows of two numbers, so it can go to every task.
    chosen = F.broadcast(labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL")
                         .select(F.col("doc_id").alias("labelled_id"), (F.col("quality") == 0).cast("int").alias("bad"))
                         .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(MAX_LABELLED))
    sample = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled_id"))
    labelled = staged(text_statistics(sample).select("stats", "document.bad").filter(~base_failed()), "labelled-stats")
    rules = learn_rules(labelled)
    judged = text_statistics(docs).withColumn("base_failed", base_failed()).withColumn("rejected_by", first_rule(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
