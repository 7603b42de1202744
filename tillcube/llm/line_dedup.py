"""Removing boilerplate: lines that many different sites share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcube.llm.common import staged, text_key

# log2 of a sketch's buckets; its relative error is about 1.04 / sqrt(buckets).
SKETCH_BITS = 12
# Counts within so many standard errors of the threshold are settled exactly.
MARGIN = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)
# Parts a very common line's rows are split into when lines are looked up.
SALTS = 32


def bare(line: Column) -> Column:
    """``line`` without outer white space, carriage returns of Windows line ends included."""
    return F.btrim(line, F.lit(" \t\v\f\r"))


def line_hashes(text: Column) -> Column:
    """A hash per line of ``text``; a line without a word gives null.  Outer white space is ignored."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(bare(line) != "", F.xxhash64(bare(line))))


def among(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose ``line`` is one of ``chosen``.

    Rows are split by the task that read them, which a retried task does not change,
    so a line in a third of all documents is looked up in many tasks.
    """
    every = chosen.select("line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return (lines.withColumn("salt", F.spark_partition_id() % SALTS)
            .join(every, ["line", "salt"], "left_semi").drop("salt"))


def spread_lines(docs: DataFrame, min_sites: int, site: str = "source") -> DataFrame:
    """Hashes (column ``line``) of the lines found on at least ``min_sites`` distinct sites.

    Each line's sites are counted by a HyperLogLog sketch, merged map-side first, so
    a line in a third of all documents costs one sketch per task.  Lines whose
    estimate lies near the threshold are counted exactly.  Null sites count as none.
    """
    lines = docs.select(F.col(site).alias("site"), F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("line"))
    lines = lines.filter("line IS NOT NULL AND site IS NOT NULL")
    spread = (lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"))
              .select("line", F.hll_sketch_estimate("sketch").alias("sites"))
              .filter(F.col("sites") >= min_sites * (1 - MARGIN) - 1))
    clear = F.col("sites") > min_sites * (1 + MARGIN) + 1
    near = spread.filter(~clear).select("line")
    exact = (among(lines, near).distinct().groupBy("line").count()
             .filter(F.col("count") >= min_sites).select("line"))
    return spread.filter(clear).select("line").union(exact)


def shared_lines(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row per distinct text of ``docs`` with any of the lines ``chosen``.

    Returns the text's ``key`` and length ``chars``, and ``shared``: the ``pos``, hash
    ``line`` and length ``size`` of every such line.
    """
    text = F.col("text")
    sizes = F.transform(F.split(text, "\n"), lambda line: F.length(line) + 1)
    lines = docs.select(text_key(text).alias("key"), F.length(text).alias("chars"),
                        F.posexplode(F.arrays_zip(line_hashes(text).alias("line"), sizes.alias("size"))).alias("pos", "at"))
    lines = lines.select("key", "chars", "pos", "at.line", "at.size").filter("line IS NOT NULL")
    return among(lines, chosen).groupBy("key", "chars").agg(F.collect_set(F.struct("pos", "line", "size")).alias("shared"))


def copied_texts(pages: DataFrame, min_pages: int, max_share: float) -> DataFrame:
    """The ``key`` of each text in ``pages``, as from :func:`shared_lines`, that is a copy of a whole document.

    A shared line is boilerplate for certain if ``min_pages`` different texts have it
    beside enough of their own, that is, if shared lines are at most ``max_share`` of
    them.  Copies, also slightly changed ones, do not count for it.  Any other shared
    line may have come with its document.  A text is a copy if such lines make up more
    than ``max_share`` of what it has besides certain boilerplate.
    """
    size = F.aggregate("shared", F.lit(0), lambda total, at: total + at["size"])
    lines = (pages.select("key", "chars", size.alias("all"), F.explode("shared").alias("at"))
             .select("key", "chars", "all", "at.line", "at.size"))
    own = F.col("all") <= max_share * F.col("chars")
    doubtful = (lines.groupBy("line").agg(F.count_distinct(F.when(own, F.col("key"))).alias("pages"))
                .filter(F.col("pages") < min_pages).select("line"))
    copied = among(lines, staged(doubtful, "doubtful-lines")).groupBy("key", "chars", "all").agg(F.sum("size").alias("copied"))
    rest = F.col("chars") - F.col("all") + F.col("copied")
    return copied.filter(F.least("copied", rest) > max_share * rest).select("key")


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, max_share: float = 0.5,
                       site: str = "source") -> DataFrame:
    """``docs`` with cross-site boilerplate lines taken out of ``text``, and ``removed_lines``.

    A line is boilerplate if at least ``min_sites`` distinct sites carry it.  It goes
    from every page, however little is left.  Only a copy of a whole document, as
    :func:`copied_texts` finds them by ``max_share``, stays as it is, for
    near-duplicate removal to choose one copy.  Other lines, their order
    and every other column stay unchanged.  Null texts stay null; empty tables and
    texts give themselves.  An own column named ``removed_lines`` is replaced.
    """
    pages = staged(shared_lines(docs, staged(spread_lines(docs, min_sites, site), "spread-lines")), "shared-lines")
    found = (pages.join(staged(copied_texts(pages, min_sites, max_share), "copied-texts"), "key", "left_anti")
             .select("key", F.array_distinct("shared.line").alias("shared")))
    rows = docs.select(text_key(F.col("text")).alias("key"), F.struct("*").alias("row"))
    text = F.col("row.text")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: (bare(line) == "") | ~F.array_contains("shared", F.xxhash64(bare(line))))
    marked = (rows.join(staged(found, "boilerplate"), "key", "left")
              .withColumn("kept", F.when(F.col("shared").isNotNull(), kept)))
    own = [c for c in docs.columns if c != "removed_lines"]
    return marked.select(*[F.coalesce(F.array_join("kept", "\n"), text).alias("text") if c == "text" else F.col("row")[c].alias(c)
                           for c in own],
                         F.when(F.col("kept").isNotNull(), F.size(lines) - F.size("kept")).otherwise(0).alias("removed_lines"))
