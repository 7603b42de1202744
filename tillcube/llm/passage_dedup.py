"""Removing passages that occur more than once in a corpus, found by bucket refinement.

Strings are compared through bucket identifiers.  The identifier of a string of
2h bytes is made from those of its two halves, which the previous step computed:
8 bytes, 16, 32 and so on up to the passage length.  Equal strings get equal
identifiers everywhere, so no global sort is needed to name a bucket.

Only chosen positions travel.  Of all 64-byte strings in a passage the one with the
smallest identifier is its anchor, so equal passages have equal anchors, and about
one position in seventy is one.  Anchors are grouped by their bucket; the buckets
are refined by the identifiers of the text before and after, and an anchor that is
alone in its bucket is finished.  Passages around anchors whose surroundings agree
only in part are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcube.llm.common import staged

ANCHOR = 64  # bytes in an anchor's string
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]
_POSITION = np.uint64(0xFFFFFFFF)
_ROWS_AT_ONCE = 200_000


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The identifiers of strings from those of their two parts."""
    x = first * _MIX[0] + (second ^ _MIX[1]) * _MIX[2]
    x ^= x >> np.uint64(29)
    x *= _MIX[1]
    return x ^ (x >> np.uint64(32))


class Buckets:
    """Bucket identifiers of all strings of 64, 128 and ``length`` bytes in one text."""

    def __init__(self, text: bytes, length: int) -> None:
        ids = np.empty(len(text) - 7, np.uint64)
        for k in range(8):
            ids[k::8] = np.frombuffer(text, "<u8", (len(text) - k) // 8, k)
        for half in (8, 16, 32):
            ids = joined(ids[:-half], ids[half:])
        self.short = ids
        self.double = joined(ids[:-64], ids[64:])
        rest = length - 128
        self.whole = joined(self.double[:-rest], self.double[rest:])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values, from running minima of blocks."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def anchors(text: bytes, length: int) -> np.ndarray:
    """One row per anchor: bucket, surroundings, sides, first passage, last passage.

    The passages of ``length`` bytes that share an anchor start in one unbroken range.
    ``sides`` holds half an identifier each of the text before and after, 0 where there
    is too little text.  Two that are equal by chance only cause a look-up in vain.
    """
    ids = Buckets(text, length)
    places = np.arange(len(ids.short), dtype=np.uint64)
    least = sliding_minimum((ids.short & ~_POSITION) | places, length - ANCHOR + 1) & _POSITION
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last = np.append(first[1:], len(least)) - 1
    at = least[first].astype(np.int64)
    around = joined(joined(ids.whole[first], ids.whole[last]), ((last - first) << 32 | (at - first)).astype(np.uint64))
    # A passage holds at least half of what it has besides the anchor on one side of it.
    side = (length - ANCHOR) // 2
    before = np.where(at >= side, ids.double[np.maximum(at - side, 0)] >> 32 | 1, 0)
    follows = at + ANCHOR + side - 128
    after = np.where(follows < len(ids.double), ids.double[np.minimum(follows, len(ids.double) - 1)] >> 32 | 1, 0)
    return np.stack([ids.short[at], around, before << 32 | after, first.astype(np.uint64), last.astype(np.uint64)], axis=1)


def find_anchors(length: int):
    """A function for ``mapInPandas`` from texts to anchors, combining what a task sees twice.

    If one task meets the same surroundings more than once, their passages are repeated
    wherever else they occur: they leave as finished stretches (``n`` = 0), and one row
    with ``n`` = 2 tells the other tasks.  A passage in a third of all documents thus
    costs its bucket a row per task.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables, ids, sizes = [], [], []
        for batch in batches:
            for key, size, text in zip(batch["id"], batch["size"], batch["text"]):
                if size >= length:
                    tables.append(anchors(text, length))
                    ids.append(key)
                    sizes.append(size)
        if not tables:
            return
        rows = np.concatenate(tables)
        owner = np.repeat(np.arange(len(tables)), [len(t) for t in tables])
        ids, sizes = np.array(ids, np.int64), np.array(sizes, np.int64)
        _, chosen, group, count = np.unique(rows[:, 1], return_index=True, return_inverse=True, return_counts=True)
        signed = rows.view(np.int64)
        out = pd.DataFrame(signed[chosen], columns=["bucket", "around", "sides", "first", "last"])
        out["id"], out["size"], out["n"] = ids[owner[chosen]], sizes[owner[chosen]], np.minimum(count, 2)
        yield out
        known = np.flatnonzero(count[group] > 1)
        if len(known):
            of, start, end = owner[known], signed[known, 3], signed[known, 4]
            new = np.append(True, (of[1:] != of[:-1]) | (start[1:] > end[:-1] + length))
            begin = np.flatnonzero(new)
            finish = np.append(begin[1:], len(known)) - 1
            some = pd.DataFrame({"id": ids[of[begin]], "size": sizes[of[begin]], "first": start[begin], "last": end[finish]})
            yield some.assign(bucket=some["id"], around=0, sides=0, n=0)[list(out.columns)]
    return find


def repeated_stretches(texts: DataFrame, length: int) -> DataFrame:
    """``(id, size, first, last)``: every passage that starts from ``first`` to ``last`` occurs elsewhere too.

    ``texts`` has ``id`` and ``size``, which name a text by its content, and ``text`` as bytes.
    """
    schema = "bucket long, around long, sides long, first long, last long, id long, size long, n int"
    found = texts.mapInPandas(find_anchors(length), schema).repartition("bucket")

    def total(*columns: str) -> Column:
        return F.sum("n").over(Window.partitionBy("bucket", *columns))

    found = (found.withColumn("in_bucket", total()).filter("n = 0 OR in_bucket > 1")
             .withColumn("before", F.shiftrightunsigned("sides", 32))
             .withColumn("after", F.col("sides").bitwiseAND(0xFFFFFFFF))
             .withColumn("same", total("around"))
             .withColumn("pick", F.row_number().over(Window.partitionBy("bucket", "around").orderBy(F.desc("n"), "id", "first")))
             .withColumn("same_before", F.when(F.col("before") != 0, total("before")).otherwise(0))
             .withColumn("same_after", F.when(F.col("after") != 0, total("after")).otherwise(0))
             .select("id", "size", "first", "last", ((F.col("n") == 0) | (F.col("same") > 1)).alias("repeated"),
                     ((F.col("n") > 0) & (F.col("pick") == 1)
                      & (F.greatest("same_before", "same_after") > F.col("same"))).alias("unsure")))
    found = staged(found.filter("repeated OR unsure"), "anchors")

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # What changes from row to row comes first, side by side: shuffled rows compress better.
        names = ["passage", "at", "id", "size", "known"]
        seen = set()  # copies of a text that this task has looked up
        rows, waiting = [], 0
        for batch in batches:
            for key, size, text, ranges in zip(batch["id"], batch["size"], batch["text"], batch["ranges"]):
                if (key, size) in seen:
                    continue
                seen.add((key, size))
                at = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in ranges])
                known = np.repeat([r["repeated"] for r in ranges], [r["last"] + 1 - r["first"] for r in ranges])
                whole = Buckets(text, length).whole.view(np.int64)[at]
                rows.append((whole, at, np.full(len(at), key), np.full(len(at), size), known))
                waiting += len(at)
                if waiting > _ROWS_AT_ONCE:
                    yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*rows)))))
                    rows, waiting = [], 0
        if rows:
            yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*rows)))))

    ranges = (found.filter("unsure").groupBy("id", "size")
              .agg(F.collect_set(F.struct("first", "last", "repeated")).alias("ranges")))
    single = (texts.join(ranges, ["id", "size"]).select("id", "size", "text", "ranges")
              .mapInPandas(passages, "passage long, at long, id long, size long, known boolean")
              .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("passage")))
              .filter("n > 1 AND NOT known"))
    return found.filter("repeated").select("id", "size", "first", "last").union(
        single.select("id", "size", "at", F.col("at").alias("last")))


def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every row of ``docs (doc_id, text)`` without the bytes that a repeated passage covers.

    A passage is a string of ``length`` UTF-8 bytes, at least 192; it is repeated if it
    also starts anywhere else in the corpus, in the same document too.  Passages are
    judged on the texts as given, overlapping ones included, and never run from one
    document into the next.  Returns ``doc_id, n_bytes, n_removed, n_spans`` (unbroken
    removed runs) and the remaining ``kept`` bytes; a null text is an empty one.
    """
    body = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.xxhash64(body).alias("id"), F.octet_length(body).cast("long").alias("size"), body.alias("text"))
    stretches = (repeated_stretches(rows.select("id", "size", "text"), length)
                 .groupBy("id", "size").agg(F.collect_set(F.struct("first", "last")).alias("stretches")))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, stretches in zip(texts, found):
            kept, end, removed, spans = [], 0, 0, 0
            for first, last in sorted((s["first"], s["last"] + length) for s in (stretches if stretches is not None else ())):
                if first > end or not spans:
                    kept.append(text[end:first])
                    spans, end = spans + 1, first
                removed += max(0, last - end)
                end = max(end, last)
            out.append((removed, spans, b"".join([*kept, text[end:]])))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    return (rows.join(stretches, ["id", "size"], "left")
            .select("doc_id", F.col("size").alias("n_bytes"), cut("text", "stretches").alias("cut"))
            .select("doc_id", "n_bytes", "cut.*"))
