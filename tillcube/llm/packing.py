"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcube.llm.common import staged

# Splits text into the vocabulary's words: contractions, letters, digits, other signs, white space.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = {"<|endoftext|>": 50256}
_PIECE_COLUMNS = "doc_id string, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def tokenizer(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level BPE whose merge ranks stand in ``ranks_file``, once per Python process."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


def token_ids(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    """Ids of ``text``; the end-of-text mark, if written out, is its own token."""
    if not text:
        return []
    if any(mark in text for mark in END_OF_TEXT):
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text)


def cut_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, vocabulary: str | None = None,
                  keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs (doc_id, text)`` and cut each into pieces of at most ``capacity`` ids.

    Every document's ids end with ``end_id``.  Only longer ones are cut: all pieces
    are full but the first, which takes what is left over.  A null text is an empty
    one: a single piece holding ``end_id``.  ``vocabulary`` is the folder of the
    rank file ``byte_bpe_50k.tiktoken``; by default the one each Python process
    finds in TOKENIZER_DIR.  Returns ``doc_id, piece, start, length, ids_crc32``
    and, with ``keep_ids``, the ids themselves.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tokenizer(os.path.join(vocabulary or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*token_ids(encoding, text), end_id], "<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity)
                    part = ids[start:end]
                    pieces.append((doc_id, piece, start, end - start, zlib.crc32(part.tobytes()), part)
                                  [:6 if keep_ids else 5])
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:6 if keep_ids else 5]
            yield pd.DataFrame(pieces, columns=names)

    schema = _PIECE_COLUMNS + (", ids array<int>" if keep_ids else "")
    # A null would turn whole numbers into floats in pandas, so ids travel as text.
    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, schema)
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


class Gaps:
    """Runs of sequences that have equal room left, found by the smallest room that fits."""

    def __init__(self) -> None:
        self.rooms: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            if room not in self.runs:
                insort(self.rooms, room)
                self.runs[room] = []
            self.runs[room].append((first, count))

    def take(self, least: int) -> tuple[int, int, int] | None:
        """Remove and return a run ``(room, first, count)`` with the smallest room of at least ``least``."""
        at = bisect_left(self.rooms, least)
        if at == len(self.rooms):
            return None
        room = self.rooms[at]
        first, count = self.runs[room].pop()
        if not self.runs[room]:
            del self.runs[room], self.rooms[at]
        return room, first, count


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go, as runs ``(length, rank, sequence, per_sequence, offset)``.

    Piece number ``rank + i`` of a length goes to ``sequence + i // per_sequence``,
    at ``offset + length * (i % per_sequence)``; a run ends where the length's next
    one starts.  ``counts`` has the number of pieces of each length, so the plan's
    size depends on ``capacity`` alone, however many pieces there are.

    Pieces above a third of the capacity go at most two to a sequence: the longest
    left is matched with the longest that fits beside it.  Shorter ones then go,
    longest first, where the least room is left over, and open new sequences only
    when nothing has room.
    """
    left = {length: n for length, n in counts.items() if n}
    placed = dict.fromkeys(left, 0)
    plan, gaps, sequences = [], Gaps(), 0

    def put(length: int, n: int, sequence: int, per_sequence: int, offset: int) -> None:
        plan.append((length, placed[length], sequence, per_sequence, offset))
        placed[length] += n
        left[length] -= n

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        if not left[longest]:
            large.pop()
            continue
        beside = next((x for x in reversed(large) if left[x] > (x == longest) and longest + x <= capacity), 0)
        if beside == longest:
            n = left[longest] // 2
            put(longest, 2 * n, sequences, 2, 0)
        else:
            n = min(left[longest], left[beside]) if beside else left[longest]
            put(longest, n, sequences, 1, 0)
            if beside:
                put(beside, n, sequences, 1, longest)
        gaps.add(capacity - longest - beside, sequences, n)
        sequences += n

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            found = gaps.take(length)
            if found is None:
                fresh = -(-left[length] // (capacity // length))
                found = capacity, sequences, fresh
                sequences += fresh
            room, first, count = found
            each = room // length
            full = min(count, left[length] // each)
            if full:
                put(length, full * each, first, each, capacity - room)
                gaps.add(room - each * length, first, full)
                first, count = first + full, count - full
            if count and left[length]:  # fewer than one sequence's share are left
                rest = left[length]
                put(length, rest, first, rest, capacity - room)
                gaps.add(room - rest * length, first, 1)
                first, count = first + 1, count - 1
            gaps.add(room, first, count)
    return plan


def place_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, packed into as few sequences as possible.

    ``pieces`` needs columns ``doc_id, piece, start, length`` and must be stored, as
    it is read several times.  The pieces of one length are numbered over the
    cluster in many hashed parts, so a length that most pieces share is split; the
    plan of :func:`packing_plan` then says where each number goes.  Only the count
    of pieces per length, at most ``capacity`` numbers, reaches the driver.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = sorted(packing_plan(counts, capacity))
    lengths, ranks, sequences, shares, offsets = (np.array(x, np.int64) for x in (zip(*plan) if plan else [[]] * 5))
    starts = np.array([length << 48 for length in lengths], np.int64) + ranks

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(parts)))
    sizes = tagged.groupBy("length", "part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start")
    ranked = (tagged.join(bases, ["length", "part"])
              .withColumn("rank", F.col("base") + F.row_number().over(within) - 1))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        run = np.searchsorted(starts, (length << 48) + rank, side="right") - 1
        nth = rank - ranks[run]
        return pd.DataFrame({"sequence_id": sequences[run] + nth // shares[run],
                             "offset": offsets[run] + nth % shares[run] * length})

    return (ranked.withColumn("place", place("length", "rank"))
            .select(*[F.col(c) for c in pieces.columns], "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, vocabulary: str | None = None,
                   keep_ids: bool = False) -> DataFrame:
    """Pack the tokens of all ``docs`` into sequences of at most ``capacity`` ids.

    One row per piece: ``doc_id, piece, start, length, ids_crc32``, with
    ``keep_ids`` also ``ids``, and its ``sequence_id`` and ``offset`` there.
    Sequences are filled from offset 0 without gaps.  Repeated rows and null ids are
    packed like any others; an empty table gives no rows.
    """
    pieces = staged(cut_documents(docs, capacity, end_id, vocabulary, keep_ids), "pieces")
    return place_pieces(pieces, capacity)
