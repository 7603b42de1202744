"""Allow and block rules for web addresses, and exact list membership by a Bloom filter cascade."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcube.llm.common import staged

# (verdict, host and path a page must start with); the longest fitting rule wins.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# Words that put a host on the block list, as a whole part of its name between dots and hyphens.
UNWANTED = ("adult", "casino", "bets", "pills", "spam", "ads")
# Listed keys whose filters, at about ten bits a key, are sent to tasks together.
PART = 20_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The lower-cased (A-Z) part between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest of ``rules`` that fits, as a struct ``(verdict, rule)``, or null.

    A rule fits its own host and all subdomains if the path starts with the rule's.
    """
    cases = F
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        cases = cases.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")))
    return cases


class Cascade:
    """Exact membership of a corpus's keys in a list, from Bloom filters alone.

    The first filter holds the listed keys.  The second holds the other keys of the
    corpus that the first wrongly accepts, the third the listed keys that the second
    wrongly accepts, and so on until none is left.  A key belongs to the side of the
    last filter it passes, which is exact for every key of the corpus, at about ten
    bits per listed key in place of the keys.
    """

    def __init__(self, keys: DataFrame, listed: DataFrame, bits_per_key: int = 10, hashes: int = 4) -> None:
        """``keys``: all keys of the corpus; ``listed``: the listed ones; both with one column ``key``."""
        self.hashes = hashes
        self.filters: list[tuple[Column, int]] = []
        keys = keys.filter("key IS NOT NULL").distinct()
        inside = staged(keys.join(listed, "key", "left_semi"), "listed")
        outside = staged(keys.join(listed, "key", "left_anti"), "unlisted")
        while count := inside.count():
            words = -(-count * bits_per_key // 64)
            self.filters.append((self._filter(inside, words), words))
            inside, outside = staged(outside.filter(self._accepts(F.col("key"), len(self.filters) - 1)), "accepted"), inside

    def _spots(self, key: Column, level: int, words: int) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(level), F.lit(i), key), F.lit(64 * words)) for i in range(self.hashes)]

    def _filter(self, keys: DataFrame, words: int) -> Column:
        """The filter's words in order, as a scalar subquery that runs once per query."""
        spots = keys.select(F.explode(F.array(*self._spots(F.col("key"), len(self.filters), words))).alias("spot"))
        bits = (spots.groupBy(F.floor(F.col("spot") / 64).alias("word"))
                .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("spot") % 64).cast("int"))).alias("bits")))
        every = keys.sparkSession.range(words).join(staged(bits, "filter"), F.col("id") == F.col("word"), "left")
        packed = every.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))),
                                       lambda word: word["bits"]).alias("words"))
        return staged(packed, "filter-words").scalar()

    def _accepts(self, key: Column, level: int) -> Column:
        bits, words = self.filters[level]
        accepted = F.lit(True)
        for spot in self._spots(key, level, words):
            accepted = accepted & (F.getbit(F.get(bits, F.floor(spot / 64).cast("int")), (spot % 64).cast("int")) == 1)
        return accepted

    def contains(self, key: Column) -> Column:
        """Whether ``key``, one of the corpus's keys, is listed.  Null is not."""
        listed = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            listed = F.when(self._accepts(key, level), listed).otherwise(F.lit(level % 2 == 1))
        return F.coalesce(key.isNotNull() & listed, F.lit(False))


def unwanted_hosts(hosts: DataFrame, words: Sequence[str] = UNWANTED) -> DataFrame:
    """The hosts (column ``key``) with an unwanted word as a part of their name: ``spam-4.example``, not ``spamalot.example``."""
    return hosts.filter(F.col("key").rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
                listed: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages (page_id, url)``.

    A page takes the verdict of its longest fitting rule.  Other pages are blocked if
    their host is in ``listed`` (column ``key``), by default the corpus's hosts with
    an unwanted word in their name, and allowed if not.  A null or
    malformed url has an empty host and path.  Repeated rows stay; an empty table
    gives no rows.

    The list is matched by a filter cascade.  Pages are stored in parts by a hash of their host, one for every
    ``PART`` listed hosts, and each part has a cascade of its own: filters of any list fit their tasks, and each
    page is read once.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts = staged(parts.select(F.col("host").alias("key")).distinct(), "hosts")
    listed = staged(hosts.join(listed, "key", "left_semi") if listed is not None else unwanted_hosts(hosts), "listed")
    count = max(1, -(-listed.count() // PART))

    def part_of(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")

    parts = staged(parts.withColumn("part", part_of("host")), "pages", split_by=("part",))

    def blocked(part: int) -> DataFrame:
        cascade = Cascade(*[keys.filter(part_of("key") == part) for keys in (hosts, listed)])
        return parts.filter(F.col("part") == part).withColumn("blocked", cascade.contains(F.col("host")))

    return (reduce(DataFrame.unionByName, map(blocked, range(count)))
            .withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", F.col("fits.rule").alias("rule"),
                    F.coalesce("fits.verdict", F.when(F.col("blocked"), F.lit("block")).otherwise(F.lit("allow"))).alias("verdict")))
