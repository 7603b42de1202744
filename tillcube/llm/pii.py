"""Personal data in texts: exact formats, and a semi-Markov random field for variants of them."""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs, entered at their start, keep long runs of digits linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CUE = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|\s+|.", re.DOTALL)
_DIGITS = re.compile(r"[0-9]+")

# Bounds of an entity the random field may find, in tokens and characters.
MAX_TOKENS = 15
MAX_CHARS = 48


class Span(NamedTuple):
    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [2 * int(d) - 9 * (d > "4") for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _byte_sized(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def formatted_spans(text: str) -> list[Span]:
    """Spans in the exact formats, leftmost and not overlapping within a kind, sorted."""
    spans, last, end = [], 0, 0
    for m in _HOST.finditer(text):
        at = m.start()
        before = text[max(last, end):at]
        start = at - len(before) + len(before.rstrip(_LOCAL))
        if start < at:
            spans.append(Span(start, 0, m.end()))
            end = m.end()
        last = at + 1
    spans += [Span(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(map(_byte_sized, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append(Span(m.start(), 2, m.end()))
    spans += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
              if 9 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15]
    return sorted(spans)


class Segment(NamedTuple):
    """A candidate entity from token ``first`` up to ``last``, with its whole-span features."""

    first: int
    last: int
    features: tuple[str, ...]


def segments(tokens: list[str]) -> list[Segment]:
    """All candidate entities of bounded size, by end.  Features describe a span as a whole."""
    found = []
    for first, opening in enumerate(tokens):
        if not (opening.isalnum() or opening in "+("):
            continue
        for last in range(first + 1, min(len(tokens), first + MAX_TOKENS) + 1):
            if not tokens[last - 1].isalnum():
                continue
            span = "".join(tokens[first:last])
            if len(span) > MAX_CHARS:
                break
            groups = _DIGITS.findall(span)
            if not groups and "@" not in span:
                continue
            digits = "".join(groups)
            joints = "".join(sorted(set(re.sub(r"[A-Za-z0-9]+", "", span)), key=ord))
            outside = "".join("^" if not t else "w" if t.isalnum() else "s" if t.isspace() else "p" for t in (
                tokens[first - 1] if first else "", tokens[last] if last < len(tokens) else ""))
            letters = any(c.isalpha() for c in span)
            host = span.rpartition("@")[2]
            shape = f"{joints}|{'a' if letters else ''}|{min(len(groups), 9)}"
            sizes = ",".join(str(min(len(g), 5)) for g in groups) if len(groups) < 9 else "many"
            found.append(Segment(first, last, (
                "any", f"outside {outside}", f"shape {shape}", f"digits {min(len(digits), 20)}", f"sizes {letters} {joints} {sizes}",
                f"card {12 <= len(digits) <= 19 and luhn(digits)} {letters} {len(groups)}",
                f"address {len(groups) == 4 and all(map(_byte_sized, groups))} {letters} {joints}",
                f"host {span.count('@')} {'.' in host} {host[-1:].isalpha()} {' ' in host.strip()} {outside}",
                f"opens {opening[0] if opening in '+(' else 'w'} {joints}")))
    return sorted(found, key=lambda s: s.last)


class Field:
    """Semi-Markov conditional random field over segmentations of a token sequence.

    A segmentation covers the tokens by entities of at most ``MAX_TOKENS`` tokens and
    single other tokens.  Its score is the sum of its entities' scores; an entity's
    score is the sum of its features' weights for its kind.
    """

    def __init__(self) -> None:
        self.index: dict[str, int] = {}
        self.weights = np.zeros((len(KINDS), 1))

    def scores(self, found: list[Segment]) -> np.ndarray:
        """Scores by kind and segment; unknown features weigh against every entity."""
        rows = [[self.index.get(f, -1) for f in s.features] for s in found]
        return self.weights[:, rows].sum(axis=2)

    def fit(self, examples: list[tuple[list[str], dict[tuple[int, int], int]]], rounds: int = 25) -> None:
        """Maximise the likelihood of the marked entities, by gradient steps over all segmentations."""
        prepared = []
        for tokens, truth in examples:
            found = segments(tokens)
            rows = np.array([[self.index.setdefault(f, len(self.index)) for f in s.features] for s in found]).reshape(len(found), -1)
            marked = np.zeros((len(KINDS), len(found)))
            for i, s in enumerate(found):
                if (s.first, s.last) in truth:
                    marked[truth[s.first, s.last], i] = 1
            prepared.append((len(tokens), [(s.first, s.last) for s in found], rows, marked))
        self.weights = np.zeros((len(KINDS), len(self.index) + 1))
        squares = np.full_like(self.weights, 1e-6)
        for _ in range(rounds):
            for size, places, rows, marked in prepared:
                if not places:
                    continue
                odds = np.exp(np.clip(self.weights[:, rows].sum(axis=2), -40, 40))
                step = marked - odds * self._chances(size, places, odds.sum(axis=0))
                gradient = np.zeros_like(self.weights)
                for kind in range(len(KINDS)):
                    np.add.at(gradient[kind], rows, step[kind][:, None])
                gradient -= 1e-4 * self.weights
                squares += gradient ** 2
                self.weights += 0.5 * gradient / np.sqrt(squares)
        self.weights[:, -1] = -2.0

    @staticmethod
    def _chances(size: int, places: list[tuple[int, int]], odds: np.ndarray) -> np.ndarray:
        """Per segment, the weight of all segmentations around it over that of all there are."""
        before, after = [1.0] + [0.0] * size, [0.0] * size + [1.0]
        at = 0
        for end in range(1, size + 1):
            before[end] = before[end - 1]
            while at < len(places) and places[at][1] == end:
                before[end] += before[places[at][0]] * odds[at]
                at += 1
        by_start: dict[int, list[int]] = {}
        for i, (first, _) in enumerate(places):
            by_start.setdefault(first, []).append(i)
        for start in range(size - 1, -1, -1):
            after[start] = after[start + 1] + sum(odds[i] * after[places[i][1]] for i in by_start.get(start, ()))
        return np.array([before[first] * after[last] for first, last in places]) / before[size]

    def best(self, tokens: list[str]) -> list[tuple[int, int, int]]:
        """The entities ``(first, last, kind)`` of the best segmentation, by dynamic programming."""
        found = segments(tokens)
        if not found:
            return []
        scores = self.scores(found)
        kinds, tops = scores.argmax(axis=0), scores.max(axis=0)
        best, chosen, at = [0.0], [None], 0
        for end in range(1, len(tokens) + 1):
            top, how = best[end - 1], None
            while at < len(found) and found[at].last == end:
                total = best[found[at].first] + tops[at]
                if total > top:
                    top, how = total, at
                at += 1
            best.append(top)
            chosen.append(how)
        out, end = [], len(tokens)
        while end:
            if chosen[end] is None:
                end -= 1
            else:
                s = found[chosen[end]]
                out.append((s.first, s.last, int(kinds[chosen[end]])))
                end = s.first
        return out[::-1]


def _card_number(rng: random.Random) -> str:
    number = "4" + "".join(rng.choices("0123456789", k=14))
    return next(number + d for d in "0123456789" if luhn(number + d))


def made_up_examples(count: int = 500, seed: int = 5) -> list[tuple[list[str], dict[tuple[int, int], int]]]:
    """Invented sentences with personal data in usual and unusual formats, and with other numbers.

    No corpus has its personal data marked, so the field learns formats from these.
    """
    rng = random.Random(seed)

    def word() -> str:
        return "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))

    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def entity(kind: int) -> str:
        if kind == 0:
            host = f"{word()}{rng.choice(['', digits(1)])}.{word()}.{rng.choice(['com', 'org', 'net', 'de'])}"
            return rng.choice([f"{word()}.{digits(2)}@{host}", f"{word()}@{host}", f"{word()} @ {host}"])
        if kind == 1:
            return ".".join(str(rng.randint(0, 255)) for _ in range(4))
        if kind == 2:
            number = _card_number(rng)
            return rng.choice([number, *[sep.join(number[i:i + 4] for i in range(0, 16, 4)) for sep in " -."]])
        area, rest = digits(3), f"{digits(3)}-{digits(4)}"
        return rng.choice([f"+{digits(1)} ({area}) {rest}", f"({area}) {rest}", f"{area}-{rest}", f"+{digits(2)} {digits(3)} {digits(7)}"])

    def other() -> str:
        return rng.choice([
            digits(rng.randint(1, 8)), f"{digits(2)}.{digits(2)}", f"{rng.randint(1, 9)}.{rng.randint(0, 20)}.{rng.randint(0, 9)}",
            f"20{digits(2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}", f"{rng.randint(10, 23)}:{digits(2)}", f"{digits(1)},{digits(3)},{digits(3)}",
            "".join(rng.choices("0123456789abcdef", k=rng.randint(10, 40))), f"{word()}={digits(4)}{word()}{digits(3)}", f"#{digits(5)}",
            f"{digits(3)} {digits(3)}", f"@{word()}", ".".join(digits(2) for _ in range(5)), digits(16)[:-1] + "x", f"{digits(3)}-{digits(3)}",
            f"{word()}{digits(2)}", ".".join(str(rng.randint(256, 999)) for _ in range(4)), f"{digits(4)}-{digits(4)}", " ".join(digits(2) for _ in range(6))])

    examples = []
    for _ in range(count):
        tokens: list[str] = []
        truth = {}
        for _ in range(rng.randint(1, 3)):
            tokens += [word(), " "]
            kind = rng.randrange(2 * len(KINDS))
            part = _TOKEN.findall(entity(kind) if kind < len(KINDS) else other())
            if kind < len(KINDS):
                truth[len(tokens), len(tokens) + len(part)] = kind
            tokens += [*part, rng.choice([" ", ".", ",", " "])]
        examples.append((tokens, truth))
    return examples


@lru_cache(maxsize=1)
def fitted_field() -> Field:
    field = Field()
    field.fit(made_up_examples())
    return field


def added_spans(text: str, field: Field, known: list[Span]) -> list[Span]:
    """Entities the field finds around digits and ``@`` that do not touch a known span."""
    areas: list[list[int]] = []
    for m in _CUE.finditer(text):
        low, high = max(0, m.start() - MAX_CHARS), m.start() + MAX_CHARS
        if areas and low <= areas[-1][1]:
            areas[-1][1] = high
        else:
            areas.append([low, high])
    found = []
    for low, high in areas:
        tokens = _TOKEN.findall(text[low:high])
        starts = np.cumsum([low, *map(len, tokens)]).tolist()
        found += [Span(starts[first], kind, starts[last]) for first, last, kind in field.best(tokens)]
    starts, reach = [k.start for k in known], list(accumulate((k.end for k in known), max))
    return [s for s in found if not (i := bisect_left(starts, s.end)) or reach[i - 1] <= s.start]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the personal data in every whole text of ``docs (doc_id, text)``.

    ``formatted`` and ``spans`` are arrays of ``(start, kind, end)`` in code points, end
    exclusive, sorted by start and kind: the spans in exact formats, and all spans,
    to which the random field adds variants that no format describes.  A null text
    has none; repeated rows and null ids keep their rows.
    """
    field = fitted_field()
    row = "struct<start: int, kind: string, end: int>"

    @F.pandas_udf(f"formatted array<{row}>, spans array<{row}>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for text in texts:
                known = formatted_spans(text) if text else []
                both = sorted(known + added_spans(text, field, known)) if text else []
                out.append([[(s.start, KINDS[s.kind], s.end) for s in part] for part in (known, both)])
            yield pd.DataFrame(out, columns=["formatted", "spans"])

    # Texts without a digit or @ hold nothing to find and need not leave the JVM.
    found = docs.select("doc_id", find(F.when(F.col("text").rlike("[0-9@]"), F.col("text"))).alias("found"))
    return found.select("doc_id", "found.formatted", "found.spans")
