"""Corpus operators against brute force on small tables with odd rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillcube.llm import (line_dedup, mixing, packing, passage_dedup, pii, quality_model, quality_rules,
                          simhash_dedup, url_filter, vector_dedup)

# Documents with extra columns named like the operators' own.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key long, size int, words string, stats int"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, junk, empty, null and long ones."""
    rng = random.Random(1)
    base = [words(rng, rng.randint(30, 120)) for _ in range(30)]
    shared = words(rng, 60)
    texts = [*base, base[0], base[0], base[1].upper(), base[2] + " end", base[3] + "\n" + shared, shared + " " + base[4],
             "", None, " ", "one", "one two", "a\tb\x0bc\x0cd\re\n\nf", shared + " " + shared, words(rng, 5000), "x" * 3000,
             "é" * 150 + base[5], "## ** " * 40 + base[6], "Mail a.b@c.example.org or +1 (555) 010-9999, not 1.2.3.4.5 or 300.1.1.1"]
    out = [(i, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None]), 1, "x", 2, 3, "w", 4) for i, t in enumerate(texts)]
    return [*out, out[7], (None, base[8], None, None, None, None, None, None, None, None), (None, None, *[None] * 8)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_equal_brute_force(docs, rows, nothing):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    want = []
    for doc_id, text in texts:
        covered = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                covered[i:i + 200] = b"\1" * 200
        spans = len(re.findall(b"\1+", covered))
        want.append((doc_id, len(text), sum(covered), spans, bytes(c for c, gone in zip(text, covered) if not gone)))
    got = [(r[0], r[1], r[2], r[3], bytes(r[4])) for r in passage_dedup.remove_repeated_passages(docs).collect()]
    assert Counter(got) == Counter(want)
    assert passage_dedup.remove_repeated_passages(nothing).count() == 0


def test_fingerprint_classes_equal_brute_force(docs, rows, nothing):
    prints = [(r[0], simhash_dedup.fingerprint_of(r[1], 3)) for r in rows]
    group = list(range(len(prints)))
    for _ in prints:
        for i, (_, a) in enumerate(prints):
            group[i] = min(group[j] for j, (_, b) in enumerate(prints) if (a ^ b).bit_count() <= 2)
    names = {g: min((d for (d, _), h in zip(prints, group) if h == g and d is not None), default=None) for g in group}
    got = simhash_dedup.near_duplicate_classes(docs).collect()
    assert Counter((r[0], r[1] % 2**64, r[2]) for r in got) == Counter((d, p, names[g]) for (d, p), g in zip(prints, group))
    assert simhash_dedup.near_duplicate_classes(nothing).count() == 0
    kept = simhash_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {n for n in names.values()} | {None}


def test_tree_search_finds_all_links():
    rng = np.random.default_rng(2)
    codes = np.unique(rng.integers(0, 1 << 12, 300).astype(np.uint64))
    home = rng.random(len(codes)) < 0.7
    groups = simhash_dedup.linked_groups(codes, home, 1)
    for i in np.flatnonzero(home):
        near = np.bitwise_count(codes ^ codes[i]) <= 1
        assert len(set(groups[near])) == 1


def test_packing_is_gapless_and_tight(docs, rows, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    exact = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack_documents(docs, keep_ids=True).collect()
    pieces = sorted((str(r["doc_id"]), r["piece"], list(r["ids"])) for r in packed if r["doc_id"] not in (None, 7))
    want = []
    for r in rows:
        ids = [*exact.encode(r[1] or "", add_special_tokens=False).ids, 2]
        first = (len(ids) - 1) % 1024 + 1
        cuts = [0, *range(first, len(ids) + 1, 1024)]
        want += [(str(r[0]), i, ids[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if r[0] not in (None, 7)]
    assert pieces == sorted(want)
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 1024
    assert packing.pack_documents(nothing).count() == 0


def test_packing_plan_wastes_little():
    rng = random.Random(3)
    lengths = [min(1024, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(20_000)]
    plan = packing.packing_plan(Counter(lengths), 1024)
    assert max(s for _, _, s, _, _ in plan) <= 1.02 * sum(lengths) / 1024


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 16))
    vectors = [(c + rng.standard_normal(16) * 0.15).tolist() for c in centres for _ in range(8)]
    table = [(i, v, i % 3) for i, v in enumerate(vectors)] + [
        (900, vectors[0], 0), (901, [2 * x for x in vectors[0]], 0), (902, vectors[0], None), (903, None, 0), (904, [0.0] * 16, 0),
        (905, [float("nan")] * 16, 0), (906, [None] * 16, 0), (907, [], 0), (None, vectors[3], 0), (908, [1.0, 2.0], 0)]
    got = {r[0]: tuple(r)[1:] for r in vector_dedup.near_duplicate_vectors(
        spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")).collect()}
    usable = [(i, np.float32(v).astype(float), label) for i, v, label in table
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: {j for j, w, m in usable if m == label and len(w) == len(v) and w is not v
                 and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.93} for i, v, label in usable}
    assert {i: len(x) for i, x in links.items()} == {i: got[i][0] for i in links}
    for i in (902, 903, 904, 905, 906, 907, 908):
        assert got[i] == (0, i, True)
    for i, near in links.items():
        assert all(got[j][1] == got[i][1] for j in near)


def test_vectors_with_many_projections_equal_brute_force(spark, monkeypatch):
    """Planted pairs among made-up vectors of one label, hashed by several projections in many tables."""
    monkeypatch.setattr(vector_dedup, "CROWD", 2)
    rng = np.random.default_rng(7)
    base = rng.standard_normal((600, 24))
    planted = [base[i % 150] + rng.standard_normal(24) * rng.choice([0.05, 0.3, 0.4]) for i in range(600)]
    rows = np.concatenate([base, planted]).astype(np.float32)
    assert vector_dedup.table_sizes(len(rows), 0.93)[1] >= 5
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(table.repartition(4)).collect()}
    assert {i: got[i]["n_links"] for i in got} == dict(enumerate((near.sum(axis=1) - 1).tolist()))
    assert all(got[i]["component_id"] == got[j]["component_id"] <= i for i, j in np.argwhere(near).tolist())
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_personal_data_formats():
    texts = ["@x.y.z@q.example.org a@b a@b.c", "1.2.3.4.5.6.7.8 256.1.1.1 007.0.0.001", "4111 1111-1111 1111 4111111111111112",
             "+1 (555) 010-9999) +12345678 ++49-30-1234567.", "9" * 20_000, "", "a@" * 500 + "b.c"]
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    for text in texts:
        want = []
        for kind, pattern in enumerate(patterns):
            if kind == 1 and len(text) > 10_000:
                continue
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == 0 or kind == 1 and all(int(x) < 256 for x in m[0].split("."))
                        or kind == 2 and 12 <= len(digits) <= 19 and pii.luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                    want.append((m.start(), kind, m.end()))
        assert [tuple(s) for s in pii.formatted_spans(text)] == sorted(want)


def test_field_finds_unusual_formats_and_keeps_known_spans(docs, nothing):
    field = pii.fitted_field()
    hits = total = wrong = 0
    for tokens, truth in pii.made_up_examples(150, seed=99):
        found = set(field.best(tokens))
        marked = {(*place, kind) for place, kind in truth.items()}
        hits, total, wrong = hits + len(found & marked), total + len(marked), wrong + len(found - marked)
    assert hits > 0.8 * total and wrong < 0.25 * total
    for r in pii.find_personal_data(docs).collect():
        assert set(r["formatted"]) <= set(r["spans"])
    assert pii.find_personal_data(nothing).count() == 0


def test_statistics_rules_and_scores(spark, docs, nothing):
    rng = random.Random(6)
    texts = [(i, words(rng, 60) if i % 3 else " ".join(w + "###" for w in words(rng, 60).split())) for i in range(400)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i, _ in texts] + [(None, 1, 0), (3, None, 0)],
                                   "doc_id long, quality int, toxic int")
    judged = quality_rules.judge_documents(table, labels).select("document.doc_id", "kept").collect()
    assert all(r["kept"] == (r["doc_id"] % 3 > 0) for r in judged)
    scored = quality_model.score_documents(table, labels, F.col("doc_id") % 4 == 2).collect()
    assert all(r["predicted"] == int(r["doc_id"] % 3 > 0) for r in scored if r["held_out"])
    assert quality_rules.judge_documents(docs, labels.limit(0)).count() == docs.count()
    assert quality_model.score_documents(docs, labels.limit(0), F.lit(False)).count() == docs.count()
    assert quality_rules.judge_documents(nothing, labels).count() == 0


def test_statistics_equal_plain_counts(docs, rows):
    got = Counter((r["document"]["doc_id"], *(r["stats"][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")))
                  for r in quality_rules.text_statistics(docs).collect())
    want = Counter()
    for doc_id, text, *_ in rows:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
        seen = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(8)}
        want[doc_id, len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)] += 1
    assert got == want


def test_mix_meets_targets(spark, docs, nothing):
    rng = random.Random(8)
    table = spark.createDataFrame([(i, words(rng, 50), rng.choice(["en"] * 6 + ["de", "fr", "es"]), f"s{min(9, int(rng.expovariate(0.4)))}")
                                   for i in range(4000)], "doc_id long, text string, lang string, source string")
    mixed = mixing.mix_documents(table, keep=0.2)
    sums = {r[0]: r[1] for r in mixed.groupBy("document.lang").agg(F.sum(F.col("tokens") * F.col("rate"))).collect()}
    assert abs(sums["en"] / sum(sums.values()) - 0.55) < 0.01
    assert mixing.mix_documents(docs).count() == docs.count()
    assert mixing.mix_documents(nothing).count() == 0


def test_mix_repeats_scarce_values(spark):
    rng = random.Random(10)
    # Made-up endings that put a few texts in each topic.
    endings = ["."] * 60 + [" All rights reserved", " a@b", " x | y"]
    table = spark.createDataFrame([(i, words(rng, 50) + rng.choice(endings), rng.choice(["en"] * 17 + ["de", "fr", "es"]),
                                    f"s{min(9, int(rng.expovariate(0.4)))}") for i in range(6000)],
                                  "doc_id long, text string, lang string, source string")
    mixed = mixing.mix_documents(table).select("document.*", "topic", "tokens", "rate", "copies", "sampled").collect()
    total = sum(r["tokens"] for r in mixed)
    assert abs(sum(r["tokens"] * r["rate"] for r in mixed) / total - 0.7) < 0.001
    assert all(abs(r["copies"] - r["rate"]) < 1 and r["sampled"] == (r["copies"] > 0) for r in mixed)
    sizes = Counter()
    for r in mixed:
        sizes[r["source"]] += r["tokens"]
    aims = {s: n ** mixing.SOURCE_POWER for s, n in sizes.items()}
    wanted = mixing.TARGETS | {"source": {s: n / sum(aims.values()) for s, n in aims.items()}}
    for kind, shares in wanted.items():
        for value, share in shares.items():
            of_value = [r for r in mixed if r[kind] == value]
            assert abs(sum(r["tokens"] * r["rate"] for r in of_value) / total / 0.7 - share) < 0.002
            assert abs(sum(r["tokens"] * r["copies"] for r in of_value) / total / 0.7 - share) < 0.02
    sample = Counter(r["doc_id"] for r in corpus_pipeline.mix_sources(spark, table, "").collect())
    assert sample == Counter({r["doc_id"]: r["copies"] for r in mixed if r["copies"]})


def test_cascade_is_exact_and_rules_fit(spark):
    keys = spark.range(3000).select(F.concat(F.lit("host"), "id").alias("key"))
    listed = keys.filter(F.xxhash64("key") % 7 == 0)
    cascade = url_filter.Cascade(keys, listed, bits_per_key=4)
    assert len(cascade.filters) > 2
    found = keys.filter(cascade.contains(F.col("key")))
    assert found.exceptAll(listed).count() == 0 and found.count() == listed.count()
    pages = [(1, "https://A.Example.org/es/x?q"), (2, "http://example.org"), (3, "x://example.org/en/12#t"), (4, "no scheme"), (5, None),
             (6, "https://casino-win.example.net/a"), (7, "https://b.example.com/de/1"), (8, "https://notorg/"), (8, "https://notorg/")]
    got = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string")).collect()
    assert sorted(tuple("" if x is None else x for x in r) for r in got) == [
        (1, "a.example.org", "/es/x", "example.org/es/", "block"), (2, "example.org", "", "", "allow"),
        (3, "example.org", "/en/12", "example.org/en/1", "block"), (4, "", "", "", "allow"), (5, "", "", "", "allow"),
        (6, "casino-win.example.net", "/a", "", "block"), (7, "b.example.com", "/de/1", "com/de/", "block"),
        (8, "notorg", "/", "", "allow"), (8, "notorg", "/", "", "allow")]


def test_long_block_lists_are_matched_in_parts(spark, monkeypatch):
    hosts = [f"{name}{i}.example" for i in range(300) for name in ("spam-", "alphabets", "uploads-x", "x.ads.")]
    pages = spark.createDataFrame([(i, f"https://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    want = {i: "block" if h.startswith(("spam-", "x.ads.")) else "allow" for i, h in enumerate(hosts)}
    for size in (url_filter.PART, 250):
        monkeypatch.setattr(url_filter, "PART", size)
        assert {r["page_id"]: r["verdict"] for r in url_filter.judge_pages(pages).collect()} == want
    assert url_filter.judge_pages(pages.limit(0)).count() == 0


def test_boilerplate_ignores_white_space_around_lines(spark):
    """Made-up pages with Windows line ends, blank and tab-only lines: only the shared line with words goes."""
    rng = random.Random(12)
    table, want = [], {}
    for i in range(36):
        own, footer = words(rng, 30), ["Follow us", "Follow us\r", "\tFollow us\f\r"][i % 3]
        table.append((i, f"{own}\r\n\r\n\t\n{footer}\n\v\r\n", f"s{i % 12}"))
        want[i] = f"{own}\r\n\r\n\t\n\v\r\n"
    cleaned = line_dedup.remove_boilerplate(spark.createDataFrame(table, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["text"] for r in cleaned} == want


def test_spread_lines_equal_exact_counts(spark):
    """Lines on just fewer and just more sites than the threshold, against a plain count of distinct sites."""
    rng = random.Random(13)
    sites = {f"line {n} {k}": rng.sample(range(60), n) for n in (1, 25, 28, 29, 30, 31, 32, 35, 60) for k in range(4)}
    table = [(line, f"s{site}") for line, where in sites.items() for site in where for _ in range(rng.randint(1, 2))]
    docs = spark.createDataFrame(table, "text string, source string")
    hashed = {r["line"]: r["text"] for r in docs.distinct().select("text", F.xxhash64("text").alias("line")).collect()}
    got = {hashed[r["line"]] for r in line_dedup.spread_lines(docs, 30).collect()}
    assert got == {line for line, where in sites.items() if len(where) >= 30}


def test_boilerplate_leaves_copies_and_own_lines(spark, docs, nothing):
    rng = random.Random(9)
    table = [(i, f"{words(rng, 30)}\n Follow us \n{words(rng, 30)}", f"s{i % 12}") for i in range(24)]
    table += [(100 + i, table[0][1], f"s{i}") for i in range(12)] + [(200, None, "s1"), (201, "", None)]
    cleaned = {r["doc_id"]: r for r in line_dedup.remove_boilerplate(
        spark.createDataFrame(table, "doc_id long, text string, source string")).collect()}
    for doc_id, text, _ in table:
        want = text if doc_id == 0 or doc_id >= 100 else text.replace("\n Follow us ", "")
        assert cleaned[doc_id]["text"] == want
    assert line_dedup.remove_boilerplate(docs).count() == docs.count()
    assert line_dedup.remove_boilerplate(nothing).count() == 0


def test_boilerplate_leaves_short_pages_but_not_copies(spark):
    rng = random.Random(11)
    footer, article = [words(rng, 12) for _ in range(3)], [words(rng, 20) for _ in range(8)]
    notice, letter = words(rng, 30), words(rng, 10)
    table, want = [], {}

    def add(lines, left):
        want[len(table)] = "\n".join(left)
        table.append((len(table), "\n".join(lines), f"s{rng.randrange(12)}"))

    for _ in range(24):
        long, short, title = words(rng, 90), words(rng, 4), words(rng, 3)
        add([long, *footer], [long])
        add([short, *footer], [short])
        add([long, notice], [long])
        add([short, notice, title], [short, title])
        add([title, *article], [title, *article])
        add([footer[0], letter, notice], [footer[0], letter, notice])
        changed = [*article]
        changed[rng.randrange(8)] = short
        add(changed, changed)
    add(footer, [])
    cleaned = line_dedup.remove_boilerplate(spark.createDataFrame(table, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["text"] for r in cleaned} == want
    assert all(r["removed_lines"] == len(table[r["doc_id"]][1].split("\n")) - len(want[r["doc_id"]].split("\n"))
               for r in cleaned if want[r["doc_id"]])
