"""Jobs over a folder of tables return what they promise, and the whole pipeline runs."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tillcube.llm import queries


@pytest.fixture(scope="module")
def folder(spark, scratch_dir):
    """Made-up documents: ordinary text, copies, near copies, junk, personal data, boilerplate, null and empty texts."""
    rng = random.Random(20)
    root = f"{scratch_dir}/corpus"

    def words(n):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))

    texts = [f"{words(rng.randint(60, 200))}.\nSubscribe to our letter" for _ in range(220)]
    texts += texts[:15] + [t + " end" for t in texts[15:25]] + ["### $$$ " * 30 for _ in range(25)]
    texts += [f"{words(40)} mail a.b@c.example.org or 192.0.2.7", None, "", "short"]
    docs = [(i, t, rng.choice(["en", "en", "de", "fr", "es"]), f"site{i % 14}", len(t or "")) for i, t in enumerate(texts)]
    vectors = np.random.default_rng(1).standard_normal((60, 8)).tolist()
    tables = {
        "documents": spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, int(not (t or "#").startswith("#")), 0) for i, t, *_ in docs], "doc_id long, quality int, toxic int"),
        "pages": spark.createDataFrame([(1, "https://spam-x.example.net/a"), (2, None)], "page_id long, url string"),
        "embeddings": spark.createDataFrame([(i, v, i % 2) for i, v in enumerate(vectors + vectors[:5])],
                                            "vec_id long, embedding array<float>, label int"),
    }
    for name, table in tables.items():
        table.repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root, {i: t for i, t, *_ in docs}


def test_jobs_return_one_row_per_input(spark, folder):
    root, texts = folder
    whole = {job.__name__: job(spark, root).collect() for job in (
        queries.personal_data, queries.quality_scores, queries.source_mix, queries.quality_verdicts, queries.document_classes,
        queries.clean_lines, queries.unique_passages)}
    for name, rows in whole.items():
        assert sorted(r["doc_id"] for r in rows) == sorted(texts), name
    by_id = {r["doc_id"]: r for r in whole["personal_data"]}
    contact = next(i for i, t in texts.items() if t and "@" in t)
    start = texts[contact].index("a.b@"), texts[contact].index("192.")
    spans = f"email:{start[0]}:{start[0] + 17},ip:{start[1]}:{start[1] + 9}"
    assert (by_id[contact]["n_email"], by_id[contact]["n_ip"], by_id[contact]["base_sha256"]) == (1, 1, hashlib.sha256(spans.encode()).hexdigest())
    for r in whole["quality_scores"]:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and r["predicted"] == int(r["score"] >= 0.7)
    classes = {r["doc_id"]: r["component_id"] for r in whole["document_classes"]}
    assert all(len(r["fingerprint"]) == 16 and r["component_id"] <= r["doc_id"] for r in whole["document_classes"])
    assert all(classes[220 + i] == classes[i] for i in range(15))
    for r in whole["unique_passages"]:
        if not r["n_removed"]:
            assert r["kept_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()
    assert {r["verdict"] for r in queries.page_verdicts(spark, root).collect()} == {"allow", "block"}
    assert queries.vector_classes(spark, root).filter("kept").count() <= 65
    packed = queries.packed_documents(spark, root).groupBy("sequence_id").sum("length").collect()
    assert all(0 < r[1] <= 1024 for r in packed)


def test_pipeline_keeps_clean_documents_once(spark, folder):
    root, texts = folder
    docs, left = spark.read.parquet(f"{root}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
        left[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    clean = [i for i, t in texts.items() if i < 220]
    assert set(clean) <= set(left["quality rules"]) and not any(t.startswith("#") for t in left["quality rules"].values())
    unique = [i for i in clean if i >= 25]
    assert all(left["line dedup"][i] == texts[i].rpartition("\n")[0] for i in unique)
    distinct = left["near-duplicate removal"]
    assert set(unique) <= set(distinct) and len(set(distinct.values())) == len(distinct)
    assert set(left["source mixing"]) <= set(distinct)
    packed = corpus_pipeline.run(spark, root).collect()
    assert packed and all(len(r["ids"]) == r["length"] for r in packed) and {r["doc_id"] for r in packed} <= set(distinct)


def test_empty_tables_give_no_rows(spark, folder, scratch_dir):
    root, empty = folder[0], f"{scratch_dir}/empty-corpus"
    for name in ("documents", "labels", "pages", "embeddings"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    for job in (queries.quality_scores, queries.page_verdicts, queries.vector_classes, queries.packed_documents, corpus_pipeline.run):
        assert job(spark, empty).count() == 0
    assert os.listdir(f"{empty}/documents.parquet")
