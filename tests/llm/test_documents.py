"""Url rules, fingerprints, languages, quality and the pipeline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import DOC_SCHEMA, ODD_TEXTS, doc, odd_docs, prose
from tidemark.llm import url_filter
from tidemark.llm.cotraining import CoTraining, quality_scores
from tidemark.llm.language_mix import language_mixture, learn_languages
from tidemark.llm.shingles import shingle_hashes
from tidemark.llm.sketches import (
    containment,
    distinct_shingles,
    merged_sketches,
    read,
    resemblance,
    sketch,
    smallest,
)
from tidemark.llm.url_filter import host_of, path_of, url_judge

RULES = [("org", "/", True), ("example.org", "/es/", False), ("example.org", "/en/1", False), ("net", "", False)]
URLS = {
    "http://a.Example.ORG/es/5?x=/en/": ("a.example.org", "/es/5", "example.org/es/", "block"),
    "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "https://badexample.org/en/17": ("badexample.org", "/en/17", "org/", "allow"),
    "https://example.org": ("example.org", "", None, "allow"),
    "ftp://x.net#top://y": ("x.net", "", "net", "block"),
    "x://a.b.c.net/ü\n/z?q": ("a.b.c.net", "/ü\n/z", "net", "block"),
    "mailto:someone": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.mark.parametrize("same_digests", [False, True])
def test_urls_are_judged_by_the_longest_rule(spark, monkeypatch, same_digests):
    if same_digests:  # every lookup collides; the stored strings decide
        monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda data: 5)
        file = url_filter.pack_rules(RULES)
        path = spark.sparkContext.getCheckpointDir()[5:] + "-rules"
        with open(path, "wb") as target:
            target.write(file)
        rules = url_filter.RuleFile(path)
        for host, way, rule, _ in URLS.values():
            row = rules.longest([(host, way)])[0]
            assert (b"".join(rules.rule(row)).decode() if row >= 0 else None) == rule
        return
    judge = url_judge(spark, RULES)
    rows = spark.createDataFrame([(url, "x") for url in URLS], "url string, rule string")
    parts = rows.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    for row in parts.withColumn("judged", judge("host", "path")).collect():
        assert (row["host"], row["path"], *row["judged"]) == URLS[row["url"]]
    assert parts.limit(0).withColumn("judged", judge("host", "path")).count() == 0


def test_urls_without_rules_get_the_default(spark):
    judge = url_judge(spark, [], otherwise=False)
    assert spark.range(1).select(judge(F.lit("a.org"), F.lit("/")).alias("j")).first()["j"]["verdict"] == "block"


def test_sketches_estimate_likeness_containment_and_size():
    one, other = prose(1, 3000), prose(2, 3000)
    mixed = " ".join(one.split()[:1500] + other.split()[:1500])
    sets = [set(shingle_hashes(text).tolist()) for text in (one, mixed)]
    a, b = (smallest(shingle_hashes(text), 512) for text in (one, mixed))
    true = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    assert resemblance(a, b, 512) == pytest.approx(true, abs=0.08)
    assert containment(a, b, 512) == pytest.approx(len(sets[0] & sets[1]) / len(sets[0]), abs=0.1)
    assert distinct_shingles(a, 512) == pytest.approx(len(sets[0]), rel=0.15)
    assert resemblance(a, a) == 1.0 and resemblance(smallest(np.empty(0, dtype=np.uint64)), a) == 0.0


def test_shingle_hashes_do_not_depend_on_place_or_portion(monkeypatch):
    from tidemark.llm import shingles

    text = prose(5, 400)
    whole = shingle_hashes(text)
    assert len(whole) == 396 and set(shingle_hashes("x " + text)[1:]) == set(whole)
    monkeypatch.setattr(shingles, "WORDS_AT_ONCE", 50)
    assert (shingle_hashes(text) == whole).all()


def test_sketches_of_odd_texts_and_of_merged_parts(spark):
    docs = odd_docs(spark).withColumn("sketch", sketch()("text"))
    found = [row["sketch"] for row in docs.orderBy("doc_id").collect()]
    assert found[:4] == [""] * 4 and found[-1] == found[-2]
    merged = merged_sketches(docs.repartition(5), "lang", "sketch").collect()
    every = np.concatenate([shingle_hashes(text) for text in ODD_TEXTS])
    assert len(merged) == 1 and (read(merged[0]["sketch"]) == smallest(every)).all()


def test_language_mixture_finds_one_and_two_languages(spark):
    rows = [doc(n, prose(n, 80, lang), lang) for n in range(60) for lang in ("en", "es")] + [doc(1, "no label", None)]
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    mixture = language_mixture(docs, learn_languages(docs))
    texts = [(prose("new", 60), "en"), (prose("new", 60, "es"), "es"), (f"{prose('b', 150)} {prose('c', 50, 'es')}", "en")]
    texts += [(None, "und"), ("", "und"), ("12 -- 🎉", "und"), ("the", None)]
    frame = spark.createDataFrame(texts, "text string, lang string")
    found = frame.select("lang", mixture("text").alias("found")).collect()
    for row in found[:-1]:
        assert row["found"]["lang"] == row["lang"]
    assert [len(row["found"]["languages"]) for row in found[:6]] == [1, 1, 2, 0, 0, 0]
    assert found[2]["found"]["score"] == pytest.approx(0.7, abs=0.12)
    assert odd_docs(spark).select(mixture("text").alias("m")).where("m.score between 0 and 1").count() == len(ODD_TEXTS)


def test_languages_without_examples(spark):
    docs = spark.createDataFrame([], DOC_SCHEMA)
    mixture = language_mixture(docs, learn_languages(docs))
    assert odd_docs(spark).select(mixture("text")["lang"].alias("m")).distinct().collect()[0]["m"] == "und"


def test_languages_of_unseen_documents(spark, sf_dir):
    from tidemark.llm.queries import document_languages

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, sf_dir).join(docs, "doc_id").where("held_out")
    right, total = held.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 150 and right / total > 0.97


def junk(text):
    """Shouted text full of signs, made up as an example of bad quality."""
    return " ".join(word.upper() + "!!%%" for word in text.split())


def test_quality_of_unlabelled_documents(spark):
    good = {n: n % 3 > 0 for n in range(600)}
    rows = [doc(n, prose(n, 60) if good[n] else junk(prose(n, 60)), source=f"s{n % 7}") for n in good]
    labels = spark.createDataFrame([(n, int(good[n])) for n in range(200)] + [(0, 0), (1, None)], "doc_id long, good int")
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    found = {row["doc_id"]: row["score"] for row in quality_scores(docs, labels, plan=CoTraining(exchanged=50)).collect()}
    assert len(found) == 600 and all((found[n] >= 0.5) == good[n] for n in good)


def test_quality_without_labels_and_with_odd_rows(spark):
    none = spark.createDataFrame([], "doc_id long, good int")
    assert {row["score"] for row in quality_scores(odd_docs(spark), none).collect()} == {1.0}
    half = spark.createDataFrame([(n, n % 2) for n in range(len(ODD_TEXTS))], "doc_id long, good int")
    scores = quality_scores(odd_docs(spark), half).collect()
    assert len(scores) == len(ODD_TEXTS) and all(0 <= row["score"] <= 1 for row in scores)
    assert quality_scores(spark.createDataFrame([], DOC_SCHEMA), half).count() == 0


def test_pipeline_keeps_clean_documents_and_one_of_each_copy(spark, sf_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    odd = odd_docs(spark).select(*docs.columns).withColumn("doc_id", F.col("doc_id") + 1_000_000)
    copies = spark.createDataFrame([doc(2_000_000 + n, prose("kept", 200)) for n in range(9)], docs.schema)
    docs = docs.union(odd).union(copies)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf_dir).cache()
        assert left.columns == docs.columns and left.count() <= docs.count()
        docs = left
    ids = {row["doc_id"] for row in docs.select("doc_id").collect()}
    assert len(ids) > 600 and {n for n in ids if n >= 2_000_000} == {2_000_000}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert {row["doc_id"] for row in packed.select("doc_id").collect()} == ids


def test_a_document_that_occurs_twice_is_kept_once(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([doc(1, prose(1)), doc(1, prose(1)), doc(2, prose(2))], DOC_SCHEMA)
    left = corpus_pipeline.one_of_near_copies(spark, docs, "").collect()
    assert sorted(row["doc_id"] for row in left) == [1, 2]
