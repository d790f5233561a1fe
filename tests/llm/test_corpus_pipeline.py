"""The corpus pipeline's stages, on made-up documents."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_shared_lines_outlive_near_duplicates(spark):
    shared = "This notice stands in every one of the copies"
    body = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame(
        [(i, f"{body}\n{shared}", "en", "s", None) for i in range(4)], SCHEMA)
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.keep_one_of_each_group):
        docs = stage(spark, docs, "")
    assert [shared in r["text"] for r in docs.collect()] == [True]


def test_documents_without_any_language_label_pass(spark):
    texts = ["Ein Satz", "слово", "12 !?", "", None]
    docs = spark.createDataFrame([(i, t, None, "s", None) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {(r["doc_id"], r["lang"]) for r in kept} == {(0, None), (1, None)}


def test_repeated_rows_and_rows_without_id_in_groups(spark):
    """Made-up texts: ``a`` and ``b`` share nothing, ``near`` is nearly ``a``."""
    a, b = (" ".join(f"{x}{i}" for i in range(200)) for x in "ab")
    near = a + " more"
    rows = [(1, a), (2, a), (2, a), (2, near), (2, b), (None, a), (None, b), (3, ""), (3, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"][:1]) for r in kept) == [
        (0, "a"), (0, "b"), (2, "a"), (2, "b"), (3, "")]
