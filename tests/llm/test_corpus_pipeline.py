"""Stages of the corpus pipeline on repeated and unnumbered rows. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline

DOCS = "doc_id long, text string, lang string"


def test_repeated_rows_are_one_document(spark):
    story, other = (" ".join(f"{w}{i}" for i in range(40)) for w in ("story", "other"))
    found = [(5, story), (5, story), (3, story + " end"), (None, story), (None, other), (None, other), (5, "Something else."),
             (8, ""), (8, ""), (9, ""), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in found], DOCS)
    kept = corpus_pipeline.remove_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(
        [(3, story + " end"), (None, other), (5, "Something else."), (8, ""), (9, ""), (None, None)], key=str)
    assert corpus_pipeline.remove_near_copies(spark, docs.limit(0), "").count() == 0


def test_only_rows_that_hold_a_benchmark_item_are_dropped(spark, tmp_path):
    item = "What is the tallest mountain on the made-up island of Brell?"
    spark.createDataFrame([(1, item), (2, "clean")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"Quiz: {item}", "en"), (1, "Clean.", "en"), (None, item, "en"), (None, "Clean too.", "en")], DOCS)
    kept = corpus_pipeline.remove_contaminated(spark, docs, str(tmp_path))
    assert sorted(r["text"] for r in kept.collect()) == ["Clean too.", "Clean."]
