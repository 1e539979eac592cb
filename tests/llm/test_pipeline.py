"""The corpus pipeline keeps clean documents and drops what its stages are for.  All texts are made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    columns, before = docs.columns, docs.count()
    made = [(10**6 + i, t, None, "made", len(t or "")) for i, t in enumerate([None, "", "12345 !!", "password=abcdef0123456789ab is set here for the test"])]
    docs = docs.unionByName(spark.createDataFrame(made, docs.schema))
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf01).cache()
        if name != "packing":
            assert docs.columns == columns
            kept = {r.doc_id for r in docs.select("doc_id").collect()}
            assert not kept & {10**6, 10**6 + 1, 10**6 + 2} and 10**6 + 3 in kept
        if name == "language":
            assert docs.count() > 0.98 * before
        if name == "secrets":
            assert docs.where("doc_id = 1000003").first().text == "[assign] is set here for the test"
    assert docs.where("length > 1024 or offset + length > 1024").count() == 0


def test_texts_without_any_label_stay(spark):
    texts = ["some words", "été", "12345 !!", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1}


def test_run_stores_each_stage(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).count() > 0


def test_odd_rows_pass_all_stages(spark):
    """Null ids and texts, a repeated row, an extra column and an empty table; the texts are made up for the test."""
    text = "\n".join(f"The story of day {i} was told by the people of the town and it was good to hear." for i in range(6))
    rows = [(1, text, "en"), (1, text, "en"), (2, text.replace("story", "tale"), "en"), (3, None, "en"), (4, "", None), (None, "No id for these words of the town", "en")]
    docs = spark.createDataFrame([(i, t, lang, "s", None if t is None else len(t), "x") for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long, secrets string")
    for table in (docs, docs.where("false")):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, table, "")
            assert kept.columns == docs.columns, name
            table = spark.createDataFrame(kept.collect(), docs.schema)
        packed = corpus_pipeline.STAGES[-1][1](spark, table, "")
        assert packed.select("doc_id").distinct().count() == table.select("doc_id").distinct().count()
        assert {r.doc_id for r in table.collect()} in ({1, 2, None}, set())
