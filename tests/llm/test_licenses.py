"""Licence scans against plain patterns.  All texts are made up for the test, around real licence wording."""

from __future__ import annotations

import re

from retail_engine.llm.license_scan import find_licenses
from retail_engine.llm.license_texts import TEXTS, templates
from retail_engine.llm.queries import LICENSE_PHRASES, document_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_places(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for label, phrase in LICENSE_PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())


def test_phrases_of_all_documents_match_plain_search(spark, sf001, odd):
    for root in (sf001, odd):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
        for row in document_licenses(spark, root).collect():
            if row.doc_id in texts and root == sf001:
                n_words, places = plain_places(texts[row.doc_id])
                assert (row.n_words, row.n_base) == (n_words, len(places))
                assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
                assert row.base_labels == ",".join(sorted({label for _, label in places}))
            assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_phrases_next_to_and_inside_each_other(spark):
    texts = [None, "", "MIT-License mit mit license", "the\nGeneral  Public, License", "mit　license", "mit license " * 5000, "é" * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_licenses(docs, templates(), LICENSE_PHRASES).collect():
        n_words, places = plain_places(row.text)
        assert (row.licenses.n_words, sorted((p.word, p.label) for p in row.licenses.phrases)) == (n_words, places)


def test_texts_with_changed_words_are_found_where_they_stand(spark):
    before, after = "some words of a reader here ", " and other words follow"
    rows = [(label, before + text.replace("copyright", "my own", 1).replace("the", "thee", 1) + after, "old") for label, text in TEXTS.items()]
    found = find_licenses(spark.createDataFrame(rows, "label string, text string, licenses string"), templates(), LICENSE_PHRASES).collect()
    for row in found:
        spans = [s for s in row.licenses.spans if s.license == row.label]
        assert len(spans) == 1 and spans[0].covered > 0.9
        assert spans[0].first >= 6 and spans[0].last < row.licenses.n_words - 4


def test_common_words_are_no_licence(spark):
    text = "This software is provided to members. You may copy the program for any purpose, subject to the rules of the club."
    docs = spark.createDataFrame([(text,)], "text string")
    assert find_licenses(docs, templates(), LICENSE_PHRASES).first().licenses.spans == []
    assert find_licenses(docs.where("false"), templates(), LICENSE_PHRASES).count() == 0
