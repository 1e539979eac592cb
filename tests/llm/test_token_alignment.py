"""Aligned tokens of two tokenizers against their own libraries and plain loops.  All texts are made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from retail_engine.llm.queries import document_token_alignment, tokenizer_file
from retail_engine.llm.token_alignment import align_tokens, weigh_links

TEXTS = [
    None, "", " ", "\n\n", "a\x00b", "▁marked", "<s> <|endoftext|> are plain here", "é 日本 \U0001f600", "two  spaces ",
    "Tokenizers disagree on uncommonly lengthy words.", "Tokenizers disagree on uncommonly lengthy words.", "word " * 20_000,
]


@pytest.fixture(scope="module")
def libraries():
    import sentencepiece
    import tiktoken
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model")), tiktoken


def plain(text, a, b, spelled):
    """(A tokens, B tokens, groups, links) of one text."""
    if not text:
        return 0, 0, "", Counter()
    ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    parts = [spelled[i] for i in ids[0]], [bytes([i - b.piece_to_id("<0x00>")]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]
    if any(b"".join(p) != f" {text}".encode() for p in parts):
        return 0, 0, "", Counter()
    ends = [dict(), dict()]
    for side, found in enumerate(parts):
        at = 0
        for number, part in enumerate(found):
            at += len(part)
            ends[side][at] = number
    groups, links, last = [], Counter(), (0, 0)
    for end in sorted(ends[0].keys() & ends[1].keys()):
        upto = ends[0][end] + 1, ends[1][end] + 1
        groups.append("|".join(",".join(map(str, ids[s][last[s] : upto[s]])) for s in (0, 1)))
        links[ids[0][upto[0] - 1], ids[1][upto[1] - 1]] += 1
        last = upto
    return len(ids[0]), len(ids[1]), ";".join(groups), links


def test_alignment_matches_a_plain_loop(spark, libraries):
    a, b, tiktoken = libraries
    from retail_engine.llm.word_pieces import read_vocabulary

    spelled = read_vocabulary(tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, at string, n_a int")
    aligned = align_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    found = {r.doc_id: r for r in weigh_links(aligned).collect()}
    wanted = [plain(t, a, b, spelled) for t in TEXTS]
    total = sum((w[3] for w in wanted), Counter())
    most = Counter()
    for (_, b_id), n in total.items():
        most[b_id] = max(most[b_id], n)
    for i, (n_a, n_b, groups, links) in enumerate(wanted):
        row = found[i]
        assert (row.n_a, row.n_b, row.groups, row.at) == (n_a, n_b, groups, "kept")
        assert {(x.a, x.b): x.n for x in row.links} == links
        assert row.n_links == sum(links.values())
        assert row.n_best == sum(n for pair, n in links.items() if total[pair] == most[pair[1]])
        assert row.count_sum == sum(n * total[pair] for pair, n in links.items())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert weigh_links(align_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))).count() == 0


def test_query_has_a_row_per_document(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    found = document_token_alignment(spark, odd)
    assert found.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert found.where("(groups_sha256 = '') != (n_a = 0) or n_groups != n_links").count() == 0
