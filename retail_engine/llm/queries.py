"""Runnable queries: each reads the tables it needs below ``root`` and applies one operator to all their rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_engine.llm import credentials, embedding_dedup, language_id, license_scan, license_texts, line_dedup, metric_search, packing, page_text, sentence_pieces, simhash, token_alignment, word_pieces

#: Shingle length and bit distance of near-duplicate documents.
SHINGLE_WORDS, MAX_BITS = 3, 3
#: Tokens of a training sequence and the id that ends a document.
SEQUENCE_TOKENS, END_ID = 1024, 2
#: Phrases that name a licence wherever they stand, after their labels.
LICENSE_PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
#: Held-out quarter of the documents for language identification.
FOLDS, HELD_OUT = 4, 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per vector: the vectors of cosine 0.9 or more, its component and whether it is the one to keep."""
    return embedding_dedup.near_duplicates(_table(spark, root, "embeddings"), 0.9)


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Per page: the main text without the site's template, and its length in code points."""
    return page_text.extract_text(_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the language of its text, learned from three quarters of the labelled documents."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False))
    trees = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), trees)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest doc_id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_word_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words and the greedy word pieces they take."""
    vocabulary = word_pieces.read_vocabulary(tokenizer_file("byte_bpe_50k.tiktoken"))
    return word_pieces.count_pieces(_table(spark, root, "documents").select("doc_id", "text"), vocabulary).drop("text")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets each pattern finds, a digest of where, and all spans with those of learned formats."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    formats = credentials.learn_formats(credentials.labelled_tokens(docs))
    spans = credentials.find_secrets(docs, formats).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"].isin(*credentials.KINDS))

    def listed(array):
        return F.array_join(F.transform(array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select("doc_id", *map(count, credentials.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its text without passages that occurred before, and the number of lines removed."""
    return line_dedup.remove_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Cut ``docs`` into pieces of tokens and pack these into training sequences."""
    special = packing.read_special_tokens(tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"), SEQUENCE_TOKENS, END_ID, special=special)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of a document: its token range, their checksum, and its place in a training sequence."""
    return pack_documents(_table(spark, root, "documents"))


def document_sentence_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its piece ids, their number, and whether they decode to the text."""
    pieces = sentence_pieces.read_model(tokenizer_file("piece_bpe_32k.model"))
    docs = _table(spark, root, "documents").select("doc_id", "text")
    coded = sentence_pieces.decode(sentence_pieces.encode(docs, pieces), pieces)
    return coded.select("doc_id", "ids", F.size("ids").alias("n_ids"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def nearest_by_inner_product(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth vector: the five others of highest inner product, in steps of 1/256."""
    vectors = _table(spark, root, "embeddings")
    real = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = vectors.where(real).select("vec_id", steps.alias("vector"))
    return metric_search.top_inner_products(rows, rows.where("vec_id % 50 = 0"), 5)


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Per document: tokens of two tokenizers, where they end together, and how common these pairs are in all documents."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    n_groups = F.aggregate("links", F.lit(0).cast("long"), lambda total, link: total + link["n"])
    weighed = token_alignment.weigh_links(aligned.select("doc_id", "n_a", "n_b", n_groups.alias("n_groups"), digest.alias("groups_sha256"), "links"))
    return weighed.drop("links")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Per document: where phrases name a licence, all licences it states, and how much of one's wording it holds."""
    found = license_scan.find_licenses(_table(spark, root, "documents").select("doc_id", "text"), license_texts.templates(), LICENSE_PHRASES)
    places, named = F.col("licenses.phrases.word"), F.col("licenses.phrases.label")
    stated = F.array_union(named, "licenses.spans.license")
    return found.select(
        "doc_id", "licenses.n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"), F.array_join(F.array_sort(stated), ",").alias("labels"),
        F.coalesce(F.array_max("licenses.spans.covered"), F.lit(0.0)).alias("score"),
    )
