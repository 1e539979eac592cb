"""Turn raw documents into packed training sequences, one stage after the other.

Each stage takes (spark, docs, sf_dir), works on every document that the one before kept, and returns a
DataFrame; all but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_engine.llm import credentials, language_id, line_dedup, queries, simhash
from retail_engine.session import scratch_dir


def _as_documents(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with only ``columns``, ``n_chars`` counted anew."""
    return docs.select(*(F.char_length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text some language's statistics describe; drop those without letters or text.

    Where no document names its language there are no statistics, and every text with a letter stays.
    """
    trees = language_id.train(docs)
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, trees, into="_language")
    return found.where("_language.known").select(*docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; documents with nothing left go."""
    cleaned = line_dedup.remove_repeated_lines(docs, removed="_removed").where("_removed = 0 or trim(text) != ''")
    return _as_documents(cleaned, docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one of the smallest doc_id."""
    groups = simhash.near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by their kind in square brackets."""
    formats = credentials.learn_formats(credentials.labelled_tokens(docs))
    return _as_documents(credentials.mask_secrets(docs, formats), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into pieces and pack these into training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each result is stored in the shared scratch folder."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
