"""Prepare a corpus for training: drop poor texts and copies, mix sources, encode.

``run`` applies the stages to the ``documents`` table of a folder. Each stage
works on all that the one before it kept and is written as a table before the
next one reads it, so a lost executor never brings back earlier stages. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impcast.llm import bpe, exact_dedup, mixing, ngram_join, quality
from impcast.llm.text import read_documents
from impcast.runtime import cut_lineage


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, quality.read_quality_labels(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return ngram_join.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for; ids repeat with them."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to the very text."""
    texts = docs.select("doc_id", "lang", "source", "text")
    encoded = bpe.encode_texts(texts, bpe.read_vocabulary(), "ids", "exact")
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", "exact")


STAGES = [
    ("quality", drop_poor),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encoded training documents from the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
