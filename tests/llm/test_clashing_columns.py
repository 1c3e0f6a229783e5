"""Corpus operators on tables whose extra columns are called like columns that the operators add, and on shared ids."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from impcast.llm import bpe, exact_dedup, mixing, ngram_join, quality

EXTRA = [
    "kept_id", "kept_digest", "text_digest", "copies", "copies_id", "drawn_id", "ids", "exact", "score", "group_id",
    "component_id", "size", "key", "Shard",
]
TEXTS = ["one two three four five six seven", "One two three four five six seven", "", None, "eight nine", "eight nine"]


def _docs(spark):
    docs = spark.createDataFrame([(i, x, "web") for i, x in enumerate(TEXTS)], "doc_id long, text string, source string")
    return docs.select("*", *[F.lit(f"own {c}").alias(c) for c in EXTRA])


def _same_extras(df, *replaced):
    rest = [c for c in EXTRA if c not in replaced]
    return all(row[c] == f"own {c}" for row in df.collect() for c in rest)


def test_extra_columns_stay(spark):
    docs = _docs(spark)
    for kept, ids in (
        (exact_dedup.drop_duplicates(docs), [1, 3, 5]),
        (ngram_join.keep_one_of_each(docs), [0, 2, 3, 4]),
        (mixing.mix_sources(docs), range(6)),
    ):
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == list(ids)
        assert _same_extras(kept)


def test_result_columns_are_replaced(spark):
    docs = _docs(spark)
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    encoded = bpe.encode_texts(docs, vocabulary, "ids", "exact")
    assert sorted(encoded.columns) == sorted(docs.columns) and _same_extras(encoded, "ids", "exact")
    assert all(r.exact and (len(r.ids) > 0) == bool(r.text) for r in encoded.collect())
    labels = spark.createDataFrame([(0, 1), (4, 0)], "doc_id long, label int")
    scored = quality.score_quality(docs, quality.train_classifier(docs, labels))
    assert sorted(scored.columns) == sorted(docs.columns) and _same_extras(scored, "score")
    assert all(0 <= r.score <= 1 for r in scored.collect())


def test_shared_ids_lose_no_text(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (2, f"{long} end"), (5, f"{long} other end"), (5, "a text of its own, under an id used twice"), (7, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {(r.doc_id, r.text) for r in ngram_join.keep_one_of_each(docs).collect()}
    assert kept == {rows[0], rows[2], rows[3]}
    once = ngram_join.keep_one_of_each(docs.union(docs)).collect()
    assert {(r.doc_id, r.text) for r in once} == kept
