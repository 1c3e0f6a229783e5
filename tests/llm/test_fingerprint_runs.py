"""Fingerprints of documents and of what the next one makes of them, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from impcast.llm import fingerprints


def test_runs_are_alike_however_ids_are_spread(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RUN_ROWS", 20)
    ids = [*range(9000), 10**15, -(10**15)]
    docs = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    runs = docs.select("doc_id", fingerprints.run_of(docs).alias("run")).groupBy("run").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    ).orderBy("run").collect()
    assert max(r.n for r in runs) < 60
    assert all(a.high < b.low for a, b in zip(runs, runs[1:]))


def test_document_fingerprints(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fingerprints, "RUN_ROWS", 7)
    draw = random.Random(3)
    texts = [" ".join(f"é{draw.randrange(10**6)}" for _ in range(draw.choice([1, 4, 50, 400]))) for _ in range(60)]
    texts[10:14] = [None, "", texts[20], texts[20]]
    own = {i**3 if i < 59 else 10**14: x for i, x in enumerate(texts)}
    spark.createDataFrame([*own.items()], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    assert found.keys() == own.keys()

    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    def likeness(a, b):
        a, b = shingles(a), shingles(b)
        return len(a & b) / len(a | b) if a | b else 1

    order = sorted(own, reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        text, following = own[i] or "", own[after] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert found[i].near_edited == pytest.approx(likeness(text, edited), abs=0.15)
        assert found[i].near_next == pytest.approx(likeness(text, following), abs=0.15)
    same = [i for i, x in own.items() if x == texts[20]]
    assert len(same) == 3 and len({found[i].fingerprint for i in same}) == 1
