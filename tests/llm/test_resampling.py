"""Importance resampling against a plain version that works document by document."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from impcast.llm import resampling

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# All texts are made up for these tests.
_draw = random.Random(8)
_word = lambda: _draw.choice(["Tea", "cup", "é1", "漢字", "x" * 70, "w63" * 21, "a-b", "42", "set", "The"])
TEXTS = [
    None, "", " ,.\n", "one", "tea " * 5000, "q" * 100_000 + " end", "\x7f~{[@`/:a",
    *[_draw.choice([" ", "\n", "_"]).join(_word() for _ in range(_draw.randint(0, 60))) for _ in range(300)],
]
TARGET = ["The tea set", "cup of tea, the 2nd cup", None, "漢字"]


def _plainly(docs: list[tuple], n: int, percent: int, min_words: int, buckets: int = 10_000) -> list[tuple]:
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        joined = [" ".join(words[i : i + k]) for k in range(1, n + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(x.encode()) % buckets for x in joined]

    corpus, target = (Counter(b for x in texts for b in runs(x)[1]) for texts in ([x for _, x in docs], TARGET))
    s, t = sum(corpus.values()), sum(target.values())
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
    rows = []
    for at, (i, text) in enumerate(docs):
        words, found = runs(text)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, len(found), weight, score, words))
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = able[: len(able) * percent // 100]
    return [(*r[:4], k) for k, r in enumerate(drawn, 1)] + [(*r[:4], None) for r in rows if r not in drawn]


@pytest.mark.parametrize("settings", [(1, 10, 20), (2, 55, 3), (3, 100, 0)])
def test_equals_plain_version(spark, monkeypatch, settings):
    # Few pivots and small ranges, so that a small table takes several passes and tasks.
    monkeypatch.setattr(resampling, "PIVOTS", 3)
    monkeypatch.setattr(resampling, "SORTED_ROWS", 20)
    rows = [*enumerate(TEXTS, -3), (None, TEXTS[20])]
    docs = spark.createDataFrame([(i, x, 1, "own") for i, x in rows], "doc_id long, text string, score int, row string")
    target = spark.createDataFrame([(x,) for x in TARGET], "text string")
    n, percent, min_words = settings
    found = resampling.resample(docs.repartition(4), target, n=n, percent=percent, min_words=min_words)
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(_plainly(rows, *settings), key=key)


def test_repeated_rows_are_drawn_exactly(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIVOTS", 2)
    docs = spark.createDataFrame([(7, "the tea set")] * 90 + [(i, "a cup") for i in range(10)], "doc_id long, text string")
    found = resampling.resample(docs, docs.where("doc_id = 7"), percent=50, min_words=2)
    assert sorted(r.rank for r in found.where("rank is not null").collect()) == list(range(1, 51))
    assert found.count() == 100


def test_target_texts_are_preferred(spark):
    kinds = [("tea cup set " if i % 2 else "bolt nut saw ") * 10 for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(kinds)), "doc_id long, text string")
    drawn = resampling.resample(docs, spark.createDataFrame([("a tea set and a cup " * 50,)], "text string"))
    assert drawn.where(F.col("rank").isNotNull()).agg(F.avg(F.col("doc_id") % 2)).first()[0] == 1


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).collect() == []
