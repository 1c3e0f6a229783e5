"""Rearranged texts against a plain version that works text by text."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from impcast.llm import fill_in_middle as fim

# All texts are made up for these tests.
_draw = random.Random(3)
TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "one line\n", "a\nb", "a\r\nb\r\n\n", "holds <S> itself\nb\n", "<P", "x <\nP> y\n<",
    "é漢\n字 z\x0bq\n", "long line " * 200_000, "line\n" * 300_000,
    *["".join(_draw.choice(["a", "é", "\n", " b", "<"]) for _ in range(_draw.randint(1, 60))) for _ in range(300)],
]


def _plainly(doc_id, text: str | None, seed: int, rate: int, suffix_first: int) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("settings", [(7, 100, 50), (1, 60, 20)])
def test_equals_plain_version(spark, settings):
    rows = [(i - 2, x, "kept", i) for i, x in enumerate(TEXTS)] + [(None, "a\nb\nc", "kept", -1), (5, TEXTS[7], "kept", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, draw_0 int").repartition(3)
    made, names = fim.fill_in_middle(docs, *settings)
    assert made.columns == [*docs.columns, *names.values()] and names["output"] == "_output"
    restored = made.withColumn("restored", fim.restore(F.col(names["output"]), F.col(names["form"]))).collect()
    assert len(restored) == len(rows)
    for r in restored:
        assert tuple(r[x] for x in names.values()) == _plainly(r.doc_id, r.text, *settings)
        assert r.restored == (r.text or "") and r.output == "kept"
    assert {r.form for r in restored} == {"plain", "psm", "spm"}


def test_long_batches_are_cut_in_slices(monkeypatch, spark):
    import pyarrow as pa

    monkeypatch.setattr(fim, "_SLICE_BYTES", 10)
    sizes = [3, 4, 5, 30, 0, 2]
    slices = list(fim._slices(pa.array(["x" * n for n in sizes])))
    assert [a for a, _ in slices] == [0, *[b for _, b in slices[:-1]]] and slices[-1][1] == len(sizes)
    assert all(b == a + 1 or sum(sizes[a:b]) <= 10 for a, b in slices)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert fim.rearranged_documents(spark, str(tmp_path)).collect() == []


def test_query_restores_every_text(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for r in fim.rearranged_documents(spark, str(tmp_path)).collect():
        n, form, prefix, middle, output = _plainly(r.doc_id, TEXTS[r.doc_id], 7, 100, 50)
        digests = tuple(hashlib.sha256(x.encode()).hexdigest() for x in (output, TEXTS[r.doc_id] or ""))
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, *digests)
