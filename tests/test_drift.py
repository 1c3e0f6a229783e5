"""Drift between two sides of made-up rows, worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from impcast.operators.drift import input_drift


def test_drift_of_numbers_and_categories(spark):
    train = [("t", float(x), "a" if x < 3 else "b", None) for x in range(4)]
    score = [("s", 1.0, "a", 5.0), ("s", 9.0, "c", 5.0), ("s", None, None, 5.0), ("s", 3.0, "b", None)]
    rows = spark.createDataFrame(train + score, "side string, x double, kind string, late double")
    drift = lambda rows: {r.feature: tuple(r)[1:] for r in input_drift(rows, F.col("side") == "t", ["x", "late"], ["kind"]).collect()}
    found = drift(rows)
    # Up to 2 lie three quarters of the training numbers and one third of the others.
    assert found["x"] == pytest.approx((0, 0.25, 0.75 - 1 / 3, 1 / 3))
    assert found["kind"] == pytest.approx((0, 0.25, (5 / 12 + 1 / 12 + 1 / 3) / 2, 1 / 3))
    assert found["late"] == (1, 0.25, None, None)
    again = drift(rows.union(rows))
    assert all(again[c] == pytest.approx(found[c]) for c in ("x", "kind")) and again["late"] == found["late"]
    assert drift(rows.limit(0)) == {c: (None,) * 4 for c in ("x", "kind", "late")}
