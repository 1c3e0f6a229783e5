"""The rolling backtest and the comparison of feature blocks."""

from __future__ import annotations

import math

import pytest
from compare import assert_same_rows, data_dir
from pyspark.sql import functions as F
from impcast.plans import backtest, inputs, model


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_backtest_rows(spark, folder, tmp_path):
    found = backtest.rolling_backtest(spark, data_dir(folder), str(tmp_path))
    assert assert_same_rows(found.drop("nn_preds"), backtest.BACKTEST_ROWS_SQL, data_dir(folder)) > 100
    assert all(math.isfinite(r.nn_preds) for r in found.collect())
    report = spark.read.parquet(f"{tmp_path}/smape").collect()
    assert len(report) == 7 and sum(r.n_rows for r in report) == found.count()
    # The days of these small tables are too short to compare one by one.
    mean = lambda c: sum(r[c] * r.n_rows for r in report) / found.count()
    assert mean("smape") < mean("constant_smape")


def test_features_ignore_the_day_before(spark):
    rows = [(1, d, 10 + d, 5.0, 7, 8, 9) for d in range(20)] + [(2, d, 3, 1.0, 7, 8, 9) for d in range(0, 20, 3)]
    days = spark.createDataFrame(rows, "aid long, request_day long, imp long, bid double, advertiser long, good_id long, good_type long")
    changed = days.withColumn("imp", F.when(F.col("request_day") == 14, 9999).otherwise(F.col("imp")))
    columns = [*backtest.OWN, *[f"{g}_imp" for g in backtest.GROUPS]]
    of = lambda df: {(r.aid, r.request_day): tuple(r[c] for c in columns) for r in backtest.features_before(df).collect()}
    before, after = of(days), of(changed)
    assert {k for k in before if before[k] != after[k]} == {k for k in before if k[1] >= 16}
    assert before[1, 5][:3] == (13, 5.0, 2) and before[2, 0][0] is None


def test_features_of_a_split_read_few_files(spark, small_dir, monkeypatch):
    scans, write = {}, model.cut_lineage

    def counted(df, purpose="stage"):
        scans[purpose] = max(scans.get(purpose, 0), df._jdf.queryExecution().executedPlan().toString().count("FileScan"))
        return write(df, purpose)

    monkeypatch.setattr(model, "cut_lineage", counted)
    rows = model.holdout_rows(spark, small_dir)
    train, score = model.split_features(spark, small_dir, inputs.HOLDOUT_LAST_DAY, rows, ["aid", "variant", "bid"])
    assert len(scans) > 5 and max(scans.values()) <= 10, scans
    for table in (train, score):
        filled = table.where(F.col("targeting_age").isNotNull() & F.col("periods_on").isNotNull())
        assert filled.count() > 0 and filled.where(F.size("periods_on") != 48).count() == 0
        assert filled.where(F.aggregate("periods_on", F.lit(0), lambda a, x: a + x) != F.col("periods_cont")).count() == 0
