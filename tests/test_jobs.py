"""Jobs without a reference SQL statement, checked by their laws on the sample
tables: exact round trips, brute-force versions, or quality against a
constant forecast."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from impcast.plans import encoding, features, inputs, model, staging
from impcast.streaming import jobs as streams


@pytest.fixture(scope="module")
def root(small_dir):
    return small_dir


def test_stage_rerun_replaces_output(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="staged-")
    first = sorted(map(tuple, staging.stage_raw_inputs(spark, odd_dir, out).collect()))
    second = sorted(map(tuple, staging.stage_raw_inputs(spark, odd_dir, out).collect()))
    assert first == second
    assert spark.read.parquet(f"{out}/impressions").count() == dict((r[0], r[4]) for r in first)["impressions"]
    rejects = spark.read.parquet(f"{out}/rejects")
    assert set(rejects.columns) == {"table_name", "row", "reason"}


def test_stream_restart_does_not_double_count(spark, odd_dir):
    out, ckpt = tempfile.mkdtemp(prefix="sink-"), tempfile.mkdtemp(prefix="ckpt-")
    first = sorted(map(tuple, streams.stream_ad_day_counts(spark, odd_dir, out, ckpt).collect()))
    again = sorted(map(tuple, streams.stream_ad_day_counts(spark, odd_dir, out, ckpt).collect()))
    assert first == again


def test_quantile_normalize_matches_brute_force(spark, root):
    population = encoding.history_population(spark, root).toPandas()
    got = encoding.quantile_normalize(spark, root).toPandas().set_index(["source", "id"]).sort_index()
    approx = encoding.quantile_normalize_approx(spark, root).toPandas().set_index(["source", "id"]).sort_index()
    pop = population.set_index(["source", "id"]).sort_index()
    for c in encoding.NORMALISED_COLUMNS:
        v = pop[c].to_numpy()
        m = min(1000, len(v))
        refs = np.linspace(0, 1, m)
        q = np.percentile(v, refs * 100)
        want = 0.5 * (np.interp(v, q, refs) - np.interp(-v, -q[::-1], -refs[::-1]))
        want = np.where(v <= q[0], 0.0, np.where(v >= q[-1], 1.0, want))
        assert np.allclose(got[c].to_numpy(), want, atol=1e-9)
        a = approx[c].to_numpy()
        assert np.all(np.abs(a - want) <= 0.01) and a.min() >= 0 and a.max() <= 1
        order = np.argsort(v, kind="stable")
        assert np.all(np.diff(a[order]) >= -1e-12)


def test_hash_categoricals_is_stable(spark, root):
    a = sorted(map(tuple, encoding.hash_categoricals(spark, root).collect()))
    b = sorted(map(tuple, encoding.hash_categoricals(spark, root).repartition(5).collect()))
    assert a == b
    assert all(len(r[2]) == 8 and all(0 <= x < 5_000_000 for x in r[2]) for r in a)


def test_approx_target_medians_rank_tolerance(spark, root):
    train = inputs.training_samples(spark, root).toPandas()
    got = features.approx_target_medians(spark, root).toPandas()
    reqs = inputs.requests(spark, root).toPandas().merge(got, on="id")
    for key in ("good_id", "advertiser"):
        for _, r in reqs.iterrows():
            group = np.sort(train.loc[train[key] == r[key], "imp"].to_numpy())
            value = r[f"{key}_imp_median"]
            if len(group) == 0:
                assert value == -1
                continue
            assert value in group
            lo, hi = np.searchsorted(group, value, "left"), np.searchsorted(group, value, "right") - 1
            mid = (len(group) - 1) / 2
            assert lo - 0.01 * len(group) - 1 <= mid <= hi + 0.01 * len(group) + 1


def test_build_model_features_rows(spark, root):
    table = model.build_model_features(spark, root)
    counts = {r.row_kind: r["count"] for r in table.groupBy("row_kind").count().collect()}
    assert counts["train"] == inputs.training_samples(spark, root).count()
    assert counts["request"] == inputs.requests(spark, root).count()
    assert counts["holdout"] == inputs.holdout_samples(spark, root).count()


def test_fit_regressor_beats_constant_median(spark, root):
    fitted = model.fit_regressor(spark, root, model_path=tempfile.mkdtemp(prefix="model-")).toPandas()
    assert np.isfinite(fitted["fitted"]).all()
    y = fitted["label_scaled"].to_numpy()
    assert np.mean(np.abs(fitted["fitted"] - y)) < np.mean(np.abs(np.median(y) - y))
    again = model.fit_regressor(spark, root, model_path=tempfile.mkdtemp(prefix="model-")).toPandas()
    key = ["aid", "request_day"]
    merged = fitted.merge(again, on=key, suffixes=("", "_again"))
    assert len(merged) == len(fitted) and np.allclose(merged["fitted"], merged["fitted_again"])


def _smape(y, p):
    return float(np.mean(np.abs(y - p) / ((y + p) / 2 + 1e-15)))


def test_holdout_model_beats_constant_median(spark, data_root):
    root = f"{data_root}/sf0.01"
    out = model.train_holdout_model(spark, root, out=tempfile.mkdtemp(prefix="holdout-")).toPandas()
    gold = out[out["gold"]]
    median = float(np.median(inputs.training_samples(spark, root, inputs.HOLDOUT_LAST_DAY).toPandas()["imp"]))
    assert np.isfinite(out["nn_preds"]).all()
    assert _smape(gold["imp"].to_numpy(), gold["forecast"].to_numpy()) <= _smape(gold["imp"].to_numpy(), median)


def test_bagged_forecast_resumes(spark, root, monkeypatch):
    out = tempfile.mkdtemp(prefix="bag-")
    # A made-up earlier run stopped between the two feature tables and within one model.
    for part in ("features/train", "models/r0_f0/final", "holdout/predictions"):
        spark.range(1).write.parquet(f"{out}/{part}")
    first = sorted(map(tuple, model.bagged_forecast(spark, root, out=out).collect()))
    with monkeypatch.context() as patched:
        for name in ("train_holdout_model", "split_features", "_fit_log_model"):
            patched.setattr(model, name, None)  # finished stages are not run again
        again = sorted(map(tuple, model.bagged_forecast(spark, root, out=out).collect()))
    assert first == again
    assert len(first) == inputs.requests(spark, root).count()
    assert all(math.isfinite(r[3]) for r in first)
    oof = spark.read.option("header", True).csv(f"{out}/oof_csv")
    assert oof.count() == inputs.training_samples(spark, root).count()


def test_top_k_lists_agree_with_single_lists(spark, root):
    lists = features.top_k_lists(spark, root)
    names = {r.list_name for r in lists.select("list_name").distinct().collect()}
    assert names == {f"{a}_{b}s" for a, b, _ in features.TOP_K_LISTS}
    for f1, f2, k in [("aid", "uid", 20), ("good_id", "position", 100)]:
        single = {r[0]: r[1] for r in features.top_k_values(spark, root, f1, f2, k).collect()}
        got = {r.key_value: r.top_values for r in lists.where(F.col("list_name") == f"{f1}_{f2}s").collect()}
        assert got == single


def test_stream_counts_late_and_repeated_rows(spark):
    # Made-up impressions arriving in two files: the second brings a row one
    # day late and a repeat of an id from the first.
    import os
    import time

    import pyarrow as pa
    import pyarrow.parquet as pq

    from impcast.sources import schemas

    root = tempfile.mkdtemp(prefix="stream-src-")
    folder = os.path.join(root, "impressions.parquet")
    day = 17970 * 86400
    first = [(1, day + 100, 1, 7, 5, 1, 10.0, 0.1, 1.0, 2.0), (2, day + 200, 1, 8, 5, 1, 20.0, None, 1.0, 2.0),
             (3, day + 86400 + 50, 1, 7, 5, 1, 10.0, 0.1, 1.0, 2.0)]
    second = [(4, day + 300, 2, 9, 5, 1, 10.0, 0.2, 1.0, 2.0), (2, day + 200, 1, 8, 5, 1, 20.0, None, 1.0, 2.0)]
    os.makedirs(folder)
    arrow_schema = pa.schema([(f.name, pa.int64() if f.dataType.simpleString() == "bigint" else pa.float64())
                              for f in schemas.IMPRESSIONS.fields])
    for i, rows in enumerate([first, second]):
        table = pa.Table.from_pylist([dict(zip(arrow_schema.names, r)) for r in rows], schema=arrow_schema)
        pq.write_table(table, os.path.join(folder, f"part-{i}.parquet"))
        time.sleep(1.1)
    out, ckpt = tempfile.mkdtemp(prefix="sink-"), tempfile.mkdtemp(prefix="ckpt-")
    got = {(r.aid, r.request_day): r for r in streams.stream_ad_day_counts(spark, root, out, ckpt).collect()}
    d0 = got[(5, 17970)]
    assert (d0.imp, d0.bid, d0.bid_unique, d0.first_ts, d0.last_ts) == (3, 40.0 / 3, 2, day + 100, day + 300)
    assert got[(5, 17971)].imp == 1
    log = {r.id: r for r in streams.stream_impression_log(spark, root, tempfile.mkdtemp(prefix="log-"),
                                                          tempfile.mkdtemp(prefix="ckpt-")).collect()}
    assert sorted(log) == [1, 2, 3, 4] and log[4].request_day == 17970
