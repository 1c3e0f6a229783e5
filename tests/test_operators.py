"""Worked cases and properties of the operators, on small rows built here.

The rows are made up for the tests; odd rows (nulls, ties, repeats, values on
boundaries) are included on purpose.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from impcast.functions import parsing as P
from impcast.functions.calendar import calendar_columns
from impcast.functions.quantiles import exact_quantiles, median_of_counts
from impcast.operators import  settings
from impcast.operators.samples import counterfactual_bids
from impcast.operators.settings_features import schedule_table, targeting_table


def test_calendar_example(spark):
    df = spark.createDataFrame([(1553013000,)], "request_timestamp long")
    cal = calendar_columns("request_timestamp")
    r = df.select(*[c.alias(n) for n, c in cal.items()]).first()
    assert (r.request_day, r.wday, r.period_id) == (17974, 1, 33)


def test_op_day_rules(spark):
    df = spark.createDataFrame(
        [("0",), ("20190230123456",), ("20190319000000",), ("NaN",), ("2019031",), ("",), ("20191301000000",),
         ("20190230abcdef",)],
        "op_time string",
    )
    days = [r[0] for r in df.select(P.op_day("op_time")).collect()]
    assert days == [0, 17956, 17974, None, None, None, None, None]


def test_lenient_int(spark):
    df = spark.createDataFrame([(" 12 ",), ("12.0",), ("12,7",), ("",), (None,), ("-3",)], "t string")
    assert [r[0] for r in df.select(P.lenient_int("t")).collect()] == [12, -1, -1, -1, -1, -3]


def test_size_tokens(spark):
    df = spark.createDataFrame([("30,64.0",), (None,)], "t string")
    assert [r[0] for r in df.select(P.size_tokens("t")).collect()] == [["30", "64"], ["-1"]]


def test_targeting_example(spark):
    df = spark.createDataFrame([("os:1|age:3|device:2,5",), ("all",), ("foo:1",), ("age",)], "crowd_direction string")
    parsed, invalid = targeting_table(df)
    rows = {r.crowd_direction: r for r in parsed.collect()}
    r = rows["os:1|age:3|device:2,5"]
    assert r.age == ["3"] and r.os == ["2", "5"] and r.gender == ["all"]
    assert all(rows["all"][k] == ["all"] for k in P.TARGETING_KEYS)
    assert sorted(x[0] for x in invalid.collect()) == ["age", "foo:1"]


def test_schedule_example(spark):
    mask = 140737488355333
    text = ",".join([str(mask)] * 6 + [str(1 << 48)])
    df = spark.createDataFrame([(text, 0), (text, 6), ("1,2", 0)], "delivery_periods string, wday int")
    flags, invalid = schedule_table(df)
    r = flags.first()
    assert [i for i, b in enumerate(r.periods_on) if b] == [0, 2, 47] and r.periods_cont == 3
    assert sorted((x.wday, x.delivery_periods) for x in invalid.collect()) == [(0, "1,2"), (6, text)]


def test_daily_settings_example(spark):
    ops = spark.createDataFrame(
        [(1, 1, 5, 3, "all"), (1, 2, 5, 4, "P"), (1, 3, 12, 3, "age:1"), (1, 4, 12, 3, "age:1")],
        "aid long, seq long, op_day long, field long, value string",
    )
    table = settings.daily_settings(ops, 10, 14)
    got = {r.request_day: (r.crowd_direction, r.delivery_periods) for r in table.collect()}
    assert set(got) == {0, 5, 10, 11, 12, 13, 14}
    samples = spark.createDataFrame([(1, 12), (1, 13)], "aid long, request_day long")
    asof = {r.request_day: (r.crowd_direction, r.delivery_periods)
            for r in settings.settings_as_of(samples, table).collect()}
    assert asof == {12: ("all", "P"), 13: ("age:1", "P")}


def test_settings_have_one_row_a_change(spark):
    ops = spark.createDataFrame(
        [(1, 1, 5, 3, "all"), (1, 2, 5, 4, "P"), (1, 3, 12, 3, "age:1"), (1, 4, 20, 4, "Q"), (2, 5, 9, 4, "R")],
        "aid long, seq long, op_day long, field long, value string",
    )
    periods = settings.setting_periods(ops, 10, 14)
    assert {tuple(r) for r in periods.collect()} == {
        (1, 0, 0, "all", None), (1, 5, 5, "all", "P"), (1, 10, 11, "all", "P"), (1, 12, 14, "age:1", "P"), (1, 20, 20, "age:1", "Q"),
        (2, 0, 0, None, "R"), (2, 10, 14, None, "R"),
    }
    days = spark.createDataFrame([(a, d) for a in (1, 2, 3) for d in range(25)], "aid long, request_day long")
    by_both = [settings.settings_as_of(days, s).orderBy("aid", "request_day").collect() for s in (periods, settings.by_day(periods))]
    assert by_both[0] == by_both[1] and len(by_both[0]) == 75
    for cutoff in (None, 13, 3):
        by_both = [settings.latest_settings(s, cutoff).orderBy("aid").collect() for s in (periods, settings.by_day(periods))]
        assert by_both[0] == by_both[1]


def test_counterfactual_bids_laws(spark):
    gold = spark.createDataFrame([(i, float(b)) for i, b in enumerate([1, 7, 0, 2.5, -3, 40] * 20)],
                                 "aid long, bid double")
    bids = counterfactual_bids(gold, seed=7).collect()
    assert {r.aid % 6 for r in bids} == {0, 1, 5}
    for r in bids:
        assert r.bid != r.gold_bid and 0 <= r.bid <= 2 * r.gold_bid and r.bid == int(r.bid)
    assert {r.bid for r in bids if r.gold_bid == 1} <= {0.0, 2.0}
    again = counterfactual_bids(gold, seed=7).collect()
    assert sorted(map(tuple, bids)) == sorted(map(tuple, again))


def test_median_of_counts_is_weighted(spark):
    days = spark.createDataFrame([(1,), (1,), (4,)], "imp long")
    assert median_of_counts(days, "imp") == 4.0
    assert median_of_counts(spark.createDataFrame([], "imp long"), "imp") is None


def test_distributed_rank_search_matches_numpy(spark, monkeypatch):
    from impcast.functions import quantiles

    monkeypatch.setattr(quantiles, "FREQUENCY_LIMIT", 50)
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.integers(0, 400, size=3000).astype(float), np.full(2000, 7.0)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = quantiles.exact_quantiles(df, "x", probs)
    assert np.allclose(got, np.percentile(values, np.array(probs) * 100))


def test_approx_knots_within_rank_tolerance(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=5000)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    from impcast.functions.quantiles import approx_knots

    knots = approx_knots(df, ["x"], 100, 10_000)["x"]
    sorted_v = np.sort(values)
    for j, k in enumerate(knots):
        rank = np.searchsorted(sorted_v, k)
        assert abs(rank - j / 99 * (len(values) - 1)) <= 0.001 * len(values) + 1
