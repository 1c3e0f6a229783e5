"""Matching of users, ads and bids: laws and worked cases on small made-up tables."""

from __future__ import annotations

import random

import pytest

from impcast.operators import audience, neighbours
from impcast.plans import ads, samples
from impcast.sources import schemas

USERS = [
    (1, 20, 1, "5,6", "2", 1, 1, 1, "3", 1, "9,9,8"), (2, 30, 2, None, "2,4", 1, 1, 2, None, 1, None),
    (3, 20, 2, "6", "1", 1, 1, 1, "3,4", 2, "8"),
]


@pytest.fixture(scope="module")
def users(spark):
    from impcast.sources.readers import clean_user_profiles

    return audience.user_tokens(clean_user_profiles(spark.createDataFrame(USERS, schemas.USER_PROFILES)))


def _accepted(spark, users, *texts):
    conditions = audience.targeting_conditions(spark.createDataFrame([(t,) for t in texts], "crowd_direction string"))
    found = {t: [] for t in texts}
    for r in audience.matching_users(conditions, users).collect():
        found[r.crowd_direction].append(r.uid)
    return [sorted(found[t]) for t in texts]


def test_every_restricted_column_must_fit(spark, users):
    assert _accepted(
        spark, users, "age:20", "age:20|gender:2", "behavior:8,9", "area:-1", "device:1,2", "age:99", "gender:1,2|status:2", "all"
    ) == [[1, 3], [3], [1, 3], [2], [1, 2, 3], [], [1, 2], []]


def test_order_and_repeats_of_tokens_do_not_matter(spark, users):
    assert _accepted(spark, users, "behavior:8,9,9", "behavior:9,8", "behavior:8,8,9,8") == [[1, 3]] * 3


def test_matching_has_no_nested_loops(spark, users):
    conditions = audience.targeting_conditions(spark.createDataFrame([("age:20",)], "crowd_direction string"))
    plan = audience.matching_users(conditions, users)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("seed", [1, 2])
def test_most_similar_equals_brute_force(spark, seed):
    draw = random.Random(seed)
    # Two tokens are in almost every set, so ties and weak neighbours are common.
    sets = [sorted({draw.choice(["x", "y"]), *(f"t{int(draw.paretovariate(0.5)) % 60}" for _ in range(draw.randint(0, 6)))}) for _ in range(260)]
    queries, known = dict(enumerate(sets[:60])), dict(enumerate(sets[60:]))
    wanted = set()
    for q, a in queries.items():
        scored = sorted((-len({*a} & {*b}) / len({*a, *b}), k) for k, b in known.items() if {*a} & {*b})
        wanted |= {(q, k, -s, rank) for rank, (s, k) in enumerate(scored[:5], 1)}
    found = neighbours.most_similar(
        spark.createDataFrame(list(queries.items()), "query long, tokens array<string>"),
        spark.createDataFrame(list(known.items()), "known long, tokens array<string>"), 5,
    )
    assert {tuple(r) for r in found.select("query", "known", "similarity", "rank").collect()} == wanted


def test_most_similar_over_several_blocks(spark, monkeypatch):
    # Every set holds the token x, so each query meets all known sets; only the best of each block may leave it.
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 4)
    monkeypatch.setattr(neighbours, "KNOWN_BLOCK", 50)
    queries = spark.createDataFrame([(q, ["x", f"t{q}"]) for q in range(12)], "query long, tokens array<string>")
    known = spark.createDataFrame([(i, ["x", f"t{i % 100}"]) for i in range(400)], "known long, tokens array<string>")
    found = neighbours.most_similar(queries, known, 5)
    wanted = {(q, i + 1, k, 1.0) for q in range(12) for i, k in enumerate(range(q, 400, 100))}
    wanted |= {(q, 5, int(q == 0), 1 / 3) for q in range(12)}
    assert {tuple(r) for r in found.select("query", "rank", "known", "similarity").collect()} == wanted
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def _write(spark, path, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.RAW_TABLES[name]).write.parquet(f"{path}/{name}.parquet")


def _impression(i, day, aid=7):
    return i, day * 86400 + i, 1, 5, aid, 30, 10.0, 0.1, 1.0, 2.0


def test_bid_changes(spark, tmp_path):
    edits = [
        # aid, op_time, op_type, field, value, seq; day 17939 is 12 February 2019.
        (7, "0", "2", 2, "100", 1), (7, "20190212100000", "1", 2, "200", 2), (7, "20190212100000", "1", 2, "200", 3),
        (7, "20190220100000", "1", 2, "300", 4), (7, "20190220110000", "1", 2, "200", 5),  # restored within the day
        (7, "20190225100000", "1", 2, "NaN", 6), (7, "20190226100000", "1", 2, "50", 7), (7, "20190227100000", "1", 1, "0", 8),
    ]
    log = [_impression(i, d) for i, d in enumerate([17937, 17939, 17940, 17941, 17942, 17943, 17943, 17944])]
    _write(spark, tmp_path, ad_operations=edits, impressions=log + log[:3])
    found = [tuple(r)[:7] for r in ads.bid_change_effect(spark, str(tmp_path)).orderBy("change_day").collect()]
    assert found == [(7, 17939, 100.0, 200.0, 1, 3, True), (7, 17953, 200.0, 50.0, 0, 0, False)]


def test_lasting_log_is_shared_until_the_input_changes(spark, tmp_path):
    _write(spark, tmp_path, impressions=[_impression(1, 17972), _impression(2, 17973), _impression(3, 17970)])
    first = samples.holdout_history_log(spark, str(tmp_path))
    assert sorted(r.id for r in first.collect()) == [1, 3]
    assert samples.holdout_history_log(spark, str(tmp_path)).inputFiles() == first.inputFiles()
    # A row that arrives late still belongs to its own day.
    late = spark.createDataFrame([_impression(4, 17970)], schemas.RAW_TABLES["impressions"])
    late.write.mode("append").parquet(f"{tmp_path}/impressions.parquet")
    again = {r.id: r.imp for r in samples.holdout_history_log(spark, str(tmp_path)).collect()}
    assert again == {1: 1, 3: 2, 4: 2}
    assert samples.holdout_history_log(spark, str(tmp_path), 17971).count() == 2
