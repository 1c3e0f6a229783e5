"""Plans and settings that keep time, memory and traffic in step with the data."""

from __future__ import annotations

import pytest
from impcast.plans import inputs, model
from impcast.runtime import cut_lineage
from impcast.sources import readers


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_impressions_are_looked_for_after_the_shuffle(spark, small_dir):
    steps = plan(readers.read_impressions(spark, small_dir))
    assert steps.count("Exchange") == 1
    assert "HashAggregate" not in steps.split("Exchange")[1]


def test_a_larger_log_is_searched_for_repeats_by_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(readers, "ROWS_TOGETHER", 100)
    log = readers.read_impressions(spark, small_dir)
    rows = log.count()
    assert log.rdd.getNumPartitions() >= rows // 100 > 8


def test_targeting_text_is_taken_apart_twice_at_most(spark, small_dir):
    rows = cut_lineage(inputs.training_samples(spark, small_dir))
    # Once to see whether it can be read, and once for all ten lists.
    assert plan(model.settings_columns(rows)).count("split(crowd_direction") <= 2 * 2
