"""Joining fact rows to keyed dimensions.

Dimension joins leave the strategy to Spark: the planner broadcasts a side
only when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``,
and adaptive execution re-checks that choice with the sizes measured at run
time (``spark.sql.adaptive.autoBroadcastJoinThreshold``) and splits skewed
partitions of a sort-merge join. So every broadcast is size-checked, a large
dimension falls back to a shuffle join, and no extra job is spent counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_dimension(facts: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Join a fact table to a keyed dimension (one row per key)."""
    return facts.join(dim, on, how)
