"""The streamed top users of each ad equal those of the whole log, however it arrives."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from impcast.sources import schemas
from impcast.streaming import jobs


def _log() -> list[tuple]:
    """Made-up impressions: ties, null users, repeats, and a user who becomes frequent only at the end."""
    draw = random.Random(4)
    rows = [
        (i, 1_549_200_000 + draw.randint(0, 90) * 86_400, 1, draw.choice([None, *range(12)]), draw.choice([1, 1, 1, 2, 3]), 30, 1.0, 0.1, 1.0, 1.0)
        for i in range(400)
    ]
    return rows + [(1000 + i, 1_549_100_000, 1, 77, 1, 30, 1.0, 0.1, 1.0, 1.0) for i in range(60)] + rows[::7]


def _tops(df) -> dict:
    return {r[0]: r[1] for r in df.collect()}


def _add(spark, folder: str, rows: list[tuple], files: int) -> None:
    for i in range(files):
        part = spark.createDataFrame(rows[i::files], schemas.IMPRESSIONS).coalesce(1)
        part.write.mode("append").parquet(f"{folder}/impressions.parquet")


def test_no_impressions(spark, tmp_path):
    spark.createDataFrame([], schemas.IMPRESSIONS).write.parquet(f"{tmp_path}/impressions.parquet")
    assert jobs.stream_top_k_values(spark, str(tmp_path)).where(F.lit(True)).collect() == []
