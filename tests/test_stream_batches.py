"""Small files share a micro-batch, and results don't depend on how the files are dealt into batches."""

from __future__ import annotations

import pytest

from impcast.sources import schemas
from impcast.streaming import jobs

# Made-up impressions (id, day, ad, bid): one comes twice, one a day late.
SEEN = [(1, 17970, 5, 10.0), (2, 17970, 5, 20.0), (3, 17971, 5, 10.0), (2, 17970, 5, 20.0), (4, 17970, 6, 10.0)]
LOG = [(i, day * 86400 + i, 1, 7, aid, 30, bid, 0.1, 1.0, 2.0) for i, day, aid, bid in SEEN]
EDITS = [(5, "0", "2", 3, "all", 1), (5, "20190212100000", "1", 4, "P", 2), (5, "20190213100000", "1", 3, "age:1", 3), (6, "0", "2", 3, "all", 4)]


@pytest.mark.parametrize("job, table, rows", [
    (jobs.stream_ad_day_counts, "impressions", LOG), (jobs.stream_impression_log, "impressions", LOG),
    (jobs.stream_latest_settings, "ad_operations", EDITS), (jobs.stream_top_k_values, "impressions", LOG),
])
def test_small_files_share_a_batch(spark, tmp_path, job, table, rows):
    for row in rows:
        spark.createDataFrame([row], schemas.RAW_TABLES[table]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
    found = []
    for name, files in (("one", None), ("many", 1)):
        result = job(spark, str(tmp_path), out=f"{tmp_path}/{name}", checkpoint=f"{tmp_path}/{name}-checkpoint", files_per_trigger=files)
        found.append(sorted(map(tuple, result.collect())))
    assert found[0] == found[1] and found[0]
    assert [r[0] for r in spark.read.parquet(f"{tmp_path}/one").select("batch_id").distinct().collect()] == [0]
