"""The saved forecaster: its accuracy, and forecasts of requests as a stream."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from impcast.plans import  serving
from impcast.streaming import jobs
from impcast.streaming.jobs import stream_request_forecasts


def test_requests_are_forecast_alone_and_once(spark, small_dir, tmp_path, monkeypatch):
    """Requests with copies under other ids and made-up rows of unknown ads, in small files and then more of them."""
    requests = spark.read.parquet(f"{small_dir}/ad_requests.parquet")
    odd = requests.limit(3).withColumns({
        "id": F.col("id") + 10**9, "aid": F.lit(-7).cast("long"), "good_id": F.lit(None).cast("long"),
        "crowd_direction": F.lit("no such key"), "delivery_periods": F.lit("?"),
    })
    copies = requests.withColumn("id", F.col("id") + 10**10)
    folder, paths = tmp_path / "in", [str(tmp_path / x) for x in ("forecaster", "out", "checkpoint")]
    serving.save_forecaster(spark, small_dir, paths[0])
    monkeypatch.setattr(jobs.serving, "save_forecaster", None)  # It must not be trained again.
    table = f"{folder}/ad_requests.parquet"
    requests.repartition(3).write.parquet(table)
    first = {r.id: r.nn_preds for r in stream_request_forecasts(spark, str(folder), *paths).collect()}
    copies.union(odd).write.mode("append").parquet(table)
    found = stream_request_forecasts(spark, str(folder), *paths).collect()
    assert len(found) == 2 * requests.count() + odd.count() and all(math.isfinite(r.nn_preds) for r in found)
    forecasts = {r.id: r.nn_preds for r in found}
    assert all(forecasts[i] == x == forecasts[i + 10**10] for i, x in first.items())
    written = spark.read.parquet(paths[1])
    assert written.count() == len(found)
