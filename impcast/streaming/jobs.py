"""Structured Streaming versions of the log, ad-day and settings jobs.

Each job reads its raw table as a file stream, keeps its state in the
streaming checkpoint, and writes every micro-batch idempotently: a batch
writes only its own folder (``batch_id=N``) with overwrite, so a batch that
is replayed after a restart replaces its earlier output instead of adding to
it. Readers of the sink tables take, per key, the row of the latest batch.

Late and repeated rows: impressions may arrive up to two days late and twice.
A watermark of two days on the event time bounds the state: duplicate ids
are dropped while their event time is within the watermark, and per-day
aggregates are kept until their day is two days behind the newest event.

The jobs run with ``availableNow`` triggers, which process everything that
has arrived and stop; a scheduler (or a continuous trigger) runs them again.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impcast.functions import parsing as P
from impcast.functions.calendar import calendar_columns
from impcast.plans import inputs, serving
from impcast.plans.samples import LOG_SQL, OPS_SQL
from impcast.runtime import checkpoint_root
from impcast.sources import schemas
from impcast.sources.readers import FLOAT_MEASURES, clean_ad_requests, table_path

LATENESS = "2 days"

#: Bytes of the files that one micro-batch takes. Each batch updates all partitions of the
#: state, so many small ones cost far more than their rows; one of everything would hold
#: all ids in the state before the watermark can drop any.
BATCH_SIZE = 1 << 30


def _stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The table as a file stream; the glob accepts a single file or a folder of parts.

    A micro-batch takes files up to :data:`BATCH_SIZE`, or ``files_per_trigger`` of them.
    """
    stream = spark.readStream.schema(schemas.RAW_TABLES[name])
    if files_per_trigger is None:
        stream = stream.option("maxBytesPerTrigger", BATCH_SIZE)
    else:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(table_path(root, name) + "*")


def _paths(spark: SparkSession, name: str, root: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Sink table and stream checkpoint; by default one pair per job and input
    folder, so a rerun on the same input resumes from its own checkpoint."""
    tag = hashlib.md5(root.rstrip("/").encode()).hexdigest()[:12]
    base = f"{checkpoint_root(spark)}/streams/{name}-{tag}"
    return (out or f"{base}/table").rstrip("/"), (checkpoint or f"{base}/checkpoint").rstrip("/")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def deduplicated_impressions(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Impressions once per id (while within the watermark), NaN measures as
    null, with the event time ``event_ts``."""
    cleaned = stream.select(
        *[c for c in stream.columns if c not in FLOAT_MEASURES],
        *[P.nan_to_null(c).alias(c) for c in FLOAT_MEASURES],
    ).select(*schemas.IMPRESSIONS.fieldNames())
    return (
        cleaned.withColumn("event_ts", F.timestamp_seconds("request_timestamp"))
        .withWatermark("event_ts", lateness)
        .dropDuplicatesWithinWatermark(["id"])
    )


def _read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The sink table, or an empty table of its schema when no batch has
    written yet (an empty input)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))


def _write_batch(path: str, partition_by: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, "batch_id").parquet(path))
    return write


LOG_COLUMNS = schemas.IMPRESSIONS.fieldNames() + ["request_day", "wday", "hour", "minute", "period_id"]


def stream_impression_log(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                          lateness: str = LATENESS, files_per_trigger: int | None = None) -> DataFrame:
    """Append deduplicated, calendar-enriched impressions to a table
    partitioned by ``request_day``; returns the table after the stream stops."""
    out, checkpoint = _paths(spark, "impression_log", root, out, checkpoint)
    dedup = deduplicated_impressions(_stream(spark, root, "impressions", files_per_trigger), lateness)
    cal = calendar_columns("request_timestamp", "UTC")
    enriched = dedup.select(*schemas.IMPRESSIONS.fieldNames(), *[c.alias(n) for n, c in cal.items()])
    query = (enriched.writeStream.foreachBatch(_write_batch(out, ["request_day"]))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)
    return read_impression_log(spark, out, enriched.schema)


def read_impression_log(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The streamed log; a repeated id (only possible across the watermark) is kept once."""
    t = _read_sink(spark, path, schema) if schema is not None else spark.read.parquet(path)
    return t.dropDuplicates(["id"]).select(*LOG_COLUMNS)


def stream_ad_day_counts(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                         lateness: str = LATENESS, files_per_trigger: int | None = None) -> DataFrame:
    """Per ``(aid, day, bid)`` running counts, bid sums and first/last times,
    upserted per micro-batch; the ad-day view rolls them up.

    Distinct counts are not available in streaming aggregations, so the state
    is kept per bid value: ``imp`` is the sum of the counts, ``bid_unique`` the
    number of bid values and ``bid`` the count-weighted mean.
    """
    out, checkpoint = _paths(spark, "ad_day_counts", root, out, checkpoint)
    dedup = deduplicated_impressions(_stream(spark, root, "impressions", files_per_trigger), lateness)
    per_bid = dedup.groupBy(F.window("event_ts", "1 day").alias("day"), "aid", "bid").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("request_timestamp").alias("first_ts"),
        F.max("request_timestamp").alias("last_ts"),
    ).select(
        "aid", F.floor(F.unix_seconds(F.col("day.start")) / 86400).cast("long").alias("request_day"),
        "bid", "n", "first_ts", "last_ts",
    )
    query = (per_bid.writeStream.outputMode("update").foreachBatch(_write_batch(out, []))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)
    return read_ad_day_counts(spark, out, per_bid.schema)


def _latest_rows(t: DataFrame, keys: list[str]) -> DataFrame:
    cols = [c for c in t.columns if c not in keys and c != "batch_id"]
    latest = t.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def read_ad_day_counts(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Ad-day totals from the per-bid sink rows of the latest batch per key."""
    t = _read_sink(spark, path, schema) if schema is not None else spark.read.parquet(path)
    per_bid = _latest_rows(t, ["aid", "request_day", "bid"])
    return per_bid.groupBy("aid", "request_day").agg(
        F.sum("n").alias("imp"),
        (F.sum(F.col("bid") * F.col("n")) / F.sum(F.when(F.col("bid").isNotNull(), F.col("n")))).alias("bid"),
        F.count("bid").alias("bid_unique"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def stream_request_forecasts(spark: SparkSession, root: str, forecaster: str | None = None, out: str | None = None,
                             checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Forecast ad requests as they arrive, with a forecaster that was saved once.

    ``forecaster`` is the folder it was saved in; one is trained there if it holds
    none. Each request is forecast from its own row and the saved tables alone.
    """
    out, checkpoint = _paths(spark, "request_forecasts", root, out, checkpoint)
    path = forecaster or f"{out}-forecaster"
    if not serving.is_saved(spark, path):
        serving.save_forecaster(spark, root, path)
    saved = serving.load_forecaster(spark, path)
    requests = clean_ad_requests(_stream(spark, root, "ad_requests", files_per_trigger)).withColumn("wday", F.lit(inputs.REQUEST_WDAY))
    write = _write_batch(out, [])

    def forecast(batch: DataFrame, batch_id: int) -> None:
        write(saved.forecast(batch).select("id", "aid", "bid", "nn_preds"), batch_id)

    query = requests.writeStream.foreachBatch(forecast).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(query)
    schema = T.StructType([*requests.select("id", "aid", "bid").schema.fields, T.StructField("nn_preds", T.DoubleType())])
    return _read_sink(spark, out, schema).drop("batch_id").dropDuplicates(["id"])


#: Every so many batches, a top-k table is written whole, and readers start from there.
WHOLE_EVERY = 20


def _current_top(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The users on top of each ad, from the latest batch (before ``before``) that touched it."""
    table = _read_sink(spark, path, schema)
    if before is None:
        before = (table.agg(F.max("batch_id")).first()[0] or 0) + 1
    whole = (before - 1) // WHOLE_EVERY * WHOLE_EVERY
    table = table.where((F.col("batch_id") >= whole) & (F.col("batch_id") < before))
    latest = table.groupBy(F.col("aid").alias("ad")).agg(F.max("batch_id").alias("latest"))
    return table.join(latest, (F.col("aid") == F.col("ad")) & (F.col("batch_id") == F.col("latest"))).drop("ad", "latest")


def stream_top_k_values(spark: SparkSession, root: str, k: int = 20, out: str | None = None,
                        checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Each ad's ``k`` most frequent users, current after every micro-batch.

    Stream state remembers the ids seen and counts each user's impressions of
    each ad, however late or often they arrive; it is never dropped and should
    lie in a disk-backed state store. A batch reports the users it counted. As
    counts only grow, the new top of an ad is among these and its old top, so no
    more than that is read and written. An impression that arrives late can only
    improve a user's place among ties as well.
    """
    out, checkpoint = _paths(spark, f"top_{k}_values", root, out, checkpoint)
    seen = _stream(spark, root, "impressions", files_per_trigger).dropDuplicates(["id"])
    counts = seen.groupBy("aid", F.coalesce(F.col("uid"), F.lit(-1)).alias("uid")).agg(
        F.count("*").alias("n"), F.min(F.struct("request_timestamp", "id")).alias("first")
    )
    schema = counts.schema

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("touched", F.lit(True))
        if batch_id:
            old = _current_top(batch.sparkSession, out, schema, batch_id).drop("batch_id")
            rows = rows.unionByName(old.withColumn("touched", F.lit(batch_id % WHOLE_EVERY == 0)))
        # Of a user's old and new counts, the larger one is the new one.
        rows = rows.groupBy("aid", "uid").agg(F.max("n").alias("n"), F.min("first").alias("first"), F.max("touched").alias("touched"))
        by_ad = Window.partitionBy("aid")
        rows = rows.withColumn("rank", F.row_number().over(by_ad.orderBy(F.desc("n"), "first")))
        top = rows.withColumn("touched", F.max("touched").over(by_ad)).where((F.col("rank") <= k) & F.col("touched"))
        # A batch repeated after a stop replaces its own folder, and reads only those before it.
        top.select(schema.names).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    _run(counts.writeStream.outputMode("update").foreachBatch(update)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return read_top_k_values(spark, out, schema)


def read_top_k_values(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """``aid`` and ``top_uids``, the most frequent first, as integer text."""
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("order"), "first", "uid")))
    return _current_top(spark, path, schema).groupBy("aid").agg(
        F.transform(ranked, lambda x: x["uid"].cast("string")).alias("top_uids")
    )


def stream_latest_settings(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                           tz: str = "UTC", files_per_trigger: int | None = None) -> DataFrame:
    """Each ad's current targeting and schedule from the edit log stream,
    upserted per micro-batch; unreadable lines go to a quarantine folder."""
    out, checkpoint = _paths(spark, "latest_settings", root, out, checkpoint)
    quarantine = f"{out}_quarantine"
    ops = _stream(spark, root, "ad_operations", files_per_trigger).withColumn("op_day", P.op_day("op_time", tz))

    def last_value(field: int) -> F.Column:
        return F.max_by(F.when(F.col("field") == field, F.col("value")),
                        F.when(F.col("field") == field, F.col("seq")))

    per_ad = ops.where(F.col("op_day").isNotNull()).groupBy("aid").agg(
        last_value(3).alias("crowd_direction"),
        last_value(4).alias("delivery_periods"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    bad = ops.where(F.col("op_day").isNull()).drop("op_day").withColumn("reason", F.lit("unreadable op_time"))
    q1 = (bad.writeStream.foreachBatch(_write_batch(quarantine, []))
          .option("checkpointLocation", f"{checkpoint}_quarantine").trigger(availableNow=True).start())
    q2 = (per_ad.writeStream.outputMode("update").foreachBatch(_write_batch(out, []))
          .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q1)
    _run(q2)
    return _latest_rows(_read_sink(spark, out, per_ad.schema), ["aid"]).select(
        "aid", "crowd_direction", "delivery_periods", "last_seq", "n_lines"
    )


# --- reference SQL (DuckDB) -----------------------------------------------------

STREAM_IMPRESSION_LOG_SQL = f"""
WITH log AS ({LOG_SQL})
SELECT id, request_timestamp, position, uid, aid, imp_ad_size, bid, pctr, quality_ecpm, totalEcpm, request_day,
       CAST(((request_timestamp // 86400) + 3) % 7 AS INTEGER) AS wday,
       CAST((request_timestamp % 86400) // 3600 AS INTEGER) AS hour,
       CAST((request_timestamp % 3600) // 60 AS INTEGER) AS minute,
       CAST(2 * ((request_timestamp % 86400) // 3600) + ((request_timestamp % 3600) // 60) // 30 AS INTEGER)
         AS period_id
FROM log
"""

STREAM_AD_DAY_COUNTS_SQL = f"""
WITH log AS ({LOG_SQL})
SELECT aid, request_day, count(*) AS imp, avg(bid) AS bid, count(DISTINCT bid) AS bid_unique,
       min(request_timestamp) AS first_ts, max(request_timestamp) AS last_ts
FROM log GROUP BY aid, request_day
"""

STREAM_TOP_K_VALUES_SQL = f"""
WITH log AS ({LOG_SQL}),
counts AS (SELECT aid, coalesce(uid, -1) AS uid, count(*) AS n, min((request_timestamp, id)) AS first FROM log GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY aid ORDER BY n DESC, first) AS rank FROM counts)
SELECT aid, list(CAST(uid AS VARCHAR) ORDER BY rank) AS top_uids FROM ranked WHERE rank <= 20 GROUP BY aid
"""

STREAM_LATEST_SETTINGS_SQL = f"""
WITH ops AS ({OPS_SQL})
SELECT aid, arg_max(value, seq) FILTER (WHERE field = 3) AS crowd_direction,
       arg_max(value, seq) FILTER (WHERE field = 4) AS delivery_periods,
       max(seq) AS last_seq, count(*) AS n_lines
FROM ops GROUP BY aid
"""
