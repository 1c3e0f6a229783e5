"""Jobs that turn the raw log and edit log into labelled samples.

Pipeline order: the enriched impression log, the daily settings replayed from
the edit log, the training samples (one per ad-day) and the holdout samples
(one real row and ten made-up bids per eligible ad). The smaller jobs expose
the intermediate tables on their own.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from impcast.operators import folds, samples, settings
from impcast.operators.log import ad_day_rollup as rollup
from impcast.plans import inputs
from impcast.runtime import checkpoint_root, cut_lineage, is_written, scratch_path
from impcast.sources import readers

log = logging.getLogger(__name__)

LOG_COLUMNS = [
    "id", "request_timestamp", "position", "uid", "aid", "imp_ad_size", "bid", "pctr",
    "quality_ecpm", "totalEcpm", "request_day", "wday", "hour", "minute", "period_id", "imp",
]


def _write_log(spark: SparkSession, root: str, tz: str, path: str) -> None:
    """The enriched log by day. Rebalancing gives each day a few files of even
    size, however many tasks the log came from and however uneven the days are."""
    full = inputs.enriched_log(spark, root, tz)
    full.hint("rebalance", "request_day").write.mode("overwrite").partitionBy("request_day").parquet(path)


def build_impression_log(spark: SparkSession, root: str, tz: str = "UTC", out: str | None = None) -> DataFrame:
    """Write the enriched log partitioned by ``request_day`` and return it.

    The holdout split's history (days before 17973) is read from the same
    folder with partition pruning instead of being stored twice; the holdout
    day itself (17974) is kept as its own small table for the holdout samples.
    Overwrites replace earlier runs.
    """
    out = (out or scratch_path(spark, "impression_log")).rstrip("/")
    _write_log(spark, root, tz, f"{out}/full")
    written = spark.read.parquet(f"{out}/full").select(*LOG_COLUMNS)
    written.where(F.col("request_day") == inputs.HOLDOUT_DAY).write.mode("overwrite") \
        .parquet(f"{out}/holdout_day")
    return written


def lasting_log(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """The enriched log of ``root``, written by day once and then shared by all jobs.

    It lies in the checkpoint folder under a name made from the raw log's files
    and their times, so a changed log is written anew and an interrupted write
    is repeated.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(readers.table_path(root, "impressions"))
    state = [tuple(r) for r in files.select("path", "length", "modificationTime").orderBy("path").collect()]
    name = hashlib.md5(repr((tz, state)).encode()).hexdigest()
    path = f"{checkpoint_root(spark)}/logs/{name}"
    if not is_written(spark, path):
        _write_log(spark, root, tz, path)
    return spark.read.parquet(path).select(*LOG_COLUMNS)


def holdout_history_log(spark: SparkSession, root: str, cutoff_day: int = inputs.HOLDOUT_DAY - 1, tz: str = "UTC") -> DataFrame:
    """The log of the days before ``cutoff_day``; other days' files are not read."""
    return lasting_log(spark, root, tz).where(F.col("request_day") < cutoff_day)


def build_daily_settings(spark: SparkSession, root: str, tz: str = "UTC", out: str | None = None) -> DataFrame:
    """Replay the edit log into end-of-day settings, written clustered by ``aid``
    (with unreadable edit lines in a rejects table beside it)."""
    out = (out or scratch_path(spark, "daily_settings")).rstrip("/")
    raw = readers.load_table(spark, root, "ad_operations")
    readers.ad_operation_rejects(raw, tz).write.mode("overwrite").parquet(f"{out}/rejects")
    periods = settings.setting_periods(readers.clean_ad_operations(raw, tz))
    settings.by_day(periods.repartition("aid").sortWithinPartitions("aid", "request_day")) \
        .write.mode("overwrite").parquet(f"{out}/settings")
    return spark.read.parquet(f"{out}/settings")


def build_training_samples(
    spark: SparkSession, root: str, last_day: int = inputs.FINAL_LAST_DAY, tz: str = "UTC", out: str | None = None
) -> DataFrame:
    """Write the training samples of one split and report their row count and
    the means of ``imp`` and ``bid`` (gathered while writing, no extra pass)."""
    out = (out or scratch_path(spark, "training_samples")).rstrip("/")
    table = inputs.training_samples(spark, root, last_day, tz)
    seen = Observation("training_samples")
    observed = table.observe(seen, F.count(F.lit(1)).alias("rows"), F.avg("imp").alias("imp_mean"),
                             F.avg("bid").alias("bid_mean"))
    path = f"{out}/last_day={last_day}"
    observed.write.mode("overwrite").parquet(path)
    log.info("training samples up to day %s: %s", last_day, seen.get)
    return spark.read.parquet(path)


def build_holdout_samples(spark: SparkSession, root: str, seed: int = 2019, tz: str = "UTC",
                          out: str | None = None) -> DataFrame:
    """Write the holdout set (real rows and made-up bids) and return it."""
    out = (out or scratch_path(spark, "holdout_samples")).rstrip("/")
    inputs.holdout_samples(spark, root, seed, tz).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ad_day_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per ad-day impressions, mean and distinct bids and the first impression, before any filter."""
    return rollup(inputs.impressions(spark, root))


def settings_as_of(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Each ad-day of the log with the settings in force at the end of the previous day."""
    days = inputs.impressions(spark, root, tz).select("aid", "request_day").distinct()
    return settings.settings_as_of(days, inputs.setting_periods(spark, root, tz))


def latest_settings(spark: SparkSession, root: str, cutoff_day: int | None = None, tz: str = "UTC") -> DataFrame:
    """Each ad's settings on its latest settings day, optionally no later than ``cutoff_day``."""
    return settings.latest_settings(inputs.setting_periods(spark, root, tz), cutoff_day)


def holdout_eligible_ads(spark: SparkSession, root: str, day: int = inputs.HOLDOUT_DAY, tz: str = "UTC") -> DataFrame:
    """Ads seen on the holdout day with their counts and the flags that decide holdout eligibility."""
    return samples.holdout_day_ads(inputs.impressions(spark, root, tz, day, day), inputs.operations(spark, root, tz), day) \
        .drop("bid")


def counterfactual_bids(spark: SparkSession, root: str, seed: int = 2019) -> DataFrame:
    """Ten made-up integer bids per holdout ad, drawn around its real bid."""
    gold = inputs.holdout_samples(spark, root, seed).where("gold").select("aid", "bid")
    return samples.counterfactual_bids(gold, seed)


UNION_COLUMNS = [
    "source", "aid", "request_day", "id", "bid", "crowd_direction", "delivery_periods",
    "advertiser", "good_id", "good_type", "ad_type_id", "create_timestamp",
]


def union_splits(spark: SparkSession, root: str) -> DataFrame:
    """Training samples and request rows stacked, duplicates kept."""
    train = inputs.training_samples(spark, root).withColumn("source", F.lit("train"))
    reqs = inputs.requests(spark, root).withColumn("source", F.lit("request")) \
        .withColumn("request_day", F.lit(None).cast("long"))
    return train.select(*UNION_COLUMNS).unionByName(reqs.select(*UNION_COLUMNS))


def assign_folds(spark: SparkSession, root: str, seed: int = 2019, salt: str = "folds") -> DataFrame:
    """Five reproducible folds of exact sizes over the final split's training samples."""
    # Ranking reads the rows three times.
    rows = cut_lineage(inputs.training_samples(spark, root).select("aid", "request_day"), "samples")
    return folds.assign_folds(rows, ["aid", "request_day"], 5, seed, salt)


def shuffle_shards(spark: SparkSession, root: str, k: int = 1, seed: int = 2019, out: str | None = None) -> DataFrame:
    """Shuffle the final split's training rows into ``k`` shards, one folder each."""
    rows = cut_lineage(inputs.training_samples(spark, root).select("aid", "request_day"), "samples")
    shards = folds.shuffle_shards(rows, ["aid", "request_day"], k, seed)
    path = out or scratch_path(spark, "shards")
    folds.write_shards(shards, path)
    return spark.read.parquet(path).select("aid", "request_day", F.col("shard").cast("int"), "position")


# --- reference SQL (DuckDB) -----------------------------------------------------

# Impressions once per id with NaN measures as null and the UTC day.
LOG_SQL = """
SELECT id, request_timestamp, position, uid, aid, imp_ad_size,
       CASE WHEN isnan(bid) THEN NULL ELSE bid END AS bid,
       CASE WHEN isnan(pctr) THEN NULL ELSE pctr END AS pctr,
       CASE WHEN isnan(quality_ecpm) THEN NULL ELSE quality_ecpm END AS quality_ecpm,
       CASE WHEN isnan(totalEcpm) THEN NULL ELSE totalEcpm END AS totalEcpm,
       CAST(floor(request_timestamp / 86400) AS BIGINT) AS request_day
FROM (SELECT *, row_number() OVER (PARTITION BY id) AS copy_no FROM impressions) WHERE copy_no = 1
"""

AD_DAY_ROLLUP_SQL = f"""
WITH log AS ({LOG_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY aid, request_day ORDER BY request_timestamp, id) AS k FROM log)
SELECT aid, request_day, count(*) AS imp, avg(bid) AS bid, count(DISTINCT bid) AS bid_unique,
       max(CASE WHEN k = 1 THEN id END) AS first_id,
       max(CASE WHEN k = 1 THEN position END) AS position,
       max(CASE WHEN k = 1 THEN imp_ad_size END) AS imp_ad_size,
       max(CASE WHEN k = 1 THEN pctr END) AS pctr,
       max(CASE WHEN k = 1 THEN quality_ecpm END) AS quality_ecpm,
       max(CASE WHEN k = 1 THEN totalEcpm END) AS totalEcpm
FROM ranked GROUP BY aid, request_day
"""

BUILD_IMPRESSION_LOG_SQL = f"""
WITH log AS ({LOG_SQL})
SELECT id, request_timestamp, position, uid, aid, imp_ad_size, bid, pctr, quality_ecpm, totalEcpm, request_day,
       CAST(((request_timestamp // 86400) + 3) % 7 AS INTEGER) AS wday,
       CAST((request_timestamp % 86400) // 3600 AS INTEGER) AS hour,
       CAST((request_timestamp % 3600) // 60 AS INTEGER) AS minute,
       CAST(2 * ((request_timestamp % 86400) // 3600) + ((request_timestamp % 3600) // 60) // 30 AS INTEGER)
         AS period_id,
       count(*) OVER (PARTITION BY aid, request_day) AS imp
FROM log
"""

HOLDOUT_HISTORY_LOG_SQL = f"SELECT * FROM ({BUILD_IMPRESSION_LOG_SQL}) WHERE request_day < 17973"

# Readable edit lines with their day (UTC), '0' being day 0 and 20190230 read as 1 March.
OPS_SQL = """
SELECT * FROM (
  SELECT seq, aid, op_time, op_type, field, value,
    CASE WHEN op_time = '0' THEN 0
         WHEN regexp_full_match(op_time, '20190230[0-9]{6}') THEN 17956
         WHEN regexp_full_match(op_time, '[0-9]{14}')
           THEN CAST(floor(epoch(try_strptime(op_time, '%Y%m%d%H%M%S')) / 86400) AS BIGINT)
    END AS op_day
  FROM ad_operations) WHERE op_day IS NOT NULL
"""

DAILY_SETTINGS_SQL = f"""
WITH ops AS ({OPS_SQL}),
firsts AS (SELECT aid, min(seq) AS first_seq FROM ops GROUP BY aid),
lines AS (SELECT o.aid, o.seq, o.field, o.value,
                 CASE WHEN o.seq = f.first_seq THEN 0 ELSE o.op_day END AS day
          FROM ops o JOIN firsts f ON o.aid = f.aid),
days AS (SELECT DISTINCT aid, day FROM lines
         UNION SELECT aid, unnest(range(17930, 17975)) AS day FROM firsts)
SELECT d.aid, CAST(d.day AS BIGINT) AS request_day,
  arg_max(l.value, l.day * 100000000 + l.seq) FILTER (WHERE l.field = 3) AS crowd_direction,
  arg_max(l.value, l.day * 100000000 + l.seq) FILTER (WHERE l.field = 4) AS delivery_periods
FROM days d JOIN lines l ON l.aid = d.aid AND l.day <= d.day
GROUP BY d.aid, d.day
"""

SETTINGS_AS_OF_SQL = f"""
WITH log AS ({LOG_SQL}), s AS ({DAILY_SETTINGS_SQL}),
days AS (SELECT DISTINCT aid, request_day FROM log)
SELECT days.aid, days.request_day, s.crowd_direction, s.delivery_periods
FROM days LEFT JOIN s ON s.aid = days.aid AND s.request_day = days.request_day - 1
"""

LATEST_SETTINGS_SQL = f"""
WITH s AS ({DAILY_SETTINGS_SQL})
SELECT aid, max(request_day) AS as_of_day,
       arg_max(crowd_direction, request_day) AS crowd_direction,
       arg_max(delivery_periods, request_day) AS delivery_periods
FROM (SELECT s.*, row_number() OVER (PARTITION BY aid ORDER BY request_day DESC) AS k FROM s)
WHERE k = 1 GROUP BY aid
"""

HOLDOUT_ELIGIBLE_ADS_SQL = f"""
WITH log AS ({LOG_SQL}), ops AS ({OPS_SQL}),
seen AS (SELECT aid, count(*) AS imp, count(DISTINCT bid) AS n_bids FROM log WHERE request_day = 17974 GROUP BY aid),
flags AS (SELECT aid, bool_or(op_day = 17974) AS edited FROM ops GROUP BY aid)
SELECT seen.aid, imp, n_bids, flags.aid IS NOT NULL AS known, coalesce(edited, false) AS edited,
       flags.aid IS NOT NULL AND NOT coalesce(edited, false) AND n_bids = 1 AS eligible
FROM seen LEFT JOIN flags ON seen.aid = flags.aid
"""

STATIC_SQL = """
SELECT aid,
  coalesce(CASE WHEN regexp_full_match(create_timestamp, '\\s*-?[0-9]+\\s*')
           THEN try_cast(regexp_extract(create_timestamp, '-?[0-9]+') AS BIGINT) END, -1) AS create_timestamp,
  coalesce(CASE WHEN regexp_full_match(advertiser, '\\s*-?[0-9]+\\s*')
           THEN try_cast(regexp_extract(advertiser, '-?[0-9]+') AS BIGINT) END, -1) AS advertiser,
  coalesce(CASE WHEN regexp_full_match(good_id, '\\s*-?[0-9]+\\s*')
           THEN try_cast(regexp_extract(good_id, '-?[0-9]+') AS BIGINT) END, -1) AS good_id,
  coalesce(CASE WHEN regexp_full_match(good_type, '\\s*-?[0-9]+\\s*')
           THEN try_cast(regexp_extract(good_type, '-?[0-9]+') AS BIGINT) END, -1) AS good_type,
  coalesce(CASE WHEN regexp_full_match(ad_type_id, '\\s*-?[0-9]+\\s*')
           THEN try_cast(regexp_extract(ad_type_id, '-?[0-9]+') AS BIGINT) END, -1) AS ad_type_id,
  CASE WHEN ad_size IS NULL THEN ['-1']
       ELSE list_transform(string_split(ad_size, ','),
              lambda t: coalesce(CAST(CAST(trunc(try_cast(trim(t) AS DOUBLE)) AS BIGINT) AS VARCHAR), '-1'))
  END AS ad_size
FROM ad_static
"""


def training_samples_sql(last_day: int = inputs.FINAL_LAST_DAY) -> str:
    """Reference SQL of the training samples of the split ending on ``last_day``."""
    return f"""
WITH log AS ({LOG_SQL}), s AS ({DAILY_SETTINGS_SQL}), st AS ({STATIC_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY aid, request_day ORDER BY request_timestamp, id) AS k
           FROM log WHERE request_day <= {last_day}),
days AS (
  SELECT aid, request_day, count(*) AS imp, avg(bid) AS bid, count(DISTINCT bid) AS bid_unique,
         max(CASE WHEN k = 1 THEN id END) AS id,
         max(CASE WHEN k = 1 THEN position END) AS position,
         max(CASE WHEN k = 1 THEN imp_ad_size END) AS imp_ad_size,
         max(CASE WHEN k = 1 THEN pctr END) AS pctr,
         max(CASE WHEN k = 1 THEN quality_ecpm END) AS quality_ecpm,
         max(CASE WHEN k = 1 THEN totalEcpm END) AS totalEcpm
  FROM ranked GROUP BY aid, request_day)
SELECT days.aid, days.request_day, imp, bid, bid_unique, id, position, imp_ad_size, pctr, quality_ecpm, totalEcpm,
       CAST(isodow(make_date(CAST(days.request_day AS INTEGER))) - 1 AS INTEGER) AS wday,
       s.crowd_direction, s.delivery_periods,
       st.create_timestamp, st.advertiser, st.good_id, st.good_type, st.ad_type_id, st.ad_size
FROM days
JOIN s ON s.aid = days.aid AND s.request_day = days.request_day - 1
LEFT JOIN st ON st.aid = days.aid
WHERE s.crowd_direction IS NOT NULL AND s.delivery_periods IS NOT NULL AND imp <= 3000 AND bid <= 1000
"""


BUILD_TRAINING_SAMPLES_SQL = training_samples_sql()

UNION_SPLITS_SQL = f"""
WITH t AS ({BUILD_TRAINING_SAMPLES_SQL})
SELECT 'train' AS source, aid, request_day, id, bid, crowd_direction, delivery_periods, advertiser, good_id,
       good_type, ad_type_id, create_timestamp FROM t
UNION ALL
SELECT 'request', coalesce(aid, -1), CAST(NULL AS BIGINT), id, bid, crowd_direction, delivery_periods,
       coalesce(advertiser, -1), coalesce(good_id, -1), coalesce(good_type, -1), coalesce(ad_type_id, -1),
       coalesce(create_timestamp, -1)
FROM ad_requests
"""

# The seeded hash of the library: first 15 hex digits of md5 over '|'-joined text.
HOLDOUT_SAMPLES_SQL = f"""
WITH log AS ({LOG_SQL}), ops AS ({OPS_SQL}), s AS ({DAILY_SETTINGS_SQL}), st AS ({STATIC_SQL}),
seen AS (SELECT aid, count(*) AS imp, count(DISTINCT bid) AS n_bids, min(bid) AS bid
         FROM log WHERE request_day = 17974 GROUP BY aid),
flags AS (SELECT aid, bool_or(op_day = 17974) AS edited FROM ops GROUP BY aid),
latest AS (SELECT aid, crowd_direction, delivery_periods FROM
           (SELECT s.*, row_number() OVER (PARTITION BY aid ORDER BY request_day DESC) AS k FROM s) WHERE k = 1),
ads AS (SELECT seen.aid, seen.imp, seen.bid, latest.crowd_direction, latest.delivery_periods
        FROM seen JOIN flags ON seen.aid = flags.aid JOIN latest ON latest.aid = seen.aid
        WHERE NOT flags.edited AND seen.n_bids = 1
          AND latest.crowd_direction IS NOT NULL AND latest.delivery_periods IS NOT NULL),
variants AS (
  SELECT aid, v AS variant, bid AS gold_bid,
         CAST(('0x' || substr(md5('2019|variant_bid|' || aid || '|' || v), 1, 15)) AS BIGINT) AS h
  FROM ads, range(1, 11) AS t(v) WHERE bid > 0 AND bid = floor(bid)),
rows AS (
  SELECT aid, 0 AS variant, true AS gold, bid FROM ads
  UNION ALL
  SELECT aid, CAST(variant AS INTEGER), false,
         CAST(CASE WHEN h % CAST(gold_bid * 2 AS BIGINT) >= CAST(gold_bid AS BIGINT)
                   THEN h % CAST(gold_bid * 2 AS BIGINT) + 1 ELSE h % CAST(gold_bid * 2 AS BIGINT) END AS DOUBLE)
  FROM variants)
SELECT rows.aid, CAST(rows.variant AS INTEGER) AS variant, rows.gold, rows.bid, ads.imp,
       ads.crowd_direction, ads.delivery_periods,
       st.create_timestamp, st.advertiser, st.good_id, st.good_type, st.ad_type_id, st.ad_size
FROM rows JOIN ads ON rows.aid = ads.aid LEFT JOIN st ON st.aid = rows.aid
"""

COUNTERFACTUAL_BIDS_SQL = f"""
WITH h AS ({HOLDOUT_SAMPLES_SQL})
SELECT v.aid, v.variant, g.bid AS gold_bid, v.bid
FROM h v JOIN h g ON v.aid = g.aid AND g.gold AND NOT v.gold
"""


def _rank_sql(seed: int, salt: str) -> str:
    return f"""
WITH t AS ({BUILD_TRAINING_SAMPLES_SQL}),
h AS (SELECT aid, request_day,
        CAST(('0x' || substr(md5('{seed}|{salt}|' || aid || '|' || request_day), 1, 15)) AS BIGINT) AS h FROM t)
SELECT aid, request_day, row_number() OVER (ORDER BY h, aid, request_day) - 1 AS rank, count(*) OVER () AS n FROM h
"""


ASSIGN_FOLDS_SQL = f"""
WITH r AS ({_rank_sql(2019, 'folds')})
SELECT aid, request_day, CASE WHEN n < 5 THEN 4 ELSE CAST(least(floor(rank / (n // 5)), 4) AS INTEGER) END AS fold FROM r
"""

SHUFFLE_SHARDS_SQL = f"""
WITH r AS ({_rank_sql(2019, 'shards')})
SELECT aid, request_day, 0 AS shard, rank AS position FROM r
"""
