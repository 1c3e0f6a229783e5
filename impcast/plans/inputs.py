"""Shared derivations of the raw input folder used by several jobs.

Every function takes the session and the folder holding the raw tables and
returns a lazy DataFrame; nothing is collected. Jobs compose these, so the
plan Spark optimises always starts at the Parquet scans and keeps their
filter and column pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impcast.operators import samples, settings
from impcast.operators.log import impression_log
from impcast.runtime import cut_lineage
from impcast.sources import readers

FINAL_LAST_DAY = samples.FINAL_LAST_DAY
HOLDOUT_LAST_DAY = samples.HOLDOUT_LAST_DAY
HOLDOUT_DAY = samples.HOLDOUT_DAY
# Requests are forecast for day 17976, a Thursday (weekday 3 with Monday 0).
REQUEST_DAY = 17976
REQUEST_WDAY = 3


def impressions(spark: SparkSession, root: str, tz: str = "UTC", first_day: int | None = None,
                last_day: int | None = None) -> DataFrame:
    """Deduplicated impressions with ``request_day`` and local calendar fields,
    optionally limited to a range of UTC days (pushed down to the scan)."""
    return readers.enrich_impressions(readers.read_impressions(spark, root, first_day, last_day), tz)


def measure_log(spark: SparkSession, root: str, last_day: int | None = None) -> DataFrame:
    """The deduplicated log narrowed to the history measures, materialised once
    in the checkpoint folder.

    Exact medians scan the log several times; reading a narrow deduplicated
    copy avoids repeating the deduplicating shuffle of the raw log each time.
    """
    log = impressions(spark, root, last_day=last_day)
    return cut_lineage(log.select("aid", "request_day", "bid", "pctr", "quality_ecpm", "totalEcpm"))


def enriched_log(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """The impression log with each row's ad-day total ``imp``."""
    return impression_log(readers.read_impressions(spark, root), tz)


def operations(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Readable edit lines with their own ``op_day``."""
    return readers.read_ad_operations(spark, root, tz)


def setting_periods(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """The replayed edit log, one row for each stretch of days with equal settings."""
    return settings.setting_periods(operations(spark, root, tz))


def static(spark: SparkSession, root: str) -> DataFrame:
    return readers.read_ad_static(spark, root)


def requests(spark: SparkSession, root: str) -> DataFrame:
    return readers.read_ad_requests(spark, root)


def training_samples(spark: SparkSession, root: str, last_day: int = FINAL_LAST_DAY, tz: str = "UTC") -> DataFrame:
    return samples.training_samples(
        impressions(spark, root, tz, last_day=last_day), setting_periods(spark, root, tz), static(spark, root), last_day
    )


def holdout_samples(spark: SparkSession, root: str, seed: int = 2019, tz: str = "UTC") -> DataFrame:
    # The replayed edit log is looked up for real rows and made-up bids, so it is written once.
    replayed = cut_lineage(setting_periods(spark, root, tz), "setting-periods")
    return samples.holdout_samples(
        impressions(spark, root, tz, HOLDOUT_DAY, HOLDOUT_DAY), operations(spark, root, tz), replayed,
        static(spark, root), HOLDOUT_DAY, seed,
    )


def log_with_static_keys(spark: SparkSession, root: str, last_day: int | None = None) -> DataFrame:
    """Deduplicated impressions (up to ``last_day`` when given) with ``good_id``
    and ``advertiser`` of their ad (-1 when the ad has no static row)."""
    keys = static(spark, root).select("aid", "good_id", "advertiser")
    log = impressions(spark, root, last_day=last_day)
    joined = log.join(keys, "aid", "left")
    return joined.select(
        *log.columns,
        F.coalesce("good_id", F.lit(-1).cast("long")).alias("good_id"),
        F.coalesce("advertiser", F.lit(-1).cast("long")).alias("advertiser"),
    )
