"""Labelled training samples, holdout samples and made-up bids.

A training sample is one ad-day of the log: its impression count ``imp`` is the
label, its mean bid and first impression describe it, and the settings in force
at the end of the previous day describe how the ad was targeted. The holdout
set takes single-bid ads seen on the holdout day that were not edited that day
and adds made-up bids, so forecasts can be checked for rising with bid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impcast.functions.calendar import weekday_of_day
from impcast.functions.hashing import seeded_hash
from impcast.operators.log import ad_day_rollup
from impcast.operators.settings import latest_settings, settings_as_of
from impcast.operators.joins import join_dimension
from impcast.runtime import cut_lineage

FINAL_LAST_DAY = 17974
HOLDOUT_LAST_DAY = 17972
HOLDOUT_DAY = 17974
MAX_IMP = 3000
MAX_BID = 1000.0
N_VARIANTS = 10

STATIC_COLUMNS = ["create_timestamp", "advertiser", "good_id", "good_type", "ad_type_id", "ad_size"]

SAMPLE_COLUMNS = [
    "aid", "request_day", "imp", "bid", "bid_unique", "id", "position", "imp_ad_size",
    "pctr", "quality_ecpm", "totalEcpm", "wday", "crowd_direction", "delivery_periods",
    *STATIC_COLUMNS,
]


def training_samples(
    log: DataFrame,
    settings: DataFrame,
    static: DataFrame,
    last_day: int = FINAL_LAST_DAY,
    max_imp: int = MAX_IMP,
    max_bid: float = MAX_BID,
) -> DataFrame:
    """One labelled row per ``(aid, request_day)`` of the log up to ``last_day``.

    ``log`` is deduplicated with ``request_day``; ``settings`` comes from
    :func:`impcast.operators.settings.setting_periods`; ``static`` from the ad
    attribute reader. Rows without both settings, with ``imp > max_imp`` or with
    mean ``bid > max_bid`` are dropped.
    """
    days = ad_day_rollup(log.where(F.col("request_day") <= last_day)).withColumnRenamed("first_id", "id")
    days = days.withColumn("wday", weekday_of_day(F.col("request_day")))
    with_settings = settings_as_of(days, settings).where(
        F.col("crowd_direction").isNotNull()
        & F.col("delivery_periods").isNotNull()
        & (F.col("imp") <= max_imp)
        & (F.col("bid") <= max_bid)
    )
    return join_dimension(with_settings, static.select("aid", *STATIC_COLUMNS), "aid").select(*SAMPLE_COLUMNS)


def holdout_day_ads(log: DataFrame, ops: DataFrame, day: int = HOLDOUT_DAY) -> DataFrame:
    """Every ad seen on ``day`` with ``imp``, ``n_bids``, the day's bid and the
    ``known``/``edited``/``eligible`` flags of holdout selection.

    ``ops`` holds readable edit lines with their own ``op_day`` (no first-line rule).
    """
    seen = log.where(F.col("request_day") == day).groupBy("aid").agg(
        F.count(F.lit(1)).alias("imp"),
        F.count_distinct("bid").alias("n_bids"),
        F.min("bid").alias("bid"),
    )
    flags = ops.groupBy("aid").agg(
        F.lit(True).alias("known"),
        F.max((F.col("op_day") == day).cast("int")).cast("boolean").alias("edited"),
    )
    out = seen.join(flags, "aid", "left").select(
        "aid", "imp", "n_bids", "bid",
        F.coalesce("known", F.lit(False)).alias("known"),
        F.coalesce("edited", F.lit(False)).alias("edited"),
    )
    return out.withColumn("eligible", F.col("known") & ~F.col("edited") & (F.col("n_bids") == 1))


def counterfactual_bids(gold: DataFrame, seed: int = 2019, n_variants: int = N_VARIANTS) -> DataFrame:
    """Made-up bids per ad: ``n_variants`` integers drawn uniformly, with
    replacement, from ``0..2b`` except ``b``, for ads whose bid ``b`` is a positive
    integer. ``gold`` has ``aid`` and ``bid``; the draw is a seeded hash of the ad
    and the variant number, so it is reproducible."""
    b = F.col("gold_bid")
    eligible = gold.select("aid", F.col("bid").alias("gold_bid")).where(
        (b > 0) & (b == F.floor(b))
    )
    rows = eligible.select(
        "aid", "gold_bid",
        F.explode(F.sequence(F.lit(1), F.lit(n_variants))).alias("variant"),
    )
    two_b = (F.col("gold_bid") * 2).cast("long")
    u = F.pmod(seeded_hash(seed, "variant_bid", "aid", "variant"), two_b)
    return rows.select(
        "aid", F.col("variant").cast("int").alias("variant"), "gold_bid",
        F.when(u >= F.col("gold_bid").cast("long"), u + 1).otherwise(u).cast("double").alias("bid"),
    )


HOLDOUT_COLUMNS = [
    "aid", "variant", "gold", "bid", "imp", "crowd_direction", "delivery_periods", *STATIC_COLUMNS,
]


def holdout_samples(
    log: DataFrame,
    ops: DataFrame,
    settings: DataFrame,
    static: DataFrame,
    day: int = HOLDOUT_DAY,
    seed: int = 2019,
    n_variants: int = N_VARIANTS,
) -> DataFrame:
    """The real row (``variant`` 0, ``gold`` true) and made-up bids of each
    eligible holdout ad, with its latest settings (even past ``day``) and static
    attributes. Ads with a missing setting are dropped."""
    ads = holdout_day_ads(log, ops, day).where("eligible")
    latest = latest_settings(settings).drop("as_of_day")
    ads = ads.join(latest, "aid").where(
        F.col("crowd_direction").isNotNull() & F.col("delivery_periods").isNotNull()
    )
    # Read three times below, so that one task would hold the settings texts three times over.
    ads = cut_lineage(ads, "holdout-ads")
    gold = ads.select("aid", F.lit(0).alias("variant"), F.lit(True).alias("gold"), "bid")
    variants = counterfactual_bids(ads.select("aid", "bid"), seed, n_variants).select(
        "aid", "variant", F.lit(False).alias("gold"), "bid"
    )
    rows = gold.unionByName(variants).join(
        ads.select("aid", "imp", "crowd_direction", "delivery_periods"), "aid"
    )
    return join_dimension(rows, static.select("aid", *STATIC_COLUMNS), "aid").select(*HOLDOUT_COLUMNS)
