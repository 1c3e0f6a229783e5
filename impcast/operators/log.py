"""Impression-log roll-ups: the enriched log and per ad-day aggregates.

Skew note: one ad (or one ad-day) may hold a large share of all impressions.
Every aggregate here is partial-aggregation friendly, so a hot key costs one
pre-aggregated row per input partition in the shuffle rather than all its rows.
Per-impression ad-day totals are joined back instead of computed with a window,
because adaptive execution can split a skewed join partition but not a skewed
window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impcast.sources.readers import enrich_impressions

FIRST_IMPRESSION_COLUMNS = ["position", "imp_ad_size", "pctr", "quality_ecpm", "totalEcpm"]


def ad_day_counts(log: DataFrame) -> DataFrame:
    """``(aid, request_day, imp)``: distinct impressions per ad-day of a deduplicated log."""
    return log.groupBy("aid", "request_day").agg(F.count(F.lit(1)).alias("imp"))


def impression_log(imps: DataFrame, tz: str = "UTC") -> DataFrame:
    """Deduplicated impressions with calendar fields and each row's ad-day total ``imp``."""
    log = enrich_impressions(imps, tz)
    return log.join(ad_day_counts(log), ["aid", "request_day"], "left").select(
        *imps.columns, "request_day", "wday", "hour", "minute", "period_id", "imp"
    )


def ad_day_rollup(log: DataFrame, extra_first: list[str] | None = None) -> DataFrame:
    """One row per ``(aid, request_day)`` of a deduplicated log with ``request_day``.

    ``imp`` counts impressions, ``bid`` is their mean bid, ``bid_unique`` the number
    of distinct bids, and ``first_id`` plus :data:`FIRST_IMPRESSION_COLUMNS` come
    from the day's first impression (least ``request_timestamp``, then least ``id``).

    Two-level aggregation: first by ``(aid, request_day, bid)``, then by ad-day.
    Both levels combine partially before shuffling, and the distinct bid count
    needs no separate pass.
    """
    carried = FIRST_IMPRESSION_COLUMNS + list(extra_first or [])
    first = F.struct(
        F.col("request_timestamp").alias("ts"), F.col("id").alias("first_id"),
        *[F.col(c) for c in carried],
    )
    per_bid = log.groupBy("aid", "request_day", "bid").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(first).alias("first"),
    )
    daily = per_bid.groupBy("aid", "request_day").agg(
        F.sum("n").alias("imp"),
        (F.sum(F.col("bid") * F.col("n")) / F.sum(F.when(F.col("bid").isNotNull(), F.col("n")))).alias("bid"),
        F.count("bid").alias("bid_unique"),
        F.min("first").alias("first"),
    )
    return daily.select(
        "aid", "request_day", "imp", "bid", "bid_unique",
        F.col("first.first_id").alias("first_id"),
        *[F.col(f"first.{c}").alias(c) for c in carried],
    )
