"""Declared schemas of the five raw ad tables, as stored."""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S = T.LongType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


IMPRESSIONS = _schema(
    ("id", L), ("request_timestamp", L), ("position", L), ("uid", L), ("aid", L),
    ("imp_ad_size", L), ("bid", D), ("pctr", D), ("quality_ecpm", D), ("totalEcpm", D),
)

AD_STATIC = _schema(
    ("aid", L), ("create_timestamp", S), ("advertiser", S), ("good_id", S),
    ("good_type", S), ("ad_type_id", S), ("ad_size", S),
)

USER_PROFILES = _schema(
    ("uid", L), ("age", L), ("gender", L), ("area", S), ("status", S), ("education", L),
    ("consuptionAbility", L), ("os", L), ("work", S), ("connectionType", L), ("behavior", S),
)

AD_OPERATIONS = _schema(
    ("aid", L), ("op_time", S), ("op_type", S), ("field", L), ("value", S), ("seq", L),
)

AD_REQUESTS = _schema(
    ("id", L), ("aid", L), ("create_timestamp", L), ("ad_size", L), ("ad_type_id", L),
    ("good_type", L), ("good_id", L), ("advertiser", L), ("delivery_periods", S),
    ("crowd_direction", S), ("bid", D),
)

RAW_TABLES = {
    "impressions": IMPRESSIONS,
    "ad_static": AD_STATIC,
    "user_profiles": USER_PROFILES,
    "ad_operations": AD_OPERATIONS,
    "ad_requests": AD_REQUESTS,
}
