"""Jobs that derive model features from samples, requests and the log.

Each job returns a keyed table that joins to sample rows: parsed targeting and
schedules, top-k lists, history values, target statistics, group counts and
log profiles.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impcast.operators import folds, groups, history, target_stats, topk
from impcast.operators.settings_features import schedule_table, targeting_table
from impcast.functions.parsing import TARGETING_KEYS
from impcast.plans import inputs
from impcast.plans.samples import (
    ASSIGN_FOLDS_SQL, BUILD_IMPRESSION_LOG_SQL, BUILD_TRAINING_SAMPLES_SQL, LOG_SQL, STATIC_SQL,
)
from impcast.runtime import cut_lineage, scratch_path

log = logging.getLogger(__name__)


def _report(spark: SparkSession, df: DataFrame, purpose: str) -> None:
    """Write a small report table of rejected inputs under the checkpoint root."""
    path = scratch_path(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    log.info("%s written to %s", purpose, path)


def targeting_features(spark: SparkSession, root: str) -> DataFrame:
    """Ten token lists per distinct targeting text of training samples and
    requests; unparseable texts are reported with the rows that use them."""
    train = inputs.training_samples(spark, root).select("aid", "request_day", F.lit(None).cast("long").alias("id"),
                                                         "crowd_direction")
    reqs = inputs.requests(spark, root).select("aid", F.lit(None).cast("long").alias("request_day"), "id",
                                               "crowd_direction")
    users = train.unionByName(reqs)
    parsed, invalid = targeting_table(users)
    _report(spark, users.join(invalid, "crowd_direction", "left_semi"), "invalid_targeting")
    return parsed


def schedule_features(spark: SparkSession, root: str) -> DataFrame:
    """48 half-hour flags per distinct (schedule, weekday) of training samples
    (their own weekday) and requests (the forecast day's weekday)."""
    train = inputs.training_samples(spark, root).select("delivery_periods", "wday")
    reqs = inputs.requests(spark, root).select("delivery_periods", F.lit(inputs.REQUEST_WDAY).alias("wday"))
    flags, invalid = schedule_table(train.unionByName(reqs))
    _report(spark, invalid, "invalid_schedules")
    return flags


# The eleven top-k lists of the forecaster: (key, value, k).
TOP_K_LISTS = [
    ("aid", "uid", 20),
    ("good_id", "advertiser", 100),
    ("good_id", "request_day", 100),
    ("good_id", "position", 100),
    ("good_id", "period_id", 100),
    ("good_id", "wday", 100),
    ("advertiser", "good_id", 100),
    ("advertiser", "request_day", 100),
    ("advertiser", "position", 100),
    ("advertiser", "period_id", 100),
    ("advertiser", "wday", 100),
]


def top_k_values(spark: SparkSession, root: str, f1: str = "aid", f2: str = "uid", k: int = 20) -> DataFrame:
    """The ``k`` most frequent ``f2`` values per ``f1`` over the whole log."""
    out = "top_uids" if (f1, f2) == ("aid", "uid") else f"{f1}_{f2}s"
    static_keys = {"good_id", "advertiser"}
    log_rows = inputs.log_with_static_keys(spark, root) if {f1, f2} & static_keys else inputs.impressions(spark, root)
    return topk.top_k_values(log_rows, f1, f2, k, out)


def top_k_lists(spark: SparkSession, root: str, last_day: int | None = None) -> DataFrame:
    """All eleven top-k lists of the forecaster in long form
    ``(list_name, key_value, top_values)``, from one narrow copy of the log.

    The log (with product and advertiser keys) is deduplicated and written once;
    each list then scans only that copy, instead of the raw log eleven times.
    """
    cols = ["id", "request_timestamp", "aid", "uid", "good_id", "advertiser", "request_day", "position",
            "period_id", "wday"]
    log_rows = cut_lineage(inputs.log_with_static_keys(spark, root, last_day).select(*cols), "top_k_log")
    parts = []
    for f1, f2, k in TOP_K_LISTS:
        name = f"{f1}_{f2}s"
        lists = topk.top_k_values(log_rows, f1, f2, k, "top_values")
        parts.append(lists.select(F.lit(name).alias("list_name"), F.col(f1).cast("long").alias("key_value"),
                                  "top_values"))
    return groups.union_all(parts)


def approx_top_k_values(spark: SparkSession, root: str, f1: str = "good_id", f2: str = "position",
                        k: int = 100) -> DataFrame:
    """Sketch-based most frequent ``f2`` values per ``f1``."""
    out = "top_positions" if (f1, f2) == ("good_id", "position") else f"{f1}_{f2}s"
    return topk.approx_top_k_values(inputs.log_with_static_keys(spark, root), f1, f2, k, out)


def _history_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, dict]:
    log_rows = inputs.measure_log(spark, root)
    return history.daily_means(log_rows), history.log_medians(log_rows)


def history_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each training sample's ad measures on the ad's latest earlier log day."""
    daily, medians = _history_inputs(spark, root)
    # Written first, so that no task sorts samples for their settings and for their history at once.
    rows = cut_lineage(inputs.training_samples(spark, root).select("aid", "request_day"), "samples")
    return history.history_as_of(rows, daily, medians)


def history_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each request's ad measures on the ad's latest log day."""
    daily, medians = _history_inputs(spark, root)
    reqs = inputs.requests(spark, root).select("id", "aid")
    return history.attach_history_latest(reqs, history.history_latest(daily, medians), medians)


def training_folds(spark: SparkSession, root: str, seed: int = 2019, salt: str = "folds") -> DataFrame:
    rows = inputs.training_samples(spark, root)
    return folds.assign_folds(rows, ["aid", "request_day"], 5, seed, salt)


def oof_target_stats(spark: SparkSession, root: str, seed: int = 2019) -> DataFrame:
    """Out-of-fold statistics of ``imp`` per ad, product and advertiser."""
    # Read by three statistics and three joins, so it is materialised once.
    rows = cut_lineage(training_folds(spark, root, seed)
                       .select("aid", "request_day", "fold", "good_id", "advertiser", "imp"), "folds")
    out = rows
    for key in target_stats.TARGET_KEYS:
        stats = target_stats.oof_target_stats(rows, key)
        out = target_stats.attach_oof_target_stats(out, stats, key)
    return out.drop("good_id", "advertiser", "imp")


def full_target_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of ``imp`` over all training samples per ad, product and
    advertiser, attached to each request."""
    train = cut_lineage(inputs.training_samples(spark, root).select("aid", "good_id", "advertiser", "imp"), "samples")
    out = inputs.requests(spark, root).select("id", "aid", "good_id", "advertiser")
    for key in target_stats.TARGET_KEYS:
        out = target_stats.attach_full_target_stats(out, target_stats.full_target_stats(train, key), key)
    return out.drop("aid", "good_id", "advertiser")


def approx_target_medians(spark: SparkSession, root: str) -> DataFrame:
    """Approximate per-product and per-advertiser median ``imp`` for requests."""
    train = inputs.training_samples(spark, root)
    out = inputs.requests(spark, root).select("id", "good_id", "advertiser")
    for key in ("good_id", "advertiser"):
        med = target_stats.approx_target_medians(train, key)
        name = f"{key}_imp_median"
        out = out.join(med, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(-1.0)))
    return out.select("id", "good_id_imp_median", "advertiser_imp_median")


# Size and value-count features: key -> values counted per key.
GROUP_SIZE_KEYS = ["good_id", "advertiser", "good_type", "aid"]
GROUP_COUNT_VALUES = {
    "good_id": ["advertiser", "aid", "ad_size", "ad_type_id"],
    "advertiser": ["good_id", "aid", "ad_size", "ad_type_id", "good_type"],
}


def group_feature_table(train: DataFrame, score: DataFrame, keys: list[str] = GROUP_SIZE_KEYS) -> DataFrame:
    """Long ``(feature, key_value, value)`` of the group sizes and counts over
    the training rows plus the distinct configurations of the rows to score."""
    parts = []
    for key in keys:
        values = GROUP_COUNT_VALUES.get(key, [])
        parts.append(groups.group_counts(train, key, values))
        parts.append(groups.group_counts(score.select(key).distinct(), key, []))
        for f in values:
            parts.append(groups.group_counts(score.select(key, f).distinct(), key, [f], size=False))
    return groups.union_all(parts).groupBy("feature", "key_value").agg(F.sum("value").cast("long").alias("value"))


GROUP_FEATURE_COLUMNS = [f"{k}_size" for k in GROUP_SIZE_KEYS] + [
    f"{k}_{f}_count" for k, fs in GROUP_COUNT_VALUES.items() for f in fs
]


def attach_top_k_lists(rows: DataFrame, lists: DataFrame) -> DataFrame:
    """One array column per top-k list, joined by the list's key; keys absent
    from the log get ``['-1']``."""
    out = rows
    for f1, f2, _ in TOP_K_LISTS:
        name = f"{f1}_{f2}s"
        one = lists.where(F.col("list_name") == name).select(F.col("key_value").alias(f1),
                                                              F.col("top_values").alias(name))
        out = topk.attach_top_k(out, one, f1, name)
    return out


def attach_group_features(rows: DataFrame, table: DataFrame, keys: list[str] = GROUP_SIZE_KEYS) -> DataFrame:
    """Join every group feature to ``rows`` by its key (pivoted once per key)."""
    out = rows
    for key in keys:
        names = [c for c in GROUP_FEATURE_COLUMNS if c.startswith(f"{key}_")]
        wide = table.where(F.col("feature").isin(names)).groupBy(F.col("key_value").alias(key)) \
            .pivot("feature", names).agg(F.first("value"))
        out = out.join(wide, key, "left")
    return out


def group_features(spark: SparkSession, root: str) -> DataFrame:
    """``(feature, key_value, value)`` of the forecaster's group sizes and counts.

    The population is every training sample plus the distinct request
    configurations, so bid variants of one configuration count once.
    """
    return group_feature_table(cut_lineage(inputs.training_samples(spark, root), "samples"), inputs.requests(spark, root))


def log_group_features(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, distinct users, bid mean and maximum and active days per ad, product and advertiser."""
    return groups.log_group_features(inputs.log_with_static_keys(spark, root), ["aid", "good_id", "advertiser"])


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct users reached per ad, product and advertiser."""
    return groups.approx_distinct_users(inputs.log_with_static_keys(spark, root), ["aid", "good_id", "advertiser"])


def group_statistics(spark: SparkSession, root: str) -> DataFrame:
    """All twelve group statistics of daily impressions per advertiser."""
    rows = inputs.training_samples(spark, root)
    return groups.group_statistics(rows, ["advertiser"], "imp")


# --- reference SQL (DuckDB) -----------------------------------------------------


_TARGETING_VALID = (
    "crowd_direction = 'all' OR list_bool_and(list_transform(string_split(crowd_direction, '|'), "
    "lambda p: regexp_matches(p, '^(age|gender|area|status|education|consuptionAbility|os|work|connectionType"
    "|behavior|device):')))"
)


def _targeting_column(key: str) -> str:
    names = "'os', 'device'" if key == "os" else f"'{key}'"
    last = f"list_filter(string_split(crowd_direction, '|'), lambda p: split_part(p, ':', 1) IN ({names}))[-1]"
    return (
        f"CASE WHEN crowd_direction = 'all' OR {last} IS NULL THEN ['all'] "
        f"ELSE string_split(substr({last}, strpos({last}, ':') + 1), ',') END AS {key}"
    )


TARGETING_FEATURES_SQL = f"""
WITH t AS ({BUILD_TRAINING_SAMPLES_SQL}),
texts AS (SELECT crowd_direction FROM t UNION SELECT crowd_direction FROM ad_requests)
SELECT crowd_direction, {', '.join(_targeting_column(k) for k in TARGETING_KEYS)}
FROM texts WHERE crowd_direction IS NOT NULL AND ({_TARGETING_VALID})
"""

SCHEDULE_FEATURES_SQL = f"""
WITH t AS ({BUILD_TRAINING_SAMPLES_SQL}),
pairs AS (SELECT delivery_periods, wday FROM t UNION SELECT delivery_periods, 3 FROM ad_requests),
m AS (SELECT delivery_periods, wday,
             try_cast(string_split(delivery_periods, ',')[wday + 1] AS BIGINT) AS mask
      FROM pairs WHERE regexp_full_match(delivery_periods, '-?[0-9]+(,-?[0-9]+){{6}}'))
SELECT delivery_periods, CAST(wday AS INTEGER) AS wday,
       list_transform(range(48), lambda i: CAST((mask >> i) & 1 AS INTEGER)) AS periods_on,
       CAST(bit_count(mask) AS INTEGER) AS periods_cont
FROM m WHERE mask >= 0 AND mask < 281474976710656
"""

TOP_K_VALUES_SQL = f"""
WITH log AS ({LOG_SQL}),
c AS (SELECT aid, tok, request_timestamp, id,
             count(*) OVER (PARTITION BY aid, tok) AS n,
             row_number() OVER (PARTITION BY aid, tok ORDER BY request_timestamp, id) AS r
      FROM (SELECT coalesce(aid, -1) AS aid, coalesce(CAST(uid AS VARCHAR), '-1') AS tok, request_timestamp, id
            FROM log)),
rk AS (SELECT aid, tok, row_number() OVER (PARTITION BY aid ORDER BY n DESC, request_timestamp, id) AS rn
       FROM c WHERE r = 1)
SELECT aid, list(tok ORDER BY rn) AS top_uids FROM rk WHERE rn <= 20 GROUP BY aid
"""

_MEASURES = ["imp", "bid", "pctr", "quality_ecpm", "totalEcpm"]

_HISTORY_BASE = f"""
log AS ({BUILD_IMPRESSION_LOG_SQL}),
daily AS (SELECT aid, request_day, {', '.join(f'avg({m}) AS {m}' for m in _MEASURES)} FROM log GROUP BY aid, request_day),
med AS (SELECT {', '.join(f'quantile_cont({m}, 0.5) AS {m}' for m in _MEASURES)} FROM log)
"""

HISTORY_AS_OF_SQL = f"""
WITH {_HISTORY_BASE},
t AS ({BUILD_TRAINING_SAMPLES_SQL}),
prev AS (SELECT k.aid, k.request_day, max(d.request_day) AS pd
         FROM (SELECT DISTINCT aid, request_day FROM t) k
         LEFT JOIN daily d ON d.aid = k.aid AND d.request_day < k.request_day
         GROUP BY k.aid, k.request_day)
SELECT prev.aid, prev.request_day,
  {', '.join(f'CASE WHEN prev.pd IS NULL THEN med.{m} ELSE d.{m} END AS history_aid_{m}' for m in _MEASURES)}
FROM prev LEFT JOIN daily d ON d.aid = prev.aid AND d.request_day = prev.pd CROSS JOIN med
"""

HISTORY_LATEST_SQL = f"""
WITH {_HISTORY_BASE},
last AS (SELECT aid, max(request_day) AS pd FROM daily GROUP BY aid),
r AS (SELECT id, coalesce(aid, -1) AS aid FROM ad_requests)
SELECT r.id, r.aid,
  {', '.join(f'CASE WHEN last.pd IS NULL THEN med.{m} ELSE d.{m} END AS history_aid_{m}' for m in _MEASURES)}
FROM r LEFT JOIN last ON last.aid = r.aid
LEFT JOIN daily d ON d.aid = last.aid AND d.request_day = last.pd CROSS JOIN med
"""

_TARGET_KEYS = ["aid", "good_id", "advertiser"]
_STAT_SQL = {
    "mean": "avg(o.imp)", "median": "quantile_cont(o.imp, 0.5)", "std": "stddev_pop(o.imp)",
    "min": "CAST(min(o.imp) AS DOUBLE)", "max": "CAST(max(o.imp) AS DOUBLE)",
}


def _oof_block(key: str) -> str:
    stats = ", ".join(f"coalesce({e}, -1) AS {key}_imp_{s}" for s, e in _STAT_SQL.items())
    return f"""{key}_s AS (SELECT r.aid, r.request_day, {stats}
      FROM tf r LEFT JOIN tf o ON o.{key} = r.{key} AND o.fold <> r.fold GROUP BY r.aid, r.request_day)"""


OOF_TARGET_STATS_SQL = f"""
WITH t AS ({BUILD_TRAINING_SAMPLES_SQL}), f AS ({ASSIGN_FOLDS_SQL}),
tf AS (SELECT t.aid, t.request_day, f.fold, t.good_id, t.advertiser, t.imp FROM t JOIN f USING (aid, request_day)),
{', '.join(_oof_block(k) for k in _TARGET_KEYS)}
SELECT tf.aid, tf.request_day, tf.fold,
  {', '.join(f'{k}_s.{k}_imp_{s}' for k in _TARGET_KEYS for s in _STAT_SQL)}
FROM tf {' '.join(f'JOIN {k}_s USING (aid, request_day)' for k in _TARGET_KEYS)}
"""


def _full_block(key: str) -> str:
    stats = ", ".join(f"coalesce({e}, -1) AS {key}_imp_{s}" for s, e in _STAT_SQL.items())
    return f"""{key}_s AS (SELECT r.id, {stats} FROM r LEFT JOIN t o ON o.{key} = r.{key} GROUP BY r.id)"""


FULL_TARGET_STATS_SQL = f"""
WITH t AS ({BUILD_TRAINING_SAMPLES_SQL}),
r AS (SELECT id, coalesce(aid, -1) AS aid, coalesce(good_id, -1) AS good_id, coalesce(advertiser, -1) AS advertiser
      FROM ad_requests),
{', '.join(_full_block(k) for k in _TARGET_KEYS)}
SELECT r.id, {', '.join(f'{k}_s.{k}_imp_{s}' for k in _TARGET_KEYS for s in _STAT_SQL)}
FROM r {' '.join(f'JOIN {k}_s USING (id)' for k in _TARGET_KEYS)}
"""


def _group_features_sql() -> str:
    parts = []
    for key in GROUP_SIZE_KEYS:
        parts.append(f"SELECT '{key}_size' AS feature, {key} AS key_value, count(*) AS value FROM t "
                     f"WHERE {key} IS NOT NULL GROUP BY {key}")
        parts.append(f"SELECT '{key}_size', {key}, 1 FROM (SELECT DISTINCT {key} FROM r)")
        for f in GROUP_COUNT_VALUES.get(key, []):
            parts.append(f"SELECT '{key}_{f}_count', {key}, count({f}) FROM t WHERE {key} IS NOT NULL GROUP BY {key}")
            parts.append(f"SELECT '{key}_{f}_count', {key}, count({f}) FROM (SELECT DISTINCT {key}, {f} FROM r) "
                         f"GROUP BY {key}")
    body = "\n  UNION ALL ".join(parts)
    return f"""
WITH t AS ({BUILD_TRAINING_SAMPLES_SQL}),
r AS (SELECT coalesce(aid, -1) AS aid, coalesce(good_id, -1) AS good_id, coalesce(advertiser, -1) AS advertiser,
             coalesce(good_type, -1) AS good_type, coalesce(ad_type_id, -1) AS ad_type_id,
             coalesce(ad_size, -1) AS ad_size FROM ad_requests)
SELECT feature, CAST(key_value AS BIGINT) AS key_value, CAST(sum(value) AS BIGINT) AS value FROM (
  {body}
) GROUP BY feature, key_value
"""


GROUP_FEATURES_SQL = _group_features_sql()

LOG_GROUP_FEATURES_SQL = f"""
WITH log AS ({LOG_SQL}), st AS ({STATIC_SQL}),
l AS (SELECT log.*, coalesce(st.good_id, -1) AS good_id, coalesce(st.advertiser, -1) AS advertiser
      FROM log LEFT JOIN st ON st.aid = log.aid)
{' UNION ALL '.join(
    f"SELECT '{k}' AS group_column, {k} AS key_value, count(*) AS log_size, count(DISTINCT uid) AS log_uid_unique, "
    f"avg(bid) AS log_bid_mean, max(bid) AS log_bid_max, count(DISTINCT request_day) AS log_days FROM l GROUP BY {k}"
    for k in _TARGET_KEYS)}
"""

GROUP_STATISTICS_SQL = f"""
WITH t AS ({BUILD_TRAINING_SAMPLES_SQL}),
freq AS (SELECT advertiser, imp, count(*) AS c FROM t WHERE imp IS NOT NULL GROUP BY advertiser, imp),
fs AS (SELECT advertiser, avg(c) AS unique_mean, var_pop(c) AS unique_var FROM freq GROUP BY advertiser)
SELECT t.advertiser, count(*) AS size, count(imp) AS count, avg(imp) AS mean, count(DISTINCT imp) AS "unique",
       CAST(max(imp) AS DOUBLE) AS max, CAST(min(imp) AS DOUBLE) AS min, CAST(coalesce(sum(imp), 0) AS DOUBLE) AS sum,
       stddev_samp(imp) AS std, quantile_cont(imp, 0.5) AS median,
       CASE WHEN count(imp) < 3 THEN NULL WHEN var_pop(imp) = 0 THEN 0 ELSE skewness(imp) END AS skew,
       any_value(fs.unique_mean) AS unique_mean, any_value(fs.unique_var) AS unique_var
FROM t LEFT JOIN fs ON fs.advertiser IS NOT DISTINCT FROM t.advertiser
GROUP BY t.advertiser
"""
