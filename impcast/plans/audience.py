"""Jobs on who can be reached and who was: available inventory, audience profiles, reach over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from impcast.functions import parsing as P
from impcast.operators import audience
from impcast.plans import inputs
from impcast.plans.samples import LOG_SQL, STATIC_SQL
from impcast.plans.staging import READ_USER_PROFILES_SQL, SCHEDULE_VALID_SQL, TARGETING_VALID_SQL, request_rejects
from impcast.runtime import cut_lineage, scratch_path
from impcast.sources import readers

CONFIGURATION = ["crowd_direction", "delivery_periods", "ad_size"]


def available_inventory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Users and logged impressions within reach of each requested configuration.

    An impression counts for a configuration if its size, its half-hour and its
    user fit. Requests with unreadable targeting or schedule are written to
    ``out``/rejects with the reason.
    """
    out = (out or scratch_path(spark, "available_inventory")).rstrip("/")
    raw = readers.load_table(spark, root, "ad_requests")
    request_rejects(raw).write.mode("overwrite").parquet(f"{out}/rejects")
    readable = P.targeting_is_valid("crowd_direction") & P.schedule_is_valid("delivery_periods")
    wanted = cut_lineage(readers.clean_ad_requests(raw.where(readable)).select(CONFIGURATION).distinct(), "configurations")
    conditions = audience.targeting_conditions(wanted)
    profiles = readers.read_user_profiles(spark, root)

    # Impressions of one user, size and half-hour of the week are alike.
    log = inputs.impressions(spark, root).select(
        "uid", F.col("imp_ad_size").alias("ad_size"), (F.col("wday") * P.SCHEDULE_SLOTS + F.col("period_id")).cast("int").alias("slot")
    )
    supply = cut_lineage(
        log.join(wanted.select("ad_size").distinct(), "ad_size", "left_semi").groupBy(log.columns).agg(F.count("*").alias("n")),
        "supply",
    )
    seen = supply.where(F.col("uid").isNotNull()).groupBy("uid").agg(F.collect_list(F.struct("ad_size", "slot", "n")).alias("seen"))
    users = cut_lineage(audience.user_tokens(profiles).join(seen, "uid", "left"), "users")
    asked = wanted.groupBy("crowd_direction").agg(F.collect_list(F.struct("delivery_periods", "ad_size")).alias("asked"))
    restricted = audience.reach(conditions.join(asked, "crowd_direction"), users)

    # Where nothing is restricted, impressions without a known user count as well.
    anyone = wanted.join(conditions.where(~audience.is_restricted()), "crowd_direction", "left_semi")
    offered = supply.groupBy("ad_size", "slot").agg(F.sum("n").alias("n"))
    wday, period = F.floor(F.col("slot") / P.SCHEDULE_SLOTS), F.col("slot") % P.SCHEDULE_SLOTS
    on = F.getbit(P.schedule_mask("delivery_periods", wday), period) == 1
    anyone = anyone.join(offered, "ad_size", "left").groupBy(CONFIGURATION).agg(
        F.lit(users.count()).alias("matching_users"), F.coalesce(F.sum(F.when(on, F.col("n"))), F.lit(0)).alias("matching_impressions")
    )
    return restricted.unionByName(anyone).select(*CONFIGURATION, "matching_users", "matching_impressions")


def user_profile_features(spark: SparkSession, root: str) -> DataFrame:
    """Share of each ad's viewers by age, gender, operating system and connection type."""
    raw = readers.load_table(spark, root, "impressions")
    viewers = raw.where(F.col("uid").isNotNull()).select("aid", "uid").distinct()
    return audience.audience_shares(viewers, readers.read_user_profiles(spark, root))


REACH_KEYS = ["aid", "good_id", "advertiser"]


def reach_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Users per day, users reached for the first time and in all, and impressions per user reached,
    for each ad, product and advertiser."""
    log = inputs.log_with_static_keys(spark, root).where(F.col("uid").isNotNull())
    # One row per ad, user and day first: the three groupings then share far fewer rows than the log has.
    seen = cut_lineage(log.groupBy(*REACH_KEYS, "uid", "request_day").agg(F.count("*").alias("n")), "user-days")
    keys = F.explode(F.array(*[F.struct(F.lit(k).alias("group_column"), F.col(k).alias("key_value")) for k in REACH_KEYS]))
    users = seen.select(keys.alias("k"), "uid", "request_day", "n").groupBy("k.group_column", "k.key_value", "uid", "request_day").agg(F.sum("n").alias("n"))
    first = F.min("request_day").over(Window.partitionBy("group_column", "key_value", "uid"))
    days = users.withColumn("new", (F.col("request_day") == first).cast("long")).groupBy("group_column", "key_value", "request_day").agg(
        F.count("*").alias("users"), F.sum("new").alias("new_users"), F.sum("n").alias("n")
    )
    so_far = Window.partitionBy("group_column", "key_value").orderBy("request_day")
    return days.withColumn("reach", F.sum("new_users").over(so_far)).withColumn("n", F.sum("n").over(so_far)).select(
        "group_column", "key_value", "request_day", "users", "new_users", "reach", (F.col("n") / F.col("reach")).alias("frequency")
    )


# --- reference SQL (DuckDB) -----------------------------------------------------

_KEYS = P.TARGETING_KEYS


def _wanted_tokens(key: str) -> str:
    """The last list of a targeting text for ``key``, or null where it restricts nothing."""
    names = "os|device" if key == "os" else key
    last = f"list_filter(string_split(crowd_direction, '|'), lambda p: regexp_matches(p, '^({names}):'))[-1]"
    return f"nullif(string_split({last}[strpos({last}, ':') + 1:], ','), ['all'])"


#: Null-safe test whether a user (has_*) fits a targeting text (wants_*).
FITS_SQL = " AND ".join(f"(wants_{k} IS NULL OR coalesce(list_has_any(wants_{k}, has_{k}), false))" for k in _KEYS)
USER_TOKENS_SQL = f"""
SELECT uid, {', '.join(f"[CAST({k} AS VARCHAR)] AS has_{k}" if k in readers.USER_INT_COLUMNS else f"{k} AS has_{k}" for k in _KEYS)}
FROM ({READ_USER_PROFILES_SQL})
"""
WANTED_TOKENS_SQL = ", ".join(f"{_wanted_tokens(k)} AS wants_{k}" for k in _KEYS)

AVAILABLE_INVENTORY_SQL = f"""
WITH log AS ({LOG_SQL}), users AS ({USER_TOKENS_SQL}),
wanted AS (SELECT DISTINCT crowd_direction, delivery_periods, coalesce(ad_size, -1) AS ad_size FROM ad_requests
           WHERE {SCHEDULE_VALID_SQL.format(c='delivery_periods')} AND {TARGETING_VALID_SQL.format(c='crowd_direction')}),
texts AS (SELECT crowd_direction, {WANTED_TOKENS_SQL} FROM (SELECT DISTINCT crowd_direction FROM wanted)),
matches AS (SELECT crowd_direction, uid FROM texts, users WHERE {FITS_SQL}),
open AS (SELECT crowd_direction FROM texts WHERE {' AND '.join(f'wants_{k} IS NULL' for k in _KEYS)}),
slots AS (SELECT id, uid, imp_ad_size, ((request_timestamp // 86400) + 3) % 7 AS wday,
                 (request_timestamp % 86400) // 1800 AS period_id FROM log),
reached AS (
  SELECT w.crowd_direction, w.delivery_periods, w.ad_size, count(*) AS n
  FROM wanted w JOIN slots s ON s.imp_ad_size = w.ad_size
  WHERE (CAST(string_split(w.delivery_periods, ',')[s.wday + 1] AS BIGINT) >> s.period_id) & 1 = 1
    AND (w.crowd_direction IN (FROM open) OR (w.crowd_direction, s.uid) IN (SELECT (crowd_direction, uid) FROM matches WHERE uid IS NOT NULL))
  GROUP BY ALL)
SELECT w.crowd_direction, w.delivery_periods, w.ad_size,
       (SELECT count(*) FROM matches m WHERE m.crowd_direction = w.crowd_direction) AS matching_users,
       coalesce(n, 0) AS matching_impressions
FROM wanted w LEFT JOIN reached r USING (crowd_direction, delivery_periods, ad_size)
"""

USER_PROFILE_FEATURES_SQL = f"""
WITH viewers AS (SELECT DISTINCT aid, uid FROM impressions WHERE uid IS NOT NULL),
codes AS (SELECT uid, any_value(age) AS age, any_value(gender) AS gender, any_value(os) AS os,
                 any_value("connectionType") AS "connectionType" FROM ({READ_USER_PROFILES_SQL}) GROUP BY uid),
v AS (SELECT aid, coalesce(age, -1) AS age, coalesce(gender, -1) AS gender, coalesce(os, -1) AS os,
             coalesce("connectionType", -1) AS "connectionType" FROM viewers LEFT JOIN codes USING (uid)),
long AS (UNPIVOT v ON age, gender, os, "connectionType" INTO NAME attribute VALUE value)
SELECT aid, attribute, value, count(*) AS viewers,
       count(*) / sum(count(*)) OVER (PARTITION BY aid, attribute) AS share
FROM long GROUP BY aid, attribute, value
"""

REACH_BY_DAY_SQL = f"""
WITH log AS ({LOG_SQL}), st AS ({STATIC_SQL}),
rows AS (SELECT log.aid, coalesce(good_id, -1) AS good_id, coalesce(advertiser, -1) AS advertiser, uid, request_day
         FROM log LEFT JOIN st ON log.aid = st.aid WHERE uid IS NOT NULL),
long AS (SELECT 'aid' AS group_column, aid AS key_value, uid, request_day FROM rows
         UNION ALL SELECT 'good_id', good_id, uid, request_day FROM rows
         UNION ALL SELECT 'advertiser', advertiser, uid, request_day FROM rows),
days AS (SELECT DISTINCT group_column, key_value, request_day FROM long)
SELECT d.group_column, d.key_value, d.request_day,
       count(DISTINCT l.uid) FILTER (WHERE l.request_day = d.request_day) AS users,
       count(DISTINCT l.uid) - count(DISTINCT l.uid) FILTER (WHERE l.request_day < d.request_day) AS new_users,
       count(DISTINCT l.uid) AS reach, count(*) / count(DISTINCT l.uid) AS frequency
FROM days d JOIN long l ON l.group_column = d.group_column AND l.key_value = d.key_value AND l.request_day <= d.request_day
GROUP BY ALL
"""
