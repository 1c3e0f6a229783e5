"""Audit of what was delivered against what each ad's settings allowed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impcast.functions.parsing import TARGETING_KEYS
from impcast.operators import audience, delivery
from impcast.operators.settings import WINDOW_END, WINDOW_START
from impcast.plans import inputs
from impcast.plans.audience import FITS_SQL, USER_TOKENS_SQL, WANTED_TOKENS_SQL
from impcast.plans.samples import LOG_SQL, OPS_SQL
from impcast.plans.staging import SCHEDULE_VALID_SQL, TARGETING_VALID_SQL
from impcast.runtime import cut_lineage
from impcast.sources import readers


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Seconds each ad was live on each day, its impressions, and those outside its live time or its targeting."""
    days = cut_lineage(delivery.live_days(delivery.states(inputs.operations(spark, root))), "live-days")
    log = inputs.impressions(spark, root, first_day=WINDOW_START, last_day=WINDOW_END)
    seen = cut_lineage(delivery.deliveries(log.select("aid", "request_day", "request_timestamp", "uid"), days), "deliveries")

    # Each user is held against each targeting text once, however many impressions they share.
    conditions = audience.targeting_conditions(seen.where("crowd_direction is not null")).where(audience.is_restricted())
    met = seen.where("uid is not null").select("crowd_direction", "uid").distinct().join(conditions, "crowd_direction")
    fitting = met.join(audience.user_tokens(readers.read_user_profiles(spark, root)), "uid").where(audience.accepts())
    fitting = fitting.select("crowd_direction", "uid").distinct().withColumn("fits", F.lit(True))
    restricted = conditions.select("crowd_direction", F.lit(True).alias("restricted"))
    judged = seen.join(restricted, "crowd_direction", "left").join(fitting, ["crowd_direction", "uid"], "left")
    missed = F.when(F.col("restricted") & F.col("fits").isNull(), F.col("imp")).otherwise(0)
    counts = judged.groupBy("aid", "request_day").agg(
        F.sum("imp").alias("imp"), F.sum("off_time").alias("off_time"), F.sum(missed).alias("off_target")
    )
    audit = days.drop("in_force").join(counts, ["aid", "request_day"], "left").fillna(0, ["imp", "off_time", "off_target"])
    hourly = 3600 * (F.col("imp") - F.col("off_time")) / F.nullif("live_seconds", F.lit(0))
    return audit.select("aid", "request_day", "live_seconds", "imp", "off_time", "off_target", hourly.alias("imp_per_live_hour"))


# --- reference SQL (DuckDB) -----------------------------------------------------

_LIVE = """coalesce(status.v = '1' AND (CAST(string_split(schedule.v, ',')[((m.t // 86400) + 3) % 7 + 1] AS BIGINT)
                          >> ((m.t % 86400) // 1800)) & 1 = 1, false)"""
_AS_OF = "".join(f" ASOF LEFT JOIN {x} ON {x}.aid = m.aid AND m.t >= {x}.t" for x in ("status", "schedule", "targeting"))

DELIVERY_AUDIT_SQL = f"""
WITH lines AS (
  SELECT aid, seq, field, value, CASE WHEN op_time = '0' THEN 0 WHEN op_time LIKE '20190230%' THEN 17956 * 86400
    ELSE CAST(epoch(try_strptime(op_time, '%Y%m%d%H%M%S')) AS BIGINT) END AS t FROM ({OPS_SQL})),
status AS (SELECT aid, t, arg_max(value, seq) AS v FROM lines WHERE field = 1 GROUP BY ALL),
targeting AS (SELECT aid, t, arg_max(value, seq) AS v FROM lines WHERE field = 3 AND {TARGETING_VALID_SQL.format(c='value')} GROUP BY ALL),
schedule AS (SELECT aid, t, arg_max(value, seq) AS v FROM lines WHERE field = 4 AND {SCHEDULE_VALID_SQL.format(c='value')} GROUP BY ALL),
marks AS (SELECT DISTINCT aid, unnest(range(17930 * 48, 17975 * 48)) * 1800 AS t FROM (SELECT DISTINCT aid FROM lines)
          UNION SELECT aid, t FROM lines WHERE t >= 17930 * 86400 AND t < 17975 * 86400),
spans AS (SELECT *, lead(t, 1, 17975 * 86400) OVER (PARTITION BY aid ORDER BY t) - t AS seconds FROM marks),
days AS (SELECT m.aid, m.t // 86400 AS request_day, sum(CASE WHEN {_LIVE} THEN seconds ELSE 0 END) AS live_seconds
         FROM spans m {_AS_OF} GROUP BY ALL),
seen AS (SELECT m.aid, m.t // 86400 AS request_day, m.uid, {_LIVE} AS live, targeting.v AS crowd_direction
         FROM (SELECT aid, uid, request_timestamp AS t FROM ({LOG_SQL})) m {_AS_OF}),
texts AS (SELECT crowd_direction, {WANTED_TOKENS_SQL} FROM (SELECT DISTINCT crowd_direction FROM seen WHERE crowd_direction IS NOT NULL)),
open AS (SELECT crowd_direction FROM texts WHERE {' AND '.join(f'wants_{k} IS NULL' for k in TARGETING_KEYS)}),
fitting AS (SELECT DISTINCT crowd_direction, uid FROM texts, ({USER_TOKENS_SQL}) WHERE uid IS NOT NULL AND {FITS_SQL}),
judged AS (SELECT s.*, s.crowd_direction IS NULL OR s.crowd_direction IN (FROM open) OR f.uid IS NOT NULL AS fits
           FROM seen s LEFT JOIN fitting f ON f.crowd_direction = s.crowd_direction AND f.uid = s.uid)
SELECT d.aid, d.request_day, CAST(d.live_seconds AS BIGINT) AS live_seconds, count(j.live) AS imp,
       count(*) FILTER (WHERE NOT j.live) AS off_time, count(*) FILTER (WHERE NOT j.fits) AS off_target,
       3600 * count(*) FILTER (WHERE j.live) / nullif(d.live_seconds, 0) AS imp_per_live_hour
FROM days d LEFT JOIN judged j ON j.aid = d.aid AND j.request_day = d.request_day GROUP BY d.aid, d.request_day, d.live_seconds
"""
