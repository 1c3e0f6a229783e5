"""Where requests leave what the forecaster has learned from training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impcast.functions.parsing import TARGETING_KEYS
from impcast.operators import drift, history
from impcast.operators.settings_features import schedule_table, targeting_table
from impcast.plans import inputs
from impcast.plans.features import HISTORY_AS_OF_SQL, HISTORY_LATEST_SQL, SCHEDULE_FEATURES_SQL, TARGETING_FEATURES_SQL
from impcast.plans.samples import UNION_COLUMNS, UNION_SPLITS_SQL
from impcast.runtime import cut_lineage

HISTORY_COLUMNS = [f"history_aid_{m}" for m in history.HISTORY_MEASURES]
NUMBERS = ["bid", "create_timestamp", "periods_cont", *HISTORY_COLUMNS]
#: Integer columns in which -1 stands for a missing value.
CODES = ["aid", "advertiser", "good_id", "good_type", "ad_type_id"]
CATEGORIES = [*CODES, "delivery_periods", *TARGETING_KEYS]


def forecaster_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Training samples and requests with the columns of :data:`NUMBERS` and
    :data:`CATEGORIES`, missing values null and each token list one text."""
    log_rows = inputs.measure_log(spark, root)
    daily, medians = cut_lineage(history.daily_means(log_rows), "daily-means"), history.log_medians(log_rows)
    train = cut_lineage(inputs.training_samples(spark, root), "samples")
    seen = train.join(history.history_as_of(train, daily, medians), ["aid", "request_day"], "left")
    reqs = inputs.requests(spark, root).withColumns({"request_day": F.lit(None).cast("long"), "wday": F.lit(inputs.REQUEST_WDAY)})
    reqs = history.attach_history_latest(reqs, history.history_latest(daily, medians), medians)
    columns = [*UNION_COLUMNS, "wday", *HISTORY_COLUMNS]
    rows = seen.withColumn("source", F.lit("train")).select(*columns).unionByName(
        reqs.withColumn("source", F.lit("request")).select(*columns)
    )
    rows = cut_lineage(rows, "history-rows")

    flags, _ = schedule_table(rows)
    lists, _ = targeting_table(rows)
    as_text = {k: F.array_join(F.array_sort(F.array_distinct(k)), ",") for k in TARGETING_KEYS}
    rows = rows.join(flags.drop("periods_on"), ["delivery_periods", "wday"], "left").join(
        lists.select("crowd_direction", *[x.alias(k) for k, x in as_text.items()]), "crowd_direction", "left"
    )
    return rows.withColumns({c: F.nullif(c, F.lit(-1)) for c in [*CODES, "create_timestamp"]})


def input_drift(spark: SparkSession, root: str) -> DataFrame:
    """For each input of the forecaster, how requests differ from training rows."""
    return drift.input_drift(forecaster_inputs(spark, root), F.col("source") == "train", NUMBERS, CATEGORIES)


# --- reference SQL (DuckDB) -----------------------------------------------------

def _entry(c: str) -> str:
    if c in TARGETING_KEYS:
        value = f"array_to_string(list_sort(list_distinct(tg.{c})), ',')"
    elif c in CODES or c == "create_timestamp":
        value = f"nullif(u.{c}, -1)"
    elif c in HISTORY_COLUMNS:
        value = f"CASE WHEN u.source = 'train' THEN h.{c} ELSE l.{c} END"
    else:
        value = f"sch.{c}" if c == "periods_cont" else f"u.{c}"
    number, category = (f"round(CAST({value} AS DOUBLE), 9)", "NULL") if c in NUMBERS else ("NULL", f"CAST({value} AS VARCHAR)")
    return f"{{'feature': '{c}', 'number': CAST({number} AS DOUBLE), 'category': CAST({category} AS VARCHAR)}}"


INPUT_DRIFT_SQL = f"""
WITH u AS ({UNION_SPLITS_SQL}), h AS ({HISTORY_AS_OF_SQL}), tg AS ({TARGETING_FEATURES_SQL}), sch AS ({SCHEDULE_FEATURES_SQL}),
l AS (SELECT DISTINCT * EXCLUDE (id) FROM ({HISTORY_LATEST_SQL})),
e AS (SELECT u.source = 'train' AS is_train, unnest([{', '.join(_entry(c) for c in [*NUMBERS, *CATEGORIES])}]) AS e
      FROM u LEFT JOIN h ON u.source = 'train' AND h.aid = u.aid AND h.request_day = u.request_day
      LEFT JOIN l ON u.source = 'request' AND l.aid = u.aid LEFT JOIN tg ON tg.crowd_direction = u.crowd_direction
      LEFT JOIN sch ON sch.delivery_periods = u.delivery_periods AND sch.wday = coalesce((u.request_day + 3) % 7, 3)),
v AS (SELECT e.feature AS feature, e.number AS number, e.category AS category, count(*) FILTER (WHERE is_train) AS t,
             count(*) FILTER (WHERE NOT is_train) AS r FROM e GROUP BY ALL),
n AS (SELECT feature, sum(t) AS all_t, sum(r) AS all_r, min(number) FILTER (WHERE t > 0) AS low, max(number) FILTER (WHERE t > 0) AS high,
             nullif(sum(CASE WHEN number IS NULL AND category IS NULL THEN 0 ELSE t END), 0) AS known_t,
             nullif(sum(CASE WHEN number IS NULL AND category IS NULL THEN 0 ELSE r END), 0) AS known_r FROM v GROUP BY feature),
c AS (SELECT v.*, n.* EXCLUDE (feature), sum(t) OVER w / known_t - sum(r) OVER w / known_r AS gap, t / known_t - r / known_r AS moved
      FROM v JOIN n ON n.feature = v.feature WHERE number IS NOT NULL OR category IS NOT NULL
      WINDOW w AS (PARTITION BY v.feature ORDER BY number)),
d AS (SELECT feature, CASE WHEN bool_or(number IS NOT NULL) THEN max(abs(gap)) ELSE sum(abs(moved)) / 2 END AS distance,
             sum(CASE WHEN CASE WHEN number IS NULL THEN t = 0 ELSE number < low OR number > high END THEN r ELSE 0 END)
               / any_value(known_r) AS unseen, any_value(known_t) AS known_t, any_value(known_r) AS known_r FROM c GROUP BY feature)
SELECT n.feature, 1 - coalesce(n.known_t, 0) / nullif(all_t, 0) AS train_missing, 1 - coalesce(n.known_r, 0) / nullif(all_r, 0) AS request_missing,
       CASE WHEN d.known_t > 0 AND d.known_r > 0 THEN distance END AS distance,
       CASE WHEN d.known_t > 0 AND d.known_r > 0 THEN unseen END AS unseen
FROM n LEFT JOIN d ON d.feature = n.feature
"""
