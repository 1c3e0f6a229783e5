"""Jobs that label, scale, forecast and score.

The last-value forecast (an ad's impressions on its latest earlier active day)
is the baseline every learned forecaster is measured against on the holdout
day; the metric jobs score it with SMAPE, bid monotonicity, their combined
score and the absolute error on the scaled label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impcast.functions.quantiles import median_of_counts
from impcast.operators import metrics
from impcast.operators.log import ad_day_counts
from impcast.plans import features, inputs
from impcast.plans.samples import BUILD_TRAINING_SAMPLES_SQL, HOLDOUT_SAMPLES_SQL, LOG_SQL, training_samples_sql


def log_label(spark: SparkSession, root: str) -> DataFrame:
    """Each training sample's raw count and its log-space label ``ln(1 + imp)``."""
    rows = inputs.training_samples(spark, root)
    return rows.select("aid", "request_day", F.col("imp").alias("gold_imp"),
                       metrics.log_label(F.col("imp")).alias("label"))


def scale_label(spark: SparkSession, root: str, last_day: int = inputs.FINAL_LAST_DAY) -> DataFrame:
    """``label`` and ``label_scaled`` (onto [0, 8]) for the split's training rows."""
    rows = inputs.training_samples(spark, root, last_day)
    lo, hi = metrics.label_bounds(rows)
    y = metrics.log_label(F.col("imp"))
    return rows.select("aid", "request_day", y.alias("label"), metrics.scale(y, lo, hi).alias("label_scaled"))


def bid_rank(spark: SparkSession, root: str) -> DataFrame:
    """Zero-based rank of each request's bid within its ad, ties sharing the average rank."""
    reqs = inputs.requests(spark, root).select("id", "aid", "bid")
    return metrics.bid_rank(reqs)


def holdout_history_values(spark: SparkSession, root: str) -> tuple[DataFrame, float | None]:
    """``(aid, H)``: each ad's impressions on its latest day of the holdout
    split's history (days before 17973), and the fallback median of ad-day
    counts over the history's impressions."""
    hist = inputs.impressions(spark, root, last_day=inputs.HOLDOUT_LAST_DAY)
    days = ad_day_counts(hist)
    latest = days.groupBy("aid").agg(F.max_by("imp", "request_day").alias("H"))
    return latest, median_of_counts(days, "imp")


def last_value_forecast(spark: SparkSession, root: str, seed: int = 2019) -> DataFrame:
    """Holdout rows forecast by the ad's last active-day count, monotone in bid."""
    rows = inputs.holdout_samples(spark, root, seed).select("aid", "variant", "bid", "gold", "imp")
    latest, median = holdout_history_values(spark, root)
    pred = rows.join(latest, "aid", "left").withColumn(
        "nn_preds", metrics.log_label(F.coalesce(F.col("H").cast("double"), F.lit(median).cast("double")))
    )
    ranked = metrics.bid_rank(pred)
    return ranked.select(
        "aid", "variant", "bid", "gold", "imp", "nn_preds",
        metrics.monotone_forecast(F.col("nn_preds"), F.col("bid_rank")).alias("forecast"),
    )


def monotone_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Request forecasts from the ad's latest log-day count, strictly rising
    with bid within each ad."""
    hist = features.history_latest(spark, root)
    reqs = inputs.requests(spark, root).select("id", "bid")
    rows = hist.select("id", "aid", metrics.log_label(F.col("history_aid_imp")).alias("p")).join(reqs, "id")
    ranked = metrics.bid_rank(rows)
    return ranked.select("id", "aid", "bid", "bid_rank",
                         metrics.monotone_forecast(F.col("p"), F.col("bid_rank")).alias("forecast"))


def smape(spark: SparkSession, root: str) -> DataFrame:
    """SMAPE of the last-value forecast over the holdout's real rows."""
    return metrics.smape(last_value_forecast(spark, root).where("gold"))


def monotonicity_score(spark: SparkSession, root: str) -> DataFrame:
    """How consistently the last-value forecast rises with the made-up bids."""
    return metrics.monotonicity(last_value_forecast(spark, root))


def combined_score(spark: SparkSession, root: str) -> DataFrame:
    """SMAPE, monotonicity and ``0.4 * (1 - smape / 2) + 0.6 * (mono + 1) / 2``."""
    fc = last_value_forecast(spark, root)
    s = metrics.smape(fc.where("gold")).select(F.lit(1).alias("_k"), "smape")
    m = metrics.monotonicity(fc).select(F.lit(1).alias("_k"), "monotonicity")
    both = s.join(m, "_k")
    return both.select("smape", "monotonicity",
                       metrics.combined_score(F.col("smape"), F.col("monotonicity")).alias("score"))


def absolute_error(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error of the last-value forecast on the holdout split's
    scaled label, over the holdout's real rows."""
    lo, hi = metrics.label_bounds(inputs.training_samples(spark, root, inputs.HOLDOUT_LAST_DAY))
    gold = last_value_forecast(spark, root).where("gold")
    y = metrics.scale(metrics.log_label(F.col("imp")), lo, hi)
    q = metrics.scale(F.col("nn_preds"), lo, hi)
    return gold.agg(F.avg(F.abs(q - y)).alias("mae"), F.count(F.lit(1)).alias("n_rows"))


# --- reference SQL (DuckDB) -----------------------------------------------------

LOG_LABEL_SQL = f"""
WITH t AS ({BUILD_TRAINING_SAMPLES_SQL})
SELECT aid, request_day, imp AS gold_imp, ln(1 + imp) AS label FROM t
"""

SCALE_LABEL_SQL = f"""
WITH t AS ({BUILD_TRAINING_SAMPLES_SQL}), b AS (SELECT min(ln(1 + imp)) AS lo, max(ln(1 + imp)) AS hi FROM t)
SELECT aid, request_day, ln(1 + imp) AS label,
       CASE WHEN b.hi = b.lo THEN 0 ELSE 8 * (ln(1 + imp) - b.lo) / (b.hi - b.lo) END AS label_scaled
FROM t, b
"""

# Forecasts round half-even on the decimal value, so a half rank (x.00005) is a true tie.
_RANK_SQL = "rank() OVER (PARTITION BY aid ORDER BY bid) - 1 + (count(*) OVER (PARTITION BY aid, bid) - 1) / 2"

BID_RANK_SQL = f"""
SELECT id, aid, bid, CAST({_RANK_SQL} AS DOUBLE) AS bid_rank
FROM (SELECT id, coalesce(aid, -1) AS aid, bid FROM ad_requests)
"""

LAST_VALUE_FORECAST_SQL = f"""
WITH h AS ({HOLDOUT_SAMPLES_SQL}), log AS ({LOG_SQL}),
c AS (SELECT aid, request_day, count(*) AS imp FROM log WHERE request_day < 17973 GROUP BY aid, request_day),
last AS (SELECT aid, arg_max(imp, request_day) AS H FROM c GROUP BY aid),
med AS (SELECT quantile_cont(c.imp, 0.5) AS m FROM log JOIN c USING (aid, request_day)),
r AS (SELECT h.aid, h.variant, h.bid, h.gold, h.imp, ln(1 + coalesce(CAST(last.H AS DOUBLE), med.m)) AS nn_preds
      FROM h LEFT JOIN last USING (aid), med),
rk AS (SELECT *, {_RANK_SQL} AS bid_rank FROM r)
SELECT aid, variant, bid, gold, imp, nn_preds,
       CAST(round_even(CAST(greatest(round_even(exp(nn_preds) - 1, 0), 0) + 0.0001 * bid_rank AS DECIMAL(18, 6)), 4) AS DOUBLE) AS forecast
FROM rk
"""

SMAPE_SQL = f"""
WITH f AS ({LAST_VALUE_FORECAST_SQL})
SELECT avg(abs(imp - forecast) / ((imp + forecast) / 2 + 1e-15)) AS smape, count(*) AS n_rows FROM f WHERE gold
"""

MONOTONICITY_SCORE_SQL = f"""
WITH f AS ({LAST_VALUE_FORECAST_SQL}),
s AS (SELECT v.aid, CASE WHEN sign(v.bid - g.bid) = sign(v.forecast - g.forecast) AND sign(v.bid - g.bid) <> 0
                         THEN 1.0 ELSE -1.0 END AS s
      FROM f v JOIN f g ON v.aid = g.aid AND g.gold AND NOT v.gold),
a AS (SELECT aid, avg(s) AS s FROM s GROUP BY aid)
SELECT avg(s) AS monotonicity, count(*) AS n_ads FROM a
"""

COMBINED_SCORE_SQL = f"""
WITH s AS ({SMAPE_SQL}), m AS ({MONOTONICITY_SCORE_SQL})
SELECT s.smape, m.monotonicity, 0.4 * (1 - s.smape / 2) + 0.6 * (m.monotonicity + 1) / 2 AS score FROM s, m
"""

ABSOLUTE_ERROR_SQL = f"""
WITH f AS ({LAST_VALUE_FORECAST_SQL}), t AS ({training_samples_sql(inputs.HOLDOUT_LAST_DAY)}),
b AS (SELECT min(ln(1 + imp)) AS lo, max(ln(1 + imp)) AS hi FROM t)
SELECT avg(abs(
  CASE WHEN b.hi = b.lo THEN 0 ELSE 8 * (nn_preds - b.lo) / (b.hi - b.lo) END -
  CASE WHEN b.hi = b.lo THEN 0 ELSE 8 * (ln(1 + imp) - b.lo) / (b.hi - b.lo) END)) AS mae,
  count(*) AS n_rows
FROM f, b WHERE gold
"""

MONOTONE_PREDICTIONS_SQL = f"""
WITH log AS ({LOG_SQL}),
daily AS (SELECT aid, request_day, count(*) AS imp FROM log GROUP BY aid, request_day),
last AS (SELECT aid, arg_max(imp, request_day) AS H FROM daily GROUP BY aid),
med AS (SELECT quantile_cont(d.imp, 0.5) AS m FROM log JOIN daily d USING (aid, request_day)),
r AS (SELECT id, coalesce(aid, -1) AS aid, bid FROM ad_requests),
p AS (SELECT r.id, r.aid, r.bid, ln(1 + coalesce(CAST(last.H AS DOUBLE), med.m)) AS p
      FROM r LEFT JOIN last USING (aid), med),
rk AS (SELECT *, CAST({_RANK_SQL} AS DOUBLE) AS bid_rank FROM p)
SELECT id, aid, bid, bid_rank,
       CAST(round_even(CAST(greatest(round_even(exp(p) - 1, 0), 0) + 0.0001 * bid_rank AS DECIMAL(18, 6)), 4) AS DOUBLE) AS forecast
FROM rk
"""
