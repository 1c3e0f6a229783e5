"""Backtest of the forecaster on several past days, each seen only from two days before."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from impcast.functions.calendar import weekday_of_day
from impcast.functions.quantiles import median_of_counts
from impcast.operators import metrics, models, samples, settings
from impcast.operators.log import ad_day_rollup
from impcast.plans import inputs, model
from impcast.plans.samples import DAILY_SETTINGS_SQL, LOG_SQL, OPS_SQL
from impcast.runtime import cut_lineage, scratch_path

FIRST_TARGET_DAY, LAST_TARGET_DAY = 17968, 17974
#: Days between the newest log day that a forecast may use and its target day.
GAP = 2
#: Days averaged by the recent features.
RECENT = 7

OWN = ["last_imp", "last_bid", "last_age", "recent_imp", "all_imp", "active_days"]
GROUPS = ["advertiser", "good_id", "good_type"]
COLUMNS = [
    *OWN, *[f"{g}_imp" for g in GROUPS], "bid", "wday", "periods_cont", *model.TARGETING_SIZE_COLUMNS, "good_type", "ad_type_id",
    "create_timestamp",
]


def features_before(days: DataFrame) -> DataFrame:
    """``days`` (one row per ad and day of the log) with what the log of ``GAP`` and more days earlier tells of each.

    As every row looks back from its own day, one pass serves all target days,
    and a training row knows as little of its day as a row to forecast.
    """
    by_day = Window.partitionBy("aid").orderBy("request_day")
    before, recent = by_day.rangeBetween(Window.unboundedPreceding, -GAP), by_day.rangeBetween(-GAP - RECENT + 1, -GAP)
    size = F.log1p("imp")
    days = days.withColumns({
        "last_imp": F.last("imp").over(before), "last_bid": F.last("bid").over(before),
        "last_age": F.col("request_day") - F.last("request_day").over(before),
        "recent_imp": F.avg(size).over(recent), "all_imp": F.avg(size).over(before), "active_days": F.count("imp").over(before),
    })
    for group in GROUPS:
        # Summed by day first, so a group's window holds its days and not its ads.
        sums = days.groupBy(group, "request_day").agg(F.sum(size).alias("size"), F.count("*").alias("ads"))
        span = Window.partitionBy(group).orderBy("request_day").rangeBetween(-GAP - RECENT + 1, -GAP)
        mean = F.sum("size").over(span) / F.sum("ads").over(span)
        days = days.join(sums.select(group, "request_day", mean.alias(f"{group}_imp")), [group, "request_day"], "left")
    return days


def _with_features(spark: SparkSession, root: str, days: DataFrame) -> DataFrame:
    """Each ad-day with its features, settings of the day before, and whether it can be trained on or scored."""
    ops = inputs.operations(spark, root)
    static = inputs.static(spark, root).select("aid", *samples.STATIC_COLUMNS)
    rows = features_before(cut_lineage(days.join(static, "aid", "left"), "ad-days"))
    rows = settings.settings_as_of(rows, settings.setting_periods(ops)).where("crowd_direction is not null and delivery_periods is not null")
    edited = ops.select("aid", F.col("op_day").alias("request_day")).distinct().withColumn("edited", F.lit(True))
    rows = rows.join(edited, ["aid", "request_day"], "left").withColumn("wday", weekday_of_day(F.col("request_day")))
    # Ads with settings are known to the edit log.
    return model.settings_columns(rows).withColumns({
        "trains": F.coalesce((F.col("imp") <= samples.MAX_IMP) & (F.col("bid") <= samples.MAX_BID), F.lit(False)),
        "scored": F.col("edited").isNull() & (F.col("bid_unique") == 1),
    })


def rolling_backtest(spark: SparkSession, root: str, out: str | None = None, seed: int = 2019, parallel_fits: int = 4) -> DataFrame:
    """Forecasts of eligible ads on each target day beside the ad's last known count.

    The SMAPE of both, and that of the median training label, is written to
    ``out``/smape with a row for each target day.
    """
    out = (out or scratch_path(spark, "rolling_backtest")).rstrip("/")
    days = ad_day_rollup(inputs.impressions(spark, root)).select("aid", "request_day", "imp", "bid", "bid_unique")
    days = cut_lineage(days, "ad-days")
    rows = _with_features(spark, root, days).select("aid", "request_day", "imp", "trains", "scored", F.log1p("imp").alias("label"), *COLUMNS)
    rows = cut_lineage(rows, "backtest-rows")

    def run(day: int) -> tuple:
        history = F.col("request_day") <= day - GAP
        train, score = rows.where(history & F.col("trains")), rows.where((F.col("request_day") == day) & F.col("scored"))
        # Ads that the log doesn't know yet get the median over its impressions.
        unknown = F.lit(median_of_counts(days.where(history), "imp")).cast("double")
        score = score.withColumn("last_value", F.coalesce(F.col("last_imp").cast("double"), unknown))
        median = train.agg(F.median("imp")).first()[0]
        if median is None:
            score = score.withColumn("nn_preds", F.log1p(F.coalesce("last_value", F.lit(0.0))))
        else:
            score = models.predict(models.fit_regressor(train, COLUMNS, "label", seed), score, COLUMNS, "nn_preds")
        score.select("aid", "imp", "last_value", "nn_preds").write.mode("overwrite").parquet(f"{out}/forecasts/target_day={day}")
        found = spark.read.parquet(f"{out}/forecasts/target_day={day}")
        forecasts = [F.greatest(F.expm1("nn_preds"), F.lit(0.0)), F.col("last_value"), F.lit(median).cast("double")]
        scores = [metrics.smape(found.withColumn("forecast", x)).first() for x in forecasts]
        return day, scores[0]["n_rows"], *[x["smape"] for x in scores]

    with ThreadPoolExecutor(parallel_fits) as pool:
        report = list(pool.map(run, range(FIRST_TARGET_DAY, LAST_TARGET_DAY + 1)))
    schema = "target_day long, n_rows long, smape double, last_value_smape double, constant_smape double"
    spark.createDataFrame(report, schema).coalesce(1).write.mode("overwrite").parquet(f"{out}/smape")
    return spark.read.parquet(f"{out}/forecasts").select(F.col("target_day").cast("long"), "aid", "imp", "last_value", "nn_preds")


# --- reference SQL (DuckDB) -----------------------------------------------------

#: All columns but the model's forecast.
BACKTEST_ROWS_SQL = f"""
WITH log AS ({LOG_SQL}), ops AS ({OPS_SQL}), s AS ({DAILY_SETTINGS_SQL}),
days AS (SELECT aid, request_day, count(*) AS imp, count(DISTINCT bid) AS n_bids FROM log GROUP BY ALL),
targets AS (SELECT unnest(range({FIRST_TARGET_DAY}, {LAST_TARGET_DAY + 1})) AS day),
medians AS (SELECT t.day, median(d.imp) AS median FROM targets t JOIN log l ON l.request_day <= t.day - 2
            JOIN days d ON d.aid = l.aid AND d.request_day = l.request_day GROUP BY t.day)
SELECT d.request_day AS target_day, d.aid, d.imp,
       CAST(coalesce((SELECT arg_max(h.imp, h.request_day) FROM days h WHERE h.aid = d.aid AND h.request_day <= d.request_day - 2),
                     m.median) AS DOUBLE) AS last_value
FROM days d JOIN medians m ON m.day = d.request_day
JOIN s ON s.aid = d.aid AND s.request_day = d.request_day - 1
WHERE n_bids = 1 AND s.crowd_direction IS NOT NULL AND s.delivery_periods IS NOT NULL
  AND NOT EXISTS (FROM ops o WHERE o.aid = d.aid AND o.op_day = d.request_day)
"""
