"""A forecaster for single requests: trained and saved once, loaded wherever requests arrive.

Everything that a request needs besides its own row is saved with the model:
each ad's latest history, the medians for ads without one, and the statistics
of past impressions per ad, product and advertiser. No request takes part in
any of them, so a forecast does not depend on which others are asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impcast.operators import folds, history, metrics, models, target_stats
from impcast.plans import inputs, model
from impcast.runtime import cut_lineage, is_written

FEATURES = [*model.HISTORY_COLUMNS, *model.TARGET_STAT_COLUMNS, *model.TARGETING_SIZE_COLUMNS, *model.OTHER_COLUMNS, "bid"]


@dataclass(frozen=True)
class Forecaster:
    """The regressor of ``ln(1 + imp)`` with the tables that its features come from."""

    regressor: PipelineModel
    latest: DataFrame
    medians: dict[str, float | None]
    stats: dict[str, DataFrame]

    def forecast(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their forecast ``nn_preds``.

        They need the columns of requests and ``wday``. Ads, products and
        advertisers never seen count as such, and unreadable settings as none.
        """
        found = history.attach_history_latest(rows, self.latest, self.medians)
        for key, stats in self.stats.items():
            found = target_stats.attach_full_target_stats(found, stats, key)
        found = models.fill_numeric(model.settings_columns(found).withColumn("asked_bid", F.col("bid")), FEATURES)
        found = self.regressor.transform(found).withColumn("bid", F.col("asked_bid"))
        return found.select(*rows.columns, F.col("prediction").alias("nn_preds"))


def save_forecaster(spark: SparkSession, root: str, path: str, last_day: int = inputs.FINAL_LAST_DAY, seed: int = 2019) -> None:
    """Train on the samples up to ``last_day`` and save the model and its tables under ``path``.

    Training rows see their ad's history before their own day and the labels of
    other folds only. The medians are written last: they tell that all is there.
    """
    train = cut_lineage(inputs.training_samples(spark, root, last_day), "samples")
    log_rows = inputs.measure_log(spark, root, last_day)
    daily = cut_lineage(history.daily_means(log_rows), "daily-means")
    medians = history.log_medians(log_rows)
    history.history_latest(daily, medians).write.mode("overwrite").parquet(f"{path}/history")

    rows = cut_lineage(folds.assign_folds(train, ["aid", "request_day"], 5, seed, "target_folds"), "folded-samples")
    known = history.history_as_of(rows, daily, medians)
    for key in target_stats.TARGET_KEYS:
        target_stats.full_target_stats(train, key).write.mode("overwrite").parquet(f"{path}/stats_{key}")
        own = target_stats.oof_target_stats(rows.select(key, "imp", "fold"), key)
        rows = target_stats.attach_oof_target_stats(rows, own, key)
    rows = model.settings_columns(rows.join(known, ["aid", "request_day"], "left"))
    rows = cut_lineage(rows.select(metrics.log_label(F.col("imp")).alias("label"), *FEATURES), "training-rows")
    models.fit_regressor(rows, FEATURES, "label", seed).write().overwrite().save(f"{path}/regressor")
    schema = ", ".join(f"{m} double" for m in medians)
    spark.createDataFrame([tuple(medians.values())], schema).write.mode("overwrite").parquet(f"{path}/medians")


def is_saved(spark: SparkSession, path: str) -> bool:
    """Whether ``save_forecaster`` has finished with ``path``."""
    return is_written(spark, f"{path}/medians")


def load_forecaster(spark: SparkSession, path: str) -> Forecaster:
    stats = {key: spark.read.parquet(f"{path}/stats_{key}") for key in target_stats.TARGET_KEYS}
    medians = spark.read.parquet(f"{path}/medians").first().asDict()
    return Forecaster(PipelineModel.load(f"{path}/regressor"), spark.read.parquet(f"{path}/history"), medians, stats)
