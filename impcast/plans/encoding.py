"""Jobs that encode features for the model: quantile normalisation, feature
hashing and soft binning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impcast.operators import encoding, history
from impcast.plans import features, inputs
from impcast.runtime import cut_lineage, scratch_path

NORMALISED_COLUMNS = [f"history_aid_{m}" for m in ["imp", "bid", "pctr", "quality_ecpm", "totalEcpm"]]


def history_population(spark: SparkSession, root: str) -> DataFrame:
    """``(source, id, history_*)`` over the stacked training rows and requests:
    as-of history for training rows, latest history for requests (null as 0)."""
    train = cut_lineage(inputs.training_samples(spark, root))
    log_rows = inputs.measure_log(spark, root)
    daily = cut_lineage(history.daily_means(log_rows))
    medians = history.log_medians(log_rows)
    train_hist = train.select("id", "aid", "request_day").join(
        history.history_as_of(train, daily, medians), ["aid", "request_day"], "left"
    ).withColumn("source", F.lit("train"))
    reqs = inputs.requests(spark, root).select("id", "aid")
    req_hist = history.attach_history_latest(reqs, history.history_latest(daily, medians), medians) \
        .withColumn("source", F.lit("request"))
    cols = ["source", "id"] + NORMALISED_COLUMNS
    out = train_hist.select(*cols).unionByName(req_hist.select(*cols))
    return out.select("source", "id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in NORMALISED_COLUMNS])


def quantile_normalize(spark: SparkSession, root: str, knots_path: str | None = None,
                       approx_accuracy: int | None = None) -> DataFrame:
    """History features mapped onto [0, 1] by their distribution over training
    rows and requests together; the fitted knots are saved for later rows."""
    population = cut_lineage(history_population(spark, root))
    knots = encoding.fit_knots(population, NORMALISED_COLUMNS, 1000, approx_accuracy)
    encoding.save_knots(spark, knots, knots_path or scratch_path(spark, "quantile_knots"))
    return encoding.apply_knots(population, knots)


def quantile_normalize_approx(spark: SparkSession, root: str, knots_path: str | None = None) -> DataFrame:
    """As :func:`quantile_normalize` with sketch-based knots (rank error at most
    one in ten thousand)."""
    return quantile_normalize(spark, root, knots_path, approx_accuracy=10_000)


CATEGORICAL_FIELDS = ["aid", "crowd_direction", "delivery_periods", "advertiser", "good_id", "good_type",
                      "ad_type_id", "ad_size"]


def hash_categoricals(spark: SparkSession, root: str) -> DataFrame:
    """One bucket in 0..4,999,999 per categorical field of each training sample."""
    rows = inputs.training_samples(spark, root)
    return encoding.hash_categoricals(rows, CATEGORICAL_FIELDS, keys=["aid", "request_day"])


def hash_token_lists(spark: SparkSession, root: str, position: int = 0) -> DataFrame:
    """Buckets of the first hundred tokens of each ad's top-user list."""
    lists = features.top_k_values(spark, root)
    buckets, n = encoding.hash_token_list(F.col("top_uids"), position)
    return lists.select("aid", buckets.alias("buckets"), n.alias("n_tokens"))


def soft_bin_features(spark: SparkSession, root: str) -> DataFrame:
    """Soft weights over 21 anchors of each row's normalised ``history_aid_imp``."""
    norm = quantile_normalize(spark, root)
    return norm.select("source", "id", F.col("history_aid_imp").alias("x"),
                       encoding.soft_bin_weights(F.col("history_aid_imp")).alias("weights"))
