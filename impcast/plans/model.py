"""Model features, the holdout model and the bagged forecast.

``split_features`` derives every tabular feature for one split: the training
samples get as-of history and out-of-fold target statistics, the rows to score
get the latest history and full target statistics, and both get group counts,
targeting lists and schedule flags with their sizes. The learned forecasters
then fit gradient-boosted trees on the numeric columns.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impcast.functions import parsing as P
from impcast.functions.calendar import weekday_of_day
from impcast.operators import folds, history, metrics, models, target_stats
from impcast.plans import embeddings, features, inputs
from impcast.runtime import cut_lineage, scratch_path

log = logging.getLogger(__name__)

HISTORY_COLUMNS = [f"history_aid_{m}" for m in history.HISTORY_MEASURES]
TARGET_STAT_COLUMNS = [f"{k}_imp_{s}" for k in target_stats.TARGET_KEYS for s in target_stats.STAT_NAMES]
TARGETING_SIZE_COLUMNS = [f"targeting_{k}_n" for k in P.TARGETING_KEYS]
OTHER_COLUMNS = ["periods_cont", "create_timestamp", "good_type", "ad_type_id"]
FEATURE_COLUMNS = (
    HISTORY_COLUMNS + TARGET_STAT_COLUMNS + features.GROUP_FEATURE_COLUMNS + TARGETING_SIZE_COLUMNS + OTHER_COLUMNS
)
#: Token lists and half-hour flags of each row's own settings; null where these can't be read.
TARGETING_LISTS = [f"targeting_{k}" for k in P.TARGETING_KEYS]
SETTINGS_LISTS = [*TARGETING_LISTS, "periods_on"]
#: Categories of a row, besides its lists.
CATEGORY_COLUMNS = ["crowd_direction", "delivery_periods", "sizes"]
SCORE_CONTEXT = ["aid", "good_id", "advertiser", "good_type", "ad_type_id", "ad_size", "create_timestamp",
                 "crowd_direction", "delivery_periods", "wday"]


def settings_columns(rows: DataFrame) -> DataFrame:
    """Targeting lists with their sizes ('all' counts 0), the weekday's schedule
    flags with their number, and the creative sizes as tokens."""
    creative = F.col("ad_size") if rows.schema["ad_size"].dataType.typeName() == "array" else F.array(F.col("ad_size").cast("string"))
    # Each step is a column of its own, so that a text is taken apart once and not for every list.
    keyed = F.when(P.targeting_is_valid("crowd_direction"), P.keyed_parts("crowd_direction"))
    out = rows.withColumns({"_keyed": keyed, "_mask": P.schedule_mask("delivery_periods", F.col("wday"))})
    readable, mask = F.col("_keyed").isNotNull(), F.col("_mask")
    lists = P.targeting_lists("crowd_direction", F.col("_keyed"))
    out = out.withColumns({f"targeting_{k}": F.when(readable, x) for k, x in lists.items()})
    sizes = [F.when(F.array_contains(k, "all"), F.lit(0)).otherwise(F.size(k)) for k in TARGETING_LISTS]
    mask = F.when((mask >= 0) & (mask < F.lit(1 << P.SCHEDULE_SLOTS)), mask)
    return out.select(
        *rows.columns, *TARGETING_LISTS,
        *[F.when(readable, n).alias(c) for c, n in zip(TARGETING_SIZE_COLUMNS, sizes)],
        F.when(mask.isNotNull(), P.schedule_flags(mask)).alias("periods_on"), F.bit_count(mask).alias("periods_cont"),
        creative.alias("sizes"),
    )


def split_features(
    spark: SparkSession, root: str, last_day: int, score: DataFrame, score_keys: list[str], seed: int = 2019,
) -> tuple[DataFrame, DataFrame]:
    """``(train, score)`` tables with :data:`FEATURE_COLUMNS`, :data:`SETTINGS_LISTS`
    and :data:`CATEGORY_COLUMNS` for one split.

    ``train`` is the split's training samples (label ``imp`` kept); ``score``
    must carry ``score_keys`` and :data:`SCORE_CONTEXT`. History and target
    statistics only see log days and samples up to ``last_day``.
    """
    # Every table that several joins read is written first, so the log is read
    # twice (samples, measures) however many features are attached.
    train = cut_lineage(inputs.training_samples(spark, root, last_day), "samples")
    score = cut_lineage(score, "rows-to-score")
    log_rows = inputs.measure_log(spark, root, last_day)
    daily = cut_lineage(history.daily_means(log_rows), "daily-means")
    medians = history.log_medians(log_rows)

    train_f = cut_lineage(folds.assign_folds(train, ["aid", "request_day"], 5, seed, "target_folds"), "folded-samples")
    seen = cut_lineage(history.history_as_of(train, daily, medians), "history")
    score_f = history.attach_history_latest(score, cut_lineage(history.history_latest(daily, medians), "history"), medians)
    for key in target_stats.TARGET_KEYS:
        known = cut_lineage(target_stats.oof_target_stats(train_f.select(key, "imp", "fold"), key), "target-stats")
        seen_key = cut_lineage(target_stats.full_target_stats(train, key), "target-stats")
        train_f = target_stats.attach_oof_target_stats(train_f, known, key)
        score_f = target_stats.attach_full_target_stats(score_f, seen_key, key)
    train_f = train_f.join(seen, ["aid", "request_day"], "left")

    for key in features.GROUP_SIZE_KEYS:
        table = cut_lineage(features.group_feature_table(train, score, [key]), "group-features")
        train_f, score_f = (features.attach_group_features(x, table, [key]) for x in (train_f, score_f))
    train_f, score_f = settings_columns(train_f), settings_columns(score_f)
    derived = ["good_id", "advertiser"] + FEATURE_COLUMNS + SETTINGS_LISTS + CATEGORY_COLUMNS
    keep_score = list(dict.fromkeys(score_keys + derived))
    train_f, score_f = train_f.select("aid", "request_day", "imp", "bid", *derived), score_f.select(*keep_score)
    return cut_lineage(train_f, "train-features"), cut_lineage(score_f, "score-features")


def holdout_rows(spark: SparkSession, root: str, seed: int = 2019) -> DataFrame:
    rows = inputs.holdout_samples(spark, root, seed)
    return rows.withColumn("wday", weekday_of_day(F.lit(inputs.HOLDOUT_DAY)))


def request_rows(spark: SparkSession, root: str) -> DataFrame:
    return inputs.requests(spark, root).withColumn("wday", F.lit(inputs.REQUEST_WDAY))


LIST_COLUMNS = [f"{a}_{b}s" for a, b, _ in features.TOP_K_LISTS]
VECTOR_COLUMNS = [f"seq_{f}" for f in embeddings.SEQUENCE_KEYS] + [f"graph_{i}" for i in embeddings.GRAPH_ITEMS]


def attach_lists_and_vectors(rows: DataFrame, keys: list[str], lists: DataFrame, tables, mask_rate: float,
                            seed: int) -> DataFrame:
    out = features.attach_top_k_lists(rows, lists)
    if tables is not None:
        lookup = rows.select(*dict.fromkeys(keys + ["aid", "good_id", "advertiser"]))
        vectors = embeddings.attach_vectors(lookup, keys, tables, mask_rate, seed)
        out = out.join(vectors, keys, "left")
    return out


def build_model_features(spark: SparkSession, root: str, seed: int = 2019, with_embeddings: bool = True) -> DataFrame:
    """Every model feature for the final split's training samples, the holdout
    rows (holdout split: nothing from day 17973 on) and the requests (final
    split), stacked with ``row_kind`` and their own keys.

    Columns: the numeric features of :data:`FEATURE_COLUMNS`, the ten targeting
    lists and 48 schedule flags, the categories, the eleven top-k lists and,
    unless ``with_embeddings`` is false, the five learned vectors (blanked at
    random for 5% of training cells, never for rows to score).
    """
    train, reqs = split_features(spark, root, inputs.FINAL_LAST_DAY, request_rows(spark, root), ["id", "aid", "bid"],
                                 seed)
    _, hold = split_features(spark, root, inputs.HOLDOUT_LAST_DAY, holdout_rows(spark, root, seed),
                             ["aid", "variant", "bid"], seed)
    # Training rows, holdout rows and requests look up eleven lists each, so they are written first.
    final_lists = cut_lineage(features.top_k_lists(spark, root, inputs.FINAL_LAST_DAY), "top-k-lists")
    hold_lists = cut_lineage(features.top_k_lists(spark, root, inputs.HOLDOUT_LAST_DAY), "top-k-lists")
    final_tables = embeddings.embedding_tables(spark, root, seed, inputs.FINAL_LAST_DAY) if with_embeddings else None
    hold_tables = embeddings.embedding_tables(spark, root, seed, inputs.HOLDOUT_LAST_DAY) if with_embeddings else None
    train = attach_lists_and_vectors(train, ["aid", "request_day"], final_lists, final_tables, 0.05, seed)
    reqs = attach_lists_and_vectors(reqs, ["id"], final_lists, final_tables, 0.0, seed)
    hold = attach_lists_and_vectors(hold, ["aid", "variant"], hold_lists, hold_tables, 0.0, seed)
    cols = (["row_kind", "aid", "request_day", "variant", "id", "bid", "good_id", "advertiser"] + FEATURE_COLUMNS
            + SETTINGS_LISTS + CATEGORY_COLUMNS + LIST_COLUMNS
            + (VECTOR_COLUMNS if with_embeddings else []))
    parts = [
        train.withColumn("row_kind", F.lit("train")),
        hold.withColumn("row_kind", F.lit("holdout")),
        reqs.withColumn("row_kind", F.lit("request")),
    ]
    out = None
    for p in parts:
        for c, t in (("request_day", "long"), ("variant", "int"), ("id", "long")):
            if c not in p.columns:
                p = p.withColumn(c, F.lit(None).cast(t))
        p = p.select(*cols)
        out = p if out is None else out.unionByName(p)
    return out


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """One standardised vector per row of :func:`build_model_features` from its
    numeric features."""
    table = build_model_features(spark, root, with_embeddings=False)
    # Read twice: for means and deviations, then to scale.
    table = cut_lineage(table.select("row_kind", "aid", "request_day", "variant", "id", *FEATURE_COLUMNS), "model-features")
    out = models.assemble(table, FEATURE_COLUMNS)
    return models.features_array(out).select("row_kind", "aid", "request_day", "variant", "id", "features")


def fit_regressor(spark: SparkSession, root: str, last_day: int = inputs.FINAL_LAST_DAY, seed: int = 2019,
                  model_path: str | None = None) -> DataFrame:
    """Fit the boosted-tree regressor of ``label_scaled`` on the split's
    training rows, save it, and return its in-sample fit."""
    train, _ = split_features(spark, root, last_day, request_rows(spark, root), ["id", "aid", "bid"], seed)
    lo, hi = metrics.label_bounds(train)
    train = train.withColumn("label_scaled", metrics.scale(metrics.log_label(F.col("imp")), lo, hi))
    model = models.fit_regressor(train, FEATURE_COLUMNS, "label_scaled", seed)
    model.write().overwrite().save(model_path or scratch_path(spark, "regressor"))
    fitted = models.predict(model, train, FEATURE_COLUMNS, "fitted")
    return fitted.select("aid", "request_day", "label_scaled", "fitted")


def _fit_log_model(train: DataFrame, seed: int):
    lo, hi = metrics.label_bounds(train)
    scaled = train.withColumn("label_scaled", metrics.scale(metrics.log_label(F.col("imp")), lo, hi))
    return models.fit_regressor(scaled, FEATURE_COLUMNS, "label_scaled", seed), lo, hi


def _predict_log(model, lo, hi, rows: DataFrame) -> DataFrame:
    out = models.predict(model, rows, FEATURE_COLUMNS, "_s")
    return out.withColumn("nn_preds", metrics.unscale(F.col("_s"), lo, hi)).drop("_s")


def train_holdout_model(spark: SparkSession, root: str, seed: int = 2019, out: str | None = None) -> DataFrame:
    """Fit on the holdout split (days up to 17972), forecast the holdout rows,
    report SMAPE and monotonicity, and write the predictions as CSV."""
    out = (out or scratch_path(spark, "holdout_model")).rstrip("/")
    hold = holdout_rows(spark, root, seed)
    train, score = split_features(spark, root, inputs.HOLDOUT_LAST_DAY, hold, ["aid", "variant", "bid"], seed)
    model, lo, hi = _fit_log_model(train, seed)
    preds = _predict_log(model, lo, hi, score).select("aid", "variant", "nn_preds")
    rows = hold.select("aid", "variant", "bid", "gold", "imp").join(preds, ["aid", "variant"])
    ranked = metrics.bid_rank(rows)
    result = ranked.select(
        "aid", "variant", "bid", "gold", "imp", "nn_preds",
        metrics.monotone_forecast(F.col("nn_preds"), F.col("bid_rank")).alias("forecast"),
    )
    result.write.mode("overwrite").parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    written.orderBy("aid", "variant").write.mode("overwrite").option("header", True).csv(f"{out}/holdout_csv")
    report = metrics.smape(written.where("gold")).first()
    mono = metrics.monotonicity(written).first()
    log.info("holdout SMAPE %s over %s rows; monotonicity %s over %s ads",
             report["smape"], report["n_rows"], mono["monotonicity"], mono["n_ads"])
    return written


BAG_REPEATS = 2
BAG_FOLDS = 5


def _done(spark: SparkSession, out: str, stage: str) -> bool:
    """Whether ``stage`` left its marker under ``out``."""
    try:
        spark.read.parquet(f"{out}/finished/{stage}")
        return True
    except AnalysisException as e:
        # A stop while the marker was written leaves a folder without files.
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def _finish(spark: SparkSession, out: str, stage: str) -> None:
    """Mark ``stage`` as finished; call it after the stage's last output."""
    spark.createDataFrame([(stage,)], "stage string").coalesce(1).write.mode("overwrite").parquet(f"{out}/finished/{stage}")


def bagged_forecast(spark: SparkSession, root: str, seed: int = 2019, out: str | None = None,
                    parallel_fits: int = 4) -> DataFrame:
    """The whole forecasting run: the holdout model, then five folds by two
    repeats of boosted trees on the final split.

    Stages write under ``out``, each followed by a marker of its own, and a
    rerun with the same ``out`` skips the stages that have one. A job stopped
    anywhere therefore resumes after the last finished stage; each of the ten
    models is a stage, and half-written outputs are written anew. The forecast
    of a request is the mean log-space prediction of all ten models; a
    training row's out-of-fold prediction is the mean of the two models that
    did not see it.
    """
    out = (out or scratch_path(spark, "bagged_forecast")).rstrip("/")
    if not _done(spark, out, "holdout"):
        train_holdout_model(spark, root, seed, f"{out}/holdout")
        _finish(spark, out, "holdout")
    features_path = f"{out}/features"
    if not _done(spark, out, "features"):
        reqs = request_rows(spark, root)
        train, score = split_features(spark, root, inputs.FINAL_LAST_DAY, reqs, ["id", "aid", "bid"], seed)
        train.write.mode("overwrite").parquet(f"{features_path}/train")
        score.write.mode("overwrite").parquet(f"{features_path}/score")
        _finish(spark, out, "features")
    train = spark.read.parquet(f"{features_path}/train")
    score = spark.read.parquet(f"{features_path}/score")
    folded = {r: cut_lineage(folds.assign_folds(train, ["aid", "request_day"], BAG_FOLDS, seed, f"bag{r}"), "bag_folds")
              for r in range(BAG_REPEATS)}

    def fit_one(r: int, i: int) -> None:
        path = f"{out}/models/r{r}_f{i}"
        if _done(spark, out, f"r{r}_f{i}"):
            return
        model_, lo, hi = _fit_log_model(folded[r].where(F.col("fold") != i), seed + 10 * r + i)
        oof = _predict_log(model_, lo, hi, folded[r].where(F.col("fold") == i))
        oof.select("aid", "request_day", "imp", "nn_preds").write.mode("overwrite").parquet(f"{path}/oof")
        _predict_log(model_, lo, hi, score).select("id", "aid", "bid", "nn_preds") \
            .write.mode("overwrite").parquet(f"{path}/final")
        _finish(spark, out, f"r{r}_f{i}")
        s = metrics.smape(spark.read.parquet(f"{path}/oof").withColumn("forecast", F.expm1("nn_preds"))).first()
        log.info("model r%d fold %d: out-of-fold SMAPE %s", r, i, s["smape"])

    # The ten fits are independent Spark jobs; submitting several at once lets
    # their small per-tree stages share the cluster instead of queueing.
    with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
        for f in [pool.submit(fit_one, r, i) for r in range(BAG_REPEATS) for i in range(BAG_FOLDS)]:
            f.result()
    oof = spark.read.parquet(f"{out}/models/*/oof").groupBy("aid", "request_day") \
        .agg(F.avg("nn_preds").alias("nn_preds"))
    oof.orderBy("aid", "request_day").write.mode("overwrite").option("header", True).csv(f"{out}/oof_csv")
    final = spark.read.parquet(f"{out}/models/*/final").groupBy("id", "aid", "bid") \
        .agg(F.avg("nn_preds").alias("nn_preds"))
    final.select("id", "aid", "nn_preds").orderBy("id").write.mode("overwrite").option("header", True) \
        .csv(f"{out}/final_csv")
    return final.select("id", "aid", "bid", "nn_preds")
