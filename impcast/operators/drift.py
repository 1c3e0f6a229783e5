"""How the distribution of features differs between training rows and rows to score.

Rows are reduced to counts of each feature's distinct values before anything is
ordered, so frequent values cost one row each. Running shares are summed within
ranges of values and carried over from range to range, so no feature is one
task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impcast.runtime import cut_lineage


def value_counts(rows: DataFrame, is_train: Column, numbers: list[str], categories: list[str]) -> DataFrame:
    """``feature``, its ``number`` or ``category`` (both null if missing), and
    how many training rows (``train``) and rows to score (``request``) hold it."""
    entries = [
        F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 9).alias("number"),
                 F.lit(None).cast("string").alias("category")) for c in numbers
    ] + [
        F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"),
                 F.col(c).cast("string").alias("category")) for c in categories
    ]
    return rows.select(is_train.alias("is_train"), F.explode(F.array(*entries)).alias("e")).groupBy(
        "e.feature", "e.number", "e.category"
    ).agg(F.count_if("is_train").alias("train"), F.count_if(~F.col("is_train")).alias("request"))


def input_drift(rows: DataFrame, is_train: Column, numbers: list[str], categories: list[str]) -> DataFrame:
    """One row per feature with its missing share on either side, and how far the rest lies apart.

    ``distance`` is the greatest difference between the shares of values up to
    any number, or half the summed differences between the shares of categories.
    ``unseen`` is the share of values to score outside the range of the training
    numbers or among no training row's categories. Both are null if a side has
    no values, and a missing share is null if its side has no rows.
    """
    counts = value_counts(rows, is_train, numbers, categories).repartitionByRange("feature", "number", "category")
    # The partition numbers follow the order of the values; writing them fixes both.
    counts = cut_lineage(counts.withColumn("slice", F.spark_partition_id()), "value-counts")
    present = F.col("number").isNotNull() | F.col("category").isNotNull()
    known = {c: F.nullif(F.sum(F.when(present, F.col(c))), F.lit(0)).alias(f"known_{c}") for c in ("train", "request")}
    totals = counts.groupBy("feature").agg(
        F.sum("train").alias("all_train"), F.sum("request").alias("all_request"), *known.values(),
        F.min(F.when(F.col("train") > 0, F.col("number"))).alias("low"),
        F.max(F.when(F.col("train") > 0, F.col("number"))).alias("high"),
    )
    values = counts.where(present)
    earlier = Window.partitionBy("feature").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = values.groupBy("feature", "slice").agg(F.sum("train").alias("t"), F.sum("request").alias("r")).select(
        "feature", "slice", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "tr"]
    )
    within = Window.partitionBy("feature", "slice").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    values = values.withColumn("t", F.sum("train").over(within)).withColumn("r", F.sum("request").over(within))
    # One row per feature: small whatever the size of the input.
    values = values.join(carried, ["feature", "slice"]).join(F.broadcast(totals), "feature")

    is_number = F.col("number").isNotNull()
    apart = lambda a, b: F.abs(a / F.col("known_train") - b / F.col("known_request"))
    new = F.when(is_number, ~F.col("number").between(F.col("low"), F.col("high"))).otherwise(F.col("train") == 0)
    found = values.groupBy("feature").agg(
        F.max(F.when(is_number, apart(F.col("t") + F.col("t_before"), F.col("r") + F.col("r_before")))).alias("gap"),
        (F.sum(F.when(~is_number, apart(F.col("train"), F.col("request")))) / 2).alias("moved"),
        F.sum(F.when(new, F.col("request")).otherwise(0)).alias("unseen"),
    )
    names = rows.sparkSession.createDataFrame([(c,) for c in [*numbers, *categories]], "feature string")
    missing = lambda side: 1 - F.coalesce(f"known_{side}", F.lit(0)) / F.nullif(f"all_{side}", F.lit(0))
    both = F.col("known_train").isNotNull() & F.col("known_request").isNotNull()
    return names.join(totals, "feature", "left").join(found, "feature", "left").select(
        "feature", missing("train").alias("train_missing"), missing("request").alias("request_missing"),
        F.when(both, F.coalesce("gap", "moved")).alias("distance"),
        F.when(both, F.col("unseen") / F.col("known_request")).alias("unseen"),
    )
