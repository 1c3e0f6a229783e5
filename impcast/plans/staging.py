"""Jobs that read, validate, profile and stage the five raw ad tables.

``stage_raw_inputs`` is the first stage of the forecasting pipeline: it writes a
typed, cleaned copy of each table plus a rejects table, and reports how many
rows went where. The ``read_*`` jobs expose each cleaned table on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impcast.functions import parsing as P
from impcast.runtime import scratch_path
from impcast.sources import readers, schemas

RAW_TABLE_NAMES = ["impressions", "ad_static", "user_profiles", "ad_operations", "ad_requests"]


# --- plain readers -----------------------------------------------------------

def read_impressions(spark: SparkSession, root: str) -> DataFrame:
    """One row per impression id, NaN measures as null; schema checked first."""
    return readers.read_impressions(spark, root)


def read_ad_static(spark: SparkSession, root: str) -> DataFrame:
    """Static ad attributes with lenient integer ids (-1 when unreadable) and integer-text size tokens."""
    return readers.read_ad_static(spark, root)


def read_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """User profiles with integer codes (-1 when missing) and comma lists split into token arrays."""
    return readers.read_user_profiles(spark, root)


def read_ad_requests(spark: SparkSession, root: str) -> DataFrame:
    """Ad configurations to forecast, missing integers as -1, with the size as a one-token list."""
    return readers.read_ad_requests(spark, root)


def read_ad_operations(spark: SparkSession, root: str, tz: str = "UTC", rejects_path: str | None = None) -> DataFrame:
    """Readable edit lines in file order with their day; unreadable lines are
    written to a rejects table (under the checkpoint folder unless a path is
    given) before the readable ones are returned."""
    raw = readers.load_table(spark, root, "ad_operations")
    path = rejects_path or scratch_path(spark, "ad_operations_rejects")
    readers.ad_operation_rejects(raw, tz).write.mode("overwrite").parquet(path)
    return readers.clean_ad_operations(raw, tz).orderBy("seq")


READ_IMPRESSIONS_SQL = """
SELECT id, request_timestamp, position, uid, aid, imp_ad_size,
       CASE WHEN isnan(bid) THEN NULL ELSE bid END AS bid,
       CASE WHEN isnan(pctr) THEN NULL ELSE pctr END AS pctr,
       CASE WHEN isnan(quality_ecpm) THEN NULL ELSE quality_ecpm END AS quality_ecpm,
       CASE WHEN isnan(totalEcpm) THEN NULL ELSE totalEcpm END AS totalEcpm
FROM (SELECT *, row_number() OVER (PARTITION BY id) AS copy_no FROM impressions)
WHERE copy_no = 1
"""

READ_AD_STATIC_SQL = """
SELECT aid,
  coalesce(CASE WHEN regexp_full_match(create_timestamp, '\\s*-?[0-9]+\\s*')
           THEN try_cast(regexp_extract(create_timestamp, '-?[0-9]+') AS BIGINT) END, -1) AS create_timestamp,
  coalesce(CASE WHEN regexp_full_match(advertiser, '\\s*-?[0-9]+\\s*')
           THEN try_cast(regexp_extract(advertiser, '-?[0-9]+') AS BIGINT) END, -1) AS advertiser,
  coalesce(CASE WHEN regexp_full_match(good_id, '\\s*-?[0-9]+\\s*')
           THEN try_cast(regexp_extract(good_id, '-?[0-9]+') AS BIGINT) END, -1) AS good_id,
  coalesce(CASE WHEN regexp_full_match(good_type, '\\s*-?[0-9]+\\s*')
           THEN try_cast(regexp_extract(good_type, '-?[0-9]+') AS BIGINT) END, -1) AS good_type,
  coalesce(CASE WHEN regexp_full_match(ad_type_id, '\\s*-?[0-9]+\\s*')
           THEN try_cast(regexp_extract(ad_type_id, '-?[0-9]+') AS BIGINT) END, -1) AS ad_type_id,
  CASE WHEN ad_size IS NULL THEN ['-1']
       ELSE list_transform(string_split(ad_size, ','),
              lambda t: coalesce(CAST(CAST(trunc(try_cast(trim(t) AS DOUBLE)) AS BIGINT) AS VARCHAR), '-1'))
  END AS ad_size
FROM ad_static
"""

READ_USER_PROFILES_SQL = """
SELECT uid,
  coalesce(age, -1) AS age, coalesce(gender, -1) AS gender,
  CASE WHEN area IS NULL OR trim(area) = '' THEN ['-1'] ELSE string_split(area, ',') END AS area,
  CASE WHEN status IS NULL OR trim(status) = '' THEN ['-1'] ELSE string_split(status, ',') END AS status,
  coalesce(education, -1) AS education, coalesce(consuptionAbility, -1) AS consuptionAbility,
  coalesce(os, -1) AS os,
  CASE WHEN work IS NULL OR trim(work) = '' THEN ['-1'] ELSE string_split(work, ',') END AS work,
  coalesce(connectionType, -1) AS connectionType,
  CASE WHEN behavior IS NULL OR trim(behavior) = '' THEN ['-1'] ELSE string_split(behavior, ',') END AS behavior
FROM user_profiles
"""

READ_AD_REQUESTS_SQL = """
SELECT id, coalesce(aid, -1) AS aid, coalesce(create_timestamp, -1) AS create_timestamp,
  coalesce(ad_size, -1) AS ad_size, [CAST(coalesce(ad_size, -1) AS VARCHAR)] AS ad_size_list,
  coalesce(ad_type_id, -1) AS ad_type_id, coalesce(good_type, -1) AS good_type,
  coalesce(good_id, -1) AS good_id, coalesce(advertiser, -1) AS advertiser,
  delivery_periods, crowd_direction, bid
FROM ad_requests
"""

# Day number of an edit time read in UTC: '0' is day 0 and the impossible date
# 20190230 is read as 20190301 00:00:00.
OPERATION_DAY_SQL = """
CASE WHEN op_time = '0' THEN 0
     WHEN regexp_full_match(op_time, '20190230[0-9]{6}') THEN 17956
     WHEN regexp_full_match(op_time, '[0-9]{14}')
       THEN CAST(floor(epoch(try_strptime(op_time, '%Y%m%d%H%M%S')) / 86400) AS BIGINT)
END
"""

READ_AD_OPERATIONS_SQL = f"""
SELECT seq, aid, op_time, op_day, op_type, field, value
FROM (SELECT *, {OPERATION_DAY_SQL} AS op_day FROM ad_operations)
WHERE op_day IS NOT NULL
"""


# --- staging -----------------------------------------------------------------

def _row_text(df: DataFrame) -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]))


def operation_rejects(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Edit lines rejected by staging, one row each with the first failing rule."""
    day = P.op_day("op_time", tz)
    reason = (
        F.when(day.isNull(), F.lit("unreadable op_time"))
        .when((F.col("field") == 4) & ~P.schedule_is_valid("value"), F.lit("invalid schedule"))
        .when((F.col("field") == 3) & ~P.targeting_is_valid("value"), F.lit("invalid targeting"))
    )
    return raw.select(F.lit("ad_operations").alias("table_name"), _row_text(raw).alias("row"), reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def request_rejects(raw: DataFrame) -> DataFrame:
    reason = (
        F.when(~P.schedule_is_valid("delivery_periods"), F.lit("invalid schedule"))
        .when(~P.targeting_is_valid("crowd_direction"), F.lit("invalid targeting"))
    )
    return raw.select(F.lit("ad_requests").alias("table_name"), _row_text(raw).alias("row"), reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def staged_operations(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    ok = (
        P.op_day("op_time", tz).isNotNull()
        & ((F.col("field") != 4) | P.schedule_is_valid("value"))
        & ((F.col("field") != 3) | P.targeting_is_valid("value"))
    )
    return readers.clean_ad_operations(raw.where(ok), tz)


def staged_requests(raw: DataFrame) -> DataFrame:
    ok = P.schedule_is_valid("delivery_periods") & P.targeting_is_valid("crowd_direction")
    return readers.clean_ad_requests(raw.where(ok))


def stage_raw_inputs(spark: SparkSession, root: str, out: str | None = None, tz: str = "UTC") -> DataFrame:
    """Write typed staged copies of the five tables and a rejects table under
    ``out`` (a fresh folder under the checkpoint root by default).

    Every write is an overwrite, so a rerun after a stop replaces the staged
    output instead of appending to it. Returns per-table row accounting read
    back from what was written.
    """
    out = (out or scratch_path(spark, "staged")).rstrip("/")
    raw = {name: readers.load_table(spark, root, name) for name in RAW_TABLE_NAMES}
    staged = {
        "impressions": readers.clean_impressions(raw["impressions"]),
        "ad_static": readers.clean_ad_static(raw["ad_static"]),
        "user_profiles": readers.clean_user_profiles(raw["user_profiles"]),
        "ad_operations": staged_operations(raw["ad_operations"], tz),
        "ad_requests": staged_requests(raw["ad_requests"]),
    }
    rejects = operation_rejects(raw["ad_operations"], tz).unionByName(request_rejects(raw["ad_requests"]))
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    for name, df in staged.items():
        if name == "impressions":
            readers.enrich_impressions(df, tz).write.mode("overwrite").partitionBy("request_day") \
                .parquet(f"{out}/{name}")
        else:
            df.write.mode("overwrite").parquet(f"{out}/{name}")

    read_counts = [
        raw[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_read"))
        for name in RAW_TABLE_NAMES
    ]
    staged_counts = [
        spark.read.parquet(f"{out}/{name}").agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_staged"))
        for name in RAW_TABLE_NAMES
    ]
    reject_counts = spark.read.parquet(f"{out}/rejects").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_rejected")
    )
    reads = read_counts[0]
    for df in read_counts[1:]:
        reads = reads.unionByName(df)
    stages = staged_counts[0]
    for df in staged_counts[1:]:
        stages = stages.unionByName(df)
    joined = reads.join(stages, "table_name").join(reject_counts, "table_name", "left")
    rejected = F.coalesce("rows_rejected", F.lit(0).cast("long"))
    return joined.select(
        "table_name", "rows_read",
        (F.col("rows_read") - F.col("rows_staged") - rejected).alias("rows_duplicate"),
        rejected.alias("rows_rejected"),
        "rows_staged",
    )


SCHEDULE_VALID_SQL = """
coalesce(regexp_full_match({c}, '[0-9]+(,[0-9]+){{6}}')
  AND list_bool_and(list_transform(string_split({c}, ','),
        lambda m: length(m) <= 15 AND try_cast(m AS BIGINT) < 281474976710656)), false)
"""

TARGETING_VALID_SQL = """
coalesce({c} = 'all' OR list_bool_and(list_transform(string_split({c}, '|'),
  lambda p: regexp_matches(p, '^(age|gender|area|status|education|consuptionAbility|os|work|connectionType|behavior|device):'))), false)
"""

STAGE_RAW_INPUTS_SQL = f"""
WITH ops AS (
  SELECT *, {OPERATION_DAY_SQL} AS op_day FROM ad_operations
), op_rejects AS (
  SELECT count(*) AS n FROM ops
  WHERE op_day IS NULL
     OR (field = 4 AND NOT {SCHEDULE_VALID_SQL.format(c='value')})
     OR (field = 3 AND NOT {TARGETING_VALID_SQL.format(c='value')})
), req_rejects AS (
  SELECT count(*) AS n FROM ad_requests
  WHERE NOT {SCHEDULE_VALID_SQL.format(c='delivery_periods')}
     OR NOT {TARGETING_VALID_SQL.format(c='crowd_direction')}
)
SELECT 'impressions' AS table_name, count(*) AS rows_read, count(*) - count(DISTINCT id) AS rows_duplicate,
       0 AS rows_rejected, count(DISTINCT id) AS rows_staged FROM impressions
UNION ALL SELECT 'ad_static', count(*), 0, 0, count(*) FROM ad_static
UNION ALL SELECT 'user_profiles', count(*), 0, 0, count(*) FROM user_profiles
UNION ALL SELECT 'ad_operations', count(*), 0, (SELECT n FROM op_rejects), count(*) - (SELECT n FROM op_rejects)
  FROM ad_operations
UNION ALL SELECT 'ad_requests', count(*), 0, (SELECT n FROM req_rejects), count(*) - (SELECT n FROM req_rejects)
  FROM ad_requests
"""


# --- profiling ----------------------------------------------------------------

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """Rows, non-null count, mean, min and max of every numeric column, in one
    aggregation pass over the table (partial aggregates, a single-row result)."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        x = F.col(c).cast("double")
        if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)):
            x = F.when(~F.isnan(x), x)
        aggs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).alias("non_null"), F.avg(x).alias("mean"),
            F.min(x).alias("min_value"), F.max(x).alias("max_value"),
        ).alias(c))
    one = df.agg(*aggs)
    stats = one.select("_rows", F.explode(F.array(*[F.col(c) for c in cols])).alias("s"))
    return stats.select(
        F.lit(name).alias("table_name"), F.col("s.column_name").alias("column_name"),
        F.col("_rows").alias("rows"), F.col("s.non_null").alias("non_null"), F.col("s.mean").alias("mean"),
        F.col("s.min_value").alias("min_value"), F.col("s.max_value").alias("max_value"),
    )


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every integer or floating column of the five raw tables as stored."""
    out = None
    for name in RAW_TABLE_NAMES:
        prof = profile_table(readers.load_table(spark, root, name), name)
        out = prof if out is None else out.unionByName(prof)
    return out


def _summary_sql() -> str:
    parts = []
    for name in RAW_TABLE_NAMES:
        for f in schemas.RAW_TABLES[name].fields:
            if isinstance(f.dataType, T.LongType):
                x = f"CAST({f.name} AS DOUBLE)"
            elif isinstance(f.dataType, T.DoubleType):
                x = f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END"
            else:
                continue
            parts.append(
                f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                f"count({x}) AS non_null, avg({x}) AS mean, min({x}) AS min_value, max({x}) AS max_value "
                f"FROM {name}"
            )
    return "\nUNION ALL ".join(parts)


TABLE_SUMMARY_SQL = _summary_sql()
