"""Readers of the five raw ad tables.

Each reader checks the stored schema against the declared one before any row is
read (only Parquet footers are touched), then types and cleans the rows with
built-in expressions. Readers return lazy DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impcast.functions import parsing as P
from impcast.functions.calendar import SECONDS_PER_DAY, calendar_columns
from impcast.sources import schemas

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with an incompatible type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.LongType):
        return isinstance(stored, _INTEGRAL)
    if isinstance(declared, T.DoubleType):
        return isinstance(stored, _INTEGRAL + _FLOATING)
    return type(stored) is type(declared)


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, failing early on a mismatch."""
    declared = schemas.RAW_TABLES[name]
    raw = spark.read.parquet(table_path(root, name))
    stored = {f.name: f.dataType for f in raw.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif not _compatible(stored[f.name], f.dataType):
            problems.append(f"column {f.name} is {stored[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


# --- impressions -----------------------------------------------------------

FLOAT_MEASURES = ["bid", "pctr", "quality_ecpm", "totalEcpm"]

#: Rows that one task searches for repeats. All of them lie in its memory, often twice
#: as they are sorted or counted next, so a larger log gets more tasks and not larger ones.
ROWS_TOGETHER = 250_000


def clean_impressions(raw: DataFrame) -> DataFrame:
    """One row per impression id (repeats are exact copies); NaN becomes null.

    Few rows are repeats, so they are shuffled by ``id`` before any are dropped:
    looking for repeats within each file first would hold nearly all its rows in
    memory for nothing. The many ids keep a hot ad or user from skewing this.
    """
    cleaned = raw.select(
        *[c for c in raw.columns if c not in FLOAT_MEASURES],
        *[P.nan_to_null(c).alias(c) for c in FLOAT_MEASURES],
    ).select(*schemas.IMPRESSIONS.fieldNames())
    # Left to itself, Spark merges partitions by their compressed size, which is small here.
    parts = raw.count() // ROWS_TOGETHER
    many = parts > raw.sparkSession.sparkContext.defaultParallelism
    return (cleaned.repartition(parts, "id") if many else cleaned.repartition("id")).dropDuplicates(["id"])


def read_impressions(spark: SparkSession, root: str, first_day: int | None = None,
                     last_day: int | None = None) -> DataFrame:
    """Deduplicated impressions, optionally only of UTC days ``first_day`` to
    ``last_day``.

    The day range is applied to the raw rows as a ``request_timestamp`` range,
    before deduplication (copies share their timestamp), so Parquet skips row
    groups outside it and the deduplicating shuffle moves only the days asked for.
    """
    raw = load_table(spark, root, "impressions")
    if first_day is not None:
        raw = raw.where(F.col("request_timestamp") >= F.lit(first_day * SECONDS_PER_DAY))
    if last_day is not None:
        raw = raw.where(F.col("request_timestamp") < F.lit((last_day + 1) * SECONDS_PER_DAY))
    return clean_impressions(raw)


def enrich_impressions(imps: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``request_day`` (UTC) and local ``wday``, ``hour``, ``minute``, ``period_id``."""
    cal = calendar_columns("request_timestamp", tz)
    return imps.select("*", *[c.alias(n) for n, c in cal.items()])


# --- ad_static -------------------------------------------------------------

STATIC_INT_COLUMNS = ["create_timestamp", "advertiser", "good_id", "good_type", "ad_type_id"]


def clean_ad_static(raw: DataFrame) -> DataFrame:
    """Text ids to integers (anything but optional minus and digits gives -1) and
    size lists to integer-text tokens (a null list gives ``['-1']``)."""
    return raw.select(
        "aid",
        *[P.lenient_int(c).alias(c) for c in STATIC_INT_COLUMNS],
        P.size_tokens("ad_size").alias("ad_size"),
    )


def read_ad_static(spark: SparkSession, root: str) -> DataFrame:
    return clean_ad_static(load_table(spark, root, "ad_static"))


# --- user_profiles ---------------------------------------------------------

USER_INT_COLUMNS = ["age", "gender", "education", "consuptionAbility", "os", "connectionType"]
USER_LIST_COLUMNS = ["area", "status", "work", "behavior"]


def clean_user_profiles(raw: DataFrame) -> DataFrame:
    """Integer codes with nulls as -1, comma lists as token arrays (``['-1']`` if missing)."""
    exprs = {c: P.fill_int(c) for c in USER_INT_COLUMNS}
    exprs.update({c: P.split_tokens(c) for c in USER_LIST_COLUMNS})
    return raw.select(
        "uid", *[exprs[f.name].alias(f.name) for f in schemas.USER_PROFILES.fields if f.name != "uid"]
    )


def read_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return clean_user_profiles(load_table(spark, root, "user_profiles"))


# --- ad_requests -----------------------------------------------------------

REQUEST_INT_COLUMNS = ["aid", "create_timestamp", "ad_size", "ad_type_id", "good_type", "good_id", "advertiser"]


def clean_ad_requests(raw: DataFrame) -> DataFrame:
    """Missing integers as -1 and ``ad_size_list``, a one-token text array."""
    filled = {c: P.fill_int(c) for c in REQUEST_INT_COLUMNS}
    return raw.select(
        "id",
        filled["aid"].alias("aid"),
        filled["create_timestamp"].alias("create_timestamp"),
        filled["ad_size"].alias("ad_size"),
        F.array(filled["ad_size"].cast("string")).alias("ad_size_list"),
        filled["ad_type_id"].alias("ad_type_id"),
        filled["good_type"].alias("good_type"),
        filled["good_id"].alias("good_id"),
        filled["advertiser"].alias("advertiser"),
        "delivery_periods",
        "crowd_direction",
        "bid",
    )


def read_ad_requests(spark: SparkSession, root: str) -> DataFrame:
    return clean_ad_requests(load_table(spark, root, "ad_requests"))


# --- ad_operations ---------------------------------------------------------

OPERATION_COLUMNS = ["seq", "aid", "op_time", "op_day", "op_type", "field", "value"]


def with_op_day(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    return raw.withColumn("op_day", P.op_day("op_time", tz))


def clean_ad_operations(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Readable edit lines in file order, each with its UTC ``op_day``; repeats kept."""
    return with_op_day(raw, tz).where(F.col("op_day").isNotNull()).select(*OPERATION_COLUMNS)


def ad_operation_rejects(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Edit lines whose time cannot be read, with the reason."""
    return (
        with_op_day(raw, tz)
        .where(F.col("op_day").isNull())
        .select(
            "seq", "aid", "op_time", "op_type", "field", "value",
            F.lit("unreadable op_time").alias("reason"),
        )
    )


def read_ad_operations(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    return clean_ad_operations(load_table(spark, root, "ad_operations"), tz)
