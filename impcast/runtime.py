"""Session-level helpers: checkpoint folder, lineage cuts and size checks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or write scratch tables put them under this folder,
    never under a machine-local temporary directory. When the setting is absent
    the warehouse folder is used instead.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        # Unset: fall back to a folder in the warehouse, which a cluster keeps on
        # shared storage just like its tables.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = f"{warehouse.rstrip('/')}/_impcast_checkpoints"
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext uses the configured checkpoint folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return checkpoint_root(spark)


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and
    read it back.

    The plan is computed once (a reliable RDD checkpoint would compute it
    twice unless cached), the copy survives executor loss, iterative plans
    (random walks, repeated joins) stop growing, and the read-back table
    carries file statistics the planner uses for its join choices.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one run's scratch table."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a job has written a table to ``path`` to the end."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def bounded_count(df: DataFrame, limit: int) -> int:
    """Count rows of ``df`` but stop reading after ``limit + 1`` rows.

    Used before anything is broadcast or brought to the driver: the answer is
    exact up to ``limit`` and ``limit + 1`` means "too large".
    """
    return df.limit(limit + 1).count()


def dealt(left: DataFrame, left_key: str, left_rows: int, right: DataFrame, right_key: str, right_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``left_block`` and ``right_block``, for comparing all rows of one with all of the other.

    Each pair of blocks is a group of about ``left_rows`` and ``right_rows`` rows,
    in which every pair of rows meets once. Rows are dealt by their keys, and
    copied once for each block of the other table.
    """
    of_left, of_right = 1 + left.count() // left_rows, 1 + right.count() // right_rows

    def block(key: str, blocks: int) -> F.Column:
        return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")

    def every(blocks: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    return (left.select("*", block(left_key, of_left).alias("left_block"), every(of_right).alias("right_block")),
            right.select("*", every(of_left).alias("left_block"), block(right_key, of_right).alias("right_block")))
