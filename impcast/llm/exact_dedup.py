"""Exact deduplication of an incoming batch against an immutable snapshot.

A snapshot keeps one row per distinct text (its SHA-256 digest, the document
that stays, the number of copies), dealt into shards by digest, and a static
binary-fuse filter per shard. Digests of a new batch are screened by the
filters; only those that may be known are joined with the exact rows, where
all 32 digest bytes are compared. Texts that are new to the snapshot are
grouped among themselves.

Copies are counted before any shuffle, so a text that fills a third of the
corpus is one row per task there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from impcast.llm.fuse_filter import build_filter, may_contain
from impcast.llm.text import fresh_name, lower_ascii, read_documents
from impcast.runtime import cut_lineage

#: Distinct texts per shard; a shard's filter takes about 9 bits for each.
SHARD_KEYS = 100_000


@dataclass(frozen=True)
class Snapshot:
    """Distinct texts of past batches, with a filter for each shard of them."""

    texts: DataFrame
    filters: DataFrame
    shards: int


def _digests(texts: pa.Array) -> list[bytes]:
    return [hashlib.sha256(x.as_buffer()).digest() for x in lower_ascii(texts.cast(pa.large_string()))]


def _digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = _digests(batch["text"])
        keys = pa.array([int.from_bytes(x[:8], "big", signed=True) for x in found], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(found, pa.binary()), keys], ["doc_id", "digest", "key"]
        )


def _append_digest(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(name, pa.array(_digests(batch["text"]), pa.binary()))


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` (SHA-256 of the text with A-Z lower-cased) and
    ``key`` (its first eight bytes) of each row; a null text counts as empty."""
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(_digest_rows, "doc_id long, digest binary, key long")


def _grouped(digests: DataFrame, shards: int) -> DataFrame:
    return digests.groupBy("digest", "key").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("copies")
    ).withColumn("shard", F.pmod("key", F.lit(shards)).cast("int"))


def _shard_filter(shard: pa.Table) -> pa.Table:
    keys = np.unique(shard["key"].to_numpy().view(np.uint64))
    return pa.table({"shard": shard["shard"][:1], "filter": pa.array([build_filter(keys)], pa.binary())})


def build_snapshot(digests: DataFrame, shards: int) -> Snapshot:
    """Freeze the texts of ``digests``; both of its tables are written once."""
    texts = cut_lineage(_grouped(digests, shards), "snapshot-texts")
    filters = texts.select("shard", "key").groupBy("shard").applyInArrow(_shard_filter, "shard int, filter binary")
    return Snapshot(texts, cut_lineage(filters, "snapshot-filters"), shards)


def _screen(batch: pa.Table, filters: pa.Table) -> pa.Table:
    keys = batch["key"].to_numpy().view(np.uint64)
    known = may_contain(filters["filter"][0].as_py(), keys) if len(filters) else np.zeros(len(keys), bool)
    return batch.append_column("may_be_known", pa.array(known))


def match_batch(digests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """One row per distinct text of a batch: ``digest``, ``keep_id``, ``group_size``.

    A text that the snapshot has keeps the snapshot's document; of new texts
    the largest ``doc_id`` stays. Sizes count the copies in both.
    """
    columns = ["digest", "key", "keep_id", "copies", "shard"]
    new = _grouped(digests, snapshot.shards).select(columns)
    screened = new.groupBy("shard").cogroup(snapshot.filters.groupBy("shard")).applyInArrow(
        _screen, "digest binary, key long, keep_id long, copies long, shard int, may_be_known boolean"
    )
    screened = cut_lineage(screened, "screened")
    known = snapshot.texts.select("digest", F.col("keep_id").alias("known_id"), F.col("copies").alias("known_copies"))
    checked = screened.where("may_be_known").join(known, "digest", "left").select(
        "digest",
        F.when(F.col("known_copies").isNull(), F.col("keep_id")).otherwise(F.col("known_id")).alias("keep_id"),
        (F.col("copies") + F.coalesce("known_copies", F.lit(0))).alias("group_size"),
    )
    return checked.unionByName(
        screened.where("not may_be_known").select("digest", "keep_id", F.col("copies").alias("group_size"))
    )


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Groups of equal texts: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` for every row of ``docs``.

    The later half of the id range is the snapshot and the earlier half the
    batch, so the largest ``doc_id`` of a group always stays. A null id ranks
    below all others. Rows repeated with the same id and text are all marked
    as kept; ``drop_duplicates`` keeps one of them. No rows give no rows.
    """
    digests = cut_lineage(text_digests(docs), "digests")
    rows, low, high = digests.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    middle = 0 if low is None else (low + high) // 2
    shards = max(1, -(-rows // SHARD_KEYS))
    late = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    snapshot = build_snapshot(digests.where(late), shards)
    matched = cut_lineage(match_batch(digests.where(~late), snapshot), "matched")
    untouched = snapshot.texts.join(matched, "digest", "left_anti")
    groups = matched.unionByName(untouched.select("digest", "keep_id", F.col("copies").alias("group_size")))
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were.

    Rows that repeat both id and text count as copies too.
    """
    digest, rows = fresh_name(docs, "text_digest"), fresh_name(docs, "equal_rows")
    kept_id, kept_digest = fresh_name(docs, "kept_id"), fresh_name(docs, "kept_digest")
    kept = duplicate_groups(docs).where("kept").groupBy(
        F.col("doc_id").alias(kept_id), F.unhex("text_sha256").alias(kept_digest)
    ).agg(F.count("*").alias(rows))
    kept = cut_lineage(kept, "kept")
    schema = StructType([*docs.schema.fields, StructField(digest, BinaryType())])
    marked = docs.mapInArrow(partial(_append_digest, name=digest), schema)
    found = marked.join(
        kept, F.col(digest).eqNullSafe(F.col(kept_digest)) & marked["doc_id"].eqNullSafe(F.col(kept_id))
    )
    once = found.where(F.col(rows) == 1)
    if not kept.where(F.col(rows) > 1).isEmpty():
        once = once.unionByName(found.where(F.col(rows) > 1).dropDuplicates([digest]))
    return once.select(docs.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which copy of each text stays."""
    return duplicate_groups(read_documents(spark, folder))
