"""Draw documents that resemble a target: importance resampling on hashed n-grams.

Every run of up to n words falls into one of a fixed number of buckets. A
bucket's gain is the log of how much likelier it is in the target texts than in
the corpus, and a document weighs the sum of its runs' gains. Gumbel noise
added to the weights makes the highest scores a random draw in which a
document's chance follows its weight.

The draw is exact at any size. Random pivots split the scored rows, all parts
are counted, and only the part that holds the last winner is split again. Rows
that don't win are never sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from impcast.llm.text import pieces, read_documents
from impcast.runtime import cut_lineage

BUCKETS = 10_000

#: Only documents with this many words can be drawn, and this share of them in percent is.
MIN_WORDS, PERCENT = 20, 10

#: Pivots of one counting pass; each pass leaves about one part in so many.
PIVOTS = 32

#: Winners that one task sorts.
SORTED_ROWS = 1_000_000

#: Bytes of words: digits, a-z and all of other scripts. Texts are lower-cased before.
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: CRC-32 of each single byte, by which the checksums of many words advance together.
_STEPS = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)

#: From this length on, words are hashed one by one.
_LONG_WORD = 64

SCORED = "doc_id long, n_words long, n_features long, weight long"

#: What scored rows are ordered by: highest score, then smallest id (null last), then the row's own number.
KEY = ["order", "id", "row"]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each word; words end where their row does."""
    inside = np.concatenate(([False], _WORD_BYTES[data], [False]))
    before, after = inside[:-1].copy(), inside[1:].copy()
    # Between two rows, a word ends and another begins even if no other byte parts them.
    starts, ends = after & ~before, before & ~after
    starts[offsets] |= after[offsets]
    ends[offsets] |= before[offsets]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends), np.searchsorted(offsets, starts, "right") - 1


def _advance(sums: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of what ``sums`` stand for with the bytes from ``starts`` to ``ends`` after it."""
    sums, lengths = sums ^ np.uint32(0xFFFFFFFF), ends - starts
    going = np.flatnonzero(lengths < _LONG_WORD)
    for i in range(_LONG_WORD):
        going = going[lengths[going] > i]
        now = sums[going]
        sums[going] = _STEPS[(now ^ data[starts[going] + i]) & np.uint32(255)] ^ (now >> np.uint32(8))
    sums ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(lengths >= _LONG_WORD):
        sums[i] = zlib.crc32(data[starts[i] : ends[i]], int(sums[i]))
    return sums


def runs(texts: pa.Array, n: int, buckets: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of 1 to n words, joined by a space, as buckets.

    Yields for some texts at a time: which they are, how many words each has,
    and each run's text (counted from the first of them) and bucket.
    """
    space = np.array([0x20], np.uint8)
    for first, data, offsets in pieces(texts):
        starts, ends, rows = _words(data, offsets)
        begins, sums = np.arange(len(starts)), _advance(np.zeros(len(starts), np.uint32), data, starts, ends)
        found = [(rows, sums)]
        for k in range(1, n):
            # A run goes on if the next word stands in the same text.
            going = begins < len(starts) - k
            going[going] = rows[begins[going] + k] == rows[begins[going]]
            begins, sums = begins[going], sums[going]
            sums = _advance(sums, space, np.zeros(len(sums), int), np.ones(len(sums), int))
            sums = _advance(sums, data, starts[begins + k], ends[begins + k])
            found.append((rows[begins], sums))
        texts_of, hashes = (np.concatenate(x) for x in zip(*found))
        size = len(offsets) - 1
        yield slice(first, first + size), np.bincount(rows, minlength=size), texts_of, hashes % np.uint32(buckets)


def _count(batches: Iterator[pa.RecordBatch], n: int, buckets: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for _, _, _, found in runs(batch["text"], n, buckets):
            counts += np.bincount(found, minlength=buckets)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], ["bucket", "runs"])


def bucket_counts(texts: DataFrame, n: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all ``text`` values fall into each bucket."""
    found = texts.select(F.col("text").cast("string")).mapInArrow(partial(_count, n=n, buckets=buckets), "bucket long, runs long")
    counts = np.zeros(buckets, np.int64)
    for bucket, total in found.groupBy("bucket").agg(F.sum("runs")).collect():
        counts[bucket] = total
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed shares in target and corpus, rounded down."""
    buckets, all_s, all_t = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = ((t + 1.0) * (all_s + buckets) / ((s + 1.0) * (all_t + buckets)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], n: int, gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, size, weight = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
        for part, counts, texts_of, found in runs(batch["text"], n, len(gains)):
            words[part] = counts
            size[part] = np.bincount(texts_of, minlength=len(counts))
            np.add.at(weight[part], texts_of, gains[found])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (words, size, weight))], ["doc_id", "n_words", "n_features", "weight"])


def _key(*values: int) -> F.Column:
    return F.struct(*[F.lit(v).cast("long").alias(name) for name, v in zip(KEY, values)])


def select_key(rows: DataFrame, k: int) -> tuple[int, int, int]:
    """The k-th smallest key (``KEY``) of ``rows``, which has that many."""
    key, turn = F.struct(*KEY), 0
    while True:
        turn += 1
        drawn = rows.select(*KEY).orderBy(F.xxhash64("row", F.lit(turn)), "row").limit(PIVOTS)
        pivots = sorted({tuple(r) for r in drawn.collect()})
        keys = F.array(*[_key(*p) for p in pivots])
        # Odd parts hold a pivot's equals, even ones what lies between two pivots.
        part = F.size(F.filter(keys, lambda p: p < key)) + F.size(F.filter(keys, lambda p: p <= key))
        counts = dict(rows.groupBy(part.alias("part")).count().collect())
        for at in range(2 * len(pivots) + 1):
            if k <= counts.get(at, 0):
                break
            k -= counts.get(at, 0)
        if at % 2:
            return pivots[at // 2]
        # The score alone lets the scan skip whole blocks.
        if at:
            below = pivots[at // 2 - 1]
            rows = rows.where((F.col("order") >= below[0]) & (key > _key(*below)))
        if at < 2 * len(pivots):
            above = pivots[at // 2]
            rows = rows.where((F.col("order") <= above[0]) & (key < _key(*above)))


def ranked(rows: DataFrame, count: int) -> DataFrame:
    """``rows``, of which there are ``count``, with ``rank`` from 1 in the order of their keys."""
    ranges = rows.repartitionByRange(-(-count // SORTED_ROWS), *KEY).sortWithinPartitions(*KEY)
    # These ids hold the number of the range in their upper bits and the place in it in the lower 33.
    placed = cut_lineage(ranges.withColumn("place", F.monotonically_increasing_id()), "winners")
    of_range = F.shiftright("place", 33)
    sizes = placed.groupBy(of_range.alias("range")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("range", F.coalesce(before, F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(sizes), of_range == F.col("range")).withColumn("rank", rank).drop("place", "range", "before")


def resample(
    docs: DataFrame, target: DataFrame, n: int = 1, percent: int = PERCENT, min_words: int = MIN_WORDS,
    seed: int = 2024, buckets: int = BUCKETS,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, likelier the more they resemble ``target``.

    Returns ``doc_id``, ``n_features`` (runs of 1 to n words), ``weight``,
    ``score`` and ``rank`` for each row of ``docs``. Drawn documents are ranked
    from the highest score on, ties by the smaller id; ``rank`` is null for the
    others. Null and empty texts, in ``target`` too, have no words and weigh 0. Repeated rows
    count as often as they stand there, and each can be drawn. A null id comes
    last among ties. Texts of any length count in full.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    gains = bucket_gains(bucket_counts(docs, n, buckets), bucket_counts(target, n, buckets))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = docs.mapInArrow(partial(_weigh, n=n, gains=gains), SCORED).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    )
    scored = cut_lineage(scored.select(
        "*", (-F.col("score")).alias("order"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"),
        F.monotonically_increasing_id().alias("row"),
    ), "scored")
    able = F.col("n_words") >= min_words
    wanted = scored.where(able).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    wins = able & (F.struct(*KEY) <= _key(*select_key(scored.where(able), wanted)))
    return ranked(scored.where(wins), wanted).select(*columns, "rank").unionByName(
        scored.where(~wins).select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of all documents, likelier the more their words resemble the benchmark's."""
    return resample(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
