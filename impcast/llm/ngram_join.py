"""Near-duplicate documents: similarity join on word n-grams with adaptive prefixes.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold. Shingles are ordered from rare to frequent. If two sets
are similar enough, their prefixes of ``size - least overlap + m`` shingles
share at least m. Each document picks its m by the estimated cost of the
candidates that its prefix brings: the longer the prefix, the more shared
shingles a candidate needs before it is verified on the whole sets.

Equal sets are joined once. Large groups of near copies are not compared pair
by pair: each set is first verified against the one it shares most with, and
afterwards only pairs from different groups are looked for. Pairs that a parity
sketch of both sets proves too different are never made, and only texts of the
pairs that remain are moved. No link that could change a group is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from impcast.llm.components import connected_components
from impcast.llm.text import bound_batches, fresh_name, join_on, mix, pieces, prefix_sums, read_documents, span_hashes, words
from impcast.runtime import bounded_count, cut_lineage

#: Counters of the frequency sketch (4 MB in all), however many shingles there are.
CELL_BITS = 20
_BLOCK = 1 << 16

#: Most shared shingles that a prefix may ask for (below 8), and what verifying a pair costs in postings read.
MOST_SHARED = 6
VERIFY_COST = 20

#: 64-bit words of a set's parity sketch: bit k tells whether an odd number of its shingles fall to k.
#: Differences that fall to the same bit hide each other, so the bits must outnumber those of usual texts by far.
PARITY = [f"parity{i}" for i in range(16)]

#: Most document ids that are broadcast (some 30 MB); more are joined by shuffle.
BROADCAST_IDS = 1_000_000


def shingle_sets(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of each text; with fewer than n
    words the whole text is one shingle, and texts without words are left out."""
    for first, data, offsets in pieces(texts):
        starts, ends, rows = words(data, offsets)
        if not len(rows):
            continue
        hashes = span_hashes(prefix_sums(data), starts, ends)
        begins = np.flatnonzero(np.diff(rows, prepend=-1))
        stops = np.append(begins[1:], len(rows))
        joined = hashes.copy()
        for k in range(1, n):
            # A text's last n - 1 positions run into the next text; they are cut off below.
            joined[:-k] = mix(joined[:-k] * np.uint64(31) + hashes[k:])
        for row, a, b in zip(rows[begins], begins, stops):
            if b - a < n:
                whole = np.array([b - a], np.uint64)
                for h in hashes[a:b]:
                    whole = mix(whole * np.uint64(31) + h)
                yield first + int(row), whole
            else:
                yield first + int(row), np.unique(joined[a : b - n + 1])


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << CELL_BITS, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            found = [s for _, s in shingle_sets(batch["text"].slice(at, 1000), n)]
            if found:
                cells, times = np.unique(_cells(np.concatenate(found)), return_counts=True)
                counts[cells] += times
    blocks = counts.astype(np.int32).reshape(-1, _BLOCK)
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(len(blocks)), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())], ["block", "counts"]
    )


def _add(blocks: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), np.int32).astype(np.int64) for x in blocks["counts"])
    total = np.minimum(total, 2**31 - 1).astype(np.int32)
    return pa.table({"block": blocks["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def shingle_frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """Sketch of all shingles' document counts: a fixed number of counters, each
    shared by the shingles of one hash range. No count is too low."""
    blocks = docs.select(F.col("text").cast("string")).mapInArrow(partial(_count, n=n), "block int, counts binary")
    rows = blocks.groupBy("block").applyInArrow(_add, "block int, counts binary").collect()
    if not rows:
        return np.zeros(1 << CELL_BITS, np.int32)
    return np.frombuffer(b"".join(bytes(x["counts"]) for x in sorted(rows, key=lambda x: x["block"])), np.int32)


def _prefix(shingles: np.ndarray, frequencies: np.ndarray, noise: float, percent: int) -> tuple[int, np.ndarray]:
    """Shared shingles to ask for, and the prefix that this takes."""
    counts = frequencies[_cells(shingles)]
    order = np.lexsort((shingles, counts))
    overlap = -(-len(shingles) * percent // 100)
    choices = min(MOST_SHARED, overlap)
    base = len(shingles) - overlap
    # Every candidate is met at least m times, so postings / m bounds their number.
    postings = np.cumsum(np.maximum(1, counts[order[: base + choices]] - noise))[base:]
    m = int(np.argmin(postings * (1 + VERIFY_COST / np.arange(1, choices + 1)))) + 1
    return m, shingles[order[: base + m]]


def _signatures(
    batches: Iterator[pa.RecordBatch], n: int, percent: int, frequencies: np.ndarray
) -> Iterator[pa.RecordBatch]:
    noise = float(np.median(frequencies))
    for batch in batches:
        sizes, keys = np.zeros(batch.num_rows, np.int64), [None] * batch.num_rows
        shared, prefixes = np.zeros(batch.num_rows, np.int32), [None] * batch.num_rows
        parity = np.zeros((batch.num_rows, len(PARITY)), np.int64)
        for row, s in shingle_sets(batch["text"], n):
            sizes[row] = len(s)
            keys[row] = np.array([s.sum(), mix(s ^ np.uint64(len(s))).sum()], np.uint64).tobytes()
            shared[row], prefix = _prefix(s, frequencies, noise, percent)
            prefixes[row] = prefix.view(np.int64)
            odd = np.bincount((s % np.uint64(64 * len(PARITY))).astype(np.int64), minlength=64 * len(PARITY)) % 2
            parity[row] = np.packbits(odd.astype(bool)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes), pa.array(keys, pa.binary()), pa.array(shared),
             pa.array(prefixes, pa.list_(pa.int64())), *[pa.array(x) for x in parity.T.copy()]],
            ["doc_id", "size", "key", "shared", "prefix", *PARITY],
        )


def _can_link(left: str, right: str, percent: int) -> Column:
    """False where the sketches prove two sets too different.

    Two sets differ by at least as many shingles as their parity sketches differ
    by bits, and sets that link by at most (100 - percent) / (100 + percent) of
    the sum of their sizes.
    """
    size, other = F.col(f"{left}.size"), F.col(f"{right}.size")
    bits = reduce(add, [F.bit_count(F.col(f"{left}.{c}").bitwiseXOR(F.col(f"{right}.{c}"))) for c in PARITY])
    return (F.least(size, other) * 100 >= F.greatest(size, other) * percent) & (
        bits * (100 + percent) <= (size + other) * (100 - percent)
    )


def _compare(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            left, right = dict(shingle_sets(part["of_a"], n)), dict(shingle_sets(part["of_b"], n))
            similar = np.zeros(part.num_rows, bool)
            for row in left.keys() & right.keys():
                common = len(np.intersect1d(left[row], right[row], assume_unique=True))
                similar[row] = common * 100 >= (len(left[row]) + len(right[row]) - common) * percent
            yield part.select(["a", "b"]).filter(pa.array(similar))


def _few(ids: DataFrame) -> DataFrame:
    """``ids``, marked for broadcast if a count shows that they are few enough."""
    return F.broadcast(ids) if bounded_count(ids, BROADCAST_IDS) <= BROADCAST_IDS else ids


def _verified(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole texts are similar enough."""
    asked = pairs.select(F.col("a").alias("asked")).union(pairs.select("b")).distinct()
    # Only texts that a pair asks for are moved.
    texts = docs.join(_few(asked), F.col("doc_id") == F.col("asked"), "left_semi")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("of_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b")
    return both.mapInArrow(partial(_compare, n=n, percent=percent), "a long, b long")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Documents link at a Jaccard similarity of ``percent`` / 100 or more, and
    ``component_id`` is the smallest id that links lead to. Null texts and
    texts without words have no shingles and stand alone. Repeated rows give
    repeated rows. Null ids, and ids that different texts share, stand alone.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    frequencies = shingle_frequencies(docs, n)
    rows = cut_lineage(docs.mapInArrow(
        partial(_signatures, n=n, percent=percent, frequencies=frequencies),
        f"doc_id long, size long, key binary, shared int, prefix array<long>, {', '.join(f'{c} long' for c in PARITY)}",
    ), "signatures")
    repeated = _repeats(rows)
    if repeated:
        texts = rows.groupBy("doc_id").agg(F.count_distinct(F.coalesce("key", F.lit(b""))).alias("texts"))
        rows = join_on(rows, texts, ["doc_id"]).withColumn("key", F.when(F.col("texts") == 1, F.col("key"))).drop("texts")
    sets = cut_lineage(
        rows.where("key is not null and doc_id is not null").groupBy("key").agg(F.min("doc_id").alias("id")), "sets"
    )
    first_rows = rows.join(_few(sets.select("id")), F.col("doc_id") == F.col("id"), "left_semi")
    if repeated:
        first_rows, docs = first_rows.dropDuplicates(["doc_id"]), docs.dropDuplicates(["doc_id"])
    # Size and shingles to share travel as one number, which makes the many postings smaller.
    postings = first_rows.select(
        F.col("doc_id").alias("id"), (F.col("size") * 8 + F.col("shared")).alias("info"), F.explode("prefix").alias("shingle")
    )
    met = postings.groupBy("shingle").agg(
        F.count("*").alias("sets"), F.min(F.col("info") % 8).alias("least")
    )
    postings = cut_lineage(postings.join(met.where("sets > 1").drop("sets"), "shingle"), "postings")
    # A set can only be similar to another if it meets others often enough.
    able = postings.groupBy("id").agg(F.count("*").alias("met"), F.least(F.min("least"), F.first(F.col("info") % 8)).alias("asked"))
    able = cut_lineage(able.where("met >= asked").select("id", "met"), "able")
    postings = postings.join(able, "id")
    sketches = first_rows.select(F.col("doc_id").alias("id"), "size", *PARITY)
    sketches = cut_lineage(sketches.join(able, "id", "left_semi"), "sketches")

    # Of near copies, the one with the fewest changes of its own meets the others most often and links to most of them.
    hubs = postings.groupBy("shingle").agg(F.max_by("id", "met").alias("hub"))
    nearest = postings.join(hubs, "shingle").where("id <> hub").groupBy(F.col("id").alias("a"), "hub").count().groupBy("a").agg(
        F.max_by("hub", F.struct("count", -F.col("hub"))).alias("b")
    )
    nearest = nearest.join(sketches.alias("x"), F.col("a") == F.col("x.id")).join(sketches.alias("y"), F.col("b") == F.col("y.id"))
    nearest = cut_lineage(nearest.where(_can_link("x", "y", percent)).select("a", "b"), "nearest")
    links = cut_lineage(_verified(nearest, docs, n, percent), "near-links")
    roots = connected_components(links)

    grouped = postings.join(roots, postings["id"] == roots["node"], "left").select(
        "shingle", "id", (F.col("info") % 8).alias("shared"), F.coalesce("root", "id").alias("root")
    )
    # Shingles that stand in the very same sets count as one, as often as they are: a pair then meets a few times, not at each.
    open_shingles = grouped.groupBy("shingle").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.xxhash64(F.bit_xor(F.xxhash64("id")), F.count("*")).alias("holders")
    ).where("low < high")
    grouped = grouped.join(open_shingles.select("shingle", "holders"), "shingle").groupBy("holders", "id").agg(
        F.count("*").alias("shingles"), F.first("shared").alias("shared"), F.first("root").alias("root")
    )
    grouped = cut_lineage(grouped, "open-postings").join(sketches, "id")
    crossing = grouped.alias("x").join(grouped.alias("y"), F.col("x.holders") == F.col("y.holders")).where(
        (F.col("x.root") < F.col("y.root")) & _can_link("x", "y", percent)
    )
    crossing = crossing.groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b")).agg(
        F.sum(F.least("x.shingles", "y.shingles")).alias("met"), F.first(F.least("x.shared", "y.shared")).alias("asked")
    )
    crossing = cut_lineage(crossing.where("met >= asked").select("a", "b"), "crossing")
    links = links.unionByName(_verified(crossing, docs, n, percent))
    roots = connected_components(links)

    groups = sets.join(roots, sets["id"] == roots["node"], "left").select("key", F.coalesce("root", "id").alias("root"))
    return rows.join(groups, "key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id"),
    )


def _repeats(rows: DataFrame) -> bool:
    return not rows.groupBy("doc_id").count().where("count > 1").isEmpty()


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: of each group the smallest id stays, all columns as they were."""
    name = fresh_name(docs, "group_id")
    groups = similar_groups(docs, n, percent)
    dropped = groups.where("component_id < doc_id").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col(name), "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return similar_groups(read_documents(spark, folder), n=4, percent=85)
