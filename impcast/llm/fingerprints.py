"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch is the k smallest distinct hashes of a text's five-word shingles.
Sketches of parts merge into that of the whole, and two of them estimate how
much two texts resemble or contain each other. Everything runs as DataFrame
operations on arrays, one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from impcast.llm.text import WORD, read_documents

SKETCH_SIZE = 256
SHINGLE_WORDS = 5

#: Hashes keep 40 bits: few enough to store, enough to tell a document's shingles apart.
HASH_BITS = 40

#: Neighbouring documents that are put in order together. Of a very large corpus
#: each run has more, as the bounds of all runs travel with the plan.
RUN_ROWS = 2_000
MOST_RUNS = 16_384
_BOUNDS_TOGETHER = 128


def sketch(text: Column, k: int = SKETCH_SIZE, n: int = SHINGLE_WORDS) -> Column:
    """The k smallest distinct shingle hashes of a text, ascending.

    A text of fewer than n words has one shingle, all its words. Null texts
    and texts without words have an empty sketch.
    """
    words = F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(WORD), F.lit(0))

    def smallest(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(w) - n, F.lit(0)))
        hashes = F.transform(
            at, lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(w, i + j) for j in range(n)]), 64 - HASH_BITS)
        )
        return F.when(F.size(w) > 0, bottom(F.array_distinct(hashes), k)).otherwise(F.array().cast("array<bigint>"))

    # Binding the words to a lambda variable splits the text once, not once per shingle.
    return F.get(F.transform(F.array(words), smallest), F.lit(0))


def bottom(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    return F.slice(F.sort_array(hashes), 1, k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of two parts together."""
    return bottom(F.array_union(a, b), k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of two texts' shingles; 1 if neither has any."""
    both = merge(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * 2.0**HASH_BITS / F.get(a, F.lit(k - 1)))


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b has too; 1 if a has none."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def encode(a: Column) -> Column:
    """A sketch as text: Base64 of its hashes, five bytes each."""
    digits = F.transform(a, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))


def decode(fingerprint: Column) -> Column:
    """The sketch that ``encode`` wrote."""
    digits, width = F.hex(F.unbase64(fingerprint)), HASH_BITS // 4
    at = F.sequence(F.lit(0), (F.length(digits) / width).cast("int") - 1)
    found = F.transform(at, lambda i: F.conv(F.substr(digits, i * width + 1, F.lit(width)), 16, 10).cast("bigint"))
    return F.when(F.length(digits) > 0, found).otherwise(F.array().cast("array<bigint>"))


def run_of(docs: DataFrame) -> Column:
    """Number of the run that a document belongs to, ascending with ``doc_id``.

    The bounds are quantiles of the ids, so runs are alike in size however the
    ids are spread. Null ids have a run of their own.
    """
    runs = min(MOST_RUNS, 1 + docs.count() // RUN_ROWS)
    shares = [i / runs for i in range(1, runs)] or [0.5]
    bounds = sorted({*(docs.agg(F.percentile_approx("doc_id", shares, 20 * runs)).first()[0] or [0])})
    # Searched in two steps, each over few bounds.
    groups = [bounds[i : i + _BOUNDS_TOGETHER] for i in range(0, len(bounds), _BOUNDS_TOGETHER)]
    array = lambda numbers: f"array({', '.join(f'{x}L' for x in numbers)})"
    below = lambda among: F.size(F.filter(among, lambda bound: bound < F.col("doc_id")))
    group = F.greatest(below(F.expr(array(g[0] for g in groups))) - 1, F.lit(0))
    within = below(F.get(F.expr(f"array({', '.join(map(array, groups))})"), group))
    return F.when(F.col("doc_id").isNull(), -1).otherwise(group * _BOUNDS_TOGETHER + within)


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``sketch`` of each document, and ``next_text``,
    ``next_sketch`` of the one with the next smaller id, after the last the first.

    Runs of neighbouring ids are ordered in one task each; the first document
    of each run is also sent to the run before it. Null texts are empty, and
    repeated ids follow each other in any order.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("run", run_of(docs))
    heads = docs.groupBy("run").agg(F.max("doc_id").alias("head_id"))
    by_run = Window.orderBy(F.desc("run"))
    first = F.max("head_id").over(Window.partitionBy())
    heads = heads.select("run", F.coalesce(F.lead("head_id").over(by_run), first).alias("head_id"))
    # At most one row a run, so texts need not move to find them.
    heads = F.broadcast(heads.withColumnRenamed("run", "head_run"))
    follow = docs.select("doc_id", F.col("text").alias("head_text")).join(heads, F.col("doc_id") == F.col("head_id"))
    follow = follow.dropDuplicates(["head_run"]).select("head_run", "head_text", sketch(F.col("head_text")).alias("head_sketch"))
    order = Window.partitionBy("run").orderBy(F.desc("doc_id"))
    ordered = docs.withColumn("lead_text", F.lead("text").over(order)).withColumn("sketch", sketch(F.col("text")))
    ordered = ordered.withColumn("lead_sketch", F.lead("sketch").over(order))
    return ordered.join(follow, F.col("run") == F.col("head_run"), "left").select(
        "doc_id", "text", "sketch",
        F.coalesce("lead_text", "head_text").alias("next_text"),
        F.coalesce("lead_sketch", "head_sketch").alias("next_sketch"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how well they recognise a document
    whose last third was replaced by the beginning of the next one."""
    docs = with_next(read_documents(spark, folder))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(
        F.substr("text", F.lit(1), F.length("text") - third), F.substr("next_text", F.lit(1), third)
    )
    docs = docs.withColumn("edited", edited)
    docs = docs.withColumn("edited_sketch", sketch(F.col("edited")))
    return docs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        encode(F.col("sketch")).alias("fingerprint"),
        encode(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("n_shingles"),
    )
