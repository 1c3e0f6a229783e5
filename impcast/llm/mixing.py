"""Mix sources to target weights by systematic sampling.

Each source gets a share of all words in proportion to its weight, but never
more than a fixed multiple of its own size. A document's expected number of
copies is its source's target over its source's size. Running sums of these
along each source, shifted by one random offset, cross integers; a document is
taken once for each one that it crosses.

Documents are summed in order of size, so that short and long ones are taken
evenly and the words taken come near the target. Each source is cut into cells
of bounded row count by size and hash of the id: only the cells' counts are
summed along a whole source, and no task holds a large source.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from impcast.llm.text import WORD, fresh_name, join_on, read_documents
from impcast.runtime import cut_lineage

#: Weights of the sources in code-point order, repeated as often as needed.
SOURCE_WEIGHTS = (5, 2, 1)

#: No source gives more than this multiple of its own words.
MOST_COPIES = 3

#: Rows that one task ranks together.
CELL_ROWS = 1_000


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of each source.

    Targets share the size of all sources by weight. Those above the limit of
    their source are held there and the excess is shared again, which ends at
    one common level: target = min(limit, level * weight). Sources are ordered
    by the level at which they reach their limit; the level sought is the
    largest that results from holding the first k of them.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights))
    limits = sources.select("source", "source_size", weight.alias("weight")).withColumn(
        "limit", F.col("source_size") * F.lit(float(MOST_COPIES))
    )
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    held = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = limits.withColumn("level", (total - held) / open_weight)
    level = F.max("level").over(Window.partitionBy())
    return levels.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def draw_copies(sizes: DataFrame, seed: int = 17, weights: Sequence[float] = SOURCE_WEIGHTS) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``
    for each row of ``sizes`` (``doc_id``, ``source``, ``size``).

    A null source is a source of its own and a null size counts as 0. Sources
    without any words have target 0 and give no copies. Equal rows are drawn
    one by one. The same rows and seed give the same copies in any layout.
    """
    sizes = sizes.withColumn("size", F.coalesce("size", F.lit(0)))
    classed = sizes.withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    slices = classed.groupBy("source", "size_class").agg(
        F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("slices")
    )
    celled = join_on(classed, slices, ["source", "size_class"]).withColumn("slice", F.pmod(key, F.col("slices")))
    along = Window.partitionBy("source").orderBy("size_class", "slice").rowsBetween(Window.unboundedPreceding, -1)
    cells = celled.groupBy("source", "size_class", "slice").agg(F.count("*").alias("rows")).select(
        "source", "size_class", "slice", F.coalesce(F.sum("rows").over(along), F.lit(0)).alias("before")
    )
    # A multiple of 1/2048 keeps the sums exact where a source gives every document whole copies.
    offset = (F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1024)) + 0.5) / 1024
    cells = join_on(cells, source_targets(sizes, weights), ["source"]).withColumn("offset", offset).withColumn(
        "expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )
    in_cell = Window.partitionBy("source", "size_class", "slice").orderBy("size", "doc_id")
    ranked = celled.withColumn("place", F.row_number().over(in_cell))
    crossed = lambda place: F.floor(place * F.col("expected") + F.col("offset"))
    place = F.col("before") + F.col("place")
    return join_on(ranked, cells, ["source", "size_class", "slice"]).select(
        "doc_id", "source", "size", "source_size", "target",
        (crossed(place) - crossed(place - 1)).cast("long").alias("copies"),
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words, written once: texts are read a single time."""
    return cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")


def mix_sources(docs: DataFrame, seed: int = 17, weights: Sequence[float] = SOURCE_WEIGHTS) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, all columns as they were.

    Rows that share an id get the copies drawn for the id's first row.
    """
    name, drawn_id = fresh_name(docs, "copies"), fresh_name(docs, "drawn_id")
    drawn = draw_copies(document_sizes(docs), seed, weights).groupBy(F.col("doc_id").alias(drawn_id)).agg(
        F.max("copies").cast("int").alias(name)
    )
    taken = docs.join(drawn.where(F.col(name) > 0), F.col("doc_id").eqNullSafe(F.col(drawn_id)))
    return taken.withColumn(name, F.explode(F.array_repeat(F.lit(0), F.col(name)))).select(docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, by the sources' weights."""
    drawn = draw_copies(document_sizes(read_documents(spark, folder)))
    return drawn.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
