"""Exact top-k set-similarity search: for each query set, the most similar known sets.

Frequent tokens make almost every pair of sets share something, so pairs are
never written as rows. Queries and known sets are dealt into blocks, and each
pair of blocks is one group that counts common tokens in arrays. Only the best
``k`` of each group leave it.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from impcast.operators.tokens import index_tokens, lengths
from impcast.runtime import cut_lineage, dealt

# The function below runs in Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Sets in one block, which bounds the memory of a group.
QUERY_BLOCK, KNOWN_BLOCK = 10_000, 50_000


def _best(queries: pa.Table, known: pa.Table, k: int) -> pa.Table:
    """The ``k`` sets of ``known`` most similar to each of ``queries``, by common tokens in all tokens of both."""
    asked, sets = (x["tokens"].combine_chunks() for x in (queries, known))
    ids, sizes = known["known"].to_numpy(), lengths(sets)
    holders, begins, numbers = index_tokens(sets, asked)
    rows, found, similarity = [], [], []
    at = 0
    for row, size in enumerate(lengths(asked)):
        common = np.zeros(len(ids), np.int32)
        for token in numbers[at : at + size]:
            common[holders[begins[token] : begins[token + 1]]] += 1
        at += size
        near = np.flatnonzero(common)
        score = common[near] / (size + sizes[near] - common[near])
        if len(near) > k:
            enough = score >= np.partition(score, -k)[-k]
            near, score = near[enough], score[enough]
        best = np.lexsort((ids[near], -score))[:k]
        rows += [row] * len(best)
        found.append(near[best])
        similarity.append(score[best])
    places = np.concatenate(found) if found else np.zeros(0, int)
    return pa.table({
        "query": queries["query"].take(pa.array(rows, pa.int64())), "known": known["known"].take(pa.array(places, pa.int64())),
        "similarity": pa.array(np.concatenate(similarity) if found else [], pa.float64()),
    })


def most_similar(queries: DataFrame, known: DataFrame, k: int = 10) -> DataFrame:
    """``query``, ``known``, ``similarity`` and ``rank`` of up to ``k`` known sets for each query set.

    Both tables have an integer id (``query``, ``known``) and ``tokens``, distinct
    texts. Similarity is the share of common tokens in all tokens of both and
    always above 0; ties go to the smaller ``known``.
    """
    queries, known = cut_lineage(queries.select("query", "tokens"), "queries"), cut_lineage(known.select("known", "tokens"), "known-sets")
    queries, known = dealt(queries, "query", QUERY_BLOCK, known, "known", KNOWN_BLOCK)
    schema = StructType([queries.schema["query"], known.schema["known"], StructField("similarity", DoubleType())])
    blocks = ["left_block", "right_block"]
    found = queries.groupBy(*blocks).cogroup(known.groupBy(*blocks)).applyInArrow(lambda a, b: _best(a, b, k), schema)
    best = Window.partitionBy("query").orderBy(F.desc("similarity"), "known")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
