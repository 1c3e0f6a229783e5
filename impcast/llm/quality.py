"""Quality classifier: logistic regression on hashed word n-grams.

Words are split into runs of letters and digits and runs of other signs, and
single tokens and neighbouring pairs are hashed into a fixed number of weights.
The model is trained by follow-the-regularised-leader updates on a bounded
sample of labelled documents, in one task, and its weights (1 MB) travel to the
tasks that score all documents as sparse dot products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from impcast.llm.text import bound_batches, fresh_name, id_remainder, mix, pieces, prefix_sums, read_documents, span_hashes

#: Weights of the model, one for each hash value.
FEATURE_BITS = 18

#: Labelled documents that the model is trained on: those with the smallest id hashes.
TRAINING_ROWS = 12_000
EPOCHS = 3

#: Step size and L2 penalty of the updates.
ALPHA, BETA, L2 = 0.3, 0.1, 0.05

#: Bytes by kind: 0 white space, 1 letters and digits (all of other alphabets), 2 other signs.
_KIND = np.full(256, 2, np.uint8)
_KIND[[32, 9, 10, 11, 12, 13]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1

_REPEAT = np.uint64(0x5851F42D4C957F2D)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature number and row of each n-gram of a piece of texts.

    A token right after an equal one makes the same pair whatever it is, so
    that repetition itself is a feature.
    """
    kind = _KIND[data]
    new = np.ones(len(data), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))
    token = kind[starts] > 0
    starts, ends = starts[token], ends[token]
    rows = np.searchsorted(offsets, starts, "right") - 1
    single = span_hashes(prefix_sums(data), starts, ends)
    pair = mix(single[:-1] * np.uint64(31) + single[1:])
    pair[single[:-1] == single[1:]] = _REPEAT
    within = rows[:-1] == rows[1:]
    found = np.concatenate((single, pair[within])) >> np.uint64(64 - FEATURE_BITS)
    return found.astype(np.int64), np.concatenate((rows, rows[:-1][within]))


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numbers, counts = [], []
        for first, data, offsets in pieces(batch["text"]):
            features, rows = _features(data, offsets)
            order = np.argsort(rows, kind="stable")
            ends = np.searchsorted(rows[order], np.arange(len(offsets)))
            for a, b in zip(ends, ends[1:]):
                found, n = np.unique(features[order[a:b]], return_counts=True)
                numbers.append(found.astype(np.int32))
                counts.append((n / np.sqrt(max(1, b - a))).astype(np.float32))
        lists = [pa.array(x, t) for x, t in ((numbers, pa.list_(pa.int32())), (counts, pa.list_(pa.float32())))]
        yield pa.RecordBatch.from_arrays([batch["place"], batch["label"], *lists], ["place", "label", "features", "amounts"])


def _train(sample: pd.DataFrame) -> pd.DataFrame:
    """Follow-the-regularised-leader, one document at a time; the bias is the last weight."""
    sample = sample.sort_values("place")
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    rows = [
        (np.append(f, size - 1), np.append(a, 1.0), y)
        for f, a, y in zip(sample["features"], sample["amounts"], sample["label"])
    ]
    for _ in range(EPOCHS):
        for at, x, y in rows:
            root = np.sqrt(n[at])
            w = -z[at] / ((BETA + root) / ALPHA + L2)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            n[at] += g * g
            z[at] += g - (np.sqrt(n[at]) - root) / ALPHA * w
    weights = -z / ((BETA + np.sqrt(n)) / ALPHA + L2)
    return pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()]})


def train_classifier(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> bytes:
    """Weights fitted to ``labels`` (``doc_id``, ``label`` 0 or 1) on at most ``rows`` documents.

    Null labels and ids are left out; of several labels of a document the
    smallest counts. Without any labelled document all weights are 0 and every
    score is 0.5.
    """
    place = F.xxhash64("doc_id")
    chosen = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = chosen.withColumn("place", place).orderBy("place", "doc_id").limit(rows)
    # The sample's ids are bounded by ``rows``, so they may go to every task.
    sample = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    sample = sample.select("place", F.col("label").cast("int"), "text").mapInArrow(
        _sample_features, "place long, label int, features array<int>, amounts array<float>"
    )
    model = sample.groupBy().applyInPandas(_train, "weights binary").first()
    return bytes(model[0]) if model else bytes(4 * ((1 << FEATURE_BITS) + 1))


def _scorer(weights: bytes):
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        w = np.frombuffer(weights, np.float32).astype(float)
        for texts in batches:
            sums = np.zeros(len(texts))
            for first, data, offsets in pieces(texts):
                features, rows = _features(data, offsets)
                n = len(offsets) - 1
                sums[first : first + n] = np.bincount(rows, w[features], n) / np.sqrt(np.maximum(1, np.bincount(rows, minlength=n)))
            yield pa.array(1 / (1 + np.exp(-np.clip(sums + w[-1], -30, 30))))

    return score


def score_quality(docs: DataFrame, weights: bytes, name: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality, from 0 to 1, as a further column.

    Null texts count as empty; these get the score of the model's bias alone.
    A column that is already called so is replaced. Only texts go to Python.
    """
    bound_batches(docs.sparkSession)
    return docs.drop(name).withColumn(name, _scorer(weights)(F.col("text").cast("string")))


def read_quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))


def is_held_out(doc_id: Column | str) -> Column:
    """The third of all ids whose labels the model never sees."""
    return id_remainder(doc_id, 3) == 1


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a score of 0.5 or more, all columns as they were."""
    name = fresh_name(docs, "score")
    weights = train_classifier(docs, labels.where(~is_held_out("doc_id")))
    return score_quality(docs, weights, name).where(F.col(name) >= 0.5).drop(name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents by a model that saw two thirds of the labels."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    weights = train_classifier(docs, read_quality_labels(spark, folder).where(~is_held_out("doc_id")))
    return score_quality(docs, weights).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
