"""Count hashed keys over all shards of a corpus and tell each shard its own keys' totals.

Each shard asks with its distinct keys, cut into buckets by hash range. A
bucket adds the counts up and answers with one bit a key and the totals that
differ from the shard's own counts. Keys are never sent back: a shard knows
their order. Frequent keys are one entry a shard, so none makes a bucket large.
Only buckets that have keys are sent, so there are never more rows than keys,
however many shards and buckets there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ASK_SCHEMA = "bucket int, shard int, keys binary, counts binary"
ANSWER_SCHEMA = "bucket int, shard int, changed binary, totals binary"


def _planes(values: np.ndarray) -> bytes:
    """Integers byte by byte: first all lowest bytes, then the next. High bytes
    of small numbers are zeros then, which compress to nothing."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def bucket_bounds(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that sorted keys fall into, and where each one's part begins and the last one ends."""
    half = np.uint64(32)
    own = ((keys >> half) * np.uint64(buckets) >> half).astype(np.int32)
    firsts = np.flatnonzero(np.diff(own, prepend=-1))
    return own[firsts], np.append(firsts, len(keys))


def pack_keys(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, list[bytes]]:
    """Buckets of sorted keys, and the keys of each as one value: their distances from the one before."""
    numbers, at = bucket_bounds(keys, buckets)
    return numbers, [_planes(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(at, at[1:])]


def unpack_keys(data: pa.Scalar) -> np.ndarray:
    return np.cumsum(_from_planes(data), dtype=np.uint64)


def ask(shard: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.Table:
    """A shard's distinct sorted keys and how often it has each of them."""
    numbers, packed = pack_keys(keys, buckets)
    _, at = bucket_bounds(keys, buckets)
    counts = counts.astype(np.uint64)
    return pa.table({
        "bucket": pa.array(numbers), "shard": pa.array([shard] * len(numbers), pa.int32()), "keys": pa.array(packed, pa.binary()),
        "counts": pa.array([_planes(counts[a:b]) for a, b in zip(at, at[1:])], pa.binary()),
    })


def _add_up(asked: pa.Table) -> pa.Table:
    keys, counts = [unpack_keys(x) for x in asked["keys"]], [_from_planes(x) for x in asked["counts"]]
    known, places = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(places, np.concatenate(counts), len(known)).astype(np.uint64)
    at, changed, sent = 0, [], []
    for own in counts:
        total = totals[places[at : at + len(own)]]
        at += len(own)
        changed.append(np.packbits(total != own).tobytes())
        sent.append(_planes(total[total != own]))
    return pa.table({
        "bucket": asked["bucket"], "shard": asked["shard"],
        "changed": pa.array(changed, pa.binary()), "totals": pa.array(sent, pa.binary()),
    })


def answer(asked: DataFrame) -> DataFrame:
    return asked.groupBy("bucket").applyInArrow(_add_up, ANSWER_SCHEMA)


def take_totals(keys: np.ndarray, counts: np.ndarray, answers: pa.Table, buckets: int) -> np.ndarray:
    """The counts of a shard's keys over all shards."""
    numbers, at = bucket_bounds(keys, buckets)
    places, totals = {int(b): i for i, b in enumerate(numbers)}, counts.astype(np.int64)
    for bucket, changed, sent in zip(answers["bucket"].to_pylist(), answers["changed"], answers["totals"]):
        own = totals[at[places[bucket]] : at[places[bucket] + 1]]
        own[np.unpackbits(np.frombuffer(changed.as_buffer(), np.uint8), count=len(own)).astype(bool)] = _from_planes(sent)
    return totals
