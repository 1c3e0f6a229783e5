"""Static binary-fuse filters: set membership in about nine bits a key.

A filter never misses a key it was built from and takes about one foreign key
in 256 for its own. It is built once and can't be changed.
"""

from __future__ import annotations

import math
import struct

import numpy as np

from impcast.llm.text import mix

_HEAD = struct.Struct("<QIII")


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots in neighbouring segments, and the one-byte fingerprint, of each key."""
    h = mix(keys + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack((first, second, third)).astype(np.int64), ((h ^ (h >> np.uint64(40))) & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A filter over distinct 64-bit keys."""
    n = max(2, len(keys))
    segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, -(-int(n * factor) // segment) - 2)
    for attempt in range(1, 1000):
        seed = attempt * 0x9E3779B97F4A7C15 % (1 << 64)
        slots, prints = _slots(keys, seed, segment, segments)
        order = _peel(slots, (segments + 2) * segment)
        if order is not None:
            break
        segments += segments // 20 + 1 if attempt % 8 == 0 else 0
    else:
        raise ValueError("keys must be distinct")
    table = np.zeros((segments + 2) * segment, np.uint8)
    for own, at in reversed(order):
        # A key's free slot is still zero, so the sum over all three leaves the others.
        table[at] = prints[own] ^ table[slots[0, own]] ^ table[slots[1, own]] ^ table[slots[2, own]]
    return _HEAD.pack(seed, segment, segments, len(keys)) + table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Keys in rounds, each with a slot that no later key uses; None if some keys have none."""
    keys = np.arange(slots.shape[1])
    degree = np.bincount(slots.ravel(), minlength=size)
    total = np.bincount(slots.ravel(), np.tile(keys, 3), minlength=size)
    rounds, left = [], len(keys)
    while left:
        at = np.flatnonzero(degree == 1)
        own, first = np.unique(total[at].astype(np.int64), return_index=True)
        if not len(own):
            return None
        rounds.append((own, at[first]))
        gone = slots[:, own].ravel()
        np.subtract.at(degree, gone, 1)
        np.subtract.at(total, gone, np.tile(own, 3).astype(float))
        left -= len(own)
    return rounds


def may_contain(blob: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; False is certain."""
    seed, segment, segments, count = _HEAD.unpack_from(blob)
    if not count:
        return np.zeros(len(keys), bool)
    table = np.frombuffer(blob, np.uint8, offset=_HEAD.size)
    slots, prints = _slots(keys, seed, segment, segments)
    return table[slots[0]] ^ table[slots[1]] ^ table[slots[2]] == prints
