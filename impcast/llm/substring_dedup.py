"""Remove every byte of a text that lies in a long string which also stands elsewhere.

A string of 200 bytes stands for the suffix that begins with it. Comparing all
suffixes would move many times the corpus, so they are compared in groups. The
smallest hash among a string's short substrings marks an anchor in it, which
is the same wherever the string stands; neighbouring strings mostly share one.
The strings of an anchor repeat

- nowhere, if the 48 bytes after the anchor don't;
- all of them, if the whole stretch that they cover repeats;
- else each for itself, and only for these the single strings are counted.

Counts are summed over shards of the corpus (see ``counting``), and no string,
however frequent, gathers its places in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impcast.llm.counting import ASK_SCHEMA, answer, ask, take_totals
from impcast.llm.text import pieces, prefix_sums, read_documents, span_hashes

#: Length in bytes of the strings that may stand only once.
LENGTH = 200

#: Bytes hashed to choose an anchor, and compared after it at first.
_MARK = 16
_CORE = 48

#: Bytes of text that one task compares together.
SHARD_BYTES = 16_000_000


@dataclass
class _Piece:
    """Some texts, and their anchors with the first and last string (by start) of each."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray
    anchors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def core(self) -> np.ndarray:
        return span_hashes(self.sums, self.anchors, self.anchors + _CORE)

    def stretch(self, length: int) -> np.ndarray:
        return span_hashes(self.sums, self.low, self.high + length)


def _read(texts: pa.Array, length: int) -> Iterator[_Piece]:
    reach = length - _CORE + 1
    for first, data, offsets in pieces(texts, lower=False):
        sums, none = prefix_sums(data), np.zeros(0, np.int64)
        starts = np.zeros(len(data) + 1, np.int32)
        fits = np.diff(offsets) >= length
        np.add.at(starts, offsets[:-1][fits], 1)
        np.add.at(starts, offsets[1:][fits] - length + 1, -1)
        starts = np.flatnonzero(np.cumsum(starts))
        if not len(starts):
            yield _Piece(first, data, offsets, sums, none, none, none)
            continue
        at = np.arange(len(data) - _MARK + 1)
        least = span_hashes(sums, at, at + _MARK) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
        width = 1
        while width < reach:
            step = min(width, reach - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchors = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.diff(anchors, prepend=-1))
        last = np.append(new[1:], len(starts)) - 1
        yield _Piece(first, data, offsets, sums, anchors[new], starts[new], starts[last])


def _keys(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of cores and stretches, their counts, and the place of both for each anchor."""
    found = [(p.core(), p.stretch(length)) for p in _read(texts, length)]
    cores, stretches = (np.concatenate(x) if found else np.zeros(0, np.uint64) for x in (zip(*found) if found else ((), ())))
    keys, places, counts = np.unique(np.concatenate((cores, stretches)), return_inverse=True, return_counts=True)
    return keys, counts, places[: len(cores)], places[len(cores) :]


def _inner(piece: _Piece, chosen: np.ndarray) -> np.ndarray:
    """Starts of all strings of the chosen anchors."""
    low, sizes = piece.low[chosen], (piece.high - piece.low + 1)[chosen]
    return np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _settle(texts: pa.Array, answers: pa.Table, buckets: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor: whether its whole stretch repeats, and whether its strings must be counted."""
    keys, counts, core, stretch = _keys(texts, length)
    totals = take_totals(keys, counts, answers, buckets)
    return totals[stretch] > 1, totals[core] > totals[stretch]


def _strings(texts: pa.Array, open_: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of the strings of open anchors, their counts, and the place of each string."""
    found, at = [np.zeros(0, np.uint64)], 0
    for piece in _read(texts, length):
        starts = _inner(piece, open_[at : at + len(piece.low)])
        at += len(piece.low)
        found.append(span_hashes(piece.sums, starts, starts + length))
    keys, places, counts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    return keys, counts, places


def _texts(docs: pa.Table) -> pa.Array:
    return docs["text"].combine_chunks() if docs.num_rows else pa.array([], pa.string())


def _remove(docs: pa.Table, first: pa.Table, second: pa.Table, buckets: int, length: int) -> pa.Table:
    texts = _texts(docs)
    whole, open_ = _settle(texts, first, buckets, length)
    keys, counts, places = _strings(texts, open_, length)
    repeated = take_totals(keys, counts, second, buckets)[places] > 1
    anchor = string = 0
    spans, kept = [], []
    for piece in _read(texts, length):
        here = slice(anchor, anchor + len(piece.low))
        anchor = here.stop
        single = _inner(piece, open_[here])
        single, string = single[repeated[string : string + len(single)]], string + len(single)
        change = np.zeros(len(piece.data) + length + 1, np.int64)
        np.add.at(change, piece.low[whole[here]], 1)
        np.add.at(change, piece.high[whole[here]] + length, -1)
        np.add.at(change, single, 1)
        np.add.at(change, single + length, -1)
        covered = np.cumsum(change)[: len(piece.data)] > 0
        for a, b in zip(piece.offsets, piece.offsets[1:]):
            edges = np.flatnonzero(np.diff(covered[a:b], prepend=False, append=False))
            spans.append([{"start": int(x), "end": int(y)} for x, y in edges.reshape(-1, 2)])
            kept.append(piece.data[a:b][~covered[a:b]].tobytes())
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table({"doc_id": docs["doc_id"], "kept": pa.array(kept, pa.binary()), "removed": pa.array(spans, kind)})


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, the ``kept`` bytes of each text, and the ``removed`` spans in bytes.

    A byte goes if any ``length`` bytes around it also start elsewhere in the
    same text or another one; all copies go. Strings never cross texts and are
    judged on the texts as given. Null and shorter texts lose nothing.
    ``length`` is 64 at least. Repeated rows count as texts of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shards = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES
    buckets = 16 + shards
    dealt = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(shards)).cast("int")).groupBy("shard")

    def ask_anchors(docs: pa.Table) -> pa.Table:
        keys, counts, _, _ = _keys(_texts(docs), length)
        return ask(docs["shard"][0].as_py(), keys, counts, buckets)

    def ask_strings(docs: pa.Table, answers: pa.Table) -> pa.Table:
        _, open_ = _settle(_texts(docs), answers, buckets, length)
        keys, counts, _ = _strings(_texts(docs), open_, length)
        return ask(docs["shard"][0].as_py(), keys, counts, buckets)

    def remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
        of_round = [answers.filter(pc.equal(answers["round"], n)) for n in (1, 2)]
        return _remove(docs, *of_round, buckets, length)

    first = answer(dealt.applyInArrow(ask_anchors, ASK_SCHEMA))
    second = answer(dealt.cogroup(first.groupBy("shard")).applyInArrow(ask_strings, ASK_SCHEMA))
    both = first.withColumn("round", F.lit(1)).unionByName(second.withColumn("round", F.lit(2)))
    return dealt.cogroup(both.groupBy("shard")).applyInArrow(
        remove, "doc_id long, kept binary, removed array<struct<start:long,end:long>>"
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when all 200-byte strings that repeat are removed."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
