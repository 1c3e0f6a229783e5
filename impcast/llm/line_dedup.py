"""Remove passages that repeat across or within documents.

A passage goes if it stands earlier, wherever its lines break. Two things count:

- any run of enough words that also stands earlier;
- adjacent lines that each stand earlier, if they have enough words together.

Lines are normalised, hashed and grouped over the whole corpus. Word runs are
too many for that, so they are compared in groups. The smallest hash among a
run's half-length pieces marks an anchor in it, which is the same wherever the
run stands, and neighbouring runs mostly share one: together they are its
stretch. Only stretches whose anchor stands in several documents are compared,
and single runs only where stretches of one anchor differ. Removed spans keep
their offsets in the original text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impcast.llm.text import lower_ascii, pieces, prefix_sums, read_documents, span_hashes, words
from impcast.runtime import cut_lineage

#: Words that a repeated run, or adjacent repeated lines together, must have to be removed.
PASSAGE_WORDS = 30


def _line_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, lines, digests = [], [], []
        for row, text in enumerate(lower_ascii(batch["text"]).to_pylist()):
            for number, line in enumerate(text.split("\n")):
                if line and not line.isspace():
                    rows.append(row)
                    lines.append(number)
                    digests.append(hashlib.blake2b(" ".join(line.split()).encode(), digest_size=16).digest())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(lines, pa.int32()), pa.array(digests, pa.binary())],
            ["doc_id", "line", "digest"],
        )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the sorted numbers (from 0) of its ``lines`` that stand earlier elsewhere.

    Documents rank by ``doc_id``, nulls first, and lines by their place. Lines
    compare without regard to the case of A-Z and the width of white space;
    blank ones never count. Of rows repeated with the same id, all keep a line
    whose first place is in that id.
    """
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    units = cut_lineage(narrow.mapInArrow(_line_digests, "doc_id long, line int, digest binary"), "lines")
    groups = units.groupBy("digest").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
    later = units.join(groups.where("n > 1").drop("n"), "digest").where(~F.struct("doc_id", "line").eqNullSafe(F.col("first")))
    return later.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))


@dataclass
class _Runs:
    """The runs of ``least`` words in some texts, each with its anchor's hash and its stretch's."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    at: np.ndarray
    rows: np.ndarray
    run: np.ndarray
    anchor: np.ndarray
    stretch: np.ndarray


def _runs(texts: pa.Array, least: int) -> Iterator[_Runs]:
    mark = (least + 1) // 2
    for first, data, offsets in pieces(texts):
        starts, ends, rows = words(data, offsets)
        at = np.arange(max(0, len(starts) - least + 1))
        at = at[rows[at] == rows[at + least - 1]]
        if not len(at):
            none = np.zeros(0, np.uint64)
            yield _Runs(first, data, offsets, starts, ends, at, at, none, none, none)
            continue
        sums = prefix_sums(span_hashes(prefix_sums(data), starts, ends))
        places = np.arange(len(starts) - mark + 1)
        lowest = span_hashes(sums, places, places + mark) >> np.uint64(32) << np.uint64(32) | places.astype(np.uint64)
        width, reach = 1, least - mark + 1
        while width < reach:
            step = min(width, reach - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        anchors = (lowest[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(rows[at], prepend=-1) != 0))
        sizes = np.diff(np.append(new, len(at)))
        stretches = span_hashes(sums, at[new], at[new] + sizes - 1 + least)
        yield _Runs(
            first, data, offsets, starts, ends, at, rows[at], span_hashes(sums, at, at + least),
            np.repeat(span_hashes(sums, anchors[new], anchors[new] + mark), sizes), np.repeat(stretches, sizes),
        )


def _stretches(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for runs in _runs(batch["text"], least):
            new = np.flatnonzero((np.diff(runs.stretch, prepend=~runs.stretch[:1]) != 0) | (np.diff(runs.rows, prepend=-1) != 0))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(runs.first + runs.rows[new])), pa.array(runs.anchor[new].view(np.int64)),
                 pa.array(runs.stretch[new].view(np.int64))],
                ["doc_id", "anchor", "hash"],
            )


def _single_runs(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for runs in _runs(batch["text"], least):
            chosen = _asked(runs, batch["hashes"], runs.stretch)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(runs.first + runs.rows[chosen])), pa.array(runs.run[chosen].view(np.int64))],
                ["doc_id", "hash"],
            )


def _asked(runs: _Runs, hashes: pa.Array, *of_runs: np.ndarray) -> np.ndarray:
    """For each run, whether one of its values is among the hashes of its row."""
    found = np.zeros(len(runs.at), bool)
    bounds = np.searchsorted(runs.rows, np.arange(len(runs.offsets)))
    for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
        own = hashes[runs.first + row]
        if a < b and own.is_valid and len(own):
            wanted = own.values.to_numpy(zero_copy_only=False).view(np.uint64)
            for values in of_runs:
                found[a:b] |= np.isin(values[a:b], wanted)
    return found


def _in_earlier(units: DataFrame) -> DataFrame:
    """``doc_id`` and ``hash`` of units that a document with a smaller id has too."""
    firsts = units.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return units.join(firsts.where("first < last").drop("last"), "hash").where("doc_id > first").select("doc_id", "hash")


def runs_in_earlier(docs: DataFrame, least: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id`` and ``hashes`` of its runs and stretches that stand in a document with a smaller id."""
    units = docs.mapInArrow(partial(_stretches, least=least), "doc_id long, anchor long, hash long")
    met = units.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = cut_lineage(units.join(met, "anchor", "left_semi"), "stretches")
    # Copies of a stretch hold the same runs, so its first document speaks for all of them.
    firsts = cut_lineage(shared.groupBy("anchor", "hash").agg(F.min("doc_id").alias("doc_id")), "first-stretches")
    differ = firsts.groupBy("anchor").count().where("count > 1").select("anchor")
    asked = firsts.join(differ, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))
    texts = docs.join(asked, "doc_id").select("doc_id", "text", "hashes")
    single = cut_lineage(texts.mapInArrow(partial(_single_runs, least=least), "doc_id long, hash long"), "runs")
    found = _in_earlier(shared.select("doc_id", "hash")).unionByName(_in_earlier(single))
    return found.groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))


def _run_spans(texts: pa.Array, hashes: pa.Array, least: int) -> Iterator[list[tuple[int, int]]]:
    """For each text, the spans in code points of words in runs that stand earlier."""
    for runs in _runs(texts, least):
        repeated = _asked(runs, hashes, runs.run, runs.stretch)
        # Within a text, a copy may not overlap the first one.
        order = np.lexsort((runs.at, runs.run, runs.rows))
        new = (np.diff(runs.run[order], prepend=~runs.run[order][:1]) != 0) | (np.diff(runs.rows[order], prepend=-1) != 0)
        firsts = runs.at[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        repeated[order] |= runs.at[order] - firsts >= least
        change = np.zeros(len(runs.starts) + 1, np.int64)
        np.add.at(change, runs.at[repeated], 1)
        np.add.at(change, runs.at[repeated] + least, -1)
        covered = np.cumsum(change)[:-1] > 0
        bounds = np.searchsorted(runs.starts, runs.offsets)
        points = np.concatenate(([0], np.cumsum((runs.data & 0xC0) != 0x80)))
        for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
            edges = np.flatnonzero(np.diff(covered[a:b], prepend=False, append=False)).reshape(-1, 2) + a
            base = points[runs.offsets[row]]
            yield [(int(points[runs.starts[i]] - base), int(points[runs.ends[j - 1]] - base)) for i, j in edges]


def _with_space(text: str, start: int, end: int) -> tuple[int, int]:
    """The span with the white space after it; its line feed only goes if no other text is left on the line."""
    alone = not text[text.rfind("\n", 0, start) + 1 : start].strip()
    while end < len(text) and text[end] != "\n" and text[end].isspace():
        end += 1
    return start, end + (alone and text[end : end + 1] == "\n")


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _cut(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed, left = [], [], []
        runs = _run_spans(batch["text"], batch["hashes"], least)
        for text, lines, found in zip(batch["text"].to_pylist(), batch["lines"].to_pylist(), runs):
            spans = _merge(_passages(text or "", set(lines or ()), least) + [_with_space(text, *x) for x in found])
            at, kept = 0, []
            for start, end in spans:
                kept.append(text[at:start])
                at = end
            texts.append(None if text is None else "".join((*kept, text[at:])))
            removed.append([{"start": a, "end": b} for a, b in spans])
            left.append([{"start": a, "end": b} for a, b in _lines_left(text or "", lines or (), spans)])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(texts, pa.string()), pa.array(removed, kind), pa.array(left, kind)],
            ["doc_id", "text", "removed", "repeated_lines"],
        )


def _lines_left(text: str, repeated: Iterable[int], removed: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Spans of the repeated lines, without their line feeds, that aren't wholly in a removed span."""
    repeated, at = set(repeated), 0
    for number, line in enumerate(text.split("\n") if repeated else ()):
        end = at + len(line)
        if number in repeated and not any(a <= at and end <= b for a, b in removed):
            yield at, end
        at = end + 1


def _passages(text: str, repeated: set[int], least: int) -> list[tuple[int, int]]:
    """Spans of adjacent repeated lines, line feeds included, with at least so many words."""
    spans, start, count, at = [], None, 0, 0
    for number, line in enumerate([*text.split("\n"), None] if repeated else ()):
        if number in repeated or (start is not None and line is not None and not line.strip()):
            start = at if start is None else start
            count += len(line.split())
        elif start is not None:
            if count >= least:
                spans.append((start, min(at, len(text))))
            start, count = None, 0
        at += len(line or "") + 1
    return spans


def remove_repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, the ``removed`` spans, and
    ``repeated_lines``: the spans of lines that stand earlier but stay, as they
    make no passage. Spans are offsets in code points of the original text.
    Null texts stay null.

    Words compare without regard to the case of A-Z and white space. A null id
    counts as the smallest one.
    """
    rank = F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    lines = repeated_lines(docs).select(rank, "lines", F.lit(None).cast("array<long>").alias("hashes"))
    runs = runs_in_earlier(texts.select(rank, "text"), least_words)
    found = lines.unionByName(runs.select("doc_id", F.lit(None).cast("array<int>").alias("lines"), "hashes"))
    found = found.groupBy(F.col("doc_id").alias("found_id")).agg(F.max("lines").alias("lines"), F.max("hashes").alias("hashes"))
    joined = texts.join(found, rank == F.col("found_id"), "left").select("doc_id", "text", "lines", "hashes")
    return joined.mapInArrow(
        partial(_cut, least=least_words),
        "doc_id long, text string, removed array<struct<start:int,end:int>>, repeated_lines array<struct<start:int,end:int>>",
    )


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document or line has."""
    cleaned = remove_repeated_passages(read_documents(spark, folder))
    return cleaned.withColumn("n_removed", F.aggregate("removed", F.lit(0), lambda n, s: n + s["end"] - s["start"]))
