"""Shared text handling: reading documents, splitting words, hashing them in bulk."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text hashed at once; the work arrays take some 60 bytes per byte of text.
PIECE_BYTES = 1 << 17
_PIECE_ROWS = 1000

#: Bytes of rows that Spark hands to Python at once; a longer row is a batch alone.
BATCH_BYTES = 8 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers = np.ones((2, 1), np.uint64)


def ship_package(spark: SparkSession) -> None:
    """Let Python workers started later import this package from where the
    session's program found it, whatever folder they start in."""
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    home = str(Path(__file__).resolve().parents[2])
    if home not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([home, *filter(None, paths)])


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of bounded size, however long they are.

    A batch is as many rows as the session says by default, whatever their
    size. A lower bound that the session already has stays.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if in_bytes(spark.conf.get(setting)) > BATCH_BYTES:
        spark.conf.set(setting, str(BATCH_BYTES))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    ship_package(spark)
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def fresh_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equally named columns, with nulls equal, and keep them once."""
    renamed = right.withColumnsRenamed({k: f"{k}__right" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"{k}__right")) for k in keys]
    return left.join(renamed, same, how).drop(*[f"{k}__right" for k in keys])


def id_remainder(doc_id: Column | str, divisor: int) -> Column:
    """Remainder of the CRC-32 of the id's decimal text, which deals rows into fixed folds."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % divisor


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Texts with A-Z lower-cased and nulls made empty."""
    return pc.ascii_lower(pc.fill_null(texts, ""))


def pieces(
    texts: pa.Array, size: int = PIECE_BYTES, lower: bool = True
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text array between rows into pieces of at most ``size`` bytes.

    Yields the index of the first row, the piece's bytes, and the offsets at
    which its rows begin and the last one ends. A longer text is a piece alone.
    A-Z are lower-cased unless told otherwise, and nulls are empty.
    """
    for at in range(0, len(texts), _PIECE_ROWS):
        part = texts.slice(at, _PIECE_ROWS)
        for row, data, offsets in _cut(lower_ascii(part) if lower else pc.fill_null(part, ""), size):
            yield at + row, data, offsets


def _cut(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each word; words end where their row does."""
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~cut[:-1]
    after = np.concatenate((inside[1:], [False])) & ~cut[1:]
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(offsets, starts, "right") - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so nothing newly collides)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of the bytes, from which ``span_hashes`` reads any span."""
    global _powers
    if _powers.shape[1] <= len(data):
        steps = np.full((2, max(len(data) + 1, PIECE_BYTES + 1)), _BASE, np.uint64)
        steps[1] = pow(_BASE, -1, 1 << 64)
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0, : len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers[1, starts])
