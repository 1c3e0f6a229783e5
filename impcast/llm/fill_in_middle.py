"""Fill-in-the-middle training texts: move a middle part of each text to its end.

A model trained on such texts learns to write what belongs between two given
parts. Texts are cut at line ends, so that every part is made of whole lines.
The cuts and the form depend only on the seed and the document's id. All work
on texts is done on whole Arrow columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from impcast.llm.text import fresh_name, read_documents

#: Marks before the prefix, the suffix and the middle. Texts that hold one of them stay as they are.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Share in percent of texts that are rearranged, and of these with the suffix first.
RATE, SUFFIX_FIRST = 100, 50

#: Bytes of text that are cut at once; a longer text is cut alone.
_SLICE_BYTES = 16 << 20

OUTPUTS = {"n_units": LongType(), "form": StringType(), "prefix_chars": LongType(), "middle_chars": LongType(), "output": StringType()}


def _units(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The lines of all texts with their ends, and where each text's lines begin in them."""
    pieces = pc.split_pattern(texts, "\n")
    parents, flat = pc.list_parent_indices(pieces).to_numpy(), pc.list_flatten(pieces)
    last = np.append(parents[1:] != parents[:-1], True)[: len(parents)]
    ends = pa.array(["\n", ""], texts.type).take(pa.array(last.astype(np.int8)))
    # What follows a text's last line end is a line only if it isn't empty.
    real = ~last | (pc.binary_length(flat).to_numpy() > 0)
    flat = pc.binary_join_element_wise(flat, ends, pa.scalar("", texts.type)).filter(pa.array(real))
    return np.concatenate(([0], np.cumsum(np.bincount(parents[real], minlength=len(texts))))), flat


def _joined(units: pa.Array, parents: np.ndarray, chosen: np.ndarray, rows: int) -> pa.Array:
    """The chosen units of each row as one text."""
    offsets = np.concatenate(([0], np.cumsum(np.bincount(parents[chosen], minlength=rows))))
    lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), units.filter(pa.array(chosen)))
    return pc.binary_join(lists, pa.scalar("", units.type))


def rearrange(texts: pa.Array, draws: np.ndarray, rate: int, suffix_first: int) -> list[pa.Array]:
    """The columns of ``OUTPUTS`` for ``texts`` and their four random numbers each."""
    texts, rows = pc.fill_null(texts, "").cast(pa.large_string()), len(texts)
    starts, units = _units(texts)
    counts = np.diff(starts)
    cuts = np.sort(draws[:, :2] % (counts + 1)[:, None], axis=1)
    parents = np.repeat(np.arange(rows), counts)
    ordinals = np.arange(len(parents)) - starts[parents]
    roles = (ordinals >= cuts[parents, 0]).astype(np.int8) + (ordinals >= cuts[parents, 1])
    prefix, middle, suffix = (_joined(units, parents, roles == role, rows) for role in range(3))

    marked = [pc.match_substring(texts, mark).to_numpy(zero_copy_only=False) for mark in (PREFIX, SUFFIX, MIDDLE)]
    plain = np.any([counts == 0, *marked, draws[:, 2] % 100 >= rate], axis=0)
    spm = draws[:, 3] % 100 < suffix_first
    mark = lambda x: pa.scalar(x, pa.large_string())
    join = lambda *parts: pc.binary_join_element_wise(*parts, mark(""))
    form = np.where(plain, "plain", np.where(spm, "spm", "psm"))
    output = pc.if_else(
        pa.array(plain), texts,
        pc.if_else(
            pa.array(spm), join(mark(SUFFIX), suffix, mark(PREFIX), prefix, mark(MIDDLE), middle),
            join(mark(PREFIX), prefix, mark(SUFFIX), suffix, mark(MIDDLE), middle),
        ),
    )
    lengths = [pc.if_else(pa.array(plain), None, pc.utf8_length(x)).cast(pa.int64()) for x in (prefix, middle)]
    return [pa.array(counts, pa.int64()), pa.array(form, pa.string()), *lengths, output]


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, at = np.cumsum(sizes), 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, done + _SLICE_BYTES, "right")))
        yield at, end
        at = end


def _transform(
    batches: Iterator[pa.RecordBatch], text: str, draws: list[str], names: list[str], rate: int, suffix_first: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, end in _slices(batch[text]):
            part = batch.slice(at, end - at)
            numbers = np.column_stack([part[x].to_numpy() for x in draws])
            made = rearrange(part[text], numbers, rate, suffix_first)
            made[-1] = made[-1].cast(batch.schema.field(text).type)
            kept = part.select([x for x in part.schema.names if x not in draws])
            yield pa.RecordBatch.from_arrays([*kept.columns, *made], [*kept.schema.names, *names])


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> tuple[DataFrame, dict]:
    """``docs`` with the columns of ``OUTPUTS``, and what each of them is called.

    A column's name gets underscores before it where ``docs`` has one of that
    name. ``n_units`` counts the lines, ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain``, and ``output`` is
    the rearranged text. Null and empty texts and those that hold a mark are
    plain: their output is the text itself (null: empty) and they have no
    lengths. Repeated rows are treated alike, a null id like an empty one, and
    texts of any length are cut as a whole.
    """
    columns = {x: fresh_name(docs, x) for x in OUTPUTS}
    draws = [fresh_name(docs, f"draw_{i}") for i in range(4)]
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    numbers = {x: F.conv(F.substring(key, 8 * i + 1, 8), 16, 10).cast("long") for i, x in enumerate(draws)}
    docs = docs.withColumn("text", F.col("text").cast("string"))
    schema = StructType([*docs.schema.fields, *(StructField(columns[x], kind) for x, kind in OUTPUTS.items())])
    work = partial(_transform, text="text", draws=draws, names=list(columns.values()), rate=rate, suffix_first=suffix_first)
    return docs.withColumns(numbers).mapInArrow(work, schema), columns


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(
        F.concat(second, middle, first)
    )


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged, with digests of its new text and of the one restored from it."""
    made, _ = fill_in_middle(read_documents(spark, folder).select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
