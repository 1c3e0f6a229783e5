"""Exact and approximate quantiles that scale past one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one map,
so a global exact quantile over a huge column would land in a single task.
Here exact quantiles work on the table of distinct values with their counts,
which partial aggregation builds without moving repeated values. A small
table is finished on the driver; a large one is ranked in value ranges, each
range in its own task, and only the values at the wanted ranks come back.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest number of distinct values finished on the driver.
FREQUENCY_LIMIT = 200_000
# Value ranges of the distributed rank search, and the accuracy of the
# approximate pass that draws their bounds.
RANGES = 256
ACCURACY = 10_000


def _value_at_ranks(counts: list[tuple[float, int]], ranks: list[int]) -> dict[int, float]:
    """Values at zero-based ``ranks`` of a sorted ``(value, count)`` list."""
    out, seen, i = {}, 0, 0
    wanted = sorted(set(ranks))
    for v, c in counts:
        seen += c
        while i < len(wanted) and wanted[i] < seen:
            out[wanted[i]] = v
            i += 1
    for r in wanted[i:]:
        out[r] = counts[-1][0]
    return out


def frequencies(df: DataFrame, column: str) -> DataFrame:
    """``(v, c)``: distinct non-null values of ``column`` with their counts."""
    return df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("c")
    )


def _ranks_distributed(freq: DataFrame, ranks: list[int]) -> dict[int, float]:
    """Values at ``ranks`` of a large ``(v, c)`` table.

    Range bounds come from one approximate quantile pass; each range gets its
    running counts from its own window task and is offset by the sizes of the
    lower ranges (a few hundred numbers). The wanted ranks (a bounded list) are
    matched against the running intervals with a broadcast of that list only.
    """
    spark = freq.sparkSession
    probs = [k / RANGES for k in range(1, RANGES)]
    bounds = sorted(set(freq.agg(F.percentile_approx("v", probs, ACCURACY)).first()[0] or []))
    splits = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<double>")
    banded = freq.withColumn("_b", F.size(F.filter(splits, lambda b: F.col("v") > b)))
    sizes = sorted((int(r["_b"]), int(r["n"])) for r in banded.groupBy("_b").agg(F.sum("c").alias("n")).collect())
    offsets, acc = [], 0
    for b, c in sizes:
        offsets.append((b, acc))
        acc += c
    offset_df = spark.createDataFrame(offsets, "_b int, _off long")
    running = F.sum("c").over(Window.partitionBy("_b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1))
    cum = banded.join(F.broadcast(offset_df), "_b").select(
        "v", "c", (F.col("_off") + F.coalesce(running, F.lit(0))).alias("_before")
    )
    wanted = spark.createDataFrame([(int(r),) for r in sorted(set(ranks))], "r long")
    hits = cum.join(
        F.broadcast(wanted), (F.col("r") >= F.col("_before")) & (F.col("r") < F.col("_before") + F.col("c"))
    ).select("r", "v").collect()
    return {int(h["r"]): float(h["v"]) for h in hits}


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> list[float | None]:
    """Linearly interpolated quantiles (NumPy's default) of a numeric column.

    Nulls are skipped. Returns ``None`` for every probability when the column
    has no values.
    """
    freq = frequencies(df, column)
    head = freq.limit(FREQUENCY_LIMIT + 1).collect()
    small = len(head) <= FREQUENCY_LIMIT
    if small:
        counts = sorted((float(r["v"]), int(r["c"])) for r in head)
        n = sum(c for _, c in counts)
    else:
        n = int(freq.agg(F.sum("c")).first()[0])
    if n == 0:
        return [None for _ in probs]
    positions = [p * (n - 1) for p in probs]
    ranks = sorted({math.floor(x) for x in positions} | {math.ceil(x) for x in positions})
    lookup = _value_at_ranks(counts, ranks) if small else _ranks_distributed(freq, ranks)
    return [_lerp(lookup[math.floor(x)], lookup[math.ceil(x)], x - math.floor(x)) for x in positions]


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation written as NumPy writes it (from the nearer end),
    so knots equal NumPy's to the last bit and ties between equal values stay exact."""
    diff = b - a
    return b - diff * (1 - t) if t >= 0.5 else a + diff * t


def exact_median(df: DataFrame, column: str) -> float | None:
    """Interpolated median of a numeric column over all rows, nulls skipped."""
    return column_quantiles(df, [column], 0.5)[column]


# Largest bracket of rows whose values are brought to the driver.
BRACKET_LIMIT = 50_000
# Extra probability mass on each side of an approximate bracket.
SLACK = 3.0 / ACCURACY


def column_quantiles(df: DataFrame, columns: list[str], p: float = 0.5) -> dict[str, float | None]:
    """The exact interpolated ``p``-quantile of each column, all columns at once.

    Each round runs one approximate pass (``percentile_approx``) that brackets
    the two ranks around ``p * (n - 1)`` and one counting pass that checks the
    bracket and counts the rows below it; a round shrinks the candidate rows
    by about a thousand times. A sketch that misses is retried with a wider
    margin. Once a bracket holds at most :data:`BRACKET_LIMIT` rows, or cannot
    shrink because its rows share few values, its distinct values and their
    counts are collected and the answer is read off. No task or driver ever
    holds more than one bracket.
    """
    x = {c: F.col(c).cast("double") for c in columns}
    # The first approximate pass needs no row count (its bracket is p plus or
    # minus the margin), so both come from one scan.
    first = [max(0.0, p - SLACK), min(1.0, p + SLACK)]
    counts = df.agg(
        *[F.count(x[c]).alias(c) for c in columns],
        *[F.percentile_approx(x[c], first, ACCURACY).alias(f"{c}__approx") for c in columns],
    ).first()
    state = {}
    for c in columns:
        n = int(counts[c])
        if n:
            pos = p * (n - 1)
            state[c] = {"lo": None, "hi": None, "below": 0, "cand": n, "pos": pos, "slack": SLACK,
                        "ranks": (math.floor(pos), math.ceil(pos)), "stuck": False}

    def inside(c: str) -> F.Column:
        st = state[c]
        if st["lo"] is None:
            return x[c].isNotNull()
        return (x[c] >= F.lit(st["lo"])) & (x[c] <= F.lit(st["hi"]))

    for round_no in range(12):
        wide = [c for c in state if state[c]["cand"] > BRACKET_LIMIT and not state[c]["stuck"]]
        if not wide:
            break
        if round_no == 0:
            bounds = {c: counts[f"{c}__approx"] for c in wide}
        else:
            probs = {}
            for c in wide:
                st = state[c]
                span = max(st["cand"] - 1, 1)
                probs[c] = [max(0.0, (st["ranks"][0] - st["below"]) / span - st["slack"]),
                            min(1.0, (st["ranks"][1] - st["below"]) / span + st["slack"])]
            approx = df.agg(*[
                F.percentile_approx(F.when(inside(c), x[c]), probs[c], ACCURACY).alias(c) for c in wide
            ]).first()
            bounds = {c: approx[c] for c in wide}
        checks = df.agg(*[
            agg for c in wide for agg in (
                F.count(F.when(inside(c) & (x[c] < F.lit(bounds[c][0])), 1)).alias(f"{c}__below"),
                F.count(F.when(inside(c) & (x[c] >= F.lit(bounds[c][0])) & (x[c] <= F.lit(bounds[c][1])), 1))
                .alias(f"{c}__in"),
            )
        ]).first()
        for c in wide:
            st = state[c]
            below = st["below"] + int(checks[f"{c}__below"])
            n_in = int(checks[f"{c}__in"])
            if not (below <= st["ranks"][0] and st["ranks"][1] < below + n_in):
                st["slack"] = min(1.0, st["slack"] * 4)
                continue
            st["stuck"] = n_in >= st["cand"]
            st.update(lo=float(bounds[c][0]), hi=float(bounds[c][1]), below=below, cand=n_in)
    out = {c: None for c in columns}
    for c, st in state.items():
        freq = df.where(inside(c)).groupBy(x[c].alias("v")).agg(F.count(F.lit(1)).alias("n"))
        rows = freq.limit(BRACKET_LIMIT + 1).collect()
        if len(rows) > BRACKET_LIMIT:
            raise RuntimeError(f"quantile bracket of {c} holds too many distinct values")
        counts_in = sorted((float(r["v"]), int(r["n"])) for r in rows)
        k1, k2 = st["ranks"]
        got = _value_at_ranks(counts_in, [k1 - st["below"], k2 - st["below"]])
        out[c] = _lerp(got[k1 - st["below"]], got[k2 - st["below"]], st["pos"] - k1)
    return out


def knot_probabilities(n_rows: int, max_knots: int = 1000) -> list[float]:
    """``m = min(max_knots, n)`` evenly spaced probabilities ``j / (m - 1)``,
    rounded as NumPy rounds percentiles of ``linspace(0, 1, m)``."""
    m = max(1, min(max_knots, n_rows))
    return [float(p) for p in (np.linspace(0.0, 1.0, m) * 100) / 100]


def exact_knots(df: DataFrame, column: str, max_knots: int = 1000) -> list[float]:
    """Exact interpolated quantiles at ``j / (m - 1)``, ``m = min(max_knots, n)``.

    Returns an empty list when the column has no values.
    """
    n = df.where(F.col(column).isNotNull()).count()
    if n == 0:
        return []
    return [float(v) for v in exact_quantiles(df, column, knot_probabilities(n, max_knots))]


def approx_knots(df: DataFrame, columns: list[str], max_knots: int = 1000, accuracy: int = 10_000) -> dict[str, list[float]]:
    """Knots from ``percentile_approx`` for several columns in one pass; each
    knot is a population value whose rank is within ``n / accuracy`` of the
    exact one."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in columns]).first()
    aggs = []
    for c in columns:
        probs = knot_probabilities(int(counts[c]), max_knots)
        aggs.append(F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c))
    row = df.agg(*aggs).first()
    return {c: [float(x) for x in (row[c] or [])] for c in columns}


def median_of_counts(df: DataFrame, count: str) -> float | None:
    """Interpolated median of a count column taken once per counted item.

    Each row of ``df`` (for example an ad-day with ``imp`` impressions) stands
    for ``count`` items, each carrying the value ``count``; this is the median
    over all those items, computed from the small table of distinct counts. The
    table is bounded: distinct positive counts summing to ``N`` number at most
    ``sqrt(2N)`` (about 1.4 million for a trillion items), so it is finished on
    the driver.
    """
    freq = df.where(F.col(count) > 0).groupBy(F.col(count).cast("long").alias("v")).agg(F.sum(count).alias("c"))
    counts = sorted((float(r["v"]), int(r["c"])) for r in freq.collect())
    n = sum(c for _, c in counts)
    if n == 0:
        return None
    pos = 0.5 * (n - 1)
    k1, k2 = math.floor(pos), math.ceil(pos)
    lookup = _value_at_ranks(counts, [k1, k2])
    return _lerp(lookup[k1], lookup[k2], pos - k1)
