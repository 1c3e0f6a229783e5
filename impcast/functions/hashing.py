"""Stable, portable hashing and seeded randomness.

``stable_hash`` is the first 15 hex digits of MD5 as a non-negative long. It is
the same in every run, partitioning and machine, and other engines can compute
it too (DuckDB: ``cast('0x' || substr(md5(s), 1, 15) AS bigint)``). Random draws
hash the seed, a purpose tag and the row key, so task retries and
repartitioning never change a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_RANGE = float(1 << 60)


def stable_hash(*parts: Column | str) -> Column:
    """Non-negative 60-bit hash of the ``|``-joined text of ``parts``."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("\\N")) for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def seeded_hash(seed: int, purpose: str, *parts: Column | str) -> Column:
    """Hash salted with a seed and a purpose tag, for reproducible draws."""
    return stable_hash(F.lit(str(seed)), F.lit(purpose), *parts)


def uniform(seed: int, purpose: str, *parts: Column | str) -> Column:
    """Reproducible uniform draw in [0, 1) keyed by ``parts``."""
    return seeded_hash(seed, purpose, *parts) / F.lit(_HASH_RANGE)


def bucket(n_buckets: int, *parts: Column | str) -> Column:
    """Bucket in ``0..n_buckets-1`` of the stable hash of ``parts``."""
    return F.pmod(stable_hash(*parts), F.lit(n_buckets)).cast("long")
