"""Features parsed from an ad's settings: targeting lists and schedule flags.

Both work on the distinct setting texts rather than on every sample row: the
number of distinct targeting texts or (schedule, weekday) pairs is far smaller
than the number of ad-days, so parsing runs once per text and the result joins
back to any sample table on the text itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impcast.functions import parsing as P

# Seven comma-separated integers (a sign is allowed; range is checked per mask).
_SCHEDULE_SHAPE = r"^-?[0-9]+(,-?[0-9]+){6}$"
_MASK_LIMIT = 1 << P.SCHEDULE_SLOTS


def targeting_table(texts: DataFrame, column: str = "crowd_direction") -> tuple[DataFrame, DataFrame]:
    """Parse distinct targeting texts into one token list per targeting key.

    Returns ``(parsed, invalid)``: ``parsed`` has one row per valid distinct text
    with the ten list columns; ``invalid`` lists the texts that name an unknown
    key or hold a part without ``:``.
    """
    distinct = texts.select(column).where(F.col(column).isNotNull()).distinct()
    valid = P.targeting_is_valid(column)
    lists = P.targeting_lists(column)
    parsed = distinct.where(valid).select(column, *[lists[k].alias(k) for k in P.TARGETING_KEYS])
    invalid = distinct.where(~valid)
    return parsed, invalid


def schedule_table(pairs: DataFrame, column: str = "delivery_periods", wday: str = "wday") -> tuple[DataFrame, DataFrame]:
    """48 half-hour flags of each distinct ``(schedule, weekday)`` pair.

    ``periods_on[i]`` is bit ``i`` of the weekday's mask (low bit first) and
    ``periods_cont`` their sum. Returns ``(flags, invalid)``; a pair is invalid
    when the text is not seven integers or the chosen mask is negative or does
    not fit in 48 bits.
    """
    distinct = pairs.select(column, F.col(wday).cast("int").alias("wday")).distinct()
    mask = P.schedule_mask(column, F.col("wday"))
    ok = F.coalesce(
        F.col(column).rlike(_SCHEDULE_SHAPE) & (mask >= 0) & (mask < F.lit(_MASK_LIMIT)), F.lit(False)
    )
    checked = distinct.withColumn("_ok", ok).withColumn("_mask", mask)
    flags = checked.where("_ok").select(
        column, "wday", P.schedule_flags(F.col("_mask")).alias("periods_on"),
        F.bit_count(F.col("_mask")).cast("int").alias("periods_cont"),
    )
    invalid = checked.where(~F.col("_ok")).select(column, "wday")
    return flags, invalid
