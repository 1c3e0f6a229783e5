"""Replay of the ad edit log into daily targeting and schedule settings.

An ad's settings change through edit lines: field 3 sets the targeting text
(``crowd_direction``), field 4 the delivery schedule (``delivery_periods``); other
fields change neither. The state of day ``d`` applies, in ``(day, seq)`` order,
every line whose day is at most ``d``. An ad's first line is filed under day 0.

Scale: lines are first reduced to one row per ``(aid, day)`` with a partially
aggregated ``max_by``; only then does a window run per ad, over at most one row
per distinct edit day, so even an ad with a huge edit history has a small window
partition. Days without an edit are filled in last, or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TARGETING_FIELD = 3
SCHEDULE_FIELD = 4
WINDOW_START = 17930
WINDOW_END = 17974


def _last_value(field: int) -> F.Column:
    return F.max_by(
        F.when(F.col("field") == field, F.col("value")),
        F.when(F.col("field") == field, F.col("seq")),
    )


def setting_periods(ops: DataFrame, window_start: int = WINDOW_START, window_end: int = WINDOW_END) -> DataFrame:
    """The rows of :func:`daily_settings` with equal settings on successive days as one row,
    from ``request_day`` to ``until_day``.

    An ad has a few rows for its edits instead of one for every day, so joins and
    sorts move far less text.
    """
    first = ops.groupBy("aid").agg(F.min("seq").alias("first_seq"))
    lines = ops.join(first, "aid").withColumn(
        "day", F.when(F.col("seq") == F.col("first_seq"), F.lit(0).cast("long")).otherwise(F.col("op_day"))
    )
    per_day = lines.groupBy("aid", "day").agg(
        _last_value(TARGETING_FIELD).alias("cd"),
        _last_value(SCHEDULE_FIELD).alias("dp"),
    )
    by_day = Window.partitionBy("aid").orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = per_day.select(
        "aid", "day", F.lead("day").over(by_day).alias("next_day"), F.lag("day").over(by_day).isNull().alias("begins"),
        F.last("cd", ignorenulls=True).over(running).alias("crowd_direction"),
        F.last("dp", ignorenulls=True).over(running).alias("delivery_periods"),
    )
    # A state counts on the day of its edit and on the window's days until the next edit. Of an ad
    # that begins within the window, the days before are there too, with nothing set.
    end = F.least(F.col("next_day") - 1, F.lit(window_end).cast("long"))
    start = F.greatest(F.col("day") + 1, F.lit(window_start).cast("long"))
    goes_on = (start == F.col("day") + 1) & (start <= end)

    def days(a: Column, b: Column) -> Column:
        return F.struct(a.alias("request_day"), b.alias("until_day"))

    periods = F.filter(F.array(
        F.when(F.col("begins"), days(F.lit(window_start).cast("long"), F.least(F.col("day") - 1, F.lit(window_end).cast("long")))),
        days(F.col("day"), F.when(goes_on, end).otherwise(F.col("day"))),
        F.when(~goes_on, days(start, end)),
    ), lambda p: p["request_day"] <= p["until_day"])
    return states.select("aid", F.inline(periods), "crowd_direction", "delivery_periods")


def by_day(periods: DataFrame) -> DataFrame:
    """One row for each day of :func:`setting_periods`, in the order of the periods."""
    days = F.explode(F.sequence("request_day", "until_day")).alias("request_day")
    return periods.select("aid", days, "crowd_direction", "delivery_periods")


def daily_settings(ops: DataFrame, window_start: int = WINDOW_START, window_end: int = WINDOW_END) -> DataFrame:
    """End-of-day ``(aid, request_day, crowd_direction, delivery_periods)``.

    ``ops`` holds readable edit lines (``aid, seq, op_day, field, value``). Rows are
    emitted for day 0, for the day of every line but the ad's first, and for every
    day from ``window_start`` to ``window_end``.
    """
    return by_day(setting_periods(ops, window_start, window_end))


def _until_day(settings: DataFrame) -> Column:
    return settings["until_day" if "until_day" in settings.columns else "request_day"]


def settings_as_of(ad_days: DataFrame, settings: DataFrame) -> DataFrame:
    """Settings in force at the end of the day before each ``(aid, request_day)``;
    ``settings`` are daily ones or periods."""
    prev = settings.select(
        F.col("aid").alias("_aid"), (F.col("request_day") + 1).alias("_from"), (_until_day(settings) + 1).alias("_until"),
        "crowd_direction", "delivery_periods",
    )
    in_force = (F.col("aid") == F.col("_aid")) & F.col("request_day").between(F.col("_from"), F.col("_until"))
    return ad_days.join(prev, in_force, "left").drop("_aid", "_from", "_until")


def latest_settings(settings: DataFrame, cutoff_day: int | None = None) -> DataFrame:
    """Each ad's settings on its greatest settings day (at most ``cutoff_day``);
    ``settings`` are daily ones or periods."""
    s = settings.withColumn("_until", _until_day(settings))
    if cutoff_day is not None:
        s = s.where(F.col("request_day") <= cutoff_day).withColumn("_until", F.least("_until", F.lit(cutoff_day).cast("long")))
    latest = s.groupBy("aid").agg(
        F.max_by(F.struct("crowd_direction", "delivery_periods"), F.col("request_day")).alias("s"),
        F.max("_until").alias("as_of_day"),
    )
    return latest.select(
        "aid", "as_of_day",
        F.col("s.crowd_direction").alias("crowd_direction"),
        F.col("s.delivery_periods").alias("delivery_periods"),
    )
