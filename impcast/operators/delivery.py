"""When each ad was live by its edit log, to the second.

An ad's edits at one second become one row with the state after them. Every
day of the window then gets a row per ad with the states in force on it, at
most one for each second. Impressions find theirs by ad and day, without being
compared with the ad's other edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impcast.functions import parsing as P
from impcast.operators.settings import SCHEDULE_FIELD, TARGETING_FIELD, WINDOW_END, WINDOW_START

STATUS_FIELD = 1
LIVE = "1"
DAY = 86400
SLOT = DAY // P.SCHEDULE_SLOTS


def states(ops: DataFrame) -> DataFrame:
    """``status``, ``crowd_direction`` and ``delivery_periods`` of each ad from second ``at`` until ``until``.

    ``ops`` holds readable edit lines (``aid, seq, op_time, field, value``).
    Unreadable targeting and schedules change nothing. Each ad begins at second
    0, with nulls for what no line has set yet.
    """
    field, value = F.col("field"), F.col("value")
    set_by = {
        "status": field == STATUS_FIELD,
        "crowd_direction": (field == TARGETING_FIELD) & P.targeting_is_valid("value"),
        "delivery_periods": (field == SCHEDULE_FIELD) & P.schedule_is_valid("value"),
    }
    edits = ops.select("aid", "seq", P.op_second("op_time").alias("at"), *[F.when(w, value).alias(c) for c, w in set_by.items()])
    begins = ops.select("aid").distinct().withColumn("at", F.lit(0).cast("long"))
    changes = edits.unionByName(begins, allowMissingColumns=True).groupBy("aid", "at").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in set_by]
    )
    by_time = Window.partitionBy("aid").orderBy("at")
    return changes.select(
        "aid", "at", F.lead("at").over(by_time).alias("until"),
        *[F.last(c, ignorenulls=True).over(by_time).alias(c) for c in set_by],
    )


def _live_seconds(mask: Column, start: Column, stop: Column) -> Column:
    """Seconds from ``start`` to ``stop`` of a day whose half-hour is on."""
    def overlap(slot: Column) -> Column:
        return F.greatest(F.least(stop, (slot + 1) * SLOT) - F.greatest(start, slot * SLOT), F.lit(0)) * F.getbit(mask, slot)

    slots = F.sequence(F.lit(0), F.lit(P.SCHEDULE_SLOTS - 1))
    return F.aggregate(slots, F.lit(0).cast("long"), lambda total, slot: total + overlap(slot))


def live_days(states: DataFrame, first_day: int = WINDOW_START, last_day: int = WINDOW_END) -> DataFrame:
    """``live_seconds`` and ``in_force`` for each ad and day of the window.

    ``in_force`` lists what held on the day: from second ``start`` of the day on,
    the half-hours in which the ad was live (``mask``) and its ``crowd_direction``.
    """
    begin = F.greatest("at", F.lit(first_day * DAY))
    end = F.least("until", F.lit((last_day + 1) * DAY))
    days = F.sequence(F.floor(begin / DAY), F.floor((end - 1) / DAY))
    parts = states.where(begin < end).withColumn("request_day", F.explode(days))
    midnight = F.col("request_day") * DAY
    schedule = P.schedule_mask("delivery_periods", F.pmod(F.col("request_day") + 3, F.lit(7)))
    parts = parts.select(
        "aid", "request_day", "crowd_direction",
        F.greatest(F.col("at") - midnight, F.lit(0)).alias("start"),
        F.least(F.col("until") - midnight, F.lit(DAY)).alias("stop"),
        F.coalesce(F.when(F.col("status") == LIVE, schedule), F.lit(0)).cast("long").alias("mask"),
    )
    return parts.withColumn("seconds", _live_seconds(F.col("mask"), F.col("start"), F.col("stop"))).groupBy("aid", "request_day").agg(
        F.sum("seconds").alias("live_seconds"), F.sort_array(F.collect_list(F.struct("start", "mask", "crowd_direction"))).alias("in_force")
    )


def deliveries(log: DataFrame, days: DataFrame) -> DataFrame:
    """Impressions by ``aid``, ``request_day``, ``uid`` and the targeting in force: ``imp``, and ``off_time`` of them while not live."""
    second = F.pmod("request_timestamp", F.lit(DAY))
    state = F.element_at(F.filter("in_force", lambda s: s["start"] <= second), -1)
    seen = log.join(days.select("aid", "request_day", "in_force"), ["aid", "request_day"]).withColumn("state", state)
    live = F.getbit("state.mask", F.floor(second / SLOT).cast("int"))
    return seen.groupBy("aid", "request_day", "uid", F.col("state.crowd_direction").alias("crowd_direction")).agg(
        F.count("*").alias("imp"), F.sum(1 - live.cast("long")).alias("off_time")
    )
