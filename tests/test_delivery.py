"""The delivery audit's live time and impressions on a worked edit log."""

from __future__ import annotations

from impcast.operators import delivery

DAY = 17940  # a Wednesday, 13 February 2019
ALWAYS = ",".join([str((1 << 48) - 1)] * 7)
MORNING = ",".join(["3"] * 7)  # the first two half-hours


def test_edits_count_from_their_own_second(spark):
    ops = spark.createDataFrame([
        (1, 7, "0", 4, ALWAYS), (2, 7, "20190213001000", 1, "1"), (3, 7, "20190213001000", 1, "0"),
        (4, 7, "20190213002000", 1, "1"), (5, 7, "20190213003000", 4, "unreadable"), (6, 7, "20190213004000", 4, MORNING),
        (7, 7, "20190213002000", 3, "gender:1"), (8, 8, "20190214000000", 1, "1"), (9, 9, "20190213000000", 3, "no such key"),
    ], "seq long, aid long, op_time string, field long, value string")
    days = delivery.live_days(delivery.states(ops), DAY, DAY + 1).cache()
    live = {(r.aid, r.request_day - DAY): r.live_seconds for r in days.collect()}
    # Ad 7 is live from 00:20 and, by its later schedule, until 01:00; ads 8 and 9 never have a schedule.
    assert live == {(7, 0): 2400, (7, 1): 3600, (8, 0): 0, (8, 1): 0, (9, 0): 0, (9, 1): 0}

    log = spark.createDataFrame(
        [(7, DAY, DAY * 86400 + s, 1) for s in (0, 1199, 1200, 3599, 3600)], "aid long, request_day long, request_timestamp long, uid long"
    )
    found = {r.crowd_direction: (r.imp, r.off_time) for r in delivery.deliveries(log, days).collect()}
    assert found == {None: (2, 2), "gender:1": (3, 1)}
