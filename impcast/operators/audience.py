"""Match users to targeting conditions, and describe who saw an ad.

A condition accepts a user if, in every column that it restricts, the user has
one of the listed tokens. Broad conditions accept most users, so matches are
counted where they are found instead of being written as rows: conditions and
users are dealt into blocks, and each pair of blocks is matched in arrays
through an inverted index of the users' tokens.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impcast.functions import parsing as P
from impcast.operators.tokens import index_tokens, lengths
from impcast.runtime import cut_lineage, dealt
from impcast.sources.readers import USER_INT_COLUMNS

# The functions on Arrow tables run in Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows in one block, which bounds the memory of a group.
CONDITION_BLOCK, USER_BLOCK = 5_000, 50_000

#: Half-hours of a week.
WEEK_SLOTS = P.SCHEDULE_DAYS * P.SCHEDULE_SLOTS

AUDIENCE_ATTRIBUTES = ["age", "gender", "os", "connectionType"]


def user_tokens(profiles: DataFrame) -> DataFrame:
    """``uid`` and ``has``: the user's tokens of every targeting column as integer text."""
    lists = [
        (F.array(F.col(c).cast("string")) if c in USER_INT_COLUMNS else F.array_distinct(c)).alias(c)
        for c in P.TARGETING_KEYS
    ]
    return profiles.select("uid", F.struct(*lists).alias("has"))


def targeting_conditions(texts: DataFrame) -> DataFrame:
    """``crowd_direction`` once each with ``wants``: the accepted tokens by column, null where any will do."""
    lists = P.targeting_lists("crowd_direction")
    wants = [F.when(lists[c] != F.array(F.lit("all")), F.array_distinct(lists[c])).alias(c) for c in P.TARGETING_KEYS]
    return texts.select("crowd_direction").distinct().select("crowd_direction", F.struct(*wants).alias("wants"))


def is_restricted(wants: str = "wants") -> Column:
    return F.coalesce(*[F.col(f"{wants}.{c}") for c in P.TARGETING_KEYS]).isNotNull()


def accepts(wants: str = "wants", has: str = "has") -> Column:
    """Whether a condition accepts a user."""
    return reduce(lambda a, b: a & b, [
        F.col(f"{wants}.{c}").isNull() | F.arrays_overlap(f"{wants}.{c}", f"{has}.{c}") for c in P.TARGETING_KEYS
    ])


def _accepted(wants: pa.StructArray, has: pa.StructArray) -> Iterator[np.ndarray]:
    """For each condition in turn, which of the users it accepts."""
    columns = []
    for field in wants.type:
        asked, own = wants.field(field.name), has.field(field.name)
        columns.append((asked.is_valid().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths(asked))]), *index_tokens(own, asked)))
    for row in range(len(wants)):
        accepted = np.ones(len(has), bool)
        for restricts, at, holders, begins, numbers in columns:
            if restricts[row]:
                fits = np.zeros(len(has), bool)
                for token in numbers[at[row] : at[row + 1]]:
                    fits[holders[begins[token] : begins[token + 1]]] = True
                accepted &= fits
        yield accepted


def _pairs(conditions: pa.Table, users: pa.Table) -> pa.Table:
    found = [np.flatnonzero(x) for x in _accepted(conditions["wants"].combine_chunks(), users["has"].combine_chunks())]
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    return pa.table({
        "crowd_direction": conditions["crowd_direction"].take(pa.array(rows, pa.int64())),
        "uid": users["uid"].take(pa.array(np.concatenate(found or [rows]), pa.int64())),
    })


def _matched(conditions: DataFrame, users: DataFrame, match, schema: str) -> DataFrame:
    """``match`` applied to each pair of blocks of restricted conditions and users."""
    conditions = cut_lineage(conditions.where(is_restricted()), "conditions")
    conditions, users = dealt(conditions, "crowd_direction", CONDITION_BLOCK, users, "uid", USER_BLOCK)
    blocks = ["left_block", "right_block"]
    return conditions.groupBy(*blocks).cogroup(users.groupBy(*blocks)).applyInArrow(match, schema)


def matching_users(conditions: DataFrame, users: DataFrame) -> DataFrame:
    """``crowd_direction`` and ``uid`` for each row of ``users`` that a restricted condition accepts."""
    return _matched(conditions, users, _pairs, "crowd_direction string, uid long")


def _reach(conditions: pa.Table, users: pa.Table) -> pa.Table:
    # A user may have several profiles, and one that fits is enough for the user's impressions.
    person = users["uid"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    seen = users["seen"].combine_chunks()
    viewer, entries = np.repeat(np.arange(len(users)), lengths(seen)), seen.flatten()
    sizes, slots, counts = (entries.field(x).to_numpy(zero_copy_only=False) for x in ("ad_size", "slot", "n"))
    first = np.zeros(len(users), bool)
    first[np.unique(person, return_index=True)[1]] = True
    of_size = {x: np.flatnonzero((sizes == x) & first[viewer]) for x in np.unique(sizes)}
    of_size = {x: (person[viewer[at]], slots[at], counts[at]) for x, at in of_size.items()}

    week: dict[str, np.ndarray] = {}
    rows = []
    accepted = _accepted(conditions["wants"].combine_chunks(), users["has"].combine_chunks())
    for text, asked, fits in zip(conditions["crowd_direction"].to_pylist(), conditions["asked"].to_pylist(), accepted):
        people = np.zeros(len(users), bool)
        people[person[fits]] = True
        by_slot: dict[int, np.ndarray] = {}
        for x in asked:
            size, schedule = x["ad_size"], x["delivery_periods"]
            if schedule not in week:
                week[schedule] = np.array([int(mask) >> i & 1 for mask in schedule.split(",") for i in range(P.SCHEDULE_SLOTS)])
            if size not in by_slot and size in of_size:
                who, when, n = of_size[size]
                by_slot[size] = np.bincount(when, n * people[who], WEEK_SLOTS)
            rows.append((text, schedule, size, int(fits.sum()), int(by_slot[size] @ week[schedule]) if size in by_slot else 0))
    names = ["crowd_direction", "delivery_periods", "ad_size", "users", "impressions"]
    types = [pa.string(), pa.string(), *[pa.int64()] * 3]
    return pa.table([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, types)], names=names)


def reach(conditions: DataFrame, users: DataFrame) -> DataFrame:
    """Users and impressions within reach of each configuration with a restricted condition.

    ``conditions`` has a list ``asked`` of ``delivery_periods`` and ``ad_size``
    for each condition; ``users`` has in ``seen`` the impressions ``n`` of each
    user by ``ad_size`` and ``slot``, the half-hour of the week. Both are read
    several times.
    """
    found = _matched(conditions, users, _reach, "crowd_direction string, delivery_periods string, ad_size long, users long, impressions long")
    return found.groupBy("crowd_direction", "delivery_periods", "ad_size").agg(
        F.sum("users").alias("matching_users"), F.sum("impressions").alias("matching_impressions")
    )


def audience_shares(viewers: DataFrame, profiles: DataFrame) -> DataFrame:
    """``viewers`` and ``share`` of each ad's audience by attribute and value.

    ``viewers`` has each ``(aid, uid)`` once; users without a profile count
    under -1. All attributes are counted in one pass over the viewers.
    """
    codes = profiles.dropDuplicates(["uid"]).select("uid", *AUDIENCE_ATTRIBUTES)
    values = [F.struct(F.lit(a).alias("attribute"), F.coalesce(a, F.lit(-1)).cast("long").alias("value")) for a in AUDIENCE_ATTRIBUTES]
    counts = viewers.join(codes, "uid", "left").select("aid", F.explode(F.array(*values)).alias("v")).groupBy(
        "aid", "v.attribute", "v.value"
    ).agg(F.count("*").alias("viewers"))
    # Every viewer has one value of each attribute, so any attribute's counts add up to all viewers.
    totals = counts.where(F.col("attribute") == AUDIENCE_ATTRIBUTES[0]).groupBy("aid").agg(F.sum("viewers").alias("total"))
    return counts.join(totals, "aid").select("aid", "attribute", "value", "viewers", (F.col("viewers") / F.col("total")).alias("share"))
