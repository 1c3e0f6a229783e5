"""Column expressions that read dirty text fields leniently.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Targeting keys accepted in targeting text, in output column order; ``device``
# is accepted as another name for ``os``.
TARGETING_KEYS = [
    "age",
    "gender",
    "area",
    "status",
    "education",
    "consuptionAbility",
    "os",
    "work",
    "connectionType",
    "behavior",
]
TARGETING_ALIASES = {"device": "os"}

# A delivery schedule holds one mask per weekday (Monday first); each mask is a
# 48-bit set of half-hour slots, low bit first.
SCHEDULE_DAYS = 7
SCHEDULE_SLOTS = 48

_PADDED_INT_TEXT = r"^\s*-?[0-9]+\s*$"
_SCHEDULE_TEXT = r"^[0-9]+(,[0-9]+){6}$"


def lenient_int(c: Column | str, missing: int = -1) -> Column:
    """Text holding an optional minus sign and digits (after trimming) as a long.

    Anything else (null, empty, ``'12.0'``, ``'12,7'``, overflow) becomes ``missing``.
    """
    t = F.col(c) if isinstance(c, str) else c
    return F.coalesce(
        F.when(t.rlike(_PADDED_INT_TEXT), F.regexp_extract(t, r"-?[0-9]+", 0).try_cast("long")),
        F.lit(missing).cast("long"),
    )


def fill_int(c: Column | str, missing: int = -1) -> Column:
    """A nullable integer column with nulls replaced by ``missing``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(missing).cast("long"))


def nan_to_null(c: Column | str) -> Column:
    """Floating column with NaN turned into null, so averages skip it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def split_tokens(c: Column | str, missing: str = "-1") -> Column:
    """Comma list to an array of text tokens, order and repeats kept.

    A null or empty list gives ``[missing]``.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(
        col.isNull() | (F.trim(col) == ""), F.array(F.lit(missing))
    ).otherwise(F.split(col, ","))


def integer_text(c: Column) -> Column:
    """A number as integer text: truncated toward zero, never ``'12.0'``."""
    return c.cast("double").cast("long").cast("string")


def size_tokens(c: Column | str, missing: str = "-1") -> Column:
    """Ad size list: each comma token read as a number and truncated to an integer.

    ``'30,64.0'`` gives ``['30', '64']``; a null list gives ``[missing]``; a token
    that is not a number becomes ``missing``.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), F.array(F.lit(missing))).otherwise(
        F.transform(
            F.split(col, ","),
            lambda t: F.coalesce(
                F.trim(t).try_cast("double").cast("long").cast("string"), F.lit(missing)
            ),
        )
    )


def op_second(op_time: Column | str, tz: str = "UTC") -> Column:
    """Seconds from 1970-01-01 UTC to an edit time.

    ``'0'`` is second 0. Otherwise the text is a ``yyyyMMddHHmmss`` wall-clock time in
    ``tz``; the impossible date 20190230 is read as 20190301 00:00:00. Any other
    unreadable text gives null.
    """
    t = F.col(op_time) if isinstance(op_time, str) else op_time
    repaired = F.when(t.rlike("^20190230[0-9]{6}$"), F.lit("20190301000000")) \
        .otherwise(t)
    ts = F.try_to_timestamp(
        F.concat(repaired, F.lit(" " + tz)), F.lit("yyyyMMddHHmmss VV")
    )
    readable = repaired.rlike(r"^[0-9]{14}$")
    return F.when(t == "0", F.lit(0).cast("long")).when(readable, F.unix_seconds(ts))


def op_day(op_time: Column | str, tz: str = "UTC") -> Column:
    """Day number (UTC days since 1970-01-01) of an edit time, null where ``op_second`` is."""
    return F.floor(op_second(op_time, tz) / 86400).cast("long")


def schedule_is_valid(c: Column | str) -> Column:
    """True when a schedule is exactly seven non-negative integers below 2^48."""
    col = F.col(c) if isinstance(c, str) else c
    limit = 1 << SCHEDULE_SLOTS
    masks = F.split(col, ",")
    return F.coalesce(
        col.rlike(_SCHEDULE_TEXT)
        & F.forall(masks, lambda m: (F.length(m) <= 15) & (m.try_cast("long") < F.lit(limit))),
        F.lit(False),
    )


def _targeting_parts(c: Column) -> Column:
    return F.split(c, r"\|")


def targeting_is_valid(c: Column | str) -> Column:
    """True when targeting text is ``all`` or ``|``-separated ``key:list`` parts
    over the known keys (``device`` included)."""
    col = F.col(c) if isinstance(c, str) else c
    keys = TARGETING_KEYS + list(TARGETING_ALIASES)
    key_alt = "|".join(keys)
    return F.coalesce(
        (col == "all")
        | F.forall(_targeting_parts(col), lambda p: p.rlike(rf"^({key_alt}):")),
        F.lit(False),
    )


def keyed_parts(c: Column | str) -> Column:
    """The parts of targeting text and the ``keys`` they are for, last part first."""
    parts = F.reverse(_targeting_parts(F.col(c) if isinstance(c, str) else c))

    def key(part: Column) -> Column:
        name = F.substring_index(part, ":", 1)
        for alias, meant in TARGETING_ALIASES.items():
            name = F.when(name == alias, F.lit(meant)).otherwise(name)
        return name

    return F.struct(F.transform(parts, key).alias("keys"), parts.alias("parts"))


def targeting_lists(c: Column | str, keyed: Column | None = None) -> dict[str, Column]:
    """Targeting text to one token list per targeting key.

    ``all`` (or a key that is not given) gives ``['all']``; ``device`` means ``os``;
    a key given twice takes its last list. Validity is checked separately with
    :func:`targeting_is_valid`. Where a column holds :func:`keyed_parts` already,
    pass it as ``keyed``, so that the text is taken apart once for all keys.
    """
    keyed = keyed_parts(c) if keyed is None else keyed
    out: dict[str, Column] = {}
    for key in TARGETING_KEYS:
        last = F.get(keyed["parts"], (F.array_position(keyed["keys"], key) - 1).cast("int"))
        tokens = F.split(F.substring(last, F.instr(last, ":") + 1, 1 << 30), ",")
        out[key] = F.when(last.isNull(), F.array(F.lit("all"))).otherwise(tokens)
    return out


def schedule_mask(c: Column | str, wday: Column) -> Column:
    """The weekday's mask (``wday`` is Monday 0) of a schedule, as a long."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_element_at(F.split(col, ","), (wday + 1).cast("int")).try_cast("long")


def schedule_flags(mask: Column) -> Column:
    """48 half-hour on/off flags of a mask, low bit first, as ``array<int>``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(SCHEDULE_SLOTS - 1)),
        lambda i: F.getbit(mask, i).cast("int"),
    )
