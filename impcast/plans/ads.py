"""Jobs on single ads: how they respond to their bid, and which known ads a new one resembles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from impcast.functions import parsing as P
from impcast.operators import settings
from impcast.operators.log import ad_day_counts
from impcast.operators.neighbours import most_similar
from impcast.plans import inputs
from impcast.plans.audience import WANTED_TOKENS_SQL
from impcast.plans.samples import LATEST_SETTINGS_SQL, LOG_SQL, OPS_SQL, STATIC_SQL
from impcast.plans.staging import TARGETING_VALID_SQL
from impcast.runtime import cut_lineage

#: A bid in the edit log: a plain decimal number.
BID_TEXT = r"^\s*-?[0-9]+(\.[0-9]+)?\s*$"
BID_FIELD = 2
FIRST_CHANGE_DAY, LAST_CHANGE_DAY = 17933, 17971
#: Days compared on each side of a change.
SPAN = 3


def bid_change_effect(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Impressions of the three days before and after each change of an ad's bid.

    ``response`` is the elasticity: the log ratio of the impressions over that of
    the bids. ``clean`` changes have no other edit within three days. Edits and
    impressions are brought to one row per ad and day, so one ordering by ad
    serves all comparisons.
    """
    ops = inputs.operations(spark, root, tz)
    is_bid = F.col("field") == BID_FIELD
    number = F.when(is_bid & F.col("value").rlike(BID_TEXT), F.trim("value").try_cast("double"))
    edits = ops.groupBy("aid", F.col("op_day").alias("day")).agg(
        F.max_by(number, F.when(number.isNotNull(), F.col("seq"))).alias("bid"), F.count_if(~is_bid).alias("others")
    )
    days = ad_day_counts(inputs.impressions(spark, root)).withColumnRenamed("request_day", "day")
    days = days.unionByName(edits, allowMissingColumns=True).groupBy("aid", "day").agg(
        F.coalesce(F.sum("imp"), F.lit(0)).alias("imp"), F.max("bid").alias("bid"), F.coalesce(F.sum("others"), F.lit(0)).alias("others")
    )
    by_day = Window.partitionBy("aid").orderBy("day")
    near = by_day.rangeBetween(-SPAN, SPAN)
    days = days.withColumn("old_bid", F.last("bid", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
    days = days.withColumn("changed", F.coalesce((F.col("bid") != F.col("old_bid")).cast("int"), F.lit(0)))
    days = days.select(
        "aid", F.col("day").alias("change_day"), "old_bid", F.col("bid").alias("new_bid"),
        F.coalesce(F.sum("imp").over(by_day.rangeBetween(-SPAN, -1)), F.lit(0)).alias("imp_before"),
        F.coalesce(F.sum("imp").over(by_day.rangeBetween(1, SPAN)), F.lit(0)).alias("imp_after"),
        ((F.sum("others").over(near) == 0) & (F.sum("changed").over(near) == 1)).alias("clean"), "changed",
    )
    positive = F.least("old_bid", "new_bid", "imp_before", "imp_after") > 0
    ratio = F.log(F.col("imp_after") / F.col("imp_before")) / F.log(F.col("new_bid") / F.col("old_bid"))
    changes = days.where((F.col("changed") == 1) & F.col("change_day").between(FIRST_CHANGE_DAY, LAST_CHANGE_DAY))
    return changes.drop("changed").withColumn("response", F.when(positive, ratio))


ID_COLUMNS = ["advertiser", "good_id", "good_type", "ad_type_id"]


def _ad_tokens(rows: DataFrame, sizes: str | None) -> DataFrame:
    """Tokens of each row by what it has: attributes (with the size list ``sizes``), targeting or both."""
    parts = []
    if sizes:
        parts += [(c, F.array(F.col(c).cast("string"))) for c in ID_COLUMNS] + [("ad_size", F.col(sizes))]
    if "crowd_direction" in rows.columns:
        readable = P.targeting_is_valid("crowd_direction")
        parts += [(k, F.when(readable, x)) for k, x in P.targeting_lists("crowd_direction").items()]

    def named(column: str, tokens: F.Column) -> F.Column:
        known = F.filter(F.coalesce(tokens, F.array().cast("array<string>")), lambda t: t.isNotNull() & ~t.isin("-1", "all"))
        return F.transform(known, lambda t: F.concat(F.lit(f"{column}="), t))

    return rows.select("aid", F.explode(reduce(F.concat, [named(*p) for p in parts])).alias("token"))


def cold_start_neighbours(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each requested ad without impressions, the ``k`` shown ads most like it and their daily impressions."""
    daily = cut_lineage(ad_day_counts(inputs.impressions(spark, root)).groupBy("aid").agg(
        (F.sum("imp") / F.count("*")).alias("daily_imp")
    ), "shown-ads")
    new = _ad_tokens(inputs.requests(spark, root), "ad_size_list").join(daily, "aid", "left_anti")
    latest = settings.latest_settings(inputs.setting_periods(spark, root))
    known = _ad_tokens(inputs.static(spark, root), "ad_size").unionByName(_ad_tokens(latest, None)).join(daily, "aid", "left_semi")
    sets = lambda tokens, name: tokens.groupBy(F.col("aid").alias(name)).agg(F.collect_set("token").alias("tokens"))
    found = most_similar(sets(new, "query"), cut_lineage(sets(known, "known"), "known-ads"), k)
    return found.join(daily, F.col("known") == F.col("aid")).select(
        F.col("query").alias("aid"), F.col("rank").cast("int"), F.col("known").alias("neighbour_aid"), "similarity", "daily_imp"
    )


# --- reference SQL (DuckDB) -----------------------------------------------------

BID_CHANGE_EFFECT_SQL = f"""
WITH log AS ({LOG_SQL}), ops AS ({OPS_SQL}),
bids AS (SELECT aid, op_day, seq, CAST(trim(value) AS DOUBLE) AS bid FROM ops
         WHERE field = 2 AND regexp_full_match(value, '\\s*-?[0-9]+(\\.[0-9]+)?\\s*')),
days AS (SELECT DISTINCT aid, op_day AS day FROM bids),
on_day AS (SELECT d.aid, d.day,
                  (SELECT bid FROM bids b WHERE b.aid = d.aid AND b.op_day <= d.day ORDER BY op_day DESC, seq DESC LIMIT 1) AS new_bid,
                  (SELECT bid FROM bids b WHERE b.aid = d.aid AND b.op_day < d.day ORDER BY op_day DESC, seq DESC LIMIT 1) AS old_bid
           FROM days d),
changes AS (SELECT * FROM on_day WHERE new_bid <> old_bid),
rows AS (
  SELECT aid, day AS change_day, old_bid, new_bid,
    (SELECT count(*) FROM log l WHERE l.aid = c.aid AND l.request_day BETWEEN c.day - 3 AND c.day - 1) AS imp_before,
    (SELECT count(*) FROM log l WHERE l.aid = c.aid AND l.request_day BETWEEN c.day + 1 AND c.day + 3) AS imp_after,
    NOT EXISTS (FROM ops o WHERE o.aid = c.aid AND o.field <> 2 AND o.op_day BETWEEN c.day - 3 AND c.day + 3)
    AND NOT EXISTS (FROM changes x WHERE x.aid = c.aid AND x.day <> c.day AND x.day BETWEEN c.day - 3 AND c.day + 3) AS clean
  FROM changes c WHERE day BETWEEN 17933 AND 17971)
SELECT *, CASE WHEN imp_before > 0 AND imp_after > 0 AND old_bid > 0 AND new_bid > 0
               THEN ln(imp_after / imp_before) / ln(new_bid / old_bid) END AS response
FROM rows
"""


def _named_sql(column: str, tokens: str) -> str:
    return f"list_transform({tokens}, lambda t: '{column}=' || t)"


_TARGETING_TOKENS_SQL = f"""
SELECT aid, unnest(flatten([{', '.join(f"coalesce({_named_sql(k, f'wants_{k}')}, [])" for k in P.TARGETING_KEYS)}])) AS token
FROM (SELECT aid, {WANTED_TOKENS_SQL} FROM {{rows}} WHERE {TARGETING_VALID_SQL.format(c='crowd_direction')})
"""
_ATTRIBUTE_TOKENS_SQL = f"""
SELECT aid, unnest(flatten([{', '.join(f"['{c}=' || {c}]" for c in ID_COLUMNS)}, {_named_sql('ad_size', '{sizes}')}])) AS token FROM {{rows}}
"""

COLD_START_NEIGHBOURS_SQL = f"""
WITH log AS ({LOG_SQL}), st AS ({STATIC_SQL}), latest AS ({LATEST_SETTINGS_SQL}),
daily AS (SELECT aid, count(*) / count(DISTINCT request_day) AS daily_imp FROM log GROUP BY aid),
tokens AS (
  SELECT DISTINCT * FROM (
    {_ATTRIBUTE_TOKENS_SQL.format(rows='ad_requests', sizes='[CAST(ad_size AS VARCHAR)]')} UNION ALL
    {_TARGETING_TOKENS_SQL.format(rows='ad_requests')}) WHERE aid NOT IN (SELECT aid FROM daily)
  UNION SELECT DISTINCT * FROM (
    {_ATTRIBUTE_TOKENS_SQL.format(rows='st', sizes='ad_size')} UNION ALL
    {_TARGETING_TOKENS_SQL.format(rows='latest')}) WHERE aid IN (SELECT aid FROM daily)),
sets AS (SELECT aid, list(DISTINCT token) AS tokens, aid IN (SELECT aid FROM daily) AS shown FROM tokens
         WHERE token IS NOT NULL AND NOT regexp_matches(token, '=(-1|all)$') GROUP BY aid),
pairs AS (SELECT a.aid, b.aid AS neighbour_aid, len(list_intersect(a.tokens, b.tokens)) AS common, len(a.tokens) + len(b.tokens) AS total
          FROM sets a, sets b WHERE NOT a.shown AND b.shown),
ranked AS (SELECT aid, neighbour_aid, common / (total - common) AS similarity,
                  row_number() OVER (PARTITION BY aid ORDER BY common / (total - common) DESC, neighbour_aid) AS rank
           FROM pairs WHERE common > 0)
SELECT r.aid, CAST(rank AS INTEGER) AS rank, neighbour_aid, similarity, daily_imp
FROM ranked r JOIN daily d ON d.aid = r.neighbour_aid WHERE rank <= 10
"""
