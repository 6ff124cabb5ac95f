"""Which posts engage patrons, and who engaged with posts they had not paid for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronflow.functions.classify import access_type, engagement_weight
from patronflow.operators.ranking import global_row_number

COUNTED_TYPES = {"views": "view", "likes": "like", "comments": "comment", "shares": "share"}
MEASURES = [*COUNTED_TYPES, "engaged_patrons", "engagement_score"]


def post_engagement(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Engagement of every post, each event once, and the post's rank within its creator.

    Events are reduced to one row per post and patron and then per post. Ranks
    come from one distributed sort of all posts, less the position at which
    the creator's posts begin, so a creator with very many posts is spread
    over tasks like any other.
    """
    once = events.where(F.col("post_id").isNotNull()).select("event_id", "post_id", "patron_id", "event_type").distinct()
    per_patron = once.groupBy("post_id", "patron_id").agg(
        *[F.count_if(F.col("event_type") == kind).alias(name) for name, kind in COUNTED_TYPES.items()],
        F.sum(engagement_weight(F.col("event_type"))).alias("engagement_score"),
    )
    per_post = per_patron.groupBy("post_id").agg(
        *[F.sum(name).alias(name) for name in COUNTED_TYPES],
        F.count("patron_id").alias("engaged_patrons"), F.sum("engagement_score").alias("engagement_score"),
    )
    measured = posts.select(
        "post_id", "creator_id", "post_type", access_type(F.col("access_level")).alias("content_access_type")
    ).join(per_post, "post_id", "left").fillna(0, MEASURES)
    placed = global_row_number(
        measured, [F.col("creator_id"), F.col("engagement_score").desc(), F.col("post_id")], "position")
    begins = placed.groupBy("creator_id").agg(F.min("position").alias("begin"))
    return placed.join(begins, "creator_id").select(
        "post_id", "creator_id", "post_type", "content_access_type", *[F.col(m).cast("bigint").alias(m) for m in MEASURES],
        (F.col("position") - F.col("begin") + 1).cast("bigint").alias("rank_in_creator"),
    )


def _covers(enough: Column | None = None) -> Column:
    """Whether a pledge ran for the event's patron and the post's creator at that time."""
    cover = (
        (F.col("patron_id") == F.col("pledge_patron")) & (F.col("creator_id") == F.col("pledge_creator"))
        & (F.col("started_at") <= F.col("event_at")) & (F.col("ended_at").isNull() | (F.col("ended_at") > F.col("event_at")))
    )
    return cover if enough is None else cover & enough


def content_access_audit(events: DataFrame, posts: DataFrame, pledges: DataFrame, tiers: DataFrame) -> DataFrame:
    """Events on restricted posts without a pledge that entitles to them, with the reason.

    Pledges only decide whether an event is kept (semi and anti joins), so an
    event meeting many pledge versions is never multiplied.
    """
    prices = tiers.select(F.col("tier_id").alias("minimum_tier_id"), "price_usd")
    restricted = (
        posts.where(F.col("access_level").isin("patrons_only", "tier_specific"))
        .join(prices, "minimum_tier_id", "left")
        .select("post_id", "creator_id", F.when(F.col("access_level") == "tier_specific", F.col("price_usd")).alias("price"))
    )
    spans = pledges.groupBy(
        F.col("patron_id").alias("pledge_patron"), F.col("creator_id").alias("pledge_creator"), "started_at", "ended_at"
    ).agg(F.max("pledge_amount_usd").alias("amount"))
    seen = events.select("event_id", "patron_id", "post_id", "event_at").join(restricted, "post_id").distinct()
    no_pledge = seen.join(spans, _covers(), "left_anti").withColumn("reason", F.lit("no_pledge"))
    too_low = (
        seen.where(F.col("price").isNotNull())
        .join(spans, _covers(F.col("amount") >= F.col("price")), "left_anti")
        .join(spans, _covers(), "left_semi").withColumn("reason", F.lit("tier_too_low"))
    )
    return no_pledge.unionByName(too_low).select("event_id", "patron_id", "post_id", "creator_id", "event_at", "reason")
