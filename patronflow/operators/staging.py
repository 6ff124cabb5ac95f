"""Staging: row-preserving clean-up and classification of the raw tables.

Each function keeps every input row (repeats included), passes the source
columns through, fills the declared NULL defaults, derives calendar and
classification columns and stamps ``_stg_loaded_at`` with the run's time.
Value matching is exact: odd case or blanks are left for the data tests to
report, not silently repaired.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronflow.functions import sqltext as q
from patronflow.functions.classify import (
    access_type,
    engagement_weight,
    patron_value_tier,
    price_bucket,
)
from patronflow.functions.dates import (
    as_of_lit,
    day_start_ts,
    month_start_ts,
    whole_days,
    whole_months,
)
from patronflow.functions.numeric import half_up_pct_of_amounts

AsOf = str | datetime | None


def _fill(df: DataFrame, defaults: dict[str, Column]) -> list[Column]:
    """Source columns in order, with NULLs of the listed columns replaced."""
    out = []
    for name in df.columns:
        if name in defaults:
            out.append(F.coalesce(F.col(name), defaults[name]).alias(name))
        else:
            out.append(F.col(name))
    return out


def stage_creators(creators: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Creators with platform defaults, days to first pledge and account age in months."""
    now = as_of_lit(as_of)
    filled = _fill(
        creators,
        {
            "currency_code": F.lit("USD"),
            "plan_type": F.lit("pro"),
            "is_nsfw": F.lit(False),
            "is_verified": F.lit(False),
            "status": F.lit("active"),
        },
    )
    return creators.select(
        *filled,
        whole_days("created_at", F.coalesce(F.col("first_pledge_received_at"), now)).alias("days_to_first_pledge"),
        whole_months("created_at", now).alias("account_age_months"),
        now.alias("_stg_loaded_at"),
    )


def stage_patrons(patrons: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Patrons with defaults, account age and a value tier from the recorded spend."""
    now = as_of_lit(as_of)
    filled = _fill(
        patrons,
        {
            "lifetime_spend_usd": F.lit(0).cast("decimal(12,2)"),
            "status": F.lit("active"),
        },
    )
    return patrons.select(
        *filled,
        whole_months("created_at", now).alias("account_age_months"),
        patron_value_tier(F.col("lifetime_spend_usd")).alias("patron_value_tier"),
        now.alias("_stg_loaded_at"),
    )


def stage_tiers(tiers: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Tiers with the active flag defaulted and a price bucket."""
    now = as_of_lit(as_of)
    filled = _fill(tiers, {"is_active": F.lit(True)})
    return tiers.select(
        *filled,
        price_bucket(F.col("price_usd")).alias("price_bucket"),
        now.alias("_stg_loaded_at"),
    )


def stage_pledges(pledges: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Pledges with the first-pledge flag defaulted, start month, duration and current activity."""
    now = as_of_lit(as_of)
    filled = _fill(pledges, {"is_first_pledge": F.lit(False)})
    active = F.col("pledge_status") == F.lit("active")
    return pledges.select(
        *filled,
        month_start_ts("started_at").alias("pledge_month"),
        F.when(active, F.lit(None).cast("bigint"))
        .otherwise(whole_days("started_at", F.coalesce(F.col("ended_at"), now)))
        .alias("pledge_duration_days"),
        F.coalesce(active & F.col("pause_started_at").isNull(), F.lit(False)).alias("is_currently_active"),
        now.alias("_stg_loaded_at"),
    )


def stage_transactions(transactions: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Transactions with month and day, fee rates of successful charges and a success flag."""
    now = as_of_lit(as_of)
    charged = (F.col("transaction_status") == F.lit("succeeded")) & (F.col("gross_amount_usd") > 0)

    def rate(fee: str) -> Column:
        return F.when(charged, half_up_pct_of_amounts(F.col(fee), F.col("gross_amount_usd")))

    return transactions.select(
        *transactions.columns,
        month_start_ts("transaction_at").alias("transaction_month"),
        day_start_ts("transaction_at").alias("transaction_date"),
        rate("platform_fee_usd").alias("platform_fee_rate_pct"),
        rate("processing_fee_usd").alias("processing_fee_rate_pct"),
        F.when(F.col("transaction_status") == F.lit("succeeded"), F.lit(1)).otherwise(F.lit(0)).alias("is_successful"),
        now.alias("_stg_loaded_at"),
    )


def stage_posts(posts: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Posts with the pinned flag defaulted, publish month and day and an access class."""
    now = as_of_lit(as_of)
    filled = _fill(posts, {"is_pinned": F.lit(False)})
    return posts.select(
        *filled,
        month_start_ts("published_at").alias("published_month"),
        day_start_ts("published_at").alias("published_date"),
        access_type(F.col("access_level")).alias("content_access_type"),
        now.alias("_stg_loaded_at"),
    )


def stage_engagement_events(events: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Engagement events with month, day and a weight per event type."""
    now = as_of_lit(as_of)
    return events.select(
        *events.columns,
        month_start_ts("event_at").alias("event_month"),
        day_start_ts("event_at").alias("event_date"),
        engagement_weight(F.col("event_type")).alias("engagement_weight"),
        now.alias("_stg_loaded_at"),
    )


STAGERS = {
    "creators": stage_creators,
    "patrons": stage_patrons,
    "tiers": stage_tiers,
    "pledges": stage_pledges,
    "pledge_transactions": stage_transactions,
    "posts": stage_posts,
    "engagement_events": stage_engagement_events,
}

# Names under which the staged relations are published.
STAGED_NAMES = {
    "creators": "stg_creators",
    "patrons": "stg_patrons",
    "tiers": "stg_tiers",
    "pledges": "stg_pledges",
    "pledge_transactions": "stg_transactions",
    "posts": "stg_posts",
    "engagement_events": "stg_engagement_events",
}


# Plain-SQL statements of the staged relations over the raw tables.

_AS_OF = "TIMESTAMP '2025-03-01 00:00:00'"

STAGE_CREATORS_SQL = f"""
SELECT creator_id, creator_name, email, category, subcategory, country_code,
       COALESCE(currency_code, 'USD') AS currency_code, COALESCE(plan_type, 'pro') AS plan_type,
       COALESCE(is_nsfw, false) AS is_nsfw, COALESCE(is_verified, false) AS is_verified,
       created_at, first_pledge_received_at, last_post_at, COALESCE(status, 'active') AS status,
       {q.whole_days('created_at', f'COALESCE(first_pledge_received_at, {_AS_OF})')} AS days_to_first_pledge,
       {q.whole_months('created_at', _AS_OF)} AS account_age_months,
       {_AS_OF} AS _stg_loaded_at
FROM creators
"""

STAGE_PATRONS_SQL = f"""
SELECT patron_id, patron_name, email, country_code, created_at, first_pledge_at,
       COALESCE(lifetime_spend_usd, 0) AS lifetime_spend_usd, COALESCE(status, 'active') AS status,
       {q.whole_months('created_at', _AS_OF)} AS account_age_months,
       CASE WHEN lifetime_spend_usd >= 1000 THEN 'whale' WHEN lifetime_spend_usd >= 500 THEN 'high_value'
            WHEN lifetime_spend_usd >= 100 THEN 'regular' ELSE 'casual' END AS patron_value_tier,
       {_AS_OF} AS _stg_loaded_at
FROM patrons
"""

STAGE_TIERS_SQL = f"""
SELECT tier_id, creator_id, tier_name, tier_rank, price_usd, description, COALESCE(is_active, true) AS is_active,
       created_at, archived_at,
       CASE WHEN price_usd <= 5 THEN 'micro' WHEN price_usd <= 15 THEN 'standard' WHEN price_usd <= 30 THEN 'premium'
            ELSE 'whale' END AS price_bucket,
       {_AS_OF} AS _stg_loaded_at
FROM tiers
"""

STAGE_PLEDGES_SQL = f"""
SELECT pledge_id, patron_id, creator_id, tier_id, pledge_amount_usd, pledge_status,
       COALESCE(is_first_pledge, false) AS is_first_pledge, started_at, ended_at, pause_started_at, churn_reason,
       _loaded_at, CAST(date_trunc('month', started_at) AS TIMESTAMP) AS pledge_month,
       CASE WHEN pledge_status = 'active' THEN NULL
            ELSE {q.whole_days('started_at', f'COALESCE(ended_at, {_AS_OF})')} END AS pledge_duration_days,
       COALESCE(pledge_status = 'active' AND pause_started_at IS NULL, false) AS is_currently_active,
       {_AS_OF} AS _stg_loaded_at
FROM pledges
"""

STAGE_TRANSACTIONS_SQL = f"""
SELECT *, CAST(date_trunc('month', transaction_at) AS TIMESTAMP) AS transaction_month,
       CAST(date_trunc('day', transaction_at) AS TIMESTAMP) AS transaction_date,
       CASE WHEN transaction_status = 'succeeded' AND gross_amount_usd > 0
            THEN {q.pct(q.cents('platform_fee_usd'), q.cents('gross_amount_usd'))} END AS platform_fee_rate_pct,
       CASE WHEN transaction_status = 'succeeded' AND gross_amount_usd > 0
            THEN {q.pct(q.cents('processing_fee_usd'), q.cents('gross_amount_usd'))} END AS processing_fee_rate_pct,
       CAST(CASE WHEN transaction_status = 'succeeded' THEN 1 ELSE 0 END AS INTEGER) AS is_successful,
       {_AS_OF} AS _stg_loaded_at
FROM pledge_transactions
"""

STAGE_POSTS_SQL = f"""
SELECT post_id, creator_id, title, post_type, access_level, minimum_tier_id, published_at,
       COALESCE(is_pinned, false) AS is_pinned,
       CAST(date_trunc('month', published_at) AS TIMESTAMP) AS published_month,
       CAST(date_trunc('day', published_at) AS TIMESTAMP) AS published_date,
       CASE access_level WHEN 'public' THEN 'free' WHEN 'patrons_only' THEN 'paywalled'
            WHEN 'tier_specific' THEN 'premium' ELSE 'unknown' END AS content_access_type,
       {_AS_OF} AS _stg_loaded_at
FROM posts
"""

STAGE_ENGAGEMENT_EVENTS_SQL = f"""
SELECT *, CAST(date_trunc('month', event_at) AS TIMESTAMP) AS event_month,
       CAST(date_trunc('day', event_at) AS TIMESTAMP) AS event_date,
       CAST(CASE event_type WHEN 'view' THEN 1 WHEN 'like' THEN 3 WHEN 'comment' THEN 5 WHEN 'share' THEN 7
                 ELSE 1 END AS INTEGER) AS engagement_weight,
       {_AS_OF} AS _stg_loaded_at
FROM engagement_events
"""
