"""Classification rules of the platform as column expressions.

Matching is exact: a value spelled with other case or blanks falls to the
default branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight of each engagement event type; any other type weighs DEFAULT_EVENT_WEIGHT.
EVENT_WEIGHTS = {"view": 1, "like": 3, "comment": 5, "share": 7}
DEFAULT_EVENT_WEIGHT = 1

# Access level as stored -> content access class; anything else is 'unknown'.
ACCESS_TYPES = {"public": "free", "patrons_only": "paywalled", "tier_specific": "premium"}

# Lower spend bounds (inclusive) of the patron value tiers, highest first; below all is 'casual'.
PATRON_TIERS = [(1000, "whale"), (500, "high_value"), (100, "regular")]

# Upper price bounds (inclusive) of the tier price buckets; above all, or NULL, is 'whale'.
PRICE_BUCKETS = [(5, "micro"), (15, "standard"), (30, "premium")]

# Alert thresholds: churn above, collection below, decline above.
CHURN_ALERT = 10
COLLECTION_ALERT = 90
DECLINE_ALERT = 15

# Creator size segments by monthly recurring revenue: below 1000, below 10000, the rest.
SIZE_SEGMENTS = [(1000, "emerging"), (10000, "established")]
TOP_SEGMENT = "top_creator"

# Expected platform fee rate by creator plan.
PLAN_FEE_RATES = {"lite": "0.05", "pro": "0.08", "premium": "0.12"}


def engagement_weight(event_type: Column) -> Column:
    expr = None
    for name, w in EVENT_WEIGHTS.items():
        cond = event_type == F.lit(name)
        expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    return expr.otherwise(F.lit(DEFAULT_EVENT_WEIGHT)).cast("int")


def access_type(access_level: Column) -> Column:
    expr = None
    for level, kind in ACCESS_TYPES.items():
        cond = access_level == F.lit(level)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit("unknown"))


def patron_value_tier(spend: Column) -> Column:
    expr = None
    for bound, name in PATRON_TIERS:
        cond = spend >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("casual"))


def price_bucket(price: Column) -> Column:
    expr = None
    for bound, name in PRICE_BUCKETS:
        cond = price <= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("whale"))


def churn_band(rate: Column) -> Column:
    """Below 5 healthy, 5 to 10 warning, above 10 critical; NULL stays NULL."""
    return F.when(rate < 5, "healthy").when(rate <= 10, "warning").when(rate > 10, "critical")


def collection_band(rate: Column) -> Column:
    """Above 95 healthy, 90 to 95 warning, below 90 critical; NULL stays NULL."""
    return F.when(rate > 95, "healthy").when(rate >= 90, "warning").when(rate < 90, "critical")


def decline_band(rate: Column) -> Column:
    """Below 10 healthy, 10 to 15 warning, above 15 critical; NULL stays NULL."""
    return F.when(rate < 10, "healthy").when(rate <= 15, "warning").when(rate > 15, "critical")


def size_segment(mrr: Column, segments=None) -> Column:
    expr = None
    for bound, name in segments or SIZE_SEGMENTS:
        cond = mrr < F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(TOP_SEGMENT))
