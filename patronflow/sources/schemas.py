"""Declared schemas of the seven raw tables of the membership platform.

Every table is read with a fixed schema; nothing is inferred. Column order is
the declared order. ``REQUIRED`` lists the columns that may not be NULL in the
raw layer, ``DEFAULTS`` the values a column receives when it is absent from an
export.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
SPEND = T.DecimalType(12, 2)
TS = T.TimestampNTZType()
S = T.StringType()
B = T.BooleanType()
I = T.IntegerType()

TABLES = (
    "creators",
    "patrons",
    "tiers",
    "pledges",
    "pledge_transactions",
    "posts",
    "engagement_events",
)

# Tables whose exports carry their own load stamp; the others get it on load.
STAMPED_TABLES = ("pledges", "pledge_transactions", "engagement_events")

_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "creators": [
        ("creator_id", S),
        ("creator_name", S),
        ("email", S),
        ("category", S),
        ("subcategory", S),
        ("country_code", S),
        ("currency_code", S),
        ("plan_type", S),
        ("is_nsfw", B),
        ("is_verified", B),
        ("created_at", TS),
        ("first_pledge_received_at", TS),
        ("last_post_at", TS),
        ("status", S),
    ],
    "patrons": [
        ("patron_id", S),
        ("patron_name", S),
        ("email", S),
        ("country_code", S),
        ("created_at", TS),
        ("first_pledge_at", TS),
        ("lifetime_spend_usd", SPEND),
        ("status", S),
    ],
    "tiers": [
        ("tier_id", S),
        ("creator_id", S),
        ("tier_name", S),
        ("tier_rank", I),
        ("price_usd", MONEY),
        ("description", S),
        ("is_active", B),
        ("created_at", TS),
        ("archived_at", TS),
    ],
    "pledges": [
        ("pledge_id", S),
        ("patron_id", S),
        ("creator_id", S),
        ("tier_id", S),
        ("pledge_amount_usd", MONEY),
        ("pledge_status", S),
        ("is_first_pledge", B),
        ("started_at", TS),
        ("ended_at", TS),
        ("pause_started_at", TS),
        ("churn_reason", S),
        ("_loaded_at", TS),
    ],
    "pledge_transactions": [
        ("transaction_id", S),
        ("pledge_id", S),
        ("patron_id", S),
        ("creator_id", S),
        ("transaction_type", S),
        ("transaction_status", S),
        ("gross_amount_usd", MONEY),
        ("platform_fee_usd", MONEY),
        ("processing_fee_usd", MONEY),
        ("net_amount_usd", MONEY),
        ("payment_method", S),
        ("failure_reason", S),
        ("transaction_at", TS),
        ("_loaded_at", TS),
    ],
    "posts": [
        ("post_id", S),
        ("creator_id", S),
        ("title", S),
        ("post_type", S),
        ("access_level", S),
        ("minimum_tier_id", S),
        ("published_at", TS),
        ("is_pinned", B),
    ],
    "engagement_events": [
        ("event_id", S),
        ("patron_id", S),
        ("creator_id", S),
        ("post_id", S),
        ("event_type", S),
        ("event_at", TS),
        ("_loaded_at", TS),
    ],
}

# Columns that must be present and non-NULL for a row to enter the raw layer.
REQUIRED: dict[str, tuple[str, ...]] = {
    "creators": ("creator_id", "creator_name", "created_at"),
    "patrons": ("patron_id", "created_at"),
    "tiers": ("tier_id", "creator_id", "tier_name", "tier_rank", "price_usd", "created_at"),
    "pledges": ("pledge_id", "patron_id", "creator_id", "pledge_amount_usd", "pledge_status", "started_at"),
    "pledge_transactions": (
        "transaction_id",
        "pledge_id",
        "patron_id",
        "creator_id",
        "transaction_type",
        "transaction_status",
        "gross_amount_usd",
        "transaction_at",
    ),
    "posts": ("post_id", "creator_id"),
    "engagement_events": ("event_id", "patron_id", "creator_id", "event_type", "event_at"),
}

# Declared column defaults, applied when a column is missing from an export.
DEFAULTS: dict[str, dict[str, object]] = {
    "creators": {
        "currency_code": "USD",
        "plan_type": "pro",
        "is_nsfw": False,
        "is_verified": False,
        "status": "active",
    },
    "patrons": {"lifetime_spend_usd": 0, "status": "active"},
    "tiers": {"is_active": True},
    "pledges": {"is_first_pledge": False},
    "pledge_transactions": {},
    "posts": {"is_pinned": False},
    "engagement_events": {},
}

# Main timestamp of each fact table; month partitions are cut on it.
EVENT_TIME = {
    "pledges": "started_at",
    "pledge_transactions": "transaction_at",
    "engagement_events": "event_at",
}

KEY = {t: cols[0][0] for t, cols in _COLUMNS.items()}


def export_schema(table: str) -> T.StructType:
    """Schema of a raw export as delivered (only fact tables carry ``_loaded_at``)."""
    return T.StructType([T.StructField(n, t, True) for n, t in _COLUMNS[table]])


def raw_schema(table: str) -> T.StructType:
    """Schema of the raw layer: the export columns plus a ``_loaded_at`` stamp."""
    fields = [T.StructField(n, t, True) for n, t in _COLUMNS[table]]
    if table not in STAMPED_TABLES:
        fields.append(T.StructField("_loaded_at", TS, True))
    return T.StructType(fields)
