"""Small hand-made tables for rule tests (all values are made up for the tests)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from patronflow.sources.readers import RawTables
from patronflow.sources.schemas import export_schema


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = export_schema(table)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def worked_case(spark: SparkSession) -> RawTables:
    """Two creators, three pledges and a few months of payments, posts and events.

    A has a first pledge in January 2024; B has none recorded, so B has no
    performance rows. p2 has since churned, so it counts as churned in every
    month it was billed.
    """
    creators = frame(
        spark,
        "creators",
        [
            {"creator_id": "cr_a", "creator_name": "A", "category": "music", "plan_type": None,
             "created_at": ts("2023-06-01 00:00:00"), "first_pledge_received_at": ts("2024-01-15 09:00:00")},
            {"creator_id": "cr_b", "creator_name": "B", "category": "games", "plan_type": "lite",
             "created_at": ts("2023-06-01 00:00:00"), "first_pledge_received_at": None},
        ],
    )
    tiers = frame(
        spark,
        "tiers",
        [{"tier_id": "ti_1", "creator_id": "cr_a", "tier_name": "Basic", "tier_rank": 1, "price_usd": money(10),
          "created_at": ts("2023-06-01 00:00:00")}],
    )
    patrons = frame(
        spark,
        "patrons",
        [{"patron_id": f"pa_{i}", "created_at": ts("2023-01-01 00:00:00")} for i in (1, 2, 3)],
    )
    pledges = frame(
        spark,
        "pledges",
        [
            {"pledge_id": "pl_1", "patron_id": "pa_1", "creator_id": "cr_a", "tier_id": "ti_1",
             "pledge_amount_usd": money(10), "pledge_status": "active", "is_first_pledge": True,
             "started_at": ts("2024-01-15 09:00:00"), "_loaded_at": ts("2024-01-15 10:00:00")},
            {"pledge_id": "pl_2", "patron_id": "pa_2", "creator_id": "cr_a", "tier_id": None,
             "pledge_amount_usd": money(20), "pledge_status": "churned", "is_first_pledge": False,
             "started_at": ts("2024-01-16 09:00:00"), "ended_at": ts("2024-03-01 00:00:00"),
             "_loaded_at": ts("2024-03-01 10:00:00")},
            {"pledge_id": "pl_3", "patron_id": "pa_3", "creator_id": "cr_b", "tier_id": None,
             "pledge_amount_usd": money(5), "pledge_status": "active", "is_first_pledge": False,
             "started_at": ts("2024-03-02 09:00:00"), "_loaded_at": ts("2024-03-02 10:00:00")},
        ],
    )

    def tx(i, pledge, patron, creator, amount, when, status="succeeded", kind="pledge_payment"):
        fees = status == "succeeded"
        return {"transaction_id": f"tx_{i}", "pledge_id": pledge, "patron_id": patron, "creator_id": creator,
                "transaction_type": kind, "transaction_status": status, "gross_amount_usd": money(amount),
                "platform_fee_usd": money(amount * 0.08) if fees else None,
                "processing_fee_usd": money(0.3) if fees else None,
                "net_amount_usd": money(amount - amount * 0.08 - 0.3) if fees else None,
                "transaction_at": ts(when), "_loaded_at": ts(when)}

    transactions = frame(
        spark,
        "pledge_transactions",
        [
            tx(1, "pl_1", "pa_1", "cr_a", 10, "2024-01-15 09:00:00"),
            tx(2, "pl_2", "pa_2", "cr_a", 20, "2024-01-16 09:00:00"),
            tx(3, "pl_1", "pa_1", "cr_a", 10, "2024-02-01 09:00:00", status="failed"),
            tx(4, "pl_1", "pa_1", "cr_a", 10, "2024-02-03 09:00:00"),
            tx(5, "pl_2", "pa_2", "cr_a", 20, "2024-02-16 09:00:00"),
            tx(6, "pl_3", "pa_3", "cr_b", 5, "2024-03-02 09:00:00"),
            tx(7, "pl_1", "pa_1", "cr_a", 10, "2024-05-15 09:00:00", kind="refund"),
        ],
    )
    posts = frame(
        spark,
        "posts",
        [{"post_id": "po_1", "creator_id": "cr_a", "access_level": "tier_specific",
          "published_at": ts("2024-01-20 12:00:00")}],
    )
    events = frame(
        spark,
        "engagement_events",
        [
            {"event_id": "ev_1", "patron_id": "pa_1", "creator_id": "cr_a", "event_type": "unlike",
             "event_at": ts("2024-02-05 10:00:00"), "_loaded_at": ts("2024-02-05 11:00:00")},
            {"event_id": "ev_2", "patron_id": "pa_2", "creator_id": "cr_a", "event_type": "share",
             "event_at": ts("2024-02-06 10:00:00"), "_loaded_at": ts("2024-02-06 11:00:00")},
            {"event_id": "ev_3", "patron_id": "pa_1", "creator_id": "cr_a", "event_type": "view",
             "event_at": ts("2024-04-06 10:00:00"), "_loaded_at": ts("2024-04-06 11:00:00")},
        ],
    )
    return RawTables(creators, patrons, tiers, pledges, transactions, posts, events)
