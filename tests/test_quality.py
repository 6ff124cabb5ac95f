"""Data tests on clean input (no violations) and on deliberately corrupted input."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from fixtures import worked_case
from patronflow.operators import audits, quality
from patronflow.operators.staging import STAGED_NAMES
from patronflow.sources.readers import RawTables


def corrupt(raw: RawTables) -> RawTables:
    """Disjoint corruptions, made up for the test: a duplicate pledge, a NULL patron, a bogus status,
    a missing creator and two gross amounts off by 0.01 and 0.05."""
    p = raw.pledges
    dup = p.where(F.col("pledge_id") == "pl_1")
    p = p.withColumn("patron_id", F.when(F.col("pledge_id") == "pl_3", None).otherwise(F.col("patron_id")))
    p = p.withColumn("pledge_status", F.when(F.col("pledge_id") == "pl_2", "bogus").otherwise(F.col("pledge_status")))
    ghost = raw.pledges.where(F.col("pledge_id") == "pl_3").withColumn("pledge_id", F.lit("pl_9")).withColumn(
        "creator_id", F.lit("cr_missing")
    )
    pledges = p.unionByName(dup).unionByName(ghost)
    t = raw.transactions.withColumn(
        "gross_amount_usd",
        F.when(F.col("transaction_id") == "tx_1", F.col("gross_amount_usd") + F.lit(0.01).cast("decimal(10,2)"))
        .when(F.col("transaction_id") == "tx_2", F.col("gross_amount_usd") + F.lit(0.05).cast("decimal(10,2)"))
        .otherwise(F.col("gross_amount_usd"))
        .cast("decimal(10,2)"),
    )
    return RawTables(raw.creators, raw.patrons, raw.tiers, pledges, t, raw.posts, raw.events)


def failures(df) -> dict:
    return {(r["model"], r["column_name"], r["test"]): r["failures"] for r in df.collect()}


def test_orphaned_pledges_include_null_creator(spark):
    raw = worked_case(spark)
    p = raw.pledges.withColumn("creator_id", F.when(F.col("pledge_id") == "pl_2", None).otherwise(F.col("creator_id")))
    assert {r["pledge_id"] for r in quality.orphaned_pledges(p, raw.creators).collect()} == {"pl_2"}
    frames = dict(raw.by_name(), pledges=p)
    # The relationship test ignores NULL keys; the orphan report does not.
    assert quality.check_relationship(frames).count() == 0


def test_foreign_key_audit_counts_each_key(spark):
    raw = corrupt(worked_case(spark))
    got = {(r["child_table"], r["fk_column"]): r["orphan_rows"] for r in audits.foreign_key_audit(raw).collect()}
    assert len(got) == 12
    assert got[("pledges", "creator_id")] == 1
    assert got[("pledge_transactions", "pledge_id")] == 0


def test_overlapping_pledges_form_one_period(spark):
    day = lambda d: d and datetime(2024, 1, d)
    pledges = [
        ("p", "c", 1, 5), ("p", "c", 3, 4), ("p", "c", 3, 8), ("p", "c", 8, 9), ("p", "c", 12, 12), ("p", "c", 14, 13),
        ("p", "c", 20, None), ("p", "c", 22, 23), ("p", "d", 2, 3), ("p", "d", 2, 3), (None, "c", 1, None),
    ]
    schema = "patron_id string, creator_id string, started_at timestamp_ntz, ended_at timestamp_ntz"
    df = spark.createDataFrame([(p, c, day(a), day(b)) for p, c, a, b in pledges], schema)
    periods = audits.pledged_periods(df).where("patron_id IS NOT NULL").collect()
    assert sorted((r.creator_id, r.started_at.day, r.ended_at.year, r.ended_at.day) for r in periods) == [
        ("c", 1, 2024, 9), ("c", 20, 9999, 31), ("d", 2, 2024, 3)]
    events = [(f"{who}{c}{d}", who, c, day(d)) for who in ("p", None) for c in "cd" for d in (1, 3, 8, 9, 12, 13, 20, 30)]
    events = spark.createDataFrame(events * 2, "event_id string, patron_id string, creator_id string, event_at timestamp_ntz")
    covered = {e.event_id for e in events.collect() if any(
        (e.patron_id, e.creator_id) == (p, c) and p and day(a) <= e.event_at and (b is None or e.event_at < day(b))
        for p, c, a, b in pledges)}
    found = [r.event_id for r in audits.engagement_without_pledge(events, df).collect()]
    assert sorted(found) == sorted({e.event_id for e in events.collect()} - covered)
    assert audits.engagement_without_pledge(events, df.limit(0)).count() == 32
