"""Statements, growth and content reports on small made-up cases with values worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from fixtures import frame, money, ts, worked_case
from patronflow import jobs
from patronflow.plans import content, growth, statements

AS_OF = "2024-04-10 00:00:00"


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_bridge_shows_revenue_as_it_stood(spark):
    raw = worked_case(spark)
    got = _rows(statements.mrr_bridge(raw.pledges, raw.transactions, AS_OF), "creator_id", "month_start_date",
                "opening_mrr_usd", "new_mrr_usd", "churned_mrr_usd", "paused_mrr_usd", "closing_mrr_usd", "closing_pledges")
    assert got == [
        ("cr_a", date(2024, 1, 1), 0, 30, 0, 0, 30, 2), ("cr_a", date(2024, 2, 1), 30, 0, 0, 0, 30, 2),
        ("cr_a", date(2024, 3, 1), 30, 0, 20, 0, 10, 1), ("cr_b", date(2024, 3, 1), 0, 5, 0, 0, 5, 1),
    ]


def test_bridge_pauses_ties_and_reversed_pledges(spark):
    base = {"patron_id": "pa", "creator_id": "cr_a", "pledge_amount_usd": money(10), "pledge_status": "paused",
            "started_at": ts("2024-01-05 00:00:00")}
    pledges = frame(spark, "pledges", [
        {**base, "pledge_id": "paused", "pause_started_at": ts("2024-02-01 00:00:00"), "ended_at": ts("2024-03-01 00:00:00")},
        {**base, "pledge_id": "both", "pause_started_at": ts("2024-01-09 00:00:00"), "ended_at": ts("2024-01-09 00:00:00")},
        {**base, "pledge_id": "reversed", "ended_at": ts("2023-12-01 00:00:00")},
    ])
    got = _rows(statements.mrr_bridge(pledges, worked_case(spark).transactions, AS_OF), "month_start_date",
                "new_mrr_usd", "churned_mrr_usd", "paused_mrr_usd", "closing_mrr_usd")
    assert got == [(date(2024, 1, 1), 20, 10, 0, 10), (date(2024, 2, 1), 0, 0, 10, 0), (date(2024, 3, 1), 0, 0, 0, 0)]


def test_payouts_carry_debts_forward(spark):
    def tx(i, month, kind, gross, net=None, status="succeeded", loaded=1):
        return {"transaction_id": i, "pledge_id": "p", "patron_id": "pa", "creator_id": "cr", "transaction_type": kind,
                "transaction_status": status, "gross_amount_usd": money(gross), "net_amount_usd": net and money(net),
                "transaction_at": datetime(2024, month, 5), "_loaded_at": datetime(2024, month, 5, loaded)}

    transactions = frame(spark, "pledge_transactions", [
        tx("a", 1, "pledge_payment", 10, 9), tx("b", 2, "refund", 10), tx("c", 2, "chargeback", 5),
        tx("d", 3, "pledge_payment", 12, 11), tx("e", 3, "pledge_payment", 12), tx("f", 5, "pledge_payment", 8, 7),
        tx("g", 4, "pledge_payment", 99, 90), tx("g", 4, "pledge_payment", 99, 90, status="refunded", loaded=2),
    ])
    got = _rows(statements.creator_payouts(transactions), "month_start_date", "earned_usd", "payments_without_net",
                "refunds_usd", "chargebacks_usd", "carried_in_usd", "payout_usd", "carried_out_usd")
    assert got == [
        (date(2024, 1, 1), 9, 0, 0, 0, 0, 9, 0), (date(2024, 2, 1), 0, 0, 10, 5, 0, 0, -15),
        (date(2024, 3, 1), 11, 1, 0, 0, -15, 0, -4), (date(2024, 5, 1), 7, 0, 0, 0, -4, 3, 0),
    ]


def test_features_end_before_their_month(spark):
    raw = worked_case(spark)
    got = _rows(growth.churn_features(raw.pledges, raw.transactions, raw.posts, raw.events, AS_OF),
                "month_start_date", "pledge_id", "tenure_days", "failed_payments", "engagement_events", "posts_published")
    assert got == [
        (date(2024, 2, 1), "pl_1", 16, 0, 0, 1), (date(2024, 2, 1), "pl_2", 15, 0, 0, 1),
        (date(2024, 3, 1), "pl_1", 45, 1, 1, 0), (date(2024, 3, 1), "pl_2", 44, 0, 1, 0),
        (date(2024, 4, 1), "pl_1", 76, 0, 0, 0), (date(2024, 4, 1), "pl_3", 29, 0, 0, 0),
    ]
    outcome = {(r.month_start_date.month, r.pledge_id): r.churned
               for r in growth.churn_features(raw.pledges, raw.transactions, raw.posts, raw.events, AS_OF).collect()}
    assert outcome == {(2, "pl_1"): False, (2, "pl_2"): False, (3, "pl_1"): False, (3, "pl_2"): True,
                       (4, "pl_1"): None, (4, "pl_3"): None}


def test_largest_window_and_its_first_end(spark):
    days = [0, 0, 13, 14, 40, 41, 42]
    pledges = frame(spark, "pledges", [
        {"pledge_id": f"p{i}", "patron_id": f"pa{i}", "creator_id": "cr", "started_at": datetime(2024, 1, 1) + timedelta(d)}
        for i, d in enumerate(days)
    ] + [{"pledge_id": "again", "patron_id": "pa0", "creator_id": "cr", "started_at": datetime(2024, 2, 10)},
         {"pledge_id": "nobody", "patron_id": None, "creator_id": "cr", "started_at": datetime(2024, 2, 10)}])
    got = growth.viral_creator_spikes(pledges, viral=3).collect()
    assert [tuple(r) for r in got] == [("cr", 7, 3, date(2024, 1, 14), True)]


def test_posts_rank_within_their_creator(spark):
    posts = frame(spark, "posts", [{"post_id": p, "creator_id": c, "access_level": "public"}
                                   for p, c in (("a", "x"), ("b", "x"), ("c", "x"), ("d", "y"))])
    event = {"patron_id": "pa", "creator_id": "x", "post_id": "b", "event_at": ts("2024-01-01 00:00:00")}
    events = frame(spark, "engagement_events", [
        {**event, "event_id": "1", "event_type": "comment"}, {**event, "event_id": "1", "event_type": "comment"},
        {**event, "event_id": "2", "event_type": "Like"}, {**event, "event_id": "3", "event_type": "view", "post_id": None},
    ])
    got = _rows(content.post_engagement(posts, events), "post_id", "comments", "likes", "engaged_patrons",
                "engagement_score", "rank_in_creator")
    assert got == [("a", 0, 0, 0, 0, 2), ("b", 1, 0, 1, 6, 1), ("c", 0, 0, 0, 0, 3), ("d", 0, 0, 0, 0, 1)]


def test_access_needs_a_running_pledge_of_enough(spark):
    posts = frame(spark, "posts", [
        {"post_id": "free", "creator_id": "x", "access_level": "public"},
        {"post_id": "paid", "creator_id": "x", "access_level": "patrons_only"},
        {"post_id": "gold", "creator_id": "x", "access_level": "tier_specific", "minimum_tier_id": "t"},
        {"post_id": "lost", "creator_id": "x", "access_level": "tier_specific", "minimum_tier_id": "gone"},
    ])
    tiers = frame(spark, "tiers", [{"tier_id": "t", "creator_id": "x", "price_usd": money(20)}])
    pledges = frame(spark, "pledges", [
        {"pledge_id": "1", "patron_id": "low", "creator_id": "x", "pledge_amount_usd": money(5),
         "started_at": ts("2024-01-01 00:00:00"), "ended_at": ts("2024-02-01 00:00:00")},
        {"pledge_id": "2", "patron_id": "high", "creator_id": "x", "pledge_amount_usd": money(20),
         "started_at": ts("2024-01-01 00:00:00")},
    ])
    events = frame(spark, "engagement_events", [
        {"event_id": f"{who}-{post}-{month}", "patron_id": who, "creator_id": "x", "post_id": post, "event_type": "view",
         "event_at": datetime(2024, month, 1)}
        for who in ("low", "high", "none") for post in ("free", "paid", "gold", "lost") for month in (1, 2)
    ])
    got = dict(_rows(content.content_access_audit(events, posts, pledges, tiers), "event_id", "reason"))
    expected = {f"{who}-{post}-{m}": "no_pledge" for who, m in (("none", 1), ("none", 2), ("low", 2))
                for post in ("paid", "gold", "lost")}
    assert got == expected | {"low-gold-1": "tier_too_low"}


def test_another_run_time_changes_account_ages(spark, small):
    now = jobs.stage_creators(spark, small).agg({"account_age_months": "sum"}).first()[0]
    later = jobs.stage_creators(spark, small, as_of="2026-03-01 00:00:00").agg({"account_age_months": "sum"}).first()[0]
    assert later > now
