"""Metrics, reports and analyses on a small made-up performance table, with values worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from fixtures import frame
from patronflow.plans import insights, reports
from patronflow.sources import views

COLUMNS = {
    "month_start_date": "date", "creator_id": "string", "creator_category": "string", "plan_type": "string",
    "gross_mrr_usd": "decimal(22,2)", "gross_revenue_usd": "decimal(22,2)", "platform_fees_usd": "decimal(22,2)",
    "net_creator_earnings_usd": "decimal(22,2)", "active_patrons": "bigint", "churned_patrons": "bigint",
    "patron_churn_rate_pct": "decimal(27,2)", "collection_rate_pct": "decimal(27,2)", "decline_rate_pct": "decimal(27,2)",
    "successful_transactions": "bigint", "failed_transactions": "bigint", "patron_engagement_rate_pct": "decimal(27,2)",
    "posts_published": "bigint", "total_views": "bigint",
}
SAME = {
    "creator_name": "string", "creator_month_key": "string", "creator_country": "string", "total_patrons": "bigint",
    "new_patrons": "bigint", "net_patron_change": "bigint", "new_mrr_usd": "decimal(22,2)", "churned_mrr_usd": "decimal(22,2)",
    "mrr_change_usd": "decimal(22,2)", "mrr_growth_rate_pct": "decimal(27,2)", "processing_fees_usd": "decimal(22,2)",
    "declined_amount_usd": "decimal(22,2)", "tier_1_patrons": "bigint", "tier_2_patrons": "bigint",
    "tier_3_plus_patrons": "bigint", "avg_pledge_amount_usd": "decimal(16,6)", "paywalled_posts": "bigint",
    "free_posts": "bigint", "total_likes": "bigint", "total_comments": "bigint", "engaged_patrons": "bigint",
    "total_engagement_score": "bigint",
}
JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
# a and c tie on revenue in February; b has no category, and no recurring revenue left by then.
ROWS = [
    (JAN, "a", "music", "pro", 100, 100, 8, 90, 10, 0, 0, 100, 0, 10, 0, 60, 0, 5),
    (JAN, "b", None, "lite", 100, 50, 2.5, 45, 5, 1, 20, 50, 50, 5, 5, None, 2, 5),
    (FEB, "a", "music", "pro", 1500, 1500, 120, 1300, 20, 2, 20, 100, 0, 20, 0, 75, 4, 10),
    (FEB, "b", None, "lite", 0, 0, 0, 0, 0, 5, 100, None, 0, 0, 0, None, 0, 0),
    (FEB, "c", "games", "pro", 1500, 300, 24, 250, 3, 0, 0, 20, 10, 9, 1, 50, 1, 0),
]


@pytest.fixture(scope="module")
def mart(spark):
    def cell(value, kind):
        return Decimal(str(value)) if value is not None and kind.startswith("decimal") else value

    rows = [(*[cell(v, k) for v, k in zip(r, COLUMNS.values(), strict=True)], f"name {r[1]}", f"{r[1]}{r[0]}",
             *[cell(None if k == "string" else 1, k) for k in list(SAME.values())[2:]]) for r in ROWS]
    return spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in {**COLUMNS, **SAME}.items())).cache()


def rows(df, *cols, ordered=False) -> list[tuple]:
    found = [tuple(round(float(v), 6) if isinstance(v, (Decimal, float)) else v for v in r) for r in (df.select(*cols) if cols else df).collect()]
    return found if ordered else sorted(found, key=str)


def test_reports_rank_with_ties_and_missing_values(mart):
    assert rows(reports.top_creators_by_mrr(mart, 2), "creator_id", "gross_mrr_usd", ordered=True) == [("a", 1500), ("c", 1500)]
    assert rows(reports.top_creators_by_revenue(mart, 2), ordered=True) == [("name a", 1600, 30), ("name c", 300, 3)]
    assert rows(reports.monthly_platform_trends(mart)) == [(JAN, 150, 10.5, 15, 2), (FEB, 1800, 144, 23, 3)]
    assert rows(reports.churn_by_category(mart), ordered=True) == [(None, 60, 50, 6), ("music", 10, 100, 2), ("games", 0, 20, 0)]
    assert rows(reports.payment_success_trend(mart)) == [(JAN, 15, 5, 75), (FEB, 29, 1, 96.67)]
    assert rows(reports.engagement_by_category(mart), ordered=True) == [
        ("music", 4, 15, 2, 2, 67.5), (None, 2, 5, 2, 2, None), ("games", 1, 0, 1, 1, 50)]
    assert rows(reports.high_performing_creators(mart), "creator_id") == [("a",)]


def test_analyses_of_size_churn_and_revenue(mart):
    assert rows(insights.creator_size_segments(mart)) == [("emerging", 1, 33.33), ("established", 2, 66.67)]
    assert rows(insights.churn_by_posting_cadence(mart)) == [("0", 2, 50), ("1-3", 2, 10), ("4+", 1, 20)]
    assert rows(insights.revenue_concentration(mart, 2)) == [(1, 2, 1900, 97.44), (2, 1, 50, 2.56)]
    assert rows(insights.coherence_summary(mart))[0][:3] == (1400, 28, 88)
    assert rows(insights.category_mrr_trend(mart)) == [
        ("games", FEB, 1500, 0, 1500, None), ("music", JAN, 100, 0, 100, None), ("music", FEB, 1500, 100, 1400, 1400),
        (None, JAN, 100, 0, 100, None), (None, FEB, 0, 100, -100, -100)]
    lifetime = rows(insights.creator_lifetime_summary(mart))
    assert lifetime[0] == ("a", JAN, FEB, 2, 2, 1600, 1390, 800, 30, 53.33) and lifetime[1][4:] == (1, 50, 45, 50, 5, 10)


def test_correlation_pairs_a_month_with_the_next(spark, mart):
    assert rows(insights.engagement_churn_correlation(mart)) == [(1, None)]  # one pair has no correlation
    d = Decimal
    pairs = [(c, JAN, d(e), d(0)) for c, e in (("a", 10), ("b", 20), ("c", 30))] + [
        (c, FEB, None, d(r)) for c, r in (("a", 9), ("b", 6), ("c", 3))] + [("d", JAN, d(99), d(0)), ("d", date(2024, 3, 1), None, d(99))]
    table = spark.createDataFrame(pairs, "creator_id string, month_start_date date, patron_engagement_rate_pct decimal(27,2), "
                                         "patron_churn_rate_pct decimal(27,2)")
    (found,) = insights.engagement_churn_correlation(table).collect()
    assert found.pairs == 3 and found.correlation == pytest.approx(-1)


def test_departed_creators_show_their_last_month(spark, mart):
    creators = frame(spark, "creators", [{"creator_id": "b", "creator_name": "B", "status": None}, {"creator_id": "a"}])
    assert rows(insights.creator_departures(mart, creators)) == [("b", "B", "active", JAN, 100, 5)]


def test_views_answer_sql_by_name(spark, mart):
    got = views.publish_views(spark, {"marts": {"made_up_performance": mart}, "raw": {"made_up_empty": mart.limit(0)}})
    assert rows(got) == [("marts", "made_up_performance", 5), ("raw", "made_up_empty", 0)]
    assert spark.sql("SELECT max(gross_mrr_usd) FROM made_up_performance").first()[0] == 1500
