"""Forecasts on made-up histories: a linear trend, and churn that follows failed payments."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from patronflow.plans.forecasts import churn_prediction, revenue_forecast


def test_linear_revenue_is_extrapolated_exactly(spark):
    # Made-up monthly revenue: creator x grows by 10 a month, creator y is flat, z has one month only.
    rows = [("x", date(2024, m, 1), Decimal(100 + 10 * m)) for m in range(1, 13)]
    rows += [("y", date(2024, m, 1), Decimal(50)) for m in range(7, 13)]
    rows += [("z", date(2024, 12, 1), Decimal(7))]
    bridge = spark.createDataFrame(rows, "creator_id string, month_start_date date, closing_mrr_usd decimal(22,2)")
    got = {(r["level"], r["creator_id"], r["forecast_month"]): r["forecast_mrr_usd"]
           for r in revenue_forecast(bridge, horizon=2).collect()}
    assert got[("creator", "x", date(2025, 1, 1))] == Decimal("230.00")
    assert got[("creator", "x", date(2025, 2, 1))] == Decimal("240.00")
    assert got[("creator", "y", date(2025, 2, 1))] == Decimal("50.00")
    assert got[("creator", "z", date(2025, 1, 1))] == Decimal("7.00")
    assert got[("platform", None, date(2025, 1, 1))] == Decimal("287.00")


def test_churn_risk_is_the_share_of_alike_pledges_drawn_towards_the_overall_share(spark):
    # Made-up pledges: of 100 with a failed payment 50 churned, of 100 without one none did.
    rows = [(date(2024, 1, 1), f"p{i}", "pa", "cr", 40, int(i < 100), 0, i < 50) for i in range(200)]
    rows += [(date(2024, 2, 1), "failed", "pa", "cr", 40, 2, 0, None), (date(2024, 2, 1), "new", "pa", "cr", 400, 0, 3, None)]
    features = spark.createDataFrame(
        rows, "month_start_date date, pledge_id string, patron_id string, creator_id string, tenure_days long, "
        "failed_payments long, engagement_events long, churned boolean")
    got = {r["pledge_id"]: (r["churn_risk"], r["support"]) for r in churn_prediction(features).collect()}
    assert got == {"failed": (round(62.5 / 150, 4), 100), "new": (0.25, 0)}
