"""Forecasts of recurring revenue and of churn, from what was known at the time.

Both are simple models that run as ordinary aggregations and can be audited
row by row. They learn from history as it stood: revenue from the monthly
bridge of running pledges, churn from features that end before the month whose
outcome they explain. Today's statuses never enter an earlier month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USD = "decimal(22,2)"
CELL = ["tenure_band", "had_failed_payment", "engaged"]
PRIOR_PLEDGES = 50


def _month_index(c: Column) -> Column:
    return (F.year(c) * 12 + F.month(c) - 1).cast("double")


def revenue_forecast(bridge: DataFrame, horizon: int = 3) -> DataFrame:
    """Recurring revenue per creator and for the platform, ``horizon`` months ahead.

    ``bridge`` holds ``closing_mrr_usd`` per creator and month. A creator's
    last closing revenue moves on by the slope of a line fitted to all its
    months, and never falls below zero.
    """
    last = bridge.agg(F.max("month_start_date")).scalar()
    month, revenue = F.col("month_start_date"), F.col("closing_mrr_usd").cast("double")
    fit = bridge.groupBy("creator_id").agg(
        F.coalesce(F.regr_slope(revenue, _month_index(month)), F.lit(0.0)).alias("slope"),
        F.max_by(revenue, month).alias("latest"),
        F.count("*").alias("history_months"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    per_creator = ahead.select(
        F.lit("creator").alias("level"),
        "creator_id",
        F.add_months(last, F.col("step")).alias("forecast_month"),
        F.round(F.greatest(F.col("latest") + F.col("slope") * F.col("step"), F.lit(0.0)), 2).cast(USD).alias("forecast_mrr_usd"),
        "history_months",
    )
    platform = per_creator.groupBy("forecast_month").agg(
        F.sum("forecast_mrr_usd").cast(USD).alias("forecast_mrr_usd"), F.max("history_months").alias("history_months"))
    return per_creator.unionByName(platform.select(
        F.lit("platform").alias("level"), F.lit(None).cast("string").alias("creator_id"), "*"))


def _with_cells(features: DataFrame) -> DataFrame:
    days = F.col("tenure_days")
    band = F.when(days < 30, "first month").when(days < 90, "to 3 months").when(days < 365, "to a year").otherwise("longer")
    return features.withColumns({
        "tenure_band": band, "had_failed_payment": F.col("failed_payments") > 0, "engaged": F.col("engagement_events") > 0,
    })


def churn_prediction(features: DataFrame) -> DataFrame:
    """Each pledge's risk to churn in the month whose outcome is still unknown.

    The risk is the share of pledges alike in tenure, failed payments and
    engagement that churned in earlier months, drawn towards the overall share
    as if PRIOR_PLEDGES more had followed that.
    """
    known = _with_cells(features.where(F.col("churned").isNotNull()))
    churned = F.col("churned").cast("double")
    overall = F.coalesce(known.agg(F.avg(churned)).scalar(), F.lit(0.0))
    alike = known.groupBy(*CELL).agg(F.count("*").alias("support"), F.sum(churned).alias("churns"))
    # At most 16 combinations.
    scored = _with_cells(features.where(F.col("churned").isNull())).join(F.broadcast(alike), CELL, "left")
    support = F.coalesce("support", F.lit(0))
    risk = (F.coalesce("churns", F.lit(0.0)) + overall * PRIOR_PLEDGES) / (support + PRIOR_PLEDGES)
    return scored.select(
        "pledge_id", "patron_id", "creator_id", F.col("month_start_date").alias("predicted_month"), *CELL,
        F.round(risk, 4).alias("churn_risk"), support.alias("support"),
    )
