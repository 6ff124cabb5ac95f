"""The performance table on a worked case whose values were computed by hand."""

from __future__ import annotations
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import frame, money, ts
from patronflow.functions.numeric import half_up_pct, half_up_pct_of_amounts
from patronflow.operators.staging import stage_patrons, stage_posts, stage_tiers
from patronflow.plans.reports import take_rate_by_plan, top_creators_by_revenue


def test_exact_half_up_percentages(spark):
    df = spark.createDataFrame([(201, 20000), (1, 8), (1, 3), (-1, 8), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(half_up_pct(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("1.01"), Decimal("12.50"), Decimal("33.33"), Decimal("-12.50"), None]
    fee = spark.createDataFrame([(money("2.01"), money("200.00"))], "f decimal(10,2), g decimal(10,2)")
    assert fee.select(half_up_pct(F.col("f"), F.col("g"), num_scale=2, den_scale=2)).first()[0] == Decimal("1.01")


def test_spend_and_price_boundaries(spark):
    patrons = frame(
        spark,
        "patrons",
        [{"patron_id": f"pa_{i}", "created_at": ts("2024-01-31 10:00:00"), "lifetime_spend_usd": v}
         for i, v in enumerate([money("99.99"), money(100), money(500), money(1000), None])],
    )
    tiers_ = stage_patrons(patrons).orderBy("patron_id").select("patron_value_tier", "lifetime_spend_usd").collect()
    assert [r[0] for r in tiers_] == ["casual", "regular", "high_value", "whale", "casual"]
    assert tiers_[-1][1] == money(0)
    tiers = frame(
        spark,
        "tiers",
        [{"tier_id": f"ti_{i}", "creator_id": "cr_a", "tier_name": "t", "tier_rank": 1, "price_usd": v,
          "created_at": ts("2024-01-01 00:00:00")}
         for i, v in enumerate([money(5), money("5.01"), money(15), money(30), money("30.01"), None])],
    )
    got = [r[0] for r in stage_tiers(tiers).orderBy("tier_id").select("price_bucket").collect()]
    assert got == ["micro", "standard", "standard", "premium", "whale", "whale"]


def test_whole_months_and_days(spark):
    patrons = frame(spark, "patrons", [{"patron_id": "pa_1", "created_at": ts("2025-01-31 10:00:00")}])
    assert stage_patrons(patrons, "2025-02-28 23:00:00").first()["account_age_months"] == 0
    assert stage_patrons(patrons, "2025-03-31 10:00:00").first()["account_age_months"] == 2


def test_month_end_posts_stay_in_their_month_under_any_session_zone(spark):
    posts = frame(
        spark,
        "posts",
        [{"post_id": "po_1", "creator_id": "cr_a", "access_level": "Public", "published_at": ts("2024-01-31 23:30:00")}],
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = stage_posts(posts).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["published_month"] == ts("2024-01-01 00:00:00")
    assert row["content_access_type"] == "unknown"


def test_fee_rates_of_amounts_equal_those_of_wide_decimals(spark):
    cents = [None, "0.00", "0.01", "0.05", "-0.05", "1.15", "3.33", "99999999.99", "-99999999.99"]
    money = "decimal(10,2)"
    values = spark.createDataFrame([(c,) for c in cents], "c string").select(F.col("c").cast(money).alias("c"))
    pairs = values.select(F.col("c").alias("fee")).crossJoin(values.select(F.col("c").alias("gross")))
    rates = pairs.select(half_up_pct_of_amounts(F.col("fee"), F.col("gross")).alias("got"),
                         half_up_pct(F.col("fee"), F.col("gross"), num_scale=2, den_scale=2).alias("want"))
    assert rates.schema["got"].dataType == rates.schema["want"].dataType
    assert rates.where(~F.col("got").eqNullSafe(F.col("want"))).collect() == []
    assert rates.where("got IS NOT NULL").count() == 8 * 5  # fees that are set, times amounts above 0
