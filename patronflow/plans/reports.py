"""Ready-made reports over the raw, staged and performance tables.

Top-k reports always order on a unique tie-break so their rows are stable;
Spark plans ``orderBy().limit(n)`` as a per-task top-k followed by a merge of
n rows per task, so no report sorts a whole table. "Latest month" is a scalar
subquery on the month column, evaluated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronflow.functions import sqltext as q
from patronflow.functions.numeric import half_up_pct, half_up_ratio
from patronflow.sources.readers import RawTables

USD = "decimal(22,2)"
PCT = "decimal(27,2)"


def _sum_usd(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(USD)


def _mean2(c: str) -> F.Column:
    """Half-up 2-decimal mean of a 2-decimal column over non-NULL rows (to finish after agg)."""
    return half_up_ratio(F.sum(c), F.count(c), num_scale=2, factor=1, places=2, result_type=PCT)


def latest_month_rows(mart: DataFrame) -> DataFrame:
    """Rows of the latest ``month_start_date`` of the performance table."""
    latest = mart.agg(F.max("month_start_date")).scalar()
    return mart.where(F.col("month_start_date") == latest)


def top_creators_by_revenue(mart: DataFrame, n: int = 20) -> DataFrame:
    """Creator names with the most collected revenue over all months, with summed active patrons."""
    return (
        mart.groupBy("creator_name")
        .agg(_sum_usd("gross_revenue_usd").alias("total_revenue"), F.sum("active_patrons").alias("total_patrons"))
        .orderBy(F.col("total_revenue").desc(), F.col("creator_name").asc_nulls_first())
        .limit(n)
    )


def table_row_counts(raw: RawTables) -> DataFrame:
    """Row counts of the seven raw tables, repeats included."""
    parts = [
        df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in raw.by_name().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def creator_profiles(staged_creators: DataFrame, n: int = 20) -> DataFrame:
    """A first look at staged creators, smallest ids first."""
    return (
        staged_creators.select(
            "creator_id", "creator_name", "category", "plan_type", "days_to_first_pledge", "account_age_months"
        )
        .orderBy("creator_id")
        .limit(n)
    )


def pledge_status_distribution(pledges: DataFrame) -> DataFrame:
    """Pledge count and mean pledge amount per status as stored, largest first."""
    return (
        pledges.groupBy("pledge_status")
        .agg(
            F.count(F.lit(1)).alias("pledge_count"),
            half_up_ratio(
                F.sum("pledge_amount_usd"),
                F.count("pledge_amount_usd"),
                num_scale=2,
                factor=1,
                places=2,
                result_type="decimal(16,2)",
            ).alias("avg_pledge_amount"),
        )
        .orderBy(F.col("pledge_count").desc(), F.col("pledge_status").asc())
    )


def transaction_status_totals(transactions: DataFrame) -> DataFrame:
    """Transaction count and gross amount per status, over all types."""
    return transactions.groupBy("transaction_status").agg(
        F.count(F.lit(1)).alias("tx_count"), _sum_usd("gross_amount_usd").alias("total_amount")
    )


def top_creators_by_mrr(mart: DataFrame, n: int = 10) -> DataFrame:
    """The n creators with the highest recurring revenue in the latest month."""
    return (
        latest_month_rows(mart)
        .select(
            "creator_id",
            "creator_name",
            "creator_category",
            "plan_type",
            "gross_mrr_usd",
            "active_patrons",
            "patron_engagement_rate_pct",
        )
        .orderBy(F.col("gross_mrr_usd").desc(), F.col("creator_id").asc())
        .limit(n)
    )


def monthly_platform_trends(mart: DataFrame) -> DataFrame:
    """Revenue, fees, active patrons and creator count per month (idle creators count)."""
    return mart.groupBy("month_start_date").agg(
        _sum_usd("gross_revenue_usd").alias("total_revenue"),
        _sum_usd("platform_fees_usd").alias("total_platform_fees"),
        F.sum("active_patrons").alias("total_patrons"),
        F.count_distinct("creator_id").alias("active_creators"),
    )


def churn_by_category(mart: DataFrame) -> DataFrame:
    """Unweighted mean churn and collection rates and churned patrons per category."""
    return (
        mart.groupBy("creator_category")
        .agg(
            _mean2("patron_churn_rate_pct").alias("avg_churn_rate"),
            _mean2("collection_rate_pct").alias("avg_collection_rate"),
            F.sum("churned_patrons").alias("total_churned"),
        )
        .orderBy(F.col("avg_churn_rate").desc_nulls_last(), F.col("creator_category").asc_nulls_first())
    )


def take_rate_by_plan(mart: DataFrame) -> DataFrame:
    """Gross revenue, platform fees and take rate per plan."""
    g = mart.groupBy("plan_type").agg(
        _sum_usd("gross_revenue_usd").alias("gross_revenue"), _sum_usd("platform_fees_usd").alias("platform_fees")
    )
    return g.select(
        "plan_type",
        "gross_revenue",
        "platform_fees",
        half_up_pct(F.col("platform_fees"), F.col("gross_revenue"), num_scale=2, den_scale=2, nonzero=True).alias(
            "take_rate_pct"
        ),
    )


def payment_success_trend(mart: DataFrame) -> DataFrame:
    """Successful and failed payments and the success rate per month."""
    g = mart.groupBy("month_start_date").agg(
        F.sum("successful_transactions").alias("successful"), F.sum("failed_transactions").alias("failed")
    )
    return g.select(
        "month_start_date",
        "successful",
        "failed",
        half_up_pct(F.col("successful"), F.col("successful") + F.col("failed")).alias("success_rate_pct"),
    )


def engagement_by_category(mart: DataFrame) -> DataFrame:
    """Posts, views, likes, comments and mean engagement rate per category, most viewed first."""
    return (
        mart.groupBy("creator_category")
        .agg(
            F.sum("posts_published").alias("total_posts"),
            F.sum("total_views").alias("total_views"),
            F.sum("total_likes").alias("total_likes"),
            F.sum("total_comments").alias("total_comments"),
            _mean2("patron_engagement_rate_pct").alias("avg_engagement_rate"),
        )
        .orderBy(F.col("total_views").desc(), F.col("creator_category").asc_nulls_first())
    )


def high_performing_creators(mart: DataFrame, min_rate: float = 50, min_mrr: float = 1000) -> DataFrame:
    """Latest-month creators strictly above both an engagement rate and a recurring revenue."""
    return (
        latest_month_rows(mart)
        .where((F.col("patron_engagement_rate_pct") > F.lit(min_rate)) & (F.col("gross_mrr_usd") > F.lit(min_mrr)))
        .select(
            "creator_id",
            "creator_name",
            "creator_category",
            "gross_mrr_usd",
            "patron_engagement_rate_pct",
            "posts_published",
        )
        .orderBy(F.col("gross_mrr_usd").desc(), F.col("creator_id").asc())
    )


def patron_value_mix(staged_patrons: DataFrame) -> DataFrame:
    """Patrons, recorded lifetime spend and mean spend per value tier (staged defaults applied)."""
    return staged_patrons.groupBy("patron_value_tier").agg(
        F.count(F.lit(1)).alias("patrons"),
        _sum_usd("lifetime_spend_usd").alias("lifetime_spend_usd"),
        half_up_ratio(
            F.sum("lifetime_spend_usd"),
            F.count("lifetime_spend_usd"),
            num_scale=2,
            factor=1,
            places=2,
            result_type="decimal(16,2)",
        ).alias("avg_spend_usd"),
    )


def tier_price_mix(staged_tiers: DataFrame, creators: DataFrame) -> DataFrame:
    """Tiers per creator category and price bucket: count, mean price and the share still active.

    Tiers whose creator is missing fall into a NULL category.
    """
    cats = creators.select("creator_id", F.col("category").alias("creator_category"))
    g = staged_tiers.join(cats, "creator_id", "left").groupBy("creator_category", "price_bucket").agg(
        F.count(F.lit(1)).alias("tiers"),
        half_up_ratio(
            F.sum("price_usd"), F.count("price_usd"), num_scale=2, factor=1, places=2, result_type="decimal(16,2)"
        ).alias("avg_price_usd"),
        F.count_if(F.col("is_active")).alias("_active"),
    )
    return g.select(
        "creator_category",
        "price_bucket",
        "tiers",
        "avg_price_usd",
        half_up_pct(F.col("_active"), F.col("tiers")).alias("active_share_pct"),
    )


def preview(df: DataFrame, n: int = 10, order_by: str | None = None) -> DataFrame:
    """The first n rows of a table in key order (first column unless given)."""
    return df.orderBy(order_by or df.columns[0]).limit(n)


# Plain-SQL statements over the raw tables.


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
    for t in ("creators", "patrons", "tiers", "pledges", "pledge_transactions", "posts", "engagement_events")
)

CREATOR_PROFILES_SQL = f"""
SELECT creator_id, creator_name, category, COALESCE(plan_type, 'pro') AS plan_type,
       {q.whole_days('created_at', "COALESCE(first_pledge_received_at, TIMESTAMP '2025-03-01 00:00:00')")}
           AS days_to_first_pledge,
       {q.whole_months('created_at', "TIMESTAMP '2025-03-01 00:00:00'")} AS account_age_months
FROM creators ORDER BY creator_id LIMIT 20
"""

PLEDGE_STATUS_DISTRIBUTION_SQL = f"""
SELECT pledge_status, COUNT(*) AS pledge_count,
       CAST({q.mean('pledge_amount_usd', scale=2, places=2)} AS DECIMAL(16,2)) AS avg_pledge_amount
FROM pledges GROUP BY 1 ORDER BY pledge_count DESC, pledge_status
"""

TRANSACTION_STATUS_TOTALS_SQL = """
SELECT transaction_status, COUNT(*) AS tx_count, CAST(SUM(gross_amount_usd) AS DECIMAL(22,2)) AS total_amount
FROM pledge_transactions GROUP BY 1
"""


PREVIEW_SQL = "SELECT * FROM creators ORDER BY creator_id LIMIT 10"

PATRON_VALUE_MIX_SQL = f"""
WITH sp AS (
    SELECT COALESCE(lifetime_spend_usd, 0) AS spend,
           CASE WHEN lifetime_spend_usd >= 1000 THEN 'whale' WHEN lifetime_spend_usd >= 500 THEN 'high_value'
                WHEN lifetime_spend_usd >= 100 THEN 'regular' ELSE 'casual' END AS patron_value_tier
    FROM patrons)
SELECT patron_value_tier, COUNT(*) AS patrons, CAST(SUM(spend) AS DECIMAL(22,2)) AS lifetime_spend_usd,
       CAST({q.mean('spend', scale=2, places=2)} AS DECIMAL(16,2)) AS avg_spend_usd
FROM sp GROUP BY 1
"""

TIER_PRICE_MIX_SQL = f"""
WITH t AS (
    SELECT c.category AS creator_category, ti.price_usd, COALESCE(ti.is_active, true) AS is_active,
           CASE WHEN ti.price_usd <= 5 THEN 'micro' WHEN ti.price_usd <= 15 THEN 'standard'
                WHEN ti.price_usd <= 30 THEN 'premium' ELSE 'whale' END AS price_bucket
    FROM tiers ti LEFT JOIN creators c ON ti.creator_id = c.creator_id)
SELECT creator_category, price_bucket, COUNT(*) AS tiers,
       CAST({q.mean('price_usd', scale=2, places=2)} AS DECIMAL(16,2)) AS avg_price_usd,
       {q.pct('COUNT(CASE WHEN is_active THEN 1 END)', 'COUNT(*)')} AS active_share_pct
FROM t GROUP BY 1, 2
"""
