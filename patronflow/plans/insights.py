"""Analyses of growth, churn, payments, engagement and concentration.

Most work on the performance table (one row per creator and month); a few go
back to the raw facts. Ranking and top-k never sort a whole table in one
task: deciles use a distributed row number and per-month top-k is salted
(see ``operators.ranking``). Windows over days or months run on data already
reduced to one row per day or month, whose count the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronflow.functions import sqltext as q
from patronflow.functions.classify import (
    churn_band,
    collection_band,
    decline_band,
    size_segment,
)
from patronflow.functions.dates import add_months_ts, as_of_lit, month_start, whole_months
from patronflow.functions.numeric import half_up_pct, half_up_ratio
from patronflow.operators.monthly import billed_months
from patronflow.operators.ranking import global_row_number, ntile_of, top_k_per_group
from patronflow.operators.versions import current_pledges
from patronflow.operators.audits import CURRENT_PLEDGES_SQL
from patronflow.plans.metrics import alert_count
from patronflow.plans.reports import latest_month_rows

USD = "decimal(22,2)"
PCT = "decimal(27,2)"

# Target values the platform's health is judged against.
TARGET_MRR_GROWTH_PCT = 50
TARGET_CHURN_PCT = 7
TARGET_SUCCESS_PCT = 92

# Tenure bands of pledges in months: name, first month, last month (None = open).
TENURE_BANDS = [("1", 1, 1), ("2-3", 2, 3), ("4-12", 4, 12), ("13+", 13, None)]


def _mean2(c: str) -> Column:
    return half_up_ratio(F.sum(c), F.count(c), num_scale=2, factor=1, places=2, result_type=PCT)


def _share(part: Column, total: Column, num_scale: int = 0, den_scale: int = 0) -> Column:
    return half_up_pct(part, total, num_scale=num_scale, den_scale=den_scale, nonzero=True)


def creator_size_segments(mart: DataFrame, segments=None) -> DataFrame:
    """Count and share of latest-month creators per size segment."""
    latest = latest_month_rows(mart)
    g = latest.groupBy(size_segment(F.col("gross_mrr_usd"), segments).alias("segment")).agg(
        F.count(F.lit(1)).alias("creators")
    )
    # At most three rows: a single window over them is free.
    total = F.sum("creators").over(Window.partitionBy())
    return g.select("segment", "creators", _share(F.col("creators"), total).alias("share_pct"))


def _months_reached(start: Column, end: Column) -> Column:
    """Largest k with start + k calendar months <= end (month ends clamp), for end >= start."""
    m = whole_months(start, end)
    return F.when(add_months_ts(start, m + 1) <= end, m + 1).otherwise(m)


def churn_by_tenure(pledges: DataFrame, as_of=None) -> DataFrame:
    """Monthly churn rate of pledges per tenure band.

    Tenure month t of a pledge spans start + (t-1) to start + t calendar
    months. A current pledge is at risk in every month that starts before its
    end (or ``as_of``); a churned pledge churns in the month containing its
    end. Exposure per band is counted arithmetically per pledge, never by
    expanding months.
    """
    now = as_of_lit(as_of)
    cur = current_pledges(pledges)
    start = F.col("started_at")
    end = F.coalesce(F.col("ended_at"), now)
    reached = _months_reached(start, end)
    at_risk = F.when(end > start, F.when(add_months_ts(start, reached) < end, reached + 1).otherwise(reached)).otherwise(0)
    churned = (F.col("pledge_status") == F.lit("churned")) & F.col("ended_at").isNotNull() & (
        F.col("ended_at") >= start
    )
    churn_t = F.when(churned, _months_reached(start, F.col("ended_at")) + 1)
    per = cur.select(at_risk.alias("_n"), churn_t.alias("_t"))
    bands = []
    for name, lo, hi in TENURE_BANDS:
        upper = F.col("_n") if hi is None else F.least(F.col("_n"), F.lit(hi))
        exposure = F.greatest(upper - F.lit(lo) + 1, F.lit(0))
        hit = (F.col("_t") >= lo) & (F.lit(True) if hi is None else F.col("_t") <= hi)
        bands.append(
            F.struct(
                F.lit(name).alias("tenure_band"),
                exposure.cast("bigint").alias("m"),
                F.coalesce(hit, F.lit(False)).cast("bigint").alias("c"),
            )
        )
    g = (
        per.select(F.explode(F.array(*bands)).alias("b"))
        .groupBy("b.tenure_band")
        .agg(F.sum("b.m").alias("pledge_months"), F.sum("b.c").alias("churns"))
    )
    return g.select(
        "tenure_band",
        "pledge_months",
        "churns",
        half_up_pct(F.col("churns"), F.col("pledge_months")).alias("churn_rate_pct"),
    )


def churn_reason_mix(pledges: DataFrame) -> DataFrame:
    """Count and share of churned current pledges per churn reason."""
    churned = current_pledges(pledges).where(F.col("pledge_status") == F.lit("churned"))
    g = churned.groupBy("churn_reason").agg(F.count(F.lit(1)).alias("pledges"))
    total = F.sum("pledges").over(Window.partitionBy())
    return g.select("churn_reason", "pledges", _share(F.col("pledges"), total).alias("share_pct"))


def payment_recovery(transactions: DataFrame, days: int = 7) -> DataFrame:
    """Monthly share of failed payments followed within ``days`` by a success on the same pledge.

    Successes are reduced to their first and last time per (pledge, day); each
    failure is matched against the ``days + 1`` day buckets it can reach, so
    the join is linear however many payments one pledge has: middle days count
    on any success, the first day needs a success after the failure and the
    last day one at most ``days`` after it.
    """
    pay = transactions.where(F.col("transaction_type") == F.lit("pledge_payment"))
    failures = (
        pay.where(F.col("transaction_status") == F.lit("failed"))
        .groupBy("transaction_id")
        .agg(F.min_by("pledge_id", "transaction_at").alias("pledge_id"), F.min("transaction_at").alias("failed_at"))
    )
    ok_days = (
        pay.where(F.col("transaction_status") == F.lit("succeeded"))
        .groupBy("pledge_id", F.to_date("transaction_at").alias("_day"))
        .agg(F.min("transaction_at").alias("_first_ok"), F.max("transaction_at").alias("_last_ok"))
    )
    reach = failures.select(
        "transaction_id",
        "pledge_id",
        "failed_at",
        F.explode(F.sequence(F.lit(0), F.lit(days))).alias("_offset"),
    ).withColumn("_day", F.date_add(F.to_date("failed_at"), F.col("_offset")))
    deadline = F.col("failed_at") + F.make_dt_interval(F.lit(days))
    hit = (
        F.when(F.col("_offset") == 0, F.col("_last_ok") > F.col("failed_at"))
        .when(F.col("_offset") == days, F.col("_first_ok") <= deadline)
        .otherwise(F.col("_first_ok").isNotNull())
    )
    if days == 0:
        hit = (F.col("_last_ok") > F.col("failed_at")) & (F.col("_first_ok") <= deadline)
    per_failure = (
        reach.join(ok_days, ["pledge_id", "_day"], "left")
        .groupBy("transaction_id", "failed_at")
        .agg(F.max(F.coalesce(hit, F.lit(False))).alias("_recovered"))
    )
    g = per_failure.groupBy(month_start("failed_at").alias("month_start_date")).agg(
        F.count(F.lit(1)).alias("failed"), F.count_if("_recovered").alias("recovered")
    )
    return g.select(
        "month_start_date",
        "failed",
        "recovered",
        half_up_pct(F.col("recovered"), F.col("failed")).alias("recovery_rate_pct"),
    )


def engagement_churn_correlation(mart: DataFrame) -> DataFrame:
    """Pearson correlation of engagement rate with the next calendar month's churn rate."""
    cur = mart.where(F.col("patron_engagement_rate_pct").isNotNull()).select(
        "creator_id",
        F.add_months("month_start_date", 1).alias("_next"),
        F.col("patron_engagement_rate_pct").cast("double").alias("x"),
    )
    nxt = mart.select(
        "creator_id", F.col("month_start_date").alias("_next"), F.col("patron_churn_rate_pct").cast("double").alias("y")
    )
    pairs = cur.join(nxt, ["creator_id", "_next"])
    g = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr("x", "y").alias("_r"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    ok = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return g.select("pairs", F.when(ok, F.col("_r")).cast("double").alias("correlation"))


def churn_by_posting_cadence(mart: DataFrame) -> DataFrame:
    """Mean churn rate of creator-months with no posts, 1-3 posts and 4 or more."""
    p = F.col("posts_published")
    cadence = F.when(p == 0, "0").when(p <= 3, "1-3").otherwise("4+")
    return mart.groupBy(cadence.alias("cadence")).agg(
        F.count(F.lit(1)).alias("creator_months"), _mean2("patron_churn_rate_pct").alias("avg_churn_rate_pct")
    )


def engagement_by_tier(pledges: DataFrame, transactions: DataFrame, tiers: DataFrame, events: DataFrame) -> DataFrame:
    """Share of billed patron-creator-months with any engagement, by tier band."""
    rank = F.col("tier_rank")
    band = F.when(rank == 1, "1").when(rank == 2, "2").when(rank >= 3, "3+")
    billed = (
        pledges.where(F.col("patron_id").isNotNull())
        .select("pledge_id", "patron_id", "creator_id", "tier_id")
        .join(tiers.select("tier_id", "tier_rank"), "tier_id")
        .join(billed_months(transactions), "pledge_id")
        .select("patron_id", "creator_id", "month_start_date", band.alias("band"))
        .where(F.col("band").isNotNull())
        .distinct()
    )
    engaged = (
        events.select("patron_id", "creator_id", month_start("event_at").alias("month_start_date"))
        .distinct()
        .withColumn("_engaged", F.lit(True))
    )
    g = (
        billed.join(engaged, ["patron_id", "creator_id", "month_start_date"], "left")
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("billed"), F.count_if(F.col("_engaged").isNotNull()).alias("engaged"))
    )
    return g.select("band", "billed", "engaged", half_up_pct(F.col("engaged"), F.col("billed")).alias("engagement_pct"))


def revenue_concentration(mart: DataFrame, buckets: int = 10) -> DataFrame:
    """Share of collected revenue earned by each decile of creators (decile 1 = top)."""
    per_creator = mart.groupBy("creator_id").agg(F.sum("gross_revenue_usd").alias("revenue"))
    ranked = global_row_number(per_creator, [F.col("revenue").desc(), F.col("creator_id").asc()], "_pos")
    total_n = ranked.agg(F.count(F.lit(1))).scalar()
    total_rev = ranked.agg(F.sum("revenue")).scalar()
    g = ranked.groupBy(ntile_of(F.col("_pos"), total_n, buckets).alias("decile")).agg(
        F.count(F.lit(1)).alias("creators"), F.sum("revenue").alias("revenue")
    )
    return g.select(
        "decile",
        "creators",
        F.coalesce(F.col("revenue"), F.lit(0)).cast(USD).alias("revenue"),
        _share(F.col("revenue"), total_rev, 2, 2).alias("share_pct"),
    )


def seasonality_profile(pledges: DataFrame, events: DataFrame, transactions: DataFrame) -> DataFrame:
    """New pledges, events and the share of payments on days 1-3, per month of year."""
    new = (
        pledges.where(F.col("pledge_id").isNotNull())
        .groupBy("pledge_id")
        .agg(F.min("started_at").alias("_start"))
        .groupBy(F.month("_start").alias("month_of_year"))
        .agg(F.count(F.lit(1)).alias("new_pledges"))
    )
    ev = (
        events.select(F.month("event_at").alias("month_of_year"), "event_id")
        .distinct()
        .groupBy("month_of_year")
        .agg(F.count("event_id").alias("events"))
    )
    pay = (
        transactions.where(F.col("transaction_type") == F.lit("pledge_payment"))
        .select(
            F.month("transaction_at").alias("month_of_year"),
            "transaction_id",
            (F.dayofmonth("transaction_at") <= 3).alias("_early"),
        )
        .groupBy("month_of_year", "transaction_id")
        .agg(F.max("_early").alias("_early"))
        .groupBy("month_of_year")
        .agg(F.count("transaction_id").alias("payments"), F.count_if("_early").alias("_early_n"))
    )
    j = new.join(ev, "month_of_year", "full").join(pay, "month_of_year", "full")
    j = j.where(F.col("month_of_year").isNotNull())
    return j.select(
        F.col("month_of_year").cast("int").alias("month_of_year"),
        F.coalesce("new_pledges", F.lit(0)).cast("bigint").alias("new_pledges"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        half_up_pct(F.col("_early_n"), F.col("payments")).alias("early_share_pct"),
    )


def mrr_change_attribution(mart: DataFrame, k: int = 5, by: str = "creator_id") -> DataFrame:
    """Per month, the k creators whose recurring revenue moved most, with their share of the month's change.

    ``by`` may name another attribute of the table, such as ``creator_category``.
    """
    changes = mart.groupBy("month_start_date", by).agg(F.sum("mrr_change_usd").cast(USD).alias("mrr_change_usd"))
    largest = [F.abs(F.col("mrr_change_usd")).desc(), F.col(by).asc()]
    top = top_k_per_group(changes, ["month_start_date"], largest, k, name="change_rank", salt_on=by)
    platform = changes.groupBy("month_start_date").agg(F.sum("mrr_change_usd").cast(USD).alias("platform_change"))
    return top.join(platform, "month_start_date").select(
        "month_start_date",
        F.col("change_rank").cast("int").alias("change_rank"),
        by,
        "mrr_change_usd",
        "platform_change",
        _share(F.col("mrr_change_usd"), F.col("platform_change"), 2, 2).alias("share_pct"),
    )


def daily_decline_spikes(transactions: DataFrame, days: int = 28, factor: int = 2) -> DataFrame:
    """Days whose decline rate exceeds ``factor`` times the pooled rate of the preceding ``days`` days."""
    attempts = (
        transactions.where(
            (F.col("transaction_type") == F.lit("pledge_payment"))
            & F.col("transaction_status").isin("succeeded", "failed")
        )
        .dropDuplicates()
        .select(F.to_date("transaction_at").alias("day"), (F.col("transaction_status") == "failed").alias("_f"))
    )
    daily = attempts.groupBy("day").agg(F.count(F.lit(1)).alias("attempts"), F.count_if("_f").alias("failed"))
    # One row per calendar day: the trailing window is over reduced data.
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    t = daily.select(
        "day",
        "attempts",
        "failed",
        F.sum("attempts").over(w).alias("_ta"),
        F.sum("failed").over(w).alias("_tf"),
    )
    spike = (F.col("_ta") > 0) & (F.col("failed") * F.col("_ta") > F.lit(factor) * F.col("_tf") * F.col("attempts"))
    return t.where(spike).select(
        "day",
        "attempts",
        "failed",
        half_up_pct(F.col("failed"), F.col("attempts")).alias("decline_rate_pct"),
        half_up_pct(F.col("_tf"), F.col("_ta")).alias("trailing_rate_pct"),
    )


def coherence_summary(mart: DataFrame) -> DataFrame:
    """Platform health in one row beside target values."""
    monthly = mart.groupBy("month_start_date").agg(
        F.sum("gross_mrr_usd").alias("_mrr"),
        F.sum("patron_churn_rate_pct").alias("_churn_sum"),
        F.count("patron_churn_rate_pct").alias("_churn_n"),
        F.sum("successful_transactions").alias("_ok"),
        F.sum("failed_transactions").alias("_failed"),
    )
    # One row per month: the final aggregate is tiny.
    g = monthly.agg(
        F.min_by("_mrr", "month_start_date").alias("_first"),
        F.max_by("_mrr", "month_start_date").alias("_last"),
        F.sum("_churn_sum").alias("_churn_sum"),
        F.sum("_churn_n").alias("_churn_n"),
        F.sum("_ok").alias("_ok"),
        F.sum("_failed").alias("_failed"),
    )
    return g.select(
        half_up_pct(F.col("_last") - F.col("_first"), F.col("_first"), num_scale=2, den_scale=2, nonzero=True).alias(
            "mrr_growth_pct"
        ),
        half_up_ratio(F.col("_churn_sum"), F.col("_churn_n"), num_scale=2, factor=1, places=2, result_type=PCT).alias(
            "avg_churn_rate_pct"
        ),
        half_up_pct(F.col("_ok"), F.col("_ok") + F.col("_failed")).alias("payment_success_pct"),
        F.lit(TARGET_MRR_GROWTH_PCT).alias("target_mrr_growth_pct"),
        F.lit(TARGET_CHURN_PCT).alias("target_churn_pct"),
        F.lit(TARGET_SUCCESS_PCT).alias("target_success_pct"),
    )


def creator_departures(mart: DataFrame, staged_creators: DataFrame) -> DataFrame:
    """Creators whose recurring revenue stopped before the latest month, with their last active month."""
    latest = mart.agg(F.max("month_start_date")).scalar()
    last = (
        mart.where(F.col("gross_mrr_usd") > 0)
        .groupBy("creator_id")
        .agg(F.max_by(F.struct("month_start_date", "gross_mrr_usd", "active_patrons"), "month_start_date").alias("_l"))
        .where(F.col("_l.month_start_date") < latest)
    )
    creators = staged_creators.select(
        "creator_id", "creator_name", F.coalesce(F.col("status"), F.lit("active")).alias("status")
    )
    return last.join(creators, "creator_id", "left").select(
        "creator_id",
        "creator_name",
        "status",
        F.col("_l.month_start_date").alias("last_active_month"),
        F.col("_l.gross_mrr_usd").cast(USD).alias("last_mrr_usd"),
        F.col("_l.active_patrons").alias("last_active_patrons"),
    )


def category_mrr_trend(mart: DataFrame) -> DataFrame:
    """Recurring revenue per category and month with the change from the previous calendar month."""
    g = mart.groupBy("creator_category", "month_start_date").agg(F.sum("gross_mrr_usd").cast(USD).alias("gross_mrr_usd"))
    prev = g.select(
        F.col("creator_category").alias("_cat"),
        F.add_months("month_start_date", 1).alias("_m"),
        F.col("gross_mrr_usd").alias("_prev"),
    )
    cond = F.col("creator_category").eqNullSafe(F.col("_cat")) & (F.col("month_start_date") == F.col("_m"))
    j = g.join(prev, cond, "left")
    prev_mrr = F.coalesce(F.col("_prev"), F.lit(0)).cast(USD)
    return j.select(
        "creator_category",
        "month_start_date",
        "gross_mrr_usd",
        prev_mrr.alias("prev_mrr_usd"),
        (F.col("gross_mrr_usd") - prev_mrr).cast(USD).alias("change_usd"),
        _share(F.col("gross_mrr_usd") - prev_mrr, prev_mrr, 2, 2).alias("change_pct"),
    )


def creator_health_scorecard(mart: DataFrame, segments=None) -> DataFrame:
    """One row per creator of the latest month with key indicators, bands, size segment and alerts."""
    return latest_month_rows(mart).select(
        "creator_id",
        "creator_name",
        "creator_category",
        "plan_type",
        "month_start_date",
        "gross_mrr_usd",
        "mrr_change_usd",
        "active_patrons",
        "patron_churn_rate_pct",
        "collection_rate_pct",
        "decline_rate_pct",
        "patron_engagement_rate_pct",
        churn_band(F.col("patron_churn_rate_pct")).alias("churn_band"),
        collection_band(F.col("collection_rate_pct")).alias("collection_band"),
        decline_band(F.col("decline_rate_pct")).alias("decline_band"),
        size_segment(F.col("gross_mrr_usd"), segments).alias("size_segment"),
        alert_count().alias("alerts"),
    )


def patron_cohort_retention(pledges: DataFrame, transactions: DataFrame) -> DataFrame:
    """Share of each patron cohort still billed k months after its first billed month.

    A patron is billed in a month when any of its pledges has a transaction
    in that month (any type or status, as in the pledge metrics). Patron
    months are reduced to distinct (patron, month) pairs before the cohort
    join, so the work is proportional to patron-months, not transactions.
    """
    patron_months = (
        pledges.where(F.col("patron_id").isNotNull())
        .select("pledge_id", "patron_id")
        .join(billed_months(transactions), "pledge_id")
        .select("patron_id", "month_start_date")
        .distinct()
    )
    cohorts = patron_months.groupBy("patron_id").agg(F.min("month_start_date").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_patrons"))
    offset = F.months_between("month_start_date", "cohort_month").cast("int")
    retained = (
        patron_months.join(cohorts, "patron_id")
        .groupBy("cohort_month", offset.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("retained_patrons"))
    )
    return retained.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_patrons",
        "retained_patrons",
        half_up_pct(F.col("retained_patrons"), F.col("cohort_patrons")).alias("retention_pct"),
    )


def creator_lifetime_summary(mart: DataFrame) -> DataFrame:
    """Per creator over all months: span, active months, revenue, earnings, mean MRR and revenue per patron-month.

    Revenue per patron-month divides collected revenue by summed active
    patrons (patron-months); NULL without any active patron-month.
    """
    g = mart.groupBy("creator_id").agg(
        F.min("month_start_date").alias("first_month"),
        F.max("month_start_date").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
        F.count_if(F.col("gross_mrr_usd") > 0).alias("active_months"),
        F.sum("gross_revenue_usd").cast(USD).alias("total_revenue_usd"),
        F.sum("net_creator_earnings_usd").cast(USD).alias("total_earnings_usd"),
        F.sum("gross_mrr_usd").alias("_mrr"),
        F.sum("active_patrons").alias("patron_months"),
    )
    return g.select(
        "creator_id",
        "first_month",
        "last_month",
        "months",
        "active_months",
        "total_revenue_usd",
        "total_earnings_usd",
        half_up_ratio(F.col("_mrr"), F.col("months"), num_scale=2, factor=1, places=2, result_type="decimal(22,2)").alias(
            "avg_mrr_usd"
        ),
        "patron_months",
        half_up_ratio(
            F.col("total_revenue_usd"), F.col("patron_months"), num_scale=2, factor=1, places=2, result_type="decimal(22,2)"
        ).alias("revenue_per_patron_month_usd"),
    )


def approx_engaged_patrons(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct engaged patrons per creator and month (HyperLogLog++ sketches)."""
    return events.groupBy("creator_id", month_start("event_at").alias("month_start_date")).agg(
        F.approx_count_distinct("patron_id", rsd).alias("engaged_patrons_approx")
    )


def pledge_amount_quantiles(pledges: DataFrame, creators: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current pledge amounts per creator category."""
    cur = current_pledges(pledges).select("creator_id", "pledge_amount_usd")
    cats = creators.select("creator_id", F.col("category").alias("creator_category"))
    q = F.percentile_approx("pledge_amount_usd", [0.5, 0.9, 0.99], accuracy)
    g = cur.join(cats, "creator_id").groupBy("creator_category").agg(
        F.count(F.lit(1)).alias("pledges"), q.alias("_q")
    )
    return g.select(
        "creator_category",
        "pledges",
        *[F.col("_q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


# Plain-SQL statements over the raw tables.

_LATEST = "(SELECT MAX(month_start_date) FROM mart)"


CHURN_BY_TENURE_SQL = f"""
WITH cur AS ({CURRENT_PLEDGES_SQL}),
p AS (SELECT row_number() OVER () AS id, started_at AS s,
             COALESCE(ended_at, TIMESTAMP '2025-03-01 00:00:00') AS e, ended_at, pledge_status FROM cur),
risk AS (SELECT k + 1 AS t FROM p, range(0, 1200) r(k) WHERE p.s + to_months(CAST(k AS INTEGER)) < p.e),
churn AS (SELECT MAX(k) + 1 AS t FROM p, range(0, 1200) r(k)
          WHERE p.pledge_status = 'churned' AND p.ended_at >= p.s
            AND p.s + to_months(CAST(k AS INTEGER)) <= p.ended_at
          GROUP BY p.id),
bands AS (SELECT * FROM (VALUES ('1', 1, 1), ('2-3', 2, 3), ('4-12', 4, 12), ('13+', 13, 1000000)) b(band, lo, hi)),
agg AS (
    SELECT b.band,
           (SELECT COUNT(*) FROM risk WHERE t BETWEEN b.lo AND b.hi) AS pledge_months,
           (SELECT COUNT(*) FROM churn WHERE t BETWEEN b.lo AND b.hi) AS churns
    FROM bands b)
SELECT band AS tenure_band, CAST(pledge_months AS BIGINT) AS pledge_months, CAST(churns AS BIGINT) AS churns,
       {q.pct('churns', 'pledge_months')} AS churn_rate_pct
FROM agg
"""

CHURN_REASON_MIX_SQL = f"""
WITH cur AS ({CURRENT_PLEDGES_SQL}),
ch AS (SELECT churn_reason FROM cur WHERE pledge_status = 'churned')
SELECT churn_reason, COUNT(*) AS pledges, {q.pct('COUNT(*)', '(SELECT COUNT(*) FROM ch)')} AS share_pct
FROM ch GROUP BY 1
"""

PAYMENT_RECOVERY_SQL = f"""
WITH f AS (
    SELECT transaction_id, arg_min(pledge_id, transaction_at) AS pledge_id, MIN(transaction_at) AS failed_at
    FROM pledge_transactions WHERE transaction_type = 'pledge_payment' AND transaction_status = 'failed'
    GROUP BY 1),
r AS (
    SELECT f.*, EXISTS (
        SELECT 1 FROM pledge_transactions s
        WHERE s.pledge_id = f.pledge_id AND s.transaction_type = 'pledge_payment'
          AND s.transaction_status = 'succeeded' AND s.transaction_at > f.failed_at
          AND s.transaction_at <= f.failed_at + INTERVAL 7 DAY) AS recovered
    FROM f)
SELECT {q.month('failed_at')} AS month_start_date, COUNT(*) AS failed,
       CAST(SUM(CASE WHEN recovered THEN 1 ELSE 0 END) AS BIGINT) AS recovered,
       {q.pct('SUM(CASE WHEN recovered THEN 1 ELSE 0 END)', 'COUNT(*)')} AS recovery_rate_pct
FROM r GROUP BY 1
"""


ENGAGEMENT_BY_TIER_SQL = f"""
WITH billed AS (
    SELECT DISTINCT p.patron_id, p.creator_id, {q.month('t.transaction_at')} AS m,
           CASE WHEN ti.tier_rank = 1 THEN '1' WHEN ti.tier_rank = 2 THEN '2' WHEN ti.tier_rank >= 3 THEN '3+' END
               AS band
    FROM pledges p JOIN tiers ti ON p.tier_id = ti.tier_id
    JOIN pledge_transactions t ON p.pledge_id = t.pledge_id
    WHERE p.patron_id IS NOT NULL),
ev AS (SELECT DISTINCT patron_id, creator_id, {q.month('event_at')} AS m FROM engagement_events)
SELECT b.band, COUNT(*) AS billed, COUNT(ev.patron_id) AS engaged,
       {q.pct('COUNT(ev.patron_id)', 'COUNT(*)')} AS engagement_pct
FROM billed b LEFT JOIN ev ON b.patron_id = ev.patron_id AND b.creator_id = ev.creator_id AND b.m = ev.m
WHERE b.band IS NOT NULL
GROUP BY 1
"""


SEASONALITY_PROFILE_SQL = f"""
WITH np AS (
    SELECT month(s) AS moy, COUNT(*) AS new_pledges
    FROM (SELECT pledge_id, MIN(started_at) AS s FROM pledges WHERE pledge_id IS NOT NULL GROUP BY 1) GROUP BY 1),
ev AS (SELECT month(event_at) AS moy, COUNT(DISTINCT event_id) AS events FROM engagement_events GROUP BY 1),
pay AS (
    SELECT month(transaction_at) AS moy, COUNT(DISTINCT transaction_id) AS payments,
           COUNT(DISTINCT CASE WHEN day(transaction_at) <= 3 THEN transaction_id END) AS early
    FROM pledge_transactions WHERE transaction_type = 'pledge_payment' GROUP BY 1),
moys AS (SELECT moy FROM np UNION SELECT moy FROM ev UNION SELECT moy FROM pay)
SELECT CAST(m.moy AS INTEGER) AS month_of_year, CAST(COALESCE(np.new_pledges, 0) AS BIGINT) AS new_pledges,
       CAST(COALESCE(ev.events, 0) AS BIGINT) AS events, CAST(COALESCE(pay.payments, 0) AS BIGINT) AS payments,
       {q.pct('pay.early', 'pay.payments')} AS early_share_pct
FROM moys m LEFT JOIN np ON m.moy = np.moy LEFT JOIN ev ON m.moy = ev.moy LEFT JOIN pay ON m.moy = pay.moy
WHERE m.moy IS NOT NULL
"""


DAILY_DECLINE_SPIKES_SQL = f"""
WITH a AS (
    SELECT DISTINCT * FROM pledge_transactions
    WHERE transaction_type = 'pledge_payment' AND transaction_status IN ('succeeded', 'failed')),
d AS (
    SELECT CAST(transaction_at AS DATE) AS day, COUNT(*) AS attempts,
           COUNT(CASE WHEN transaction_status = 'failed' THEN 1 END) AS failed
    FROM a GROUP BY 1),
t AS (
    SELECT d.*,
           SUM(attempts) OVER w AS ta, SUM(failed) OVER w AS tf
    FROM d
    WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT day, attempts, failed, {q.pct('failed', 'attempts')} AS decline_rate_pct,
       {q.pct('tf', 'ta')} AS trailing_rate_pct
FROM t WHERE ta > 0 AND failed * ta > 2 * tf * attempts
"""


PATRON_COHORT_RETENTION_SQL = f"""
WITH pm AS (
    SELECT DISTINCT p.patron_id, {q.month('t.transaction_at')} AS m
    FROM pledges p JOIN pledge_transactions t ON p.pledge_id = t.pledge_id
    WHERE p.patron_id IS NOT NULL),
c AS (SELECT patron_id, MIN(m) AS cohort_month FROM pm GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_patrons FROM c GROUP BY 1),
r AS (
    SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, pm.m) AS INTEGER) AS months_since,
           COUNT(*) AS retained_patrons
    FROM pm JOIN c ON pm.patron_id = c.patron_id GROUP BY 1, 2)
SELECT r.cohort_month, r.months_since, s.cohort_patrons, r.retained_patrons,
       {q.pct('r.retained_patrons', 's.cohort_patrons')} AS retention_pct
FROM r JOIN s ON r.cohort_month = s.cohort_month
"""
