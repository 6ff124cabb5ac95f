"""Runnable jobs: each takes a session and the folder of raw exports.

These are the entry points a scheduler calls. Each reads the raw tables it
needs with their declared schemas and returns the job's result DataFrame;
jobs that write tables put them under the session's shared folder unless a
target is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronflow.operators import audits, calendar, monthly, quality, staging, versions
from patronflow.plans import audience, build, content, forecasts, growth, insights, mart, metrics, reports, series, statements
from patronflow.sources import conform, schemas, stored, views, writers
from patronflow.session import new_output_dir
from patronflow.sources.readers import RawTables, read_raw, read_table
from patronflow.sources.writers import materialize

# The time at which jobs run unless told another; None is the current time.
AS_OF = "2025-03-01 00:00:00"


def performance_table(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """The creator-by-month performance table over the raw tables of ``folder`` (lazy)."""
    return mart.build_performance(read_raw(spark, folder), as_of)


def stored_performance_table(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """The performance table written once under the shared folder and read back.

    Jobs that read the table more than once (a latest-month subquery, a
    self-join) use this, so the table is computed a single time.
    """
    return materialize(spark, performance_table(spark, folder, as_of), mart.MART_NAME)


# Staging


def stage_creators(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Creators with platform defaults, days to first pledge and account age in months."""
    return staging.stage_creators(read_table(spark, folder, "creators"), as_of)


def stage_patrons(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Patrons with defaults, account age and a value tier from the recorded spend."""
    return staging.stage_patrons(read_table(spark, folder, "patrons"), as_of)


def stage_tiers(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Tiers with the active flag defaulted and a price bucket."""
    return staging.stage_tiers(read_table(spark, folder, "tiers"), as_of)


def stage_pledges(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Pledges with the first-pledge flag defaulted, start month, duration and current activity."""
    return staging.stage_pledges(read_table(spark, folder, "pledges"), as_of)


def stage_transactions(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Transactions with month and day, fee rates of successful charges and a success flag."""
    return staging.stage_transactions(read_table(spark, folder, "pledge_transactions"), as_of)


def stage_posts(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Posts with the pinned flag defaulted, publish month and day and an access class."""
    return staging.stage_posts(read_table(spark, folder, "posts"), as_of)


def stage_engagement_events(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Engagement events with month, day and a weight per event type."""
    return staging.stage_engagement_events(read_table(spark, folder, "engagement_events"), as_of)


# Calendar and monthly aggregates


def observed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct months (first day, as date) with any transaction of any type or status."""
    return calendar.observed_months(read_table(spark, folder, "pledge_transactions"))


def creator_month_grid(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Every creator with every observed month from the month of its first received pledge on."""
    creators = staging.stage_creators(read_table(spark, folder, "creators"), as_of)
    months = calendar.observed_months(read_table(spark, folder, "pledge_transactions"))
    return calendar.creator_month_grid(creators, months)


def monthly_pledge_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Patron counts, recurring revenue and tier mix per creator and billed month."""
    return monthly.monthly_pledge_metrics(
        read_table(spark, folder, "pledges"),
        read_table(spark, folder, "pledge_transactions"),
        read_table(spark, folder, "tiers"),
    )


def monthly_revenue_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Collected revenue, fees, earnings and payment outcomes per creator and month."""
    return monthly.monthly_revenue_metrics(read_table(spark, folder, "pledge_transactions"))


def monthly_content_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts per creator and publish month, split into paywalled and free."""
    return monthly.monthly_content_metrics(read_table(spark, folder, "posts"))


def monthly_engagement_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Views, likes, comments, distinct engaged patrons and weighted score per creator and month."""
    return monthly.monthly_engagement_metrics(read_table(spark, folder, "engagement_events"))


def creator_monthly_performance(spark: SparkSession, folder: str, target: str | None = None, as_of: str | None = AS_OF) -> DataFrame:
    """Conform the raw tables, then build, write and test the performance table; returns it as stored.

    Rows missing required values are written beside it and still count in its measures.
    """
    path = target or f"{new_output_dir(spark, 'marts')}/{mart.MART_NAME}"
    rows = conform.quarantine_rejected(read_raw(spark, folder).by_name(), f"{path}_quarantine", as_of)
    perf = mart.build_performance(RawTables.from_frames(rows), as_of)
    return build.publish_performance_table(spark, perf, path)


# Metrics and health rules on the performance table


def aggregate_measures(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Sum declared measures over a report period and any dimensions or entities."""
    return metrics.aggregate_measures(performance_table(spark, folder, as_of))


def platform_total_mrr(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Recurring revenue summed over creators per period (and any dimensions)."""
    return metrics.platform_total_mrr(performance_table(spark, folder, as_of))


def total_platform_fees(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Platform fees summed over creators per period (and any dimensions)."""
    return metrics.total_platform_fees(performance_table(spark, folder, as_of))


def total_revenue(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Collected gross revenue summed over creators per period (and any dimensions)."""
    return metrics.total_revenue(performance_table(spark, folder, as_of))


def platform_take_rate(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Summed platform fees over summed revenue times 100, unrounded; NULL without revenue."""
    return metrics.platform_take_rate(performance_table(spark, folder, as_of))


def rollup_measures(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """All 33 measures rolled up by their declared aggregation."""
    return metrics.rollup_measures(performance_table(spark, folder, as_of))


def kpi_summary(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Key indicators per month: sums, mean rates and ratio-of-sums rates at 2 decimals."""
    return metrics.kpi_summary(performance_table(spark, folder, as_of))


def threshold_alerts(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """One row per creator-month and breached alert rule; a NULL rate breaches nothing."""
    return metrics.threshold_alerts(performance_table(spark, folder, as_of))


def health_bands(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Healthy, warning or critical bands for churn, collection and decline rates."""
    return metrics.health_bands(performance_table(spark, folder, as_of))


# Reports


def top_creators_by_revenue(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Creator names with the most collected revenue over all months, with summed active patrons."""
    return reports.top_creators_by_revenue(performance_table(spark, folder, as_of))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the seven raw tables, repeats included."""
    return reports.table_row_counts(read_raw(spark, folder))


def creator_profiles(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """A first look at staged creators, smallest ids first."""
    return reports.creator_profiles(staging.stage_creators(read_table(spark, folder, "creators"), as_of))


def pledge_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Pledge count and mean pledge amount per status as stored, largest first."""
    return reports.pledge_status_distribution(read_table(spark, folder, "pledges"))


def transaction_status_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction count and gross amount per status, over all types."""
    return reports.transaction_status_totals(read_table(spark, folder, "pledge_transactions"))


def top_creators_by_mrr(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """The n creators with the highest recurring revenue in the latest month."""
    return reports.top_creators_by_mrr(stored_performance_table(spark, folder, as_of))


def monthly_platform_trends(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Revenue, fees, active patrons and creator count per month (idle creators count)."""
    return reports.monthly_platform_trends(performance_table(spark, folder, as_of))


def churn_by_category(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Unweighted mean churn and collection rates and churned patrons per category."""
    return reports.churn_by_category(performance_table(spark, folder, as_of))


def take_rate_by_plan(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Gross revenue, platform fees and take rate per plan."""
    return reports.take_rate_by_plan(performance_table(spark, folder, as_of))


def payment_success_trend(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Successful and failed payments and the success rate per month."""
    return reports.payment_success_trend(performance_table(spark, folder, as_of))


def engagement_by_category(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Posts, views, likes, comments and mean engagement rate per category, most viewed first."""
    return reports.engagement_by_category(performance_table(spark, folder, as_of))


def high_performing_creators(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Latest-month creators strictly above both an engagement rate and a recurring revenue."""
    return reports.high_performing_creators(stored_performance_table(spark, folder, as_of))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first n rows of a table in key order (first column unless given)."""
    return reports.preview(read_table(spark, folder, "creators"), 10, "creator_id")


# Data tests


def _staged_models(spark: SparkSession, folder: str, with_mart: bool = True, as_of: str | None = AS_OF) -> dict[str, DataFrame]:
    """Build the performance table from staged relations (see the module docstring)."""
    raw = read_raw(spark, folder)
    staged = mart.stage_all(raw, as_of)
    models = {staging.STAGED_NAMES[t]: df for t, df in staged.by_name().items()}
    if with_mart:
        perf = mart.creator_monthly_performance(staged, as_of)
        models[mart.MART_NAME] = materialize(spark, perf, mart.MART_NAME)
    return models


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Key values occurring more than once, per table."""
    return quality.check_unique(read_raw(spark, folder).by_name())


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Every row NULL in a required column, with the row's key (first column)."""
    return quality.check_not_null(read_raw(spark, folder).by_name())


def check_accepted_values(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Disallowed values with their row counts, on staged values."""
    return quality.check_accepted_values(mart.stage_all(read_raw(spark, folder), as_of).by_name())


def check_relationship(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows with a foreign key that matches no parent."""
    return quality.check_relationship(read_raw(spark, folder).by_name())


def run_data_tests(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Failure count per declared test; a failing test does not stop the others."""
    return quality.run_data_tests(_staged_models(spark, folder, as_of=as_of))


def store_failures(spark: SparkSession, folder: str, target: str | None = None, as_of: str | None = AS_OF) -> DataFrame:
    """Write each test's selected rows under ``root/<model>/<test>__<column>`` and count them."""
    root = target or new_output_dir(spark, "test_failures")
    return quality.store_failures(spark, _staged_models(spark, folder, as_of=as_of), root)


def orphaned_pledges(spark: SparkSession, folder: str) -> DataFrame:
    """Pledge rows whose creator is NULL or does not exist."""
    return quality.orphaned_pledges(read_table(spark, folder, "pledges"), read_table(spark, folder, "creators"))


def amount_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose gross differs from fees plus net by more than ``tolerance``; NULL parts hide a row."""
    return quality.amount_discrepancies(read_table(spark, folder, "pledge_transactions"))


def source_freshness(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Age of each table's newest ``_loaded_at`` with a pass, warn or error status."""
    return quality.source_freshness(read_raw(spark, folder).by_name(), as_of)


# Audits and versions


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Orphaned child rows for every foreign key (0 when none)."""
    return audits.foreign_key_audit(read_raw(spark, folder))


def first_pledge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded first-pledge times that disagree with the pledges."""
    raw = read_raw(spark, folder)
    return audits.first_pledge_audit(raw.patrons, raw.creators, raw.pledges)


def payment_amount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose gross differs from their pledge's current amount."""
    raw = read_raw(spark, folder)
    return audits.payment_amount_audit(raw.transactions, raw.pledges)


def engagement_without_pledge(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events with no pledge of that patron to that creator covering the event time."""
    raw = read_raw(spark, folder)
    return audits.engagement_without_pledge(raw.events, raw.pledges)


def value_sanity_audit(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Counts of rows breaking basic value rules, one row per rule and table (0 included)."""
    return audits.value_sanity_audit(read_raw(spark, folder), as_of)


def plan_fee_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Charged platform fees against the fees each creator plan should yield."""
    raw = read_raw(spark, folder)
    return audits.plan_fee_audit(raw.transactions, raw.creators)


def current_pledges(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the current-state pledge table and return it as stored."""
    path = target or new_output_dir(spark, "current_pledges")
    return materialize(spark, versions.current_pledges(read_table(spark, folder, "pledges")), "current_pledges", path)


def pledge_status_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the pledge history table and return it as stored."""
    path = target or new_output_dir(spark, "pledge_history")
    history = versions.pledge_status_history(read_table(spark, folder, "pledges"))
    return materialize(spark, history, "pledge_history", path)


# Insights


def creator_size_segments(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Count and share of latest-month creators per size segment."""
    return insights.creator_size_segments(stored_performance_table(spark, folder, as_of))


def churn_by_tenure(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Monthly churn rate of pledges per tenure band."""
    return insights.churn_by_tenure(read_table(spark, folder, "pledges"), as_of)


def churn_reason_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of churned current pledges per churn reason."""
    return insights.churn_reason_mix(read_table(spark, folder, "pledges"))


def payment_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of failed payments followed within ``days`` by a success on the same pledge."""
    return insights.payment_recovery(read_table(spark, folder, "pledge_transactions"))


def engagement_churn_correlation(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Pearson correlation of engagement rate with the next calendar month's churn rate."""
    return insights.engagement_churn_correlation(stored_performance_table(spark, folder, as_of))


def churn_by_posting_cadence(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Mean churn rate of creator-months with no posts, 1-3 posts and 4 or more."""
    return insights.churn_by_posting_cadence(performance_table(spark, folder, as_of))


def engagement_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Share of billed patron-creator-months with any engagement, by tier band."""
    raw = read_raw(spark, folder)
    return insights.engagement_by_tier(raw.pledges, raw.transactions, raw.tiers, raw.events)


def revenue_concentration(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Share of collected revenue earned by each decile of creators (decile 1 = top)."""
    return insights.revenue_concentration(performance_table(spark, folder, as_of))


def seasonality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """New pledges, events and the share of payments on days 1-3, per month of year."""
    raw = read_raw(spark, folder)
    return insights.seasonality_profile(raw.pledges, raw.events, raw.transactions)


def mrr_change_attribution(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Per month, the k creators whose recurring revenue moved most, with their share of the month's change."""
    return insights.mrr_change_attribution(stored_performance_table(spark, folder, as_of))


def daily_decline_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose decline rate exceeds ``factor`` times the pooled rate of the preceding ``days`` days."""
    return insights.daily_decline_spikes(read_table(spark, folder, "pledge_transactions"))


def coherence_summary(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Platform health in one row beside target values."""
    return insights.coherence_summary(performance_table(spark, folder, as_of))


def creator_departures(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Creators whose recurring revenue stopped before the latest month, with their last active month."""
    raw = read_raw(spark, folder)
    return insights.creator_departures(
        stored_performance_table(spark, folder, as_of), staging.stage_creators(raw.creators, as_of)
    )


def category_mrr_trend(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Recurring revenue per category and month with the change from the previous calendar month."""
    return insights.category_mrr_trend(stored_performance_table(spark, folder, as_of))


def creator_health_scorecard(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """One row per creator of the latest month with key indicators, bands, size segment and alerts."""
    return insights.creator_health_scorecard(stored_performance_table(spark, folder, as_of))


def approx_engaged_patrons(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct engaged patrons per creator and month (HyperLogLog++ sketches)."""
    return insights.approx_engaged_patrons(read_table(spark, folder, "engagement_events"))


def pledge_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current pledge amounts per creator category."""
    raw = read_raw(spark, folder)
    return insights.pledge_amount_quantiles(raw.pledges, raw.creators)


# Loading, publishing and table layout


def load_raw_tables(spark: SparkSession, folder: str, target: str | None = None, as_of: str | None = AS_OF) -> DataFrame:
    """Conform and write the raw layer; one row of counts per table."""
    root = target or new_output_dir(spark, "raw_layer")
    return conform.load_raw_tables(spark, read_raw(spark, folder).by_name(), root, as_of)


def conform_raw(spark: SparkSession, folder: str, table: str = "pledges", quarantine: str | None = None, as_of: str | None = AS_OF) -> DataFrame:
    """Conformed rows of one raw table; rows missing required values are written to ``quarantine``."""
    parts = conform.conform_raw(read_table(spark, folder, table), table, as_of)
    stored.write_version(parts.rejected, quarantine or new_output_dir(spark, f"{table}-quarantine"))
    return parts.loaded


def publish_views(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Register every relation as a temporary view and report its row count by name."""
    raw = read_raw(spark, folder)
    staged = mart.stage_all(raw, as_of)
    perf = materialize(spark, mart.creator_monthly_performance(staged, as_of), mart.MART_NAME)
    return views.publish_views(
        spark,
        {
            "raw": raw.by_name(),
            "staging": {staging.STAGED_NAMES[t]: df for t, df in staged.by_name().items()},
            "marts": {mart.MART_NAME: perf},
        },
    )


def write_month_partitioned(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store pledges, transactions and events in month folders; rows per table and month as stored."""
    from pyspark.sql import functions as F

    root = target or new_output_dir(spark, "by_month")
    parts = []
    for table, ts in schemas.EVENT_TIME.items():
        path = writers.write_month_partitioned(read_table(spark, folder, table), ts, f"{root}/{table}")
        parts.append(
            spark.read.parquet(path)
            .groupBy(F.col("month").cast("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "month", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Clustering columns of each table that is rewritten Z-ordered.
ZORDER = {
    "pledge_transactions": ["creator_id", "transaction_at"],
    "pledges": ["creator_id", "patron_id", "started_at"],
    "creators": ["creator_id", "category"],
    "patrons": ["patron_id"],
}


def write_zordered(spark: SparkSession, folder: str, target: str | None = None, n_files: int | None = None) -> DataFrame:
    """Rewrite the clustered tables at new paths; returns the transactions as stored."""
    root = target or new_output_dir(spark, "zordered")
    for table, cols in ZORDER.items():
        writers.write_zordered(read_table(spark, folder, table), cols, f"{root}/{table}", n_files)
    return spark.read.schema(schemas.export_schema("pledge_transactions")).parquet(f"{root}/pledge_transactions")


def daily_build(spark: SparkSession, folder: str, target: str | None = None, as_of: str | None = AS_OF) -> DataFrame:
    """Load, stage, rebuild the performance table and run the data tests on what was written."""
    root = target or new_output_dir(spark, "daily_build")
    return build.daily_build(spark, read_raw(spark, folder).by_name(), root, as_of)


# Forecasts


def revenue_forecast(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Recurring revenue forecast per creator and for the platform, from revenue as it stood each month."""
    raw = read_raw(spark, folder)
    bridge = statements.mrr_bridge(raw.pledges, raw.transactions, as_of)
    return forecasts.revenue_forecast(materialize(spark, bridge, "mrr_bridge"))


def churn_prediction(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Risk of each running pledge to churn in the coming month, learned from earlier months."""
    return forecasts.churn_prediction(churn_features(spark, folder, as_of=as_of))


def patron_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each patron cohort still billed k months after its first billed month."""
    raw = read_raw(spark, folder)
    return insights.patron_cohort_retention(raw.pledges, raw.transactions)


def patron_value_mix(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Patrons, recorded lifetime spend and mean spend per value tier (staged defaults applied)."""
    return reports.patron_value_mix(staging.stage_patrons(read_table(spark, folder, "patrons"), as_of))


def tier_price_mix(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Tiers per creator category and price bucket: count, mean price and the share still active."""
    return reports.tier_price_mix(
        staging.stage_tiers(read_table(spark, folder, "tiers"), as_of), read_table(spark, folder, "creators")
    )


def creator_lifetime_summary(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Per creator over all months: span, active months, revenue, earnings, mean MRR and revenue per patron-month."""
    return insights.creator_lifetime_summary(performance_table(spark, folder, as_of))


# Statements, growth and content


def mrr_bridge(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Opening, new, churned, paused and closing recurring revenue per creator and month, as it stood then."""
    return statements.mrr_bridge(read_table(spark, folder, "pledges"), read_table(spark, folder, "pledge_transactions"), as_of)


def creator_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly payout statement per creator, with debts carried forward."""
    return statements.creator_payouts(read_table(spark, folder, "pledge_transactions"))


def churn_features(spark: SparkSession, folder: str, target: str | None = None, as_of: str | None = AS_OF) -> DataFrame:
    """Write the training table for churn models and return it as stored."""
    raw = read_raw(spark, folder)
    rows = growth.churn_features(raw.pledges, raw.transactions, raw.posts, raw.events, as_of)
    return materialize(spark, rows, "churn_features", target)


def viral_creator_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Each creator's strongest two weeks of patron growth."""
    return growth.viral_creator_spikes(read_table(spark, folder, "pledges"))


def post_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement per post, ranked within its creator."""
    return content.post_engagement(read_table(spark, folder, "posts"), read_table(spark, folder, "engagement_events"))


def content_access_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement with restricted posts that no pledge entitled to."""
    raw = read_raw(spark, folder)
    return content.content_access_audit(raw.events, raw.posts, raw.pledges, raw.tiers)


def daily_metric_series(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """Revenue, fees and take rate per creator on a gapless daily axis, with totals to date."""
    return series.daily_metric_series(read_table(spark, folder, "pledge_transactions"), as_of)


def metric_change_drivers(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """The segments behind each month's change of revenue, patrons, earnings and fees."""
    return series.metric_change_drivers(stored_performance_table(spark, folder, as_of))


def patron_summary(spark: SparkSession, folder: str, as_of: str | None = AS_OF) -> DataFrame:
    """One row per patron: pledges, money collected and returned, failed payments and engagement."""
    raw = read_raw(spark, folder)
    return audience.patron_summary(raw.patrons, raw.pledges, raw.transactions, raw.events, as_of)


def creator_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of creators that share patrons, and how strongly."""
    return audience.creator_audience_overlap(read_table(spark, folder, "pledges"))


def publish_reports(spark: SparkSession, folder: str, target: str | None = None, as_of: str | None = AS_OF) -> DataFrame:
    """Store the performance table once and write the standard reports from it."""
    root = target or new_output_dir(spark, "reports")
    return build.publish_reports(spark, performance_table(spark, folder, as_of), root)


def _fact_span(spark: SparkSession, folder: str) -> DataFrame:
    times = {"posts": "published_at", "pledge_transactions": "transaction_at", "engagement_events": "event_at"}
    return calendar.fact_span(*[(read_table(spark, folder, t), c) for t, c in times.items()])


def date_dimension(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the calendar table, which covers the date of every fact, and return it as stored."""
    return materialize(spark, calendar.date_dimension(_fact_span(spark, folder)), "date_dimension", target)


def time_spine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the gapless daily time axis and return it as stored."""
    return materialize(spark, calendar.time_spine(_fact_span(spark, folder)), "time_spine", target)
