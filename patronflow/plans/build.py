"""The daily build and the incremental refresh of the performance table.

``daily_build`` loads and conforms the raw exports, writes the raw, staged
and mart layers under one target folder, then runs the 36 data tests on what
it wrote. A failing build step raises and nothing after it is written; the
tests run after the mart is written, so failing tests never block it.

``merge_into`` refreshes an existing month-partitioned table from a full
recomputation: it finds the keys that are new, changed or gone, and rewrites
only the months that hold them. Running it again finds no change and writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronflow.operators.quality import run_data_tests
from patronflow.operators.staging import STAGED_NAMES
from patronflow.plans import insights, metrics, reports
from patronflow.plans.mart import (
    COUNT_MEASURES, MART_COLUMNS, MART_NAME, MEAN_MEASURES, MONEY_MEASURES, creator_monthly_performance, stage_all,
)
from patronflow.sources import schemas
from patronflow.sources.conform import load_raw_tables, read_loaded
from patronflow.sources.readers import RawTables
from patronflow.sources.stored import publish, read_version, write_all, write_version
from patronflow.sources.writers import materialize

MART_PARTITION = "month_start_date"

# The standard reports: name and the function that computes it from the performance table.
REPORTS = {
    "top_creators_by_revenue": reports.top_creators_by_revenue,
    "top_creators_by_mrr": reports.top_creators_by_mrr,
    "monthly_platform_trends": reports.monthly_platform_trends,
    "churn_by_category": reports.churn_by_category,
    "take_rate_by_plan": reports.take_rate_by_plan,
    "payment_success_trend": reports.payment_success_trend,
    "engagement_by_category": reports.engagement_by_category,
    "high_performing_creators": reports.high_performing_creators,
}

# Metrics and analyses that a release holds beside the performance table they are computed from.
RELEASED = {
    "aggregate_measures": metrics.aggregate_measures,
    "platform_total_mrr": metrics.platform_total_mrr,
    "total_platform_fees": metrics.total_platform_fees,
    "total_revenue": metrics.total_revenue,
    "platform_take_rate": metrics.platform_take_rate,
    "rollup_measures": metrics.rollup_measures,
    "kpi_summary": metrics.kpi_summary,
    "threshold_alerts": metrics.threshold_alerts,
    "health_bands": metrics.health_bands,
    "creator_health_scorecard": insights.creator_health_scorecard,
    "creator_size_segments": insights.creator_size_segments,
    "engagement_churn_correlation": insights.engagement_churn_correlation,
    "churn_by_posting_cadence": insights.churn_by_posting_cadence,
    "revenue_concentration": insights.revenue_concentration,
    "mrr_change_attribution": insights.mrr_change_attribution,
    "coherence_summary": insights.coherence_summary,
    "category_mrr_trend": insights.category_mrr_trend,
}


def write_performance_table(perf: DataFrame, path: str) -> str:
    """Make ``perf`` the current version of the table at ``path``, split by month into few files each."""
    write_version(perf.hint("rebalance", MART_PARTITION), path, MART_PARTITION)
    return path


def read_performance_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored performance table in its declared column order."""
    return read_version(spark, path).select(*MART_COLUMNS)


def publish_performance_table(spark: SparkSession, perf: DataFrame, target: str) -> DataFrame:
    """Write the performance table at ``target`` (replacing it), run its own data tests, read it back.

    The tests of the table (key unique and not NULL, creator and month not
    NULL, plan in the declared set) are written beside it, at
    ``<target>_tests``; failures are reported there and never block the write.
    """
    write_performance_table(perf, target)
    stored = read_performance_table(spark, target)
    tests = run_data_tests({MART_NAME: stored}, only_models=(MART_NAME,))
    write_version(tests, f"{target.rstrip('/')}_tests")
    return stored


def publish_reports(spark: SparkSession, perf: DataFrame, target: str) -> DataFrame:
    """Store the performance table and each standard report under ``target``; rows written per report.

    The table is computed once; every report reads it as stored. Running it
    again replaces all of them.
    """
    root = target.rstrip("/")
    stored = read_performance_table(spark, write_performance_table(perf, f"{root}/{MART_NAME}"))
    write_all([lambda n=name, r=report: write_version(r(stored), f"{root}/{n}") for name, report in REPORTS.items()])
    return reduce(DataFrame.union, [
        read_version(spark, f"{root}/{name}").agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("report_name"), "row_count")
        for name in REPORTS
    ])


def publish_release(spark: SparkSession, raw: RawTables, root: str, as_of=None) -> int:
    """Publish the performance table and all that is computed from it as the next release at ``root``.

    The performance table is stored first and read by every other table. All
    become current together once the last is written, and earlier releases can
    still be read with ``stored.read_release``. Returns the release's number.
    """
    staged = stage_all(raw, as_of)
    path = f"{root.rstrip('/')}/creator_monthly_performance"
    perf = creator_monthly_performance(staged, as_of).hint("rebalance", MART_PARTITION)
    version = write_version(perf, path, MART_PARTITION)
    stored = read_version(spark, path, version)
    tables = {name: table(stored) for name, table in RELEASED.items()}
    tables["creator_departures"] = insights.creator_departures(stored, staged.creators)
    return publish(spark, root, tables, {"creator_monthly_performance": version})


def restatements(reported: DataFrame, current: DataFrame) -> DataFrame:
    """Figures that differ between two versions of the performance table, one row per creator, month and measure.

    A creator-month that a version lacks reads as NULL there. Figures that
    stayed the same give no row.
    """
    keys, value = ["creator_id", "month_start_date"], "decimal(38,6)"
    measures = [c for c in MART_COLUMNS if c in {*COUNT_MEASURES, *MONEY_MEASURES, *MEAN_MEASURES}]

    def figures(table: DataFrame, name: str) -> DataFrame:
        return table.select(*keys, F.array(*[F.col(c).cast(value) for c in measures]).alias(name))

    both = figures(reported, "reported").join(figures(current, "current"), keys, "full")
    each = [F.struct(F.lit(m).alias("measure"), F.get("reported", F.lit(n)).alias("reported_value"),
                     F.get("current", F.lit(n)).alias("current_value")) for n, m in enumerate(measures)]
    changed = F.filter(F.array(*each), lambda m: ~m["reported_value"].eqNullSafe(m["current_value"]))
    return both.select(*keys, F.explode(changed).alias("m")).select(
        *keys, "m.*", (F.col("m.current_value") - F.col("m.reported_value")).cast(value).alias("change"))


def daily_build(spark: SparkSession, exports: dict[str, DataFrame], target: str, as_of=None) -> DataFrame:
    """Load, stage, rebuild the performance table and test it; returns the test results.

    Layout under ``target``: ``raw/<table>``, ``quarantine/<table>``,
    ``staging/<stg name>`` and ``marts/fct_creator_monthly_performance``.
    Each layer is read back from storage before the next one is built, so
    every step starts from a short lineage.
    """
    root = target.rstrip("/")
    # Runs the load; the result is seven rows of counts.
    load_raw_tables(spark, exports, root, as_of).collect()
    raw = RawTables.from_frames({t: read_loaded(spark, root, t) for t in schemas.TABLES})
    staged = stage_all(raw, as_of)
    paths = {table: f"{root}/staging/{STAGED_NAMES[table]}" for table in schemas.TABLES}
    write_all([lambda df=df, path=paths[table]: write_version(df, path) for table, df in staged.by_name().items()])
    staged = RawTables.from_frames({table: read_version(spark, path) for table, path in paths.items()})
    mart_path = f"{root}/marts/{MART_NAME}"
    write_performance_table(creator_monthly_performance(staged, as_of), mart_path)
    models = {STAGED_NAMES[t]: df for t, df in staged.by_name().items()}
    models[MART_NAME] = read_performance_table(spark, mart_path)
    return run_data_tests(models)


@dataclass(frozen=True)
class MergeResult:
    inserted: int
    updated: int
    deleted: int
    months_rewritten: int


def merge_into(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: str = "creator_month_key",
    partition_col: str = MART_PARTITION,
    ignore: tuple[str, ...] = ("updated_at",),
) -> MergeResult:
    """Merge a full recomputation into the month-partitioned table at ``path`` by ``key``.

    Keys only in ``updates`` are inserted, keys whose values differ (ignoring
    the ``ignore`` columns) are updated and keys absent from ``updates`` are
    deleted. Only months holding such keys are rewritten, with their rows from
    ``updates``, and become current in one step; a month may end empty. The
    change set is summarised per month before it reaches the driver.
    """
    existing = read_version(spark, path).select(*updates.columns)
    compared = [c for c in updates.columns if c not in ignore]
    old = existing.select(*[F.col(c).alias(f"_old_{c}") for c in compared])
    j = updates.select(*compared).join(old, F.col(key) == F.col(f"_old_{key}"), "full")
    new_key = F.col(key)
    old_key = F.col(f"_old_{key}")
    same = F.struct(*[F.col(c) for c in compared]).eqNullSafe(F.struct(*[F.col(f"_old_{c}") for c in compared]))
    kind = (
        F.when(old_key.isNull(), "insert")
        .when(new_key.isNull(), "delete")
        .when(~same, "update")
    )
    part = F.coalesce(F.col(partition_col), F.col(f"_old_{partition_col}"))
    summary = (
        j.select(kind.alias("kind"), part.alias("part"), new_key.isNotNull().alias("_kept"))
        .where(F.col("kind").isNotNull())
        .groupBy("part")
        .agg(
            F.count_if(F.col("kind") == "insert").alias("inserted"),
            F.count_if(F.col("kind") == "update").alias("updated"),
            F.count_if(F.col("kind") == "delete").alias("deleted"),
        )
    )
    # One row per affected month: bounded by the calendar.
    rows = summary.collect()
    if not rows:
        return MergeResult(0, 0, 0, 0)
    months = [r["part"] for r in rows]
    changed = updates.where(F.col(partition_col).isin(months)).hint("rebalance", partition_col)
    write_version(changed, path, partition_col, replace=months)
    return MergeResult(
        inserted=sum(r["inserted"] for r in rows),
        updated=sum(r["updated"] for r in rows),
        deleted=sum(r["deleted"] for r in rows),
        months_rewritten=len(months),
    )


def refresh_performance_table(spark: SparkSession, path: str, raw: RawTables, as_of=None) -> MergeResult:
    """Recompute the performance table over ``raw`` and merge it into the table at ``path``.

    Statuses are current values, so earlier months change too; the merge
    compares every month and rewrites the ones that differ.
    """
    fresh = materialize(spark, creator_monthly_performance(stage_all(raw, as_of), as_of), "mart-refresh")
    return merge_into(spark, path, fresh)
