"""Bursts of patron growth, and what was known of pledges before they churned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronflow.functions.dates import as_of_lit, month_start, whole_days
from patronflow.operators.calendar import observed_months
from patronflow.operators.versions import current_pledges


def viral_creator_spikes(pledges: DataFrame, days: int = 14, viral: int = 500) -> DataFrame:
    """Each creator's most new patrons within ``days`` consecutive dates, and whether they reach ``viral``.

    A patron is new on the date of the first pledge to that creator. The
    window runs over one row per creator and date.
    """
    first = pledges.where(F.col("patron_id").isNotNull()).groupBy("creator_id", "patron_id").agg(
        F.to_date(F.min("started_at")).alias("day"))
    daily = first.groupBy("creator_id", "day").agg(F.count("*").alias("patrons"))
    # A largest window first ends on a date that brought new patrons, so other dates need no row.
    recent = Window.partitionBy("creator_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    summed = daily.withColumn("in_window", F.sum("patrons").over(recent))
    peak = F.max(F.struct("in_window", (-F.unix_date("day")).alias("early"), "day"))
    return summed.groupBy("creator_id").agg(F.sum("patrons").alias("total_patrons"), peak.alias("peak")).select(
        "creator_id", "total_patrons", F.col("peak.in_window").alias("peak_new_patrons"),
        F.col("peak.day").alias("peak_end_date"), (F.col("peak.in_window") >= viral).alias("is_viral"),
    )


def _next_month(ts: str) -> Column:
    return F.add_months(month_start(ts), 1).alias("month_start_date")


def churn_features(
    pledges: DataFrame, transactions: DataFrame, posts: DataFrame, events: DataFrame, as_of=None
) -> DataFrame:
    """One row per month and pledge running as it begins: the month before in numbers, and whether it churned.

    Nothing that happened later enters the features. The final month is the
    one to predict: its ``churned`` is NULL.
    """
    known = observed_months(transactions).where(F.col("month_start_date") < month_start(as_of_lit(as_of)))
    months = known.agg(F.sort_array(F.collect_set("month_start_date")).alias("months")).select(
        F.when(F.size("months") > 0, F.concat("months", F.array(F.add_months(F.element_at("months", -1), 1))))
    ).scalar()  # at most twelve a year
    final = F.element_at(months, -1)
    month = F.col("month_start_date")
    running = current_pledges(pledges).withColumn("month_start_date", F.explode(months)).where(
        (F.col("started_at") < month) & (F.col("ended_at").isNull() | (F.col("ended_at") >= month)))

    failed = transactions.where("transaction_type = 'pledge_payment' and transaction_status = 'failed'").select(
        "pledge_id", _next_month("transaction_at"), "transaction_id").distinct()
    engaged = events.select("patron_id", "creator_id", _next_month("event_at"), "event_id").distinct()
    published = posts.select("creator_id", _next_month("published_at"), "post_id").distinct()

    def counted(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        return rows.groupBy(*keys, "month_start_date").agg(F.count("*").alias(name))

    rows = running
    for facts, keys, name in (
        (failed, ["pledge_id"], "failed_payments"),
        (engaged, ["patron_id", "creator_id"], "engagement_events"),
        (published, ["creator_id"], "posts_published"),
    ):
        rows = rows.join(counted(facts, keys, name), [*keys, "month_start_date"], "left")
    churned = (F.col("pledge_status") == "churned") & F.coalesce(month_start("ended_at") == month, F.lit(False))
    return rows.select(
        "month_start_date", "pledge_id", "patron_id", "creator_id", "pledge_amount_usd",
        whole_days("started_at", month.cast("timestamp_ntz")).alias("tenure_days"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("failed_payments", "engagement_events", "posts_published")],
        F.when(month < final, churned).alias("churned"),
    )
