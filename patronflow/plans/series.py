"""Metrics on a gapless time axis, and the segments behind their changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronflow.functions.dates import as_of_lit
from patronflow.functions.numeric import half_up_pct
from patronflow.plans.metrics import MEASURES, aggregate_measures

USD = "decimal(22,2)"
SEGMENTS = {"category": "creator_category", "plan": "plan_type", "country": "creator_country"}


def daily_metric_series(transactions: DataFrame, as_of=None) -> DataFrame:
    """Revenue, fees and take rate per creator and day without gaps, with totals to date.

    A creator's days run from its first successful payment to the latest one of
    any creator. Payments are summed per creator and day before they meet the
    time axis, so the windows see one row a day however many payments there are.
    """
    paid = transactions.where(
        (F.col("transaction_type") == "pledge_payment") & (F.col("transaction_status") == "succeeded")
        & (F.col("transaction_at") < as_of_lit(as_of))
    )
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(USD).alias(name)
            for c, name in (("gross_amount_usd", "total_revenue"), ("platform_fee_usd", "total_platform_fees"))]
    daily = paid.groupBy("creator_id", F.to_date("transaction_at").alias("date_day")).agg(*sums)
    last = paid.agg(F.to_date(F.max("transaction_at"))).scalar()
    axis = paid.groupBy("creator_id").agg(F.to_date(F.min("transaction_at")).alias("first")).select(
        "creator_id", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 DAY"))).alias("date_day"))
    month = Window.partitionBy("creator_id", F.trunc("date_day", "month")).orderBy("date_day")
    so_far = Window.partitionBy("creator_id").orderBy("date_day")
    revenue, fees = F.col("total_revenue"), F.col("total_platform_fees")
    return axis.join(daily, ["creator_id", "date_day"], "left").select(
        "creator_id", "date_day", *[F.coalesce(c, F.lit(0)).cast(USD).alias(n)
                                    for c, n in ((revenue, "total_revenue"), (fees, "total_platform_fees"))],
    ).select(
        "*",
        F.sum(revenue).over(month).cast(USD).alias("revenue_month_to_date"),
        F.sum(fees).over(month).cast(USD).alias("fees_month_to_date"),
        F.sum(revenue).over(so_far).cast(USD).alias("revenue_to_date"),
    ).select(
        "creator_id", "date_day", "total_revenue", "total_platform_fees", "revenue_month_to_date", "fees_month_to_date",
        half_up_pct(F.col("fees_month_to_date"), F.col("revenue_month_to_date"), num_scale=2, den_scale=2, nonzero=True)
        .alias("take_rate_month_to_date"),
        "revenue_to_date",
    )


def metric_change_drivers(mart: DataFrame) -> DataFrame:
    """Each month's change of the five measures, by segment, over every combination of category, plan and country.

    The table is first reduced to its finest segments. A month's sums count for
    that month and, as the previous value, for the next one.
    """
    finest = aggregate_measures(mart, by=tuple(SEGMENTS.values()), grain="month").withColumnRenamed("report_month", "month_start_date")
    months = finest.agg(F.collect_set("month_start_date")).scalar()
    groupings = []
    for mask in range(1, 1 << len(SEGMENTS)):
        chosen = [name for n, name in enumerate(SEGMENTS) if mask >> n & 1]
        groupings.append(F.struct(F.lit("+".join(chosen)).alias("grouping"), *[
            (F.col(c) if name in chosen else F.lit(None).cast("string")).alias(c) for name, c in SEGMENTS.items()]))
    measures = [F.struct(F.lit(m).alias("metric"), F.col(m).cast(USD).alias("amount")) for m in MEASURES]
    month, amount, none = F.col("month_start_date"), F.col("m.amount"), F.lit(0).cast(USD)
    both = F.array(
        F.struct(month.alias("month_start_date"), amount.alias("value"), none.alias("prev_value")),
        F.struct(F.add_months(month, 1).alias("month_start_date"), none.alias("value"), amount.alias("prev_value")),
    )
    keys = ["metric", "month_start_date", "grouping", *SEGMENTS.values()]
    sums = (
        finest.withColumn("m", F.explode(F.array(*measures))).withColumn("g", F.explode(F.array(*groupings)))
        .select("m.metric", "g.*", F.explode(both).alias("b")).select("*", "b.*")
        .where(F.array_contains(months, F.col("month_start_date")))
        .groupBy(*keys).agg(*[F.sum(c).cast(USD).alias(c) for c in ("value", "prev_value")])
        .withColumn("change", (F.col("value") - F.col("prev_value")).cast(USD))
    )
    peers = Window.partitionBy("metric", "month_start_date", "grouping")
    return sums.select(
        *keys, "value", "prev_value", "change",
        half_up_pct(F.col("change"), F.sum("change").over(peers), num_scale=2, den_scale=2, nonzero=True).alias("share_pct"),
        F.rank().over(peers.orderBy(F.desc(F.abs("change")))).alias("driver_rank"),
    )
