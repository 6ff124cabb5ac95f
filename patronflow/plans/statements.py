"""Monthly money statements per creator: recurring revenue as it stood, and payouts.

Both first reduce the facts to one row per creator and month. Only then do
windows run along a creator's months, whose number the calendar bounds, so a
creator with very many pledges or payments costs no task more than another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronflow.functions.dates import as_of_lit, month_start
from patronflow.operators.calendar import observed_months
from patronflow.operators.versions import current_pledges, latest_version, status_rank

USD = "decimal(22,2)"
KEYS = ["creator_id", "month_start_date"]


def _usd(c: Column, name: str) -> Column:
    return F.coalesce(c, F.lit(0)).cast(USD).alias(name)


def mrr_bridge(pledges: DataFrame, transactions: DataFrame, as_of=None) -> DataFrame:
    """Opening, new, churned, paused and closing recurring revenue per creator and month.

    A pledge counts from ``started_at`` until it ends or pauses, whichever
    comes first, so a month shows what ran then and not what still runs today.
    Months go without gaps from a creator's first pledge to the latest month
    with a transaction before that of ``as_of``.
    """
    ended, paused = F.col("ended_at"), F.col("pause_started_at")
    stop = F.least(ended, paused)
    runs = current_pledges(pledges).where(stop.isNull() | (stop >= F.col("started_at")))
    amount = F.coalesce(F.col("pledge_amount_usd"), F.lit(0)).cast(USD)
    none = F.lit(0).cast(USD)
    by_end = ended.isNotNull() & (paused.isNull() | (ended <= paused))

    def moved(at: Column, new: Column, churned: Column, held: Column, pledges: int) -> Column:
        return F.struct(month_start(at).alias("month_start_date"), new.alias("new"), churned.alias("churned"),
                        held.alias("paused"), F.lit(pledges).alias("pledges"))

    changes = runs.select("creator_id", F.explode(F.array(
        moved(F.col("started_at"), amount, none, none, 1),
        moved(stop, none, F.when(by_end, amount).otherwise(none), F.when(by_end, none).otherwise(amount), -1),
    )).alias("m")).select("creator_id", "m.*").where(F.col("month_start_date").isNotNull())

    last = (
        observed_months(transactions).where(F.col("month_start_date") < month_start(as_of_lit(as_of)))
        .agg(F.max("month_start_date")).scalar()
    )
    firsts = runs.groupBy("creator_id").agg(month_start(F.min("started_at")).alias("first"))
    months = firsts.withColumn("last", last).where("first <= last").select(
        "creator_id", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month_start_date"),
        none.alias("new"), none.alias("churned"), none.alias("paused"), F.lit(0).alias("pledges"), F.lit(True).alias("shown"),
    )
    monthly = (
        changes.withColumn("shown", F.lit(False)).unionByName(months).groupBy(*KEYS)
        .agg(*[F.sum(c).alias(c) for c in ("new", "churned", "paused", "pledges")], F.max("shown").alias("shown"))
    )
    so_far = Window.partitionBy("creator_id").orderBy("month_start_date")
    net = F.col("new") - F.col("churned") - F.col("paused")
    closing = F.sum(net).over(so_far)
    return monthly.select(
        *KEYS,
        _usd(closing - net, "opening_mrr_usd"),
        _usd(F.col("new"), "new_mrr_usd"),
        _usd(F.col("churned"), "churned_mrr_usd"),
        _usd(F.col("paused"), "paused_mrr_usd"),
        _usd(closing, "closing_mrr_usd"),
        F.sum("pledges").over(so_far).cast("bigint").alias("closing_pledges"),
        "shown",
    ).where("shown").drop("shown")


def creator_payouts(transactions: DataFrame) -> DataFrame:
    """Earnings less refunds and chargebacks per creator and month, and what is paid out.

    A month that ends below zero pays nothing, and its debt is carried into
    the creator's next month. That running debt is the running total of all
    months less the highest it has been so far (at least 0), which a window
    yields without going month by month.
    """
    current = latest_version(
        transactions, "transaction_id",
        [F.col("_loaded_at"), status_rank(F.col("transaction_status")), F.col("net_amount_usd")],
    ).where(F.col("transaction_status") == "succeeded")
    kind, net, gross = F.col("transaction_type"), F.col("net_amount_usd"), F.col("gross_amount_usd")
    monthly = current.groupBy("creator_id", month_start("transaction_at").alias("month_start_date")).agg(
        _usd(F.sum(F.when(kind == "pledge_payment", net)), "earned_usd"),
        F.count_if((kind == "pledge_payment") & net.isNull()).alias("payments_without_net"),
        _usd(F.sum(F.when(kind == "refund", gross)), "refunds_usd"),
        _usd(F.sum(F.when(kind == "chargeback", gross)), "chargebacks_usd"),
    )
    months = Window.partitionBy("creator_id").orderBy("month_start_date")
    change = F.col("earned_usd") - F.col("refunds_usd") - F.col("chargebacks_usd")
    running = monthly.withColumn("change", change).withColumn("total", F.sum("change").over(months))
    debt = F.col("total") - F.greatest(F.lit(0), F.max("total").over(months))
    carried = running.withColumn("carried_out", debt).withColumn(
        "carried_in", F.coalesce(F.lag("carried_out").over(months), F.lit(0)))
    return carried.select(
        *KEYS, "earned_usd", "payments_without_net", "refunds_usd", "chargebacks_usd",
        _usd(F.col("carried_in"), "carried_in_usd"),
        _usd(F.col("carried_in") + F.col("change") - F.col("carried_out"), "payout_usd"),
        _usd(F.col("carried_out"), "carried_out_usd"),
    )
