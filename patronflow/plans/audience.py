"""What each patron does on the platform, and which creators share patrons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronflow.functions.dates import as_of_lit
from patronflow.functions.numeric import half_up_pct
from patronflow.operators.versions import current_pledges, current_transactions

USD = "decimal(22,2)"


def patron_summary(patrons: DataFrame, pledges: DataFrame, transactions: DataFrame, events: DataFrame, as_of=None) -> DataFrame:
    """One row per patron with pledges, money and engagement; 0 where there is none.

    Every fact table is reduced to one row per patron before the joins.
    """
    now = as_of_lit(as_of)
    amount, usd = F.col("gross_amount_usd"), lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(USD)
    supported = pledges.select("patron_id", "creator_id").distinct().groupBy("patron_id").agg(
        F.count("creator_id").alias("creators_supported"))

    def goes_on(end: str) -> Column:
        return F.col(end).isNull() | (F.col(end) > now)

    running = (
        current_pledges(pledges).where((F.col("started_at") < now) & goes_on("ended_at") & goes_on("pause_started_at"))
        .groupBy("patron_id").agg(F.count("*").alias("running_pledges"), usd("pledge_amount_usd").alias("running_mrr_usd"))
    )
    payment, status = F.col("transaction_type") == "pledge_payment", F.col("transaction_status")
    paid = payment & (status == "succeeded")
    returned = F.col("transaction_type").isin("refund", "chargeback") & (status == "succeeded")
    money = current_transactions(transactions).groupBy("patron_id").agg(
        usd(F.when(paid, amount)).alias("collected_usd"), usd(F.when(returned, amount)).alias("returned_usd"),
        F.max(F.when(paid, F.col("transaction_at"))).alias("last_payment_at"),
        F.count_if(payment & (status == "failed")).alias("failed_payments"),
    )
    engaged = events.groupBy("patron_id", "event_id").agg(F.max("event_at").alias("event_at")).groupBy("patron_id").agg(
        F.count("event_id").alias("engagement_events"), F.max("event_at").alias("last_event_at"))
    joined = patrons.select("patron_id")
    for facts in (supported, running, money, engaged):
        joined = joined.join(facts, "patron_id", "left")
    return joined.select("patron_id", *[
        (F.col(c) if c.startswith("last_") else F.coalesce(c, F.lit(0)).cast(joined.schema[c].dataType)).alias(c)
        for c in ("creators_supported", "running_pledges", "running_mrr_usd", "collected_usd", "returned_usd",
                  "last_payment_at", "failed_payments", "engagement_events", "last_event_at")
    ])


def creator_audience_overlap(pledges: DataFrame) -> DataFrame:
    """Ordered pairs of creators with patrons in common, ranked by similarity within the first.

    Patrons who support the same creators are counted together first, so a
    set of creators is paired once however many patrons have it; each pair is
    counted in one direction and turned round at the end.
    """
    supports = pledges.where("patron_id IS NOT NULL").select("patron_id", "creator_id").distinct()
    sizes = supports.groupBy("creator_id").agg(F.count("*").alias("patrons"))
    sets = supports.groupBy("patron_id").agg(F.sort_array(F.collect_list("creator_id")).alias("creators"))
    alike = sets.where(F.size("creators") > 1).groupBy("creators").agg(F.count("*").alias("n"))
    shared = (
        alike.select("creators", "n", F.posexplode("creators").alias("at", "a"))
        .select("a", "n", F.explode(F.slice("creators", F.col("at") + 2, F.size("creators"))).alias("b"))
        .groupBy("a", "b").agg(F.sum("n").alias("shared_patrons"))
    )
    pairs = shared.select(F.explode(F.array(
        F.struct(F.col("a").alias("creator_id"), F.col("b").alias("other_creator_id")),
        F.struct(F.col("b").alias("creator_id"), F.col("a").alias("other_creator_id")),
    )).alias("p"), "shared_patrons").select("p.*", "shared_patrons")
    others = sizes.select(F.col("creator_id").alias("other_creator_id"), F.col("patrons").alias("other_patrons"))
    both, common = F.col("patrons") + F.col("other_patrons") - F.col("shared_patrons"), F.col("shared_patrons")
    # Different shares of up to 90 million patrons differ as doubles too.
    nearest = Window.partitionBy("creator_id").orderBy(F.desc(common / both))
    return pairs.join(sizes, "creator_id").join(others, "other_creator_id").select(
        "creator_id", "other_creator_id", "patrons", "other_patrons", "shared_patrons",
        half_up_pct(common, F.col("patrons")).alias("share_pct"), half_up_pct(common, both).alias("similarity_pct"),
        F.rank().over(nearest).alias("overlap_rank"),
    )
