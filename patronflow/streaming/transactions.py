"""Transaction state maintained from the transaction stream.

Transactions arrive as a file stream; a transaction is delivered again when
its status changes (pending, then succeeded; succeeded, then refunded). Each
micro-batch is reduced to the latest version per ``transaction_id`` and
written under its batch id, partitioned by transaction day; a replay after a
restart rewrites the same folder. The current state of a transaction is its
latest version over all batches, so daily revenue and hourly decline rates
always reflect status updates, and a pending payment later superseded by a
success counts once, as a success.

Decline alerts are emitted per micro-batch for the hours that batch touched:
an hour is alerted once, the first time its current attempts reach the
minimum with a decline rate above the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronflow.functions.dates import hour_start_ts
from patronflow.functions.numeric import half_up_pct
from patronflow.operators.versions import latest_version, status_rank
from patronflow.sources.schemas import export_schema
from patronflow.streaming.snapshots import batches_between, last_batch, latest_snapshot, write_snapshot

USD = "decimal(22,2)"
MIN_ALERT_ATTEMPTS = 20
ALERT_DECLINE_PCT = 15

_ALERT_SCHEMA = "hour_start timestamp_ntz, attempts bigint, failed bigint, decline_rate_pct decimal(27,2)"


def _order() -> list[Column]:
    return [F.col("_loaded_at"), status_rank(F.col("transaction_status"))]


def reduce_versions(rows: DataFrame) -> DataFrame:
    """Latest version per transaction among ``rows`` (latest load, then status preference)."""
    cols = rows.columns
    return latest_version(rows, "transaction_id", _order()).select(*cols)


def current_state(versions: DataFrame) -> DataFrame:
    """Current version of each transaction from a log of per-batch versions."""
    cols = [c for c in export_schema("pledge_transactions").fieldNames()]
    return reduce_versions(versions.select(*cols))


def hourly_declines(current: DataFrame) -> DataFrame:
    """Attempts (current succeeded or failed payments) and failures per clock hour."""
    attempts = current.where(
        (F.col("transaction_type") == F.lit("pledge_payment"))
        & F.col("transaction_status").isin("succeeded", "failed")
    )
    g = attempts.groupBy(hour_start_ts("transaction_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("transaction_status") == F.lit("failed")).alias("failed"),
    )
    rate = half_up_pct(F.col("failed"), F.col("attempts")).alias("decline_rate_pct")
    return g.select("hour_start", "attempts", "failed", rate)


def critical_hours(
    hourly: DataFrame, min_attempts: int = MIN_ALERT_ATTEMPTS, threshold: int = ALERT_DECLINE_PCT
) -> DataFrame:
    """Hours with enough attempts and a decline rate strictly above ``threshold`` (exact comparison)."""
    return hourly.where(
        (F.col("attempts") >= min_attempts) & (F.col("failed") * 100 > F.lit(threshold) * F.col("attempts"))
    )


def start_transaction_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    sink: str,
    max_files_per_trigger: int = 1,
    emit_alerts: bool = True,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from the Parquet files in ``source``; progress is kept in ``checkpoint``.

    Writes ``sink/versions/batch_id=<n>/day=<d>`` and, with ``emit_alerts``,
    ``sink/alerts/batch_id=<n>``.
    """
    versions_root = f"{sink}/versions"
    alerts_root = f"{sink}/alerts"
    if emit_alerts:
        spark.createDataFrame([], _ALERT_SCHEMA).write.mode("ignore").parquet(f"{alerts_root}/batch_id=-1")

    stream = (
        spark.readStream.schema(export_schema("pledge_transactions"))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", True)
        .parquet(source)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        reduced = reduce_versions(batch).withColumn("day", F.to_date("transaction_at")).hint("rebalance", "day")  # few files a day
        reduced.write.mode("overwrite").partitionBy("day").parquet(f"{versions_root}/batch_id={batch_id}")
        if not emit_alerts:
            return
        log = session.read.parquet(versions_root).where(F.col("batch_id") <= batch_id)
        # Hours that a payment of this batch is in, or was in before it moved.
        written = log.where(F.col("batch_id") == batch_id).select("transaction_id")
        changed = log.join(written, "transaction_id", "left_semi")
        touched = changed.select("day", hour_start_ts("transaction_at").alias("hour_start")).distinct()
        # A payment counts in the hour of its latest version only, so that is found before looking at hours.
        payments = log.join(F.broadcast(touched.select("day").distinct()), "day", "left_semi").select("transaction_id").distinct()
        current = current_state(log.join(payments, "transaction_id", "left_semi"))
        hourly = critical_hours(hourly_declines(current)).join(
            F.broadcast(touched.select("hour_start")), "hour_start", "left_semi"
        )
        earlier = session.read.parquet(alerts_root).where(F.col("batch_id") < batch_id).select("hour_start")
        fresh = hourly.join(earlier, "hour_start", "left_anti")
        fresh.write.mode("overwrite").parquet(f"{alerts_root}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_versions(spark: SparkSession, sink: str, compacted: str | None = None) -> DataFrame:
    """Versions written by the stream: the latest snapshot (if any) plus newer micro-batches."""
    base, upto = latest_snapshot(spark, compacted)
    newer = batches_between(spark, f"{sink}/versions", upto)
    if base is None:
        return newer
    cols = export_schema("pledge_transactions").fieldNames()
    return newer.select(*cols).unionByName(base.select(*cols))


def compact_transactions(spark: SparkSession, sink: str, compacted: str) -> int:
    """Fold written micro-batches into a snapshot of current states (by day); returns the last batch folded."""
    base, upto = latest_snapshot(spark, compacted)
    last = last_batch(spark, f"{sink}/versions")
    if last is None or last <= upto:
        return upto
    cols = export_schema("pledge_transactions").fieldNames()
    rows = batches_between(spark, f"{sink}/versions", upto, last).select(*cols)
    if base is not None:
        rows = rows.unionByName(base.select(*cols))
    snapshot = current_state(rows).withColumn("day", F.to_date("transaction_at"))
    write_snapshot(spark, compacted, last, snapshot, partition_by=["day"])
    return last


def revenue_stream_result(spark: SparkSession, sink: str, compacted: str | None = None) -> DataFrame:
    """Daily collected revenue per creator from the current state of every transaction."""
    cur = current_state(read_versions(spark, sink, compacted))
    ok = cur.where(
        (F.col("transaction_type") == F.lit("pledge_payment")) & (F.col("transaction_status") == F.lit("succeeded"))
    )
    return ok.groupBy("creator_id", F.to_date("transaction_at").alias("day")).agg(
        F.coalesce(F.sum("gross_amount_usd"), F.lit(0)).cast(USD).alias("gross_revenue_usd"),
        F.count(F.lit(1)).alias("successful_payments"),
    )


def decline_alerts_result(spark: SparkSession, sink: str, compacted: str | None = None) -> DataFrame:
    """Hours whose current decline rate is critical."""
    return critical_hours(hourly_declines(current_state(read_versions(spark, sink, compacted))))


def emitted_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Alerts as emitted by the stream, one row per alerted hour."""
    return spark.read.parquet(f"{sink}/alerts").select("hour_start", "attempts", "failed", "decline_rate_pct")
