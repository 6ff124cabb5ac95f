"""Monthly engagement metrics maintained from the event stream.

Events are read as a file stream in stored order. Each counts once, however
late it or a copy of it arrives: the ids seen are stored by day of the event,
and a micro-batch drops the ids already stored for the days it touches. Copies
of an event share its time, so those days are all that has to be read, and no
state grows in the stream. Each micro-batch is then reduced to one row per
(creator, month, patron) and written under its batch id; a replay after a
restart compares itself with earlier batches only and overwrites the same
folders, so nothing counts twice. The metrics are the sum of those partial
rows, with engaged patrons counted once across batches because partials keep
the patron key. ``compact_engagement`` folds the written batches into a
snapshot, so readers combine one snapshot with only the batches written after
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronflow.functions.classify import engagement_weight
from patronflow.functions.dates import month_start
from patronflow.sources.schemas import export_schema
from patronflow.streaming.snapshots import batches_between, last_batch, latest_snapshot, write_snapshot

KEYS = ["creator_id", "month_start_date"]
DAY = "event_day"


def engagement_partials(events: DataFrame) -> DataFrame:
    """One row per (creator, month, patron) with counts and weights of the given events."""
    et = F.col("event_type")
    return (
        events.select("creator_id", month_start("event_at").alias("month_start_date"), "patron_id", et)
        .groupBy(*KEYS, "patron_id")
        .agg(
            F.count_if(et == F.lit("view")).alias("views"),
            F.count_if(et == F.lit("like")).alias("likes"),
            F.count_if(et == F.lit("comment")).alias("comments"),
            F.sum(engagement_weight(et)).alias("score"),
        )
    )


def unseen_events(spark: SparkSession, batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The batch's events that no earlier batch held, each once; their ids are stored under ``seen``."""
    events = batch.withColumn(DAY, F.coalesce(F.to_date("event_at"), F.lit("1900-01-01").cast("date")))
    days = [r[0] for r in events.select(DAY).distinct().collect()]  # bounded by the calendar
    if batch_id:
        # The first batch always stores its ids, so the folder exists from the second on.
        earlier = spark.read.schema(f"event_id string, batch_id long, {DAY} date").parquet(seen)
        earlier = earlier.where((F.col("batch_id") < batch_id) & F.col(DAY).isin(days))
        events = events.join(earlier.select("event_id", DAY), ["event_id", DAY], "left_anti")
    path = f"{seen}/batch_id={batch_id}"
    ids = events.select("event_id", DAY).distinct().hint("rebalance", DAY)  # few files a day
    ids.write.mode("overwrite").partitionBy(DAY).parquet(path)
    return events.dropDuplicates(["event_id"]).drop(DAY)


def start_engagement_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    sink: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from the Parquet files in ``source``; progress is kept in ``checkpoint``.

    Metrics go to ``sink``, and the ids seen to the folder beside it.
    """
    events = (
        spark.readStream.schema(export_schema("engagement_events"))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", True)
        .parquet(source)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_events(spark, batch, batch_id, f"{sink}-seen")
        engagement_partials(fresh).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _fold_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*KEYS, "patron_id").agg(
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.sum("comments").alias("comments"),
        F.sum("score").alias("score"),
    )


def compact_engagement(spark: SparkSession, sink: str, compacted: str) -> int:
    """Fold all written micro-batches into a new snapshot; returns the last batch folded.

    The snapshot holds one row per (creator, month, patron). Earlier
    snapshots stay in place for their readers.
    """
    base, upto = latest_snapshot(spark, compacted)
    last = last_batch(spark, sink)
    if last is None or last <= upto:
        return upto
    rows = batches_between(spark, sink, upto, last)
    write_snapshot(spark, compacted, last, _fold_partials(rows if base is None else rows.unionByName(base)))
    return last


def engagement_stream_result(spark: SparkSession, sink: str, compacted: str | None = None) -> DataFrame:
    """Current monthly engagement metrics: the latest snapshot plus newer micro-batches."""
    base, upto = latest_snapshot(spark, compacted)
    partials = batches_between(spark, sink, upto)
    if base is not None:
        partials = partials.unionByName(base)
    per_patron = _fold_partials(partials)
    return per_patron.groupBy(*KEYS).agg(
        F.sum("views").cast("bigint").alias("total_views"),
        F.sum("likes").cast("bigint").alias("total_likes"),
        F.sum("comments").cast("bigint").alias("total_comments"),
        F.count("patron_id").alias("engaged_patrons"),
        F.sum("score").cast("bigint").alias("total_engagement_score"),
    )
