"""Loading transactions in arrival batches into a current-state table.

Each arrival batch is upserted by ``transaction_id``: a row replaces the
stored one when it is a later version (later ``_loaded_at``; at equal stamps
succeeded > refunded > failed > pending). The table is stored by month of
``transaction_at``. A batch rewrites the months it touches, and those that
hold an earlier version of one of its transactions, whose time may have moved.

Nothing is overwritten: new months are written beside the old ones under a
version number, and then one marker row names the batches applied, the
version and its months. Readers take each month from its latest marked
version, so a stop at any point leaves the table as it was, and a restart
applies the batch again. Replaying a marked batch changes nothing. Several
waiting batches may be applied in one pass, which gives the same table as
applying them one by one.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from patronflow.functions.dates import month_start
from patronflow.sources.schemas import export_schema
from patronflow.streaming.transactions import reduce_versions

PARTITION = "month"
MARKER = "version int, batches array<string>, months array<date>"
UNDATED = "1900-01-01"


def _markers(spark: SparkSession, progress: str) -> DataFrame:
    try:
        return spark.read.schema(MARKER).parquet(progress)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MARKER)


def applied_batches(spark: SparkSession, progress: str, names: list[str]) -> set[str]:
    """Those of the named batches that are already applied."""
    done = _markers(spark, progress).select(F.explode("batches").alias("batch")).where(F.col("batch").isin(names))
    return {r.batch for r in done.distinct().collect()}


def _by_month(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, F.coalesce(month_start("transaction_at"), F.lit(UNDATED).cast("date")))


def _current(spark: SparkSession, table: str, progress: str) -> tuple[DataFrame, int]:
    """The table's rows with their month, and the latest version (0 before the first)."""
    latest = (
        _markers(spark, progress).select("version", F.explode("months").alias(PARTITION))
        .groupBy(PARTITION).agg(F.max("version").alias("version")).collect()  # bounded by the calendar
    )
    schema = StructType([*export_schema("pledge_transactions").fields, StructField(PARTITION, DateType()),
                         StructField("version", IntegerType())])
    if not latest:
        return spark.createDataFrame([], schema).drop("version"), 0
    months: dict[int, list] = {}
    for r in latest:
        months.setdefault(r.version, []).append(r[PARTITION])
    held = reduce(or_, ((F.col("version") == v) & F.col(PARTITION).isin(m) for v, m in months.items()))
    return spark.read.schema(schema).parquet(table).where(held).drop("version"), max(months)


def upsert_batches(
    spark: SparkSession,
    batches: list[tuple[str, str]],
    table: str,
    progress: str,
    batches_per_pass: int = 1,
    max_passes: int | None = None,
) -> int:
    """Apply the not yet applied ``(name, path)`` batches, in the given order, to ``table``.

    Returns the number of batches applied in this call. ``max_passes`` stops
    early, as a scheduler stopping the job would.
    """
    done = applied_batches(spark, progress, [n for n, _ in batches])
    pending = [(n, p) for n, p in batches if n not in done]
    applied = 0
    passes = 0
    schema = export_schema("pledge_transactions")
    while pending and (max_passes is None or passes < max_passes):
        group, pending = pending[:batches_per_pass], pending[batches_per_pass:]
        # One scan over all folders of the pass keeps the plan small however many batches wait.
        incoming = _by_month(spark.read.schema(schema).parquet(*[path for _, path in group]))
        current, version = _current(spark, table, progress)
        moved = current.join(incoming.select("transaction_id").distinct(), "transaction_id", "left_semi")
        months = [r[0] for r in incoming.select(PARTITION).union(moved.select(PARTITION)).distinct().collect()]
        rows = incoming.unionByName(current.where(F.col(PARTITION).isin(months)))
        merged = _by_month(reduce_versions(rows.drop(PARTITION)))
        merged.write.mode("overwrite").partitionBy(PARTITION).parquet(f"{table}/version={version + 1}")
        marker = spark.createDataFrame([(version + 1, [n for n, _ in group], months)], MARKER)
        marker.coalesce(1).write.mode("append").parquet(progress)
        applied += len(group)
        passes += 1
    return applied


def read_current(spark: SparkSession, table: str, progress: str) -> DataFrame:
    """The current-state table in the transactions' declared column order."""
    return _current(spark, table, progress)[0].select(*export_schema("pledge_transactions").fieldNames())
