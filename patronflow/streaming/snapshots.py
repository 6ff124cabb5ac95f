"""Snapshots of per-batch stream outputs.

Streams here write one output folder per micro-batch (``batch_id=<n>``). A
snapshot folds the batches up to some n into ``<root>/upto=<n>`` and is
marked done in ``<root>/_marks`` only after it is written, so a reader always
combines one complete snapshot with the batches written after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _missing(exc: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


def latest_snapshot(spark: SparkSession, root: str | None) -> tuple[DataFrame | None, int]:
    """The newest complete snapshot under ``root`` and the last batch id it covers (-1 if none)."""
    if root is None:
        return None, -1
    try:
        upto = spark.read.parquet(f"{root}/_marks").agg(F.max("upto")).first()[0]
    except Exception as exc:
        if _missing(exc):
            return None, -1
        raise
    if upto is None:
        return None, -1
    return spark.read.parquet(f"{root}/upto={upto}"), int(upto)


def batches_between(spark: SparkSession, sink: str, after: int, upto: int | None = None) -> DataFrame:
    """Rows of the batches with ``after < batch_id <= upto`` (no upper bound when ``upto`` is None)."""
    cond = F.col("batch_id") > after
    if upto is not None:
        cond = cond & (F.col("batch_id") <= upto)
    return spark.read.parquet(sink).where(cond).drop("batch_id")


def last_batch(spark: SparkSession, sink: str) -> int | None:
    last = spark.read.parquet(sink).agg(F.max("batch_id")).first()[0]
    return None if last is None else int(last)


def write_snapshot(
    spark: SparkSession, root: str, upto: int, rows: DataFrame, partition_by: list[str] | None = None
) -> None:
    """Write a snapshot covering batches up to ``upto`` and mark it complete."""
    w = rows.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{root}/upto={upto}")
    spark.createDataFrame([(upto,)], "upto int").write.mode("append").parquet(f"{root}/_marks")
