"""Writing tables and laying them out for fast reads.

* ``write_month_partitioned`` stores rows in one folder per month of a
  timestamp, so month filters read only the matching folders.
* ``write_zordered`` clusters rows on one to three columns by interleaving the
  bits of per-column quantile buckets, so each file covers a narrow range of
  every clustering column and min/max statistics skip most files.
* ``compact_files`` rewrites many small files as few large ones.

Layout jobs write to a new path and leave the source untouched. Tables that are
replaced again and again are kept by ``stored.write_version``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronflow.functions.dates import month_start
from patronflow.session import new_output_dir
from patronflow.sources.stored import read_version, write_version


def materialize(spark: SparkSession, df: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Write ``df`` once and read it back, cutting its lineage: as the next version of the table at ``target``, if given."""
    if target:
        write_version(df, target)
        return read_version(spark, target)
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def by_month(df: DataFrame, ts_col: str, month_col: str = "month") -> DataFrame:
    """``df`` with the month of ``ts_col``, dealt out so that each month is written in few files.

    Spark still splits a month that holds a large share of the rows.
    """
    return df.withColumn(month_col, month_start(ts_col)).hint("rebalance", month_col)


def write_month_partitioned(df: DataFrame, ts_col: str, path: str, month_col: str = "month") -> str:
    """Store rows at a new ``path`` in one folder per month (first day) of ``ts_col``; a NULL time has its own."""
    by_month(df, ts_col, month_col).write.partitionBy(month_col).parquet(path)
    return path


def bucket(value: Column, edges: list, dtype: T.DataType, bits: int) -> Column:
    """How many of the sorted ``edges`` are below ``value``, found by halving in ``bits`` steps; NULL gives 0."""
    held = F.array(*[F.lit(e) for e in edges]).cast(T.ArrayType(dtype))
    steps = F.array(*[F.lit(2**b) for b in reversed(range(bits))])
    place = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(held, at + step - 1) < value, at + step).otherwise(at)
    )
    return place.cast("long")


def zorder_key(df: DataFrame, cols: list[str], bits: int = 10, sample: int = 50_000, rows: int | None = None) -> Column:
    """Interleaved-bit clustering key over 1 to 3 columns.

    Each column is mapped to one of ``2**bits`` about equally large buckets,
    whose bounds are whole values from a sample of about ``sample`` rows; the
    bucket numbers are then bit-interleaved. Only the layout depends on the
    sample. NULLs sort into bucket 0.
    """
    if not 1 <= len(cols) <= 3:
        raise ValueError("cluster on 1 to 3 columns")
    rows = df.count() if rows is None else rows
    seen = df.select(*cols).sample(min(1.0, sample / max(rows, 1)), seed=1).collect()
    key = F.lit(0).cast("long")
    for j, c in enumerate(cols):
        values = sorted(r[c] for r in seen if r[c] is not None)
        edges = sorted({values[len(values) * i // 2**bits] for i in range(1, 2**bits)}) if values else []
        held = bucket(F.col(c), edges, df.schema[c].dataType, bits)
        for i in range(bits):
            bit = F.shiftright(held, i).bitwiseAND(F.lit(1))
            key = key.bitwiseOR(F.shiftleft(bit, i * len(cols) + j))
    return key


def write_zordered(
    df: DataFrame, cols: list[str], path: str, n_files: int | None = None, bits: int = 10, rows_per_file: int = 1_000_000
) -> str:
    """Rewrite ``df`` at a new ``path`` clustered on ``cols``, in ``n_files`` or files of about ``rows_per_file``."""
    rows = df.count()
    keyed = df.withColumn("_z", zorder_key(df, cols, bits, rows=rows))
    (
        keyed.repartitionByRange(n_files or max(1, -(-rows // rows_per_file)), "_z")
        .sortWithinPartitions("_z", *cols)
        .drop("_z")
        .write.mode("errorifexists")
        .parquet(path)
    )
    return path


def compact_files(spark: SparkSession, src: str, dst: str, rows_per_file: int = 1_000_000) -> str:
    """Rewrite the Parquet table at ``src`` as few large files at the new path ``dst``.

    No file holds more than ``rows_per_file`` rows, and only the last one of a
    task may hold far fewer. Small tables get a task per file. Beyond 200 files
    a task writes several, up to a million rows, so that the shuffle doesn't
    grow with read files times written files.
    """
    df = spark.read.parquet(src)
    total = df.count()
    files = max(1, -(-total * 102 // (100 * rows_per_file)))  # rows aren't dealt out quite evenly
    per_task = max(1, min(1_000_000 // rows_per_file, -(-files // 200)))
    tasks = -(-files // per_task)
    df.repartition(tasks).write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(dst)
    return dst


# Plain-SQL statement of the month partitions written for the three fact tables.
WRITE_MONTH_PARTITIONED_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(date_trunc('month', {ts}) AS DATE) AS month, COUNT(*) AS rows "
    f"FROM {t} GROUP BY 2"
    for t, ts in (("pledges", "started_at"), ("pledge_transactions", "transaction_at"), ("engagement_events", "event_at"))
)

WRITE_ZORDERED_SQL = "SELECT * FROM pledge_transactions"
