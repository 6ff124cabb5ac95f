"""Distributed ranking: global row numbers and top-k per group without one-task windows.

A window with no partition (or one partition per large group) sorts all rows
in a single task. These helpers keep ranking parallel:

* ``global_row_number`` range-partitions and sorts the rows across tasks,
  checkpoints them to the shared folder, then adds each task's offset,
  computed from one row per task.
* ``top_k_per_group`` ranks within (group, salt bucket) first, keeps k rows per
  bucket and only then ranks the few survivors of each group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronflow.session import shared_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """``df`` with a 1-based position in ``order`` (which must be a total order)."""
    ordered = df.orderBy(*order)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # Task ids and row ids must be read twice from the same rows: checkpoint them once.
    shared_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    per_task = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    # One row per task: a single ordered window over them is tiny.
    offsets = per_task.select(
        "_pid",
        "_first",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_mid") - F.col("_first")) + 1)
        .drop("_pid", "_mid", "_first", "_before")
    )


def ntile_of(position: Column, total: Column, buckets: int) -> Column:
    """The ``ntile(buckets)`` bucket of a 1-based position among ``total`` rows (larger buckets first)."""
    base = F.call_function("div", total, F.lit(buckets))
    rem = total % buckets
    big = rem * (base + 1)
    return (
        F.when(position <= big, F.call_function("div", position - 1, base + 1) + 1)
        .otherwise(rem + F.call_function("div", position - big - 1, base) + 1)
        .cast("int")
    )


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    name: str = "rank",
    salt_buckets: int = 64,
    salt_on: str | None = None,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order within the group).

    Rows are first ranked within (group, hash bucket of ``salt_on``) and cut to
    k per bucket; the final rank runs over at most ``k * salt_buckets`` rows
    per group, however large the group.
    """
    salt_col = F.col(salt_on) if salt_on else F.hash(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_col), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(name, F.row_number().over(w2)).where(F.col(name) <= k)
