"""Tables clustered on several columns that stay clustered as rows arrive.

A clustered table is a stored table made of pieces: one file each, holding
rows that lie close together in every clustering column. Appended rows first
form pieces of their own. Merging them in rewrites only the pieces whose value
ranges hold an appended row; rows beyond all ranges, such as the newest days,
just form new pieces. All other files stay as they are, and the table changes
in one step. The driver holds one short name per file.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronflow.sources.stored import read_if_there, read_version, write_version
from patronflow.sources.writers import bucket, zorder_key

PIECE = "piece"
APPENDED = "appended-"
ROWS_PER_FILE = 1_000_000
EDGE_BITS = 8


def _pieces(df: DataFrame, cols: list[str], rows_per_file: int) -> DataFrame:
    """``df`` dealt into pieces of about ``rows_per_file`` rows, close together in ``cols``."""
    rows = df.count()
    keyed = df.withColumn("_z", zorder_key(df, cols, rows=rows))
    return (
        keyed.repartitionByRange(max(1, -(-rows // rows_per_file)), "_z")
        .withColumn(PIECE, F.concat(F.lit(f"{uuid.uuid4().hex[:8]}-"), F.spark_partition_id()))
        .sortWithinPartitions(PIECE, "_z", *cols).drop("_z")
    )


def write_clustered(df: DataFrame, cols: list[str], root: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Write ``df`` as the next version of the table at ``root``, clustered on 1 to 3 columns."""
    return write_version(_pieces(df, cols, rows_per_file), root, PIECE)


def append(df: DataFrame, root: str, by: Column | None = None) -> int:
    """Add rows to a clustered table as they are: one folder, or one per value of ``by``."""
    name = F.concat(F.lit(f"{APPENDED}{uuid.uuid4().hex[:8]}-"), F.coalesce((F.lit(0) if by is None else by).cast("string"), F.lit("")))
    return write_version(df.withColumn(PIECE, name), root, PIECE, replace=[])


def _ranges(table: DataFrame, cols: list[str], root: str) -> DataFrame:
    """Least and greatest value of each clustering column per piece of ``table``.

    They are kept beside the table, so each piece is read for this only once.
    """
    spark, path = table.sparkSession, f"{root.rstrip('/')}/_ranges"
    kinds = [table.schema[c].dataType.simpleString() for c in cols]
    schema = ", ".join([f"{PIECE} string", *(f"low{i} {k}, high{i} {k}" for i, k in enumerate(kinds))])
    known = [r[0] for r in read_if_there(spark, path, schema).select(PIECE).distinct().collect()]
    bounds = [f(c).alias(f"{name}{i}") for i, c in enumerate(cols) for name, f in (("low", F.min), ("high", F.max))]
    table.where(~F.col(PIECE).isin(known)).groupBy(PIECE).agg(*bounds).write.mode("append").parquet(path)
    return read_if_there(spark, path, schema).distinct().join(table.select(PIECE).distinct(), PIECE, "left_semi")


def _hit(table: DataFrame, new: DataFrame, cols: list[str], root: str) -> list[str]:
    """Names of the pieces whose ranges hold a row of ``new``.

    Both sides are cut into the same buckets of the first column, so that
    ranges are compared within a bucket only. A row with a NULL in a
    clustering column lies in no range.
    """
    ranges, kind = _ranges(table, cols, root), new.schema[cols[0]].dataType
    edges = sorted(r[0] for r in ranges.select("low0").where("low0 IS NOT NULL").distinct().collect())
    edges = edges[:: max(1, -(-len(edges) // (2**EDGE_BITS - 1)))]
    place = lambda c: bucket(F.col(c), edges, kind, EDGE_BITS)
    wide = ranges.withColumn("b", F.explode(F.sequence(place("low0"), place("high0"))))
    points = new.select(*[F.col(c).alias(f"v{i}") for i, c in enumerate(cols)], place(cols[0]).alias("b")).distinct()
    inside = reduce(and_, [F.col(f"v{i}").between(F.col(f"low{i}"), F.col(f"high{i}")) for i in range(len(cols))])
    return [r[0] for r in wide.join(points, "b").where(inside).select(PIECE).distinct().collect()]


def merge_appended(spark: SparkSession, cols: list[str], root: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Merge appended rows into the clustered table; returns how many pieces were rewritten or merged, 0 if none waited."""
    table = read_version(spark, root)
    waiting = F.col(PIECE).startswith(APPENDED)
    new, names = table.where(waiting), [r[0] for r in table.where(waiting).select(PIECE).distinct().collect()]
    if not names:
        return 0
    names += _hit(table.where(~waiting), new, cols, root)
    moved = table.where(F.col(PIECE).isin(names)).drop(PIECE)
    write_version(_pieces(moved, cols, rows_per_file), root, PIECE, replace=names)
    return len(names)


def read_clustered(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The rows of a clustered table, without the names of its pieces."""
    return read_version(spark, root, version).drop(PIECE)
