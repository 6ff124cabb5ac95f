"""Stored tables that change in a single step and keep their earlier versions.

A table is a folder. Each write puts its files into a new folder below it, and
then one marker row makes them the table's next version. Nothing is ever
overwritten: a stop at any point leaves the last complete version current, jobs
that are reading go on undisturbed, and earlier versions stay readable. Old
write folders can be removed by the storage's own retention rules.

A table may be split into folders by a column of few plain values, usually its
month. A write can then replace some of them only; the others stay where they are.

A release is a set of tables that become current together: a marker row names
the version of each. Only one writer may work on a table or release at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

LOG = ("version int, folder string, schema string, split_by string, replaced array<string>, held array<string>, "
       "partial boolean")
RELEASES = "release int, tables map<string, int>"
NULL_PART = "__HIVE_DEFAULT_PARTITION__"
WRITES_AT_ONCE = 8


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows at ``path``, none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _markers(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """One row per write, few enough for the driver."""
    return sorted(read_if_there(spark, path, schema).collect())


def _mark(spark: SparkSession, path: str, row_type: str, **row) -> None:
    """Add one row, in one file that appears at once."""
    marker = F.from_json(F.lit(json.dumps(row)), row_type).alias("row")
    spark.range(0, 1, 1, 1).select(marker).select("row.*").write.mode("append").parquet(path)


def write_version(df: DataFrame, root: str, split_by: str | None = None, replace: list | None = None) -> int:
    """Write ``df`` as the next version of the table at ``root`` and return its number, from 1.

    With ``replace``, ``df`` holds the new rows of those values of ``split_by``
    and all others are kept; a value without rows ends empty.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    before = _markers(spark, f"{root}/_log", LOG)
    version = before[-1].version + 1 if before else 1
    folder = f"write={version}-{uuid.uuid4().hex[:8]}"
    writer = df.write.partitionBy(split_by) if split_by else df.write
    writer.parquet(f"{root}/{folder}")
    held = None
    if split_by:
        written = spark.read.schema(df.schema).parquet(f"{root}/{folder}").select(split_by).distinct()
        held = [NULL_PART if r[0] is None else str(r[0]) for r in written.collect()]  # few, one folder each
    replaced = [NULL_PART if d is None else str(d) for d in replace or []]
    _mark(spark, f"{root}/_log", LOG, version=version, folder=folder, schema=df.schema.json(), split_by=split_by,
          replaced=replaced, held=held, partial=replace is not None)
    return version


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The table at ``root`` as it stands, or as it was in an earlier ``version``."""
    root = root.rstrip("/")
    writes = [w for w in _markers(spark, f"{root}/_log", LOG) if version is None or w.version <= version]
    if not writes or version not in (None, writes[-1].version):
        raise FileNotFoundError(f"no version {'' if version is None else version} of a table at {root}")
    schema, split_by = StructType.fromJson(json.loads(writes[-1].schema)), writes[-1].split_by
    if not split_by:
        return spark.read.schema(schema).parquet(f"{root}/{writes[-1].folder}")
    places: dict[str, str] = {}
    for write in writes:
        places = {d: f for d, f in places.items() if write.partial and d not in write.replaced}
        places |= {d: f"{root}/{write.folder}/{split_by}={d}" for d in write.held or []}
    if not places:
        return spark.createDataFrame([], schema)
    found = spark.read.schema(StructType([*schema.fields, StructField("write", StringType())])).option("basePath", root)
    return found.parquet(*places.values()).select(*schema.names)


def write_all(writes: list[Callable[[], object]]) -> list:
    """Run independent writes at the same time, so that small ones don't wait for each other; results in order."""
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        return list(pool.map(lambda write: write(), writes))


def current_release(spark: SparkSession, root: str) -> int:
    """The number of the release that is current at ``root``; 0 before the first."""
    released = _markers(spark, f"{root.rstrip('/')}/_releases", RELEASES)
    return released[-1].release if released else 0


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], written: dict[str, int] | None = None) -> int:
    """Write all ``tables``, then make them current together; returns the release's number.

    ``written`` names versions of tables below ``root`` that were written
    before, for example because the others are computed from them.
    """
    root = root.rstrip("/")
    release = current_release(spark, root) + 1
    versions = write_all([lambda n=name, df=df: (n, write_version(df, f"{root}/{n}")) for name, df in tables.items()])
    _mark(spark, f"{root}/_releases", RELEASES, release=release, tables={**(written or {}), **dict(versions)})
    return release


def read_release(spark: SparkSession, root: str, release: int | None = None) -> dict[str, DataFrame]:
    """The tables of the current or an earlier release, by name."""
    root = root.rstrip("/")
    released = {r.release: r.tables for r in _markers(spark, f"{root}/_releases", RELEASES)}
    if not released or release not in (None, *released):
        raise FileNotFoundError(f"no release {'' if release is None else release} at {root}")
    tables = released[max(released) if release is None else release]
    return {name: read_version(spark, f"{root}/{name}", version) for name, version in sorted(tables.items())}
