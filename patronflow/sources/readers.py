"""Reading the raw exports.

The seven tables live in one folder as ``<table>.parquet`` (a file or a folder
of part files). They are always read with their declared schema so a drifting
export fails loudly instead of changing types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronflow.sources import schemas
from patronflow.sources.csv_records import SPLIT_BYTES, csv_records


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw export, with its declared column types and order."""
    return spark.read.schema(schemas.export_schema(table)).parquet(table_path(folder, table))


@dataclass(frozen=True)
class RawTables:
    """The seven raw tables of one export folder."""

    creators: DataFrame
    patrons: DataFrame
    tiers: DataFrame
    pledges: DataFrame
    transactions: DataFrame
    posts: DataFrame
    events: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "creators": self.creators,
            "patrons": self.patrons,
            "tiers": self.tiers,
            "pledges": self.pledges,
            "pledge_transactions": self.transactions,
            "posts": self.posts,
            "engagement_events": self.events,
        }

    @staticmethod
    def from_frames(frames: dict[str, DataFrame]) -> "RawTables":
        return RawTables(
            creators=frames["creators"],
            patrons=frames["patrons"],
            tiers=frames["tiers"],
            pledges=frames["pledges"],
            transactions=frames["pledge_transactions"],
            posts=frames["posts"],
            events=frames["engagement_events"],
        )


def read_raw(spark: SparkSession, folder: str) -> RawTables:
    """All seven raw exports of ``folder``."""
    return RawTables.from_frames({t: read_table(spark, folder, t) for t in schemas.TABLES})


# Marker for a quoted empty field while reading CSV, so '' and NULL stay apart.
_EMPTY_MARK = "\u0000"


def load_seed_csv(spark: SparkSession, path: str, table: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read one table exported as CSV with a header row, using its declared schema.

    An empty field is NULL and a quoted empty field is the empty string;
    quoted fields may hold commas, quotes and line breaks. A field that does
    not parse as its declared type fails the job. Each task reads about
    ``split_bytes``, also of a single large file.
    """
    schema = schemas.export_schema(table)
    df = (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(csv_records(spark, path, schema.names, split_bytes))
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)
