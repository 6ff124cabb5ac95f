"""Conforming raw exports to the declared raw layer and loading it.

``conform_raw`` casts an export to its declared schema, adds absent columns
with their defaults, stamps ``_loaded_at`` where missing and splits off rows
with a NULL in a required column. ``load_raw_tables`` does that for all seven
tables, writes the loaded rows (fact tables in month folders) and the
rejected rows into a quarantine area, and reports the counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronflow.functions.dates import as_of_lit
from patronflow.sources import schemas
from patronflow.sources.stored import read_version, write_all, write_version
from patronflow.sources.writers import by_month


@dataclass(frozen=True)
class Conformed:
    loaded: DataFrame
    rejected: DataFrame


def required_ok(table: str) -> Column:
    """True when every required column of ``table`` is non-NULL."""
    cond = F.lit(True)
    for c in schemas.REQUIRED[table]:
        cond = cond & F.col(c).isNotNull()
    return cond


def conform_columns(df: DataFrame, table: str, as_of=None) -> DataFrame:
    """``df`` in the raw layer's column order and types, with defaults and load stamps."""
    present = set(df.columns)
    defaults = schemas.DEFAULTS[table]
    cols = []
    for field in schemas.raw_schema(table).fields:
        name, dtype = field.name, field.dataType
        if name == "_loaded_at":
            stamp = F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)
            cols.append(F.coalesce(stamp, as_of_lit(as_of)).alias(name))
        elif name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(defaults.get(name)).cast(dtype).alias(name))
    return df.select(*cols)


def conform_raw(df: DataFrame, table: str, as_of=None) -> Conformed:
    """Split an export into conformed loaded rows and rows missing required values."""
    conformed = conform_columns(df, table, as_of)
    ok = required_ok(table)
    return Conformed(loaded=conformed.where(ok), rejected=conformed.where(~ok))


def quarantine_rejected(frames: dict[str, DataFrame], target: str, as_of=None) -> dict[str, DataFrame]:
    """Write the rows missing required values to ``target/<table>``; returns all rows of each table, conformed.

    For builds whose measures cover every row: the rejected ones can be
    looked into beside the result, and still count in it.
    """
    conformed = {t: conform_columns(frames[t], t, as_of) for t in schemas.TABLES}
    write_all([
        lambda t=table, df=df: write_version(df.where(~required_ok(t)), f"{target.rstrip('/')}/{t}")
        for table, df in conformed.items()
    ])
    return conformed


def load_raw_tables(
    spark: SparkSession, frames: dict[str, DataFrame], target: str, as_of=None
) -> DataFrame:
    """Conform and write the seven raw tables under ``target``; report read, loaded and rejected rows.

    Loaded rows go to ``target/raw/<table>`` (pledges, transactions and events
    in month folders of their main timestamp); rejected rows go, tagged with
    the table name, to ``target/quarantine/<table>``. The counts come from one
    aggregate per table over the export.
    """
    root = target.rstrip("/")
    stats, writes = [], []
    for table in schemas.TABLES:
        parts = conform_raw(frames[table], table, as_of)
        raw_path = f"{root}/raw/{table}"
        if table in schemas.EVENT_TIME:
            loaded = by_month(parts.loaded, schemas.EVENT_TIME[table])
            writes.append(lambda df=loaded, path=raw_path: write_version(df, path, "month"))
        else:
            writes.append(lambda df=parts.loaded, path=raw_path: write_version(df, path))
        rejected = parts.rejected.select(F.lit(table).alias("table_name"), "*")
        writes.append(lambda df=rejected, t=table: write_version(df, f"{root}/quarantine/{t}"))
        ok = required_ok(table)
        stats.append(
            conform_columns(frames[table], table, as_of)
            .agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(ok).alias("rows_loaded"),
                F.count_if(~ok).alias("rows_rejected"),
            )
            .select(F.lit(table).alias("table_name"), "rows_read", "rows_loaded", "rows_rejected")
        )
    write_all(writes)
    return reduce(DataFrame.unionByName, stats)


def read_loaded(spark: SparkSession, target: str, table: str) -> DataFrame:
    """A table of the written raw layer, in its declared column order."""
    return read_version(spark, f"{target.rstrip('/')}/raw/{table}").select(*[f.name for f in schemas.raw_schema(table).fields])


# Plain-SQL statements over the raw exports.

CONFORM_RAW_PLEDGES_SQL = """
SELECT pledge_id, patron_id, creator_id, tier_id, pledge_amount_usd, pledge_status, is_first_pledge, started_at,
       ended_at, pause_started_at, churn_reason, COALESCE(_loaded_at, TIMESTAMP '2025-03-01 00:00:00') AS _loaded_at
FROM pledges
WHERE pledge_id IS NOT NULL AND patron_id IS NOT NULL AND creator_id IS NOT NULL
  AND pledge_amount_usd IS NOT NULL AND pledge_status IS NOT NULL AND started_at IS NOT NULL
"""

LOAD_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows_read, "
    f"COUNT(CASE WHEN {' AND '.join(f'{c} IS NOT NULL' for c in schemas.REQUIRED[t])} THEN 1 END) AS rows_loaded, "
    f"COUNT(CASE WHEN NOT ({' AND '.join(f'{c} IS NOT NULL' for c in schemas.REQUIRED[t])}) THEN 1 END) "
    f"AS rows_rejected FROM {t}"
    for t in schemas.TABLES
)

# The raw tables as loaded: rows with every required column set (for statements over the loaded layer).
CONFORMED_CTES = ",\n".join(
    f"{t} AS (SELECT * FROM main.{t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in schemas.REQUIRED[t])})"
    for t in schemas.TABLES
)
