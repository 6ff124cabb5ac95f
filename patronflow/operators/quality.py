"""Data tests: each check returns its violations, so an empty result passes.

The four generic checks (unique, not NULL, accepted values, relationship)
are plain DataFrame operations. The platform declares 36 of them over the
staged tables and the performance table; ``run_data_tests`` evaluates all of
them in one pass over each table and one shuffle, and reports a failure count
per test without stopping on a failure.
Relationship checks use anti joins; counting variants aggregate the child key
first, so a very common key costs one row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronflow.functions.dates import as_of_lit, whole_hours
from patronflow.sources.stored import read_version, write_version

# Accepted values of the enumerated columns.
PLAN_TYPES = ["lite", "pro", "premium"]
CREATOR_STATUSES = ["active", "paused", "suspended", "deleted"]
PATRON_VALUE_TIERS = ["whale", "high_value", "regular", "casual"]
PLEDGE_STATUSES = ["active", "paused", "churned", "declined"]
TRANSACTION_STATUSES = ["pending", "succeeded", "failed", "refunded"]
TRANSACTION_TYPES = ["pledge_payment", "refund", "chargeback"]
EVENT_TYPES = ["view", "like", "unlike", "comment", "share"]


def unique_violations(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring more than once, with their row count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def accepted_values_violations(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact match), with their row count."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def relationship_violations(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no parent ``key``."""
    keys = parent.select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def orphan_count(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """One-row count of child rows whose non-NULL ``col`` matches no parent ``key``.

    Child keys are counted first, so the anti join sees one row per key.
    """
    per_key = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_fk")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(key).alias("_fk")).where(F.col("_fk").isNotNull()).distinct()
    return per_key.join(keys, "_fk", "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_rows"))


# Checks over the seven tables


UNIQUE_KEYS = [
    ("creators", "creator_id"),
    ("patrons", "patron_id"),
    ("tiers", "tier_id"),
    ("pledges", "pledge_id"),
    ("pledge_transactions", "transaction_id"),
    ("posts", "post_id"),
    ("engagement_events", "event_id"),
]

NOT_NULL_RULES = [
    ("tiers", "creator_id"),
    ("tiers", "price_usd"),
    ("pledges", "patron_id"),
    ("pledges", "creator_id"),
    ("pledge_transactions", "pledge_id"),
    ("posts", "creator_id"),
    *UNIQUE_KEYS,
]

ACCEPTED_VALUE_RULES = [
    ("creators", "plan_type", PLAN_TYPES),
    ("creators", "status", CREATOR_STATUSES),
    ("pledges", "pledge_status", PLEDGE_STATUSES),
    ("pledge_transactions", "transaction_status", TRANSACTION_STATUSES),
    ("pledge_transactions", "transaction_type", TRANSACTION_TYPES),
    ("engagement_events", "event_type", EVENT_TYPES),
]

RELATIONSHIP_RULES = [
    ("tiers", "creator_id", "creators", "creator_id"),
    ("pledges", "creator_id", "creators", "creator_id"),
    ("posts", "creator_id", "creators", "creator_id"),
    ("pledges", "patron_id", "patrons", "patron_id"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(frames: dict[str, DataFrame]) -> DataFrame:
    """Key values occurring more than once, per table."""
    return _union(
        [
            unique_violations(frames[t], k).select(
                F.lit(t).alias("table_name"), F.col(k).alias("key_value"), "occurrences"
            )
            for t, k in UNIQUE_KEYS
        ]
    )


def check_not_null(frames: dict[str, DataFrame]) -> DataFrame:
    """Every row NULL in a required column, with the row's key (first column).

    Each table is scanned once: a row yields one output row per required
    column that is NULL in it.
    """
    parts = []
    by_table: dict[str, list[str]] = {}
    for t, c in NOT_NULL_RULES:
        by_table.setdefault(t, []).append(c)
    for t, cols in by_table.items():
        df = frames[t]
        missing = F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull()
        )
        parts.append(
            df.select(F.col(df.columns[0]).alias("row_key"), missing.alias("_missing"))
            .where(F.size("_missing") > 0)
            .select(F.lit(t).alias("table_name"), F.explode("_missing").alias("column_name"), "row_key")
        )
    return _union(parts)


def check_accepted_values(staged: dict[str, DataFrame]) -> DataFrame:
    """Disallowed values with their row counts, on staged values."""
    return _union(
        [
            accepted_values_violations(staged[t], c, vals).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("value"), "rows"
            )
            for t, c, vals in ACCEPTED_VALUE_RULES
        ]
    )


def check_relationship(frames: dict[str, DataFrame]) -> DataFrame:
    """Child rows with a foreign key that matches no parent."""
    parts = []
    for child, col, parent, key in RELATIONSHIP_RULES:
        df = frames[child]
        parts.append(
            relationship_violations(df, col, frames[parent], key).select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("fk_column"),
                F.col(df.columns[0]).alias("row_key"),
                F.col(col).alias("fk_value"),
            )
        )
    return _union(parts)


def orphaned_pledges(pledges: DataFrame, creators: DataFrame) -> DataFrame:
    """Pledge rows whose creator is NULL or does not exist."""
    keys = creators.select(F.col("creator_id").alias("_cid")).distinct()
    return pledges.join(keys, F.col("creator_id") == F.col("_cid"), "left_anti").select("pledge_id", "creator_id")


def amount_discrepancies(transactions: DataFrame, tolerance: float | str = "0.01") -> DataFrame:
    """Rows whose gross differs from fees plus net by more than ``tolerance``; NULL parts hide a row."""
    calc = F.col("platform_fee_usd") + F.col("processing_fee_usd") + F.col("net_amount_usd")
    out = transactions.select(
        "transaction_id",
        "gross_amount_usd",
        calc.cast("decimal(12,2)").alias("calculated_gross"),
        (F.col("gross_amount_usd") - calc).cast("decimal(13,2)").alias("discrepancy"),
    )
    return out.where(F.abs(F.col("discrepancy")) > F.lit(str(tolerance)).cast("decimal(10,4)"))


def source_freshness(
    frames: dict[str, DataFrame],
    as_of=None,
    warn_after_hours: int = 24,
    error_after_hours: int = 72,
    tables: tuple[str, ...] = ("pledges", "pledge_transactions", "engagement_events"),
) -> DataFrame:
    """Age of each table's newest ``_loaded_at`` with a pass, warn or error status."""
    now = as_of_lit(as_of)
    parts = [
        frames[t].agg(F.max("_loaded_at").alias("newest_loaded_at")).select(F.lit(t).alias("table_name"), "*")
        for t in tables
    ]
    age = whole_hours(F.col("newest_loaded_at"), now)
    return _union(parts).select(
        "table_name",
        "newest_loaded_at",
        age.alias("age_hours"),
        F.when(age.isNull(), "error")
        .when(age <= warn_after_hours, "pass")
        .when(age <= error_after_hours, "warn")
        .otherwise("error")
        .alias("status"),
    )


# The 36 declared tests


@dataclass(frozen=True)
class DataTest:
    model: str
    column: str
    test: str
    values: tuple[str, ...] = ()
    parent_model: str = ""
    parent_key: str = ""


MART_MODEL = "fct_creator_monthly_performance"

DATA_TESTS: list[DataTest] = [
    DataTest("stg_creators", "creator_id", "unique"),
    DataTest("stg_creators", "creator_id", "not_null"),
    DataTest("stg_creators", "plan_type", "accepted_values", tuple(PLAN_TYPES)),
    DataTest("stg_creators", "status", "accepted_values", tuple(CREATOR_STATUSES)),
    DataTest("stg_patrons", "patron_id", "unique"),
    DataTest("stg_patrons", "patron_id", "not_null"),
    DataTest("stg_patrons", "patron_value_tier", "accepted_values", tuple(PATRON_VALUE_TIERS)),
    DataTest("stg_tiers", "tier_id", "unique"),
    DataTest("stg_tiers", "tier_id", "not_null"),
    DataTest("stg_tiers", "creator_id", "not_null"),
    DataTest("stg_tiers", "creator_id", "relationships", (), "stg_creators", "creator_id"),
    DataTest("stg_tiers", "price_usd", "not_null"),
    DataTest("stg_pledges", "pledge_id", "unique"),
    DataTest("stg_pledges", "pledge_id", "not_null"),
    DataTest("stg_pledges", "patron_id", "not_null"),
    DataTest("stg_pledges", "patron_id", "relationships", (), "stg_patrons", "patron_id"),
    DataTest("stg_pledges", "creator_id", "not_null"),
    DataTest("stg_pledges", "creator_id", "relationships", (), "stg_creators", "creator_id"),
    DataTest("stg_pledges", "pledge_status", "accepted_values", tuple(PLEDGE_STATUSES)),
    DataTest("stg_transactions", "transaction_id", "unique"),
    DataTest("stg_transactions", "transaction_id", "not_null"),
    DataTest("stg_transactions", "pledge_id", "not_null"),
    DataTest("stg_transactions", "transaction_status", "accepted_values", tuple(TRANSACTION_STATUSES)),
    DataTest("stg_transactions", "transaction_type", "accepted_values", tuple(TRANSACTION_TYPES)),
    DataTest("stg_posts", "post_id", "unique"),
    DataTest("stg_posts", "post_id", "not_null"),
    DataTest("stg_posts", "creator_id", "not_null"),
    DataTest("stg_posts", "creator_id", "relationships", (), "stg_creators", "creator_id"),
    DataTest("stg_engagement_events", "event_id", "unique"),
    DataTest("stg_engagement_events", "event_id", "not_null"),
    DataTest("stg_engagement_events", "event_type", "accepted_values", tuple(EVENT_TYPES)),
    DataTest(MART_MODEL, "creator_month_key", "unique"),
    DataTest(MART_MODEL, "creator_month_key", "not_null"),
    DataTest(MART_MODEL, "creator_id", "not_null"),
    DataTest(MART_MODEL, "month_start_date", "not_null"),
    DataTest(MART_MODEL, "plan_type", "accepted_values", tuple(PLAN_TYPES)),
]


def test_failures(t: DataTest, models: dict[str, DataFrame]) -> DataFrame:
    """The rows a test selects: offending values with counts, or whole failing rows."""
    df = models[t.model]
    if t.test == "unique":
        return unique_violations(df, t.column)
    if t.test == "not_null":
        return not_null_violations(df, t.column)
    if t.test == "accepted_values":
        return accepted_values_violations(df, t.column, list(t.values))
    if t.test == "relationships":
        return relationship_violations(df, t.column, models[t.parent_model], t.parent_key)
    raise ValueError(f"unknown test {t.test}")


def value_counts(models: dict[str, DataFrame], tests: list[DataTest]) -> tuple[DataFrame, dict[tuple[str, str], tuple[str, str]]]:
    """How often each tested column holds each value, with columns of one key side by side.

    Returns rows of ``keys`` (the model and column whose values these are),
    ``value`` and counts ``n0``, ``n1``, ..., and for each tested ``(model,
    column)`` its ``keys`` and count column. A foreign key shares the rows of
    the key that it refers to. Columns tested for NULL only have their other
    values counted as one.
    """
    keys: dict[tuple[str, str], str] = {}
    by_value = set()
    for t in sorted(tests, key=lambda t: t.test != "relationships"):
        own = f"{t.model}.{t.column}"
        if t.test == "relationships":
            parent = (t.parent_model, t.parent_key)
            own = keys.setdefault(parent, ".".join(parent))
            by_value.add(parent)
        keys.setdefault((t.model, t.column), own)
        if t.test != "not_null":
            by_value.add((t.model, t.column))
    place = {column: sum(keys[c] == key for c in list(keys)[:n]) for n, (column, key) in enumerate(keys.items())}
    parts = []
    for model in dict.fromkeys(m for m, _ in keys):
        columns = [c for m, c in keys if m == model]
        entries = [
            F.struct(
                F.lit(keys[model, c]).alias("keys"), F.lit(place[model, c]).alias("place"),
                (F.col(c).cast("string") if (model, c) in by_value else F.when(F.col(c).isNotNull(), "")).alias("value"),
            )
            for c in columns
        ]
        parts.append(models[model].select(F.explode(F.array(*entries)).alias("e")).select("e.*"))
    counts = [F.count_if(F.col("place") == n).alias(f"n{n}") for n in range(max(place.values()) + 1)]
    return _union(parts).groupBy("keys", "value").agg(*counts), {c: (key, f"n{place[c]}") for c, key in keys.items()}


def run_data_tests(
    models: dict[str, DataFrame], tests: list[DataTest] | None = None, only_models: tuple[str, ...] | None = None
) -> DataFrame:
    """Failure count per declared test; a failing test does not stop the others.

    unique counts values occurring twice or more, not_null NULL rows,
    accepted_values distinct disallowed values, relationships orphaned rows.
    Each table is read once, and all tests share one aggregate of its values.
    ``only_models`` restricts the run to the tests of the named models.
    """
    tests = tests if tests is not None else DATA_TESTS
    if only_models is not None:
        tests = [t for t in tests if t.model in only_models]
    counts, places = value_counts(models, tests)
    value, results = F.col("value"), []
    for t in tests:
        keys, held = places[t.model, t.column]
        rows, here = F.col(held), F.col("keys") == keys
        if t.test == "unique":
            failures = F.count_if(here & value.isNotNull() & (rows > 1))
        elif t.test == "not_null":
            failures = F.sum(F.when(here & value.isNull(), rows))
        elif t.test == "accepted_values":
            failures = F.count_if(here & ~value.isin(list(t.values)) & (rows > 0))
        elif t.test == "relationships":
            parents = F.col(places[t.parent_model, t.parent_key][1])
            failures = F.sum(F.when(here & value.isNotNull() & (parents == 0), rows))
        else:
            raise ValueError(f"unknown test {t.test}")
        results.append(F.struct(
            F.lit(t.model).alias("model"), F.lit(t.column).alias("column_name"), F.lit(t.test).alias("test"),
            F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures"),
        ))
    return counts.agg(F.array(*results).alias("r")).select(F.explode("r").alias("r")).select("r.*")


def failure_name(t: DataTest) -> str:
    """The name under which the failing rows of a test are stored."""
    return f"{t.model}.{t.test}.{t.column}"


def store_failures(spark: SparkSession, models: dict[str, DataFrame], root: str, tests=None) -> DataFrame:
    """Write the rows that each test selects, and count them per test.

    All go into one table in one write, with a folder per test and a column
    per model that holds its failing rows. Only tests that fail are selected
    again, and the table replaces the last run's in one step.
    """
    tests = tests if tests is not None else DATA_TESTS
    counted = {(r["model"], r["column_name"], r["test"]): r["failures"] for r in run_data_tests(models, tests).collect()}
    names = list(dict.fromkeys(t.model for t in tests))
    schema = ", ".join(["test_name string", "value string", "rows bigint",
                        *(f"{m} {models[m].schema.simpleString()}" for m in names)])
    selected = [spark.createDataFrame([], schema)]
    for t in tests:
        if counted[t.model, t.column, t.test]:
            found = test_failures(t, models)
            whole = t.test in ("not_null", "relationships")
            columns = [F.struct(*models[t.model].columns).alias(t.model)] if whole else [
                F.col(t.column).cast("string").alias("value"), F.col(found.columns[1]).alias("rows")]
            selected.append(found.select(F.lit(failure_name(t)).alias("test_name"), *columns))
    write_version(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), selected), root, "test_name")
    stored = read_version(spark, root).groupBy("test_name").agg(F.count("*").alias("stored_rows"))
    listed = spark.createDataFrame([(failure_name(t), t.model, t.column, t.test) for t in tests],
                                   "test_name string, model string, column_name string, test string")
    return listed.join(F.broadcast(stored), "test_name", "left").select(
        "model", "column_name", "test", F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"))


def read_failures(spark: SparkSession, root: str, test: DataTest) -> DataFrame:
    """The stored failures of one test: whole rows of its model, or each failing ``value`` with its ``rows``."""
    rows = read_version(spark, root).where(F.col("test_name") == failure_name(test))
    return rows.select(f"{test.model}.*") if test.test in ("not_null", "relationships") else rows.select("value", "rows")


# Plain-SQL statements over the raw tables.

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, COUNT(*) AS occurrences FROM {t} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) > 1"
    for t, k in UNIQUE_KEYS
)

_FIRST_COL = {
    "creators": "creator_id",
    "patrons": "patron_id",
    "tiers": "tier_id",
    "pledges": "pledge_id",
    "pledge_transactions": "transaction_id",
    "posts": "post_id",
    "engagement_events": "event_id",
}

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_FIRST_COL[t]} AS row_key FROM {t} WHERE {c} IS NULL"
    for t, c in NOT_NULL_RULES
)

_STAGED_VALUE = {
    ("creators", "plan_type"): "COALESCE(plan_type, 'pro')",
    ("creators", "status"): "COALESCE(status, 'active')",
}

CHECK_ACCEPTED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, v AS value, COUNT(*) AS rows "
    f"FROM (SELECT {_STAGED_VALUE.get((t, c), c)} AS v FROM {t}) "
    f"WHERE v IS NOT NULL AND v NOT IN ({', '.join(repr(x) for x in vals)}) GROUP BY v"
    for t, c, vals in ACCEPTED_VALUE_RULES
)

CHECK_RELATIONSHIP_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS child_table, '{col}' AS fk_column, c.{_FIRST_COL[child]} AS row_key, c.{col} AS fk_value "
    f"FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{col})"
    for child, col, parent, key in RELATIONSHIP_RULES
)

ORPHANED_PLEDGES_SQL = """
SELECT p.pledge_id, p.creator_id FROM pledges p
WHERE p.creator_id IS NULL OR NOT EXISTS (SELECT 1 FROM creators c WHERE c.creator_id = p.creator_id)
"""

AMOUNT_DISCREPANCIES_SQL = """
SELECT transaction_id, gross_amount_usd,
       CAST(platform_fee_usd + processing_fee_usd + net_amount_usd AS DECIMAL(12,2)) AS calculated_gross,
       CAST(gross_amount_usd - (platform_fee_usd + processing_fee_usd + net_amount_usd) AS DECIMAL(13,2))
           AS discrepancy
FROM pledge_transactions
WHERE abs(gross_amount_usd - (platform_fee_usd + processing_fee_usd + net_amount_usd)) > 0.01
"""

SOURCE_FRESHNESS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, newest AS newest_loaded_at, age AS age_hours,
       CASE WHEN age IS NULL THEN 'error' WHEN age <= 24 THEN 'pass' WHEN age <= 72 THEN 'warn' ELSE 'error' END
           AS status
FROM (SELECT MAX(_loaded_at) AS newest,
             date_sub('hour', MAX(_loaded_at), TIMESTAMP '2025-03-01 00:00:00') AS age FROM {t})"""
    for t in ("pledges", "pledge_transactions", "engagement_events")
)

