"""Consistency audits across the raw tables.

Each audit states a rule the platform's data should satisfy and returns the
rows (or counts) that break it. Joins against large fact tables aggregate the
fact side to one row per key first wherever the result only needs counts or
sums, so a key that holds a large share of rows costs one row in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronflow.functions.classify import PLAN_FEE_RATES
from patronflow.functions.dates import as_of_lit
from patronflow.operators.quality import orphan_count
from patronflow.operators.versions import current_pledges
from patronflow.sources.readers import RawTables

# Every foreign key of the data model: child table, column, parent table, parent key.
FOREIGN_KEYS = [
    ("tiers", "creator_id", "creators", "creator_id"),
    ("pledges", "patron_id", "patrons", "patron_id"),
    ("pledges", "creator_id", "creators", "creator_id"),
    ("pledges", "tier_id", "tiers", "tier_id"),
    ("pledge_transactions", "pledge_id", "pledges", "pledge_id"),
    ("pledge_transactions", "patron_id", "patrons", "patron_id"),
    ("pledge_transactions", "creator_id", "creators", "creator_id"),
    ("posts", "creator_id", "creators", "creator_id"),
    ("posts", "minimum_tier_id", "tiers", "tier_id"),
    ("engagement_events", "patron_id", "patrons", "patron_id"),
    ("engagement_events", "creator_id", "creators", "creator_id"),
    ("engagement_events", "post_id", "posts", "post_id"),
]

MAX_TIERS_PER_CREATOR = 8
OPEN_END = "9999-12-31 00:00:00"


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_audit(raw: RawTables) -> DataFrame:
    """Orphaned child rows for every foreign key (0 when none)."""
    frames = raw.by_name()
    return _union(
        [
            orphan_count(frames[child], col, frames[parent], key).select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("fk_column"),
                F.lit(parent).alias("parent_table"),
                F.col("orphan_rows").cast("bigint").alias("orphan_rows"),
            )
            for child, col, parent, key in FOREIGN_KEYS
        ]
    )


def first_pledge_audit(patrons: DataFrame, creators: DataFrame, pledges: DataFrame) -> DataFrame:
    """Recorded first-pledge times that disagree with the pledges.

    Patrons are reported when the recorded time is later than their earliest
    pledge; creators whenever the recorded time differs, NULL-safe.
    """
    by_patron = pledges.groupBy("patron_id").agg(F.min("started_at").alias("earliest_pledge_at"))
    by_creator = pledges.groupBy("creator_id").agg(F.min("started_at").alias("earliest_pledge_at"))
    p = (
        patrons.select("patron_id", "first_pledge_at")
        .join(by_patron, "patron_id")
        .where(F.col("first_pledge_at") > F.col("earliest_pledge_at"))
        .select(
            F.lit("patron").alias("entity_type"),
            F.col("patron_id").alias("entity_id"),
            F.col("first_pledge_at").alias("recorded_at"),
            "earliest_pledge_at",
        )
    )
    c = (
        creators.select("creator_id", "first_pledge_received_at")
        .join(by_creator, "creator_id", "left")
        .where(~F.col("first_pledge_received_at").eqNullSafe(F.col("earliest_pledge_at")))
        .select(
            F.lit("creator").alias("entity_type"),
            F.col("creator_id").alias("entity_id"),
            F.col("first_pledge_received_at").alias("recorded_at"),
            "earliest_pledge_at",
        )
    )
    return p.unionByName(c)


def payment_amount_audit(transactions: DataFrame, pledges: DataFrame) -> DataFrame:
    """Payments whose gross differs from their pledge's current amount."""
    current = current_pledges(pledges).select("pledge_id", "pledge_amount_usd")
    pay = transactions.where(F.col("transaction_type") == F.lit("pledge_payment")).select(
        "transaction_id", "pledge_id", "gross_amount_usd"
    )
    # Repeats are collapsed after the comparison, on the few rows that differ.
    return (
        pay.join(current, "pledge_id")
        .where(F.col("gross_amount_usd") != F.col("pledge_amount_usd"))
        .select(
            "transaction_id",
            "pledge_id",
            "gross_amount_usd",
            "pledge_amount_usd",
            (F.col("gross_amount_usd") - F.col("pledge_amount_usd")).cast("decimal(11,2)").alias("difference"),
        )
        .distinct()
    )


def pledged_periods(pledges: DataFrame) -> DataFrame:
    """The stretches of time in which a patron had any pledge to a creator, none overlapping or touching another.

    Ends are exclusive; OPEN_END stands for a pledge that runs on. Pledges that
    end as or before they start cover no time.
    """
    pair = ["patron_id", "creator_id"]
    end = F.coalesce("ended_at", F.lit(OPEN_END).cast(pledges.schema["ended_at"].dataType))
    # One row per start, the longest, so that versions of a pledge don't pile up in the windows.
    starts = pledges.where(F.col("started_at") < end).groupBy(*pair, "started_at").agg(F.max(end).alias("ended_at"))
    in_order = Window.partitionBy(*pair).orderBy("started_at")
    reached = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = starts.withColumn("apart", F.when(F.col("started_at") <= reached, 0).otherwise(1))
    return (
        apart.withColumn("period", F.sum("apart").over(in_order)).groupBy(*pair, "period")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")).drop("period")
    )


def engagement_without_pledge(events: DataFrame, pledges: DataFrame) -> DataFrame:
    """Distinct events with no pledge of that patron to that creator covering the event time.

    An anti join on (patron, creator) with the merged pledge periods, of which
    at most one holds an event.
    """
    periods = pledged_periods(pledges).withColumnsRenamed({"patron_id": "_p", "creator_id": "_c"})
    covered = (
        (F.col("patron_id") == F.col("_p"))
        & (F.col("creator_id") == F.col("_c"))
        & (F.col("started_at") <= F.col("event_at"))
        & (F.col("ended_at") > F.col("event_at"))
    )
    return (
        events.select("event_id", "patron_id", "creator_id", "event_at")
        .join(periods, covered, "left_anti")
        .distinct()
    )


def value_sanity_audit(raw: RawTables, as_of=None) -> DataFrame:
    """Counts of rows breaking basic value rules, one row per rule and table (0 included).

    Row-level rules of a table are counted in a single pass over it.
    """
    now = as_of_lit(as_of)
    frames = raw.by_name()
    rules: dict[str, list[tuple[str, Column]]] = {}
    for name, df in frames.items():
        ts_cols = [f.name for f in df.schema.fields if f.dataType.typeName() in ("timestamp_ntz", "timestamp")]
        future = F.lit(False)
        for c in ts_cols:
            future = future | F.coalesce(F.col(c) > now, F.lit(False))
        rules[name] = [("future_timestamp", future)]
    rules["tiers"].append(("non_positive_amount", F.col("price_usd") <= 0))
    rules["pledges"].append(("non_positive_amount", F.col("pledge_amount_usd") <= 0))
    rules["pledges"].append(("pledge_ends_before_start", F.col("ended_at") < F.col("started_at")))
    rules["pledge_transactions"].append(
        (
            "non_positive_amount",
            (F.col("transaction_type") == F.lit("pledge_payment")) & (F.col("gross_amount_usd") <= 0),
        )
    )
    parts = []
    for name, checks in rules.items():
        counted = frames[name].agg(*[F.count_if(cond).alias(f"_{i}") for i, (_, cond) in enumerate(checks)])
        stacked = F.explode(
            F.array(
                *[
                    F.struct(F.lit(rule).alias("rule"), F.col(f"_{i}").alias("violations"))
                    for i, (rule, _) in enumerate(checks)
                ]
            )
        )
        parts.append(counted.select(stacked.alias("s")).select("s.rule", F.lit(name).alias("table_name"), "s.violations"))
    created = raw.creators.select("creator_id", F.col("created_at").alias("_creator_created_at"))
    parts.append(
        raw.posts.select("creator_id", "published_at")
        .join(created, "creator_id")
        .agg(F.count_if(F.col("published_at") < F.col("_creator_created_at")).alias("violations"))
        .select(F.lit("post_before_creator").alias("rule"), F.lit("posts").alias("table_name"), "violations")
    )
    parts.append(
        raw.tiers.groupBy("creator_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > MAX_TIERS_PER_CREATOR).alias("violations"))
        .select(F.lit("creator_over_8_tiers").alias("rule"), F.lit("tiers").alias("table_name"), "violations")
    )
    return _union(parts).select("rule", "table_name", F.col("violations").cast("bigint").alias("violations"))


def plan_fee_audit(transactions: DataFrame, creators: DataFrame) -> DataFrame:
    """Charged platform fees against the fees each creator plan should yield.

    Succeeded payments are first summed per creator, then joined to the
    creators' plans (NULL read as 'pro'); a plan without a declared rate has
    NULL expected fees.
    """
    per_creator = (
        transactions.where(
            (F.col("transaction_type") == F.lit("pledge_payment")) & (F.col("transaction_status") == F.lit("succeeded"))
        )
        .groupBy("creator_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("platform_fee_usd").alias("_fees"),
            F.sum("gross_amount_usd").alias("_gross"),
        )
    )
    plans = creators.select("creator_id", F.coalesce(F.col("plan_type"), F.lit("pro")).alias("plan_type"))
    rate = None
    for plan, r in PLAN_FEE_RATES.items():
        cond = F.col("plan_type") == F.lit(plan)
        val = F.lit(r).cast("decimal(3,2)")
        rate = F.when(cond, val) if rate is None else rate.when(cond, val)
    g = (
        per_creator.join(plans, "creator_id")
        .withColumn("_rate", rate)
        .groupBy("plan_type")
        .agg(
            F.sum("_n").alias("transactions"),
            F.coalesce(F.sum("_fees"), F.lit(0)).cast("decimal(22,2)").alias("charged_fees"),
            F.sum(F.col("_gross") * F.col("_rate")).alias("_expected"),
            F.max(F.col("_rate").isNull().cast("int")).alias("_no_rate"),
        )
    )
    expected = F.when(F.col("_no_rate") == 0, F.coalesce(F.col("_expected"), F.lit(0))).cast("decimal(24,4)")
    return g.select(
        "plan_type",
        F.col("transactions").cast("bigint").alias("transactions"),
        "charged_fees",
        expected.alias("expected_fees"),
        (F.col("charged_fees") - expected).cast("decimal(25,4)").alias("difference"),
    )


# Plain-SQL statements over the raw tables.

FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS child_table, '{col}' AS fk_column, '{parent}' AS parent_table, "
    f"CAST(COUNT(*) AS BIGINT) AS orphan_rows FROM {child} c WHERE c.{col} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{col})"
    for child, col, parent, key in FOREIGN_KEYS
)

FIRST_PLEDGE_AUDIT_SQL = """
SELECT 'patron' AS entity_type, pa.patron_id AS entity_id, pa.first_pledge_at AS recorded_at,
       e.earliest AS earliest_pledge_at
FROM patrons pa JOIN (SELECT patron_id, MIN(started_at) AS earliest FROM pledges GROUP BY 1) e
  ON pa.patron_id = e.patron_id
WHERE pa.first_pledge_at > e.earliest
UNION ALL
SELECT 'creator', c.creator_id, c.first_pledge_received_at, e.earliest
FROM creators c LEFT JOIN (SELECT creator_id, MIN(started_at) AS earliest FROM pledges GROUP BY 1) e
  ON c.creator_id = e.creator_id
WHERE c.first_pledge_received_at IS DISTINCT FROM e.earliest
"""

CURRENT_PLEDGES_SQL = """
SELECT pledge_id, patron_id, creator_id, tier_id, pledge_amount_usd, pledge_status, is_first_pledge,
       started_at, ended_at, pause_started_at, churn_reason, _loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY pledge_id ORDER BY _loaded_at DESC NULLS LAST,
                                   (ended_at IS NOT NULL) DESC, pledge_status DESC NULLS LAST,
                                   patron_id DESC NULLS LAST, creator_id DESC NULLS LAST, tier_id DESC NULLS LAST,
                                   pledge_amount_usd DESC NULLS LAST, is_first_pledge DESC NULLS LAST,
                                   started_at DESC NULLS LAST, ended_at DESC NULLS LAST,
                                   pause_started_at DESC NULLS LAST, churn_reason DESC NULLS LAST) AS rn
      FROM pledges)
WHERE rn = 1
"""

PAYMENT_AMOUNT_AUDIT_SQL = f"""
WITH cur AS ({CURRENT_PLEDGES_SQL})
SELECT DISTINCT t.transaction_id, t.pledge_id, t.gross_amount_usd, cur.pledge_amount_usd,
       CAST(t.gross_amount_usd - cur.pledge_amount_usd AS DECIMAL(11,2)) AS difference
FROM pledge_transactions t JOIN cur ON t.pledge_id = cur.pledge_id
WHERE t.transaction_type = 'pledge_payment' AND t.gross_amount_usd <> cur.pledge_amount_usd
"""

ENGAGEMENT_WITHOUT_PLEDGE_SQL = """
SELECT DISTINCT e.event_id, e.patron_id, e.creator_id, e.event_at
FROM engagement_events e
WHERE NOT EXISTS (
    SELECT 1 FROM pledges p
    WHERE p.patron_id = e.patron_id AND p.creator_id = e.creator_id AND p.started_at <= e.event_at
      AND (p.ended_at IS NULL OR p.ended_at > e.event_at))
"""

_TS_COLUMNS = {
    "creators": ["created_at", "first_pledge_received_at", "last_post_at"],
    "patrons": ["created_at", "first_pledge_at"],
    "tiers": ["created_at", "archived_at"],
    "pledges": ["started_at", "ended_at", "pause_started_at", "_loaded_at"],
    "pledge_transactions": ["transaction_at", "_loaded_at"],
    "posts": ["published_at"],
    "engagement_events": ["event_at", "_loaded_at"],
}

VALUE_SANITY_AUDIT_SQL = (
    " UNION ALL ".join(
        f"SELECT 'future_timestamp' AS rule, '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS violations FROM {t} "
        f"WHERE " + " OR ".join(f"{c} > TIMESTAMP '2025-03-01 00:00:00'" for c in cols)
        for t, cols in _TS_COLUMNS.items()
    )
    + """
UNION ALL SELECT 'non_positive_amount', 'tiers', COUNT(*) FROM tiers WHERE price_usd <= 0
UNION ALL SELECT 'non_positive_amount', 'pledges', COUNT(*) FROM pledges WHERE pledge_amount_usd <= 0
UNION ALL SELECT 'non_positive_amount', 'pledge_transactions', COUNT(*) FROM pledge_transactions
    WHERE transaction_type = 'pledge_payment' AND gross_amount_usd <= 0
UNION ALL SELECT 'pledge_ends_before_start', 'pledges', COUNT(*) FROM pledges WHERE ended_at < started_at
UNION ALL SELECT 'post_before_creator', 'posts', COUNT(*) FROM posts p JOIN creators c ON p.creator_id = c.creator_id
    WHERE p.published_at < c.created_at
UNION ALL SELECT 'creator_over_8_tiers', 'tiers', COUNT(*) FROM
    (SELECT creator_id FROM tiers GROUP BY creator_id HAVING COUNT(*) > 8)
"""
)

PLAN_FEE_AUDIT_SQL = """
SELECT COALESCE(c.plan_type, 'pro') AS plan_type, COUNT(*) AS transactions,
       CAST(COALESCE(SUM(t.platform_fee_usd), 0) AS DECIMAL(22,2)) AS charged_fees,
       CAST(SUM(t.gross_amount_usd * CASE COALESCE(c.plan_type, 'pro') WHEN 'lite' THEN 0.05 WHEN 'pro' THEN 0.08
                WHEN 'premium' THEN 0.12 END) AS DECIMAL(24,4)) AS expected_fees,
       CAST(COALESCE(SUM(t.platform_fee_usd), 0) - SUM(t.gross_amount_usd * CASE COALESCE(c.plan_type, 'pro')
                WHEN 'lite' THEN 0.05 WHEN 'pro' THEN 0.08 WHEN 'premium' THEN 0.12 END) AS DECIMAL(25,4))
           AS difference
FROM pledge_transactions t JOIN creators c ON t.creator_id = c.creator_id
WHERE t.transaction_type = 'pledge_payment' AND t.transaction_status = 'succeeded'
GROUP BY 1
"""
