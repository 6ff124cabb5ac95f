"""Current state and history of re-delivered records.

Pledge and transaction feeds deliver a record again whenever it changes (and
sometimes twice unchanged). The current version of a key is its row with the
latest ``_loaded_at``; fixed tie-breaks pick among rows loaded at the same
time. The choice is an aggregate -- the maximum of a struct whose leading
fields are the ordering -- so it combines map-side and a key with very many
versions never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Preference among transaction statuses loaded at the same time, lowest first.
STATUS_PREFERENCE = ["pending", "failed", "refunded", "succeeded"]


def latest_version(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple, all columns as stored."""
    rest = [c for c in df.columns if c != key]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    return df.groupBy(key).agg(F.max(packed).alias("_v")).select(key, *[F.col(f"_v.{c}").alias(c) for c in rest])


def current_pledges(pledges: DataFrame) -> DataFrame:
    """Current version of each pledge: latest ``_loaded_at``, then a set ``ended_at``, then the greatest status."""
    return latest_version(
        pledges,
        "pledge_id",
        [F.col("_loaded_at"), F.col("ended_at").isNotNull(), F.col("pledge_status")],
    ).select(*pledges.columns)


def status_rank(status: Column) -> Column:
    """Position of a transaction status in the same-time preference (unknown lowest)."""
    expr = F.lit(-1)
    for i, s in enumerate(STATUS_PREFERENCE):
        expr = F.when(status == F.lit(s), F.lit(i)).otherwise(expr)
    return expr


def current_transactions(transactions: DataFrame) -> DataFrame:
    """Current state of each transaction: latest ``_loaded_at``, then succeeded > refunded > failed > pending."""
    return latest_version(
        transactions,
        "transaction_id",
        [F.col("_loaded_at"), status_rank(F.col("transaction_status"))],
    ).select(*transactions.columns)


TRACKED = ["pledge_status", "pledge_amount_usd", "tier_id", "ended_at", "pause_started_at", "churn_reason"]


def pledge_status_history(pledges: DataFrame) -> DataFrame:
    """One row per pledge version with its validity interval.

    Rows of a pledge are ordered by ``_loaded_at`` (then status); a row whose
    tracked values differ from the previous row's starts a new version. The
    history is per pledge, so windows partition on ``pledge_id`` and each
    pledge's handful of deliveries is ordered within one task.
    """
    rows = pledges.where(F.col("_loaded_at").isNotNull()).select("pledge_id", *TRACKED, "_loaded_at").distinct()
    w = Window.partitionBy("pledge_id").orderBy("_loaded_at", *TRACKED)
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    marked = rows.withColumn("_new", F.when(F.lag("_loaded_at").over(w).isNull(), True).otherwise(~same))
    versioned = marked.withColumn("_version", F.sum(F.col("_new").cast("int")).over(w))
    versions = versioned.groupBy("pledge_id", "_version").agg(
        F.min("_loaded_at").alias("valid_from"),
        F.min_by(F.struct(*TRACKED), F.col("_loaded_at")).alias("_t"),
    )
    w2 = Window.partitionBy("pledge_id").orderBy("_version")
    return versions.select(
        "pledge_id",
        *[F.col(f"_t.{c}").alias(c) for c in TRACKED],
        "valid_from",
        F.lead("valid_from").over(w2).alias("valid_to"),
        F.lead("valid_from").over(w2).isNull().alias("is_current"),
    )


# Plain-SQL statement of the current transactions, with the same full tie-break.
CURRENT_TRANSACTIONS_SQL = """
SELECT transaction_id, pledge_id, patron_id, creator_id, transaction_type, transaction_status, gross_amount_usd,
       platform_fee_usd, processing_fee_usd, net_amount_usd, payment_method, failure_reason, transaction_at,
       _loaded_at
FROM (SELECT *, row_number() OVER (
          PARTITION BY transaction_id
          ORDER BY _loaded_at DESC NULLS LAST,
                   CASE transaction_status WHEN 'succeeded' THEN 3 WHEN 'refunded' THEN 2 WHEN 'failed' THEN 1
                        WHEN 'pending' THEN 0 ELSE -1 END DESC,
                   pledge_id DESC NULLS LAST, patron_id DESC NULLS LAST, creator_id DESC NULLS LAST,
                   transaction_type DESC NULLS LAST, transaction_status DESC NULLS LAST,
                   gross_amount_usd DESC NULLS LAST, platform_fee_usd DESC NULLS LAST,
                   processing_fee_usd DESC NULLS LAST, net_amount_usd DESC NULLS LAST,
                   payment_method DESC NULLS LAST, failure_reason DESC NULLS LAST,
                   transaction_at DESC NULLS LAST) AS rn
      FROM pledge_transactions)
WHERE rn = 1
"""

PLEDGE_STATUS_HISTORY_SQL = """
WITH r AS (
    SELECT DISTINCT pledge_id, pledge_status, pledge_amount_usd, tier_id, ended_at, pause_started_at, churn_reason,
           _loaded_at
    FROM pledges WHERE _loaded_at IS NOT NULL),
o AS (
    SELECT *,
           CASE WHEN lag(_loaded_at) OVER w IS NULL THEN 1
                WHEN pledge_status IS NOT DISTINCT FROM lag(pledge_status) OVER w
                 AND pledge_amount_usd IS NOT DISTINCT FROM lag(pledge_amount_usd) OVER w
                 AND tier_id IS NOT DISTINCT FROM lag(tier_id) OVER w
                 AND ended_at IS NOT DISTINCT FROM lag(ended_at) OVER w
                 AND pause_started_at IS NOT DISTINCT FROM lag(pause_started_at) OVER w
                 AND churn_reason IS NOT DISTINCT FROM lag(churn_reason) OVER w THEN 0
                ELSE 1 END AS is_new
    FROM r
    WINDOW w AS (PARTITION BY pledge_id ORDER BY _loaded_at, pledge_status NULLS FIRST,
                 pledge_amount_usd NULLS FIRST, tier_id NULLS FIRST, ended_at NULLS FIRST,
                 pause_started_at NULLS FIRST, churn_reason NULLS FIRST)),
v AS (
    SELECT *, SUM(is_new) OVER (PARTITION BY pledge_id ORDER BY _loaded_at, pledge_status NULLS FIRST,
                 pledge_amount_usd NULLS FIRST, tier_id NULLS FIRST, ended_at NULLS FIRST,
                 pause_started_at NULLS FIRST, churn_reason NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
    FROM o),
g AS (
    SELECT pledge_id, version, MIN(_loaded_at) AS valid_from,
           arg_min(pledge_status, _loaded_at) AS pledge_status, arg_min(pledge_amount_usd, _loaded_at) AS pledge_amount_usd,
           arg_min(tier_id, _loaded_at) AS tier_id, arg_min(ended_at, _loaded_at) AS ended_at,
           arg_min(pause_started_at, _loaded_at) AS pause_started_at, arg_min(churn_reason, _loaded_at) AS churn_reason
    FROM v GROUP BY 1, 2)
SELECT pledge_id, pledge_status, pledge_amount_usd, tier_id, ended_at, pause_started_at, churn_reason, valid_from,
       lead(valid_from) OVER (PARTITION BY pledge_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY pledge_id ORDER BY version) IS NULL AS is_current
FROM g
"""
