"""Each job against its plain-SQL statement, evaluated by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from patronflow.operators import  versions

# The jobs most sensitive to odd rows (NULLs, repeats, odd spellings) also run on the odd copy.
ODD_CASES = {
    "stage_creators",
    "stage_pledges",
    "stage_transactions",
    "stage_posts",
    "stage_engagement_events",
    "creator_monthly_performance",
    "monthly_pledge_metrics",
    "run_data_tests",
    "check_unique",
    "check_accepted_values",
    "current_pledges",
    "payment_amount_audit",
    "engagement_without_pledge",
    "churn_by_tenure",
    "payment_recovery",
    "value_sanity_audit",
    "plan_fee_audit",
    "load_raw_tables",
    "conform_raw",
    "patron_cohort_retention",
    "patron_value_mix",
    "tier_price_mix",
    "pledge_status_history",
    "daily_build",
}


def test_current_transactions(spark, small):
    from patronflow.sources.readers import read_table

    assert_same_rows(
        versions.current_transactions(read_table(spark, small, "pledge_transactions")),
        small,
        versions.CURRENT_TRANSACTIONS_SQL,
    )
