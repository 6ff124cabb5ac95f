"""Composed jobs: the performance table, its metrics and reports, audits and the daily build."""
