"""Pledge history against a brute-force replay, and the daily build end to end."""

from __future__ import annotations

from patronflow import jobs
from patronflow.operators.versions import TRACKED, pledge_status_history
from patronflow.sources.readers import read_table
from patronflow.sources.stored import read_version


def brute_history(rows):
    by_pledge = {}
    for r in rows:
        if r["_loaded_at"] is None:
            continue
        by_pledge.setdefault(r["pledge_id"], set()).add(tuple(r[c] for c in ["_loaded_at", *TRACKED]))
    out = []
    for pid, items in by_pledge.items():
        ordered = sorted(items, key=lambda t: (t[0], *[(v is not None, v) for v in t[1:]]))
        versions = []
        for t in ordered:
            if versions and versions[-1][1] == t[1:]:
                continue
            versions.append((t[0], t[1:]))
        for i, (start, vals) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((pid, *vals, start, end, end is None))
    return sorted(out, key=repr)


def test_history_matches_replay(spark, odd):
    pledges = read_table(spark, odd, "pledges")
    got = sorted((tuple(r) for r in pledge_status_history(pledges).collect()), key=repr)
    assert got == brute_history(pledges.collect())


def test_history_is_stable_on_rerun(spark, small):
    pledges = read_table(spark, small, "pledges")
    first = sorted(map(tuple, pledge_status_history(pledges).collect()), key=repr)
    second = sorted(map(tuple, pledge_status_history(pledges.unionByName(pledges)).collect()), key=repr)
    assert first == second


def test_daily_build_writes_layers_and_reports_all_tests(spark, small, tmp_path):
    target = str(tmp_path / "build")
    results = jobs.daily_build(spark, small, target)
    rows = results.collect()
    assert len(rows) == 36
    mart = read_version(spark, f"{target}/marts/fct_creator_monthly_performance")
    assert mart.count() == jobs.creator_monthly_performance(spark, small).count()
    quarantine = read_version(spark, f"{target}/quarantine/pledges")
    loaded = read_version(spark, f"{target}/raw/pledges")
    assert quarantine.count() + loaded.count() == read_table(spark, small, "pledges").count()
    assert {r["test"] for r in rows} == {"unique", "not_null", "accepted_values", "relationships"}


def test_flagship_job_writes_table_and_its_tests(spark, small, tmp_path):
    target = str(tmp_path / "fct")
    stored = jobs.creator_monthly_performance(spark, small, target)
    assert stored.count() == read_version(spark, target).count()
    tests = {(r["column_name"], r["test"]): r["failures"] for r in read_version(spark, f"{target}_tests").collect()}
    assert set(tests) == {
        ("creator_month_key", "unique"),
        ("creator_month_key", "not_null"),
        ("creator_id", "not_null"),
        ("month_start_date", "not_null"),
        ("plan_type", "accepted_values"),
    }
    # Plans other than lite, pro and premium pass through staging unchanged and are reported.
    assert tests[("creator_month_key", "unique")] == 0
