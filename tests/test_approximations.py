"""Approximate answers within their stated error bounds of brute-force exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from patronflow.functions.dates import month_start
from patronflow.operators.versions import current_pledges
from patronflow.plans.insights import approx_engaged_patrons, pledge_amount_quantiles
from patronflow.sources.readers import read_table


def test_engaged_patron_estimates(spark, data_root):
    ev = read_table(spark, f"{data_root}/sf0.01", "engagement_events")
    exact = ev.groupBy("creator_id", month_start("event_at").alias("month_start_date")).agg(
        F.count_distinct("patron_id").alias("exact")
    )
    rows = approx_engaged_patrons(ev).join(exact, ["creator_id", "month_start_date"]).collect()
    assert rows
    err = [abs(r["engaged_patrons_approx"] - r["exact"]) / max(r["exact"], 1) for r in rows]
    assert sum(e <= 0.05 for e in err) >= 0.95 * len(rows)
    # Below 100 the bound is absolute (within 2); from 100 on it is relative (within 10%).
    assert all(abs(r["engaged_patrons_approx"] - r["exact"]) <= 2 for r in rows if r["exact"] < 100)
    assert all(e <= 0.10 for e, r in zip(err, rows) if r["exact"] >= 100)


def test_pledge_quantiles_rank_error(spark, small):
    pledges, creators = read_table(spark, small, "pledges"), read_table(spark, small, "creators")
    got = {r["creator_category"]: r for r in pledge_amount_quantiles(pledges, creators).collect()}
    cur = current_pledges(pledges).join(creators.select("creator_id", F.col("category").alias("c")), "creator_id")
    by_cat: dict = {}
    for r in cur.select("c", "pledge_amount_usd").collect():
        by_cat.setdefault(r[0], []).append(r[1])
    assert set(by_cat) == set(got)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[cat]["pledges"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cat][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
