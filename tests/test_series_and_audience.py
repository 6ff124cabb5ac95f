"""Daily series, change drivers, patrons, shared audiences, restatements, releases and clustered tables."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import frame, money, ts, worked_case
from patronflow.plans import audience, build, series
from patronflow.sources import clustered, stored

AS_OF = "2024-04-10 00:00:00"


def rows(df, *cols):
    return sorted((tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in (df.select(*cols) if cols else df).collect()), key=str)


def test_series_has_no_gaps_and_starts_months_anew(spark):
    found = series.daily_metric_series(worked_case(spark).transactions, AS_OF)
    got = {(r.creator_id, r.date_day): r for r in found.collect()}
    days = (date(2024, 3, 2) - date(2024, 1, 15)).days + 1
    assert len(got) == days + 1 and ("cr_b", date(2024, 3, 2)) in got
    day = got["cr_a", date(2024, 1, 31)]
    assert (day.total_revenue, day.revenue_month_to_date, day.fees_month_to_date, day.take_rate_month_to_date) == (
        0, 30, money("2.40"), 8)
    day = got["cr_a", date(2024, 2, 1)]  # its payment failed
    assert (day.revenue_month_to_date, day.take_rate_month_to_date, day.revenue_to_date) == (0, None, 30)
    assert series.daily_metric_series(worked_case(spark).transactions.limit(0), AS_OF).count() == 0


def test_drivers_of_each_grouping_add_up(spark):
    kinds = ("month_start_date date, creator_category string, plan_type string, creator_country string, gross_mrr_usd decimal(22,2), "
             "gross_revenue_usd decimal(22,2), active_patrons bigint, net_creator_earnings_usd decimal(22,2), platform_fees_usd decimal(22,2)")
    table = [(date(2024, m, 1), c, "pro", k, money(v), money(0), 1, money(0), money(0))
             for m, c, k, v in ((1, "music", "US", 10), (1, None, "US", 5), (2, "music", "DE", 30), (4, "music", "US", 1))]
    found = series.metric_change_drivers(spark.createDataFrame(table, kinds))
    mrr = found.where("metric = 'mrr' AND month_start_date = '2024-02-01'")
    assert rows(mrr.where("grouping = 'category'"), "creator_category", "value", "prev_value", "change", "share_pct", "driver_rank") == [
        ("music", 30, 10, 20, 133.33, 1), (None, 0, 5, -5, -33.33, 2)]
    assert mrr.select("grouping").distinct().count() == 7
    assert {float(r[1]) for r in mrr.groupBy("grouping").agg(F.sum("change")).collect()} == {15}
    # March has no row in the table, so April is compared with nothing.
    assert rows(found.where("metric = 'mrr' AND grouping = 'plan'"), "month_start_date", "value", "prev_value") == [
        (date(2024, 1, 1), 15, 0), (date(2024, 2, 1), 30, 15), (date(2024, 4, 1), 1, 0)]
    assert rows(found.where("metric = 'revenue'"), "share_pct") == [(None,)] * found.where("metric = 'revenue'").count()


def test_patrons_with_and_without_activity(spark):
    raw = worked_case(spark)
    patrons = raw.patrons.union(frame(spark, "patrons", [{"patron_id": "pa_9"}]))
    got = rows(audience.patron_summary(patrons, raw.pledges.union(raw.pledges), raw.transactions, raw.events.union(raw.events), "2024-06-01 00:00:00"))
    assert got == [
        ("pa_1", 1, 1, 10, 20, 10, ts("2024-02-03 09:00:00"), 1, 2, ts("2024-04-06 10:00:00")),
        ("pa_2", 1, 0, 0, 40, 0, ts("2024-02-16 09:00:00"), 0, 1, ts("2024-02-06 10:00:00")),
        ("pa_3", 1, 1, 5, 5, 0, ts("2024-03-02 09:00:00"), 0, 0, None),
        ("pa_9", 0, 0, 0, 0, 0, None, 0, 0, None),
    ]


def test_shared_audiences_equal_pairwise_counts(spark):
    fans = {"a": {1, 2, 3, 4}, "b": {1, 2}, "c": {3, 4}, "d": {9}, "e": {1, 2, 3, 4}}
    pledges = frame(spark, "pledges", [{"pledge_id": f"{c}{p}", "creator_id": c, "patron_id": str(p)} for c, ps in fans.items() for p in ps]
                    + [{"pledge_id": "n1", "creator_id": "d", "patron_id": None}, {"pledge_id": "n2", "creator_id": "a", "patron_id": None}])
    want = []
    for a, x in fans.items():
        near = {b: len(x & y) / len(x | y) for b, y in fans.items() if b != a and x & y}
        want += [(a, b, len(x), len(fans[b]), len(x & fans[b]), round(100 * len(x & fans[b]) / len(x), 2), round(100 * s, 2),
                  1 + sum(o > s for o in near.values())) for b, s in near.items()]
    assert rows(audience.creator_audience_overlap(pledges.union(pledges))) == sorted(want, key=str)


def test_a_failed_release_leaves_the_last_one_current(spark, tmp_path, monkeypatch):
    root, raw = str(tmp_path), worked_case(spark)
    monkeypatch.setattr(build, "RELEASED", {n: build.RELEASED[n] for n in ("kpi_summary", "platform_total_mrr")})
    assert build.publish_release(spark, raw, root, AS_OF) == 1
    first = rows(stored.read_release(spark, root)["kpi_summary"])

    def broken(_):
        raise ValueError("made up for the test")

    with monkeypatch.context() as m:
        m.setitem(build.RELEASED, "kpi_summary", broken)
        with pytest.raises(ValueError):
            build.publish_release(spark, early(raw), root, AS_OF)
    assert stored.current_release(spark, root) == 1 and rows(stored.read_release(spark, root)["kpi_summary"]) == first
    assert build.publish_release(spark, early(raw), root, AS_OF) == 2
    tables = stored.read_release(spark, root)
    assert set(tables) == {"creator_monthly_performance", "creator_departures", "kpi_summary", "platform_total_mrr"}
    assert rows(tables["kpi_summary"]) != first == rows(stored.read_release(spark, root, 1)["kpi_summary"])


def early(raw):
    return raw.__class__(raw.creators, raw.patrons, raw.tiers, raw.pledges, raw.transactions.where("transaction_at < '2024-02-10'"),
                         raw.posts, raw.events)


def test_merging_leaves_files_alone_that_no_new_row_falls_into(spark, tmp_path):
    root, cols, start = str(tmp_path / "t"), ["creator_id", "day"], datetime(2024, 1, 1)
    table = spark.createDataFrame([(f"cr_{c:02d}", start + timedelta(d), c * d) for c in range(32) for d in range(64)],
                                  "creator_id string, day timestamp_ntz, n int")
    clustered.write_clustered(table, cols, root, 128)

    def pieces():
        return {r[0] for r in stored.read_version(spark, root).select(clustered.PIECE).distinct().collect()}

    old = pieces()
    assert len(old) >= 12
    inside = spark.createDataFrame([("cr_03", start + timedelta(5), 1), (None, None, 2)], table.schema)
    later = spark.createDataFrame([(f"cr_{c:02d}", start + timedelta(100 + d), 0) for c in range(32) for d in range(8)], table.schema)
    clustered.append(inside.union(later), root, F.col("day").cast("date"))
    assert len(pieces()) == len(old) + 10
    assert clustered.merge_appended(spark, cols, root, 128) >= 11
    new = pieces()
    assert len(new) <= len(old) + 4 and len(old & new) >= len(old) - 3
    everything = table.union(inside).union(later)
    assert Counter(clustered.read_clustered(spark, root).collect()) == Counter(everything.collect())
    assert clustered.merge_appended(spark, cols, root, 128) == 0 and pieces() == new
