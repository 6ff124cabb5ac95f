"""Calendar tables built from a date range."""

from __future__ import annotations

from datetime import date

from patronflow.operators.calendar import date_dimension, fact_span, time_spine


def _span(spark, first, last):
    return spark.createDataFrame([(first, last)], "first date, last date")


def test_facts_outside_the_usual_years_extend_the_calendar(spark):
    facts = spark.createDataFrame([(date(2019, 12, 30),), (None,)], "at date"), spark.createDataFrame(
        [(date(2031, 1, 2),)], "at date"), spark.createDataFrame([], "at date")
    span = fact_span(*[(f, "at") for f in facts])
    dim, spine = date_dimension(span), time_spine(span)
    assert dim.count() == spine.count() == 4018 + 4
    assert dim.agg({"full_date": "min"}).first()[0] == date(2019, 12, 30)
    assert dim.where("full_date = '2019-12-30'").first()["week_of_year"] == 1


def test_date_dimension(spark):
    dim = date_dimension(_span(spark, None, None))
    assert dim.count() == 4018
    assert len(dim.columns) == 15
    row = dim.where("full_date = '2024-02-29'").first()
    assert row["date_key"] == 20240229
    assert row["day_of_week"] == 5 and row["day_name"] == "Thursday"
    assert row["is_month_end"] and not row["is_weekend"]
    assert row["month_start_date"] == date(2024, 2, 1) and row["quarter"] == 1


def test_time_spine_end_is_exclusive(spark):
    spine = time_spine(_span(spark, date(2024, 1, 5), None), "2024-01-01", "2024-02-01")
    days = [r[0] for r in spine.orderBy("date_day").collect()]
    assert days[0] == date(2024, 1, 1) and days[-1] == date(2024, 1, 31) and len(days) == 31


def test_cluster_settings_scale_with_input():
    from patronflow.session import cluster_settings

    small = cluster_settings(10 * 1024**3)
    big = cluster_settings(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_grid_pairs_creators_with_observed_months_only(spark):
    from datetime import datetime

    from patronflow.operators.calendar import creator_month_grid

    creators = spark.createDataFrame(
        [("cr_1", datetime(2024, 1, 20)), ("cr_2", datetime(2024, 2, 1)), ("cr_3", None)],
        "creator_id string, first_pledge_received_at timestamp_ntz")
    months = spark.createDataFrame([(date(2024, 1, 1),), (date(2024, 3, 1),), (date(9999, 12, 1),), (None,)],
                                   "month_start_date date")
    got = sorted((r["creator_id"], r["month_start_date"]) for r in creator_month_grid(creators, months).collect())
    assert got == [("cr_1", date(2024, 1, 1)), ("cr_1", date(2024, 3, 1)), ("cr_1", date(9999, 12, 1)),
                   ("cr_2", date(2024, 3, 1)), ("cr_2", date(9999, 12, 1))]
