"""Calendars, month axes and the creator-by-month grid."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronflow.functions.dates import month_start
from patronflow.functions.keys import surrogate_key


def observed_months(transactions: DataFrame) -> DataFrame:
    """Distinct months (first day, as date) with any transaction of any type or status.

    This is the month axis of the performance table: months without a
    transaction are absent even when pledges, posts or events fall in them.
    The distinct is partially aggregated per task, so the shuffle carries at
    most one row per month per task.
    """
    return transactions.select(month_start("transaction_at").alias("month_start_date")).distinct()


def creator_month_grid(creators: DataFrame, months: DataFrame, attributes: tuple[str, ...] = ()) -> DataFrame:
    """Every creator with every observed month from the month of its first received pledge on.

    Creators with no first received pledge have no rows; status is ignored.
    The observed months, at most twelve a year, are gathered into one array
    that every creator is paired with, less those before its first; a stray
    date far ahead adds one month, not all that lie between.
    """
    observed = months.agg(F.sort_array(F.collect_set("month_start_date"))).scalar()
    first = month_start("first_pledge_received_at")
    grid = (
        creators.where(first.isNotNull())
        .select("creator_id", *attributes, first.alias("_first"), F.explode(observed).alias("month_start_date"))
        .where(F.col("month_start_date") >= F.col("_first"))
    )
    return grid.select(
        "creator_id",
        "month_start_date",
        surrogate_key("creator_id", "month_start_date").alias("creator_month_key"),
        *attributes,
    )


def fact_span(*facts: tuple[DataFrame, str]) -> DataFrame:
    """One row with the ``first`` and ``last`` date over the given tables' time columns; NULL without any."""
    ends = [df.agg(F.to_date(F.min(c)).alias("first"), F.to_date(F.max(c)).alias("last")) for df, c in facts]
    return reduce(DataFrame.union, ends).agg(F.min("first").alias("first"), F.max("last").alias("last"))


def date_dimension(span: DataFrame, start: str = "2020-01-01", end: str = "2030-12-31") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, or as far as ``span`` reaches, with calendar attributes."""
    days = _days(span, start, end, "d")
    d = F.col("d")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (F.dayofmonth(d) == 1).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
    )


def time_spine(span: DataFrame, start: str = "2020-01-01", end: str = "2030-12-31") -> DataFrame:
    """A daily ``date_day`` from ``start`` up to, not including, ``end``; earlier and later dates of ``span`` extend it."""
    return _days(span, start, F.date_sub(F.lit(end).cast("date"), 1), "date_day")


def _days(span: DataFrame, start: str, end: str | Column, name: str) -> DataFrame:
    last = F.lit(end).cast("date")
    return span.select(F.explode(F.sequence(
        F.least(F.lit(start).cast("date"), "first"), F.greatest(last, "last"), F.expr("INTERVAL 1 DAY"))).alias(name))
