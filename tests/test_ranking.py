"""Distributed ranking helpers against single-window brute force."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from patronflow.operators.ranking import global_row_number, ntile_of, top_k_per_group


def test_global_row_number_matches_window(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id")).repartition(7)
    got = {r["id"]: r["pos"] for r in global_row_number(df, [F.col("v").desc(), F.col("id")], "pos").collect()}
    want = {r["id"]: r["pos"] for r in df.select("id", F.row_number().over(Window.orderBy(F.col("v").desc(), "id")).alias("pos")).collect()}
    assert got == want


def test_ntile_matches_builtin(spark):
    for n in (1, 7, 10, 23, 101):
        df = spark.range(1, n + 1).withColumnRenamed("id", "pos")
        got = [r[0] for r in df.orderBy("pos").select(ntile_of(F.col("pos"), F.lit(n), 10)).collect()]
        want = [r[0] for r in df.select(F.ntile(10).over(Window.orderBy("pos"))).collect()]
        assert got == want


def test_top_k_per_group_matches_window(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 31 % 97).alias("v"), "id")
    order = [F.col("v").desc(), F.col("id")]
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], order, 5, salt_on="id").select("g", "id", "rank").collect())
    w = Window.partitionBy("g").orderBy(*order)
    want = sorted(tuple(r) for r in df.withColumn("rank", F.row_number().over(w)).where("rank <= 5").select("g", "id", "rank").collect())
    assert got == want
