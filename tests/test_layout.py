"""Sinks and layouts: round trips and the layout they leave on storage."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fixtures import frame, money, ts
from patronflow.sources import conform, readers, writers
from patronflow.sources.readers import read_table


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_csv_export_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up rows with commas, quotes, line breaks, Unicode, empty text and NULLs.
    rows = [
        {"transaction_id": "tx_1", "pledge_id": "pl_1", "patron_id": "pa_1", "creator_id": "cr_1",
         "transaction_type": "pledge_payment", "transaction_status": "failed", "gross_amount_usd": money("12.30"),
         "failure_reason": 'card "declined", code 51\nretry later — café 東京', "payment_method": "",
         "transaction_at": datetime(2024, 2, 1, 9, 0, 0, 123456), "_loaded_at": ts("2024-02-01 10:00:00")},
        {"transaction_id": "tx_2", "pledge_id": "pl_1", "patron_id": "pa_1", "creator_id": "cr_1",
         "transaction_type": "pledge_payment", "transaction_status": "succeeded", "gross_amount_usd": money(10),
         "transaction_at": ts("2024-03-01 09:00:00"), "_loaded_at": None},
    ]
    df = frame(spark, "pledge_transactions", rows)
    path = str(tmp_path / "csv")
    (df.coalesce(1).write.option("header", True).option("escape", '"')
       .option("nullValue", "").option("emptyValue", '""')
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path))
    back = readers.load_seed_csv(spark, path, "pledge_transactions")
    assert back.schema == df.schema
    assert multiset(back) == multiset(df)


@pytest.mark.parametrize("split_bytes", [37, 64, 1000])
def test_one_csv_file_is_read_by_many_tasks(spark, tmp_path, split_bytes):
    # Made-up names with quotes, commas and line breaks, some longer than what a task reads.
    names = ['plain', 'a "b", c', 'x\n"y"\n\n,z', '', None, ',"', 'line\n' * 30, 'cr\r\nlf', '"']
    rows = [{"patron_id": f"pa_{i}", "patron_name": names[i % len(names)], "status": names[i // 3 % len(names)],
             "created_at": ts("2024-01-01 00:00:00")} for i in range(60)]
    df = frame(spark, "patrons", rows)
    path = str(tmp_path / "csv")
    (df.coalesce(1).write.option("header", True).option("escape", '"').option("nullValue", "").option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path))
    back = readers.load_seed_csv(spark, path, "patrons", split_bytes)
    assert back.rdd.getNumPartitions() > 3
    assert multiset(back) == multiset(df)


def test_csv_with_a_quote_never_closed_fails(spark, tmp_path):
    path = tmp_path / "open.csv"
    # A made-up export that was cut off within a quoted name.
    path.write_text(",".join(readers.schemas.export_schema("patrons").names) + '\npa_1,"Ann\npa_2,Bo,,,,,,\n')
    with pytest.raises(ValueError, match="never closed"):
        readers.load_seed_csv(spark, str(path), "patrons").collect()


def test_csv_unparsable_field_fails(spark, tmp_path):
    path = tmp_path / "bad.csv"
    # A made-up export whose amount is not a number.
    path.write_text("creator_id,creator_name,created_at\ncr_1,A,not-a-time\n")
    with pytest.raises(Exception):
        readers.load_seed_csv(spark, str(path), "creators").collect()


def test_conform_adds_defaults_stamps_and_quarantines(spark):
    df = spark.createDataFrame(
        [("cr_1", "A", ts("2024-01-01 00:00:00")), ("cr_2", None, ts("2024-01-01 00:00:00"))],
        "creator_id string, creator_name string, created_at timestamp_ntz",
    )
    parts = conform.conform_raw(df, "creators", "2025-03-01 00:00:00")
    loaded = parts.loaded.collect()
    assert [r["creator_id"] for r in loaded] == ["cr_1"]
    assert loaded[0]["plan_type"] == "pro" and loaded[0]["currency_code"] == "USD" and loaded[0]["is_nsfw"] is False
    assert loaded[0]["_loaded_at"] == ts("2025-03-01 00:00:00")
    assert [r["creator_id"] for r in parts.rejected.collect()] == ["cr_2"]


def test_month_partitions_prune_and_round_trip(spark, small, tmp_path):
    tx = read_table(spark, small, "pledge_transactions")
    path = writers.write_month_partitioned(tx, "transaction_at", str(tmp_path / "tx"))
    back = spark.read.parquet(path)
    assert multiset(back.drop("month")) == multiset(tx)
    q = back.where(F.col("month") == "2024-02-01")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    assert q.count() == tx.where(F.trunc(F.to_date("transaction_at"), "month") == "2024-02-01").count()


def test_zorder_rewrite_keeps_rows_and_narrows_files(spark, small, tmp_path):
    tx = read_table(spark, small, "pledge_transactions")
    path = writers.write_zordered(tx, ["creator_id", "transaction_at"], str(tmp_path / "z"), n_files=8)
    back = spark.read.schema(tx.schema).parquet(path)
    assert multiset(back) == multiset(tx)
    per_file = back.groupBy(F.input_file_name().alias("f")).agg(
        F.min("transaction_at").alias("lo"), F.max("transaction_at").alias("hi")
    ).collect()
    assert len(per_file) >= 4
    full = tx.agg(F.min("transaction_at"), F.max("transaction_at")).first()
    span = (full[1] - full[0]).total_seconds()
    narrow = sum(1 for r in per_file if (r["hi"] - r["lo"]).total_seconds() < 0.8 * span)
    assert narrow >= len(per_file) // 2


def test_compaction_caps_rows_per_file(spark, small, tmp_path):
    ev = read_table(spark, small, "engagement_events")
    src, dst = str(tmp_path / "small"), str(tmp_path / "big")
    ev.repartition(20).write.parquet(src)
    writers.compact_files(spark, src, dst, rows_per_file=1000)
    back = spark.read.parquet(dst)
    assert multiset(back) == multiset(ev)
    sizes = [r["n"] for r in back.groupBy(F.input_file_name()).agg(F.count("*").alias("n")).collect()]
    assert max(sizes) <= 1000
    assert len(sizes) <= -(-sum(sizes) // 1000) + 1 and min(sizes) > 500


def test_compaction_into_many_files_takes_few_tasks(spark, tmp_path):
    src, dst = str(tmp_path / "small"), str(tmp_path / "big")
    spark.range(4500).repartition(9).write.parquet(src)
    writers.compact_files(spark, src, dst, rows_per_file=10)
    back = spark.read.parquet(dst)
    assert sorted(r["id"] for r in back.collect()) == list(range(4500))
    files = back.groupBy(F.input_file_name().alias("f")).agg(F.count("*").alias("n")).collect()
    sizes = {}
    for r in files:
        sizes.setdefault(r["f"].rsplit("/", 1)[1].split("-")[1], []).append(r["n"])  # by task
    assert len(sizes) <= 200 and max(r["n"] for r in files) == 10
    assert all(sorted(held)[1:] == [10] * (len(held) - 1) for held in sizes.values())


def test_zorder_ranges_are_narrow_for_ids_that_share_a_long_prefix(spark, tmp_path):
    rows = [(f"creator_{i % 64:06d}", i // 64) for i in range(64 * 64)]
    df = spark.createDataFrame(rows, "creator_id string, day int")
    path = writers.write_zordered(df, ["creator_id", "day"], str(tmp_path / "z"), n_files=16)
    files = (
        spark.read.parquet(path).groupBy(F.input_file_name())
        .agg(F.countDistinct("creator_id").alias("ids"), F.countDistinct("day").alias("days")).collect()
    )
    assert len(files) >= 12
    assert sum(r["ids"] for r in files) / len(files) <= 32
    assert sum(r["days"] for r in files) / len(files) <= 32
