"""Streams and arrival batches on small made-up inputs: restarts, replays and status updates."""

from __future__ import annotations

import time
from collections import Counter

from fixtures import frame, money, ts
from patronflow.operators.versions import current_transactions
from patronflow.streaming import engagement, incremental, transactions


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def add_file(df, folder: str, name: str) -> None:
    time.sleep(1.1)
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def event(i, patron, creator, kind, at, loaded):
    return {"event_id": f"ev_{i}", "patron_id": patron, "creator_id": creator, "event_type": kind,
            "event_at": ts(at), "_loaded_at": ts(loaded) if loaded else None}


def payment(i, pledge, status, at, loaded, amount=10):
    return {"transaction_id": f"tx_{i}", "pledge_id": pledge, "patron_id": "pa_1", "creator_id": "cr_a",
            "transaction_type": "pledge_payment", "transaction_status": status, "gross_amount_usd": money(amount),
            "transaction_at": ts(at), "_loaded_at": ts(loaded)}


def test_streams_write_one_file_a_day_whatever_the_number_of_tasks(spark, tmp_path):
    source, ckpt, sink = (str(tmp_path / n) for n in ("src", "ckpt", "sink"))
    days = [f"2024-02-{1 + i % 3:02d} 10:00:00" for i in range(60)]
    add_file(frame(spark, "pledge_transactions", [payment(i, "pl_1", "succeeded", d, d) for i, d in enumerate(days)]), source, "a")
    events = frame(spark, "engagement_events", [event(i, "pa_1", "cr_a", "view", d, d) for i, d in enumerate(days)])
    merged = "spark.sql.adaptive.coalescePartitions.enabled"  # as if the rows filled every task
    spark.conf.set(merged, "false")
    try:
        transactions.start_transaction_stream(spark, source, ckpt, sink, emit_alerts=False).awaitTermination()
        assert engagement.unseen_events(spark, events, 0, f"{sink}/seen").count() == 60
    finally:
        spark.conf.unset(merged)
    for folder in ("versions", "seen"):
        assert len(spark.read.parquet(f"{sink}/{folder}").inputFiles()) == 3


def test_transaction_stream_applies_status_updates_and_alerts_once(spark, tmp_path):
    hour = [payment(i, f"pl_{i}", "failed" if i < 5 else "succeeded", f"2024-02-12 10:{i:02d}:00",
                    "2024-02-12 11:00:00") for i in range(25)]
    first = hour + [payment(100, "pl_x", "pending", "2024-02-13 09:00:00", "2024-02-13 09:05:00", 30)]
    second = [
        payment(100, "pl_x", "succeeded", "2024-02-13 09:00:00", "2024-02-14 09:05:00", 30),
        payment(26, "pl_26", "succeeded", "2024-02-12 10:59:00", "2024-02-14 10:00:00"),
    ]
    source, ckpt, sink = (str(tmp_path / n) for n in ("src", "ckpt", "sink"))
    add_file(frame(spark, "pledge_transactions", first), source, "a")
    transactions.start_transaction_stream(spark, source, ckpt, sink).awaitTermination()
    compacted = str(tmp_path / "compacted")
    transactions.compact_transactions(spark, sink, compacted)
    add_file(frame(spark, "pledge_transactions", second), source, "b")
    transactions.start_transaction_stream(spark, source, ckpt, sink).awaitTermination()

    revenue = {(r["creator_id"], str(r["day"])): (r["gross_revenue_usd"], r["successful_payments"])
               for r in transactions.revenue_stream_result(spark, sink).collect()}
    assert revenue[("cr_a", "2024-02-13")] == (money(30), 1)
    assert revenue[("cr_a", "2024-02-12")] == (money(210), 21)

    with_snapshot = {(r["creator_id"], str(r["day"])): (r["gross_revenue_usd"], r["successful_payments"])
                     for r in transactions.revenue_stream_result(spark, sink, compacted).collect()}
    assert with_snapshot == revenue
    final = transactions.decline_alerts_result(spark, sink).collect()
    assert [(r["attempts"], r["failed"], str(r["decline_rate_pct"])) for r in final] == [(26, 5, "19.23")]
    emitted = transactions.emitted_alerts(spark, sink).collect()
    assert [str(r["hour_start"]) for r in emitted] == ["2024-02-12 10:00:00"]


def test_a_payment_that_moves_to_another_day_raises_no_alert_where_it_was(spark, tmp_path):
    hour = [payment(i, f"pl_{i}", "failed" if i < 4 else "succeeded", f"2024-02-12 10:{i:02d}:00", "2024-02-12 11:00:00")
            for i in range(24)]  # of 23 payments that stay, 3 failed: 13%; with the one that moves away, 4 of 24: 17%
    retried = payment(0, "pl_0", "succeeded", "2024-02-13 08:00:00", "2024-02-13 09:00:00")
    late = payment(50, "pl_50", "succeeded", "2024-02-12 10:59:00", "2024-02-14 09:00:00")
    source, ckpt, sink = (str(tmp_path / n) for n in ("src", "ckpt", "sink"))
    for name, rows in (("a", hour[:15]), ("b", [retried]), ("c", [*hour[15:], late])):
        add_file(frame(spark, "pledge_transactions", rows), source, name)
        transactions.start_transaction_stream(spark, source, ckpt, sink).awaitTermination()
    assert transactions.decline_alerts_result(spark, sink).count() == 0
    assert transactions.emitted_alerts(spark, sink).count() == 0


def test_incremental_upsert_survives_stop_and_replay(spark, tmp_path):
    batches_rows = [
        [payment(1, "pl_1", "pending", "2024-03-01 09:00:00", "2024-03-01 09:01:00"),
         payment(2, "pl_2", "failed", "2024-03-01 09:00:00", "2024-03-01 09:01:00")],
        [payment(1, "pl_1", "succeeded", "2024-03-01 09:00:00", "2024-03-02 09:01:00"),
         payment(3, "pl_3", "succeeded", "2024-04-01 09:00:00", "2024-03-02 09:01:00")],
        [payment(1, "pl_1", "refunded", "2024-03-01 09:00:00", "2024-03-02 09:01:00"),
         payment(2, "pl_2", "failed", "2024-03-01 09:00:00", "2024-03-01 09:01:00")],
    ]
    batches = []
    for i, rows in enumerate(batches_rows):
        path = str(tmp_path / f"batch_{i}")
        frame(spark, "pledge_transactions", rows).write.parquet(path)
        batches.append((f"b{i}", path))
    table, progress = str(tmp_path / "current"), str(tmp_path / "progress")
    assert incremental.upsert_batches(spark, batches, table, progress, max_passes=1) == 1
    assert incremental.upsert_batches(spark, batches, table, progress) == 2
    assert incremental.upsert_batches(spark, batches, table, progress) == 0
    expected = current_transactions(frame(spark, "pledge_transactions", [r for b in batches_rows for r in b]))
    got = incremental.read_current(spark, table, progress)
    assert multiset(got) == multiset(expected)
    assert {r["transaction_id"]: r["transaction_status"] for r in got.collect()}["tx_1"] == "succeeded"


def test_no_event_is_lost_for_its_load_time_and_late_copies_count_once(spark, tmp_path):
    files = [
        [event(1, "pa_1", "cr_a", "view", "2024-01-05 10:00:00", "2031-01-01 00:00:00")],  # a bad stamp, far ahead
        [event(2, "pa_1", "cr_a", "view", "2024-01-06 10:00:00", "2024-01-06 11:00:00"),
         event(3, "pa_2", "cr_a", "view", "2023-06-06 10:00:00", "2023-06-06 11:00:00")],
        [event(1, "pa_1", "cr_a", "view", "2024-01-05 10:00:00", "2031-01-01 00:00:00")],
    ]
    source, ckpt, sink = (str(tmp_path / n) for n in ("src", "ckpt", "sink"))
    for i, rows in enumerate(files):
        add_file(frame(spark, "engagement_events", rows), source, f"part{i}")
        engagement.start_engagement_stream(spark, source, ckpt, sink).awaitTermination()
    got = {str(r["month_start_date"]): r["total_views"] for r in engagement.engagement_stream_result(spark, sink).collect()}
    assert got == {"2024-01-01": 2, "2023-06-01": 1}


def test_upsert_keeps_one_row_when_a_payment_changes_month_and_survives_a_stop(spark, tmp_path):
    batches = []
    for name, row in (
        ("a", payment(1, "pl_1", "pending", "2024-01-31 23:00:00", "2024-01-31 23:30:00")),
        ("b", payment(1, "pl_1", "succeeded", "2024-02-01 00:10:00", "2024-02-01 01:00:00")),
    ):
        path = str(tmp_path / name)
        frame(spark, "pledge_transactions", [row]).write.parquet(path)
        batches.append((name, path))
    table, progress = str(tmp_path / "current"), str(tmp_path / "progress")
    assert incremental.upsert_batches(spark, batches, table, progress, max_passes=1) == 1
    # A stop after the months were written and before the marker: the unmarked version is not read.
    frame(spark, "pledge_transactions", []).write.parquet(f"{table}/version=2/month=2024-01-01")
    assert [r["transaction_status"] for r in incremental.read_current(spark, table, progress).collect()] == ["pending"]
    assert incremental.upsert_batches(spark, batches, table, progress) == 1
    got = incremental.read_current(spark, table, progress).collect()
    assert [(r["transaction_id"], r["transaction_status"]) for r in got] == [("tx_1", "succeeded")]
