"""Stored tables: every write is a step of its own, and earlier versions stay readable."""

from __future__ import annotations

from datetime import date

import pytest

from patronflow.sources import stored

JAN, FEB, MAR = (date(2024, m, 1) for m in (1, 2, 3))
SCHEMA = "month date, n int"


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_months_are_replaced_and_kept(spark, tmp_path):
    root = str(tmp_path / "t")
    first = [(JAN, 1), (FEB, 2), (FEB, 3)]
    assert stored.write_version(spark.createDataFrame(first, SCHEMA), root, "month") == 1
    update = spark.createDataFrame([(MAR, 4)], SCHEMA)
    assert stored.write_version(update, root, "month", replace=[FEB, MAR]) == 2
    assert rows(stored.read_version(spark, root)) == [(JAN, 1), (MAR, 4)]  # February ends empty
    assert rows(stored.read_version(spark, root, 1)) == first
    stored.write_version(update.limit(0), root, "month", replace=[JAN, MAR])
    assert rows(stored.read_version(spark, root)) == [] and stored.read_version(spark, root).columns == ["month", "n"]
    stored.write_version(spark.createDataFrame([(None, 9), (JAN, 8)], SCHEMA), root, "month")
    assert stored.read_version(spark, root).count() == 2


def test_a_stop_before_the_marker_changes_nothing(spark, tmp_path, monkeypatch):
    root, df = str(tmp_path / "t"), spark.createDataFrame([(JAN, 1)], SCHEMA)
    with pytest.raises(FileNotFoundError):
        stored.read_version(spark, root)
    stored.write_version(df, root)
    reading = stored.read_version(spark, root)

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(stored, "_mark", stop)
        with pytest.raises(KeyboardInterrupt):
            stored.write_version(df.union(df), root)
    assert rows(stored.read_version(spark, root)) == [(JAN, 1)]
    assert stored.write_version(df.union(df), root) == 2
    assert rows(reading) == [(JAN, 1)] and len(rows(stored.read_version(spark, root))) == 2


def test_tables_of_a_release_change_together(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "releases")
    one, two = (spark.createDataFrame([(JAN, n)], SCHEMA) for n in (1, 2))
    assert stored.current_release(spark, root) == 0
    assert stored.publish(spark, root, {"a": one, "b": one}) == 1

    def fail(df, path, *_):
        if path.endswith("b"):
            raise OSError("disk full")
        return stored_write(df, path)

    stored_write = stored.write_version
    with monkeypatch.context() as m:
        m.setattr(stored, "write_version", fail)
        with pytest.raises(OSError):
            stored.publish(spark, root, {"a": two, "b": two})
    assert {n: rows(df) for n, df in stored.read_release(spark, root).items()} == {"a": [(JAN, 1)], "b": [(JAN, 1)]}
    assert stored.publish(spark, root, {"a": two, "b": two}) == 2
    assert {n: rows(df) for n, df in stored.read_release(spark, root).items()} == {"a": [(JAN, 2)], "b": [(JAN, 2)]}
    assert rows(stored.read_release(spark, root, 1)["a"]) == [(JAN, 1)]
