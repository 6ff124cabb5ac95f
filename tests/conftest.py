"""Shared fixtures: one local Spark session and the folders of sample tables."""

from __future__ import annotations

import decimal
import os
import tempfile

import duckdb
import pytest

from patronflow.session import build_session
from patronflow.sources.schemas import TABLES


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="patronflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="patronflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no copy of the tables with odd rows in TEST_DATA_DIR")
    return folder


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], [tuple(r) for r in res.fetchall()]


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str):
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols
    got = sorted(map(repr, rows_of(df)))
    want = sorted(map(repr, [tuple(norm(x) for x in r) for r in expected]))
    assert got == want
