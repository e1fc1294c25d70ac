"""Shared fixtures: a local Spark session, the test table folders, and result comparison helpers."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

from thermogrid.session import build_session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = data_root / "odd"
    return str(odd if odd.exists() else data_root.parent / "odd")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("thermogrid-tests", master="local[*]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of `data_dir` as a view under its name."""
    con = duckdb.connect()
    for f in sorted(Path(data_dir).glob("*.parquet")):
        con.sql(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, Row):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else round(v, max(digits - 6, 0))
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, bool):
        return int(v)
    return v


def _key(t):
    return tuple((x is None, repr(x)) for x in t)


def normalized(rows, digits: int = 6) -> list:
    """Rows as sorted tuples of plain values (floats rounded), so two engines' outputs compare as multisets."""
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=_key)


def assert_same_rows(df, expected_rows, columns=None, digits: int = 6):
    cols = columns or df.columns
    got = normalized(df.select(*cols).collect(), digits)
    exp = normalized(expected_rows, digits)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    diff = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not diff, f"first differences: {diff[:3]}"


def assert_matches_sql(df, data_dir: str, sql: str, digits: int = 6):
    rel = duck(data_dir).sql(sql)
    assert_same_rows(df, rel.fetchall(), columns=rel.columns, digits=digits)
