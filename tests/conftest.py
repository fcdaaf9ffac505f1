"""Shared fixtures: a local Spark session and the folder of sample tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from daybook.session import build_session
from daybook.tables import INPUT_TABLES, table_path


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session("local[4]", 8, checkpoint_dir=str(tmp_path_factory.mktemp("shared")))


@pytest.fixture(scope="session")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(folder):
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql):
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql):
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
