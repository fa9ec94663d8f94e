"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from hublake.session import build_session

TABLES = ["shipment_landing", "landing_files", "shipment_fact", "carrier_dim",
          "warehouse_dim", "carrier_changes", "warehouse_changes", "load_ledger", "dq_runs",
          "shipment_quarantine", "landing_csv"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", 8, app_name="hublake-tests",
        extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="hublake-test-catalog-")})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hublake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return scale_folder("sf0.01")


@pytest.fixture(scope="session")
def small():
    return scale_folder("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return scale_folder("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()),
                  key=_key)


def rows_of_duck(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()), key=_key)


def assert_same_rows(df, con, sql, columns=None):
    columns = columns or df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(con, sql, columns)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = sorted(gs - ws, key=_key)[:5]
        only_want = sorted(ws - gs, key=_key)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; "
            f"only in Spark: {only_got}; only in SQL: {only_want}")
