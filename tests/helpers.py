"""Shared helpers: DuckDB views over a data folder and result comparison."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """The DataFrame holds the same rows (as a multiset) as the SQL result."""
    cols, got = rows_of(df)
    ecols, want = sql_rows(con, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in ecols], (cols, ecols)
    assert len(got) == len(want), (len(got), len(want))
    # Rounding can reorder floats that differ in the last bits, so sort on a
    # rounded key before pairing rows.
    def k(r):
        return _key(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    for g, w in zip(sorted(got, key=k), sorted(want, key=k)):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, w)), (g, w)
