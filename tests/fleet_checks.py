"""The test tables and exact comparison with reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("assets", "sensor_readings", "maintenance_logs")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duckdb_over(directory: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the three tables as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{directory}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float) and value != value:
        return ("nan",)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


def assert_same_rows(df, con, sql: str) -> None:
    """The Spark result equals the DuckDB reference, exactly, ignoring order."""
    got = rows_of(df.collect())
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = rows_of(cur.fetchall())
    assert df.columns == want_cols, (df.columns, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, bad[:5]


def assert_close_rows(df, con, sql: str) -> None:
    """As :func:`assert_same_rows`, but doubles may differ in their last digits."""
    got, cur = rows_of(df.collect()), con.execute(sql)
    assert df.columns == [d[0] for d in cur.description]
    want = rows_of(cur.fetchall())
    close = lambda a, b: a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not all(map(close, g, w))]
    assert not bad, bad[:5]
