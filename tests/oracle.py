"""Run reference SQL in DuckDB over the Parquet tables and compare with Spark results."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [c[0] for c in cur.description], cur.fetchall()


def _plain(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.4g}"))
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    if v is None:
        return ("none",)
    return ("v", v)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def same_rows(spark_rows, duck, rel=1e-9):
    """Compare two bags of rows, floats within a relative tolerance."""
    left = sorted((tuple(_plain(x) for x in r) for r in spark_rows), key=lambda r: repr(_coarse(r)))
    right = sorted((tuple(_plain(x) for x in r) for r in duck), key=lambda r: repr(_coarse(r)))
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        if not _close(a, b, rel):
            return False, f"first difference: {a} != {b}"
    return True, ""


def assert_matches_sql(df, sql: str, data_dir: str, rel=1e-9):
    cols, rows = duck_rows(sql, data_dir)
    assert df.columns == cols, (df.columns, cols)
    ok, why = same_rows(df.collect(), rows, rel)
    assert ok, why
