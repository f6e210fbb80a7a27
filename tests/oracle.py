"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("l", tuple(_norm(x) for x in v.values()))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _sort_key(row):
    return tuple((x is None, repr(x[0]), str(x[1]) if x[0] != "f" else f"{x[1]:.6e}") for x in row)


def _close(a, b, rel: float) -> bool:
    if a[0] == "f" and b[0] == "f":
        if a[1] is None or b[1] is None:
            return a[1] is b[1]
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-12)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def rows(values) -> list[tuple]:
    return [tuple(_norm(x) if x is not None else None for x in r) for r in values]


def same_rows(got, expected, rel: float = 1e-9, ordered: bool = False) -> bool:
    """Multiset (or, with ``ordered``, sequence) equality with float tolerance."""
    g, e = rows(got), rows(expected)
    if len(g) != len(e):
        return False
    if not ordered:
        def key(r):
            return tuple((x is None, "" if x is None else _sort_key([x])) for x in r)
        g, e = sorted(g, key=key), sorted(e, key=key)
    return all(len(x) == len(y) and all(
        (p is None and q is None) or (p is not None and q is not None and _close(p, q, rel))
        for p, q in zip(x, y)) for x, y in zip(g, e))


def check(df, con, sql: str, ordered: bool = False, rel: float = 1e-9) -> None:
    got = [tuple(r) for r in df.collect()]
    expected = con.execute(sql).fetchall()
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    assert same_rows(got, expected, rel=rel, ordered=ordered)
