"""Comparing results: the test tables, a DuckDB reference engine and row multisets."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["shop_orders", "order_lines", "payment_records", "reviews", "buyers", "merchants",
          "products", "category_names", "geo_points"]


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else repr(x)) for x in row)


def rows_equal(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two row multisets; floats within a relative tolerance."""
    if len(actual) != len(expected):
        return False, f"row count {len(actual)} != {len(expected)}"
    a = sorted((tuple(_norm_loose(x) for x in r) for r in actual), key=_key)
    e = sorted((tuple(_norm_loose(x) for x in r) for r in expected), key=_key)
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_):
            return False, f"width {len(ra)} != {len(re_)}"
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False, f"{ra} != {re_}"
            elif x != y:
                return False, f"{ra} != {re_}"
    return True, ""


def _norm_loose(v):
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, list):
        return tuple(v)
    return v


def assert_same(df, sql: str, root: str, rel: float = 1e-9):
    """The Spark result equals the DuckDB reference SQL over the raw tables at `root`."""
    con = duck_for(root)
    expected = [tuple(r) for r in con.execute(sql).fetchall()]
    cols = [d[0] for d in con.execute(sql).description]
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    actual = [tuple(r) for r in df.collect()]
    ok, msg = rows_equal(actual, expected, rel)
    assert ok, msg
