"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if abs(f) < 1e-9:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def canon(rows, digits: int = 9) -> list:
    out = [tuple(norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql: str, digits: int = 9) -> None:
    got = canon([tuple(r) for r in spark_df.collect()], digits)
    exp = canon(con.execute(sql).fetchall(), digits)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (a, b) in enumerate(zip(got, exp)):
        assert a == b, f"row {i}: {a} != {b}"
