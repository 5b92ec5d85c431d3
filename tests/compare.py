"""Helpers comparing a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter


def duck(sf_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int):
        return v
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    return str(v)


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple(("~", round(x, 4)) if isinstance(x, float) else ("", str(x)) for x in row)


def _close(r1, r2) -> bool:
    if len(r1) != len(r2):
        return False
    for x, y in zip(r1, r2):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(spark_rows, duck_rows, label=""):
    """Same multiset of rows; floats compare with a relative tolerance of 1e-9."""
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a != b and len(spark_rows) == len(duck_rows):
        sa, sb = sorted(spark_rows, key=_key), sorted(duck_rows, key=_key)
        if all(_close(x, y) for x, y in zip(sa, sb)):
            return
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"{label}: {len(spark_rows)} spark rows vs {len(duck_rows)} reference rows;"
                             f"\n only spark: {only_a}\n only reference: {only_b}")
