"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as bags."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01")) if v == v.quantize(Decimal("0.01")) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bags(df, con, sql: str):
    rows = df.collect()
    cols = df.columns
    res = con.execute(sql)
    ocols = [d[0] for d in res.description]
    common = [c for c in cols if c in ocols]
    a = Counter(tuple(_norm(r[c]) for c in common) for r in rows)
    b = Counter(tuple(_norm(dict(zip(ocols, r))[c]) for c in common) for r in res.fetchall())
    return a, b, common
