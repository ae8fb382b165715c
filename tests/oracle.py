"""Running reference SQL in DuckDB over a data folder and comparing with Spark results."""

from __future__ import annotations

import collections
import datetime
import decimal
import math
import os

TABLES = ["log_batches", "employees", "live_records", "predict_requests", "model_codes"]


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    """Spark DataFrame ``df`` and DuckDB ``sql`` give the same columns and rows."""
    res = con.execute(sql)
    expected_cols = [d[0] for d in res.description]
    expected = [tuple(norm(x) for x in r) for r in res.fetchall()]
    assert df.columns == expected_cols
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    if ordered:
        assert got == expected
    else:
        assert collections.Counter(got) == collections.Counter(expected)
