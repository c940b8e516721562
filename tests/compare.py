"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import decimal


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def duck_rows(con, sql, drop=()):
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    rows = rel.select(*[f'"{c}"' for c in cols]).fetchall()
    return cols, sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same(df, con, sql, drop=()):
    s_cols, s_rows = spark_rows(df, drop)
    d_cols, d_rows = duck_rows(con, sql, drop)
    assert s_cols == d_cols
    only_spark = set(s_rows) - set(d_rows)
    only_duck = set(d_rows) - set(s_rows)
    assert not only_spark and not only_duck and len(s_rows) == len(d_rows), (
        f"{len(s_rows)} vs {len(d_rows)} rows; only Spark {list(only_spark)[:3]}; "
        f"only DuckDB {list(only_duck)[:3]}")
