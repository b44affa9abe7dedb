"""Comparing Spark results with SQL over the same tables."""

import math
import os


def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(sf: str = "sf0.01") -> str:
    return os.path.join(tables_root(), sf)


def _norm(v, digits):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def duck_rows(sql: str, tables_dir: str, names=None):
    import duckdb
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.sql(f"create view {f[:-8]} as select * from read_parquet('{os.path.join(tables_dir, f)}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    if names:
        idx = [cols.index(n) for n in names]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return rows


def spark_rows(df, names=None):
    names = names or df.columns
    return [tuple(r[n] for n in names) for r in df.select(*names).collect()]


def assert_same_rows(df, sql: str, tables_dir: str, digits: int = 6, names=None):
    names = names or df.columns
    got = sorted((tuple(_norm(x, digits) for x in r) for r in spark_rows(df, names)), key=_key)
    want = sorted((tuple(_norm(x, digits) for x in r) for r in duck_rows(sql, tables_dir, names)), key=_key)
    assert len(got) == len(want), f"rows: spark {len(got)} vs duckdb {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
