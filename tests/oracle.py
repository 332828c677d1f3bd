"""Compare a Spark DataFrame with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

SOURCE_NAMES = ("countries", "languages", "cities", "addresses", "customers", "customer_history",
                "stores", "staff", "films", "inventory", "rentals", "payments")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, columns=None) -> None:
    got, want = rows_of(df), sql_rows(con, sql)
    if columns is not None:
        assert list(df.columns) == list(columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")


def assert_one_of(df, con, candidates_sql: str, key) -> None:
    """Each key appears once, as one of the candidate rows SQL gives for it.

    For results where rows tied on every ordering column may be chosen
    freely: the SQL returns all tied candidates per key.
    """
    cols = list(df.columns)
    idx = [cols.index(k) for k in ([key] if isinstance(key, str) else key)]
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cands = {}
    for r in con.execute(candidates_sql).fetchall():
        r = tuple(_norm(v) for v in r)
        cands.setdefault(tuple(r[i] for i in idx), set()).add(r)
    got_keys = Counter(tuple(r[i] for i in idx) for r in got)
    assert all(n == 1 for n in got_keys.values()), "a key appears more than once"
    assert set(got_keys) == set(cands), (
        f"keys differ: missing {list(set(cands) - set(got_keys))[:3]}, extra {list(set(got_keys) - set(cands))[:3]}")
    bad = [r for r in got if r not in cands[tuple(r[i] for i in idx)]]
    assert not bad, f"{len(bad)} rows are no candidate, e.g. {bad[:3]}"
