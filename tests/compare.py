"""Multiset comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
from collections import Counter

import duckdb

TABLES = [
    "raw_sales_invoice", "raw_sales_customer", "raw_sales_person", "raw_sales_user", "raw_sales_domain",
    "raw_crm_deal", "raw_crm_company", "raw_crm_user", "raw_crm_userfield", "raw_ws_page",
    "api_responses", "sync_config",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value, as_json: bool = False):
    if value is None:
        return None
    if as_json:
        return json.dumps(json.loads(value), sort_keys=True, ensure_ascii=False)
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value != 0 else "0"
    if isinstance(value, float):
        return repr(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, int):
        return str(value)
    return value


def bag(rows, json_cols: set[int]):
    return Counter(tuple(norm(v, i in json_cols) for i, v in enumerate(r)) for r in rows)


def assert_same(spark_df, root: str, sql: str, json_columns: tuple[str, ...] = ()) -> int:
    """Assert that ``spark_df`` and the DuckDB ``sql`` give the same multiset of rows."""
    cols, expected = duckdb_rows(root, sql)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    json_idx = {cols.index(c) for c in json_columns}
    got = bag(spark_df.collect(), json_idx)
    want = bag(expected, json_idx)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
    return sum(want.values())


def assert_one_of_per_key(spark_df, root: str, sql: str, keys: tuple[str, ...], json_columns: tuple[str, ...] = ()) -> int:
    """Assert one Spark row per key, each equal to one of the DuckDB rows of that key.

    For keys whose source rows differ, which copy is kept is left open; the
    key sets must still be equal.
    """
    cols, expected = duckdb_rows(root, sql)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    json_idx = {cols.index(c) for c in json_columns}
    key_idx = [cols.index(k) for k in keys]
    allowed: dict[tuple, set] = {}
    for row in expected:
        r = tuple(norm(v, i in json_idx) for i, v in enumerate(row))
        allowed.setdefault(tuple(r[i] for i in key_idx), set()).add(r)
    seen = set()
    for row in spark_df.collect():
        r = tuple(norm(v, i in json_idx) for i, v in enumerate(row))
        k = tuple(r[i] for i in key_idx)
        assert k not in seen, f"key {k} twice"
        seen.add(k)
        assert r in allowed.get(k, set()), f"row {r} is not a source row of key {k}"
    assert seen == set(allowed), f"keys differ: {list(set(allowed) ^ seen)[:5]}"
    return len(seen)
