"""Compare a Spark result with the reference SQL run in DuckDB over the same tables."""

import datetime as dt
import math
from collections import Counter

import duckdb

from ledgerlens.operators.sql import reference_sql

TABLES = ("invoices", "line_items", "invoice_csv_lines", "line_item_csv_lines", "payments")


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def duckdb_rows(table_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df):
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_matches_reference(df, name: str, table_dir: str, **params):
    """Same columns (names and order) and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(table_dir, reference_sql(name, **params))
    assert s_cols == d_cols, f"{name}: columns differ\nspark:  {s_cols}\nduckdb: {d_cols}"
    s_count, d_count = Counter(s_rows), Counter(d_rows)
    if s_count != d_count:
        only_s = list((s_count - d_count).elements())[:5]
        only_d = list((d_count - s_count).elements())[:5]
        raise AssertionError(
            f"{name}: {len(s_rows)} spark rows vs {len(d_rows)} reference rows\n"
            f"only in spark: {only_s}\nonly in reference: {only_d}"
        )
