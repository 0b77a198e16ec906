"""Helpers to compare a job's result with a plain SQL statement of it.

The SQL runs on DuckDB over the same Parquet tables, registered as views
under their table names. Rows are compared as multisets; floating point
values within a relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

TABLES = ("payment_events", "payment_messages", "fx_rates", "scored_transactions",
          "rule_triggers", "feature_snapshots", "fraud_labels")


def duckdb_rows(tables_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def compare(spark_df, tables_dir: str, sql: str, digits: int = 9, columns=None):
    """Return a list of differences (empty when the results match)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    a = Counter(tuple(_norm(v, digits) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in d_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        problems.append(f"rows differ: {len(s_rows)} vs {len(d_rows)}; "
                        f"only in job: {only_a}; only in SQL: {only_b}")
    return problems
