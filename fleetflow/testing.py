"""Helpers to compare a query's rows with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

TABLES = ("telemetry_frames", "text_lines", "status_store", "stat_minute_log")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, _dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=_dt.timezone.utc)
        return int(round(v.timestamp() * 1000))
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def normalize(rows) -> Counter:
    """Rows as a multiset of tuples with floats, times and bytes made comparable."""
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(sql: str, tables_dir: str, tables=TABLES):
    """Run reference SQL with each table of ``tables_dir`` visible under its name."""
    import duckdb

    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in tables:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
        return con.execute(sql).fetchall()
    finally:
        con.close()


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of the difference."""
    a, b = normalize(spark_rows), normalize(sql_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark rows {sum(a.values())}, sql rows {sum(b.values())}; "
            f"only in spark: {only_a}; only in sql: {only_b}")
