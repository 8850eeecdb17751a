"""Compare a query's DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("feed_features", "landed_files", "feed_replies", "places", "silver_events", "gold_events", "country_borders")
SQL_FOLDER = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tremor", "plans", "sql")


def reference_sql(name: str) -> str | None:
    path = os.path.join(SQL_FOLDER, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path) as fh:
        return fh.read()


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.9g}") for x in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def compare(spark_df, folder: str, sql: str, ordered: bool = False) -> list[str]:
    """Problems found comparing the Spark result with the SQL result (empty when equal)."""
    left_cols, left = spark_df.columns, spark_df.collect()
    right_cols, right = duckdb_rows(folder, sql)
    problems = []
    if list(left_cols) != list(right_cols):
        problems.append(f"columns differ: {list(left_cols)} vs {list(right_cols)}")
        return problems
    a, b = _rows(left), _rows(right)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
        return problems
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"row {i} differs: {ra} vs {rb}")
            if len(problems) > 5:
                break
    return problems
