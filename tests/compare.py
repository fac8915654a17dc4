"""Comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("fleet_records", "catalog_versions", "brand_aliases", "dump_files", "dump_lines", "catalog_docs")


def duckdb_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalized_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result, compared as
    multisets of rows over the Spark column order; empty when equal."""
    columns = spark_df.columns
    ours = normalized_rows(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    theirs_cols = rel.columns
    missing = [c for c in columns if c not in theirs_cols]
    if missing:
        return [f"columns missing from SQL result: {missing}"]
    idx = [theirs_cols.index(c) for c in columns]
    theirs = normalized_rows(tuple(r[i] for i in idx) for r in rel.fetchall())
    problems = []
    if len(ours) != len(theirs):
        problems.append(f"row count {len(ours)} != {len(theirs)}")
    from collections import Counter

    a, b = Counter(ours), Counter(theirs)
    only_ours = list((a - b).elements())[:limit]
    only_theirs = list((b - a).elements())[:limit]
    if only_ours:
        problems.append(f"only in Spark: {only_ours}")
    if only_theirs:
        problems.append(f"only in SQL: {only_theirs}")
    return problems
