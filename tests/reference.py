"""Comparing a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``tables_dir`` as a view of its name."""
    con = duckdb.connect()
    for f in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def normal(value, places: int = 6):
    """A hashable, comparable form: doubles rounded, sequences as tuples, times as text."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        value = float(value)
        if math.isnan(value):
            return "nan"
        rounded = round(value, places)
        return 0.0 if rounded == 0 else rounded
    if isinstance(value, (list, tuple)):
        return tuple(normal(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v, places)) for k, v in value.items()))
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normal(v) for v in r) for r in records)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """Whether the Spark rows equal the reference rows as a multiset, with a short explanation."""
    expected_rel = con.sql(sql)
    expected_cols = list(expected_rel.columns)
    if list(spark_df.columns) != expected_cols:
        return False, f"columns differ: {spark_df.columns} != {expected_cols}"
    got = rows_of(spark_df.collect())
    want = rows_of(expected_rel.fetchall())
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    missing = list((want - got).elements())[:3]
    extra = list((got - want).elements())[:3]
    return False, (f"spark {sum(got.values())} rows, reference {sum(want.values())}; "
                   f"missing {missing}; unexpected {extra}")
