"""Helpers that compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "concept", "address", "individual", "household", "group_subject",
    "individual_relationship_type", "individual_relationship", "program_enrolment",
    "program_encounter", "child_growth_monitoring", "child_nrc_admission", "household_history",
    "group_subject_history",
]


def data_dir(sf: str) -> str:
    """The folder of one scale of the test data, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{base_dir}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """A comparable, hashable form of one value (floats rounded, lists as tuples)."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def multiset(rows, cols=None) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def compare(spark_df, base_dir: str, sql: str) -> tuple[bool, str]:
    """Compare as multisets on the Spark result's columns; returns (equal, message)."""
    cols, drows = duckdb_rows(base_dir, sql)
    scols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in scols]:
        idx = [cols.index(c) for c in scols]
        drows = [tuple(r[i] for i in idx) for r in drows]
    srows = [tuple(r) for r in spark_df.collect()]
    a, b = multiset(srows), multiset(drows)
    if a == b:
        return True, f"{len(srows)} rows equal"
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return False, (f"spark {len(srows)} rows, duckdb {len(drows)} rows; "
                   f"only in spark: {only_s}; only in duckdb: {only_d}")
