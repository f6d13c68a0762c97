"""Comparison of Spark results with DuckDB reference SQL, order-insensitive."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

RAW_TABLES = ["cardholder_records", "card_transactions", "branch_records", "loan_applications", "loan_applicants",
              "account_edits", "area_codes", "state_names"]


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.columns, [tuple(r) for r in df.select(*cols).collect()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (int, decimal.Decimal)):
        d = decimal.Decimal(v)
        return ("num", str(d.normalize()) if d != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        if v == 0:
            return ("num", "0")
        return ("num", f"{v:.9g}")
    return v


def _as_float_key(row):
    return tuple(float(x[1]) if isinstance(x, tuple) and x[0] == "num" and x[1] != "nan" else x for x in row)


def _sort_key(v):
    if v is None:
        return (0, 0)
    if isinstance(v, tuple) and v[0] == "num":
        return (1, float(v[1]))
    return (1, v)


def is_sorted(rows: list[tuple], cols: list[str], keys: list[tuple[str, bool]]) -> bool:
    """True when rows are in order of ``keys`` ((column, descending) pairs); nulls sort last."""
    idx = [(cols.index(c), desc) for c, desc in keys]
    for a, b in zip(rows, rows[1:]):
        for i, desc in idx:
            x, y = _sort_key(a[i]), _sort_key(b[i])
            if x == y:
                continue
            if x[0] == 0 or y[0] == 0:
                ok = y[0] == 0
            else:
                ok = (x > y) if desc else (x < y)
            if not ok:
                return False
            break
    return True


def compare(df: DataFrame, sf_dir: str, sql: str, order: list[tuple[str, bool]] | None = None) -> list[str]:
    """Differences between the Spark result and the reference (empty when equal).

    With ``order``, the Spark rows must also come sorted by those (column, descending) keys.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sf_dir, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark {s_cols} vs reference {d_cols}")
        return problems
    s_norm = [tuple(_norm(v) for v in r) for r in s_rows]
    d_norm = [tuple(_norm(v) for v in r) for r in d_rows]
    if order and not is_sorted(s_norm, s_cols, order):
        problems.append(f"rows are not ordered by {order}")
    sc, dc = Counter(s_norm), Counter(d_norm)
    if sc != dc:
        only_s = list((sc - dc).elements())[:5]
        only_d = list((dc - sc).elements())[:5]
        # Allow tiny floating differences by a second, tolerant pass.
        if len(s_norm) == len(d_norm) and _close(s_norm, d_norm):
            return problems
        problems.append(f"rows differ ({len(s_norm)} vs {len(d_norm)}): spark-only {only_s} reference-only {only_d}")
    return problems


def _close(a, b) -> bool:
    key = lambda r: tuple((0, "") if x is None else (1, str(x)) for x in r)
    a2 = sorted(a, key=key)
    b2 = sorted(b, key=key)
    for ra, rb in zip(a2, b2):
        for x, y in zip(ra, rb):
            if x == y:
                continue
            if isinstance(x, tuple) and isinstance(y, tuple) and x[0] == y[0] == "num":
                fx, fy = float(x[1]), float(y[1])
                if math.isclose(fx, fy, rel_tol=1e-7, abs_tol=1e-9):
                    continue
            return False
    return True
