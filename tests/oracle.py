"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("raw_events", "staged_events", "fact_history", "run_requests", "events")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(f.name).alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    exprs = []
    for n, t in zip(names, rel.types):
        if str(t).startswith("TIMESTAMP"):
            exprs.append(f'epoch_us("{n}") AS "{n}"')
        else:
            exprs.append(f'"{n}"')
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def _norm(v, digits: int):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, digits)
    if hasattr(v, "__int__") and not isinstance(v, (str, bytes)):
        try:
            return int(v)
        except (TypeError, ValueError):
            return v
    return v


def _close(x: tuple, y: tuple, rel: float) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) or isinstance(v, float):
            if isinstance(u, (bool, str)) or isinstance(v, (bool, str)) or u is None or v is None:
                return False
            if not math.isclose(u, v, rel_tol=rel, abs_tol=rel):
                return False
        elif u != v:
            return False
    return True


def compare(df: DataFrame, con, sql: str, digits: int = 6,
            rel: float = 1e-9) -> tuple[Counter, Counter]:
    """Rows only in Spark's result and rows only in the SQL result (empty when equal).

    Values are rounded to ``digits`` decimals; rows left over after that are
    paired when their floats agree within ``rel`` (summation order differs
    between engines, which can move a value across a rounding boundary).
    """
    rows_a, rows_b = _spark_rows(df), _duck_rows(con, sql, df.columns)
    a = Counter(tuple(_norm(v, digits) for v in r) for r in rows_a)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in rows_b)
    only_a, only_b = a - b, b - a
    if only_a and only_b:
        raw_a = [r for r in rows_a if tuple(_norm(v, digits) for v in r) in only_a]
        raw_b = [r for r in rows_b if tuple(_norm(v, digits) for v in r) in only_b]
        for r in raw_a:
            ka = tuple(_norm(v, digits) for v in r)
            for i, q in enumerate(raw_b):
                kb = tuple(_norm(v, digits) for v in q)
                if only_a[ka] > 0 and only_b[kb] > 0 and _close(r, q, rel):
                    only_a[ka] -= 1
                    only_b[kb] -= 1
                    del raw_b[i]
                    break
        only_a, only_b = +only_a, +only_b
    return only_a, only_b
