"""Helpers that compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pandas as pd

from precinctflow.schemas import RAW_TABLES


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (pd.Timestamp, datetime)):
        return v.date() if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0) else v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, str)) and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {only_a}\nreference-only {only_b}"


def same_in_duckdb(df, sql: str, base: str, folder: str) -> tuple[int, int, int]:
    """Write the Spark result to Parquet and compare it with the reference inside DuckDB.

    Returns (spark rows, reference rows, rows in one multiset but not the other).
    Doubles are rounded to six places on both sides.
    """
    df.write.parquet(folder)
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    con.execute(f"CREATE VIEW ref AS {sql}")
    cols = [r[0] for r in con.execute("DESCRIBE got").fetchall()]
    kinds = {r[0]: r[1] for r in con.execute("DESCRIBE got").fetchall()}

    def proj(view: str) -> str:
        parts = [f"round({c}, 6) AS {c}" if kinds[c] in ("DOUBLE", "FLOAT") else c for c in cols]
        return f"SELECT {', '.join(parts)} FROM {view}"

    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_ref = con.execute("SELECT count(*) FROM ref").fetchone()[0]
    extra = con.execute(
        f"SELECT count(*) FROM (({proj('got')}) EXCEPT ALL ({proj('ref')})) "
    ).fetchone()[0] + con.execute(f"SELECT count(*) FROM (({proj('ref')}) EXCEPT ALL ({proj('got')}))").fetchone()[0]
    return n_got, n_ref, extra
