"""Profile jobs over the raw tables, checked against DuckDB computations built from each table's schema."""

import duckdb
import pytest

from precinctflow import jobs
from precinctflow.schemas import COMPLAINTS, FORCE_INCIDENTS, INGESTION_COLUMNS, RAW_TABLES, STOPS
from tests.compare import data_dir

DUCK_TYPES = {"VARCHAR": "string", "BIGINT": "bigint", "DOUBLE": "double", "TIMESTAMP": "timestamp_ntz", "INTEGER": "int"}


def columns(con, base, table):
    rows = con.execute(f"DESCRIBE SELECT * FROM read_parquet('{base}/{table}.parquet')").fetchall()
    return [(r[0], r[1]) for r in rows]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


def test_bronze_null_counts_and_column_info(spark, scale):
    base = data_dir(scale)
    con = duckdb.connect()
    want_nulls, want_info = {}, {}
    for t in RAW_TABLES:
        cols = columns(con, base, t)
        n = con.execute(f"SELECT count(*) FROM read_parquet('{base}/{t}.parquet')").fetchone()[0]
        for pos, (c, kind) in enumerate(cols, start=1):
            miss = f'"{c}" IS NULL' + (f' OR isnan("{c}")' if kind == "DOUBLE" else "")
            nulls, filled = con.execute(
                f"SELECT count(*) FILTER (WHERE {miss}), count(\"{c}\") FROM read_parquet('{base}/{t}.parquet')"
            ).fetchone()
            want_nulls[(t, c)] = (nulls, n)
            want_info[(t, c)] = (pos, DUCK_TYPES[kind], filled)
    got_nulls = {(r.table_name, r.column_name): (r.null_count, r.row_count) for r in jobs.bronze_null_counts(spark, base).collect()}
    got_info = {
        (r.table_name, r.column_name): (r.position, r.data_type, r.non_null_count)
        for r in jobs.bronze_column_info(spark, base).collect()
    }
    assert got_nulls == want_nulls
    assert got_info == want_info


def test_stop_null_percentages(spark, scale):
    base = data_dir(scale)
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM read_parquet('{base}/{STOPS}.parquet')").fetchone()[0]
    got = {r.column_name: (r.null_count, r.row_count, r.null_percent) for r in jobs.stops_null_percentages(spark, base).collect()}
    for c, _ in columns(con, base, STOPS):
        nulls = con.execute(f"SELECT count(*) FILTER (WHERE \"{c}\" IS NULL) FROM read_parquet('{base}/{STOPS}.parquet')").fetchone()[0]
        assert got[c][:2] == (nulls, n)
        assert got[c][2] == pytest.approx(nulls * 100.0 / n)


def test_null_like_counts(spark, scale):
    base = data_dir(scale)
    con = duckdb.connect()
    want = {}
    for t in (FORCE_INCIDENTS, COMPLAINTS):
        for c, kind in columns(con, base, t):
            if kind != "VARCHAR" or c in INGESTION_COLUMNS:
                continue
            want[(t, c)] = con.execute(
                f"SELECT count(*) FILTER (WHERE \"{c}\" IS NULL OR regexp_matches(\"{c}\", '(?i)(none|null|nan)')) "
                f"FROM read_parquet('{base}/{t}.parquet')"
            ).fetchone()[0]
    got = {(r.table_name, r.column_name): r.match_count for r in jobs.null_like_counts(spark, base).collect()}
    assert got == want


def test_approx_profiles_within_bounds(spark, scale):
    base = data_dir(scale)
    silver = jobs.silver_stops(spark, base)
    exact = {}
    for c in silver.columns:
        exact[c] = silver.where(silver[c].isNotNull()).select(c).distinct().count()
    approx = {r.column_name: r.approx_distinct for r in jobs.stops_distinct_counts_approx(spark, base).collect()}
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n, (c, approx[c], n)
    described = {r.column_name: r.n for r in jobs.stops_numeric_describe(spark, base).collect()}
    from precinctflow.functions import to_number

    raw = spark.read.parquet(f"{base}/{STOPS}.parquet")
    for r in jobs.stops_numeric_quantiles_approx(spark, base).collect():
        n = described[r.column_name]
        if n == 0:
            assert r.value is None
            continue
        x = to_number(r.column_name)
        below = raw.where(x < r.value).count()
        at_or_below = raw.where(x <= r.value).count()
        target = r.p * n
        assert below - 0.01 * n - 1 <= target <= at_or_below + 0.01 * n + 1, (r.column_name, r.p)
