"""Every job with reference SQL returns the same multiset of rows as DuckDB running that SQL."""

import pytest

from precinctflow import jobs
from precinctflow.plans.sql_reference import REFERENCE_SQL
from tests.compare import data_dir, diff, duckdb_result, rows_of, same_in_duckdb, spark_rows

# Links with many rows are compared inside DuckDB rather than row by row in Python.
LARGE = {"gold_shootings_stops_precinct", "gold_force_stops_precinct"}
# The borough links hold millions of rows at sf0.01: compared in full on the smallest
# tables and by size elsewhere.
QUADRATIC = {"gold_shootings_stops_borough", "gold_force_stops_borough"}


@pytest.mark.parametrize("name", sorted(QUADRATIC))
def test_quadratic_link_matches_on_small_tables(spark, name, tmp_path):
    base = data_dir("sf0.001")
    df = getattr(jobs, name)(spark, base)
    n_got, n_ref, mismatched = same_in_duckdb(df, REFERENCE_SQL[name], base, str(tmp_path / "got"))
    assert (n_got, mismatched) == (n_ref, 0) and n_got > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, scale, tmp_path):
    base = data_dir(scale)
    df = getattr(jobs, name)(spark, base)
    if name in QUADRATIC:
        expected = duckdb_result(f"SELECT count(*) AS n FROM ({REFERENCE_SQL[name]})", base)["n"][0]
        assert df.count() == expected
        return
    if name in LARGE:
        n_got, n_ref, mismatched = same_in_duckdb(df, REFERENCE_SQL[name], base, str(tmp_path / "got"))
        assert (n_got, mismatched) == (n_ref, 0)
        return
    got = spark_rows(df)
    ref = rows_of(duckdb_result(REFERENCE_SQL[name], base))
    assert got == ref, diff(got, ref)
