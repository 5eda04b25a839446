"""Previews, per-sync column profiles and comparative reports, against SQL and on small made-up rows."""

from datetime import date

import duckdb
import pytest

from precinctflow import jobs
from precinctflow.operators.ranking import head_and_tail
from precinctflow.plans.complaint_reports import period_report
from precinctflow.plans.activity import stops_vs_suspects_by_race
from precinctflow.plans.sync_profiles import add_syncs, profile_report, stored_profiles
from precinctflow.schemas import LANDED_TABLES, STOPS
from precinctflow.session import run_folder
from tests.compare import data_dir


def test_head_and_tail_overlap_when_there_are_few_rows(spark):
    found = head_and_tail(spark.createDataFrame([(3,), (1,), (2,)], "k int"), ["k"], 2).collect()
    assert sorted(tuple(r) for r in found) == [("head", 1, 1), ("head", 2, 2), ("tail", 1, 2), ("tail", 2, 3)]
    assert head_and_tail(spark.createDataFrame([], "k int"), ["k"], 2).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_first_and_last_landed_stops(spark, scale):
    base = data_dir(scale)
    found = jobs.stops_head_tail(spark, base)
    ids = [r[0] for r in duckdb.sql(f"SELECT _raw_id FROM '{base}/{STOPS}.parquet' ORDER BY _extracted_at, _raw_id").fetchall()]
    rows = sorted((r.part, r.position, r._raw_id) for r in found.collect())
    assert [r[2] for r in rows] == ids[:5] + ids[-5:] and [r[1] for r in rows] == [1, 2, 3, 4, 5] * 2
    stop = {r.stop_id_anony: r for r in jobs.explore_stops(spark, base).collect()}
    shared = [c for c in found.columns if c in stop[next(iter(stop))]]
    assert all(r[c] == stop[r.stop_id_anony][c] for r in found.collect() for c in shared if c != "_raw_id") and len(shared) == 14


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sync_profiles_equal_sql(spark, scale):
    base, root = data_dir(scale), run_folder(spark, "test-profiles")
    got = {(r.table_name, r.sync_id, r.column_name): r for r in jobs.sync_column_profile(spark, base, root).collect()}
    assert len(jobs.sync_column_profile(spark, base, root).collect()) == len(got)
    seen = 0
    for table in LANDED_TABLES:
        con = duckdb.connect()
        con.execute(f"CREATE TABLE t AS SELECT *, try_cast(json_extract_string(_meta, '$.sync_id') AS BIGINT) AS s FROM '{base}/{table}.parquet'")
        syncs = [r[0] for r in con.execute("SELECT DISTINCT s FROM t ORDER BY s NULLS FIRST").fetchall()]
        columns = [c[0] for c in con.execute("DESCRIBE t").fetchall() if not c[0].startswith("_") and c[0] != "s"]
        for sync in syncs:
            wanted = ", ".join(
                f"""count(*) FILTER (s IS NOT DISTINCT FROM $sync AND "{c}" IS NULL), count(DISTINCT "{c}") FILTER (s IS NULL OR s <= $sync)"""
                for c in columns
            )
            row = con.execute(f"SELECT count(*) FILTER (s IS NOT DISTINCT FROM $sync), {wanted} FROM t", {"sync": sync}).fetchone()
            for i, c in enumerate(columns):
                found = got[table, sync, c]
                assert (found.row_count, found.null_count) == (row[0], row[1 + 2 * i]), (table, sync, c)
                assert abs(found.distinct_so_far - row[2 + 2 * i]) <= 0.05 * row[2 + 2 * i], (table, sync, c)
                seen += 1
    assert seen == len(got)


def test_only_new_syncs_are_profiled(spark):
    schema, root = "_raw_id string, _meta string, k string", run_folder(spark, "test-profiles")
    first = [("1", '{"sync_id": 7}', "a"), ("2", '{"sync_id": 7}', None), ("3", "no json", "b")]
    later = [("4", '{"sync_id": 9}', "a"), ("5", '{"sync_id": 9}', "c")]
    assert set(add_syncs(spark.createDataFrame(first, schema), root, "t")) == {None, 7}
    assert add_syncs(spark.createDataFrame(first + later, schema), root, "t") == [9]
    assert add_syncs(spark.createDataFrame(later, schema), root, "t") == []
    found = {r.sync_id: tuple(r)[2:] for r in profile_report(stored_profiles(spark, root, "t")).collect()}
    assert found == {None: (1, 0, 1), 7: (2, 1, 2), 9: (2, 0, 3)}


def test_periods_end_on_the_latest_report_and_are_compared_with_a_year_before(spark):
    days = [date(2020, 2, 29), date(2020, 2, 23), date(2020, 2, 22), date(2020, 1, 1), date(2019, 2, 28), date(2019, 2, 22), date(2019, 2, 21), date(2018, 12, 31), None]
    rows = [(d, "BRONX", 41, "X") for d in days] + [(date(2020, 2, 1), None, 42, "X"), (date(2017, 5, 5), "BRONX", 41, "OLD")]
    found = {(r.area_level, r.area): tuple(r)[2:] for r in period_report(
        spark.createDataFrame(rows, "rpt_dt date, boro_nm string, addr_pct_cd int, ofns_desc string")
    ).collect()}
    bronx = ("X", 2, 2, 3, 3, 4, 3, pytest.approx(100 / 3))
    assert found == {
        ("city", "CITY"): ("X", 2, 2, 3, 3, 5, 3, pytest.approx(200 / 3)), ("borough", "BRONX"): bronx, ("precinct", "41"): bronx,
        ("precinct", "42"): ("X", 0, 0, 0, 0, 1, 0, None),
    }


def test_shares_of_races_among_stops_and_suspects(spark):
    stops = [(1, "BLACK"), (1, "BLACK"), (1, "ASIAN/PACIFIC ISLANDER"), (1, "OTHER"), (None, "BLACK"), (2, "WHITE"), (1, None)]
    suspects = [(1, "ASIAN / PACIFIC ISLANDER"), (1, "WHITE"), (1, "UNKNOWN"), (3, "BLACK")]
    found = stops_vs_suspects_by_race(
        spark.createDataFrame(stops, "stop_location_precinct int, suspect_race_description string"),
        spark.createDataFrame(suspects, "addr_pct_cd bigint, susp_race string"),
    ).collect()
    third = pytest.approx(1 / 3)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {
        (1, "BLACK"): (2, 0, pytest.approx(2 / 3), 0.0, None), (1, "ASIAN/PACIFIC ISLANDER"): (1, 1, third, 0.5, pytest.approx(2 / 3)),
        (1, "WHITE"): (0, 1, 0.0, 0.5, 0.0), (2, "WHITE"): (1, 0, 1.0, None, None), (3, "BLACK"): (0, 1, None, 1.0, None),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_area_and_share_sums(spark, scale):
    base = data_dir(scale)
    report = jobs.complaints_period_report(spark, base).toPandas()
    names = ["week", "week_before", "days28", "days28_before", "year", "year_before"]
    sums = report.groupby(["area_level", "ofns_desc"])[names].sum()
    assert len(report) and sums.loc["city"].equals(sums.loc["precinct"])
    shares = jobs.stops_vs_suspects_by_race(spark, base).toPandas().groupby("precinct")[["stop_share", "suspect_share"]].sum(min_count=1)
    assert len(shares) and all(abs(v - 1) < 1e-9 for v in shares.stack().dropna())
