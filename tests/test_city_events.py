"""The events table: every id of the four raw tables once, equal to a plain ranking in SQL."""

import duckdb
import pytest

from precinctflow import jobs
from precinctflow.rules import PATROL_BOROUGH_CODES, STOP_BOROUGH_CODES
from precinctflow.session import run_folder
from tests.compare import data_dir, diff, rows_of, spark_rows

NAMES = "('MANHATTAN', 'BRONX', 'BROOKLYN', 'QUEENS', 'STATEN ISLAND')"
BY_NUMBER = """CASE WHEN precinct >= 1 AND precinct < 35 THEN 'MANHATTAN' WHEN precinct >= 40 AND precinct < 53 THEN 'BRONX'
    WHEN precinct >= 60 AND precinct < 95 THEN 'BROOKLYN' WHEN precinct >= 100 AND precinct < 116 THEN 'QUEENS'
    WHEN precinct >= 120 AND precinct < 124 THEN 'STATEN ISLAND' END"""


def recoded(column, codes):
    return f"CASE {' '.join(f"WHEN {column} = '{k}' THEN '{v}'" for k, v in codes.items())} ELSE {column} END"


def any_date(column):
    return f"coalesce(try_strptime({column}, '%m/%d/%Y'), try_strptime({column}, '%Y-%m-%d'))::DATE"


def time(column):
    return f"CASE WHEN regexp_full_match({column}, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN {column} END"


def number(column):
    return f"CASE WHEN regexp_full_match({column}, '-?[0-9]{{1,9}}') THEN {column}::BIGINT END"


def expected(base):
    """Ids with their number of rows, and the columns of the row that stands for them."""
    kinds = [
        ("stop", "stop_reports", "stop_id_anony", any_date("stop_frisk_date"), time("stop_frisk_time"), "try_cast(stop_location_precinct AS INTEGER)",
         recoded("stop_location_boro_name", STOP_BOROUGH_CODES), number("stop_location_x"), number("stop_location_y")),
        ("shooting", "shooting_reports", "incident_key", any_date("occur_date"), time("occur_time"), "try_cast(precinct AS INTEGER)",
         "boro", number("x_coord_cd"), number("y_coord_cd")),
        ("force", "force_incident_reports", "tri_incident_number", any_date("occurrence_date"), "NULL::VARCHAR", "try_cast(incident_pct AS INTEGER)",
         recoded("patrol_borough", PATROL_BOROUGH_CODES), "NULL::BIGINT", "NULL::BIGINT"),
        ("complaint", "complaint_records", "cmplnt_num", f"(SELECT d FROM (SELECT {any_date('cmplnt_fr_dt')} AS d) WHERE year(d) BETWEEN 1678 AND 2261)",
         time("cmplnt_fr_tm"), "addr_pct_cd::INTEGER", "boro_nm", "x_coord_cd", "y_coord_cd"),
    ]
    parts = []
    for kind, table, key, day, hour, precinct, borough, x, y in kinds:
        landed = "_extracted_at, _raw_id" if kind != "complaint" else "NULL AS _extracted_at, NULL AS _raw_id"
        order = "_extracted_at DESC, _raw_id DESC" if kind != "complaint" else ", ".join(
            f"{c} NULLS LAST" for c in ("event_date", "event_time", "precinct", "borough", "x", "y")
        )
        parts.append(f"""
            SELECT '{kind}' AS event_kind, event_id, event_date, event_time, precinct, borough, x, y, source_rows FROM (
                SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {order}) AS place, count(*) OVER (PARTITION BY event_id) AS source_rows
                FROM (SELECT * REPLACE (CASE WHEN borough IN {NAMES} THEN borough ELSE {BY_NUMBER} END AS borough) FROM (
                    SELECT {key}::VARCHAR AS event_id, {day} AS event_date, {hour} AS event_time, {precinct} AS precinct,
                        {borough} AS borough, {x} AS x, {y} AS y, {landed} FROM '{base}/{table}.parquet'))) WHERE place = 1""")
    return rows_of(duckdb.sql(" UNION ALL ".join(parts)).df())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_id_is_one_event(spark, scale):
    got = spark_rows(jobs.gold_city_events(spark, data_dir(scale), run_folder(spark, "test-events")))
    want = expected(data_dir(scale))
    assert got == want, diff(got, want)
