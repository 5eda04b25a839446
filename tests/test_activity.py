"""Stops around shootings and the density grid, against plain joins in SQL and on small made-up rows."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from precinctflow import jobs
from precinctflow.plans.activity import density_grid, stops_around_shootings
from precinctflow.plans.sql_reference import SILVER_SHOOTINGS_SQL, SILVER_STOPS_SQL
from tests.compare import data_dir, diff, duckdb_result, rows_of, spark_rows

AROUND = f"""
WITH s AS ({SILVER_STOPS_SQL}), v AS ({SILVER_SHOOTINGS_SQL}),
span AS (SELECT min(stop_frisk_date) AS lo, max(stop_frisk_date) AS hi FROM s),
i AS (
    SELECT incident_key, occur_date, precinct, count(*) AS victims FROM v
    WHERE incident_key IS NOT NULL AND occur_date IS NOT NULL AND precinct IS NOT NULL GROUP BY ALL
)
SELECT incident_key, occur_date, precinct, any_value(victims) AS victims,
    count(*) FILTER (stop_frisk_date < occur_date) AS stops_before,
    count(*) FILTER (stop_frisk_date = occur_date) AS stops_same_day,
    count(*) FILTER (stop_frisk_date > occur_date) AS stops_after
FROM i CROSS JOIN span
LEFT JOIN s ON stop_location_precinct = precinct AND abs(date_diff('day', occur_date, stop_frisk_date)) <= 7
WHERE occur_date - 7 >= lo AND occur_date + 7 <= hi
GROUP BY incident_key, occur_date, precinct
"""

GRID = """
WITH p AS (
    SELECT 'c' AS kind, x_coord_cd AS x, y_coord_cd AS y FROM complaint_records
    UNION ALL SELECT 'v', x, y FROM (
        SELECT CASE WHEN regexp_full_match(x_coord_cd, '-?[0-9]{1,9}') THEN x_coord_cd::BIGINT END AS x,
               CASE WHEN regexp_full_match(y_coord_cd, '-?[0-9]{1,9}') THEN y_coord_cd::BIGINT END AS y FROM shooting_reports)
    UNION ALL SELECT 's', x, y FROM (
        SELECT CASE WHEN regexp_full_match(stop_location_x, '-?[0-9]{1,9}') THEN stop_location_x::BIGINT END AS x,
               CASE WHEN regexp_full_match(stop_location_y, '-?[0-9]{1,9}') THEN stop_location_y::BIGINT END AS y FROM stop_reports)
), cells AS (
    SELECT floor(x / 1000.0)::BIGINT AS cell_x, floor(y / 1000.0)::BIGINT AS cell_y, count(*) FILTER (kind = 'c') AS complaints,
        count(*) FILTER (kind = 'v') AS shooting_victims, count(*) FILTER (kind = 's') AS stops
    FROM p WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2
)
SELECT a.*, (SELECT sum(b.complaints + b.shooting_victims + b.stops) FROM cells b
             WHERE abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1)::BIGINT AS nearby
FROM cells a
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [("stops_around_shootings", AROUND), ("incident_density_grid", GRID)])
def test_equals_a_plain_join(spark, job, sql, scale):
    got = spark_rows(getattr(jobs, job)(spark, data_dir(scale)))
    expected = rows_of(duckdb_result(sql, data_dir(scale)))
    assert got == expected and got, diff(got, expected)


def test_stops_are_counted_for_each_shooting_within_the_covered_dates(spark):
    day = lambda n: date(2020, 1, 1) + timedelta(n)
    stops = [(75, day(n)) for n in [0, 3, 9, 10, 10, 11, 17, 18, 30]] + [(75, None), (None, day(10)), (14, day(10))]
    shootings = [("a", day(10), 75), ("a", day(10), 75), ("b", day(10), 75), ("c", day(7), 14), ("d", day(6), 75), ("e", day(24), 75), ("f", day(23), 9), (None, day(10), 75)]
    found = stops_around_shootings(
        spark.createDataFrame(shootings, "incident_key string, occur_date date, precinct int"),
        spark.createDataFrame(stops, "stop_location_precinct int, stop_frisk_date date"),
    ).select("incident_key", "victims", "stops_before", "stops_same_day", "stops_after").collect()
    assert sorted(tuple(r) for r in found) == [("a", 2, 2, 2, 2), ("b", 1, 2, 2, 2), ("c", 1, 0, 0, 1), ("f", 1, 0, 0, 0)]


def test_cells_round_down_and_sums_are_kept(spark):
    points = spark.createDataFrame([(-1, 0), (-1000, 999), (-1001, 0), (0, 0), (2999, 0), (None, 5), (7, None)], "x bigint, y bigint")
    found = density_grid({"one": (points, F.col("x"), F.col("y")), "none": (points.limit(0), F.col("x"), F.col("y"))}).collect()
    assert sorted(tuple(r) for r in found) == [(-2, 0, 1, 0, 3), (-1, 0, 2, 0, 4), (0, 0, 1, 0, 3), (2, 0, 1, 0, 1)]
