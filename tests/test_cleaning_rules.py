"""Hand-written edge cases for the cleaning rules and scalar functions."""

import pytest

from precinctflow.functions import (
    fill_from_ranges,
    first_segment,
    hour_of_day,
    looks_missing,
    parse_date_any,
    title_case_words,
    to_int,
    to_number,
)
from precinctflow.plans.gold import age_category
from precinctflow.plans.silver import silver_force_incidents, silver_shootings, silver_stops
from precinctflow.plans.explore import explore_stops
from precinctflow.rules import PRECINCT_RANGES
from precinctflow.schemas import SHOOTING_BUSINESS, STOP_INPUT_COLUMNS


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def stop_rows(spark, rows):
    cols = sorted(set(STOP_INPUT_COLUMNS) | {"_raw_id"})
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols))


def base_stop(**kw):
    row = {
        "_raw_id": "x",
        "stop_frisk_date": "2/5/2020",
        "stop_location_boro_name": "MANHATTAN",
        "stop_location_patrol_boro_name": "PBMS",
    }
    row.update(kw)
    return row


def test_stop_boroughs_conform_and_filter(spark):
    rows = [
        base_stop(stop_location_boro_name="PBMS"),
        base_stop(stop_location_boro_name="STATEN IS"),
        base_stop(stop_location_boro_name="QUEENS"),
        base_stop(stop_location_boro_name="Queens"),
        base_stop(stop_location_boro_name="(null)"),
        base_stop(stop_location_boro_name=None),
        base_stop(stop_location_patrol_boro_name="PBXX"),
    ]
    out = silver_stops(stop_rows(spark, rows)).select("stop_location_boro_name").collect()
    assert sorted(r[0] for r in out) == ["MANHATTAN", "QUEENS", "STATEN ISLAND"]


def test_stop_sentinels_years_races_and_dates(spark):
    rows = [
        base_stop(suspect_sex="(nu", year2="2017.00", suspect_race_description="ASIAN/PAC.ISL"),
        base_stop(suspect_sex="#N/A", year2="2018.00", stop_frisk_date="2021-07-29"),
        base_stop(suspect_sex="nan", stop_location_precinct="(null)"),
        base_stop(suspect_sex="M", stop_location_precinct="75"),
    ]
    out = silver_stops(stop_rows(spark, rows)).select(
        "suspect_sex", "year2", "suspect_race_description", "stop_frisk_date", "stop_location_precinct"
    ).collect()
    assert [r.suspect_sex for r in out] == [None, None, "nan", "M"]
    assert [r.year2 for r in out][:2] == ["2017", "2018.00"]
    assert out[0].suspect_race_description == "ASIAN/PACIFIC ISLANDER"
    assert str(out[0].stop_frisk_date) == "2020-02-05" and str(out[1].stop_frisk_date) == "2021-07-29"
    assert [r.stop_location_precinct for r in out][2:] == [None, 75]


def test_unparsable_stop_date_fails_the_job(spark):
    with pytest.raises(Exception, match="unparsable stop_frisk_date"):
        silver_stops(stop_rows(spark, [base_stop(stop_frisk_date="31.12.2020")])).collect()


def test_shooting_tokens_ages_and_sexes(spark):
    cols = SHOOTING_BUSINESS
    def row(**kw):
        base = {c: "x" for c in cols}
        base.update({"occur_date": "01/02/2019", "precinct": "75"}, **kw)
        return tuple(base[c] for c in cols)
    df = spark.createDataFrame(
        [row(vic_sex="U", vic_age_group="940"), row(vic_sex="M", vic_age_group="18-24", perp_race="Unknown")],
        ", ".join(f"{c} string" for c in cols),
    )
    out = silver_shootings(df).select("vic_sex", "vic_age_group", "perp_race").collect()
    assert [tuple(r) for r in out] == [(None, None, "x"), ("MALE", "18-24", "Unknown")]


def test_force_incidents_keep_unknown_codes_and_drop_null(spark):
    df = spark.createDataFrame(
        [("1", "f", "09/01/2020", "75", "PBXX"), ("2", "f", "2020-09-01", "x", None), ("3", "f", "9/1/2020", "1", "PBBX")],
        "tri_incident_number string, forcetype string, occurrence_date string, incident_pct string, patrol_borough string",
    )
    out = silver_force_incidents(df).orderBy("tri_incident_number").collect()
    assert [(r.patrol_borough, r.incident_pct) for r in out] == [("PBXX", 75), ("BRONX", 1)]


def test_title_case_and_exploration_nulls(spark):
    df = one_col(spark, ["STATEN IS", "PBMS", "(null)", "queens  village", None])
    out = [r[0] for r in df.select(title_case_words("v")).collect()]
    assert out == ["Staten Is", "Pbms", "(Null)", "Queens  Village", None]


def test_explore_stops_patrol_codes_and_hour(spark):
    rows = [
        base_stop(stop_location_patrol_boro_name="PBSI", stop_frisk_time="23:15:00", stop_location_boro_name="(null)"),
        base_stop(stop_location_patrol_boro_name="BRONX", stop_frisk_time="(null)", suspect_sex="NaN"),
    ]
    out = explore_stops(stop_rows(spark, rows)).select(
        "stop_location_patrol_boro_name", "stop_frisk_hour", "stop_location_boro_name", "suspect_sex"
    ).collect()
    assert [tuple(r) for r in out] == [("Staten Island", 23, "(Null)", None), (None, None, "Manhattan", None)]


def test_null_like_matches_substrings(spark):
    df = one_col(spark, ["(null)", None, "TENANT", "STREET", "None", "NaN"])
    assert [r[0] for r in df.select(looks_missing("v")).collect()] == [True, True, True, False, True, True]


def test_fill_from_ranges(spark):
    df = spark.createDataFrame([("(null)", 34), ("(null)", 35), ("(null)", 52), (None, 1), ("BRONX", 1)], "b string, p int")
    out = [r[0] for r in df.select(fill_from_ranges("b", "p", PRECINCT_RANGES, "(null)")).collect()]
    assert out == ["MANHATTAN", "(null)", "BRONX", None, "BRONX"]


def test_age_categories(spark):
    df = one_col(spark, ["0", "17.9", "18", "25", "65", "-1", "abc", "NaN", "Infinity", None])
    label, order = age_category("v")
    out = [tuple(r) for r in df.select(label, order).collect()]
    assert [o[0] for o in out] == ["<18", "<18", "18-24", "25-44", "65+"] + ["Unknown"] * 5
    assert [o[1] for o in out] == [1, 1, 2, 3, 5] + [6] * 5


def test_numbers_text_and_segments(spark):
    df = one_col(spark, [" 12 ", "12.5", "1e3", "NaN", "inf", "(null)", None])
    out = [tuple(r) for r in df.select(to_number("v"), to_int("v")).collect()]
    assert out == [(12.0, 12), (12.5, None), (1000.0, None), (None, None), (None, None), (None, None), (None, None)]
    seg = one_col(spark, ["A /B", "Inwood", "\tVer Crossing/Elverzen Terrace "])
    assert [r[0] for r in seg.select(first_segment("v")).collect()] == ["A", "Inwood", "Ver Crossing"]


def test_hour_of_day_and_dates(spark):
    df = one_col(spark, ["00:00:01", "7:05:00", "24:00:00", "(null)"])
    assert [r[0] for r in df.select(hour_of_day("v")).collect()] == [0, 7, None, None]
    d = one_col(spark, ["2/5/2020", "2021-07-29", None])
    got = [str(r[0]) for r in d.select(parse_date_any("v", ["M/d/yyyy", "yyyy-MM-dd"], "d")).collect()]
    assert got == ["2020-02-05", "2021-07-29", "None"]
