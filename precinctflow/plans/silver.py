"""Bronze to silver: one projection and at most one filter per table, no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinctflow.functions import nullify_tokens, parse_date_any, recode, to_int
from precinctflow.functions.dates import ISO_DATE, US_DATE
from precinctflow.rules import (
    BOROUGHS,
    PATROL_BOROUGH_CODES,
    SEX_LABELS,
    SHOOTING_BAD_AGE_GROUPS,
    SHOOTING_NULL_TOKENS,
    SHOOTING_RACE_LABELS,
    STOP_BOROUGH_CODES,
    STOP_NULL_TOKENS,
    STOP_RACE_LABELS,
    STOP_YEAR_LABELS,
    SUBJECT_GENDER_UNKNOWN,
    SUBJECT_RACE_LABELS,
)
from precinctflow.schemas import (
    SILVER_SHOOTING_COLUMNS,
    STOP_NULLED_COLUMNS,
)


def silver_precincts(raw: DataFrame) -> DataFrame:
    """Precinct-to-neighborhoods mapping without ingestion columns; values exactly as stored."""
    return raw.select("precinct", "neighborhoods")


def silver_shootings(raw: DataFrame) -> DataFrame:
    """Shooting victim rows: date parsed, sentinels nulled, age groups, race and sex conformed.

    No row is removed.  An occurrence date that is not month/day/year text fails the job.
    """
    cols: list[Column] = []
    for c in SILVER_SHOOTING_COLUMNS:
        if c == "occur_date":
            cols.append(parse_date_any(c, [US_DATE], "occur_date").alias(c))
            continue
        v = nullify_tokens(c, SHOOTING_NULL_TOKENS)
        if c in ("perp_age_group", "vic_age_group"):
            v = nullify_tokens(v, SHOOTING_BAD_AGE_GROUPS)
        elif c in ("perp_race", "vic_race"):
            v = recode(v, SHOOTING_RACE_LABELS)
        elif c in ("perp_sex", "vic_sex"):
            v = recode(v, SEX_LABELS)
        elif c == "precinct":
            v = to_int(v)
        cols.append(v.alias(c))
    return raw.select(*cols)


def stop_borough(c: str) -> Column:
    """A stop borough column conformed to borough names (other values pass)."""
    return recode(c, STOP_BOROUGH_CODES)


def stop_kept(boro: str = "stop_location_boro_name", patrol: str = "stop_location_patrol_boro_name") -> Column:
    """True when both borough columns of a raw stop conform to one of the five boroughs."""
    return F.coalesce(stop_borough(boro).isin(BOROUGHS), F.lit(False)) & F.coalesce(
        stop_borough(patrol).isin(BOROUGHS), F.lit(False)
    )


def stop_cleaned(c: str) -> Column:
    """The silver value of one of the forty cleaned stop columns, computed from the raw column."""
    if c in ("stop_location_boro_name", "stop_location_patrol_boro_name"):
        v = stop_borough(c)
    else:
        v = F.col(c)
    v = nullify_tokens(v, STOP_NULL_TOKENS)
    if c == "year2":
        v = recode(v, STOP_YEAR_LABELS)
    elif c == "suspect_race_description":
        v = recode(v, STOP_RACE_LABELS)
    elif c == "stop_location_precinct":
        v = to_int(v)
    return v


def silver_stops(raw: DataFrame) -> DataFrame:
    """Stop records with both borough columns conformed; rows whose boroughs do not conform are removed.

    Forty columns have their sentinels nulled, year and race labels are
    fixed, the date is parsed (an unparsable date fails the job) and the
    precinct typed.  Works on batch and streaming input alike.
    """
    kept = raw.where(stop_kept())
    return kept.select(
        parse_date_any("stop_frisk_date", [US_DATE, ISO_DATE], "stop_frisk_date").alias("stop_frisk_date"),
        F.col("stop_frisk_time"),
        *[stop_cleaned(c).alias(c) for c in STOP_NULLED_COLUMNS],
    )


def silver_force_incidents(raw: DataFrame) -> DataFrame:
    """Use-of-force incidents with a patrol borough, codes mapped to borough names, date and precinct typed.

    Unknown patrol codes are kept unchanged.  An unparsable date fails the job.
    """
    return raw.where(F.col("patrol_borough").isNotNull()).select(
        "tri_incident_number",
        "forcetype",
        parse_date_any("occurrence_date", [US_DATE, ISO_DATE], "occurrence_date").alias("occurrence_date"),
        to_int("incident_pct").alias("incident_pct"),
        recode("patrol_borough", PATROL_BOROUGH_CODES).alias("patrol_borough"),
    )


def silver_force_subjects(raw: DataFrame) -> DataFrame:
    """Use-of-force subjects: injury columns dropped, the UNK gender nulled, two race labels conformed."""
    return raw.select(
        "tri_incident_number",
        "age",
        nullify_tokens("subject_gender", [SUBJECT_GENDER_UNKNOWN]).alias("subject_gender"),
        recode("subject_race", SUBJECT_RACE_LABELS).alias("subject_race"),
        "force_against_mos",
    )


def rejected_rows(stops_raw: DataFrame, incidents_raw: DataFrame, stops_name: str, incidents_name: str) -> DataFrame:
    """Raw rows removed by the silver stop and force-incident jobs, with the reason and offending text.

    Silver rows plus rejected rows equal raw rows, per table.
    """
    boro_ok = F.coalesce(stop_borough("stop_location_boro_name").isin(BOROUGHS), F.lit(False))
    patrol_ok = F.coalesce(stop_borough("stop_location_patrol_boro_name").isin(BOROUGHS), F.lit(False))
    stops = stops_raw.where(~(boro_ok & patrol_ok)).select(
        F.lit(stops_name).alias("table_name"),
        "_raw_id",
        F.when(~boro_ok & ~patrol_ok, "both").when(~boro_ok, "boro_name").otherwise("patrol_boro_name").alias("reason"),
        F.when(~boro_ok, F.col("stop_location_boro_name"))
        .otherwise(F.col("stop_location_patrol_boro_name"))
        .alias("raw_value"),
    )
    incidents = incidents_raw.where(F.col("patrol_borough").isNull()).select(
        F.lit(incidents_name).alias("table_name"),
        "_raw_id",
        F.lit("patrol_borough_null").alias("reason"),
        F.lit(None).cast("string").alias("raw_value"),
    )
    return stops.unionByName(incidents)


def stops_cleaning_audit(raw: DataFrame) -> DataFrame:
    """Per cleaned stop column: NULLs before, sentinel hits, NULLs after, rows in and rows kept.

    One aggregate pass over the raw table computes all forty columns.
    """
    keep = stop_kept()
    aggs = [F.count("*").alias("rows_in"), F.count_if(keep).alias("rows_kept")]
    for i, c in enumerate(STOP_NULLED_COLUMNS):
        aggs += [
            F.count_if(keep & F.col(c).isNull()).alias(f"b{i}"),
            F.count_if(keep & F.col(c).isin(STOP_NULL_TOKENS)).alias(f"s{i}"),
            F.count_if(keep & stop_cleaned(c).isNull()).alias(f"a{i}"),
        ]
    parts = ", ".join(f"'{c}', b{i}, s{i}, a{i}, rows_in, rows_kept" for i, c in enumerate(STOP_NULLED_COLUMNS))
    expr = (
        f"stack({len(STOP_NULLED_COLUMNS)}, {parts}) "
        "as (column_name, nulls_before, sentinel_hits, nulls_after, rows_in, rows_kept)"
    )
    return raw.agg(*aggs).select(F.expr(expr))
