"""Exploration-path tables: the force and stop data as the analysts' notebooks shape them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinctflow.functions import (
    hour_of_day,
    parse_date_any,
    recode_strict,
    title_case_words,
    to_int,
    to_number,
)
from precinctflow.functions.dates import ISO_DATE, US_DATE
from precinctflow.operators.cleaning import drop_missing, nullify
from precinctflow.operators.impute import impute_median
from precinctflow.operators.joins import join_using
from precinctflow.operators.ranking import head_and_tail
from precinctflow.rules import EXPLORE_NA_TOKENS, EXPLORE_STOP_NULL_TOKENS, TITLE_BOROUGH_CODES
from precinctflow.schemas import (
    EXPLORE_FORCE_COLUMNS,
    EXPLORE_STOP_COLUMNS,
    EXPLORE_STOP_DROPPED,
    FORCE_SUBJECT_DROPPED,
    INGESTION_COLUMNS,
)


def explore_force(incidents_raw: DataFrame, subjects_raw: DataFrame) -> DataFrame:
    """Complete incidents with title-case boroughs, joined to subjects whose missing ages take the median.

    Standard missing-value text counts as NULL in both tables.  The median is
    taken over all subject rows before the join, as an exact percentile in a
    scalar subquery.
    """
    incidents = drop_missing(nullify(incidents_raw.drop(*INGESTION_COLUMNS), EXPLORE_NA_TOKENS))
    incidents = incidents.select(
        "tri_incident_number",
        "forcetype",
        parse_date_any("occurrence_date", [US_DATE, ISO_DATE], "occurrence_date").alias("occurrence_date"),
        to_int("incident_pct").alias("incident_pct"),
        recode_strict("patrol_borough", TITLE_BOROUGH_CODES).alias("patrol_borough"),
        "basisforencounter",
    )
    subjects = nullify(subjects_raw.drop(*INGESTION_COLUMNS, *FORCE_SUBJECT_DROPPED), EXPLORE_NA_TOKENS)
    subjects = impute_median(subjects.withColumn("age", to_number("age")), "age")
    return join_using(incidents, subjects, "tri_incident_number").select(*EXPLORE_FORCE_COLUMNS)


def explore_stops(raw: DataFrame) -> DataFrame:
    """Stops with title-case boroughs, '(null)' and 'NaN' nulled, five administrative columns dropped, hour added.

    Nothing is removed.  The patrol column maps codes to title-case boroughs
    (anything else becomes NULL); the borough column is title-cased word by
    word before nulling, so '(null)' becomes '(Null)' and stays.
    """
    df = raw.drop(*INGESTION_COLUMNS, *EXPLORE_STOP_DROPPED).withColumns(
        {
            "stop_location_patrol_boro_name": recode_strict("stop_location_patrol_boro_name", TITLE_BOROUGH_CODES),
            "stop_location_boro_name": title_case_words("stop_location_boro_name"),
        }
    )
    df = nullify(df, EXPLORE_STOP_NULL_TOKENS)
    return df.withColumn("stop_frisk_hour", hour_of_day("stop_frisk_time"))


def stops_head_tail(raw: DataFrame, k: int = 5) -> DataFrame:
    """The first and last `k` landed stops in landing order, as the exploration path shows them."""
    picked = head_and_tail(raw, ["_extracted_at", "_raw_id"], k).withColumn("landed_id", F.col("_raw_id"))
    return explore_stops(picked).select("part", "position", F.col("landed_id").alias("_raw_id"), *EXPLORE_STOP_COLUMNS)
