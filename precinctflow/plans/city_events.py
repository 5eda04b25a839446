"""One table of all public-safety events: stops, shootings, force incidents and complaints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinctflow.functions import parse_date_any, parse_date_lenient, recode, to_int, valid_time_text
from precinctflow.functions.dates import ISO_DATE, US_DATE
from precinctflow.functions.recode import range_label
from precinctflow.plans.activity import feet
from precinctflow.plans.silver import stop_borough, stop_cleaned
from precinctflow.rules import BOROUGHS, COMPLAINT_YEAR_RANGE, PATROL_BOROUGH_CODES, PRECINCT_RANGES

EVENT = {"event_date": "date", "event_time": "string", "precinct": "int", "borough": "string", "x": "bigint", "y": "bigint"}


def events_of(rows: DataFrame, kind: str, key: str, **found: Column) -> DataFrame:
    """Rows of one kind as events, one per id, with the number of rows that the id has (`source_rows`).

    Landed rows give the event of their latest extraction, ties going to the
    greater _raw_id.  Rows that were not landed give the smallest event, with
    missing values last.  Columns that a kind lacks are NULL.  A borough that is
    none of the five is read off the precinct number.
    """
    found = {name: found.get(name, F.lit(None)).cast(type_) for name, type_ in EVENT.items()}
    named = F.when(found["borough"].isin(BOROUGHS), found["borough"])
    found["borough"] = F.coalesce(named, range_label("precinct", PRECINCT_RANGES))
    landed = "_raw_id" in rows.columns
    order = F.struct("_extracted_at", "_raw_id") if landed else F.struct(*[F.struct(F.isnull(name), name) for name in EVENT])
    precinct = found.pop("precinct")
    shaped = rows.withColumn("precinct", precinct).select(
        F.col(key).cast("string").alias("event_id"), "precinct", *[c.alias(name) for name, c in found.items()],
        *(["_extracted_at", "_raw_id"] if landed else []),
    )
    pick = F.max_by if landed else F.min_by
    return shaped.groupBy(F.lit(kind).alias("event_kind"), "event_id").agg(
        pick(F.struct(*EVENT), order).alias("event"), F.count("*").alias("source_rows")
    ).select("event_kind", "event_id", "event.*", "source_rows")


def city_events(stops: DataFrame, shootings: DataFrame, incidents: DataFrame, complaints: DataFrame) -> DataFrame:
    """All events of the four raw tables in one layout; none is left out, and `source_rows` sums to their rows."""
    return events_of(
        stops, "stop", "stop_id_anony",
        event_date=parse_date_any("stop_frisk_date", [US_DATE, ISO_DATE], "stop_frisk_date"), event_time=valid_time_text("stop_frisk_time"),
        precinct=stop_cleaned("stop_location_precinct"), borough=stop_borough("stop_location_boro_name"),
        x=feet("stop_location_x"), y=feet("stop_location_y"),
    ).unionAll(events_of(
        shootings, "shooting", "incident_key",
        event_date=parse_date_any("occur_date", [US_DATE], "occur_date"), event_time=valid_time_text("occur_time"),
        precinct=to_int("precinct"), borough=F.col("boro"), x=feet("x_coord_cd"), y=feet("y_coord_cd"),
    )).unionAll(events_of(
        incidents, "force", "tri_incident_number",
        event_date=parse_date_any("occurrence_date", [US_DATE, ISO_DATE], "occurrence_date"),
        precinct=to_int("incident_pct"), borough=recode("patrol_borough", PATROL_BOROUGH_CODES),
    )).unionAll(events_of(
        complaints, "complaint", "cmplnt_num",
        event_date=parse_date_lenient("cmplnt_fr_dt", [US_DATE], COMPLAINT_YEAR_RANGE), event_time=valid_time_text("cmplnt_fr_tm"),
        precinct=F.col("addr_pct_cd"), borough=F.col("boro_nm"), x=F.col("x_coord_cd"), y=F.col("y_coord_cd"),
    ))
