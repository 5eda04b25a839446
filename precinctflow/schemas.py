"""Table names and column layouts of the bronze, silver and gold tables."""

from __future__ import annotations

# Raw (bronze) tables as landed.
STOPS = "stop_reports"
SHOOTINGS = "shooting_reports"
FORCE_INCIDENTS = "force_incident_reports"
FORCE_SUBJECTS = "force_subject_reports"
PRECINCTS = "precinct_areas"
COMPLAINTS = "complaint_records"

RAW_TABLES = [STOPS, SHOOTINGS, FORCE_INCIDENTS, FORCE_SUBJECTS, PRECINCTS, COMPLAINTS]
LANDED_TABLES = [STOPS, SHOOTINGS, FORCE_INCIDENTS, FORCE_SUBJECTS, PRECINCTS]

# Ingestion columns added when a table is landed.
INGESTION_COLUMNS = ["_raw_id", "_extracted_at", "_meta"]
INGESTION_TYPES = {"_raw_id": "string", "_extracted_at": "timestamp_ntz", "_meta": "string"}

# Silver stops: the date, the time, then the forty columns whose sentinels are nulled.
STOP_NULLED_COLUMNS = [
    "suspect_weight",
    "stop_location_sector_code",
    "stop_location_street_name",
    "stop_duration_minutes",
    "suspect_sex",
    "ask_for_consent_flg",
    "stop_location_x",
    "stop_location_y",
    "day2",
    "weapon_found_flag",
    "month2",
    "frisked_flag",
    "suspect_hair_color",
    "suspect_arrest_offense",
    "officer_in_uniform_flag",
    "jurisdiction_code",
    "searched_flag",
    "suspected_crime_description",
    "suspect_height",
    "suspects_actions_decription_flag",
    "supervising_officer_rank",
    "stop_location_full_address",
    "other_contraband_flag",
    "suspect_body_build_type",
    "demeanor_of_person_stopped",
    "suspect_arrested_flag",
    "suspect_race_description",
    "suspect_reported_age",
    "suspect_eye_color",
    "observed_duration_minutes",
    "consent_given_flg",
    "stop_was_initiated",
    "search_basis_outline_flag",
    "issuing_officer_rank",
    "officer_explained_stop_flag",
    "stop_location_precinct",
    "suspect_other_description",
    "stop_location_patrol_boro_name",
    "stop_location_boro_name",
    "year2",
]
SILVER_STOP_COLUMNS = ["stop_frisk_date", "stop_frisk_time", *STOP_NULLED_COLUMNS]

# Columns the exploration path removes from stops.
EXPLORE_STOP_DROPPED = [
    "issuing_officer_command_code",
    "supervising_officer_command_code",
    "jurisdiction_description",
    "record_status_code",
    "stop_location_apartment",
]
EXPLORE_STOP_COLUMNS = [
    "stop_id_anony",
    "stop_frisk_date",
    "stop_frisk_time",
    "stop_location_boro_name",
    "stop_location_patrol_boro_name",
    "stop_location_precinct",
    "suspect_sex",
    "suspect_race_description",
    "suspect_reported_age",
    "suspect_body_build_type",
    "frisked_flag",
    "searched_flag",
    "weapon_found_flag",
    "stop_frisk_hour",
]

# Silver shootings keep fifteen columns; the date is parsed, the other fourteen cleaned.
SILVER_SHOOTING_COLUMNS = [
    "incident_key",
    "occur_date",
    "occur_time",
    "boro",
    "precinct",
    "location_desc",
    "statistical_murder_flag",
    "perp_age_group",
    "perp_sex",
    "perp_race",
    "vic_age_group",
    "vic_sex",
    "vic_race",
    "latitude",
    "longitude",
]
SHOOTING_DROPPED = [
    "x_coord_cd",
    "y_coord_cd",
    "lon_lat",
    "jurisdiction_code",
    "loc_of_occur_desc",
    "loc_classfctn_desc",
]
SHOOTING_CATEGORICAL = [
    "boro",
    "location_desc",
    "statistical_murder_flag",
    "perp_age_group",
    "perp_sex",
    "perp_race",
    "vic_age_group",
    "vic_sex",
    "vic_race",
]

FORCE_INCIDENT_BUSINESS = [
    "tri_incident_number",
    "forcetype",
    "occurrence_date",
    "incident_pct",
    "patrol_borough",
    "basisforencounter",
    "yearmonthshort",
]
SILVER_FORCE_INCIDENT_COLUMNS = [
    "tri_incident_number",
    "forcetype",
    "occurrence_date",
    "incident_pct",
    "patrol_borough",
]
FORCE_SUBJECT_BUSINESS = [
    "tri_incident_number",
    "subject_injured",
    "subject_injury_level",
    "subject_used_force",
    "age",
    "subject_gender",
    "subject_race",
    "force_against_mos",
]
FORCE_SUBJECT_DROPPED = ["subject_injured", "subject_injury_level", "subject_used_force"]
SILVER_FORCE_SUBJECT_COLUMNS = [
    "tri_incident_number",
    "age",
    "subject_gender",
    "subject_race",
    "force_against_mos",
]
GOLD_FORCE_COLUMNS = [
    "tri_incident_number",
    "forcetype",
    "occurrence_date",
    "incident_pct",
    "patrol_borough",
    "age",
    "subject_gender",
    "subject_race",
    "force_against_mos",
]
EXPLORE_FORCE_COLUMNS = [
    "tri_incident_number",
    "forcetype",
    "occurrence_date",
    "incident_pct",
    "patrol_borough",
    "basisforencounter",
    "age",
    "subject_gender",
    "subject_race",
    "force_against_mos",
]

# Complaint export columns and their CSV-inferred types, in file order.
COMPLAINT_TYPES = {
    "cmplnt_num": "bigint",
    "addr_pct_cd": "bigint",
    "boro_nm": "string",
    "cmplnt_fr_dt": "string",
    "cmplnt_fr_tm": "string",
    "cmplnt_to_dt": "string",
    "cmplnt_to_tm": "string",
    "crm_atpt_cptd_cd": "string",
    "hadevelopt": "string",
    "housing_psa": "string",
    "jurisdiction_code": "string",
    "juris_desc": "string",
    "ky_cd": "bigint",
    "law_cat_cd": "string",
    "loc_of_occur_desc": "string",
    "ofns_desc": "string",
    "parks_nm": "string",
    "patrol_boro": "string",
    "pd_cd": "bigint",
    "pd_desc": "string",
    "prem_typ_desc": "string",
    "rpt_dt": "string",
    "station_name": "string",
    "susp_age_group": "string",
    "susp_race": "string",
    "susp_sex": "string",
    "vic_age_group": "string",
    "vic_race": "string",
    "vic_sex": "string",
    "transit_district": "string",
    "x_coord_cd": "bigint",
    "y_coord_cd": "bigint",
    "latitude": "double",
    "longitude": "double",
    "lat_lon": "string",
    "new_georeferenced_column": "string",
}
COMPLAINT_SCHEMA_DDL = ", ".join(f"{name} {kind}" for name, kind in COMPLAINT_TYPES.items())

COMPLAINT_DEMOGRAPHICS = [
    "vic_age_group",
    "susp_age_group",
    "vic_race",
    "susp_race",
    "vic_sex",
    "susp_sex",
]
SILVER_COMPLAINT_COLUMNS = [
    "cmplnt_num",
    "addr_pct_cd",
    "latitude",
    "longitude",
    "cmplnt_fr_dt",
    "cmplnt_fr_tm",
    "rpt_dt",
    "boro_nm",
    "ofns_desc",
    "pd_desc",
    "prem_typ_desc",
    *COMPLAINT_DEMOGRAPHICS,
]

# Business columns of the shooting records, in landed order.
SHOOTING_BUSINESS = [
    "incident_key",
    "occur_date",
    "occur_time",
    "boro",
    "loc_of_occur_desc",
    "precinct",
    "jurisdiction_code",
    "loc_classfctn_desc",
    "location_desc",
    "statistical_murder_flag",
    "perp_age_group",
    "perp_sex",
    "perp_race",
    "vic_age_group",
    "vic_sex",
    "vic_race",
    "x_coord_cd",
    "y_coord_cd",
    "latitude",
    "longitude",
    "lon_lat",
]

# Stop columns read by the silver and exploration jobs (the two borough columns included).
STOP_INPUT_COLUMNS = sorted(
    set(SILVER_STOP_COLUMNS)
    | set(EXPLORE_STOP_COLUMNS[:-1])
    | set(EXPLORE_STOP_DROPPED)
)


def expected_bronze_types() -> dict[str, dict[str, str]]:
    """Columns and Spark type names each raw table must carry before cleaning."""
    landed = {
        STOPS: {c: "string" for c in STOP_INPUT_COLUMNS},
        SHOOTINGS: {c: "string" for c in SHOOTING_BUSINESS},
        FORCE_INCIDENTS: {c: "string" for c in FORCE_INCIDENT_BUSINESS},
        FORCE_SUBJECTS: {c: "string" for c in FORCE_SUBJECT_BUSINESS},
        PRECINCTS: {"precinct": "bigint", "neighborhoods": "string"},
    }
    out = {name: {**INGESTION_TYPES, **cols} for name, cols in landed.items()}
    out[COMPLAINTS] = dict(COMPLAINT_TYPES)
    return out
