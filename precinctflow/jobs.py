"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds either raw tables (`<base>/<table>.parquet`) or what
`medallion_refresh` published.  From raw tables, the layer tables a report
needs are built inside its plan, so each job runs on its own; from published
ones they are read as they are, and nothing is cleaned again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinctflow.operators.profiling import (
    approx_distinct_counts,
    approx_quantiles,
    describe_numeric,
    distinct_counts,
    distinct_values,
    null_percentages,
)
from precinctflow.plans import complaint_reports as cr
from precinctflow.plans import force_reports as fr
from precinctflow.plans import activity, gold, quality, silver, sync_profiles
from precinctflow.plans import stop_reports as sr
from precinctflow.plans.city_events import city_events
from precinctflow.plans.complaints import complaints_refresh as refresh_complaints
from precinctflow.plans.complaints import conform_offenses, silver_complaints as build_silver_complaints
from precinctflow.plans.explore import explore_force as build_explore_force
from precinctflow.plans.explore import explore_stops as build_explore_stops
from precinctflow.plans.explore import stops_head_tail as first_and_last_stops
from precinctflow.plans.near_repeats import near_repeats
from precinctflow.plans.refresh import medallion_refresh as run_refresh
from precinctflow.plans.sql_query import VICTIMS_BY_NEIGHBORHOOD, query_tables
from precinctflow.schemas import (
    COMPLAINTS,
    EXPLORE_STOP_COLUMNS,
    FORCE_INCIDENTS,
    FORCE_SUBJECTS,
    LANDED_TABLES,
    PRECINCTS,
    RAW_TABLES,
    SHOOTING_CATEGORICAL,
    SHOOTINGS,
    STOPS,
)
from precinctflow.session import run_folder
from precinctflow.sources import current
from precinctflow.sources.store import is_published, publish, published_or_built, read_published
from precinctflow.sources.tables import read_raw, table_path
from precinctflow.streaming.incremental import silver_stops_stream

# Numeric text columns of the raw stops that the describe profiles read.
STOP_NUMERIC_COLUMNS = [
    "suspect_reported_age",
    "suspect_height",
    "suspect_weight",
    "stop_duration_minutes",
    "observed_duration_minutes",
]
QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
COMPLAINT_SEED = 0


# ---- layer tables -------------------------------------------------------------------------------


def silver_precincts(spark: SparkSession, base: str) -> DataFrame:
    """Precinct-to-neighborhoods mapping without ingestion columns."""
    return published_or_built(
        spark, base, "silver", "precincts", lambda: silver.silver_precincts(read_raw(spark, base, PRECINCTS))
    )


def silver_shootings(spark: SparkSession, base: str) -> DataFrame:
    """Shooting victim rows cleaned into the silver shootings table."""
    return published_or_built(
        spark, base, "silver", "shootings", lambda: silver.silver_shootings(read_raw(spark, base, SHOOTINGS))
    )


def silver_stops(spark: SparkSession, base: str) -> DataFrame:
    """Stop records cleaned into the silver stops table."""
    return published_or_built(
        spark, base, "silver", "stops", lambda: silver.silver_stops(read_raw(spark, base, STOPS))
    )


def silver_force_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Use-of-force incidents cleaned into silver."""
    return published_or_built(
        spark, base, "silver", "force_incidents", lambda: silver.silver_force_incidents(read_raw(spark, base, FORCE_INCIDENTS))
    )


def silver_force_subjects(spark: SparkSession, base: str) -> DataFrame:
    """Use-of-force subjects cleaned into silver."""
    return published_or_built(
        spark, base, "silver", "force_subjects", lambda: silver.silver_force_subjects(read_raw(spark, base, FORCE_SUBJECTS))
    )


def silver_complaints(spark: SparkSession, base: str) -> DataFrame:
    """Complaints cleaned, with unknown demographics imputed by seeded proportional draws."""
    return published_or_built(
        spark, base, "silver", "complaints", lambda: build_silver_complaints(read_raw(spark, base, COMPLAINTS), COMPLAINT_SEED)
    )


def _complaints_fixed(spark: SparkSession, base: str) -> DataFrame:
    """Silver complaints for reports that never read the imputed demographic columns."""
    return published_or_built(
        spark, base, "silver", "complaints", lambda: build_silver_complaints(read_raw(spark, base, COMPLAINTS), COMPLAINT_SEED, impute=False)
    )


def complaints_offense_conform(spark: SparkSession, base: str) -> DataFrame:
    """Usable complaints with offense labels conformed to the fifteen analysed categories."""
    return conform_offenses(read_raw(spark, base, COMPLAINTS)).select("cmplnt_num", "ofns_desc")


def gold_force_combined(spark: SparkSession, base: str) -> DataFrame:
    """Silver force incidents joined to their subjects."""
    return published_or_built(
        spark, base, "gold", "force_combined", lambda: gold.gold_force_combined(silver_force_incidents(spark, base), silver_force_subjects(spark, base))
    )


def gold_precincts(spark: SparkSession, base: str) -> DataFrame:
    """Silver precincts published unchanged."""
    return published_or_built(
        spark, base, "gold", "precincts", lambda: silver_precincts(spark, base)
    )


def gold_shootings(spark: SparkSession, base: str) -> DataFrame:
    """Silver shootings published unchanged."""
    return published_or_built(
        spark, base, "gold", "shootings", lambda: silver_shootings(spark, base)
    )


def force_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Gold force rows with neighborhoods, age category and collapsed weapon label."""
    return gold.force_enriched(gold_force_combined(spark, base), gold_precincts(spark, base))


def explore_force(spark: SparkSession, base: str) -> DataFrame:
    """Exploration-path force data (complete incidents joined to median-filled subjects)."""
    return published_or_built(
        spark, base, "explore", "force", lambda: build_explore_force(read_raw(spark, base, FORCE_INCIDENTS), read_raw(spark, base, FORCE_SUBJECTS))
    )


def explore_stops_full(spark: SparkSession, base: str) -> DataFrame:
    """Exploration-path stops with every business column kept."""
    return published_or_built(
        spark, base, "explore", "stops", lambda: build_explore_stops(read_raw(spark, base, STOPS))
    )


def explore_stops(spark: SparkSession, base: str) -> DataFrame:
    """Exploration-path stops (the reported columns)."""
    return explore_stops_full(spark, base).select(*EXPLORE_STOP_COLUMNS)


def _weapons(spark: SparkSession, base: str) -> DataFrame:
    force = gold.weapon_force_rows(gold_force_combined(spark, base))
    return gold.weapons(gold.force_enriched(force, gold_precincts(spark, base)))


# ---- gold links and their sizes -----------------------------------------------------------------


def _link(spark: SparkSession, base: str, name: str) -> DataFrame:
    return gold.link_by_name(name, silver_shootings(spark, base), gold_force_combined(spark, base), silver_stops(spark, base))


def gold_shootings_stops_date(spark: SparkSession, base: str) -> DataFrame:
    """Every silver shooting row paired with every silver stop on the same date."""
    return _link(spark, base, "shootings_stops_date")


def gold_shootings_stops_borough(spark: SparkSession, base: str) -> DataFrame:
    """Every silver shooting row paired with every silver stop in the same borough (quadratic)."""
    return _link(spark, base, "shootings_stops_borough")


def gold_shootings_stops_precinct(spark: SparkSession, base: str) -> DataFrame:
    """Every silver shooting row paired with every silver stop in the same precinct."""
    return _link(spark, base, "shootings_stops_precinct")


def gold_force_stops_date(spark: SparkSession, base: str) -> DataFrame:
    """Every gold force row paired with every silver stop on the same date."""
    return _link(spark, base, "force_stops_date")


def gold_force_stops_borough(spark: SparkSession, base: str) -> DataFrame:
    """Every gold force row paired with every silver stop with the same patrol borough (quadratic)."""
    return _link(spark, base, "force_stops_borough")


def gold_force_stops_precinct(spark: SparkSession, base: str) -> DataFrame:
    """Every gold force row paired with every silver stop in the same precinct."""
    return _link(spark, base, "force_stops_precinct")


def gold_join_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Input and output sizes of the six gold links, computed from per-key counts."""
    return gold.link_sizes(silver_shootings(spark, base), gold_force_combined(spark, base), silver_stops(spark, base))


def precinct_force_vs_stops(spark: SparkSession, base: str) -> DataFrame:
    """Per precinct on both sides, gold force rows and silver stops."""
    return gold.count_pair(
        gold_force_combined(spark, base), silver_stops(spark, base),
        "incident_pct", "stop_location_precinct", "precinct", "incident_count", "stop_count",
    ).select(F.col("precinct").cast("int").alias("precinct"), "incident_count", "stop_count")


def shootings_vs_stops_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Per date on both sides, shooting victim rows and silver stops."""
    return gold.count_pair(
        silver_shootings(spark, base), silver_stops(spark, base),
        "occur_date", "stop_frisk_date", "date", "victim_count", "stop_count",
    )


def borough_force_vs_stops(spark: SparkSession, base: str) -> DataFrame:
    """Per borough on both sides, gold force rows and silver stops by patrol borough."""
    return gold.count_pair(
        gold_force_combined(spark, base), silver_stops(spark, base),
        "patrol_borough", "stop_location_patrol_boro_name", "borough", "force_count", "stop_count",
    )


def precinct_year_activity(spark: SparkSession, base: str) -> DataFrame:
    """Yearly stops, shooting victims, force rows and complaints per precinct."""
    return gold.precinct_year_activity(
        silver_stops(spark, base), silver_shootings(spark, base),
        gold_force_combined(spark, base), _complaints_fixed(spark, base),
    )


def stops_around_shootings(spark: SparkSession, base: str) -> DataFrame:
    """Stops in each shooting's precinct in the week before, on the day and in the week after."""
    return activity.stops_around_shootings(silver_shootings(spark, base), silver_stops(spark, base))


def incident_density_grid(spark: SparkSession, base: str) -> DataFrame:
    """Complaints, shooting victims and stops per cell of a square grid, with those in the cells around it."""
    return activity.incident_density_grid(read_raw(spark, base, COMPLAINTS), read_raw(spark, base, SHOOTINGS), read_raw(spark, base, STOPS))


def stops_vs_suspects_by_race(spark: SparkSession, base: str) -> DataFrame:
    """Per precinct, the races of people stopped against those of suspects named in complaints."""
    return activity.stops_vs_suspects_by_race(silver_stops(spark, base), conform_offenses(read_raw(spark, base, COMPLAINTS)))


def complaints_period_report(spark: SparkSession, base: str) -> DataFrame:
    """Complaints per area and offense in the latest week, 28 days and year to date, against a year before."""
    return cr.period_report(_complaints_fixed(spark, base))


def near_repeat_complaints(spark: SparkSession, base: str) -> DataFrame:
    """Per offense, how often one complaint is soon followed by another close by, against chance."""
    return near_repeats(conform_offenses(read_raw(spark, base, COMPLAINTS)))


# ---- data quality -------------------------------------------------------------------------------


def _raw_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, base, name) for name in RAW_TABLES}


def bronze_schema_check(spark: SparkSession, base: str) -> DataFrame:
    """Missing or mistyped columns of the raw tables; empty when they conform."""
    return quality.schema_problems(spark, _raw_tables(spark, base))


def bronze_null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing values in every column of every raw table."""
    return quality.bronze_null_counts(_raw_tables(spark, base))


def bronze_column_info(spark: SparkSession, base: str) -> DataFrame:
    """Position, type and non-missing count of every column of every raw table."""
    return quality.bronze_column_info(_raw_tables(spark, base))


def null_like_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing or missing-looking values per text column of raw force incidents and complaints."""
    return quality.null_like_profile(
        {FORCE_INCIDENTS: read_raw(spark, base, FORCE_INCIDENTS), COMPLAINTS: read_raw(spark, base, COMPLAINTS)}
    )


def stops_null_percentages(spark: SparkSession, base: str) -> DataFrame:
    """Share of NULLs in every column of the raw stops."""
    return null_percentages(read_raw(spark, base, STOPS))


def stops_cleaning_audit(spark: SparkSession, base: str) -> DataFrame:
    """NULLs before, sentinel hits and NULLs after for each cleaned stop column."""
    return silver.stops_cleaning_audit(read_raw(spark, base, STOPS))


def silver_rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw stops and force incidents removed by silver cleaning, with the reason."""
    return silver.rejected_rows(read_raw(spark, base, STOPS), read_raw(spark, base, FORCE_INCIDENTS), STOPS, FORCE_INCIDENTS)


def shootings_distinct_values(spark: SparkSession, base: str) -> DataFrame:
    """Distinct values of the categorical silver shooting columns, NULL included."""
    return distinct_values(silver_shootings(spark, base), SHOOTING_CATEGORICAL)


def stops_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct values per silver stop column, NULL counted as a value."""
    return distinct_counts(silver_stops(spark, base))


def stops_distinct_counts_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct non-NULL values per silver stop column."""
    return approx_distinct_counts(silver_stops(spark, base))


def stops_numeric_describe(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, deviation, exact quartiles and extremes of the numeric text stop columns."""
    return describe_numeric(read_raw(spark, base, STOPS), STOP_NUMERIC_COLUMNS)


def stops_numeric_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate percentiles of the numeric text stop columns."""
    return approx_quantiles(read_raw(spark, base, STOPS), STOP_NUMERIC_COLUMNS, QUANTILE_PROBS)


def stops_head_tail(spark: SparkSession, base: str) -> DataFrame:
    """The first and the last five landed stops, in landing order."""
    return first_and_last_stops(read_raw(spark, base, STOPS))


def sync_column_profile(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Rows, missing values and distinct values so far of every landed column, per sync.

    With the same `root`, a later run profiles only the syncs that landed since.
    """
    folder = root or run_folder(spark, "sync_column_profile")
    report = None
    for table in LANDED_TABLES:
        sync_profiles.add_syncs(read_raw(spark, base, table), folder, table)
        rows = sync_profiles.profile_report(sync_profiles.stored_profiles(spark, folder, table))
        rows = rows.select(F.lit(table).alias("table_name"), "*")
        report = rows if report is None else report.unionAll(rows)
    return report


def force_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequencies of the categorical silver force columns, NULL included."""
    return quality.categorical_value_counts(
        {
            "incidents": (silver_force_incidents(spark, base), ["forcetype", "patrol_borough"]),
            "subjects": (silver_force_subjects(spark, base), ["subject_gender", "subject_race", "force_against_mos"]),
        }
    )


def stops_borough_counts(spark: SparkSession, base: str) -> DataFrame:
    """Raw stops by borough and patrol borough text, and whether silver keeps them."""
    return sr.borough_pairs(read_raw(spark, base, STOPS))


# ---- force reports ------------------------------------------------------------------------------


def force_gender_share(spark: SparkSession, base: str) -> DataFrame:
    """Count and percent of force rows by subject gender."""
    return fr.share_by(force_enriched(spark, base), "subject_gender")


def force_race_share(spark: SparkSession, base: str) -> DataFrame:
    """Count and percent of force rows by subject race."""
    return fr.share_by(force_enriched(spark, base), "subject_race")


def force_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Force rows per weekday, Monday = 0."""
    return fr.calendar_counts(force_enriched(spark, base), "occurrence_date", "weekday")


def force_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Force rows per calendar month."""
    return fr.calendar_counts(force_enriched(spark, base), "occurrence_date", "month")


def force_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Force rows per year."""
    return fr.calendar_counts(force_enriched(spark, base), "occurrence_date", "year")


def force_top_precincts(spark: SparkSession, base: str) -> DataFrame:
    """Per patrol borough, the ten precincts with the most force rows."""
    return fr.precinct_ranking(explore_force(spark, base), "patrol_borough", "incident_pct", 10, True)


def force_bottom_precincts(spark: SparkSession, base: str) -> DataFrame:
    """Per patrol borough, the ten precincts with the fewest force rows."""
    return fr.precinct_ranking(explore_force(spark, base), "patrol_borough", "incident_pct", 10, False)


def force_top_neighborhoods(spark: SparkSession, base: str) -> DataFrame:
    """Per patrol borough, the ten neighborhoods with the most force rows."""
    return fr.neighborhood_ranking(force_enriched(spark, base), 10, True)


def force_bottom_neighborhoods(spark: SparkSession, base: str) -> DataFrame:
    """Per patrol borough, the ten neighborhoods with the fewest force rows."""
    return fr.neighborhood_ranking(force_enriched(spark, base), 10, False)


def force_age_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Subject age over sixteen equal-width bins."""
    return fr.age_histogram(explore_force(spark, base))


def force_age_by_race(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of subject age per race."""
    return fr.age_by_race(explore_force(spark, base))


def force_against_officers(spark: SparkSession, base: str) -> DataFrame:
    """Force rows by the kind of force used against the officer."""
    return fr.ranked_counts(explore_force(spark, base), "force_against_mos")


def force_race_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Subject race against force used against the officer, zeros included."""
    return fr.race_crosstab(explore_force(spark, base))


def force_age_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Non-missing counts per column over force rows with age under 10."""
    return fr.age_outliers(explore_force(spark, base))


def force_by_age_category(spark: SparkSession, base: str) -> DataFrame:
    """Force rows per age category, all six shown, largest first."""
    return fr.by_age_category(force_enriched(spark, base))


def weapons_by_race(spark: SparkSession, base: str) -> DataFrame:
    """Weapon-against-officer rows by subject race."""
    return fr.ranked_counts(_weapons(spark, base), "subject_race")


def weapons_top_neighborhoods(spark: SparkSession, base: str) -> DataFrame:
    """Per patrol borough, the five neighborhoods with the most weapon-against-officer rows."""
    return fr.neighborhood_ranking(_weapons(spark, base), 5, True, "incident_count")


def weapons_by_age_category(spark: SparkSession, base: str) -> DataFrame:
    """Weapon-against-officer rows per age category in bin order."""
    return fr.weapons_by_age_category(_weapons(spark, base))


def weapons_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Weapon-against-officer rows per day of week, Monday to Sunday."""
    return fr.weapons_by_day(_weapons(spark, base))


def force_subjects_per_incident(spark: SparkSession, base: str) -> DataFrame:
    """How many silver force incidents have 0, 1, 2, ... subjects."""
    return fr.subjects_per_incident(silver_force_incidents(spark, base), silver_force_subjects(spark, base))


# ---- stop reports -------------------------------------------------------------------------------


def stops_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Stops per hour of day as a 24-bin histogram."""
    return sr.stops_by_hour(explore_stops(spark, base))


def stops_borough_share(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of stops by borough name as the exploration path spells it."""
    return sr.borough_share(explore_stops(spark, base))


def stops_age_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Suspects' reported age over sixteen equal-width bins."""
    return sr.stops_age_histogram(explore_stops(spark, base))


def frisks_by_borough(spark: SparkSession, base: str) -> DataFrame:
    """Stops by borough and frisk flag."""
    return sr.flag_split(explore_stops(spark, base), "stop_location_boro_name", "frisked_flag")


def frisks_by_race(spark: SparkSession, base: str) -> DataFrame:
    """Stops by suspect race and frisk flag."""
    return sr.flag_split(explore_stops(spark, base), "suspect_race_description", "frisked_flag")


def searches_by_race(spark: SparkSession, base: str) -> DataFrame:
    """Stops by suspect race and search flag."""
    return sr.flag_split(explore_stops(spark, base), "suspect_race_description", "searched_flag")


def frisks_by_build(spark: SparkSession, base: str) -> DataFrame:
    """Stops by suspect body build and frisk flag."""
    return sr.flag_split(explore_stops(spark, base), "suspect_body_build_type", "frisked_flag")


def frisk_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Weapon found, split by frisked."""
    return sr.outcome_counts(explore_stops(spark, base), ["frisked_flag", "weapon_found_flag"])


def search_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Weapon found, split by searched."""
    return sr.outcome_counts(explore_stops(spark, base), ["searched_flag", "weapon_found_flag"])


def search_frisk_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Weapon found, split by searched and frisked."""
    return sr.outcome_counts(explore_stops(spark, base), ["searched_flag", "frisked_flag", "weapon_found_flag"])


def stops_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Silver stops per year label, NULL kept."""
    return sr.stops_by_year(silver_stops(spark, base))


def stops_precinct_share(spark: SparkSession, base: str) -> DataFrame:
    """Per borough, each precinct's share of silver stops."""
    return sr.precinct_share(silver_stops(spark, base))


# ---- complaint reports --------------------------------------------------------------------------


def complaints_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Complaints per calendar month of the start date."""
    return cr.by_month(_complaints_fixed(spark, base))


def complaints_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Complaints per weekday of the start date."""
    return cr.by_weekday(_complaints_fixed(spark, base))


def complaints_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Complaints per hour of the start time."""
    return cr.by_hour(_complaints_fixed(spark, base))


def complaints_by_borough(spark: SparkSession, base: str) -> DataFrame:
    """Complaints per borough after filling boroughs from precinct ranges."""
    return cr.by_borough(_complaints_fixed(spark, base))


def complaints_top_precincts(spark: SparkSession, base: str) -> DataFrame:
    """Per borough, the ten precincts with the most complaints."""
    return cr.precincts(_complaints_fixed(spark, base), True)


def complaints_bottom_precincts(spark: SparkSession, base: str) -> DataFrame:
    """Per borough, the ten precincts with the fewest complaints."""
    return cr.precincts(_complaints_fixed(spark, base), False)


def complaints_by_offense(spark: SparkSession, base: str) -> DataFrame:
    """Complaints per conformed offense, largest first."""
    return cr.by_offense(_complaints_fixed(spark, base))


def offense_by_suspect_age(spark: SparkSession, base: str) -> DataFrame:
    """Complaints by offense and suspect age group."""
    return cr.offense_by(silver_complaints(spark, base), "susp_age_group")


def offense_by_victim_age(spark: SparkSession, base: str) -> DataFrame:
    """Complaints by offense and victim age group."""
    return cr.offense_by(silver_complaints(spark, base), "vic_age_group")


def offense_by_victim_sex(spark: SparkSession, base: str) -> DataFrame:
    """Complaints by offense and victim sex."""
    return cr.offense_by(silver_complaints(spark, base), "vic_sex")


def victim_vs_suspect_age(spark: SparkSession, base: str) -> DataFrame:
    """Complaints by victim age group against suspect age group."""
    return cr.two_way(silver_complaints(spark, base), "vic_age_group", "susp_age_group")


def victim_vs_suspect_race(spark: SparkSession, base: str) -> DataFrame:
    """Complaints by victim race against suspect race."""
    return cr.two_way(silver_complaints(spark, base), "vic_race", "susp_race")


def victim_race_top_precincts(spark: SparkSession, base: str) -> DataFrame:
    """Per borough and victim race, the five precincts with the most complaints."""
    return cr.victim_race_top_precincts(silver_complaints(spark, base))


def victim_race_mean_precinct(spark: SparkSession, base: str) -> DataFrame:
    """Mean precinct number of each (borough, victim race)'s top five precincts."""
    return cr.victim_race_mean_precinct(silver_complaints(spark, base))


def suspect_age_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Complaints per suspect age group after imputation."""
    return cr.distribution(silver_complaints(spark, base), "susp_age_group")


def victim_age_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Complaints per victim age group after imputation."""
    return cr.distribution(silver_complaints(spark, base), "vic_age_group")


def complaints_report_delay(spark: SparkSession, base: str) -> DataFrame:
    """Per offense, days between a complaint's start and its report."""
    return cr.report_delay(_complaints_fixed(spark, base))


# ---- jobs that write ----------------------------------------------------------------------------


def medallion_refresh(
    spark: SparkSession,
    base: str,
    root: str | None = None,
    with_links: bool = False,
    with_reports: bool = False,
    quarantine: bool = False,
) -> DataFrame:
    """Rebuild all silver and gold tables from the raw tables; one row per table.

    The tables are published under `root`, where a later run replaces them;
    without it, under a new folder of the shared one.  With `with_reports`,
    `root` can then stand in for `base` in every report of this module.
    """
    bronze = {name: read_raw(spark, base, name) for name in (STOPS, SHOOTINGS, FORCE_INCIDENTS, FORCE_SUBJECTS, PRECINCTS)}
    if with_reports:
        bronze[COMPLAINTS] = read_raw(spark, base, COMPLAINTS)
    return run_refresh(spark, bronze, root or run_folder(spark, "medallion_refresh"), with_links, with_reports, quarantine)


def silver_stops_incremental(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Clean new raw stop files as a stream into a silver table and return that table.

    `target` holds the table and the checkpoint: a later call with the same
    one adds only the files that arrived since.
    """
    folder = target or run_folder(spark, "silver_stops_incremental")
    query = silver_stops_stream(spark, f"{base}/{STOPS}.parquet", f"{folder}/silver_stops", f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/silver_stops")


def complaints_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Publish silver complaints and a quarantine table of those left out; rows by outcome."""
    folder = root or run_folder(spark, "complaints_refresh")
    return refresh_complaints(read_raw(spark, base, COMPLAINTS), folder, COMPLAINT_SEED)


def publish_force_reports(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Publish twelve force reports as tables, from the gold tables under `base`; one row per report.

    Where `base` holds raw tables, they are refreshed into `root` first.
    """
    folder = root or run_folder(spark, "publish_force_reports")
    if not is_published(spark, base):
        medallion_refresh(spark, base, folder)
        base = folder
    return fr.publish_business_reports(read_published(spark, base, "gold", "force_combined"), read_published(spark, base, "gold", "precincts"), folder)


def gold_city_events(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Publish all stops, shootings, force incidents and complaints as one gold table of events, and return it."""
    folder = root or run_folder(spark, "gold_city_events")
    publish(city_events(*(read_raw(spark, base, name) for name in (STOPS, SHOOTINGS, FORCE_INCIDENTS, COMPLAINTS))), folder, "gold", "events")
    return read_published(spark, folder, "gold", "events")


def merge_landed_syncs(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Bring the current tables of stops and force incidents up to date: one row per record, with its number of versions.

    With the same `root`, a later run merges only the syncs that landed since.
    """
    folder = root or run_folder(spark, "merge_landed_syncs")

    def records(table: str, key: str) -> DataFrame:
        current.bring_up_to_date(read_raw(spark, base, table), folder, table, key)
        return current.read_current(spark, folder, table).select(
            F.lit(table).alias("table_name"), F.col(key).alias("record_id"), "_raw_id", "_extracted_at", current.versions().alias("versions")
        )

    # The tables do not depend on each other, so they are merged side by side.
    with ThreadPoolExecutor(2) as pool:
        merge = inheritable_thread_target(spark)(records)
        stops, incidents = pool.map(merge, (STOPS, FORCE_INCIDENTS), ("stop_id_anony", "tri_incident_number"))
    return stops.unionAll(incidents)


def run_sql(spark: SparkSession, base: str, text: str = VICTIMS_BY_NEIGHBORHOOD, root: str | None = None) -> DataFrame:
    """Run a SQL query over `silver.NAME`, `gold.NAME` and the raw tables of `base`; by default, victims by neighborhood.

    `root` is where `medallion_refresh` published the layer tables; without it, they are refreshed first.
    """
    if root is None:
        root = run_folder(spark, "run_sql")
        medallion_refresh(spark, base, root)
    return query_tables(spark, text, root, {name: table_path(base, name) for name in RAW_TABLES})
