"""Use-of-force reports: shares, calendar counts, rankings and distributions.

Counts are of incident-subject rows (an incident with two subjects counts
twice), matching the combined table they are computed from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinctflow.functions import day_name, first_segment, weekday_monday0
from precinctflow.operators.profiling import long_form
from precinctflow.operators.ranking import rank_all, top_k_per_group
from precinctflow.operators.stats import (
    box_stats,
    crosstab_long,
    domain_counts,
    equal_width_histogram,
    group_counts,
    value_shares,
)
from precinctflow.plans.gold import force_enriched, weapons
from precinctflow.rules import AGE_CATEGORIES, AGE_UNKNOWN
from precinctflow.sources.store import commit, new_version, version_path, write_side_by_side

AGE_CATEGORY_LABELS = [name for _, _, name, _ in AGE_CATEGORIES] + [AGE_UNKNOWN[0]]
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def share_by(df: DataFrame, col: str) -> DataFrame:
    """(col, count, percent) over rows where `col` is not NULL."""
    return value_shares(df, col).select(col, "count", "percent")


def calendar_counts(df: DataFrame, date_col: str, part: str) -> DataFrame:
    """Rows per weekday (Monday = 0), month (1-12, pooled across years) or year of a date column."""
    fn = {"weekday": weekday_monday0, "month": F.month, "year": F.year}[part]
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(fn(date_col).cast("int").alias(part))
        .agg(F.count("*").alias("count"))
    )


def ranked_counts(df: DataFrame, col: str) -> DataFrame:
    """(col, count, rank) over non-NULL values; rank by count descending, ties by value."""
    return rank_all(group_counts(df, [col]), "count", [col])


def precinct_ranking(df: DataFrame, group: str, precinct: str, k: int, largest: bool) -> DataFrame:
    """Per group, the k precincts with the most (or fewest) rows; ties go to the smaller precinct."""
    counts = group_counts(df, [group, precinct])
    return top_k_per_group(counts, [group], "count", [precinct], k, largest).select(group, precinct, "count", "rank")


def neighborhood_ranking(
    df: DataFrame, k: int, largest: bool, count_name: str = "count"
) -> DataFrame:
    """Per patrol borough, the k neighborhood texts with the most (or fewest) rows, with a short name.

    Ranking uses the full text, so two texts with one short name stay two rows.
    """
    counts = group_counts(df, ["patrol_borough", "neighborhoods"])
    ranked = top_k_per_group(counts, ["patrol_borough"], "count", ["neighborhoods"], k, largest)
    return ranked.select(
        "patrol_borough",
        "neighborhoods",
        first_segment("neighborhoods").alias("short_neighborhood"),
        F.col("count").alias(count_name),
        "rank",
    )


def age_histogram(df: DataFrame, col: str = "age", bins: int = 16) -> DataFrame:
    return equal_width_histogram(df, col, bins)


def age_by_race(df: DataFrame) -> DataFrame:
    return box_stats(df, "subject_race", "age")


def race_crosstab(df: DataFrame) -> DataFrame:
    return crosstab_long(df, "subject_race", "force_against_mos")


def non_null_profile(df: DataFrame) -> DataFrame:
    """(column_name, non_null_count) for every column, in one aggregate."""
    row = df.agg(*[F.count(F.col(c)).alias(f"{i}__non_null_count") for i, c in enumerate(df.columns)])
    return long_form(row, df.columns, ["non_null_count"])


def age_outliers(explore: DataFrame, below: float = 10.0) -> DataFrame:
    """Non-NULL count of every column over rows whose age is under `below`."""
    return non_null_profile(explore.where(F.col("age") < below))


def by_age_category(enriched: DataFrame) -> DataFrame:
    """All six age categories, zeros included; rank by count descending, ties by bin order."""
    counts = domain_counts(enriched, "age_category", AGE_CATEGORY_LABELS)
    return rank_all(counts, "count", ["order"]).select(
        F.col("value").alias("age_category"), "count", "rank"
    )


def weapons_by_age_category(weapons: DataFrame) -> DataFrame:
    """Weapon rows per age category in bin order, Unknown last, zeros shown."""
    return domain_counts(weapons, "age_category", AGE_CATEGORY_LABELS).select(
        F.col("value").alias("age_category"), F.col("order").alias("age_category_order"), "count"
    )


def weapons_by_day(weapons: DataFrame) -> DataFrame:
    """Weapon rows per day of week, Monday to Sunday, zeros shown."""
    named = weapons.select(day_name("occurrence_date").alias("day_name"))
    return domain_counts(named, "day_name", DAY_NAMES).select(
        F.col("value").alias("day_name"), F.col("order").alias("day_order"), "count"
    )


def subjects_per_incident(incidents: DataFrame, subjects: DataFrame) -> DataFrame:
    """(subjects, incidents): how many distinct incident numbers have 0, 1, 2, ... subject rows.

    Subjects are counted per incident number first (partial aggregation), so
    the join that adds incidents without subjects carries one row per incident.
    """
    ids = incidents.where(F.col("tri_incident_number").isNotNull()).select("tri_incident_number").distinct()
    per = subjects.groupBy("tri_incident_number").agg(F.count("*").alias("n"))
    return (
        ids.join(per, "tri_incident_number", "left")
        .groupBy(F.coalesce("n", F.lit(0)).cast("int").alias("subjects"))
        .agg(F.count("*").alias("incidents"))
    )


def business_reports(enriched: DataFrame) -> dict[str, DataFrame]:
    """The reports that are published for the business, by name, from enriched force rows."""
    armed = weapons(enriched)
    return {
        "force_gender_share": share_by(enriched, "subject_gender"),
        "force_race_share": share_by(enriched, "subject_race"),
        "force_by_weekday": calendar_counts(enriched, "occurrence_date", "weekday"),
        "force_by_month": calendar_counts(enriched, "occurrence_date", "month"),
        "force_by_year": calendar_counts(enriched, "occurrence_date", "year"),
        "force_top_neighborhoods": neighborhood_ranking(enriched, 10, True),
        "force_bottom_neighborhoods": neighborhood_ranking(enriched, 10, False),
        "force_by_age_category": by_age_category(enriched),
        "weapons_by_race": ranked_counts(armed, "subject_race"),
        "weapons_top_neighborhoods": neighborhood_ranking(armed, 5, True, "incident_count"),
        "weapons_by_age_category": weapons_by_age_category(armed),
        "weapons_by_day": weapons_by_day(armed),
    }


def publish_business_reports(force: DataFrame, precincts: DataFrame, root: str) -> DataFrame:
    """Publish every business report as a table `reports.<name>` under `root`, from the gold tables.

    The gold rows are read and enriched once and kept in the executors while
    all reports are written side by side.  They are committed together: a
    report that fails raises and leaves all earlier ones readable.
    Returns (report, row_count, incident_rows), the latter the sum of its counts.
    """
    spark, version = force.sparkSession, new_version()
    enriched = force_enriched(force, precincts).persist()
    try:
        enriched.count()
        reports = business_reports(enriched)
        tables = {("reports", name): lambda report=report: report for name, report in reports.items()}
        written = write_side_by_side(spark, tables, root, version)
    finally:
        enriched.unpersist()
    commit(spark, root, version, written, "publish_force_reports")

    def summary(name: str, rows: int) -> tuple[str, int, int]:
        table = spark.read.parquet(version_path(root, "reports", name, version))
        count = "incident_count" if "incident_count" in table.columns else "count"
        return name, rows, table.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0]

    return spark.createDataFrame([summary(name, rows) for _, name, rows in written], "report string, row_count bigint, incident_rows bigint")
