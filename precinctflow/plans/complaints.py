"""Complaint exports to the silver complaints table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinctflow.functions import clamp_domain, fill_from_ranges, parse_date_lenient, recode, valid_time_text
from precinctflow.functions.dates import US_DATE
from precinctflow.operators.impute import impute_proportional, number_copies
from precinctflow.rules import (
    COMPLAINT_AGE_GROUPS,
    COMPLAINT_NULL_PD_DESC,
    COMPLAINT_NULL_TEXT,
    COMPLAINT_RACES,
    COMPLAINT_SEXES,
    COMPLAINT_YEAR_RANGE,
    OFFENSE_RENAMES,
    OFFENSES_KEPT,
    PRECINCT_RANGES,
    UNKNOWN,
)
from precinctflow.schemas import SILVER_COMPLAINT_COLUMNS
from precinctflow.sources.store import commit, new_version, version_path, write_side_by_side

# What becomes of a complaint in a refresh.
PUBLISHED = "published"
LOCATION_MISSING = "location_missing"
OFFENSE_MISSING = "offense_missing"
OFFENSE_NOT_ANALYSED = "offense_not_analysed"

# Known values each demographic column may take; anything else is UNKNOWN and imputed.
DEMOGRAPHIC_DOMAINS = {
    "vic_age_group": COMPLAINT_AGE_GROUPS,
    "susp_age_group": COMPLAINT_AGE_GROUPS,
    "vic_race": COMPLAINT_RACES,
    "susp_race": COMPLAINT_RACES,
    "vic_sex": COMPLAINT_SEXES,
    "susp_sex": COMPLAINT_SEXES,
}


def conform_offenses(raw: DataFrame) -> DataFrame:
    """Usable complaints (precinct and coordinates present, offense given) with offense labels conformed.

    Exact repeats stay.  Only the fifteen analysed categories are kept.
    """
    usable = raw.where(
        F.col("addr_pct_cd").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~F.col("ofns_desc").eqNullSafe(COMPLAINT_NULL_TEXT)
    )
    renamed = usable.withColumn("ofns_desc", recode("ofns_desc", OFFENSE_RENAMES))
    return renamed.where(F.col("ofns_desc").isin(OFFENSES_KEPT))


def silver_complaints(raw: DataFrame, seed: int = 0, with_flags: bool = False, impute: bool = True) -> DataFrame:
    """Cleaned complaints: conformed offenses, typed dates and precinct, boroughs filled, demographics imputed.

    Demographic values outside their domain become UNKNOWN and each UNKNOWN
    cell is replaced by a seeded draw from that column's known shares (see
    `impute_proportional`); `with_flags` adds `<column>_imputed` flags.
    Reports that never read the demographic columns pass `impute=False` and
    skip the extra pass that counts known values.
    """
    # Rows that differ anywhere draw independently.
    hashed = raw.withColumn("_row", F.xxhash64(*[F.col(f"`{c}`") for c in raw.columns]))
    typed = conform_offenses(hashed).select(
        "cmplnt_num",
        F.col("addr_pct_cd").cast("int").alias("addr_pct_cd"),
        "latitude",
        "longitude",
        parse_date_lenient("cmplnt_fr_dt", [US_DATE], COMPLAINT_YEAR_RANGE).alias("cmplnt_fr_dt"),
        valid_time_text("cmplnt_fr_tm").alias("cmplnt_fr_tm"),
        parse_date_lenient("rpt_dt", [US_DATE], COMPLAINT_YEAR_RANGE).alias("rpt_dt"),
        fill_from_ranges("boro_nm", "addr_pct_cd", PRECINCT_RANGES, COMPLAINT_NULL_TEXT).alias("boro_nm"),
        "ofns_desc",
        F.when(F.col("pd_desc") == COMPLAINT_NULL_TEXT, F.lit(COMPLAINT_NULL_PD_DESC))
        .otherwise(F.col("pd_desc"))
        .alias("pd_desc"),
        "prem_typ_desc",
        *[clamp_domain(c, dom, UNKNOWN).alias(c) for c, dom in DEMOGRAPHIC_DOMAINS.items()],
        "_row",
    )
    if not impute:
        return typed.select(*SILVER_COMPLAINT_COLUMNS)
    # Exact repeats are numbered apart, but only where there is something to draw.
    incomplete = F.lit(UNKNOWN).isin(*[F.col(c) for c in DEMOGRAPHIC_DOMAINS])
    numbered = number_copies(typed.where(incomplete), "_copy")
    complete = typed.where(~incomplete).withColumn("_copy", F.lit(0).cast("long"))
    imputed = impute_proportional(
        numbered.unionByName(complete), DEMOGRAPHIC_DOMAINS, ["_row", "_copy"], UNKNOWN, seed,
        "_imputed" if with_flags else None, source=typed,
    )
    flags = [f"{c}_imputed" for c in DEMOGRAPHIC_DOMAINS] if with_flags else []
    return imputed.select(*SILVER_COMPLAINT_COLUMNS, *flags)


def left_out_complaints(raw: DataFrame) -> DataFrame:
    """Complaints that `silver_complaints` leaves out, unchanged, with the first reason that holds (`reason`)."""
    placed = F.col("addr_pct_cd").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    kept = F.coalesce(recode("ofns_desc", OFFENSE_RENAMES).isin(OFFENSES_KEPT), F.lit(False))
    reason = (
        F.when(~placed, LOCATION_MISSING)
        .when(F.col("ofns_desc") == COMPLAINT_NULL_TEXT, OFFENSE_MISSING)
        .when(~kept, OFFENSE_NOT_ANALYSED)
    )
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def complaints_refresh(raw: DataFrame, root: str, seed: int = 0) -> DataFrame:
    """Publish `silver.complaints`, and the complaints left out as `quarantine.complaints`, in one commit.

    A failed or stopped run raises and leaves the earlier pair of tables
    readable; a rerun gives the same rows.  Returns (outcome, row_count): how
    many complaints were published, and how many left out for each reason.
    """
    spark, version = raw.sparkSession, new_version()
    written = write_side_by_side(spark, {
        ("silver", "complaints"): lambda: silver_complaints(raw, seed),
        ("quarantine", "complaints"): lambda: left_out_complaints(raw),
    }, root, version)
    commit(spark, root, version, written, "complaints_refresh")
    reasons = spark.read.parquet(version_path(root, "quarantine", "complaints", version)).groupBy("reason").count().collect()
    counts = {PUBLISHED: written[0][2], LOCATION_MISSING: 0, OFFENSE_MISSING: 0, OFFENSE_NOT_ANALYSED: 0}
    counts |= {row["reason"]: row["count"] for row in reasons}
    return spark.createDataFrame(list(counts.items()), "outcome string, row_count bigint")
