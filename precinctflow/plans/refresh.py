"""Rebuild every silver and gold table from the landed bronze tables, in dependency order.

All tables are published as one new version (see `precinctflow.sources.store`),
so a rerun gives the same rows, a run that stops or fails leaves the previously
published tables intact and readable, and no reader sees half a refresh.  Gold tables read the silver
versions of the same run, which also cuts the lineage between layers.  Tables
that do not depend on each other are written side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from precinctflow.plans import gold, quality, silver
from precinctflow.plans.complaints import silver_complaints
from precinctflow.plans.explore import explore_force, explore_stops
from precinctflow.schemas import COMPLAINTS, FORCE_INCIDENTS, FORCE_SUBJECTS, PRECINCTS, SHOOTINGS, STOPS
from precinctflow.sources.store import commit, new_version, version_path, write_side_by_side

JOB = "medallion_refresh"


def medallion_refresh(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    root: str,
    with_links: bool = False,
    with_reports: bool = False,
    quarantine: bool = False,
) -> DataFrame:
    """Publish five silver and three gold tables (and, when asked, the six gold links); one row per table.

    Stops before writing anything when a landed table fails the schema check.
    With `with_reports`, silver complaints and the two exploration tables are
    published too, so that every report can be made from published tables.
    With `quarantine`, the raw rows that silver cleaning removes are also
    published as `quarantine.rejected_rows`, so nothing disappears silently.
    Returns (layer, table_name, row_count).
    """
    quality.require_schemas(spark, bronze)
    version = new_version()

    def read(layer: str, name: str) -> DataFrame:
        return spark.read.parquet(version_path(root, layer, name, version))

    cleaned = {
        ("silver", "precincts"): lambda: silver.silver_precincts(bronze[PRECINCTS]),
        ("silver", "shootings"): lambda: silver.silver_shootings(bronze[SHOOTINGS]),
        ("silver", "stops"): lambda: silver.silver_stops(bronze[STOPS]),
        ("silver", "force_incidents"): lambda: silver.silver_force_incidents(bronze[FORCE_INCIDENTS]),
        ("silver", "force_subjects"): lambda: silver.silver_force_subjects(bronze[FORCE_SUBJECTS]),
    }
    if with_reports:
        cleaned |= {
            ("silver", "complaints"): lambda: silver_complaints(bronze[COMPLAINTS]),
            ("explore", "force"): lambda: explore_force(bronze[FORCE_INCIDENTS], bronze[FORCE_SUBJECTS]),
            ("explore", "stops"): lambda: explore_stops(bronze[STOPS]),
        }
    if quarantine:
        cleaned["quarantine", "rejected_rows"] = lambda: silver.rejected_rows(
            bronze[STOPS], bronze[FORCE_INCIDENTS], STOPS, FORCE_INCIDENTS
        )
    written = write_side_by_side(spark, cleaned, root, version)
    written += write_side_by_side(spark, {
        ("gold", "force_combined"): lambda: gold.gold_force_combined(read("silver", "force_incidents"), read("silver", "force_subjects")),
        ("gold", "precincts"): lambda: read("silver", "precincts"),
        ("gold", "shootings"): lambda: read("silver", "shootings"),
    }, root, version)
    if with_links:
        sources = read("silver", "shootings"), read("gold", "force_combined"), read("silver", "stops")
        for name, *_ in gold.GOLD_LINKS:
            written += write_side_by_side(spark, {("gold", name): lambda name=name: gold.link_by_name(name, *sources)}, root, version)
    commit(spark, root, version, written, JOB)
    return spark.createDataFrame(written, "layer string, table_name string, row_count bigint")
