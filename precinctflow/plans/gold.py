"""Silver to gold: combined force table, fact-to-fact links, their sizes and enriched force rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinctflow.functions import bucketize, collapse, to_number
from precinctflow.operators.joins import compare_counts, join_using, lookup, skew_join
from precinctflow.rules import AGE_CATEGORIES, AGE_UNKNOWN, WEAPON_LABELS, WEAPONS
from precinctflow.schemas import GOLD_FORCE_COLUMNS

# The six fact-to-fact links: name, left input, left key, right key (right is always silver stops).
GOLD_LINKS = [
    ("shootings_stops_date", "shootings", "occur_date", "stop_frisk_date"),
    ("shootings_stops_borough", "shootings", "boro", "stop_location_boro_name"),
    ("shootings_stops_precinct", "shootings", "precinct", "stop_location_precinct"),
    ("force_stops_date", "force", "occurrence_date", "stop_frisk_date"),
    ("force_stops_borough", "force", "patrol_borough", "stop_location_patrol_boro_name"),
    ("force_stops_precinct", "force", "incident_pct", "stop_location_precinct"),
]


def gold_force_combined(incidents: DataFrame, subjects: DataFrame) -> DataFrame:
    """Each silver incident joined to each of its subjects; the incident number appears once."""
    return join_using(incidents, subjects, "tri_incident_number").select(*GOLD_FORCE_COLUMNS)


def link(left: DataFrame, stops: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Every left row paired with every silver stop sharing the key; all columns of both kept.

    The output is quadratic in the rows per key, so the join splits hot keys
    across tasks (see `skew_join`).  Count it with `link_sizes` before
    materialising it.
    """
    return skew_join(left, stops, left_key, right_key)


def link_by_name(name: str, shootings: DataFrame, force: DataFrame, stops: DataFrame) -> DataFrame:
    for link_name, side, lk, rk in GOLD_LINKS:
        if link_name == name:
            return link(shootings if side == "shootings" else force, stops, lk, rk)
    raise KeyError(name)


def count_pair(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, key_name: str, left_name: str, right_name: str
) -> DataFrame:
    """Per key present on both sides, each side's row count (NULL keys ignored)."""
    return compare_counts(left, right, left_key, right_key, left_name, right_name, key_name)


def link_sizes(shootings: DataFrame, force: DataFrame, stops: DataFrame) -> DataFrame:
    """(join_name, left_rows, right_rows, output_rows) for the six links, without building any pair.

    Each input is read once: its key columns are unpivoted and counted per
    (key column, value), with partial aggregation before the shuffle.  The
    output size is the sum over key values of left count times right count.
    """
    spark = stops.sparkSession

    def key_profile(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "key_col", "key")
        return long.groupBy("key_col", "key").agg(F.count("*").alias("n")).withColumn("tbl", F.lit(table))

    shoot_cols = sorted({lk for _, side, lk, _ in GOLD_LINKS if side == "shootings"})
    force_cols = sorted({lk for _, side, lk, _ in GOLD_LINKS if side == "force"})
    stop_cols = sorted({rk for *_, rk in GOLD_LINKS})
    lefts = key_profile(shootings, "shootings", shoot_cols).unionByName(key_profile(force, "force", force_cols))
    rights = key_profile(stops, "stops", stop_cols)
    spec = spark.createDataFrame(
        [(n, side, lk, rk) for n, side, lk, rk in GOLD_LINKS], "join_name string, side string, left_col string, right_col string"
    )
    left_side = lefts.join(spec, (lefts["tbl"] == spec["side"]) & (lefts["key_col"] == spec["left_col"])).select(
        "join_name", "key", F.col("n").alias("nl")
    )
    right_side = rights.join(spec, rights["key_col"] == spec["right_col"]).select(
        "join_name", "key", F.col("n").alias("nr")
    )
    left_rows = left_side.groupBy("join_name").agg(F.sum("nl").alias("left_rows"))
    right_rows = right_side.groupBy("join_name").agg(F.sum("nr").alias("right_rows"))
    pairs = (
        left_side.where(F.col("key").isNotNull())
        .join(right_side.where(F.col("key").isNotNull()), ["join_name", "key"])
        .groupBy("join_name")
        .agg(F.sum(F.col("nl") * F.col("nr")).alias("output_rows"))
    )
    return (
        spec.select("join_name")
        .join(left_rows, "join_name", "left")
        .join(right_rows, "join_name", "left")
        .join(pairs, "join_name", "left")
        .select(
            "join_name",
            F.coalesce("left_rows", F.lit(0)).cast("long").alias("left_rows"),
            F.coalesce("right_rows", F.lit(0)).cast("long").alias("right_rows"),
            F.coalesce("output_rows", F.lit(0)).cast("long").alias("output_rows"),
        )
    )


def age_category(age_text: str):
    """(label, order) of an age given as text; NULL, non-numeric, NaN, infinite or negative is Unknown."""
    return bucketize(to_number(age_text), AGE_CATEGORIES, AGE_UNKNOWN)


def force_enriched(force: DataFrame, precincts: DataFrame) -> DataFrame:
    """Gold force rows with neighborhoods (left join on precinct), age category and collapsed weapon label."""
    joined = lookup(force, precincts, "incident_pct", "precinct")
    label, order = age_category("age")
    return joined.select(
        *[c for c in GOLD_FORCE_COLUMNS if c != "force_against_mos"],
        collapse("force_against_mos", WEAPON_LABELS, WEAPONS).alias("force_against_mos"),
        "neighborhoods",
        label.alias("age_category"),
        order.cast("int").alias("age_category_order"),
    )


def weapons(enriched: DataFrame) -> DataFrame:
    """Enriched force rows where a weapon was used against the officer."""
    return enriched.where(F.col("force_against_mos") == WEAPONS)


def weapon_force_rows(force: DataFrame) -> DataFrame:
    """Gold force rows whose force against the officer is, or collapses to, the weapons label.

    Filtering on the raw labels before enrichment lets the filter reach the
    subject scan as an IN list.
    """
    return force.where(F.col("force_against_mos").isin([*WEAPON_LABELS, WEAPONS]))


def precinct_year_activity(stops: DataFrame, shootings: DataFrame, force: DataFrame, complaints: DataFrame) -> DataFrame:
    """Per (precinct, year): stops, shooting victims, force rows and complaints; absent counts are 0.

    Each source is aggregated on its own (partial aggregation, small output)
    and the four count sets are stacked and summed, so no fact is joined to
    another.
    """
    sources = [
        (stops, "stop_location_precinct", "stop_frisk_date", "stops"),
        (shootings, "precinct", "occur_date", "shooting_victims"),
        (force, "incident_pct", "occurrence_date", "force_rows"),
        (complaints, "addr_pct_cd", "cmplnt_fr_dt", "complaints"),
    ]
    measures = [m for *_, m in sources]
    parts = []
    for df, pct, date, name in sources:
        counts = (
            df.where(F.col(pct).isNotNull() & F.col(date).isNotNull())
            .groupBy(F.col(pct).cast("int").alias("precinct"), F.year(date).cast("int").alias("year"))
            .agg(F.count("*").alias(name))
        )
        parts.append(counts.select("precinct", "year", *[(F.col(m) if m == name else F.lit(0).cast("long")).alias(m) for m in measures]))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("precinct", "year").agg(*[F.sum(m).cast("long").alias(m) for m in measures])
