"""Stop reports over the exploration and silver stop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinctflow.functions import to_number
from precinctflow.operators.stats import equal_width_histogram, group_counts, pair_counts, value_shares
from precinctflow.plans.silver import stop_borough
from precinctflow.rules import BOROUGHS


def stops_by_hour(explore: DataFrame) -> DataFrame:
    """24-bin histogram of the stop hour; with hours 0 and 23 present each bin is one hour."""
    return equal_width_histogram(explore, "stop_frisk_hour", 24)


def stops_age_histogram(explore: DataFrame) -> DataFrame:
    """16-bin histogram of the suspect's reported age, read as a finite number."""
    return equal_width_histogram(explore.select(to_number("suspect_reported_age").alias("age")), "age", 16)


def borough_share(explore: DataFrame) -> DataFrame:
    return value_shares(explore, "stop_location_boro_name").select("stop_location_boro_name", "count", "percent")


def flag_split(explore: DataFrame, x: str, flag: str) -> DataFrame:
    """(x, flag, count, x_total): stops by a category and a yes/no flag, with the category total."""
    return pair_counts(explore, x, flag)


def outcome_counts(explore: DataFrame, flags: list[str]) -> DataFrame:
    """Stops per combination of non-NULL flags."""
    return group_counts(explore, flags)


def stops_by_year(silver: DataFrame) -> DataFrame:
    """Silver stops per year label as text, NULL kept as its own group."""
    return group_counts(silver, ["year2"], dropna=False)


def borough_pairs(raw: DataFrame) -> DataFrame:
    """Raw stops per (borough text, patrol borough text) pair, and whether silver keeps them."""
    counts = group_counts(raw, ["stop_location_boro_name", "stop_location_patrol_boro_name"], dropna=False)
    keep = F.coalesce(stop_borough("stop_location_boro_name").isin(BOROUGHS), F.lit(False)) & F.coalesce(
        stop_borough("stop_location_patrol_boro_name").isin(BOROUGHS), F.lit(False)
    )
    return counts.select(
        F.col("stop_location_boro_name").alias("boro_name"),
        F.col("stop_location_patrol_boro_name").alias("patrol_boro_name"),
        "count",
        keep.alias("would_keep"),
    )


def precinct_share(silver: DataFrame) -> DataFrame:
    """Per borough, each precinct's silver stops and its share of the borough, ranked by count.

    Rows with a NULL precinct are left out; ties go to the smaller precinct.
    """
    from pyspark.sql import Window

    counts = group_counts(silver, ["stop_location_boro_name", "stop_location_precinct"])
    by_boro = Window.partitionBy("stop_location_boro_name")
    order = by_boro.orderBy(F.desc("count"), F.asc("stop_location_precinct"))
    return counts.select(
        "stop_location_boro_name",
        "stop_location_precinct",
        "count",
        (F.col("count") * 100.0 / F.sum("count").over(by_boro)).alias("percent"),
        F.row_number().over(order).alias("rank"),
    )
