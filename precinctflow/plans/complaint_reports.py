"""Complaint reports over silver complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinctflow.functions import hour_of_day
from precinctflow.operators.ranking import top_k_per_group
from precinctflow.operators.stats import group_counts, pair_counts
from precinctflow.plans.force_reports import calendar_counts, precinct_ranking, ranked_counts


def by_month(silver: DataFrame) -> DataFrame:
    return calendar_counts(silver, "cmplnt_fr_dt", "month")


def by_weekday(silver: DataFrame) -> DataFrame:
    return calendar_counts(silver, "cmplnt_fr_dt", "weekday")


def by_hour(silver: DataFrame) -> DataFrame:
    """Complaints per hour 0-23 of the start time."""
    return (
        silver.where(F.col("cmplnt_fr_tm").isNotNull())
        .groupBy(hour_of_day("cmplnt_fr_tm").cast("int").alias("hour"))
        .agg(F.count("*").alias("count"))
    )


def by_borough(silver: DataFrame) -> DataFrame:
    return ranked_counts(silver, "boro_nm")


def by_offense(silver: DataFrame) -> DataFrame:
    return ranked_counts(silver, "ofns_desc")


def precincts(silver: DataFrame, largest: bool) -> DataFrame:
    """Per borough, the ten precincts with the most (or fewest) complaints."""
    return precinct_ranking(silver, "boro_nm", "addr_pct_cd", 10, largest)


def offense_by(silver: DataFrame, col: str) -> DataFrame:
    """(ofns_desc, col, count, ofns_desc_total)."""
    return pair_counts(silver, "ofns_desc", col)


def two_way(silver: DataFrame, a: str, b: str) -> DataFrame:
    return group_counts(silver, [a, b])


def distribution(silver: DataFrame, col: str) -> DataFrame:
    return group_counts(silver, [col])


def victim_race_top_precincts(silver: DataFrame, k: int = 5) -> DataFrame:
    """Per borough and victim race, the k precincts with the most complaints; ties to the smaller precinct."""
    counts = group_counts(silver, ["boro_nm", "vic_race", "addr_pct_cd"])
    return top_k_per_group(counts, ["boro_nm", "vic_race"], "count", ["addr_pct_cd"], k).select(
        "boro_nm", "vic_race", "addr_pct_cd", "count", "rank"
    )


def victim_race_mean_precinct(silver: DataFrame, k: int = 5) -> DataFrame:
    """Mean precinct number over each (borough, victim race)'s top-k precincts, the height of its bar."""
    top = victim_race_top_precincts(silver, k)
    return top.groupBy("boro_nm", "vic_race").agg(
        F.avg("addr_pct_cd").alias("mean_precinct"), F.count("*").alias("precincts")
    )


def report_delay(silver: DataFrame) -> DataFrame:
    """Per offense: days from the complaint's start date to its report date.

    Over rows with both dates.  n, mean, exact median and 90th percentile
    (linear interpolation), and the longest delay.
    """
    days = silver.where(F.col("cmplnt_fr_dt").isNotNull() & F.col("rpt_dt").isNotNull()).select(
        "ofns_desc", F.datediff("rpt_dt", "cmplnt_fr_dt").alias("d")
    )
    return days.groupBy("ofns_desc").agg(
        F.count("*").alias("n"),
        F.avg("d").alias("mean_days"),
        F.percentile("d", 0.5).alias("median_days"),
        F.percentile("d", 0.9).alias("p90_days"),
        F.max("d").cast("int").alias("max_days"),
    )


def period_report(silver: DataFrame) -> DataFrame:
    """Complaints per area and offense in the latest week, 28 days and year to date, and in the same periods a year before.

    The latest report date ends all periods.  Complaints are counted once per
    borough, precinct and offense, and those counts are then summed for each area.
    """
    reported = silver.where(F.col("rpt_dt").isNotNull()).select("rpt_dt", "boro_nm", "addr_pct_cd", "ofns_desc")
    last = reported.agg(F.max("rpt_dt").alias("day")).select("day", F.add_months("day", -12).alias("day_before"))
    counts = {}
    for suffix in ("", "_before"):
        day = F.col(f"day{suffix}")
        for name, start in (("week", F.date_sub(day, 6)), ("days28", F.date_sub(day, 27)), ("year", F.trunc(day, "year"))):
            counts[name + suffix] = F.count_if(F.col("rpt_dt").between(start, day))
    names = ["week", "week_before", "days28", "days28_before", "year", "year_before"]
    small = reported.join(F.broadcast(last)).groupBy("boro_nm", "addr_pct_cd", "ofns_desc").agg(*[counts[n].alias(n) for n in names])
    levels = (("city", F.lit("CITY")), ("borough", F.col("boro_nm")), ("precinct", F.col("addr_pct_cd").cast("string")))
    areas = F.array(*[F.struct(F.lit(level).alias("area_level"), area.alias("area")) for level, area in levels])
    summed = (
        small.select(F.inline(areas), "ofns_desc", *names).where(F.col("area").isNotNull())
        .groupBy("area_level", "area", "ofns_desc").agg(*[F.sum(n).alias(n) for n in names])
    )
    change = F.when(F.col("year_before") > 0, 100.0 * (F.col("year") - F.col("year_before")) / F.col("year_before"))
    return summed.where(F.greatest(*names) > 0).withColumn("year_change_pct", change)
