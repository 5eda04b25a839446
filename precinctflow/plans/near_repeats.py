"""Near repeats: complaints soon followed by another of the same offense close by, against what chance would give.

Incidents are first counted per offense, place and day.  Pairs of incidents are
then sums of products of those counts, so many incidents at one place or on one
day are never paired with each other one by one.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinctflow.functions import parse_date_lenient
from precinctflow.functions.dates import US_DATE
from precinctflow.operators.joins import skew_join
from precinctflow.rules import COMPLAINT_YEAR_RANGE
from precinctflow.session import written_once

#: Incidents at most this many feet apart are near each other.
NEAR_FEET = 1000
#: Incidents at most this many days apart are soon after each other.
SOON_DAYS = 14


def among(n: str) -> Column:
    """Unordered pairs among `n` incidents."""
    return F.expr(f"{n} * ({n} - 1) div 2")


def pairs_between(points: DataFrame, group: str, reach: Mapping[str, int], close: Column) -> DataFrame:
    """Per group, the pairs of incidents at two different points that are `close` to each other.

    `points` holds `group`, whole-number coordinates and `n`, the incidents at
    that point; no point occurs twice.  `close` compares the coordinates `a_<name>`
    and `b_<name>` of two points, and may only hold where each differs by at most
    its `reach`.  Space is cut into cells as long as that reach, so close points
    lie in the same cell or in touching ones.  Of two touching cells only the
    later sends its points to the earlier, so every pair meets once.  Crowded
    cells are split over several tasks.
    """
    cells = [F.expr(f"({c} - pmod({c}, {size})) div {size}") for c, size in reach.items()]
    here = (0,) * len(reach)
    steps = [step for step in product((-1, 0, 1), repeat=len(reach)) if step >= here]
    names = [*reach, "n"]
    point = lambda side: [F.col(c).alias(f"{side}_{c}") for c in names]
    targets = F.array(*[
        F.struct(F.struct(group, *[(c - F.lit(by)).alias(f"c{i}") for i, (c, by) in enumerate(zip(cells, step))]).alias("cell"),
                 F.lit(step == here).alias("same_cell"))
        for step in steps
    ])
    left = points.select(F.struct(group, *[c.alias(f"c{i}") for i, c in enumerate(cells)]).alias("a_cell"), *point("a"))
    right = points.select(F.explode(targets).alias("to"), *point("b")).select(
        F.col("to.cell").alias("b_cell"), F.col("to.same_cell").alias("same_cell"), *[f"b_{c}" for c in names]
    )
    in_order = F.struct(*[F.col(f"a_{c}") for c in reach]) < F.struct(*[F.col(f"b_{c}").alias(f"a_{c}") for c in reach])
    met = skew_join(left, right, "a_cell", "b_cell").where((~F.col("same_cell") | in_order) & close)
    return met.groupBy(F.col(f"a_cell.{group}").alias(group)).agg(F.sum(F.col("a_n") * F.col("b_n")).alias("pairs"))


def near_repeats(complaints: DataFrame) -> DataFrame:
    """Per offense, pairs of incidents that are near, soon and both, and how many would be both by chance.

    `complaints` have conformed offenses.  A complaint exported twice is one
    incident; those without a date or a coordinate are left out.  `ratio`
    above 1 means that incidents are followed by others close by more often
    than if place and time had nothing to do with each other.
    """
    incidents = complaints.select(
        "cmplnt_num", "ofns_desc", F.col("x_coord_cd").cast("bigint").alias("x"), F.col("y_coord_cd").cast("bigint").alias("y"),
        F.unix_date(parse_date_lenient("cmplnt_fr_dt", [US_DATE], COMPLAINT_YEAR_RANGE)).cast("bigint").alias("day"),
    ).dropna().distinct()
    points = written_once(incidents.groupBy("ofns_desc", "x", "y", "day").agg(F.count("*").alias("n")), "near_repeats")
    places = points.groupBy("ofns_desc", "x", "y").agg(F.sum("n").alias("n"))
    days = points.groupBy("ofns_desc", "day").agg(F.sum("n").alias("n"))

    later = F.sum("n").over(Window.partitionBy("ofns_desc").orderBy("day").rangeBetween(1, SOON_DAYS))
    near = (F.col("a_x") - F.col("b_x")) * (F.col("a_x") - F.col("b_x")) + (F.col("a_y") - F.col("b_y")) * (
        F.col("a_y") - F.col("b_y")
    ) <= NEAR_FEET * NEAR_FEET
    soon = F.abs(F.col("a_day") - F.col("b_day")) <= SOON_DAYS
    square = {"x": NEAR_FEET, "y": NEAR_FEET}

    parts = {
        "incidents": [days.select("ofns_desc", F.col("n").alias("pairs"))],
        "soon_pairs": [days.select("ofns_desc", (among("n") + F.col("n") * F.coalesce(later, F.lit(0))).alias("pairs"))],
        "near_pairs": [places.select("ofns_desc", among("n").alias("pairs")), pairs_between(places, "ofns_desc", square, near)],
        "near_soon_pairs": [
            points.select("ofns_desc", among("n").alias("pairs")),
            pairs_between(points, "ofns_desc", square | {"day": SOON_DAYS}, near & soon),
        ],
    }
    counted = None
    for name, found in parts.items():
        for part in found:
            named = part.select("ofns_desc", F.lit(name).alias("measure"), "pairs")
            counted = named if counted is None else counted.unionAll(named)
    names = ["incidents", "near_pairs", "soon_pairs", "near_soon_pairs"]
    sums = counted.groupBy("ofns_desc").agg(
        *[F.coalesce(F.sum(F.when(F.col("measure") == name, F.col("pairs"))), F.lit(0)).cast("bigint").alias(name) for name in names]
    )
    expected = F.when(
        F.col("incidents") > 1, F.col("near_pairs").cast("double") * F.col("soon_pairs") / among("incidents")
    ).otherwise(0.0)
    ratio = F.when(F.col("expected_pairs") > 0, F.col("near_soon_pairs") / F.col("expected_pairs"))
    return sums.withColumn("expected_pairs", expected).withColumn("ratio", ratio)
