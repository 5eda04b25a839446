"""Reports that set several kinds of events side by side in time and space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinctflow.functions import recode
from precinctflow.rules import COMPLAINT_RACES, SHOOTING_RACE_LABELS

#: Days before and after a shooting over which stops are counted.
DAYS_AROUND = 7
#: Side of a grid cell, in feet.
CELL_FEET = 1000


def counts_around(days: DataFrame, at: DataFrame, place: str, day: str, reach: int) -> DataFrame:
    """For each distinct (place, day) of `at`: events in the `reach` days before, on that day, and in those after.

    `days` holds (place, day, n).  Counts per day are summed over a moving
    range, so no event is ever paired with another, however many fall together.
    """
    number = F.datediff(day, F.lit("1970-01-01"))
    asked = at.select(place, day, F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked")).distinct()
    line = days.select(place, day, "n", F.lit(False).alias("asked")).unionAll(asked)
    line = line.groupBy(place, day).agg(F.sum("n").alias("n"), F.bool_or("asked").alias("asked")).withColumn("number", number)
    order = Window.partitionBy(place).orderBy("number")
    total = lambda first, last: F.coalesce(F.sum("n").over(order.rangeBetween(first, last)), F.lit(0)).cast("long")
    return line.select(
        place, day, "asked", total(-reach, -1).alias("before"), F.col("n").alias("same_day"), total(1, reach).alias("after")
    ).where("asked").drop("asked")


def stops_around_shootings(shootings: DataFrame, stops: DataFrame) -> DataFrame:
    """Stops in the precinct of each shooting in the week before, on the day and in the week after.

    Shootings whose fifteen days are not all within the dates of the stops are left out.
    """
    days = stops.groupBy(F.col("stop_location_precinct").alias("precinct"), F.col("stop_frisk_date").alias("occur_date")).agg(
        F.count("*").alias("n")
    )
    incidents = shootings.dropna(subset=["incident_key", "occur_date", "precinct"]).groupBy(
        "incident_key", "occur_date", "precinct"
    ).agg(F.count("*").alias("victims"))
    span = days.agg(F.min("occur_date").alias("first_stop"), F.max("occur_date").alias("last_stop"))
    covered = incidents.join(F.broadcast(span)).where(
        (F.date_sub("occur_date", DAYS_AROUND) >= F.col("first_stop")) & (F.date_add("occur_date", DAYS_AROUND) <= F.col("last_stop"))
    ).drop("first_stop", "last_stop")
    near = counts_around(days.dropna(), covered, "precinct", "occur_date", DAYS_AROUND)
    return covered.join(near, ["precinct", "occur_date"]).select(
        "incident_key", "occur_date", "precinct", "victims",
        F.col("before").alias("stops_before"), F.col("same_day").alias("stops_same_day"), F.col("after").alias("stops_after"),
    )


def feet(coordinate: str) -> Column:
    """A text coordinate in feet: an optional minus and one to nine digits; anything else is NULL."""
    return F.when(F.col(coordinate).rlike(r"\A-?[0-9]{1,9}\z"), F.col(coordinate).cast("bigint"))


def density_grid(kinds: dict[str, tuple[DataFrame, Column, Column]]) -> DataFrame:
    """Rows of each kind per square cell, and of all kinds in the cell and its eight neighbours (`nearby`).

    `kinds` maps the name of a count column to its rows and their two
    coordinates.  Rows are counted per cell first; then each cell sends its
    counts to the nine cells around it, itself included.  Rows without both
    coordinates are left out.
    """
    cell = lambda c: F.expr(f"({c} - pmod({c}, {CELL_FEET})) div {CELL_FEET}")
    parts = [
        rows.select(x.cast("bigint").alias("x"), y.cast("bigint").alias("y")).dropna()
        .groupBy(cell("x").alias("cell_x"), cell("y").alias("cell_y")).agg(F.count("*").alias("n"))
        .withColumn("kind", F.lit(name))
        for name, (rows, x, y) in kinds.items()
    ]
    cells = parts[0]
    for part in parts[1:]:
        cells = cells.unionAll(part)
    counts = [F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("n"))), F.lit(0)).alias(name) for name in kinds]
    filled = cells.groupBy("cell_x", "cell_y").agg(*counts, F.sum("n").alias("n"))
    steps = F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)))
    sent = filled.withColumn("step", F.explode(steps))
    own = (F.col("step.dx") == 0) & (F.col("step.dy") == 0)
    received = sent.groupBy(
        (F.col("cell_x") + F.col("step.dx")).alias("cell_x"), (F.col("cell_y") + F.col("step.dy")).alias("cell_y")
    ).agg(*[F.sum(F.when(own, F.col(name))).alias(name) for name in kinds], F.sum("n").alias("nearby"))
    return received.dropna(subset=list(kinds))


def incident_density_grid(complaints: DataFrame, shootings: DataFrame, stops: DataFrame) -> DataFrame:
    """Complaints, shooting victims and stops per cell of 1,000 by 1,000 feet, over all rows as landed."""
    return density_grid({
        "complaints": (complaints, F.col("x_coord_cd"), F.col("y_coord_cd")),
        "shooting_victims": (shootings, feet("x_coord_cd"), feet("y_coord_cd")),
        "stops": (stops, feet("stop_location_x"), feet("stop_location_y")),
    })


def stops_vs_suspects_by_race(stops: DataFrame, complaints: DataFrame) -> DataFrame:
    """Per precinct and race, people stopped next to suspects named in complaints, as counts, shares and their ratio.

    `complaints` are those with an analysed offense, with races as reported, so
    no imputed race counts.  Rows without one of the six races or without a
    precinct are left out.
    """
    def counted(rows: DataFrame, precinct: str, race: str, name: str) -> DataFrame:
        named = rows.select(F.col(precinct).cast("int").alias("precinct"), recode(race, SHOOTING_RACE_LABELS).alias("race"))
        known = [SHOOTING_RACE_LABELS.get(r, r) for r in COMPLAINT_RACES]
        return named.where(F.col("race").isin(known)).dropna().groupBy("precinct", "race").agg(F.count("*").alias(name))

    both = counted(stops, "stop_location_precinct", "suspect_race_description", "stops").join(
        counted(complaints, "addr_pct_cd", "susp_race", "suspects"), ["precinct", "race"], "full"
    ).fillna(0, ["stops", "suspects"])
    whole = Window.partitionBy("precinct")
    for name, share in (("stops", "stop_share"), ("suspects", "suspect_share")):
        total = F.sum(name).over(whole)
        both = both.withColumn(share, F.when(total > 0, F.col(name) / total))
    return both.withColumn("ratio", F.when(F.col("suspect_share") > 0, F.col("stop_share") / F.col("suspect_share")))
