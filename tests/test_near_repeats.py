"""Near repeats among a few made-up complaints, against every pair compared one by one."""

from itertools import combinations

from pyspark.sql import functions as F

from precinctflow.plans.near_repeats import near_repeats

ROWS = "cmplnt_num bigint, ofns_desc string, cmplnt_fr_dt string, x_coord_cd bigint, y_coord_cd bigint"


def counted(spark, rows):
    found = near_repeats(spark.createDataFrame(rows, ROWS)).drop("expected_pairs", "ratio").collect()
    return {r[0]: tuple(r[1:]) for r in found}


def test_bounds_count_and_moving_everything_changes_nothing(spark):
    # Made-up incidents around the bounds of 1,000 feet and 14 days, on both sides of zero.
    points = [(0, 0, 1), (600, 800, 15), (601, 800, 15), (-1000, 0, 16), (-1000, 0, 16), (999, 0, 2), (0, -1000, 1), (5000, 5000, 1)]
    pairs = list(combinations(points, 2))
    near = [(a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= 1_000_000 for a, b in pairs]
    soon = [abs(a[2] - b[2]) <= 14 for a, b in pairs]
    expected = (len(points), sum(near), sum(soon), sum(n and s for n, s in zip(near, soon)))
    for dx, dy, days in ((0, 0, 0), (-777, 12345, 9)):
        rows = [(i, "A", f"05/{day + days:02d}/2020", x + dx, y + dy) for i, (x, y, day) in enumerate(points)]
        assert counted(spark, rows)["A"] == expected


def test_repeated_and_incomplete_rows(spark):
    day = "05/01/2020"
    rows = [(1, "A", day, 5, 5)] * 3 + [(2, "A", day, 5, 5), (3, "A", None, 5, 5), (4, "A", day, None, 5), (5, "A", "bad", 5, 5), (6, "B", day, 5, 5)]
    assert counted(spark, rows) == {"A": (2, 1, 1, 1), "B": (1, 0, 0, 0)}
    alone = near_repeats(spark.createDataFrame(rows, ROWS)).where(F.col("ofns_desc") == "B").first()
    assert (alone["expected_pairs"], alone["ratio"]) == (0.0, None)
    assert counted(spark, []) == {}
