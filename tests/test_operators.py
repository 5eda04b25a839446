"""Operators checked against brute-force versions on small rows built here."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from precinctflow.operators.impute import impute_median, impute_proportional
from precinctflow.operators.joins import join_cardinality, join_using, lookup, skew_join, split_plan
from precinctflow.operators.profiling import (
    approx_distinct_counts,
    approx_quantiles,
    describe_numeric,
    distinct_counts,
    null_counts,
    null_percentages,
)
from precinctflow.operators.ranking import top_k_per_group
from precinctflow.operators.stats import box_stats, crosstab_long, domain_counts, equal_width_histogram


def brute_join(left, right, lk, rk):
    return sorted(tuple(a) + tuple(b) for a in left for b in right if a[lk] is not None and a[lk] == b[rk])


@pytest.mark.parametrize("pairs_per_task", [1, 7, 1_000_000])
def test_skew_join_equals_all_matching_pairs(spark, pairs_per_task):
    rng = random.Random(3)
    # One hot key holding most rows, repeated rows, and NULL keys on both sides.
    left = [(rng.choice(["hot"] * 8 + ["a", "b", None]), i % 5) for i in range(60)] + [("hot", 1)] * 3
    right = [(rng.choice(["hot"] * 5 + ["a", "c", None]), f"r{i % 7}") for i in range(40)]
    ldf = spark.createDataFrame(left, "k string, lv int")
    rdf = spark.createDataFrame(right, "k2 string, rv string")
    out = skew_join(ldf, rdf, "k", "k2", pairs_per_task=pairs_per_task)
    assert out.columns == ["k", "lv", "k2", "rv"]
    assert sorted(tuple(r) for r in out.collect()) == brute_join(left, right, 0, 0)


def test_hot_key_is_split_across_tasks(spark):
    # One key holds a third of the left rows and a third of the right rows.
    left = spark.range(3000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"))
    right = spark.range(900).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k2"))
    plan = {r._key: r for r in split_plan(left, right, "k", "k2", pairs_per_task=10_000).collect()}
    # 300,000 pairs make about 30 cells, and no task reads all hot rows of either side.
    assert plan["hot"]._left_splits >= 8 and plan["hot"]._right_splits >= 3
    assert plan["hot"]._left_splits * plan["hot"]._right_splits <= 45
    assert all(r._left_splits == r._right_splits == 1 for k, r in plan.items() if k != "hot")
    joined = skew_join(left, right, "k", "k2", pairs_per_task=10_000)
    assert joined.count() == 1000 * 300 + sum(1 for i in range(900) if i % 3 and i < 3000 and i % 3)


def test_group_of_copies_is_spread_over_buckets(spark):
    # A third of the left rows are identical copies of one row.
    copies = spark.range(900).select(F.lit("hot").alias("k"), F.lit(7).alias("v"))
    others = spark.range(1800).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v"))
    left = copies.unionByName(others)
    right = spark.range(50).select(F.lit("hot").alias("k2"), F.col("id").alias("w"))
    out = skew_join(left, right, "k", "k2", pairs_per_task=1000)
    assert out.count() == 900 * 50
    assert out.groupBy("v", "w").count().where("count != 900").count() == 0
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        used = out.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert used > 1


def test_many_pairs_of_small_keys_are_spread_over_tasks(spark):
    # No key has more pairs than one task should produce, but all together have twenty times as many.
    left = spark.range(400).coalesce(1).select((F.col("id") % 20).alias("k"), "id")
    right = spark.range(1000).coalesce(1).select((F.col("id") % 20).alias("k2"), F.col("id").alias("w"))
    out = skew_join(left, right, "k", "k2", pairs_per_task=1000)
    per_task = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 20 * 20 * 50 and max(per_task) <= 5000


def wide_rows(spark, rows, key, columns):
    """`rows` of (key, number) with as many further columns, so that copying a row costs more than finding it."""
    df = spark.createDataFrame(rows, f"{key} string, {key}_v int")
    return df.select("*", *[F.concat(F.lit(f"{i} "), f"{key}_v").alias(f"{key}_{i}") for i in range(columns)])


def nodes_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("keys, loops", [(3, True), (60, False)])
def test_wide_rows_are_paired_whole_or_from_lists(spark, keys, loops):
    rng = random.Random(5)
    # Repeated rows, keys of one side only and NULL keys; with few keys many comparisons give a pair.
    left = [(rng.choice([*map(str, range(keys)), "left", None]), i % 9) for i in range(150)] + [("1", 1)] * 40
    right = [(rng.choice([*map(str, range(keys)), "right", None]), i % 7) for i in range(170)] + [("1", 2)] * 5
    ldf, rdf = wide_rows(spark, left, "a", 20), wide_rows(spark, right, "b", 20)
    out = skew_join(ldf, rdf, "a", "b", pairs_per_task=50)
    assert out.columns == ldf.columns + rdf.columns
    # Pairs are neither packed nor unpacked one by one.
    plan = nodes_of(out)
    assert ("CartesianProduct" in plan) == loops and ("inline(" in plan) != loops
    got = sorted((r["a"], r["a_v"], r["b"], r["b_v"]) for r in out.collect())
    assert got == brute_join(left, right, 0, 0)
    assert out.where("a_19 != concat('19 ', a_v) or b_19 != concat('19 ', b_v)").count() == 0


def test_many_pairs_of_wide_rows_are_paired_whole_within_groups_of_keys(spark):
    rng = random.Random(6)
    left = [(rng.choice([*map(str, range(30)), "left", None]), i % 9) for i in range(200)] + [("1", 1)] * 20
    right = [(rng.choice([*map(str, range(30)), "right", None]), i % 7) for i in range(200)] + [("1", 2)] * 5
    ldf, rdf = wide_rows(spark, left, "a", 20), wide_rows(spark, right, "b", 20)
    out = skew_join(ldf, rdf, "a", "b", pairs_per_task=5)
    assert out.columns == ldf.columns + rdf.columns
    # Of all comparisons fewer than one in twenty would give a pair, but most do within a group.
    assert "CartesianProduct" in nodes_of(out)
    got = sorted((r["a"], r["a_v"], r["b"], r["b_v"]) for r in out.collect())
    assert got == brute_join(left, right, 0, 0)


def test_lists_of_wide_rows_stay_short(spark):
    left = spark.range(3).select(F.lit("hot").alias("k"))
    right = spark.range(900).select(F.lit("hot").alias("k2"))
    plan = split_plan(left, right, "k", "k2", pairs_per_task=1_000_000, most_right_rows=100).first()
    assert plan._left_splits == 1 and plan._right_splits == 9


def test_skew_join_small_case_and_cardinality(spark):
    left = spark.createDataFrame([("x", 1), ("x", 2), (None, 3)], "k string, a int")
    right = spark.createDataFrame([("x", 1), ("x", 2), ("x", 3), (None, 4)], "k2 string, b int")
    assert skew_join(left, right, "k", "k2").count() == 6
    sizes = join_cardinality(left, right, "k", "k2").first()
    assert tuple(sizes) == (3, 4, 6)
    empty = join_cardinality(left.where("false"), right, "k", "k2").first()
    assert tuple(empty) == (0, 4, 0)


def test_join_using_parent_child(spark):
    inc = spark.createDataFrame([("1", "a"), ("2", "b")], "id string, x string")
    sub = spark.createDataFrame([("1", "s1"), ("1", "s2"), ("9", "orphan")], "id string, y string")
    out = join_using(inc, sub, "id")
    assert out.columns == ["id", "x", "y"] and out.count() == 2


def test_lookup_keeps_unmatched_facts(spark):
    fact = spark.createDataFrame([(1,), (121,), (None,)], "pct int")
    dim = spark.createDataFrame([(1, "Area")], "precinct bigint, name string")
    out = sorted((r.pct or -1, r.name or "") for r in lookup(fact, dim, "pct", "precinct").collect())
    assert out == [(-1, ""), (1, "Area"), (121, "")]


def test_median_imputation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "age double")
    assert sorted(r[0] for r in impute_median(df, "age").collect()) == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_proportional_imputation_bounds_and_determinism(spark):
    n = 4000
    rows = [(i, "M" if i % 10 < 7 else "F") for i in range(n)] + [(n + i, "UNKNOWN") for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, sex string")
    out = impute_proportional(df, {"sex": ["M", "F"]}, ["id"], seed=11, flag_suffix="_imputed")
    again = impute_proportional(df.repartition(7), {"sex": ["M", "F"]}, ["id"], seed=11)
    a = {r.id: r.sex for r in out.collect()}
    b = {r.id: r.sex for r in again.collect()}
    assert a == b
    assert "UNKNOWN" not in a.values()
    assert all(a[i] == rows[i][1] for i in range(n))
    drawn = [a[n + i] for i in range(2000)]
    share = drawn.count("M") / len(drawn)
    assert abs(share - 0.7) < 0.01 + 4 * (0.7 * 0.3 / 2000) ** 0.5
    assert out.where("sex_imputed").count() == 2000


def test_proportional_imputation_without_known_values_is_a_no_op(spark):
    df = spark.createDataFrame([(1, "UNKNOWN"), (2, "UNKNOWN")], "id long, sex string")
    assert [r.sex for r in impute_proportional(df, {"sex": ["M", "F"]}, ["id"]).collect()] == ["UNKNOWN", "UNKNOWN"]


def numpy_histogram(values, bins):
    counts, edges = np.histogram(values, bins=bins)
    return [(i + 1, float(edges[i]), float(edges[i + 1]), int(c)) for i, c in enumerate(counts)]


@pytest.mark.parametrize(
    "values", [[0, 16], [5, 5, 5], [0.5, 1.7, 3.3, 9.9, 2.2, 2.2, -4.0], list(range(0, 121, 3)), list(range(24))]
)
def test_histogram_matches_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    bins = 24 if len(values) == 24 else 16
    got = [tuple(r) for r in equal_width_histogram(df, "x", bins).orderBy("bin").collect()]
    want = numpy_histogram(values, bins)
    assert [g[0] for g in got] == [w[0] for w in want]
    assert [g[3] for g in got] == [w[3] for w in want]
    assert np.allclose([g[1] for g in got], [w[1] for w in want])


def test_histogram_of_nothing_is_empty(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert equal_width_histogram(df, "x", 16).count() == 0


def test_box_stats_match_pandas(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abc"), float(rng.randint(0, 60))) for _ in range(300)] + [("a", 400.0), ("b", -50.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r for r in box_stats(df, "g", "x").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "x"])
    for g, part in pdf.groupby("g"):
        q1, med, q3 = part.x.quantile([0.25, 0.5, 0.75])
        iqr = q3 - q1
        inside = part.x[(part.x >= q1 - 1.5 * iqr) & (part.x <= q3 + 1.5 * iqr)]
        r = got[g]
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
        assert (r.lower_whisker, r.upper_whisker) == (inside.min(), inside.max())
        assert r.outlier_count == len(part) - len(inside)


def test_approximate_modes_stay_close(spark):
    rows = [("a", float(i)) for i in range(1, 2001)] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    approx = box_stats(df, "g", "x", accuracy=10000).first()
    exact = box_stats(df, "g", "x").first()
    assert abs(approx.median - exact.median) <= 1.0 and approx.n == exact.n == 2000
    filled = impute_median(df, "x", accuracy=10000).where("x IS NOT NULL").count()
    assert filled == 2001


def test_crosstab_takes_any_label(spark):
    rows = [("a.b", "Firearm"), ("a.b", "FIREARM"), ("c`d", "Phys. Force"), ("c`d", "Phys. Force"), (None, "x")]
    found = crosstab_long(spark.createDataFrame(rows, "r string, c string"), "r", "c").collect()
    assert len(found) == 6 and sum(r["count"] for r in found) == 4 and ("c`d", "Phys. Force", 2) in map(tuple, found)


def test_crosstab_includes_zero_pairs(spark):
    df = spark.createDataFrame([("A", "x"), ("A", "y"), ("B", "x"), (None, "z"), ("C", None)], "r string, c string")
    got = sorted(tuple(r) for r in crosstab_long(df, "r", "c").collect())
    assert got == [("A", "x", 1), ("A", "y", 1), ("B", "x", 1), ("B", "y", 0)]


def test_top_k_ties_go_to_smaller_key(spark):
    rows = [("Q", p, c) for p, c in [(1, 5), (9, 2), (10, 2), (3, 7)]]
    df = spark.createDataFrame(rows, "g string, pct int, count long")
    top = top_k_per_group(df, ["g"], "count", ["pct"], 3).orderBy("rank").collect()
    assert [r.pct for r in top] == [3, 1, 9]
    bottom = top_k_per_group(df, ["g"], "count", ["pct"], 2, largest=False).orderBy("rank").collect()
    assert [r.pct for r in bottom] == [9, 10]


def test_domain_counts_show_zeros(spark):
    df = spark.createDataFrame([("a",), ("a",), ("c",)], "v string")
    got = [tuple(r) for r in domain_counts(df, "v", ["a", "b", "c"]).orderBy("order").collect()]
    assert got == [("a", 1, 2), ("b", 2, 0), ("c", 3, 1)]


def test_distinct_counts_count_null_once(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, None)], "x string, y string")
    got = {r.column_name: r.distinct_count for r in distinct_counts(df).collect()}
    assert got == {"x": 2, "y": 1}
    assert {r.distinct_count for r in distinct_counts(df.where("false")).collect()} == {0}


def test_null_profiles(spark):
    df = spark.createDataFrame([(1.0, "(null)"), (float("nan"), None), (None, "x")], "d double, s string")
    got = {r.column_name: (r.null_count, r.row_count) for r in null_counts(df).collect()}
    assert got == {"d": (2, 3), "s": (1, 3)}
    empty = {r.column_name: r.null_percent for r in null_percentages(df.where("false")).collect()}
    assert empty == {"d": None, "s": None}


def test_describe_and_quantiles(spark):
    vals = [str(v) for v in range(1, 1001)] + ["NaN", "(null)", " 7 ", None]
    df = spark.createDataFrame([(v,) for v in vals], "a string")
    d = describe_numeric(df, ["a"]).first()
    clean = np.array([float(v) for v in range(1, 1001)] + [7.0])
    assert d.n == len(clean) and d.q50 == pytest.approx(np.quantile(clean, 0.5))
    assert d.stddev == pytest.approx(clean.std(ddof=1))
    qs = {r.p: r.value for r in approx_quantiles(df, ["a"], [0.01, 0.5, 0.99]).collect()}
    for p, v in qs.items():
        rank = (clean <= v).sum()
        assert abs(rank - p * len(clean)) <= 0.01 * len(clean) + 1


def test_approx_distinct_within_bound(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5000).cast("string").alias("a"), F.lit(None).cast("string").alias("b"))
    got = {r.column_name: r.approx_distinct for r in approx_distinct_counts(df).collect()}
    assert abs(got["a"] - 5000) <= 0.05 * 5000 and got["b"] == 0
