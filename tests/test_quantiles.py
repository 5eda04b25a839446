"""Ranks and exact quantiles that come from many tasks, on continuous data with crowded values and odd rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from precinctflow.operators.impute import impute_median
from precinctflow.operators.profiling import describe_numeric, value_counts
from precinctflow.operators.quantiles import exact_quantiles
from precinctflow.operators.ranking import running_totals
from precinctflow.operators.stats import box_stats

PROBS = [0.0, 0.1, 0.25, 0.5, 0.9, 0.999, 1.0]


@pytest.fixture(scope="module")
def measured(spark):
    rng = np.random.default_rng(7)
    frame = pd.DataFrame({"g": rng.choice(["hot", "hot", "hot", "mild"], 6000), "x": np.exp(rng.normal(0, 6, 6000)) - 3})
    frame.loc[rng.random(6000) < 0.3, "x"] = 1.5
    frame = pd.concat([frame, pd.DataFrame({"g": ["one", "two", "two"], "x": [4.0, 1.0, 2.0]})], ignore_index=True)
    missing = [(g, None) for g in ("hot", "empty")] + [(None, 5.0), (None, 7.0)]
    return frame, spark.createDataFrame([*frame.itertuples(index=False, name=None), *missing], "g string, x double")


def test_quantiles_equal_those_of_sorted_values(measured):
    frame, df = measured
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", PROBS).collect()}
    assert set(got) == {"hot", "mild", "one", "two", None} and got[None].quantiles[3] == 6.0
    for g, values in frame.groupby("g")["x"]:
        assert got[g].n == len(values)
        assert got[g].quantiles == pytest.approx(np.quantile(values, PROBS).tolist())


def test_box_median_and_description_equal_the_single_task_forms(spark, measured):
    frame, df = measured
    plain, spread = ({r.g: r[1:] for r in box_stats(df, "g", "x", many_values=many).collect()} for many in (False, True))
    assert set(plain) == set(spread) and all(spread[g] == pytest.approx(plain[g]) for g in plain)
    medians = [impute_median(df, "x", many_values=many).where("g = 'empty'").first().x for many in (False, True)]
    assert medians[0] == pytest.approx(medians[1])
    told = describe_numeric(df.where("g = 'hot'"), ["x", "g"]).where("column_name = 'x'").first()
    hot = frame[frame.g == "hot"]["x"]
    assert told[1:] == pytest.approx((len(hot), *hot.describe()[1:].tolist()))
    nothing = exact_quantiles(df.limit(0), ["g"], "x", PROBS)
    assert nothing.collect() == []


def test_running_totals_do_not_depend_on_where_ranges_end(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("g"), F.col("id").alias("k"), (F.col("id") % 7).alias("w"))
    got = {(r.g, r.k): (r.upto, r.total) for r in running_totals(rows, ["g"], [F.desc("k")], "w").collect()}
    for g in range(3):
        upto, total = 0, sum(k % 7 for k in range(g, 5000, 3))
        for k in sorted(range(g, 5000, 3), reverse=True):
            upto += k % 7
            assert got[g, k] == (upto, total)


def test_no_task_ranks_a_whole_column(spark):
    ids = spark.range(0, 20_000, 1, 4).select(F.format_string("v%05d", "id").alias("c"))
    ranked = value_counts(ids, ["c"])
    assert [r.value for r in ranked.where("rank in (1, 2, 20000)").orderBy("rank").collect()] == ["v00000", "v00001", "v19999"]
    windows = [line for line in ranked._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window" in line and "value" in line]
    assert windows and all("_range" in line for line in windows)
