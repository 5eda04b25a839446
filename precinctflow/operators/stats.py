"""Distribution statistics: histograms, box plots, cross-tabulations, fixed-domain counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinctflow.operators.quantiles import exact_quantiles


def equal_width_histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """(bin, lo, hi, count) over `bins` equal-width bins from the minimum to the maximum.

    Bin b covers [lo, hi), the last bin [lo, hi].  When all values are equal
    the range is widened by 0.5 on each side.  Every bin appears, empty bins
    with count 0; no values give no rows.  Bounds come from a scalar
    subquery, and all bin counts come from one aggregate row, so the data is
    read twice and never joined.  Bin edges and the edge corrections follow
    the usual `edge_i = lo + i * width` layout, so values equal to an edge
    land in the bin that starts there.
    """
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    bounds = vals.agg(F.struct(F.min("x").alias("mn"), F.max("x").alias("mx"))).scalar()
    # The bounds are attached once as a column so every later expression reads a column,
    # not another copy of the subquery.
    framed = vals.select("x", bounds.alias("_b")).select(
        "x",
        F.when(F.col("_b.mn") == F.col("_b.mx"), F.col("_b.mn") - 0.5).otherwise(F.col("_b.mn")).alias("lo"),
        F.when(F.col("_b.mn") == F.col("_b.mx"), F.col("_b.mx") + 0.5).otherwise(F.col("_b.mx")).alias("hi"),
    )
    lo, hi = F.col("lo"), F.col("hi")
    step = (hi - lo) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return F.when(i >= bins, hi).otherwise(lo + i * step)

    raw = F.floor((F.col("x") - lo) * (F.lit(float(bins)) / (hi - lo))).cast("int")
    i = F.col("i")
    binned = (
        framed.withColumn("i", F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))
        .withColumn("i", F.when((F.col("x") < edge(i)) & (i > 0), i - 1).otherwise(i))
        .withColumn("i", F.when((F.col("x") >= edge(i + 1)) & (i != bins - 1), i + 1).otherwise(i))
    )
    row = binned.agg(
        F.count("*").alias("n"),
        F.first("lo").alias("lo"),
        F.first("hi").alias("hi"),
        F.array(*[F.count_if(i == b) for b in range(bins)]).alias("counts"),
    )
    edges = F.array(*[edge(F.lit(k)) for k in range(bins + 1)])
    out = row.where(F.col("n") > 0).select(F.posexplode("counts").alias("k", "count"), edges.alias("edges"))
    return out.select(
        (F.col("k") + 1).cast("int").alias("bin"),
        F.col("edges")[F.col("k")].alias("lo"),
        F.col("edges")[F.col("k") + 1].alias("hi"),
        F.col("count").cast("long").alias("count"),
    )


def box_stats(df: DataFrame, by: str, col: str, accuracy: int | None = None, many_values: bool = False) -> DataFrame:
    """Per group: n, exact interpolated quartiles, IQR, whiskers at the furthest values within 1.5 IQR, outliers.

    Two passes: grouped exact percentiles, then the per-group fences (one row
    per group, broadcast by size) are joined back for the whisker and outlier
    aggregates.  The percentiles of a group keep one count per distinct value
    in one task.  For continuous measures, `many_values` finds the same ones
    over many tasks, and `accuracy` switches to bounded sketches.
    """
    vals = df.select(F.col(by).alias("g"), F.col(col).cast("double").alias("x")).where(
        F.col("g").isNotNull() & F.col("x").isNotNull()
    )
    if many_values:
        found = exact_quantiles(vals, ["g"], "x", [0.25, 0.5, 0.75], "_q")
    else:
        probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
        quartiles = F.percentile("x", probs) if accuracy is None else F.percentile_approx("x", probs, accuracy)
        found = vals.groupBy("g").agg(F.count("*").alias("n"), quartiles.alias("_q"))
    q = found.select(
        "g",
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    # A value lies outside the whiskers exactly when it lies outside the fences,
    # so whiskers and outliers come from the same pass.
    tails = vals.join(q, "g").groupBy("g").agg(
        F.min(F.when(F.col("x") >= low_fence, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= high_fence, F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < low_fence) | (F.col("x") > high_fence)).alias("outlier_count"),
    )
    return q.join(tails, "g").select(
        F.col("g").alias(by),
        "n",
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_whisker",
        "upper_whisker",
        "outlier_count",
    )


def pair_counts(df: DataFrame, x: str, hue: str) -> DataFrame:
    """(x, hue, count, x_total): two-way counts over rows with both keys, with the total per x."""
    counts = (
        df.where(F.col(x).isNotNull() & F.col(hue).isNotNull())
        .groupBy(x, hue)
        .agg(F.count("*").alias("count"))
    )
    return counts.withColumn(f"{x}_total", F.sum("count").over(Window.partitionBy(x)))


def group_counts(df: DataFrame, keys: Sequence[str], dropna: bool = True) -> DataFrame:
    """Rows per key combination; rows with a NULL key are dropped unless `dropna` is False."""
    base = df.na.drop(how="any", subset=list(keys)) if dropna else df
    return base.groupBy(*keys).agg(F.count("*").alias("count"))


def value_shares(df: DataFrame, col: str) -> DataFrame:
    """(col, count, percent): each non-NULL value's share of the non-NULL rows."""
    counts = group_counts(df, [col])
    return counts.withColumn("percent", F.col("count") * 100.0 / F.sum("count").over(Window.partitionBy()))


def crosstab_long(df: DataFrame, row: str, col: str) -> DataFrame:
    """(row, col, count) for every pair of a row value and a column value that occur, zero pairs included.

    The pairs come from the distinct labels of the grouped counts, so labels
    stay values and may hold any characters.
    """
    counts = df.where(F.col(row).isNotNull() & F.col(col).isNotNull()).groupBy(row, col).agg(F.count("*").alias("_n"))
    labels = counts.agg(F.collect_set(row).alias("_rows"), F.collect_set(col).alias("_cols"))
    pairs = labels.select(F.explode("_rows").alias(row), "_cols").select(row, F.explode("_cols").alias(col))
    return pairs.join(counts, [row, col], "left").select(row, col, F.coalesce("_n", F.lit(0)).cast("long").alias("count"))


def domain_counts(df: DataFrame, col: str, domain: Sequence[str | int]) -> DataFrame:
    """(value, order, count) for each value of a fixed domain in order, zero counts included.

    One aggregate row with a conditional count per domain value, exploded to
    rows: no join with a generated domain table.
    """
    counts = df.agg(F.array(*[F.count_if(F.col(col) == F.lit(v)) for v in domain]).alias("c"))
    dom = F.array(*[F.lit(v) for v in domain])
    return counts.select(F.posexplode("c").alias("i", "count"), dom.alias("d")).select(
        F.col("d")[F.col("i")].alias("value"),
        (F.col("i") + 1).cast("int").alias("order"),
        F.col("count").cast("long").alias("count"),
    )
