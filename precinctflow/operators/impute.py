"""Imputation of missing values without leaving the query plan.

Both imputers compute their statistics inside the plan (a scalar subquery,
or a broadcast one-row aggregate), so the fill values never travel through
the Python driver and the job stays one plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinctflow.operators.quantiles import exact_quantiles


def impute_median(
    df: DataFrame, col: str, source: DataFrame | None = None, accuracy: int | None = None, many_values: bool = False
) -> DataFrame:
    """Fill NULLs in `col` with the exact (interpolated) median of `source[col]`.

    The median is an exact percentile aggregate, whose state grows with the
    number of distinct values; use it for low-cardinality measures such as
    ages.  For continuous measures pass `many_values` to find the same median
    over many tasks, or `accuracy` to use a bounded sketch (rank error at most
    1/accuracy) instead.
    """
    source = df if source is None else source
    if many_values:
        median = exact_quantiles(source, [], col, [0.5]).select(F.col("quantiles")[0]).scalar()
        return df.withColumn(col, F.coalesce(F.col(col), median))
    stat = F.median(col) if accuracy is None else F.percentile_approx(col, 0.5, accuracy)
    median = source.agg(stat).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), median))


def number_copies(df: DataFrame, name: str, chunk: int = 100_000) -> DataFrame:
    """Add a column that numbers the copies of identical rows from 0.

    Copies are counted by a partial aggregation and written out again, so the
    numbers do not depend on the partitioning.  Groups above `chunk` copies are
    written out by several tasks.
    """
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    cols = [F.col(f"`{c}`") for c in df.columns]
    few = counts.where(F.col("_n") <= chunk).select(*cols, F.lit(0).cast("long").alias("_from"), "_n")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(chunk).cast("long")))
    many = counts.where(F.col("_n") > chunk).select(*cols, starts.alias("_from"), "_n").repartition("_from", *cols)
    last = F.least(F.col("_n"), F.col("_from") + chunk) - 1
    return few.unionAll(many).select(*cols, F.explode(F.sequence(F.col("_from"), last)).alias(name))


def impute_proportional(
    df: DataFrame,
    domains: Mapping[str, Sequence[str]],
    key_cols: Sequence[str],
    unknown: str = "UNKNOWN",
    seed: int = 0,
    flag_suffix: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Replace each `unknown` cell with an independent draw from its column's known-value shares.

    `domains` gives, per column, the values it may hold besides `unknown`
    (a clamped, bounded domain).  Known values are counted in one aggregate
    pass over `source` (by default `df`); each value owns the interval [lo, hi) of the running total in
    domain order.  A row draws `pmod(xxhash64(seed, column, keys), total)` and
    takes the value whose interval holds it, so draws repeat exactly for the
    same seed under any partitioning.  Including the column name keeps the
    columns independent.  A column with no known value keeps `unknown`.
    """
    counts = [
        F.count_if(F.col(c) == F.lit(v)).alias(f"{i}_{j}")
        for i, (c, values) in enumerate(domains.items())
        for j, v in enumerate(values)
    ]
    # A global aggregate is exactly one row, so broadcasting it is safe at any scale.
    # Joining it (rather than inlining a scalar subquery) keeps later aggregates from
    # copying the subquery into every expression that reads a drawn value.
    stats = (df if source is None else source).agg(F.struct(*counts).alias("_shares"))
    framed = df.join(F.broadcast(stats), how="inner")
    keys = [F.col(k) for k in key_cols]
    updates: dict[str, Column] = {}
    for i, (c, values) in enumerate(domains.items()):
        parts = [F.col(f"_shares.{i}_{j}") for j in range(len(values))]
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        draw = F.pmod(F.xxhash64(F.lit(seed), F.lit(c), *keys), F.when(total > 0, total).otherwise(F.lit(1)))
        picked = F.lit(unknown)
        bound = None
        branches = []
        for j, v in enumerate(values):
            bound = parts[j] if bound is None else bound + parts[j]
            branches.append((draw < bound, v))
        for cond, v in reversed(branches):
            picked = F.when(cond, F.lit(v)).otherwise(picked)
        is_unknown = F.col(c) == F.lit(unknown)
        updates[c] = F.when(is_unknown & (total > 0), picked).otherwise(F.col(c))
        if flag_suffix:
            updates[c + flag_suffix] = is_unknown & (total > 0)
    return framed.withColumns(updates).drop("_shares")
