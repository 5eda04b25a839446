"""Ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinctflow.session import written_once


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    metric: str,
    tie_breakers: Sequence[str],
    k: int,
    largest: bool = True,
    rank_col: str = "rank",
) -> DataFrame:
    """At most `k` rows per group with the largest (or smallest) metric, ranked 1..k.

    Ties go to the smaller tie-breaker values, so the ranking is total and the
    result deterministic.  Filtering `row_number` against a literal lets Spark
    apply its window group limit before the sort completes.
    """
    order: list[Column] = [F.desc(metric) if largest else F.asc(metric)]
    order += [F.asc(t) for t in tie_breakers]
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_all(df: DataFrame, metric: str, tie_breakers: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Rank every row by metric descending, ties by the tie-breakers ascending, from 1.

    The input is an aggregate with one row per category, so the single
    window partition holds a bounded number of rows.
    """
    w = Window.orderBy(F.desc(metric), *[F.asc(t) for t in tie_breakers])
    return df.withColumn(rank_col, F.row_number().over(w))


def head_and_tail(df: DataFrame, order: Sequence[str], k: int) -> DataFrame:
    """The first and last `k` rows by ascending `order`: `part` (head or tail), `position` from 1, and all columns.

    Each task keeps only its own `k` best rows, so nothing is sorted as a
    whole.  With fewer than `2 * k` rows, some are in both parts.
    """
    ascending = [F.asc(c) for c in order]
    position = F.row_number().over(Window.orderBy(*ascending)).cast("int")
    parts = [
        df.orderBy(*sorting).limit(k).select(F.lit(part).alias("part"), position.alias("position"), "*")
        for part, sorting in (("head", ascending), ("tail", [F.desc(c) for c in order]))
    ]
    return parts[0].unionAll(parts[1])


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[Column], weight: str, upto: str = "upto", total: str = "total") -> DataFrame:
    """Add the sum of `weight` over the rows of a group up to each row (`upto`), and over the whole group (`total`).

    No task holds a whole group.  Rows are sorted into ranges of about equal
    size and written to the shared folder; a row's total is that of the earlier
    ranges plus that within its own.  Only one row per range and group is
    summed in one place.  `order` must leave no ties within a group, and
    missing group keys form a group.
    """
    keys = [F.col(f"`{c}`") for c in by]
    # The ranges could fall differently if Spark computed them again.
    placed = written_once(df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()), "running_totals")
    group = Window.partitionBy(*by)
    earlier = F.sum("_sum").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = placed.groupBy(*keys, "_range").agg(F.sum(weight).alias("_sum")).select(
        F.struct("_range", *keys).alias("_place"), F.coalesce(earlier, F.lit(0)).alias("_earlier"), F.sum("_sum").over(group).alias(total)
    )
    own = F.sum(weight).over(Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    summed = placed.withColumn("_own", own).join(ranges, F.struct("_range", *keys).eqNullSafe(F.col("_place")))
    return summed.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_earlier") + F.col("_own")).alias(upto), total)
