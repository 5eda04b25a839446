"""Exact quantiles of measures with any number of distinct values.

The built-in exact percentile keeps a count for every distinct value of a group
in one task.  Here the values are counted, ranked over many tasks
(`running_totals`), and only the two values around each quantile are picked out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinctflow.operators.ranking import running_totals


def ranked_values(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Each distinct value of `col` per group, with its rows (`n`), the rows up to it (`upto`) and all rows (`total`).

    Missing values are left out.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count("*").alias("n"))
    return running_totals(counts, by, [F.col(col)], "n")


def quantile(col: str, p: float) -> Column:
    """Aggregate over the rows of `ranked_values`: the quantile `p` by linear interpolation between neighbours."""
    at = F.lit(float(p)) * (F.col("total") - 1)
    holds = lambda place: (place < F.col("upto")) & (place >= F.col("upto") - F.col("n"))
    below, above = F.max(F.when(holds(F.floor(at)), F.col(col))), F.max(F.when(holds(F.ceil(at)), F.col(col)))
    share = F.max(at - F.floor(at))
    return F.when(below == above, below).otherwise((1 - share) * below + share * above)


def exact_quantiles(df: DataFrame, by: Sequence[str], col: str, probs: Sequence[float], name: str = "quantiles") -> DataFrame:
    """(by..., n, `name`): rows with a value, and the quantiles `probs` as an array, per group."""
    found = F.array(*[quantile(col, p).cast("double") for p in probs])
    return ranked_values(df, by, col).groupBy(*by).agg(F.sum("n").alias("n"), found.alias(name))
