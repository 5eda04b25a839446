"""Data-quality profiles computed in one pass over a table, whatever its width.

Each profile either builds one aggregate row holding a value per column and
turns it into one row per column with `stack`, or unpivots the columns and
groups by column name; either way the number of scans never grows with the
number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from precinctflow.functions import looks_missing, to_number
from precinctflow.operators.quantiles import quantile, ranked_values
from precinctflow.operators.ranking import running_totals


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def long_form(row: DataFrame, names: Sequence[str], measures: Sequence[str], label: str = "column_name") -> DataFrame:
    """Turn a one-row aggregate with columns `<i>__<measure>` into one row per name."""
    if not names:
        schema = ", ".join([f"{label} string"] + [f"{m} bigint" for m in measures])
        return row.sparkSession.createDataFrame([], schema)
    parts = []
    for i, n in enumerate(names):
        lit = "'" + n.replace("\\", "\\\\").replace("'", "\\'") + "'"
        parts.append(", ".join([lit] + [f"`{i}__{m}`" for m in measures]))
    expr = f"stack({len(names)}, {', '.join(parts)}) as ({label}, {', '.join(measures)})"
    return row.select(F.expr(expr))


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(_quote(name))
    kind = df.schema[name].dataType
    if isinstance(kind, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame, nan_is_null: bool = True) -> DataFrame:
    """(column_name, null_count, row_count) for every column; a float NaN counts as missing."""
    if not df.columns:
        return df.sparkSession.createDataFrame([], "column_name string, null_count bigint, row_count bigint")
    aggs = [F.count("*").alias("_rows")]
    for i, name in enumerate(df.columns):
        cond = _is_missing(df, name) if nan_is_null else F.col(_quote(name)).isNull()
        aggs.append(F.count_if(cond).alias(f"{i}__null_count"))
    parts = []
    for i, n in enumerate(df.columns):
        lit = "'" + n.replace("'", "\\'") + "'"
        parts.append(f"{lit}, `{i}__null_count`, `_rows`")
    expr = f"stack({len(parts)}, {', '.join(parts)}) as (column_name, null_count, row_count)"
    return df.agg(*aggs).select(F.expr(expr))


def null_percentages(df: DataFrame) -> DataFrame:
    """Per column: NULL count, row count and NULL share in percent (NULL for an empty table)."""
    return null_counts(df, nan_is_null=False).withColumn(
        "null_percent", F.try_divide(F.col("null_count") * F.lit(100.0), F.col("row_count"))
    )


def column_info(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, Spark type name and non-NULL count."""
    aggs = [F.count(F.col(_quote(n))).alias(f"{i}__non_null_count") for i, n in enumerate(df.columns)]
    if not aggs:
        return df.sparkSession.createDataFrame(
            [], "column_name string, position int, data_type string, non_null_count bigint"
        )
    parts = []
    for i, f in enumerate(df.schema.fields):
        lit = "'" + f.name.replace("'", "\\'") + "'"
        parts.append(f"{lit}, {i + 1}, '{f.dataType.simpleString()}', `{i}__non_null_count`")
    expr = f"stack({len(parts)}, {', '.join(parts)}) as (column_name, position, data_type, non_null_count)"
    return df.agg(*aggs).select(F.expr(expr))


def null_like_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: rows that are NULL or contain none, null or nan in any case."""
    row = df.agg(*[F.count_if(looks_missing(_quote(c))).alias(f"{i}__match_count") for i, c in enumerate(cols)])
    return long_form(row, cols, ["match_count"])


def _as_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(_quote(c)).cast("string").alias(c) for c in cols])


def unpivot_text(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Long form (ids..., column_name, value) with every value as text."""
    base = df.select(*[F.col(_quote(i)) for i in ids], *[F.col(_quote(c)).cast("string").alias(c) for c in cols])
    return base.unpivot(list(ids), list(cols), "column_name", "value")


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value): each column's distinct values as text, NULL included once."""
    return unpivot_text(df, cols).distinct()


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct values per column, where NULL counts as one more value when present.

    Deduplication is partial (map side) before the shuffle.  An empty input gives 0.
    """
    cols = list(df.columns if cols is None else cols)
    counted = distinct_values(df, cols).groupBy("column_name").agg(F.count("*").alias("distinct_count"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count")
    )


def approx_distinct_counts(df: DataFrame, cols: Sequence[str] | None = None, precision: int = 13) -> DataFrame:
    """HyperLogLog estimate of non-NULL distinct values per column.

    One aggregate row holds a sketch per column, so rows are neither
    multiplied nor shuffled.  `precision` 13 gives a standard error near 1%.
    """
    cols = list(df.columns if cols is None else cols)
    sketch = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(F.col(_quote(c)).cast("string"), precision))
    row = df.agg(*[F.coalesce(sketch(c), F.lit(0)).alias(f"{i}__approx_distinct") for i, c in enumerate(cols)])
    return long_form(row, cols, ["approx_distinct"])


def value_counts(df: DataFrame, cols: Sequence[str], dropna: bool = False) -> DataFrame:
    """(column_name, value, count, rank): frequencies per column, largest first, NULL last on ties.

    The ranks come from many tasks, so a column may hold any number of values.
    """
    long = unpivot_text(df, cols)
    if dropna:
        long = long.where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count("*").alias("count"), F.lit(1).alias("_one"))
    ranked = running_totals(counts, ["column_name"], [F.desc("count"), F.asc_nulls_last("value")], "_one")
    return ranked.select("column_name", "value", "count", F.col("upto").cast("int").alias("rank"))


def numeric_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, x) for every value of `cols` whose trimmed text is a finite number."""
    long = unpivot_text(df, cols).select("column_name", to_number("value").alias("x"))
    return long.where(F.col("x").isNotNull())


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: n, mean, sample deviation, min, exact interpolated quartiles, max.

    All follow from the counts of the distinct values, which are ranked over
    many tasks, so a column may hold any number of values.
    """
    values = ranked_values(numeric_long(df, cols), ["column_name"], "x")
    means = values.groupBy("column_name").agg((F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("mean"))
    squares = F.sum(F.col("n") * (F.col("x") - F.col("mean")) * (F.col("x") - F.col("mean")))
    stats = values.join(means, "column_name").groupBy("column_name").agg(
        F.sum("n").alias("n"),
        F.max("mean").alias("mean"),
        F.when(F.sum("n") > 1, F.sqrt(F.try_divide(squares, F.sum("n") - 1))).alias("stddev"),
        F.min("x").alias("min"),
        *[quantile("x", p).alias(name) for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))],
        F.max("x").alias("max"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "stddev", "min", "q25", "q50", "q75", "max"
    )


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """(column_name, p, value): Greenwald-Khanna quantiles with rank error at most 1/accuracy."""
    arr = F.array(*[F.lit(float(p)) for p in probs])
    q = numeric_long(df, cols).groupBy("column_name").agg(F.percentile_approx("x", arr, accuracy).alias("_q"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    joined = names.join(q, "column_name", "left")
    pairs = F.arrays_zip(arr.alias("p"), F.col("_q").alias("value"))
    return joined.select("column_name", F.explode(F.coalesce(pairs, F.arrays_zip(arr.alias("p"), F.array_repeat(F.lit(None).cast("double"), len(probs)).alias("value")))).alias("pv")).select(
        "column_name", F.col("pv.p").alias("p"), F.col("pv.value").alias("value")
    )
