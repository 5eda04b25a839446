"""Table-level cleaning steps, each one projection or one filter."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from precinctflow.functions import nullify_tokens


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]


def nullify(df: DataFrame, tokens: Iterable[str], cols: Iterable[str] | None = None) -> DataFrame:
    """Sentinel text becomes NULL in the listed string columns, or in every string column.

    One `withColumns` call: a single projection however many columns are cleaned.
    """
    tokens = list(tokens)
    targets = string_columns(df) if cols is None else [c for c in cols if c in df.columns]
    return df.withColumns({c: nullify_tokens(c, tokens) for c in targets})


def drop_missing(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of `cols` (all columns by default)."""
    return df.na.drop(how="any", subset=list(cols) if cols is not None else None)
