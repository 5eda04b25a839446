"""Data-quality checks and profiles of the raw and silver tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinctflow.operators.cleaning import string_columns
from precinctflow.operators.profiling import column_info, null_counts, null_like_counts, value_counts
from precinctflow.schemas import INGESTION_COLUMNS, expected_bronze_types


class SchemaProblem(RuntimeError):
    """Raised when a landed table lacks a column, or a column has the wrong type, before cleaning."""


def schema_problems(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, problem, expected_type, found_type) for missing or mistyped columns.

    Only table schemas are inspected; no data is read.  Names compare
    case-insensitively and extra columns are not problems.
    """
    rows = []
    for table, expected in expected_bronze_types().items():
        if table not in tables:
            continue
        found = {f.name.lower(): f.dataType.simpleString() for f in tables[table].schema.fields}
        for col, kind in expected.items():
            have = found.get(col.lower())
            if have is None:
                rows.append((table, col, "missing", kind, None))
            elif have != kind:
                rows.append((table, col, "wrong_type", kind, have))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, problem string, expected_type string, found_type string"
    )


def require_schemas(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Raise `SchemaProblem` listing every problem found by `schema_problems`."""
    problems = schema_problems(spark, tables).collect()
    if problems:
        text = "; ".join(f"{r.table_name}.{r.column_name}: {r.problem}" for r in problems)
        raise SchemaProblem(text)


def _per_table(tables: Mapping[str, DataFrame], profile) -> DataFrame:
    parts = [profile(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, null_count, row_count) over every column of every table, one pass each."""
    return _per_table(tables, null_counts)


def bronze_column_info(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, position, data_type, non_null_count) for every column of every table."""
    return _per_table(tables, column_info)


def null_like_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, match_count) over the business text columns of each table."""

    def profile(df: DataFrame) -> DataFrame:
        cols = [c for c in string_columns(df) if c not in INGESTION_COLUMNS]
        return null_like_counts(df, cols)

    return _per_table(tables, profile)


def categorical_value_counts(tables: Mapping[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """(column_name, value, count, rank) over the listed columns of several tables, NULL as a value."""
    parts = [value_counts(df, cols) for df, cols in tables.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
