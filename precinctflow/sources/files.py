"""File sources: CSV exports, JSON record arrays, and landing them as bronze tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from precinctflow.functions import nullify_tokens
from precinctflow.rules import CSV_NA_TOKENS


def snake_case(name: str) -> str:
    """Header text to lower_snake_case: trimmed, lower-cased, runs of spaces and punctuation to one '_'."""
    out = re.sub(r"[^0-9a-z]+", "_", name.strip().lower())
    return out.strip("_")


def read_complaint_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a headered complaint export with inferred (or given) column types.

    Fields equal to a standard missing-value token become NULL; '(null)'
    stays text.  Quoted text keeps commas and spaces.  Giving `schema` skips
    the inference pass, which matters on large exports; its columns are found
    by name, and a value that does not fit its type is an error.
    """
    raw = read_csv_text(spark, path)
    if schema:
        raw = raw.select(*[part.strip().split(" ", 1)[0] for part in schema.split(",")])
    cleaned = raw.select(*[nullify_tokens(c, CSV_NA_TOKENS).alias(c) for c in raw.columns])
    if schema:
        types = dict(part.strip().split(" ", 1) for part in schema.split(","))
        return cleaned.select(*[_cast_text(c, types.get(c, "string")) for c in cleaned.columns])
    return _infer_types(cleaned)


def _cast_text(name: str, kind: str) -> Column:
    if kind == "string":
        return F.col(name)
    text = F.trim(F.col(name))
    misfit = F.raise_error(F.concat(F.lit(f"{name} is no {kind}: "), text)).cast(kind)
    return F.coalesce(text.try_cast(kind), F.when(text.isNotNull(), misfit)).alias(name)


def _infer_types(df: DataFrame) -> DataFrame:
    """Give each text column the narrowest of bigint, double or string that holds all its values.

    One aggregate pass over the already-cleaned text decides the types.
    """
    checks = []
    for k, c in enumerate(df.columns):
        v = F.trim(F.col(c))
        is_int = v.rlike(r"^[+-]?[0-9]+$") & v.try_cast("bigint").isNotNull()
        checks.append(F.bool_and(F.col(c).isNull() | is_int).alias(f"int_{k}"))
        checks.append(F.bool_and(F.col(c).isNull() | v.try_cast("double").isNotNull()).alias(f"double_{k}"))
    row = df.agg(*checks).first()
    cols = []
    for i, c in enumerate(df.columns):
        is_int, is_double = row[2 * i], row[2 * i + 1]
        kind = "bigint" if is_int else "double" if is_double else "string"
        cols.append(_cast_text(c, kind))
    return df.select(*cols)


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Expand nested structs into top-level columns named by joining the path with `sep`."""

    def walk(kind: StructType, prefix: list[str]) -> list[Column]:
        cols = []
        for f in kind.fields:
            path = prefix + [f.name]
            if isinstance(f.dataType, StructType):
                cols += walk(f.dataType, path)
            else:
                ref = F.col(".".join(f"`{p}`" for p in path))
                cols.append(ref.alias(sep.join(path)))
        return cols

    return df.select(*walk(df.schema, []))


def read_json_records(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON files that each hold one array of (possibly nested) records, flattened.

    Values are read as text; a missing key or JSON null gives NULL.  Passing
    the nested `schema` avoids the inference pass and keeps keys that are
    absent from every file.
    """
    reader = spark.read.option("multiLine", True).option("primitivesAsString", True)
    if schema is not None:
        reader = reader.schema(schema)
    return flatten(reader.json(path))


def ingestion_columns(batch_id: str, batch_time: datetime) -> dict[str, Column]:
    """_raw_id, _extracted_at and _meta for landed rows.

    The id hashes the batch, the source file and the row's position in the
    scan, so it is unique across files and runs and repeats on a recomputed
    task; _meta records the source file.
    """
    source = F.col("_metadata.file_path")
    raw_id = F.sha2(
        F.concat_ws("|", F.lit(batch_id), source, F.monotonically_increasing_id().cast("string")), 256
    )
    meta = F.to_json(F.struct(source.alias("source_file"), F.lit(batch_id).alias("batch_id")))
    return {
        "_raw_id": raw_id,
        "_extracted_at": F.lit(batch_time.replace(tzinfo=None)).cast("timestamp"),
        "_meta": meta,
    }


def read_csv_text(spark: SparkSession, folder: str, multi_line: bool = True) -> DataFrame:
    """Headered CSV files of one folder with every field as text; an empty unquoted field is NULL.

    `multi_line` keeps quoted line breaks inside one field, at the price of
    reading each file in one task; exports known to hold no line breaks in
    fields can pass False so large files split across tasks.  Reading fails
    on a file whose header differs from the first one's, so no value lands
    under another column's name.
    """
    reader = spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"')
    header = StructType([StructField(c, StringType()) for c in reader.csv(folder).columns])
    raw = reader.schema(header).option("enforceSchema", False).csv(folder)
    return raw.toDF(*[snake_case(c) for c in raw.columns])


def land_rows(raw: DataFrame, target: str, batch_id: str | None = None) -> DataFrame:
    """Add rows read from files to the bronze table at `target`, and return them as landed.

    Rows are written with their ingestion columns first and business columns
    as exact text.  Each batch has its own partition folder, so earlier rows
    are neither rewritten nor read, and landing a batch id twice is an error.
    """
    batch_id = batch_id or uuid.uuid4().hex
    now = datetime.now(timezone.utc)
    landed = raw.withColumns(ingestion_columns(batch_id, now)).select(
        "_raw_id", "_extracted_at", "_meta", *[F.col(f"`{c}`") for c in raw.columns]
    )
    folder = f"{target.rstrip('/')}/batch_id={batch_id}"
    landed.write.parquet(folder)
    return raw.sparkSession.read.schema(landed.schema).parquet(folder)


def land_csv_folder(
    spark: SparkSession, folder: str, target: str, batch_id: str | None = None, multi_line: bool = True
) -> DataFrame:
    """Land one folder of headered CSV files as a batch of the bronze table at `target`."""
    return land_rows(read_csv_text(spark, folder, multi_line), target, batch_id)


def land_json_folder(
    spark: SparkSession, folder: str, target: str, batch_id: str | None = None, schema: StructType | str | None = None
) -> DataFrame:
    """Land one folder of JSON files, each an array of records, as a batch of the bronze table at `target`."""
    raw = read_json_records(spark, folder, schema)
    return land_rows(raw.toDF(*[snake_case(c) for c in raw.columns]), target, batch_id)


def land_folders(
    spark: SparkSession, sources: dict[str, str], bronze_root: str, land: Callable[..., DataFrame] = land_csv_folder
) -> dict[str, DataFrame]:
    """Land each source folder as its own bronze table `<bronze_root>/<name>` in one batch; `land` reads their format."""
    batch_id = uuid.uuid4().hex
    return {
        name: land(spark, folder, f"{bronze_root.rstrip('/')}/{name}", batch_id)
        for name, folder in sources.items()
    }
