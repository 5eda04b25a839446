"""Land CSV files from a watched folder into a bronze table, exactly once per file.

The file source remembers which files it has taken in the checkpoint, and
the file sink commits each micro-batch atomically, so stopping the job at any
point and restarting it with the same checkpoint neither loses nor repeats
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from precinctflow.sources.files import snake_case


def csv_stream(spark: SparkSession, folder: str, columns: Sequence[str], max_files: int | None = None) -> DataFrame:
    """Headered CSV files appearing in `folder`, every field as text, with the given columns.

    Columns are found by name in the header of the files present at the start.
    A later file with another header fails the batch.
    """
    header = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(folder).columns
    schema = StructType([StructField(c, StringType()) for c in header])
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    named = {snake_case(c): F.col(f"`{c}`") for c in header}
    return reader.csv(folder).select("_metadata", *[named[c].alias(c) for c in columns])


def with_ingestion_columns(stream: DataFrame) -> DataFrame:
    """Add _raw_id, _extracted_at (the micro-batch time) and _meta (with the source file)."""
    source = F.col("_metadata.file_path")
    business = [c for c in stream.columns if c != "_metadata"]
    return stream.select(
        F.sha2(
            F.concat_ws("|", source, F.col("_metadata.file_modification_time").cast("string"), F.uuid()), 256
        ).alias("_raw_id"),
        F.current_timestamp().alias("_extracted_at"),
        F.to_json(F.struct(source.alias("source_file"))).alias("_meta"),
        *business,
    )


def land_csv_stream(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start landing `folder` into the Parquet table at `target`; returns the running query.

    With `available_now` the query processes every file present and stops;
    otherwise it keeps watching the folder.
    """
    landed = with_ingestion_columns(csv_stream(spark, folder, columns, max_files))
    writer = (
        landed.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
