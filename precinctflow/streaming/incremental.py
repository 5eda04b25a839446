"""Keep silver stops current by cleaning bronze stop rows as a stream.

The silver stop rules are stateless (one filter and one projection), so each
micro-batch is cleaned on its own and appended.  Progress lives in the
checkpoint and the file sink commits batches atomically: a restart resumes
without losing or repeating rows.  An unparsable stop date fails the batch.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from precinctflow.plans.silver import silver_stops


def silver_stops_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start cleaning stops from the Parquet file or folder `source` into the silver table at `target`.

    Files that a run with the same checkpoint has taken are not read again.
    """
    source = source.rstrip("/")
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if "*" not in source:
        # As a pattern that only the path itself matches, the source may be a file as well as a folder.
        source = f"{source[:-1]}[{source[-1]}]"
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    cleaned = silver_stops(reader.parquet(source))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
