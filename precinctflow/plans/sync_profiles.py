"""A quality profile of every landed column, kept per sync.

Each sync is profiled once: its rows, its missing values and a sketch of its
distinct values per column.  The sketches of several syncs can be merged, so
the number of distinct values seen so far follows from the stored profiles,
without going back to the rows of earlier syncs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinctflow.schemas import INGESTION_COLUMNS
from precinctflow.sources.current import sync_id
from precinctflow.sources.store import commit, is_published, new_version, published_versions, write_version

LAYER, JOB = "profiles", "sync_column_profile"
#: Logarithm of the sketch size; the standard error is below 1%.
PRECISION = 14
PROFILE = "sync_id bigint, column_name string, row_count bigint, null_count bigint, sketch binary"


def profile_columns(landed: DataFrame) -> DataFrame:
    """(sync_id, column_name, row_count, null_count, sketch) for each sync found in landed rows, in one pass."""
    columns = [c for c in landed.columns if c not in INGESTION_COLUMNS]
    text = lambda c: F.col(f"`{c}`").cast("string")
    wide = landed.groupBy(sync_id().alias("sync_id")).agg(
        F.count("*").alias("row_count"),
        *[
            F.struct(F.count_if(text(c).isNull()).alias("null_count"), F.hll_sketch_agg(text(c), PRECISION).alias("sketch")).alias(f"profile_{i}")
            for i, c in enumerate(columns)
        ],
    )
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"profile_{i}").alias("found")) for i, c in enumerate(columns)])
    long = wide.select("sync_id", "row_count", F.explode(named).alias("profile"))
    return long.select("sync_id", "profile.column_name", "row_count", "profile.found.null_count", "profile.found.sketch")


def stored_profiles(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The profiles of all syncs of a table that were stored so far."""
    paths = []
    if is_published(spark, root):
        mine = published_versions(spark, root).where((F.col("layer") == LAYER) & (F.col("table") == name))
        paths = [row["path"] for row in mine.select("path").collect()]
    return spark.read.schema(PROFILE).parquet(*paths) if paths else spark.createDataFrame([], PROFILE)


def add_syncs(landed: DataFrame, root: str, name: str) -> list[int | None]:
    """Profile the syncs of a landed table that have no stored profile yet, and return their numbers."""
    spark = landed.sparkSession
    known = {row[0] for row in stored_profiles(spark, root, name).select("sync_id").distinct().collect()}
    fresh = [row[0] for row in landed.select(sync_id()).distinct().collect() if row[0] not in known]
    if fresh:
        numbers = [number for number in fresh if number is not None]
        rows = landed.where(F.coalesce(sync_id().isin(numbers), F.lit(None in fresh)))
        version = new_version()
        commit(spark, root, version, [(LAYER, name, write_version(profile_columns(rows), root, LAYER, name, version))], JOB)
    return fresh


def profile_report(profiles: DataFrame) -> DataFrame:
    """Stored profiles with `distinct_so_far`: distinct values in this and all earlier syncs, rows without a sync first."""
    so_far = Window.partitionBy("column_name").orderBy(F.asc_nulls_first("sync_id")).rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far))
    return profiles.select("sync_id", "column_name", "row_count", "null_count", merged.cast("long").alias("distinct_so_far"))
