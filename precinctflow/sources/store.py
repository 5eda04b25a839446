"""Publishing layer tables so that a failed or interrupted run never damages the published copy.

Each write goes to a new version folder `<root>/<layer>/<name>/<version>`.
Only after all writes of a run have finished is one commit file added under
`<root>/_published/`, with a row for each table.  Readers take the newest
committed version, so a table is never read and overwritten in the same step,
an interrupted run leaves the previous versions in place, and tables that are
committed together are never seen one without the other.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


COMMIT = "version string, path string, row_count bigint, layer string, table string, job string"


def new_version() -> str:
    """A version label that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, layer: str, name: str, version: str) -> str:
    """The folder of one version of a table."""
    return f"{root}/{layer}/{name}/{version}"


def write_version(df: DataFrame, root: str, layer: str, name: str, version: str) -> int:
    """Write `df` as a version of `layer.name` that readers do not see before it is committed; returns its row count."""
    path = version_path(root, layer, name, version)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def commit(spark: SparkSession, root: str, version: str, written: Sequence[tuple[str, str, int]], job: str = "publish") -> None:
    """Make written tables (layer, name, row count) visible, all at once.

    The rows go into a single file, which appears whole or not at all.
    """
    rows = [(version, version_path(root, layer, name, version), n, layer, name, job) for layer, name, n in written]
    spark.createDataFrame(rows, COMMIT).coalesce(1).write.mode("append").json(f"{root}/_published")


def publish(df: DataFrame, root: str, layer: str, name: str, version: str | None = None) -> int:
    """Write `df` as a new version of `layer.name` and commit it; returns its row count.

    Errors propagate: a failed write raises and publishes nothing.
    """
    version = version or new_version()
    rows = write_version(df, root, layer, name, version)
    commit(df.sparkSession, root, version, [(layer, name, rows)])
    return rows


def write_side_by_side(spark: SparkSession, tables: dict[tuple[str, str], Callable[[], DataFrame]], root: str, version: str) -> list[tuple[str, str, int]]:
    """Write tables that do not depend on each other at the same time, uncommitted: (layer, name, row count) of each."""

    def write(key: tuple[str, str]) -> tuple[str, str, int]:
        return *key, write_version(tables[key](), root, *key, version)

    with ThreadPoolExecutor(len(tables)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(write), key) for key in tables]
        return [done.result() for done in running]


def published_versions(spark: SparkSession, root: str) -> DataFrame:
    """(version, path, row_count, layer, table, job) of every published version."""
    return spark.read.schema(COMMIT).json(f"{root}/_published")


def tables_of_newest(spark: SparkSession, root: str, job: str) -> dict[tuple[str, str], str]:
    """(layer, table) and path of everything that the last finished run of `job` committed."""
    runs = published_versions(spark, root).where(F.col("job") == job)
    found = runs.groupBy("version").agg(F.collect_list(F.struct("layer", "table", "path")).alias("tables")).orderBy(F.desc("version")).first()
    if found is None:
        raise FileNotFoundError(f"no finished {job} under {root}")
    return {(row["layer"], row["table"]): row["path"] for row in found["tables"]}


def read_published(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """The newest published version of `layer.name`."""
    latest = (
        published_versions(spark, root)
        .where((F.col("layer") == layer) & (F.col("table") == name))
        .orderBy(F.desc("version"))
        .select("path")
        .first()
    )
    if latest is None:
        raise FileNotFoundError(f"no published version of {layer}.{name} under {root}")
    return spark.read.parquet(latest["path"])


def is_published(spark: SparkSession, root: str) -> bool:
    """Whether tables were published under `root`."""
    try:
        published_versions(spark, root)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def published_or_built(spark: SparkSession, base: str, layer: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The newest `layer.name` when `base` holds published tables, else `build()`."""
    return read_published(spark, base, layer, name) if is_published(spark, base) else build()


def promote(spark: SparkSession, root: str, name: str, source_layer: str, target_layer: str) -> int:
    """Publish the newest `source_layer.name` unchanged as a new version of `target_layer.name`."""
    return publish(read_published(spark, root, source_layer, name), root, target_layer, name)


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register the newest version of every published table as a temporary view `<layer>_<name>`.

    Afterwards `spark.sql("SELECT ... FROM silver_stops")` runs over the layer tables.
    """
    latest = (
        published_versions(spark, root)
        .groupBy("layer", "table")
        .agg(F.max_by("path", "version").alias("path"))
        .collect()
    )
    names = []
    for row in latest:
        view = f"{row['layer']}_{row['table']}"
        spark.read.parquet(row["path"]).createOrReplaceTempView(view)
        names.append(view)
    return sorted(names)
