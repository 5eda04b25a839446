"""Current tables: one row per record, kept up to date as syncs land records again.

A current table is split by a hash of the record id.  Merging a sync reads and
writes only the splits that hold one of its records, and then commits a new
list of splits in one file, so readers see the table before or after a merge.

The newest copy of a record wins, and each row remembers how many rows every
sync landed for its record.  Both are the same whatever the order of merges,
and merging a sync again changes nothing.  A table has one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinctflow.sources.store import new_version

SPLITS = 32
#: Column of a current table: rows landed for the record by each sync.
LANDED = "_landed_by_sync"
STATE = "version string, n_splits int, splits array<struct<split: int, path: string>>, syncs array<bigint>"


def sync_id(meta: str = "_meta") -> Column:
    """The number of the sync that landed a row; NULL if its metadata names none."""
    return F.get_json_object(meta, "$.sync_id").try_cast("bigint")


@dataclass(frozen=True)
class State:
    """Where the splits of a current table lie, and which syncs it holds."""

    n_splits: int
    splits: dict[int, str] = field(default_factory=dict)
    syncs: frozenset[int | None] = frozenset()


def current_state(spark: SparkSession, root: str, name: str) -> State | None:
    """The last committed state of a current table, or None before its first merge."""
    try:
        commits = spark.read.schema(STATE).json(f"{root}/current/{name}/_commits")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    last = commits.orderBy(F.desc("version")).first()
    return State(last["n_splits"], {part["split"]: part["path"] for part in last["splits"]}, frozenset(last["syncs"]))


def newest_per_record(rows: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """One row per record of landed or current rows: the latest copy whole, ties to the greater _raw_id, then to a hash of the row.

    `counts` (key, history) has what newly landed; such rows themselves have no history.
    Both are reduced in one step, so the wide rows are shuffled once.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns if c not in (key, LANDED)]
    age = ["_extracted_at", "_raw_id"]
    rest = [F.col(f"`{c}`") for c in rows.columns if c not in (key, LANDED, *age)]
    copies = rows.select(key, LANDED, F.struct(*age, F.xxhash64(*columns).alias("_hash"), *rest).alias("copy"))
    both = copies.unionByName(counts, allowMissingColumns=True)
    best = both.groupBy(key).agg(F.max("copy").alias("copy"), F.flatten(F.collect_list(LANDED)).alias("landed"))

    def of_sync(sync: Column) -> Column:
        same = F.filter("landed", lambda part: part["sync"].eqNullSafe(sync))
        return F.struct(sync.alias("sync"), F.array_max(F.transform(same, lambda part: part["rows"])).alias("rows"))

    syncs = F.array_distinct(F.transform("landed", lambda part: part["sync"]))
    found = best.select(key, "copy.*", F.array_sort(F.transform(syncs, of_sync)).alias(LANDED))
    return found.select([F.col(f"`{c}`") for c in rows.columns])


def merge_syncs(landed: DataFrame, root: str, name: str, key: str, n_splits: int = SPLITS) -> list[int]:
    """Merge whole syncs of landed rows into the current table `name`; returns the splits that were rewritten.

    Rows of one record are reduced before they are shuffled, and counted by
    sync, so a record landed any number of times makes no task large.
    """
    spark = landed.sparkSession
    state = current_state(spark, root, name) or State(n_splits)
    per_sync = landed.groupBy(key, sync_id().alias("sync")).agg(F.count("*").alias("rows"))
    counts = per_sync.select(key, F.array(F.struct("sync", "rows")).alias(LANDED))
    split = F.pmod(F.xxhash64(key), F.lit(state.n_splits)).cast("int")
    present = landed.select(split, sync_id()).distinct().collect()
    touched, syncs = sorted({row[0] for row in present}), {row[1] for row in present}
    if not touched:
        return []
    rows = landed.withColumn(LANDED, F.lit(None).cast(counts.schema[LANDED].dataType))
    known = [state.splits[number] for number in touched if number in state.splits]
    if known:
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(*known))
    version = new_version()
    folder = f"{root}/current/{name}/{version}"
    newest_per_record(rows, counts, key).withColumn("split", split).repartition("split").write.partitionBy("split").parquet(folder)
    splits = state.splits | {number: f"{folder}/split={number}" for number in touched}
    row = (version, state.n_splits, list(splits.items()), list(state.syncs | syncs))
    spark.createDataFrame([row], STATE).coalesce(1).write.mode("append").json(f"{root}/current/{name}/_commits")
    return touched


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current table `name`: all landed columns, and the rows landed for each record by sync."""
    state = current_state(spark, root, name)
    if state is None:
        raise FileNotFoundError(f"no current table {name} under {root}")
    return spark.read.parquet(*state.splits.values())


def versions(landed: str = LANDED) -> Column:
    """Number of rows that were ever landed for a record."""
    return F.aggregate(landed, F.lit(0).cast("long"), lambda total, part: total + part["rows"])


def bring_up_to_date(landed: DataFrame, root: str, name: str, key: str) -> None:
    """Merge the syncs of a landed table that its current table does not hold yet.

    The first sync makes the table; all later ones are merged into it together.
    """
    found = sorted((row[0] for row in landed.select(sync_id()).distinct().collect()), key=lambda s: (s is not None, s))
    state = current_state(landed.sparkSession, root, name)

    def rows_of(syncs: Iterable[int | None]) -> DataFrame:
        numbers = [s for s in syncs if s is not None]
        return landed.where(F.coalesce(sync_id().isin(numbers), F.lit(None in syncs)))

    missing = [s for s in found if state is None or s not in state.syncs]
    for syncs in ([missing[:1], missing[1:]] if state is None else [missing]):
        if syncs:
            merge_syncs(rows_of(syncs), root, name, key)
