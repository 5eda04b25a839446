"""Current tables: the same result for any order of syncs, and only touched splits are written again."""

import itertools
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from precinctflow import jobs
from precinctflow.schemas import FORCE_INCIDENTS, STOPS
from precinctflow.session import run_folder
from precinctflow.sources.current import LANDED, current_state, merge_syncs, newest_per_record, read_current, versions
from tests.compare import data_dir, rows_of, spark_rows

SCHEMA = "id string, note string, _raw_id string, _extracted_at timestamp_ntz, _meta string"


def row(record, note, raw_id, hour, sync):
    meta = "{}" if sync is None else f'{{"sync_id": {sync}, "changes": []}}'
    return record, note, raw_id, datetime(2024, 1, 1, hour), meta


#: Made-up syncs: records landed again, a NULL that must win over an older value, ties, repeats, and rows without a sync.
SYNCS = [
    [row("a", "first", "r1", 1, 1), row("b", "old", "r2", 1, 1), row("a", "twice", "r0", 1, 1)],
    [row("b", None, "r3", 2, 2), row("c", "tie", "r4", 1, 2), row("B", "other case", "r5", 1, 2)],
    [row("c", "tie won", "r9", 1, 3), row("b", "late but older", "r6", 1, 3)] + [row("d", "hot", f"h{i}", 3, 3) for i in range(50)],
    [row("a", "no sync", "r7", 0, None)],
]


def contents(spark, root):
    table = read_current(spark, root, "t")
    return sorted(tuple(r) for r in table.select("id", F.coalesce("note", F.lit("-")), "_raw_id", versions()).collect())


def test_any_order_and_repeated_syncs_give_the_same_table(spark):
    frames = [spark.createDataFrame(s, SCHEMA) for s in SYNCS]
    whole = run_folder(spark, "test-current")
    merge_syncs(spark.createDataFrame(list(itertools.chain(*SYNCS)), SCHEMA), whole, "t", "id", 4)
    expected = contents(spark, whole)
    assert expected == [
        ("B", "other case", "r5", 1), ("a", "first", "r1", 3), ("b", "-", "r3", 3), ("c", "tie won", "r9", 2), ("d", "hot", "h9", 50),
    ]
    for order in ((0, 1, 2, 3), (3, 2, 0, 1, 2), (1, 1, 3, 0, 2, 0)):
        root = run_folder(spark, "test-current")
        for number in order:
            merge_syncs(frames[number], root, "t", "id", 4)
        assert contents(spark, root) == expected, order


def test_wide_rows_are_reduced_in_one_step(spark):
    """Only keys and counts are grouped by sync; the rows themselves are shuffled once to be reduced."""
    frame = spark.createDataFrame(SYNCS[0], SCHEMA)
    history = F.array(F.struct(F.lit(1).cast("long").alias("sync"), F.lit(1).cast("long").alias("rows"))).alias(LANDED)
    counts = frame.select("id", history).distinct()
    rows = frame.withColumn(LANDED, F.lit(None).cast(counts.schema[LANDED].dataType))
    plan = newest_per_record(rows, counts, "id")._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange" in line and "hashpartitioning" in line for line in plan.splitlines()) == 2  # the other is that of distinct counts
    found = {r["id"]: (r["note"], r[LANDED][0]["rows"]) for r in newest_per_record(rows, counts, "id").collect()}
    assert found == {"a": ("first", 1), "b": ("old", 1)}


def test_only_touched_splits_are_rewritten(spark):
    root = run_folder(spark, "test-current")
    merge_syncs(spark.createDataFrame([row(f"k{i}", "x", f"r{i}", 1, 1) for i in range(100)], SCHEMA), root, "t", "id", 8)
    before = current_state(spark, root, "t").splits
    touched = merge_syncs(spark.createDataFrame([row("k5", "new", "s5", 2, 2)], SCHEMA), root, "t", "id")
    after = current_state(spark, root, "t").splits
    assert len(before) == 8 and len(touched) == 1
    assert {k for k in after if after[k] != before[k]} == set(touched)
    assert merge_syncs(spark.createDataFrame([], SCHEMA), root, "t", "id") == []


def test_a_failed_merge_leaves_the_table_as_it_was(spark):
    root = run_folder(spark, "test-current")
    merge_syncs(spark.createDataFrame(SYNCS[0], SCHEMA), root, "t", "id", 2)
    before = contents(spark, root)
    broken = spark.createDataFrame(SYNCS[1], SCHEMA).withColumn("note", F.raise_error(F.lit("boom")).cast("string"))
    with pytest.raises(Exception, match="boom"):
        merge_syncs(broken, root, "t", "id")
    assert contents(spark, root) == before


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_current_stops_and_incidents_equal_sql(spark, scale):
    base, root = data_dir(scale), run_folder(spark, "test-current-job")
    parts = " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, {key} AS record_id, max(ROW(_extracted_at, _raw_id))[2] AS _raw_id,
            max(_extracted_at) AS _extracted_at, count(*) AS versions FROM '{base}/{table}.parquet' GROUP BY {key}"""
        for table, key in ((STOPS, "stop_id_anony"), (FORCE_INCIDENTS, "tri_incident_number"))
    )
    expected = rows_of(duckdb.sql(parts).df())
    assert spark_rows(jobs.merge_landed_syncs(spark, base, root)) == expected
    state = current_state(spark, root, STOPS)
    assert spark_rows(jobs.merge_landed_syncs(spark, base, root)) == expected
    assert current_state(spark, root, STOPS) == state and len(state.syncs) > 1
