"""Plan checks: jobs stay inside the JVM, and results do not depend on partitioning."""

import inspect

import pytest

from precinctflow import jobs
from tests.compare import data_dir, spark_rows

# Jobs that run writes when called; their plans are checked through the jobs they publish.
WRITING = {"medallion_refresh", "silver_stops_incremental"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def all_jobs():
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITING
    )


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", all_jobs())
def test_no_python_in_job_plans(spark, name, capsys):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")), capsys)
    assert not any(node in text for node in PYTHON_NODES), name


def test_filters_and_pruning_reach_the_scan(spark, capsys):
    text = plan_text(jobs.weapons_top_neighborhoods(spark, data_dir("sf0.001")), capsys)
    assert "PushedFilters: [In(force_against_mos, [Cutting Instrument,Displayed Weapon,Firearm" in text
    text = plan_text(jobs.stops_by_year(spark, data_dir("sf0.001")), capsys)
    assert "ReadSchema: struct<year2:string,stop_location_boro_name:string,stop_location_patrol_boro_name:string>" in text


def test_results_do_not_depend_on_partitioning(spark):
    base = data_dir("sf0.01")
    before = spark_rows(jobs.force_top_neighborhoods(spark, base))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = spark_rows(jobs.force_top_neighborhoods(spark, base))
        imputed = spark_rows(jobs.victim_vs_suspect_race(spark, base))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
    assert imputed == spark_rows(jobs.victim_vs_suspect_race(spark, base))
