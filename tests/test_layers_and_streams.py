"""Table publishing, the full refresh, streaming jobs and file sources."""


import pytest
from pyspark.sql import functions as F

from precinctflow import jobs
from precinctflow.plans.refresh import medallion_refresh
from precinctflow.plans.silver import silver_stops
from precinctflow.schemas import FORCE_INCIDENTS, FORCE_SUBJECTS, PRECINCTS, SHOOTINGS, STOPS
from precinctflow.session import run_folder
from precinctflow.sources.files import (
    land_csv_folder,
    land_folders,
    land_json_folder,
    read_complaint_csv,
    read_csv_text,
    read_json_records,
    snake_case,
)
from precinctflow.sources.store import promote, publish, read_published, register_views
from precinctflow.sources.tables import read_raw
from precinctflow.jobs import silver_stops_incremental
from precinctflow.streaming.incremental import silver_stops_stream
from precinctflow.streaming.landing import land_csv_stream
from tests.compare import data_dir

LANDED = (STOPS, SHOOTINGS, FORCE_INCIDENTS, FORCE_SUBJECTS, PRECINCTS)


def multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_publish_keeps_previous_version_when_a_write_fails(spark):
    root = run_folder(spark, "test-store")
    good = spark.createDataFrame([(1, "a")], "k int, v string")
    assert publish(good, root, "silver", "t") == 1
    bad = spark.range(3).select(F.raise_error(F.lit("boom")).cast("string").alias("v"))
    with pytest.raises(Exception, match="boom"):
        publish(bad, root, "silver", "t")
    assert multiset(read_published(spark, root, "silver", "t")) == [("1", "a")]


def test_refresh_twice_gives_same_tables(spark):
    base = data_dir("sf0.001")
    bronze = {n: read_raw(spark, base, n) for n in LANDED}
    root = run_folder(spark, "test-refresh")
    first = {(r.layer, r.table_name): r.row_count for r in medallion_refresh(spark, bronze, root).collect()}
    second = {(r.layer, r.table_name): r.row_count for r in medallion_refresh(spark, bronze, root).collect()}
    assert first == second and len(first) == 8
    assert first[("silver", "stops")] == jobs.silver_stops(spark, base).count()
    assert first[("gold", "force_combined")] == jobs.gold_force_combined(spark, base).count()
    assert multiset(read_published(spark, root, "gold", "force_combined")) == multiset(
        jobs.gold_force_combined(spark, base)
    )


def test_promote_and_sql_views(spark):
    root = run_folder(spark, "test-views")
    publish(spark.createDataFrame([(75, "Area /B")], "precinct bigint, neighborhoods string"), root, "silver", "precincts")
    assert promote(spark, root, "precincts", "silver", "gold") == 1
    assert register_views(spark, root) == ["gold_precincts", "silver_precincts"]
    assert spark.sql("SELECT neighborhoods FROM gold_precincts WHERE precinct = 75").first()[0] == "Area /B"


def test_refresh_quarantines_rejected_rows(spark):
    base = data_dir("sf0.001")
    bronze = {n: read_raw(spark, base, n) for n in LANDED}
    root = run_folder(spark, "test-quarantine")
    written = {(r.layer, r.table_name): r.row_count for r in medallion_refresh(spark, bronze, root, quarantine=True).collect()}
    rejected = written[("quarantine", "rejected_rows")]
    silver_rows = written[("silver", "stops")] + written[("silver", "force_incidents")]
    assert rejected + silver_rows == bronze[STOPS].count() + bronze[FORCE_INCIDENTS].count()


def test_reports_are_the_same_from_published_tables(spark):
    base, root = data_dir("sf0.001"), run_folder(spark, "test-reports")
    written = jobs.medallion_refresh(spark, base, root, with_reports=True)
    assert written.count() == 11
    for job in (jobs.weapons_top_neighborhoods, jobs.frisks_by_race, jobs.force_age_histogram, jobs.offense_by_victim_age):
        published = job(spark, root)
        assert multiset(published) == multiset(job(spark, base))
        assert published.inputFiles() and all(f"/{root.split('/')[-1]}/" in file for file in published.inputFiles())


def test_refresh_stops_on_schema_problem(spark):
    base = data_dir("sf0.001")
    bronze = {n: read_raw(spark, base, n) for n in LANDED}
    bronze[STOPS] = bronze[STOPS].drop("stop_frisk_date")
    with pytest.raises(Exception, match="stop_frisk_date"):
        medallion_refresh(spark, bronze, run_folder(spark, "test-refresh-bad"))


def test_silver_stops_stream_survives_restart(spark):
    base = data_dir("sf0.01")
    raw = read_raw(spark, base, STOPS)
    folder = run_folder(spark, "test-stream")
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=1)
    # The first file arrives, the job runs and stops; two more arrive, and it restarts from its checkpoint.
    parts[0].write.parquet(f"{folder}/source/a")
    q = silver_stops_stream(spark, f"{folder}/source/*", f"{folder}/out", f"{folder}/ck", max_files=1)
    q.awaitTermination()
    parts[1].write.parquet(f"{folder}/source/b")
    parts[2].write.parquet(f"{folder}/source/c")
    q = silver_stops_stream(spark, f"{folder}/source/*", f"{folder}/out", f"{folder}/ck", max_files=1)
    q.awaitTermination()
    q = silver_stops_stream(spark, f"{folder}/source/*", f"{folder}/out", f"{folder}/ck")
    q.awaitTermination()
    assert multiset(spark.read.parquet(f"{folder}/out")) == multiset(silver_stops(raw))


def test_csv_landing_batch_and_stream(spark):
    folder = run_folder(spark, "test-landing")
    raw = read_raw(spark, data_dir("sf0.001"), FORCE_INCIDENTS).drop("_raw_id", "_extracted_at", "_meta")
    headed = raw.toDF(*[c.upper().replace("_", " ") for c in raw.columns])
    headed.repartition(3).write.option("header", True).csv(f"{folder}/src")
    landed = land_csv_folder(spark, f"{folder}/src", f"{folder}/bronze")
    assert landed.columns[:3] == ["_raw_id", "_extracted_at", "_meta"]
    assert landed.select("_raw_id").distinct().count() == raw.count() == landed.count()
    assert multiset(landed.drop("_raw_id", "_extracted_at", "_meta")) == multiset(raw)
    assert landed.where(F.get_json_object("_meta", "$.source_file").isNull()).count() == 0
    assert landed.select("_extracted_at").distinct().count() == 1
    # Landing again appends and leaves the first batch untouched.
    land_csv_folder(spark, f"{folder}/src", f"{folder}/bronze")
    assert spark.read.parquet(f"{folder}/bronze").count() == 2 * raw.count()
    q = land_csv_stream(spark, f"{folder}/src", raw.columns, f"{folder}/stream", f"{folder}/stream_ck")
    q.awaitTermination()
    q = land_csv_stream(spark, f"{folder}/src", raw.columns, f"{folder}/stream", f"{folder}/stream_ck")
    q.awaitTermination()
    streamed = spark.read.parquet(f"{folder}/stream")
    assert multiset(streamed.drop("_raw_id", "_extracted_at", "_meta")) == multiset(raw)


def test_json_and_csv_copies_land_the_same_rows(spark):
    folder = run_folder(spark, "test-landing-json")
    raw = read_raw(spark, data_dir("sf0.001"), FORCE_INCIDENTS).drop("_raw_id", "_extracted_at", "_meta")
    headed = raw.toDF(*[c.upper().replace("_", " ") for c in raw.columns])
    exact = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    headed.write.options(**exact).csv(f"{folder}/csv")
    arrays = headed.groupBy(F.pmod(F.hash(*[F.col(f"`{c}`") for c in headed.columns]), F.lit(3)).alias("file")).agg(
        F.to_json(F.collect_list(F.struct(*[F.col(f"`{c}`") for c in headed.columns]))).alias("value")
    )
    arrays.write.partitionBy("file").text(f"{folder}/json")
    from_csv = land_csv_folder(spark, f"{folder}/csv", f"{folder}/bronze/force", "first")
    from_json = land_folders(spark, {"force": f"{folder}/json/*"}, f"{folder}/bronze", land_json_folder)["force"]
    assert from_json.columns[:3] == from_csv.columns[:3] == ["_raw_id", "_extracted_at", "_meta"]
    assert multiset(from_json.select(raw.columns)) == multiset(from_csv.select(raw.columns)) == multiset(raw)
    both = spark.read.parquet(f"{folder}/bronze/force")
    assert both.select("_raw_id").distinct().count() == 2 * raw.count()
    with pytest.raises(Exception, match="(?i)already exists"):
        land_csv_folder(spark, f"{folder}/csv", f"{folder}/bronze/force", "first")


def test_snake_case_headers():
    assert snake_case(" TRI INCIDENT NUMBER ") == "tri_incident_number"
    assert snake_case("New Georeferenced Column") == "new_georeferenced_column"
    assert snake_case("Lat_Lon") == "lat_lon"


def test_complaint_csv_round_trip(spark, tmp_path):
    path = tmp_path / "c.csv"
    path.write_text('CMPLNT_NUM,BORO_NM,Latitude\n1,"BRONX, NY",40.5\n2,(null),\n3,NA,1e2\n3,NA,1e2\n')
    df = read_complaint_csv(spark, str(path))
    assert df.dtypes == [("cmplnt_num", "bigint"), ("boro_nm", "string"), ("latitude", "double")]
    assert sorted(tuple(r) for r in df.collect()) == [(1, "BRONX, NY", 40.5), (2, "(null)", None), (3, None, 100.0), (3, None, 100.0)]


def test_json_arrays_are_flattened(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"k": "1", "occur": {"date": "01/02/2020", "time": null}}, {"k": "2"}]')
    (tmp_path / "b.json").write_text('[{"k": "3", "occur": {"date": "x", "time": "10:00:00"}}]')
    df = read_json_records(spark, str(tmp_path))
    got = sorted(tuple(r) for r in df.select("k", "occur_date", "occur_time").collect())
    assert got == [("1", "01/02/2020", None), ("2", None, None), ("3", "x", "10:00:00")]


def test_csv_columns_never_change_places(spark, tmp_path):
    (tmp_path / "a.csv").write_text("A,B\n1,2\n")
    assert read_csv_text(spark, str(tmp_path)).first().asDict() == {"a": "1", "b": "2"}
    (tmp_path / "b.csv").write_text("B,A\n2,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv_text(spark, str(tmp_path)).collect()


def test_misfits_in_a_typed_csv_are_errors(spark, tmp_path):
    (tmp_path / "a.csv").write_text("B,A\nx,123H1\n")
    with pytest.raises(Exception, match="a is no bigint: 123H1"):
        read_complaint_csv(spark, str(tmp_path), "a bigint, b string").collect()


def test_stop_stream_reads_a_folder_and_resumes(spark):
    raw = read_raw(spark, data_dir("sf0.001"), STOPS)
    base, target = run_folder(spark, "test-stops"), run_folder(spark, "test-silver")
    raw.repartition(4).write.parquet(f"{base}/{STOPS}.parquet")
    assert multiset(silver_stops_incremental(spark, base, target)) == multiset(silver_stops(raw))
    raw.limit(10).write.mode("append").parquet(f"{base}/{STOPS}.parquet")
    assert silver_stops_incremental(spark, base, target).count() == silver_stops(raw).count() + 10
