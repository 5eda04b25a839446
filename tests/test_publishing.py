"""Tables that are published together, business reports, SQL over one refresh, and JSON records of a known layout."""

import json

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

from precinctflow import jobs
from precinctflow.plans.complaints import complaints_refresh, left_out_complaints
from precinctflow.plans.force_reports import business_reports
from precinctflow.schemas import COMPLAINTS
from precinctflow.session import run_folder
from precinctflow.sources.files import land_json_folder
from precinctflow.sources.store import commit, new_version, published_versions, read_published, write_version
from precinctflow.sources.tables import read_raw
from tests.compare import data_dir, spark_rows


@pytest.fixture(scope="module")
def layers(spark):
    """Layer tables of one finished refresh."""
    root = run_folder(spark, "test-layers")
    jobs.medallion_refresh(spark, data_dir("sf0.001"), root)
    return root


def test_complaints_and_quarantine_hold_every_complaint(spark):
    raw, root = read_raw(spark, data_dir("odd"), COMPLAINTS), run_folder(spark, "test-complaints")
    outcomes = {r.outcome: r.row_count for r in complaints_refresh(raw, root, seed=5).collect()}
    assert set(outcomes) == {"published", "location_missing", "offense_missing", "offense_not_analysed"}
    assert sum(outcomes.values()) == raw.count() and outcomes["published"] == jobs.complaints_offense_conform(spark, data_dir("odd")).count()
    first = spark_rows(read_published(spark, root, "silver", "complaints"))
    left_out = read_published(spark, root, "quarantine", "complaints")
    assert set(left_out.columns) == {*raw.columns, "reason"}
    assert left_out.where("reason = 'offense_missing'").where("ofns_desc <> '(null)' or latitude is null").count() == 0
    complaints_refresh(raw, root, seed=5)
    assert spark_rows(read_published(spark, root, "silver", "complaints")) == first


def test_the_first_reason_counts(spark):
    rows = [(None, 1.0, 1.0, "(null)"), (1, 1.0, 1.0, "(null)"), (1, 1.0, 1.0, "GAMBLING"), (1, 1.0, None, None), (1, 1.0, 1.0, None)]
    raw = spark.createDataFrame(rows, "addr_pct_cd bigint, latitude double, longitude double, ofns_desc string")
    found = [r.reason for r in left_out_complaints(raw).collect()]
    assert found == ["location_missing", "offense_missing", "offense_not_analysed", "location_missing", "offense_not_analysed"]


def test_a_stop_between_two_writes_leaves_the_earlier_pair(spark):
    root = run_folder(spark, "test-pair")
    table = lambda text: spark.createDataFrame([(text,)], "v string")
    for text, finished in (("old", True), ("new", False)):
        version = new_version()
        written = [("silver", "one", write_version(table(text), root, "silver", "one", version))]
        if finished:
            written.append(("silver", "two", write_version(table(text), root, "silver", "two", version)))
            commit(spark, root, version, written)
    assert [read_published(spark, root, "silver", t).first()[0] for t in ("one", "two")] == ["old", "old"]


def test_force_reports_are_published_from_gold_tables(spark, layers):
    target = run_folder(spark, "test-force-reports")
    written = {r.report: r for r in jobs.publish_force_reports(spark, layers, target).collect()}
    assert len(written) == 12
    for name, row in written.items():
        report = read_published(spark, target, "reports", name)
        assert spark_rows(report) == spark_rows(getattr(jobs, name)(spark, data_dir("sf0.001"))), name
        assert row.row_count == report.count()
    assert written["force_by_year"].incident_rows == jobs.gold_force_combined(spark, layers).where("occurrence_date is not null").count()
    reports = business_reports(jobs.force_enriched(spark, layers))
    assert all(f"/{layers.split('/')[-1]}/gold/" in file for report in reports.values() for file in report.inputFiles())


def test_sql_sees_one_finished_refresh(spark, layers):
    base = data_dir("sf0.001")
    run = lambda text: jobs.run_sql(spark, base, text, layers)
    victims = jobs.run_sql(spark, base, root=layers)
    assert victims.columns == ["precinct", "neighborhoods", "victims", "murders"]
    assert victims.agg(F.sum("victims")).first()[0] == jobs.silver_shootings(spark, base).count()
    query = "WITH a AS (SELECT count(*) AS n FROM Silver.Stops) SELECT n, 'gold.none -- x' AS t FROM a -- gold.unknown;"
    count = run(query)
    # A table that another run writes later, without being a finished refresh, changes nothing.
    version = new_version()
    commit(spark, layers, version, [("silver", "stops", write_version(spark.range(1), layers, "silver", "stops", version))])
    assert count.first() == run(query).first() == (jobs.silver_stops(spark, base).count(), "gold.none -- x")
    assert run("SELECT count(*) FROM STOP_REPORTS").first()[0] == read_raw(spark, base, "stop_reports").count()


@pytest.mark.parametrize("text", [
    "DROP VIEW stop_reports", "INSERT INTO gold.shootings SELECT 1", "CREATE TABLE t AS SELECT 1", "SELECT 1) ; DROP TABLE t; --",
    "SELECT * FROM gold.unknown", "SELECT * FROM nowhere",
])
def test_sql_that_is_no_query_or_names_no_table_fails(spark, layers, text):
    before = published_versions(spark, layers).count()
    with pytest.raises((ParseException, AnalysisException)):
        jobs.run_sql(spark, data_dir("sf0.001"), text, layers)
    assert published_versions(spark, layers).count() == before


def test_json_records_of_a_known_layout_keep_absent_columns(spark, tmp_path):
    files = {"a": [{"k": "1", "v": " (null) "}, {"v": "", "k": "1"}], "b": [{"k": None}, {"k": "é\n\"2\"", "extra": "x"}], "c": []}
    for name, records in files.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(records))
    landed = land_json_folder(spark, str(tmp_path), run_folder(spark, "test-json"), schema="k string, v string, absent string")
    assert landed.columns == ["_raw_id", "_extracted_at", "_meta", "k", "v", "absent"]
    rows = landed.collect()
    assert sorted(((r.k, r.v, r.absent) for r in rows), key=str) == sorted(
        [("1", " (null) ", None), ("1", "", None), (None, None, None), ('é\n"2"', None, None)], key=str
    )
    assert len({r._raw_id for r in rows}) == 4 and len({r._extracted_at for r in rows}) == 1
    assert all(json.loads(r._meta)["source_file"].endswith(".json") for r in rows)
