"""Complaint reports over imputed demographics stay within sampling bounds of their expected counts."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from precinctflow import jobs
from precinctflow.plans.complaints import DEMOGRAPHIC_DOMAINS, silver_complaints
from precinctflow.rules import UNKNOWN
from precinctflow.schemas import COMPLAINTS
from precinctflow.sources.tables import read_raw
from tests.compare import data_dir

REPORTS = {
    "suspect_age_distribution": ["susp_age_group"],
    "victim_age_distribution": ["vic_age_group"],
    "offense_by_suspect_age": ["ofns_desc", "susp_age_group"],
    "offense_by_victim_age": ["ofns_desc", "vic_age_group"],
    "offense_by_victim_sex": ["ofns_desc", "vic_sex"],
    "victim_vs_suspect_age": ["vic_age_group", "susp_age_group"],
    "victim_vs_suspect_race": ["vic_race", "susp_race"],
}


@pytest.fixture(scope="module")
def before(spark):
    raw = read_raw(spark, data_dir("sf0.01"), COMPLAINTS)
    return silver_complaints(raw, impute=False).toPandas()


def expected_counts(pdf, cols):
    shares = {}
    for c in cols:
        if c in DEMOGRAPHIC_DOMAINS:
            known = pdf[c][pdf[c] != UNKNOWN]
            shares[c] = (known.value_counts() / len(known)).to_dict() if len(known) else {}
    expected = {}
    for _, row in pdf[cols].iterrows():
        options = []
        for c in cols:
            v = row[c]
            if c in shares and v == UNKNOWN and shares[c]:
                options.append(list(shares[c].items()))
            else:
                options.append([(v, 1.0)])
        for combo in itertools.product(*options):
            key = tuple(v for v, _ in combo)
            expected[key] = expected.get(key, 0.0) + math.prod(w for _, w in combo)
    return expected


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_imputed_counts_within_bounds(spark, before, name):
    cols = REPORTS[name]
    got = {tuple(r[c] for c in cols): r["count"] for r in getattr(jobs, name)(spark, data_dir("sf0.01")).collect()}
    n = len(before)
    expected = expected_counts(before, cols)
    if len(cols) == 1:
        assert sum(got.values()) == n
    for key in set(got) | set(expected):
        e = expected.get(key, 0.0)
        assert abs(got.get(key, 0) - e) <= 4 * math.sqrt(e) + 0.002 * n, (key, got.get(key), e)
        if e >= 50:
            assert key in got


def test_offense_totals_are_exact(spark, before):
    out = jobs.offense_by_victim_sex(spark, data_dir("sf0.01")).collect()
    totals = before["ofns_desc"].value_counts().to_dict()
    assert {r.ofns_desc: r.ofns_desc_total for r in out} == totals


def test_imputation_repeats_and_keeps_known_cells(spark, before):
    base = data_dir("sf0.01")
    raw = read_raw(spark, base, COMPLAINTS)
    a = silver_complaints(raw, seed=3, with_flags=True).toPandas()
    b = silver_complaints(raw.repartition(5), seed=3).toPandas()
    key = ["cmplnt_num", "rpt_dt", "cmplnt_fr_dt", "cmplnt_fr_tm", "addr_pct_cd", "pd_desc"]
    cols = list(DEMOGRAPHIC_DOMAINS)
    sa = a[key + cols].astype(str).sort_values(key + cols).reset_index(drop=True)
    sb = b[key + cols].astype(str).sort_values(key + cols).reset_index(drop=True)
    assert sa.equals(sb)
    for c in cols:
        assert not (a[c] == UNKNOWN).any()
        known_before = before[c][before[c] != UNKNOWN].value_counts().sort_index()
        known_after = a.loc[~a[f"{c}_imputed"], c].value_counts().sort_index()
        assert known_before.equals(known_after)


def test_copies_of_a_complaint_draw_independently(spark):
    raw = read_raw(spark, data_dir("sf0.01"), COMPLAINTS)
    one = silver_complaints(raw, with_flags=True).where("susp_sex_imputed").select("cmplnt_num").first()[0]
    row = raw.where(F.col("cmplnt_num") == one).limit(1)
    many = raw.unionByName(row.withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(2000)))).drop("_n"))
    drawn = silver_complaints(many).where(F.col("cmplnt_num") == one).groupBy("susp_sex").count().collect()
    again = silver_complaints(many.repartition(7)).where(F.col("cmplnt_num") == one).groupBy("susp_sex").count().collect()
    assert sorted(drawn) == sorted(again) and len(drawn) == 2
    known = raw.where(F.col("susp_sex").isin("M", "F")).groupBy("susp_sex").count().collect()
    share = {r.susp_sex: r["count"] / sum(x["count"] for x in known) for r in known}
    assert all(abs(r["count"] / 2001 - share[r.susp_sex]) < 0.08 for r in drawn)
