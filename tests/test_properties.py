"""Property-based checks on small generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from precinctflow.functions import title_case_words
from precinctflow.operators.joins import skew_join

keys = st.sampled_from(["a", "b", "c", None])
left_rows = st.lists(st.tuples(keys, st.integers(0, 3)), max_size=25)
right_rows = st.lists(st.tuples(keys, st.integers(0, 3)), max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=left_rows, right=right_rows, pairs=st.sampled_from([1, 3, 50]))
def test_skew_join_equals_brute_force(spark, left, right, pairs):
    ldf = spark.createDataFrame(left, "k string, a int")
    rdf = spark.createDataFrame(right, "k2 string, b int")
    got = sorted(tuple(r) for r in skew_join(ldf, rdf, "k", "k2", pairs_per_task=pairs).collect())
    want = sorted((lk, a, rk, b) for lk, a in left for rk, b in right if lk is not None and lk == rk)
    assert got == want


def title_model(text: str) -> str:
    def word(w: str) -> str:
        w = w.lower()
        for i, ch in enumerate(w):
            if ch.isalpha():
                return w[:i] + ch.upper() + w[i + 1 :]
        return w

    return " ".join(word(w) for w in text.split(" "))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="abcXYZ( )/-.", max_size=12), min_size=1, max_size=8))
def test_title_case_matches_word_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(title_case_words("v")).collect()]
    assert got == [title_model(t) for t in texts]
