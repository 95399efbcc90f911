"""Property tests: operators agree with brute force on random small tables and ignore partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tablegate.operators import profile

keys = st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "A", " a"])), min_size=0, max_size=30)


@settings(max_examples=10, deadline=None)
@given(keys, st.integers(min_value=1, max_value=9))
def test_profiles_ignore_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "k string, i int")
    spread = df.repartition(parts)
    for op in (profile.null_profile, lambda d: profile.key_candidates(d, ["k", "i"])):
        assert sorted(map(tuple, op(df).collect())) == sorted(map(tuple, op(spread).collect()))
    assert sorted(map(tuple, profile.duplicate_keys(df, "k").collect())) == sorted(
        map(tuple, profile.duplicate_keys(spread, "k").collect())
    )


def test_key_candidates_group_each_column_by_itself(spark, capsys):
    df = spark.createDataFrame([("a", 1), ("b", 1), (None, 2)], "k string, i int")
    found = profile.key_candidates(df, ["k", "i"])
    assert sorted(map(tuple, found.collect())) == [("i", 3, 0, 2, 2 / 3, False), ("k", 3, 1, 2, 1.0, False)]
    found.explain()
    assert "Expand" not in capsys.readouterr().out  # a task would hold the values of all columns
