"""Column helpers and the survivor rule against plain-Python versions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from souk.functions import percent_text, round_money
from souk.operators.cleaning import keep_first_per_key


def test_percent_text_matches_python_formatting(spark):
    pairs = [(a, b) for b in range(1, 81) for a in range(0, b + 1)]
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = {(r.a, r.b): r.t for r in df.select("a", "b", percent_text("a", "b").alias("t")).collect()}
    assert all(got[(a, b)] == "{:.2f}".format(a / b * 100) for a, b in pairs)
    assert df.limit(1).select(percent_text(F.lit(1), F.lit(0)).alias("t")).first().t is None


def test_money_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(12.345,), (1.005,), (-2.675,), (0.004,), (None,)], "v double")
    assert [r.r for r in df.select(round_money("v").alias("r")).collect()] == [12.35, 1.01, -2.68, 0.0, None]


def _python_survivor(rows):
    """Per key, the row smallest by its other columns in order, NULLs last."""
    best = {}
    for key, a, b in rows:
        rank = ((a is None, a or ""), (b is None, b if b is not None else 0))
        if key not in best or rank < best[key][0]:
            best[key] = (rank, (key, a, b))
    return sorted((v[1] for v in best.values()), key=repr)


rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["k1", "k2", "k3", None]),
        st.one_of(st.none(), st.sampled_from(["", "a", "B", "b", "é", "é"])),
        st.one_of(st.none(), st.integers(-3, 3)),
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 4))
def test_survivor_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "key string, a string, b int").repartition(parts)
    got = sorted((tuple(r) for r in keep_first_per_key(df, ["key"]).collect()), key=repr)
    assert got == _python_survivor(rows)
