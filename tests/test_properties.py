"""Property tests: formats against a direct definition, score monotonicity, state bounds."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendscope.functions import formatting, scores
from lendscope.functions.states import StateSpec, final_states


def indian(n: int) -> str:
    s = str(abs(n))
    if len(s) > 3:
        head, tail = s[:-3], s[-3:]
        groups = []
        while len(head) > 2:
            groups.insert(0, head[-2:])
            head = head[:-2]
        if head:
            groups.insert(0, head)
        s = ",".join(groups + [tail])
    return ("-" if n < 0 else "") + s


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=40))
def test_indian_grouping_matches_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = [r[0] for r in df.select(formatting.indian_grouping(F.col("v"))).collect()]
    assert got == [indian(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=1, allow_nan=False), min_size=2, max_size=40))
def test_score_never_rises_with_probability(spark, pds):
    df = spark.createDataFrame([(p,) for p in sorted(pds)], "pd double")
    got = [r[0] for r in df.orderBy("pd").select(scores.credit_score(F.col("pd"))).collect()]
    assert all(a >= b for a, b in zip(got, got[1:]))
    assert all(300 <= s <= 900 for s in got)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=-79, max_value=0),
                          st.floats(min_value=0, max_value=1, allow_nan=False)),
                min_size=2, max_size=30, unique_by=lambda t: t[0]))
def test_relaxation_state_stays_between_its_drivers(spark, points):
    # With a = b the state is a weighted average of the drivers, so it stays in their range.
    df = spark.createDataFrame([(1, t, u) for t, u in points], "entity_id long, month_offset int, u double")
    y = final_states(df, [StateSpec("y", F.col("u"), F.lit(0.3), F.lit(0.3))]).first()["y"]
    us = [u for _, u in points]
    assert min(us) - 1e-9 <= y <= max(us) + 1e-9
    assert np.isfinite(y)
