"""Closed-form state features against a fine-step numerical integration."""

import numpy as np
from pyspark.sql import functions as F

from lendscope.functions.states import StateSpec, final_states


def integrate(times, u, a, b, y0, steps_per_month=20000):
    """Euler integration of y' = -a*y + b*u(t), u the nearest observation."""
    times = np.asarray(times, float)
    t = times[0]
    y = y0
    end = times[-1]
    h = 1.0 / steps_per_month
    while t < end - 1e-12:
        step = min(h, end - t)
        mid = t + step / 2
        i = int(np.argmin(np.abs(times - mid)))
        y += step * (-a * y + b * u[i])
        t += step
    return y


def test_closed_form_matches_integration(spark):
    times = [-12, -11, -8, -7, -3, 0]
    u = [0.2, 0.5, 0.1, 0.9, 0.4, 0.3]
    rows = [(1, t, v) for t, v in zip(times, u)]
    df = spark.createDataFrame(rows, "entity_id long, month_offset int, u double")
    for a, b in [(0.35, 0.35), (0.6, 0.25), (1.3, 1.3)]:
        spec = StateSpec("y", F.col("u"), F.lit(a), F.lit(b))
        got = final_states(df, [spec]).first()["y"]
        want = integrate(times, u, a, b, u[0])
        assert abs(got - want) < 1e-4


def test_short_or_incomplete_histories_are_null(spark):
    rows = [(1, 0, 0.5), (2, -1, 0.5), (2, 0, None), (3, -2, 0.1), (3, 0, 0.2)]
    df = spark.createDataFrame(rows, "entity_id long, month_offset int, u double")
    spec = StateSpec("y", F.col("u"), F.lit(0.5), F.lit(0.5))
    out = {r.entity_id: r.y for r in final_states(df, [spec]).collect()}
    assert out[1] is None and out[2] is None and out[3] is not None


def test_parameters_come_from_the_earliest_row(spark):
    rows = [(1, -2, 0.4, 0.2), (1, -1, 0.1, 5.0), (1, 0, 0.3, 5.0)]
    df = spark.createDataFrame(rows, "entity_id long, month_offset int, u double, a double")
    spec = StateSpec("y", F.col("u"), F.col("a"), F.col("a"))
    got = final_states(df, [spec]).first()["y"]
    want = integrate([-2, -1, 0], [0.4, 0.1, 0.3], 0.2, 0.2, 0.4)
    assert abs(got - want) < 1e-4
