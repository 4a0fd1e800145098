"""Behavioural components on a small built panel, against direct Python versions."""

import datetime as dt
import math
import tempfile

import pytest

from lendscope import schemas
from lendscope.plans import behaviour

T0 = dt.datetime(2025, 1, 1)


def write_panel(spark, rows):
    folder = tempfile.mkdtemp(prefix="lendscope-components-")
    spark.createDataFrame(rows, schemas.BORROWER_MONTHS).write.parquet(
        f"{folder}/borrower_months.parquet")
    return folder


def row(eid, month, income, spend=100.0, region=1, dpd=0):
    return (eid, month, 0, 0.2, 0.7, 1.0, region, 2, spend, income, 0.5, dpd, T0)


def fatigue_reference(months, incomes, theta1=0.2, theta2=0.1, drop=0.2):
    total, shock_t, level, recovered_for = 0.0, None, None, None
    for i, (t, inc) in enumerate(zip(months, incomes)):
        dt_ = t - months[i - 1] if i else 1
        prev = incomes[i - 1] if i else None
        shock = prev is not None and prev > 0 and inc is not None and inc < prev * (1 - drop)
        rate = theta1 if shock else 0.0
        if shock:
            shock_t, level = t, prev
        elif shock_t is not None and inc is not None and inc >= level and recovered_for != shock_t:
            rate -= theta2 / (t - shock_t)
            recovered_for = shock_t
        if shock:
            recovered_for = None
        total += rate * dt_
    return total


def test_financial_fatigue_matches_definition(spark):
    months = [-9, -8, -7, -5, -4, -3, -1, 0]
    incomes = [100.0, 70.0, 75.0, 101.0, 60.0, 58.0, 65.0, 90.0]
    folder = write_panel(spark, [row(1, t, i) for t, i in zip(months, incomes)])
    got = behaviour.financial_fatigue(spark, folder).first().fatigue
    assert abs(got - fatigue_reference(months, incomes)) < 1e-12


def test_foresight_matches_stepwise_solution(spark):
    months = [-3, -2, 0]
    incomes = [1000.0, 1000.0, 500.0]
    spends = [400.0, 700.0, 100.0]
    folder = write_panel(spark, [row(1, t, i, s) for t, i, s in zip(months, incomes, spends)])
    got = behaviour.foresight(spark, folder).first().foresight
    lam = behaviour.FORESIGHT_LAMBDA
    drive = []
    for i, (inc, sp) in enumerate(zip(incomes, spends)):
        saving = max(inc - sp, 0) / inc
        impulse = max(sp - spends[i - 1], 0) / inc if i else 0.0
        drive.append(0.5 * saving - 0.5 * impulse)
    # Exact solution of y' = -lam*y + u with u the nearest observation, y(t1) = 0.
    y, t = 0.0, float(months[0])
    edges = [(months[0] + months[1]) / 2, (months[1] + months[2]) / 2, months[2]]
    for u, end in zip(drive, edges):
        y = u / lam + (y - u / lam) * math.exp(-lam * (end - t))
        t = end
    assert abs(got - y) < 1e-12


def test_peer_contagion_stays_within_regional_rates(spark):
    rows = [row(1, -2, 100.0, dpd=0), row(1, -1, 100.0, dpd=5), row(1, 0, 100.0, dpd=0),
            row(2, -2, 100.0, dpd=3), row(2, -1, 100.0, dpd=0), row(2, 0, 100.0, dpd=0),
            row(3, 0, 100.0, region=2)]
    folder = write_panel(spark, rows)
    out = {r.entity_id: r.contagion for r in behaviour.peer_contagion(spark, folder).collect()}
    assert out[3] is None
    assert 0.0 <= out[1] <= 0.5 and 0.0 <= out[2] <= 0.5


@pytest.mark.parametrize("weights", [None, {"state_volatility": 1.0}])
def test_composite_state_is_a_weighted_mean(spark, small_dir, weights):
    out = behaviour.composite_state(spark, small_dir, weights).toPandas()
    assert len(out) == out.entity_id.nunique()
    if weights:
        sub = out.dropna(subset=["state_volatility"])
        assert (abs(sub.composite_state - sub.state_volatility) < 1e-12).all()
