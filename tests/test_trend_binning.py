"""Bins with a monotone, peak or valley trend against trying every partition."""

from itertools import combinations

import numpy as np
import pytest

from lendscope.operators import trend_binning


def shape(rates):
    steps = "".join("+" if b > a else "-" if b < a else "0" for a, b in zip(rates, rates[1:]))
    turned = steps.replace("+", "") and steps.replace("-", "")
    if "0" in steps:
        return None
    if not turned:
        return "descending" if "-" in steps else "ascending"
    return {"+-": "peak", "-+": "valley"}.get(steps.lstrip(steps[0])[0:0] + "".join(
        s for i, s in enumerate(steps) if not i or s != steps[i - 1]))


def every_partition(n, events, all_n, all_events):
    best = {}
    for size in range(len(n)):
        for cuts in combinations(range(1, len(n)), size):
            parts = [(n[a:b].sum(), events[a:b].sum()) for a, b in zip((0, *cuts), (*cuts, len(n)))]
            if not all(0 < e < m for m, e in parts):
                continue
            trend = shape([e / m for m, e in parts])
            iv = sum(trend_binning.bin_value(m, e, all_n, all_events)[1] for m, e in parts)
            if trend:
                best[trend] = min(best.get(trend, (0, ())), (-round(iv, 12), cuts)) if trend in best \
                    else (-round(iv, 12), cuts)
    return best


@pytest.mark.parametrize("seed", range(40))
def test_every_trend_equals_brute_force(seed):
    rng = np.random.default_rng(seed)
    n = rng.integers(0, 9, rng.integers(1, 9)).astype(float)
    events = np.floor(n * rng.random(len(n)))
    all_n, all_events = n.sum() + 3, events.sum() + 1
    expected = every_partition(n, events, all_n, all_events)
    for trend in ("ascending", "descending", "peak", "valley"):
        found = trend_binning.best_binning(n, events, all_n, all_events, trend)
        if trend == "descending" and found and not found[1]:
            found = None  # a single bin is listed as ascending
            assert trend not in expected
        assert (found and (-round(found[0], 12), found[1])) == expected.get(trend)


def test_turn_needs_a_clear_gain():
    flat = np.full(3, 100.0)
    assert trend_binning.choose_trend(flat, np.array([10.0, 40.0, 10.0]), 300, 60)[0] == "peak"
    assert trend_binning.choose_trend(flat, np.array([10.0, 40.0, 39.0]), 300, 89)[0] == "ascending"
    assert trend_binning.choose_trend(flat, np.zeros(3), 300, 0) == ("ascending", ())
