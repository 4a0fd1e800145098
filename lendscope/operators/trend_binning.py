"""Optimal bins under a monotone, peak or valley trend of the event rate.

A dynamic program over the last bin and the direction taken so far is exact for
all shapes.  It sees counts of at most a few dozen pre-bins per feature.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from lendscope.session import ship_package

#: What a peak or valley has to gain over the best monotone binning.
TURN_GAIN = 1.05
SCHEMA = ("feature string, trend string, bin_no int, lower double, upper double, is_missing boolean, n bigint, "
          "events bigint, event_rate double, woe double, iv double")
_TURNS = {"ascending": (1,), "descending": (-1,), "peak": (1, -1), "valley": (-1, 1)}


def bin_value(n: float, events: float, all_n: float, all_events: float) -> tuple[float, float]:
    """(WoE, IV) of a bin; both 0 unless it holds both classes."""
    if not 0 < events < n:
        return 0.0, 0.0
    good, bad = (n - events) / (all_n - all_events), events / all_events
    woe = math.log(good / bad)
    return woe, (good - bad) * woe


def best_binning(n: np.ndarray, events: np.ndarray, all_n: float, all_events: float, trend: str
                 ) -> tuple[float, tuple[int, ...]] | None:
    """(IV, first pre-bins of all bins but the first) of the best binning with ``trend``.

    Event rates strictly rise or fall from bin to bin and every bin holds both
    classes; a peak or valley turns once.  Of equal IVs (to 12 decimals) the one
    with the smaller first differing split wins.  None if no binning is valid.
    """
    m = len(n)
    counts, hits = (np.concatenate([[0], np.cumsum(v)]) for v in (n, events))
    # found[leg][i, j]: best binning of pre-bins up to j whose last bin is i..j, after ``leg`` legs.
    found: list[dict[tuple[int, int], tuple[float, tuple[int, ...]]]] = []

    def better(one, two):
        return two is None or (-round(one[0], 12), one[1]) < (-round(two[0], 12), two[1])

    for leg, direction in enumerate(_TURNS[trend]):
        found.append({})
        for j in range(m):
            for i in range(j + 1):
                rows, bad = counts[j + 1] - counts[i], hits[j + 1] - hits[i]
                if not 0 < bad < rows:
                    continue
                _, gain = bin_value(rows, bad, all_n, all_events)
                best = (gain, ()) if not i and not leg else None
                for k in range(i):
                    before, own = counts[i] - counts[k], hits[i] - hits[k]
                    if (bad * before - own * rows) * direction <= 0:  # compares the two event rates exactly
                        continue
                    # A leg starts from the one before it, once that has taken a step itself.
                    for source in ([found[leg].get((k, i - 1))] +
                                   ([found[leg - 1].get((k, i - 1))] if leg and k else [])):
                        if source and better(new := (source[0] + gain, (*source[1], i)), best):
                            best = new
                if best:
                    found[leg][i, j] = best
    best = None
    for (_, j), option in found[-1].items():
        if j == m - 1 and better(option, best):
            best = option
    return best


def choose_trend(n: np.ndarray, events: np.ndarray, all_n: float, all_events: float
                 ) -> tuple[str, tuple[int, ...]]:
    """The shape and splits of the best binning; a turn has to gain ``TURN_GAIN``."""
    def best_of(*trends: str):
        options = [(-round(b[0], 12), b[1], rank, t) for rank, t in enumerate(trends)
                   if (b := best_binning(n, events, all_n, all_events, t))]
        return min(options) if options else None

    monotone, turned = best_of("ascending", "descending"), best_of("peak", "valley")
    if monotone is None and turned is None:
        return "ascending", ()
    if monotone is None or (turned and turned[0] < TURN_GAIN * monotone[0]):
        return turned[3], turned[1]
    return monotone[3], monotone[1]


def _per_feature(rows: pd.DataFrame) -> pd.DataFrame:
    feature, splits = rows["feature"].iloc[0], rows["splits"].iloc[0]
    splits = [] if splits is None else list(splits)
    table = rows.set_index("bin")[["n", "events"]].reindex(range(-1, len(splits) + 1), fill_value=0)
    n, events = table["n"].to_numpy(float), table["events"].to_numpy(float)
    trend, cuts = choose_trend(n[1:], events[1:], n.sum(), events.sum())
    edges = [0, *cuts, len(splits) + 1]
    out = [(splits[a - 1] if a else None, splits[b - 1] if b <= len(splits) else None, False,
            n[a + 1:b + 1].sum(), events[a + 1:b + 1].sum()) for a, b in zip(edges, edges[1:])]
    out.append((None, None, True, n[0], events[0]))
    return pd.DataFrame(
        [(feature, trend, i, lower, upper, missing, int(rows), int(bad), bad / rows if rows else None,
          *bin_value(rows, bad, n.sum(), events.sum())) for i, (lower, upper, missing, rows, bad) in enumerate(out)],
        columns=[c.split()[0] for c in SCHEMA.split(", ")])


def trend_bins(counts: DataFrame) -> DataFrame:
    """Final bins of every feature from its ``quantile_bin_counts``.

    Columns: feature, trend, bin_no, lower, upper, is_missing, n, events,
    event_rate, woe, iv.  The missing bin is always there and comes last.  A
    feature without a valid binning has one bin for all values.
    """
    ship_package(counts.sparkSession)
    return counts.groupBy("feature").applyInPandas(_per_feature, SCHEMA)
