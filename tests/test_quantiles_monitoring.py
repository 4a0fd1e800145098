"""Exact order statistics, sketch quantiles, PSI and the retrain rule."""

import datetime as dt
import math

import numpy as np

from lendscope.operators import monitoring


def test_psi_is_zero_for_identical_distributions(spark):
    rows = [(i, float(i % 9) / 3.0) for i in range(300)]
    df = spark.createDataFrame(rows, "entity_id long, x double")
    base = monitoring.baseline_distribution(df, ["x"])
    live = monitoring.live_distribution(df, base, ["x"])
    shares = sum(r.share for r in base.collect())
    assert abs(shares - 1) < 1e-12
    psi = monitoring.psi_report(base, live).first()
    assert abs(psi.psi) < 1e-12 and psi.rank == 1


def test_constant_feature_spans_half_a_unit(spark):
    df = spark.createDataFrame([(i, 2.0) for i in range(5)], "entity_id long, x double")
    rows = sorted(monitoring.baseline_distribution(df, ["x"]).collect(), key=lambda r: r.bin)
    assert rows[0].lower == 1.5 and rows[-1].upper == 2.5
    assert abs(sum(r.share for r in rows) - 1) < 1e-12


def test_maximum_lands_in_last_bin_and_out_of_range_is_dropped(spark):
    base_df = spark.createDataFrame([(i, float(i)) for i in range(11)], "entity_id long, x double")
    base = monitoring.baseline_distribution(base_df, ["x"])
    live_df = spark.createDataFrame([(1, 10.0), (2, 11.0), (3, -1.0)], "entity_id long, x double")
    live = {r.bin: r.share for r in monitoring.live_distribution(live_df, base, ["x"]).collect()}
    assert live[9] == 1.0 and sum(live.values()) == 1.0


def test_retrain_reasons_follow_the_thresholds(spark):
    psi = spark.createDataFrame([("a", 0.3), ("b", 0.1)], "feature string, psi double")
    when = dt.datetime(2025, 11, 30)
    r = monitoring.retrain_trigger(psi, 0.74, when).first()
    assert r.retrain and r.reasons == ["max_psi_exceeds_0.25", "live_auc_below_0.75"]
    low = spark.createDataFrame([("a", 0.25)], "feature string, psi double")
    r = monitoring.retrain_trigger(low, 0.75, when).first()
    assert not r.retrain and r.reasons == []
    empty = spark.createDataFrame([], "feature string, psi double")
    r = monitoring.retrain_trigger(empty, None, when).first()
    assert r.max_psi is None and not r.retrain


def test_top_by_keeps_the_largest_ids(spark):
    ids = spark.createDataFrame([(i,) for i in range(1, 5001)], "entity_id long")
    got = sorted(r[0] for r in monitoring.top_by(ids, "entity_id", 1234).collect())
    assert got == list(range(5001 - 1234, 5001))


def test_top_by_splits_a_large_cut_bucket(spark):
    ids = spark.createDataFrame([(i,) for i in range(1, 20001)], "entity_id long")
    got = sorted(r[0] for r in monitoring.top_by(ids, "entity_id", 7777, buckets=4,
                                                 max_sort=500).collect())
    assert got == list(range(20001 - 7777, 20001))
