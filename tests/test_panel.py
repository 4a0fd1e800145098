"""Clean panel: validation, re-sends, restatements, tie rule, NaN handling."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendscope import schemas
from lendscope.operators import snapshot
from lendscope.sources import panel

T0 = dt.datetime(2025, 1, 1)
NAN = float("nan")


def row(eid, month, target=0, balance=1.0, utilization=0.5, spend=10.0, loaded=T0, vol=0.2):
    return (eid, month, target, vol, 0.7, balance, 19, 3, spend, 1000.0, utilization, 0, loaded)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.BORROWER_MONTHS)


def test_latest_load_wins_and_copies_count_once(spark):
    later = T0 + dt.timedelta(days=30)
    rows = [row(1, -1), row(1, -1),                       # exact re-send
            row(1, 0, balance=5.0), row(1, 0, balance=9.0, loaded=later),  # restatement
            row(2, 0, target=None), row(3, 0, target=2),   # invalid
            row(None, 0)]
    clean = panel.clean_panel(frame(spark, rows)).orderBy("entity_id", "month_offset").collect()
    assert [(r.entity_id, r.month_offset, r.balance) for r in clean] == [(1, -1, 1.0), (1, 0, 9.0)]
    counts = panel.dedup_counts(frame(spark, rows)).first()
    assert counts.input_rows == 7 and counts.invalid_rows == 3
    assert counts.resent_rows == 1 and counts.superseded_rows == 1 and counts.clean_rows == 2


def test_ties_on_load_time_use_balance_then_utilization_then_spend(spark):
    rows = [row(1, 0, balance=None, utilization=0.9), row(1, 0, balance=2.0, utilization=0.1),
            row(2, 0, balance=1.0, utilization=0.3, spend=5.0),
            row(2, 0, balance=1.0, utilization=0.3, spend=None),
            row(2, 0, balance=1.0, utilization=0.2, spend=99.0)]
    clean = {r.entity_id: r for r in panel.clean_panel(frame(spark, rows)).collect()}
    assert clean[1].balance == 2.0
    assert clean[2].utilization == 0.3 and clean[2].spend == 5.0


def test_nan_becomes_null(spark):
    rows = [row(1, 0, balance=NAN, vol=NAN)]
    r = panel.clean_panel(frame(spark, rows)).first()
    assert r.balance is None and r.income_volatility is None


def test_result_does_not_depend_on_partitioning(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [row(i % 7, -(i % 5), loaded=later if i % 3 else T0, balance=float(i % 4))
            for i in range(200)]
    df = frame(spark, rows)
    a = sorted(panel.clean_panel(df).collect())
    b = sorted(panel.clean_panel(df.repartition(13).orderBy(F.rand(3))).collect())
    assert a == b


def test_restatement_audit_lists_only_real_versions(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [row(1, 0), row(1, 0), row(2, 0), row(2, 0, balance=NAN, loaded=later),
            row(2, 0, balance=NAN, loaded=later)]
    out = panel.restatement_audit(frame(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.entity_id, r.n_rows, r.n_versions, r.first_loaded, r.last_loaded) == (2, 3, 2, T0, later)


def test_latest_snapshot_keeps_borrowers_ending_early(spark):
    rows = [row(1, -3), row(1, -9), row(2, 0), row(2, -1)]
    snap = {r.entity_id: r.month_offset for r in
            snapshot.latest_snapshot(panel.clean_panel(frame(spark, rows))).collect()}
    assert snap == {1: -3, 2: 0}


def test_attach_signals_rejects_repeated_keys(spark):
    cohorted = spark.createDataFrame([(1, 0, 2), (1, 0, 3)], "entity_id long, month_offset int, cohort int")
    signals = spark.createDataFrame([(1, 0, 0.1, 0.2)],
                                    "entity_id long, month_offset int, income_volatility double, recovery_rate double")
    with pytest.raises(snapshot.DuplicateKeyError):
        snapshot.attach_signals(cohorted, signals)


def test_audit_counts_equal_the_direct_counts(spark):
    later = T0 + dt.timedelta(days=30)
    rows = [row(1, -1), row(1, -1), row(1, -1, balance=NAN), row(1, -1, balance=None),
            row(1, 0, balance=5.0), row(1, 0, balance=9.0, loaded=later), row(2, 0, target=None)]
    df = frame(spark, rows)
    invalid = panel.split_valid(df)[1].count()
    audited = panel.audit_counts(panel.audited_clean_panel(df), invalid).first()
    assert audited.asDict() == panel.dedup_counts(df).first().asDict()


def test_views_in_time_are_dealt_by_feed_rows(spark, monkeypatch):
    monkeypatch.setattr(panel, "VIEW_ROWS", 10)
    versions = panel.versions_in_time(frame(spark, [row(i, 0) for i in range(40)]), 2)
    assert versions.rdd.getNumPartitions() == 4
    assert versions.count() == 40
