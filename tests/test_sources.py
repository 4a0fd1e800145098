"""Readers and writers: explicit schemas, clear failures, round trips."""

import tempfile

import pytest
from pyspark.sql import functions as F

from lendscope.functions.formatting import normalize_kind
from lendscope.operators import boosting, snapshot
from lendscope.plans import common, scorecard
from lendscope.sources import stages
from lendscope.sources.obligations import clean_obligations
from lendscope.sources.tables import MissingInputError, read_table


def test_missing_table_fails_clearly(spark):
    with pytest.raises(MissingInputError):
        read_table(spark, tempfile.mkdtemp(), "borrower_months")


def test_missing_role_column_fails_clearly(spark):
    folder = tempfile.mkdtemp()
    spark.createDataFrame([(1, 0)], "entity_id long, month_offset int") \
         .write.parquet(f"{folder}/borrower_months.parquet")
    with pytest.raises(MissingInputError):
        read_table(spark, folder, "borrower_months")


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_stage_round_trip_overwrites(spark, small_dir, fmt):
    stage = scorecard.woe_transform(spark, small_dir)
    path = f"{tempfile.mkdtemp()}/stage"
    stages.write_stage(stage, path, fmt)
    back = stages.write_stage(stage, path, fmt)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in stage.schema]
    assert sorted(back.collect()) == sorted(stage.collect())


def test_scorecard_round_trip_scores_identically(spark, small_dir):
    a = sorted(scorecard.portfolio_scores(spark, small_dir).collect())
    b = sorted(scorecard.artifact_round_trip(spark, small_dir, tempfile.mkdtemp()).collect())
    assert a == b


def test_kind_normalisation_is_idempotent(spark, small_dir):
    kinds = spark.createDataFrame([(" Credit Card ",), ("credit_card",), ("personal  loan",),
                                   ("\tHome Loan",)], "kind string")
    once = kinds.select(normalize_kind(F.col("kind")).alias("k"))
    twice = once.select(normalize_kind(F.col("k")).alias("k"))
    assert [r.k for r in once.collect()] == ["credit_card", "credit_card", "personal_loan",
                                             "home_loan"]
    assert once.collect() == twice.collect()
    clean = clean_obligations(read_table(spark, small_dir, "obligations"))
    raw = read_table(spark, small_dir, "obligations")
    assert clean.count() == raw.select("obligation_id").distinct().count()


def test_boosted_prefix_equals_refit(spark, small_dir):
    snap = snapshot.latest_snapshot(common.panel(spark, small_dir))
    features = ["month_offset", "balance", "utilization", "days_past_due"]
    prepared = boosting.prepare(snap, features).cache()
    weighted = boosting.with_class_weight(prepared)
    full = boosting.classifier(8).fit(weighted)
    part = boosting.classifier(5).fit(weighted)
    a = {r.entity_id: r.pd for r in boosting.default_probability(full, prepared, 5).collect()}
    b = {r.entity_id: r.pd for r in boosting.default_probability(part, prepared).collect()}
    assert max(abs(a[k] - b[k]) for k in a) < 1e-12
    assert all(0 <= v <= 1 for v in a.values())
    assert boosting.best_prefix([3, 2, 1, 1.5, 1.2, 1.1], 2) == (3, True)


def test_csv_feed_reads_with_the_explicit_schema(spark, small_dir):
    from lendscope.sources.panel import clean_panel
    from lendscope.sources.tables import read_feed
    raw = read_table(spark, small_dir, "borrower_months")
    path = f"{tempfile.mkdtemp()}/feed"
    raw.write.option("header", True).csv(path)
    back = read_feed(spark, path, "borrower_months", "csv")
    assert back.schema == raw.schema
    a = sorted(clean_panel(back).collect())
    b = sorted(clean_panel(raw).collect())
    assert len(a) == len(b)
    with pytest.raises(MissingInputError):
        read_feed(spark, f"{path}-missing", "borrower_months", "csv")
