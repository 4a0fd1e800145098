"""Edge cases worked out by hand: empty inputs, NULL names, repeated values, late records."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendscope.operators import reporting
from lendscope.plans import applicants, behaviour, streams
from lendscope.session import run_dir
from lendscope.sources import obligations, stages


def test_a_second_return_to_the_old_income_is_no_second_recovery(spark):
    months = spark.createDataFrame([(1, m, float(i)) for m, i in enumerate([100, 70, 101, 95, 102])],
                                   "entity_id long, month_offset int, monthly_income double")
    assert behaviour.financial_fatigue(spark, "", p=months).first().fatigue == pytest.approx(0.1)


def test_null_name_keeps_the_default_categories(spark):
    rows = spark.createDataFrame([([(None, 5)],)], "items array<struct<name:string,amount:bigint>>")
    merged = rows.select(reporting._merge_by_name(F.col("items"), ["dining", "other"]).alias("m")).first().m
    assert [x.name for x in merged] == [None, "dining", "other"]


def test_csv_stage_keeps_microseconds(spark):
    moment = dt.datetime(2025, 1, 1, 0, 0, 0, 123456)
    df = spark.createDataFrame([(moment,)], "t timestamp")
    back = stages.write_stage(df, f"{run_dir(spark, 'csv-test')}/t", "csv")
    assert back.select(F.date_format("t", "SSSSSS")).first()[0] == "123456"


def test_lateness_counts_by_calendar_month(spark):
    rows = [("l", "k", 0, "2025-11-30 23:00:00"), ("l", "k", 0, "2025-12-01 00:00:00"),
            ("l", "k", 0, "2025-10-01 00:00:00"), ("l", "k", -2, "2025-11-01 00:00:00")]
    table = spark.createDataFrame(rows, "lender string, kind string, month_offset int, recorded_at string")
    found = obligations.lateness(table).orderBy("lag_months").collect()
    assert [(r.lag_months, r.n_records, r.share, r.share_within, r.late_records) for r in found] == [
        (0, 2, 0.5, 0.5, 2), (1, 1, 0.25, 0.75, 2), (2, 1, 0.25, 1.0, 2)]


def test_vintage_curves_follow_their_laws(spark, small_dir):
    rows = behaviour.vintage_default_curves(spark, small_dir).orderBy("vintage", "months_on_book").collect()
    assert sum(r.borrowers for r in rows if r.months_on_book == 0) == \
        behaviour.common.panel(spark, small_dir, []).select("entity_id").distinct().count()
    for a, b in zip(rows[:-1], rows[1:], strict=True):
        assert a.vintage != b.vintage or a.default_rate <= b.default_rate
    assert any(r.defaults for r in rows)


def test_report_of_chosen_applicants(spark, small_dir):
    ids = [r.entity_id for r in applicants.valid_applicants(spark, small_dir).limit(3).collect()]
    report = applicants.applicant_dossier(spark, small_dir, ids=[*ids, -1]).collect()
    assert sorted(r.entity_id for r in report) == sorted(ids)
    for r in applicants.review_pack(spark, small_dir).collect():
        assert not r.spending_imputed or r.spending_total > 0


def test_stream_reads_a_table_folder_by_uri(spark, small_dir):
    folder = run_dir(spark, "stream-input")
    spark.read.parquet(f"{small_dir}/borrower_months.parquet").write.parquet(f"{folder}/borrower_months.parquet")
    for path in (folder, f"file://{folder.removeprefix('file:').replace('//', '/')}"):
        assert streams._source(spark, path, "borrower_months")[1] is None
