"""Streaming jobs: any micro-batch split and a stop/restart give the batch result."""

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from lendscope.plans import behaviour, scorecard, streams
from lendscope.schemas import PANEL_COLUMNS

SMALL_TABLES = ["scorecard_bins", "cohort_centroids", "cohort_dynamics", "cohort_coefs"]


def split_feed(src_dir, name, order_col, parts, dest):
    """Copy table ``name`` into ``dest`` as ``parts`` files in ``order_col`` order."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[(order_col, "ascending")]))
    folder = f"{dest}/{name}.parquet"
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(chunk, path)
        files.append(path)
    return folder, files


def staged_dir(small_dir, name, order_col, parts):
    """A data folder whose ``name`` feed holds only its first file for now."""
    root = tempfile.mkdtemp(prefix="lendscope-stream-")
    for t in SMALL_TABLES + ["borrower_months", "obligations"]:
        if t != name:
            shutil.copy(f"{small_dir}/{t}.parquet", f"{root}/{t}.parquet")
    staging = tempfile.mkdtemp(prefix="lendscope-parts-")
    folder, files = split_feed(small_dir, name, order_col, parts, staging)
    live = f"{root}/{name}.parquet"
    os.makedirs(live)
    return root, live, files


def publish(files, live):
    for path in files:
        shutil.copy(path, f"{live}/{os.path.basename(path)}")


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def run_in_two_goes(spark, job, small_dir, name, order_col):
    root, live, files = staged_dir(small_dir, name, order_col, 5)
    out = tempfile.mkdtemp(prefix="lendscope-out-")
    publish(files[:2], live)
    job(spark, root, out_dir=out, max_files_per_trigger=1)
    publish(files[2:], live)
    return root, job(spark, root, out_dir=out, max_files_per_trigger=1)


def test_stream_clean_panel_equals_batch(spark, small_dir):
    _, got = run_in_two_goes(spark, streams.stream_borrower_months, small_dir,
                                "borrower_months", "loaded_at")
    batch = scorecard.ingest_borrower_months(spark, small_dir, tempfile.mkdtemp())
    assert rows(got, PANEL_COLUMNS) == rows(batch, PANEL_COLUMNS)


def test_stream_snapshot_equals_batch(spark, small_dir):
    _, got = run_in_two_goes(spark, streams.upsert_borrower_snapshot, small_dir,
                             "borrower_months", "loaded_at")
    batch = scorecard.latest_snapshot(spark, small_dir)
    assert rows(got, PANEL_COLUMNS) == rows(batch, PANEL_COLUMNS)


def test_stream_woe_scoring_equals_batch(spark, small_dir):
    _, got = run_in_two_goes(spark, streams.stream_woe_scoring, small_dir,
                             "borrower_months", "loaded_at")
    woe = scorecard.woe_transform(spark, small_dir).join(
        scorecard.assign_cohort(spark, small_dir), ["entity_id", "month_offset"])
    cols = ["entity_id", "month_offset", "woe_balance", "woe_region_code", "woe_utilization",
            "woe_days_past_due", "cohort"]
    assert rows(got, cols) == rows(woe, cols)


def test_stream_debt_burden_equals_batch(spark, small_dir):
    _, got = run_in_two_goes(spark, streams.stream_debt_burden, small_dir,
                             "obligations", "recorded_at")
    batch = behaviour.debt_burden(spark, small_dir)
    cols = ["entity_id", "month_offset", "n_obligations"]
    assert rows(got, cols) == rows(batch, cols)
    a = {(r.entity_id, r.month_offset): r.obligations_total for r in got.collect()}
    b = {(r.entity_id, r.month_offset): r.obligations_total for r in batch.collect()}
    assert all(abs(a[k] - b[k]) < 1e-6 for k in b)
