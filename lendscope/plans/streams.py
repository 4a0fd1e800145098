"""Streaming jobs: the feeds read as streams into published tables.

Each run gets its own checkpoint and output folders below the shared folder;
pass ``out_dir`` to resume a previous run from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope import schemas, session
from lendscope.plans import common
from lendscope.streaming import burden, feed


def _source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter to stream table ``name`` of ``data_dir`` from."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(folder) and files.getFileStatus(folder).isDirectory():
        return path, None
    return data_dir, f"{name}.parquet"


def stream_borrower_months(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the borrower feed as a stream into the clean panel."""
    out = out_dir or session.run_dir(spark, "stream_borrower_months")
    path, glob = _source(spark, data_dir, "borrower_months")
    stream = feed.read_feed(spark, path, schemas.BORROWER_MONTHS, glob, max_files_per_trigger)
    feed.run([feed.quarantine_query(stream, f"{out}/quarantine", f"{out}/checkpoint/quarantine"),
              feed.clean_panel_query(stream, f"{out}/log", f"{out}/checkpoint/panel")])
    return feed.read_clean_panel(spark, f"{out}/log")


def stream_woe_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Encode and cohort-assign borrower months as they arrive."""
    out = out_dir or session.run_dir(spark, "stream_woe_scoring")
    path, glob = _source(spark, data_dir, "borrower_months")
    stream = feed.read_feed(spark, path, schemas.BORROWER_MONTHS, glob, max_files_per_trigger)
    transform = feed.woe_cohort_transform(common.bins(spark, data_dir),
                                          common.centres(spark, data_dir),
                                          common.SCORECARD_FEATURES)
    feed.run([feed.clean_panel_query(stream, f"{out}/log", f"{out}/checkpoint", transform)])
    cols = schemas.PANEL_COLUMNS + common.WOE_COLUMNS + ["cohort"]
    table = feed.read_log(spark, f"{out}/log", ["entity_id", "month_offset"],
                          ["loaded_at", "balance", "utilization", "spend"], cols)
    return table.select("entity_id", "month_offset", *common.WOE_COLUMNS, "cohort")


def upsert_borrower_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Current-state table of each borrower's latest clean month, merged per batch."""
    out = out_dir or session.run_dir(spark, "upsert_borrower_snapshot")
    path, glob = _source(spark, data_dir, "borrower_months")
    stream = feed.read_feed(spark, path, schemas.BORROWER_MONTHS, glob, max_files_per_trigger)
    table = feed.snapshot_table(spark, f"{out}/table")
    feed.run([feed.merge_query(stream, table, f"{out}/checkpoint")])
    return table.read(spark)


def stream_debt_burden(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly debt burden maintained from the obligation feed read as a stream."""
    out = out_dir or session.run_dir(spark, "stream_debt_burden")
    path, glob = _source(spark, data_dir, "obligations")
    stream = feed.read_feed(spark, path, schemas.OBLIGATIONS, glob, max_files_per_trigger)
    table = burden.totals_table(spark, f"{out}/totals")
    feed.run([burden.monthly_totals_query(stream, table, f"{out}/checkpoint")])
    return burden.read_burden(table.read(spark), common.panel(spark, data_dir, ["monthly_income"]))
