"""Inputs shared by the jobs: the clean panel and its scorecard encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import binning, cohorts
from lendscope.sources.panel import clean_panel
from lendscope.sources.tables import read_table

SCORECARD_FEATURES = ["balance", "region_code", "utilization", "days_past_due"]
WOE_COLUMNS = [f"woe_{f}" for f in SCORECARD_FEATURES]


def panel(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The clean panel P of the borrower feed (optionally only some columns)."""
    return clean_panel(read_table(spark, data_dir, "borrower_months"), columns)


def bins(spark: SparkSession, data_dir: str) -> dict[str, list[binning.Bin]]:
    return binning.collect_bins(read_table(spark, data_dir, "scorecard_bins"))


def centres(spark: SparkSession, data_dir: str) -> dict[int, list[float]]:
    return cohorts.collect_centroids(read_table(spark, data_dir, "cohort_centroids"),
                                     WOE_COLUMNS)


def encode(p: DataFrame, table: dict[str, list[binning.Bin]], keep: list[str]) -> DataFrame:
    """``keep`` columns of P plus the four stored-scorecard WoE columns."""
    return p.select(*keep, *[binning.woe_value(F.col(f), table[f]).alias(f"woe_{f}")
                             for f in SCORECARD_FEATURES])


def cohorted_panel(spark: SparkSession, data_dir: str,
                   keep: tuple[str, ...] = ("entity_id", "month_offset", "target"),
                   p: DataFrame | None = None) -> DataFrame:
    """P rows with the stored scorecard's WoE columns and nearest cohort.

    ``p`` is an already computed clean panel to reuse.
    """
    if p is None:
        p = panel(spark, data_dir, list(keep) + SCORECARD_FEATURES)
    woe = encode(p, bins(spark, data_dir), list(keep))
    return cohorts.assign_cohort(woe, centres(spark, data_dir), WOE_COLUMNS)


def latest_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """W: one row per borrower with the WoE values of its latest P row."""
    from lendscope.operators.snapshot import latest_snapshot
    p = panel(spark, data_dir, ["entity_id", "month_offset", "target", *SCORECARD_FEATURES])
    snap = latest_snapshot(p)
    return encode(snap, bins(spark, data_dir), ["entity_id", "month_offset", "target"])
