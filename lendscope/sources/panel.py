"""The borrower-month panel: validation, de-duplication and restatement audit.

The raw feed may resend a month (exact copies) or restate it with other
values and a later load time.  The clean panel keeps one row per
(entity_id, month_offset): the latest load wins, and rows still tied on load
time keep the greatest balance, then utilization, then spend (NULL lowest).

De-duplication is a grouped ``max`` over a struct whose leading fields are the
ordering keys, so Spark combines copies map-side before the shuffle; a key that
is resent many times never reaches one task as a long list.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.schemas import PANEL_COLUMNS

KEY = ["entity_id", "month_offset"]
# Order in which competing versions of one borrower-month are ranked.
VERSION_ORDER = ["loaded_at", "balance", "utilization", "spend"]
# Feed rows dealt to one partition where each month's view repeats them.
VIEW_ROWS = 100_000


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column; both mean missing."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType))
                        .alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def invalid_reason(target_col: str = "target") -> Column:
    """Why a feed row cannot enter the panel, or NULL when it can."""
    return (F.when(F.col("entity_id").isNull(), F.lit("entity_id is null"))
            .when(F.col("month_offset").isNull(), F.lit("month_offset is null"))
            .when(F.col(target_col).isNull(), F.lit("target is null"))
            .when(~F.col(target_col).isin(0, 1), F.lit("target is not 0 or 1")))


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column)."""
    tagged = raw.withColumn("reason", invalid_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def latest_version(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order``.

    Remaining columns follow the ordering fields inside the struct, so rows
    tied on ``order`` still resolve deterministically.  ``max`` over a struct
    treats NULL fields as lowest.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    picked = df.groupBy(*key).agg(F.max(packed).alias("_v"))
    return picked.select(*[F.col(k) for k in key],
                         *[F.col(f"_v.{c}").alias(c) for c in order + rest]) \
                 .select(*df.columns)


def clean_panel(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The clean panel P: valid rows, NaN as NULL, one row per borrower-month.

    The surviving version is chosen on the whole row (latest load, then
    balance, utilization and spend, then the remaining columns), so every job
    sees the same panel.  ``columns`` only narrows what is returned.
    """
    valid, _ = split_valid(raw.select(*PANEL_COLUMNS))
    clean = latest_version(nan_to_null(valid), KEY, VERSION_ORDER)
    if columns is None:
        return clean
    wanted = set(KEY + list(columns))
    return clean.select(*[c for c in PANEL_COLUMNS if c in wanted])


def versions_in_time(raw: DataFrame, months_to_load: int) -> DataFrame:
    """Every version of a borrower-month with the months in which it is the current one.

    ``since`` is the first month whose view has the version and ``until`` the
    first that has a later one (NULL if none does).  The view of month m has the
    rows of months up to m that were loaded before month m + ``months_to_load``
    begins (UTC; month 0 is November 2025).  In every view the surviving version
    is chosen as in ``clean_panel``.

    The feed is dealt by borrower once; what follows needs no further shuffle.
    The views hold a row once for every later month, so partitions are sized by
    feed rows: their views are then sorted in memory however large the feed is.
    """
    parts = max(1, math.ceil(raw.count() / VIEW_ROWS))
    valid, _ = split_valid(raw.select(*PANEL_COLUMNS))
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.to_timestamp_ltz("loaded_at")) / 86_400_000_000).cast("int"))
    loaded = (F.year(day) - 2025) * 12 + F.month(day) - 11
    dated = (nan_to_null(valid).repartition(parts, "entity_id")
             .withColumn("since", F.greatest(F.col("month_offset"), loaded - (months_to_load - 1))))
    versions = latest_version(dated, [*KEY, "since"], VERSION_ORDER)
    return versions.withColumn("until", F.lead("since").over(Window.partitionBy(*KEY).orderBy("since")))


def audited_clean_panel(raw: DataFrame) -> DataFrame:
    """The clean panel plus ``_copies`` and ``_versions`` per borrower-month.

    ``_copies`` counts the valid feed rows of the month and ``_versions`` the
    distinct ones (by a 64-bit hash of the whole cleaned row).  Both come out
    of the de-duplicating aggregation itself, so the cleaning counts need no
    further pass over the feed.
    """
    valid, _ = split_valid(raw.select(*PANEL_COLUMNS))
    valid = nan_to_null(valid)
    rest = [c for c in PANEL_COLUMNS if c not in KEY and c not in VERSION_ORDER]
    packed = F.struct(*[F.col(c) for c in VERSION_ORDER + rest])
    row_hash = F.xxhash64(*[F.col(c) for c in PANEL_COLUMNS])
    picked = valid.groupBy(*KEY).agg(F.max(packed).alias("_v"),
                                     F.count(F.lit(1)).alias("_copies"),
                                     F.size(F.collect_set(row_hash)).alias("_versions"))
    return picked.select(*[F.col(k) for k in KEY],
                         *[F.col(f"_v.{c}").alias(c) for c in VERSION_ORDER + rest],
                         "_copies", "_versions") \
                 .select(*PANEL_COLUMNS, "_copies", "_versions")


def audit_counts(audited: DataFrame, invalid_rows: int) -> DataFrame:
    """Cleaning counts from an audited panel and the number of invalid rows."""
    totals = audited.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("valid_rows"),
                         F.coalesce(F.sum("_versions"), F.lit(0)).alias("distinct_rows"),
                         F.count(F.lit(1)).alias("clean_rows"))
    return totals.select(
        (F.col("valid_rows") + F.lit(invalid_rows)).alias("input_rows"),
        F.lit(invalid_rows).cast("long").alias("invalid_rows"),
        (F.col("valid_rows") - F.col("distinct_rows")).alias("resent_rows"),
        (F.col("distinct_rows") - F.col("clean_rows")).alias("superseded_rows"),
        "clean_rows")


def dedup_counts(raw: DataFrame) -> DataFrame:
    """Counts of what cleaning removes: invalid rows, re-sends, restatements.

    One row: ``input_rows``, ``invalid_rows``, ``resent_rows`` (exact copies
    beyond the first), ``superseded_rows`` (older or losing versions of a
    month) and ``clean_rows``.
    """
    tagged = (nan_to_null(raw.select(*PANEL_COLUMNS))
              .withColumn("valid", invalid_reason().isNull()))
    versions = tagged.groupBy(*PANEL_COLUMNS, "valid").agg(F.count(F.lit(1)).alias("copies"))
    per_key = versions.groupBy(*KEY, "valid").agg(F.count(F.lit(1)).alias("n_versions"),
                                                  F.sum("copies").alias("n_rows"))
    valid = F.col("valid")
    totals = per_key.agg(
        F.sum("n_rows").alias("input_rows"),
        F.sum(F.when(~valid, F.col("n_rows")).otherwise(0)).alias("invalid_rows"),
        F.sum(F.when(valid, F.col("n_rows")).otherwise(0)).alias("valid_rows"),
        F.sum(F.when(valid, F.col("n_versions")).otherwise(0)).alias("distinct_rows"),
        F.sum(F.when(valid, 1).otherwise(0)).alias("clean_rows"))
    return totals.select(
        F.coalesce("input_rows", F.lit(0)).alias("input_rows"),
        F.coalesce("invalid_rows", F.lit(0)).alias("invalid_rows"),
        F.coalesce(F.col("valid_rows") - F.col("distinct_rows"), F.lit(0)).alias("resent_rows"),
        F.coalesce(F.col("distinct_rows") - F.col("clean_rows"), F.lit(0)).alias("superseded_rows"),
        F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"))


def restatement_audit(raw: DataFrame) -> DataFrame:
    """Borrower-months restated with different values.

    Versions are distinct whole rows (grouping treats NULL = NULL and
    NaN = NaN).  Only groups with more than one distinct version are listed.
    """
    versions = (raw.groupBy(*raw.columns)
                .agg(F.count(F.lit(1)).alias("copies")))
    per_key = versions.groupBy(*KEY).agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"))
    return per_key.where(F.col("n_versions") > 1).select(
        "entity_id", "month_offset", "n_rows", "n_versions", "first_loaded", "last_loaded")
