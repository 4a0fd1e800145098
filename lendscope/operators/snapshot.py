"""Panel projections, filters, joins and per-borrower windows.

All per-borrower windows partition by ``entity_id``.  After cleaning, a
borrower holds at most one row per month, so a window partition is bounded by
the length of the panel's time axis, however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.sources.panel import latest_version


class DuplicateKeyError(ValueError):
    """A table that must be unique on a key is not."""


def latest_snapshot(panel: DataFrame, key: str = "entity_id",
                    time: str = "month_offset") -> DataFrame:
    """Whole row with the greatest ``time`` per ``key``.

    A grouped ``max`` over a struct led by ``time``: partial aggregation runs
    before the shuffle, so no borrower's history is gathered in one place.
    """
    return latest_version(panel, [key], [time])


def histories_in_time(versions: DataFrame) -> DataFrame:
    """Each borrower's history as every month saw it, from ``versions_in_time``.

    ``as_of`` runs over the borrower's months that were in the feed in time;
    its rows are the versions then current, the month ``as_of`` itself last.
    """
    in_time = F.collect_set(F.when(F.col("since") == F.col("month_offset"), F.col("month_offset")))
    views = F.filter("_months", lambda m: (m >= F.col("since")) & (m < F.coalesce("until", m + 1)))
    return (versions.withColumn("_months", in_time.over(Window.partitionBy("entity_id")))
            .withColumn("as_of", F.explode(views)).drop("_months", "since", "until"))


def assert_unique(df: DataFrame, key: list[str], what: str) -> None:
    """Raise ``DuplicateKeyError`` when ``df`` repeats a ``key``."""
    dup = df.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what} repeats key {dict(zip(key, dup[0][:len(key)]))}")


def attach_signals(cohorted: DataFrame, signals: DataFrame,
                   key: tuple[str, ...] = ("entity_id", "month_offset"),
                   columns: tuple[str, ...] = ("income_volatility", "recovery_rate"),
                   check_unique: bool = True) -> DataFrame:
    """Left equi-join of raw driver signals onto the cohorted panel.

    Both inputs must be unique on ``key``; a repeated key would multiply rows,
    so it is reported as an error instead.
    """
    key = list(key)
    right = signals.select(*key, *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)
                                   for c in columns])
    if check_unique:
        assert_unique(cohorted, key, "cohorted panel")
        assert_unique(right, key, "signal table")
    return cohorted.join(right, key, "left")


def lag_delta(df: DataFrame, value: str, by: tuple[str, ...] = ("cohort", "entity_id"),
              time: str = "month_offset") -> DataFrame:
    """Previous value and change within each ``by`` group, ordered by ``time``.

    The previous row is the preceding one regardless of the gap in months;
    rows where either value is NULL (and each group's first row) are dropped.
    """
    w = Window.partitionBy(*by).orderBy(time)
    return (df.select(*by, time, F.col(value).alias("value"))
              .withColumn("prev_value", F.lag("value").over(w))
              .where(F.col("value").isNotNull() & F.col("prev_value").isNotNull())
              .withColumn("change", F.col("value") - F.col("prev_value")))


def complete_cases(df: DataFrame) -> DataFrame:
    """Rows without NULL or NaN in any column."""
    return df.na.drop(how="any")


def entity_history(panel: DataFrame, ids: DataFrame, key: str = "entity_id",
                   time: str = "month_offset") -> DataFrame:
    """All rows of the chosen borrowers with ``position`` 1 for the newest month.

    A left-semi join: repeated chosen ids do not repeat rows, unknown ids give
    nothing.
    """
    chosen = panel.join(ids.select(key), key, "left_semi")
    w = Window.partitionBy(key).orderBy(F.col(time).desc())
    return chosen.withColumn("position", F.row_number().over(w))


def long_histories(panel: DataFrame, more_than: int = 15,
                   key: str = "entity_id") -> DataFrame:
    """Borrowers with strictly more than ``more_than`` panel rows."""
    return (panel.groupBy(key).agg(F.count(F.lit(1)).alias("n_months"))
                 .where(F.col("n_months") > more_than))


def seeded_hash(seed: int, key: str = "entity_id"):
    """A uniform, reproducible pseudo-random key: MD5 of "seed:key" in hex."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))


def sample_entities(ids: DataFrame, n: int | None = 1000, seed: int = 42,
                    key: str = "entity_id") -> DataFrame:
    """Up to ``n`` distinct ids without replacement, each equally likely.

    Ids are ordered by a seeded hash and the ``n`` smallest are kept; a
    bounded top-k that Spark runs per partition before merging.  ``n=None``
    keeps every id.
    """
    distinct = ids.select(key).distinct()
    if n is None:
        return distinct
    ranked = distinct.withColumn("_h", seeded_hash(seed, key))
    return ranked.orderBy("_h", key).limit(n).select(key)
