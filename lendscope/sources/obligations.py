"""The obligation feed: re-sent records collapse, loan kinds are normalised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.formatting import normalize_kind

OBLIGATION_COLUMNS = ["obligation_id", "entity_id", "month_offset", "kind", "lender", "amount",
                      "recorded_at"]


def clean_obligations(raw: DataFrame) -> DataFrame:
    """One row per obligation_id (copies count once), ``kind`` normalised.

    Amounts stay as delivered: NULL stays NULL and negative reversals stay
    negative.  De-duplication combines copies map-side before the shuffle.
    """
    distinct = raw.select(*OBLIGATION_COLUMNS).dropDuplicates(["obligation_id"])
    return distinct.withColumn("kind", normalize_kind(F.col("kind")))


def kind_totals(obligations: DataFrame) -> DataFrame:
    """Records, borrowers, total amount and NULL amounts per normalised kind."""
    return obligations.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("entity_id").alias("n_borrowers"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.sum(F.when(F.col("amount").isNull(), 1).otherwise(0)).cast("long").alias("n_null_amount"))


def lateness(obligations: DataFrame) -> DataFrame:
    """Per lender, kind and lag in months: records, their share, the running share and all late ones.

    The lag is the calendar month (UTC) a record was made in minus the month it
    is due for; month 0 is November 2025.  Records made early have lag 0.
    """
    made = F.to_timestamp("recorded_at")
    lag = (F.year(made) - 2025) * 12 + F.month(made) - 11 - F.col("month_offset")
    counts = obligations.groupBy("lender", "kind", F.greatest(lag, F.lit(0)).cast("int").alias("lag_months")) \
        .agg(F.count(F.lit(1)).alias("n_records"))
    own = Window.partitionBy("lender", "kind")
    within = own.orderBy("lag_months").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("n_records").over(own)
    late = F.sum(F.when(F.col("lag_months") > 0, F.col("n_records")).otherwise(0)).over(own)
    return counts.select("lender", "kind", "lag_months", "n_records", (F.col("n_records") / total).alias("share"),
                         (F.sum("n_records").over(within) / total).alias("share_within"),
                         late.alias("late_records"))


def monthly_obligations(obligations: DataFrame) -> DataFrame:
    """Instalments due per borrower-month: count and sum of non-NULL amounts."""
    return obligations.groupBy("entity_id", "month_offset").agg(
        F.count(F.lit(1)).alias("n_obligations"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("obligations_total"))


def debt_burden(panel: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per panel month: obligations due and their ratio to that month's income.

    Months absent from the panel are ignored; the ratio is NULL when income
    is NULL or 0.
    """
    joined = panel.select("entity_id", "month_offset", "monthly_income").join(
        monthly, ["entity_id", "month_offset"], "left")
    income = F.col("monthly_income")
    total = F.coalesce("obligations_total", F.lit(0.0))
    return joined.select(
        "entity_id", "month_offset",
        F.coalesce("n_obligations", F.lit(0)).cast("long").alias("n_obligations"),
        total.alias("obligations_total"),
        F.when(income.isNotNull() & (income != 0), total / income).alias("debt_burden"))
