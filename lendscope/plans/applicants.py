"""Applicant reporting jobs over the nested applicant records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope import session
from lendscope.operators import reporting, snapshot
from lendscope.plans import common
from lendscope.sources import stages
from lendscope.sources.tables import read_table


def _applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants")


def ingest_applicants(spark: SparkSession, data_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Validate records: valid ones are published with default sections filled,
    incomplete ones go to quarantine with the list of missing sections."""
    out = out_dir or session.run_dir(spark, "ingest_applicants")
    apps = _applicants(spark, data_dir)
    checked = reporting.validation(apps)
    tagged = apps.join(checked.select("entity_id", "is_valid", "missing"), "entity_id")
    valid = tagged.where("is_valid").drop("is_valid", "missing")
    reporting.fill_defaults(valid).write.mode("overwrite").parquet(f"{out}/valid")
    tagged.where(~F.col("is_valid")).drop("is_valid") \
          .write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked


def latest_risk(spark, data_dir):
    """Each applicant's latest stored risk entry: month, probability and band."""
    return reporting.latest_risk(_applicants(spark, data_dir))


def credit_score(spark, data_dir):
    """The 300-900 credit score of each applicant's latest probability."""
    return reporting.credit_scores(_applicants(spark, data_dir))


def risk_band(spark, data_dir):
    """Low / Medium / High band of the latest probability; a stored band wins."""
    return reporting.risk_bands(_applicants(spark, data_dir))


def risk_timeline(spark, data_dir):
    """Each applicant's risk history newest first, probability as a percentage."""
    return reporting.risk_timeline(_applicants(spark, data_dir))


def trajectory_volatility(spark, data_dir):
    """Sample standard deviation of each applicant's stored probabilities."""
    return reporting.trajectory_volatility(_applicants(spark, data_dir))


def most_volatile(spark, data_dir, n: int = 4):
    """The ``n`` applicants with the most volatile stored trajectories, newest first."""
    apps = _applicants(spark, data_dir)
    vol = reporting.trajectory_volatility(apps)
    top = vol.orderBy(F.col("volatility").desc(), "entity_id").limit(n)
    # ``top`` holds at most n rows, so an unpartitioned window over it is cheap.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("volatility").desc(), "entity_id")))
    # At most n rows: broadcast the chosen applicants back onto their records.
    chosen = apps.join(F.broadcast(ranked), "entity_id")
    rows = chosen.select("rank", "entity_id", "volatility",
                         F.inline(reporting.ordered_history()))
    return rows.where(F.col("pd").isNotNull()).select(
        "rank", "entity_id", "position", "month_offset", "pd", "volatility")


def category_totals(spark, data_dir):
    """Total and count of spending categories and of portfolio holdings."""
    return reporting.category_totals(_applicants(spark, data_dir))


def spending_breakdown(spark, data_dir):
    """Share, size rank and running share of each spending category."""
    return reporting.spending_breakdown(_applicants(spark, data_dir))


def top_category(spark, data_dir):
    """The largest spending category, first letter upper-cased."""
    return reporting.top_category(_applicants(spark, data_dir))


def asset_breakdown(spark, data_dir):
    """Share, size rank and running share of each portfolio holding."""
    return reporting.asset_breakdown(_applicants(spark, data_dir))


def asset_risk(spark, data_dir):
    """Risk level of every holding from its normalised asset name."""
    return reporting.asset_risk(_applicants(spark, data_dir))


def income_ratios(spark, data_dir):
    """Monthly income, spending share of income and savings rate."""
    return reporting.income_ratios(_applicants(spark, data_dir))


def investment_ratio(spark, data_dir):
    """Stored portfolio value as a percentage of salary, capped at 100."""
    return reporting.investment_ratio(_applicants(spark, data_dir))


def employment_indicators(spark, data_dir):
    """Job stability and income stability percentages."""
    return reporting.employment_indicators(_applicants(spark, data_dir))


def personal_details(spark, data_dir):
    """Labelled personal fields, one row per non-empty field."""
    return reporting.personal_details(_applicants(spark, data_dir))


def format_amounts(spark, data_dir):
    """Salary in full rupees with Indian grouping and as a compact Cr/L/K figure."""
    return reporting.format_amounts(_applicants(spark, data_dir))


def monitoring_list(spark, data_dir):
    """One summary line per applicant with placeholders for missing fields."""
    return reporting.monitoring_list(_applicants(spark, data_dir))


def valid_applicants(spark, data_dir, ids: list[int] | None = None):
    """Applicants carrying every required section."""
    return reporting.valid_applicants(_applicants(spark, data_dir), ids)


def has_enhanced_data(spark, data_dir):
    """Whether each record holds all five optional sections."""
    return reporting.has_enhanced_data(_applicants(spark, data_dir))


def fill_defaults(spark, data_dir):
    """Records with their optional sections merged over the default template."""
    return reporting.fill_defaults(_applicants(spark, data_dir))


def impute_spending(spark, data_dir):
    """Salary-tier spending categories for applicants without real spending."""
    return reporting.impute_spending(_applicants(spark, data_dir))


def impute_investments(spark, data_dir):
    """Salary-tier portfolio, total and profile for applicants without holdings."""
    return reporting.impute_investments(_applicants(spark, data_dir))


def latent_preference(spark, data_dir):
    """Logistic spending preference from discretionary-spending flags."""
    return reporting.latent_preference(_applicants(spark, data_dir))


def review_pack(spark, data_dir):
    """Key figures of the report for every valid applicant who is past due in the latest month."""
    late = snapshot.latest_snapshot(common.panel(spark, data_dir, ["days_past_due"])) \
        .where("days_past_due > 0").select("entity_id")
    records = _applicants(spark, data_dir)
    records = records.join(late, "entity_id", "left_semi") \
        .join(reporting.valid_applicants(records).select("entity_id"), "entity_id", "left_semi")
    return reporting.applicant_dossier(records).select(
        "entity_id", "name", "credit_score", "risk_band", "spending_total", "spending_imputed", "top_category",
        "savings_rate", "portfolio_total", F.col("investments_imputed").alias("portfolio_imputed"))


def applicant_dossier(spark, data_dir, out_dir: str | None = None, ids: list[int] | None = None):
    """Full report row per applicant, published as a table."""
    out = out_dir or session.run_dir(spark, "applicant_dossier")
    return stages.write_stage(reporting.applicant_dossier(_applicants(spark, data_dir), ids),
                              f"{out}/dossier")
