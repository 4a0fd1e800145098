"""The combined dataset that model training reads: one row per clean borrower-month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope import session
from lendscope.plans import common
from lendscope.plans.behaviour import clean_obligations
from lendscope.sources import stages
from lendscope.sources.obligations import monthly_obligations
from lendscope.sources.tables import read_table

#: How dates of birth are written, each with the pattern that its text has to match.
DATE_FORMATS = {"dd/MM/yyyy": r"^\d{2}/\d{2}/\d{4}$", "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$"}


def parse_date(text: Column) -> Column:
    """The date that ``text`` gives in one of ``DATE_FORMATS``, white space around it ignored.

    NULL for anything else and for impossible dates.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.coalesce(*[F.when(trimmed.rlike(pattern), F.try_to_timestamp(trimmed, F.lit(form)).cast("date"))
                        for form, pattern in DATE_FORMATS.items()])


def full_years(born: Column, month_offset: Column) -> Column:
    """Full years from ``born`` to the first day of a month (0 is November 2025); NULL before birth."""
    day = F.add_months(F.lit("2025-11-01").cast("date"), month_offset)
    had_birthday = F.struct(F.month(day), F.dayofmonth(day)) >= F.struct(F.month(born), F.dayofmonth(born))
    return F.when(born <= day, F.year(day) - F.year(born) - F.when(had_birthday, 0).otherwise(1)).cast("int")


def modelling_dataset(p: DataFrame, obligations: DataFrame, applicants: DataFrame, regions: DataFrame) -> DataFrame:
    """The panel ``p`` with each month's instalments, the applicant's attributes and the region's indicators.

    Every row of ``p`` stays once.  Where the applicant's record, a section of it
    or the region is missing, its columns are NULL.
    """
    person = applicants.select(
        "entity_id", parse_date(F.col("personal.dob")).alias("_born"),
        F.col("employment.current_job.salary").alias("salary"),
        F.nanvl("employment.stability_score", F.lit(None).cast("double")).alias("stability_score"))
    region = regions.select("region_code", F.nanvl("unemployment_rate", F.lit(None).cast("double"))
                            .alias("unemployment_rate"), "average_income")
    total, income = F.coalesce("obligations_total", F.lit(0.0)), F.col("monthly_income")
    return (p.drop("loaded_at")
            .join(monthly_obligations(obligations).drop("n_obligations"), ["entity_id", "month_offset"], "left")
            .withColumn("obligations_total", total)
            .withColumn("debt_burden", F.when(income != 0, F.col("obligations_total") / income))
            .join(person, "entity_id", "left").join(region, "region_code", "left")
            .select(*[c for c in p.columns if c != "loaded_at"], "obligations_total", "debt_burden",
                    full_years(F.col("_born"), F.col("month_offset")).alias("age_years"),
                    "salary", "stability_score", "unemployment_rate", "average_income"))


def build_modelling_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join behaviour, instalments, applicant attributes and region per borrower-month, and publish the dataset."""
    out = out_dir or session.run_dir(spark, "build_modelling_dataset")
    dataset = modelling_dataset(common.panel(spark, data_dir), clean_obligations(spark, data_dir),
                                read_table(spark, data_dir, "applicants"), read_table(spark, data_dir, "regions"))
    return stages.write_stage(dataset, f"{out}/dataset")
