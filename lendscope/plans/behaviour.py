"""Obligation jobs, behavioural state components and portfolio summaries.

The behavioural components follow the published state equations.  Each is a
per-borrower state over its clean-panel months, solved in closed form with
the shared ``final_states`` window aggregation (see ``functions.states``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope import session
from lendscope.functions.states import StateSpec, final_states
from lendscope.operators import reporting, snapshot
from lendscope.plans import common
from lendscope.plans.scorecard import portfolio_scores
from lendscope.sources import obligations as obligation_source
from lendscope.sources import stages
from lendscope.sources.tables import read_table

# Foresight: gain of savings commitments, loss from impulse spending, decay.
FORESIGHT_PSI1, FORESIGHT_PSI2, FORESIGHT_LAMBDA = 0.5, 0.5, 0.3
# Peer contagion relaxation rate.
CONTAGION_NU = 0.3
# Financial fatigue: build-up per income shock and relief per quick recovery.
FATIGUE_THETA1, FATIGUE_THETA2 = 0.2, 0.1
# An income shock is a month whose income falls more than this share.
SHOCK_DROP = 0.2
# Weights of the composite state, by component.
COMPOSITE_WEIGHTS = {
    "state_volatility": 0.20, "state_recovery": -0.15, "debt_burden": 0.20,
    "foresight": -0.15, "contagion": 0.10, "fatigue": 0.10, "latent_preference": 0.10,
}


def clean_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    return obligation_source.clean_obligations(read_table(spark, data_dir, "obligations"))


def ingest_obligations(spark: SparkSession, data_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Collapse re-sent records, normalise kinds and publish the clean table."""
    out = out_dir or session.run_dir(spark, "ingest_obligations")
    return stages.write_stage(clean_obligations(spark, data_dir), f"{out}/obligations")


def obligation_kind_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, borrowers and amounts per normalised loan kind."""
    return obligation_source.kind_totals(clean_obligations(spark, data_dir))


def obligation_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late the obligation records of each lender and loan kind arrive."""
    return obligation_source.lateness(clean_obligations(spark, data_dir))


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative default rate by months on book, for borrowers grouped by their first clean month.

    Every borrower of a vintage counts at every age up to the panel's last
    month; a default before the first month counts from the start.
    """
    months = common.panel(spark, data_dir, []).groupBy("entity_id").agg(
        F.min("month_offset").alias("vintage"), F.max("month_offset").alias("last"))
    defaults = read_table(spark, data_dir, "default_events").groupBy("entity_id").agg(
        F.min("month_offset").alias("defaulted"))
    age = F.greatest(F.col("defaulted") - F.col("vintage"), F.lit(0))
    counts = (months.join(defaults, "entity_id", "left").groupBy("vintage", age.alias("age"))
              .agg(F.count(F.lit(1)).alias("n"), F.max("last").alias("last")))
    # From here on one row per vintage and age of default, however many borrowers there are.
    ages = F.map_from_entries(F.collect_list(F.when(F.col("age").isNotNull(), F.struct("age", "n"))))
    vintages = counts.groupBy("vintage").agg(F.sum("n").alias("borrowers"), ages.alias("ages"))
    end = counts.agg(F.max("last").alias("end"))
    grid = vintages.join(F.broadcast(end)).select(
        "vintage", "borrowers", "ages", F.explode(F.sequence(F.lit(0), F.col("end") - F.col("vintage"))).alias("months_on_book"))
    so_far = F.aggregate(F.map_values(F.map_filter("ages", lambda k, _: k <= F.col("months_on_book"))),
                         F.lit(0).cast("long"), lambda total, n: total + n)
    return grid.select("vintage", "months_on_book", "borrowers", so_far.alias("defaults"),
                       (so_far / F.col("borrowers")).alias("default_rate"))


def debt_burden(spark: SparkSession, data_dir: str, p: DataFrame | None = None) -> DataFrame:
    """Instalments due over income for every clean-panel month."""
    monthly = obligation_source.monthly_obligations(clean_obligations(spark, data_dir))
    p = common.panel(spark, data_dir, ["monthly_income"]) if p is None else p
    return obligation_source.debt_burden(p, monthly)


def foresight(spark: SparkSession, data_dir: str, psi1: float = FORESIGHT_PSI1,
              psi2: float = FORESIGHT_PSI2, lam: float = FORESIGHT_LAMBDA,
              p: DataFrame | None = None) -> DataFrame:
    """dF/dt = psi1*C - psi2*U - lambda*F, starting at 0.

    C is the share of the month's income not spent (savings commitment); U is
    the rise in spending over the previous month, as a share of income
    (impulse spending).  Months without income contribute no drive.
    """
    p = common.panel(spark, data_dir, ["monthly_income", "spend"]) if p is None else p
    w = Window.partitionBy("entity_id").orderBy("month_offset")
    income = F.col("monthly_income")
    valid = income.isNotNull() & (income > 0)
    saving = F.when(valid, F.greatest(income - F.col("spend"), F.lit(0.0)) / income)
    impulse = F.when(valid, F.greatest(F.col("spend") - F.lag("spend").over(w), F.lit(0.0))
                     / income)
    drive = p.select("entity_id", "month_offset",
                     F.coalesce(F.lit(psi1) * saving - F.lit(psi2) * F.coalesce(impulse, F.lit(0.0)),
                                F.lit(0.0)).alias("drive"))
    spec = StateSpec("foresight", F.col("drive"), F.lit(lam), F.lit(1.0), F.lit(0.0))
    return final_states(drive, [spec], min_rows=1)


def peer_contagion(spark: SparkSession, data_dir: str, nu: float = CONTAGION_NU,
                   p: DataFrame | None = None) -> DataFrame:
    """Exposure relaxing toward the region's monthly delinquency rate.

    The peer rate is the share of the region's panel rows in that month with
    days past due; region-months are aggregated map-side, so a large region
    does not concentrate work.
    """
    p = common.panel(spark, data_dir, ["region_code", "days_past_due"]) if p is None else p
    peers = p.groupBy("region_code", "month_offset").agg(
        F.avg(F.when(F.col("days_past_due") > 0, 1.0).otherwise(0.0)).alias("peer"))
    rows = p.select("entity_id", "month_offset", "region_code").join(
        peers, ["region_code", "month_offset"], "left")
    spec = StateSpec("contagion", F.col("peer"), F.lit(nu), F.lit(nu))
    return final_states(rows, [spec])


def financial_fatigue(spark: SparkSession, data_dir: str, theta1: float = FATIGUE_THETA1,
                      theta2: float = FATIGUE_THETA2, p: DataFrame | None = None) -> DataFrame:
    """dOmega/dt = theta1*shocks - theta2/t_r, summed as rate x interval.

    A shock is a month whose income falls more than 20% below the previous
    month's; a recovery is the first later month whose income is back at the
    pre-shock level, relieving theta2 / t_r with t_r the months it took.
    """
    p = (common.panel(spark, data_dir, ["monthly_income"]) if p is None else p).select(
        "entity_id", "month_offset", "monthly_income")
    w = Window.partitionBy("entity_id").orderBy("month_offset")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    inc, prev = F.col("monthly_income"), F.lag("monthly_income").over(w)
    step = p.select("*", prev.alias("_prev"),
                    (F.col("month_offset") - F.lag("month_offset").over(w)).alias("_dt"))
    step = step.withColumn("_shock", F.coalesce(
        (F.col("_prev") > 0) & (inc < F.col("_prev") * (1 - SHOCK_DROP)), F.lit(False)))
    step = step.select(
        "*",
        F.last(F.when(F.col("_shock"), F.col("month_offset")), ignorenulls=True).over(run)
         .alias("_shock_t"),
        F.last(F.when(F.col("_shock"), F.col("_prev")), ignorenulls=True).over(run)
         .alias("_level"))
    recovered = ((F.col("month_offset") > F.col("_shock_t")) & (inc >= F.col("_level")))
    step = step.withColumn("_rec", F.coalesce(recovered, F.lit(False)))
    since_shock = (Window.partitionBy("entity_id", "_shock_t").orderBy("month_offset")
                   .rowsBetween(Window.unboundedPreceding, -1))
    first_rec = F.col("_rec") & ~F.coalesce(F.max("_rec").over(since_shock), F.lit(False))
    rate = (F.when(F.col("_shock"), F.lit(theta1)).otherwise(F.lit(0.0))
            - F.when(first_rec, F.lit(theta2) / (F.col("month_offset") - F.col("_shock_t")))
               .otherwise(F.lit(0.0)))
    contrib = step.select("entity_id", (rate * F.coalesce(F.col("_dt"), F.lit(1))).alias("_c"))
    return contrib.groupBy("entity_id").agg(F.sum("_c").alias("fatigue"))


def composite_state(spark: SparkSession, data_dir: str,
                    weights: dict[str, float] | None = None) -> DataFrame:
    """Weighted sum of the seven behavioural components per borrower.

    Components missing for a borrower (no applicant record, too short a
    history) drop out and the remaining weights are renormalised by their
    absolute sum.
    """
    weights = weights or COMPOSITE_WEIGHTS
    from lendscope.plans.scorecard import state_features
    # Every component starts from the clean panel: compute it once.
    p = session.materialize(common.panel(spark, data_dir))
    states = state_features(spark, data_dir, p)
    burden = snapshot.latest_snapshot(debt_burden(spark, data_dir, p)).select(
        "entity_id", "debt_burden")
    parts = (states.join(burden, "entity_id", "left")
             .join(foresight(spark, data_dir, p=p), "entity_id", "left")
             .join(peer_contagion(spark, data_dir, p=p), "entity_id", "left")
             .join(financial_fatigue(spark, data_dir, p=p), "entity_id", "left")
             .join(reporting.latent_preference(read_table(spark, data_dir, "applicants"))
                   .select("entity_id", F.col("preference").alias("latent_preference")),
                   "entity_id", "left"))
    num = F.lit(0.0)
    den = F.lit(0.0)
    for name, weight in weights.items():
        value = F.col(name)
        num = num + F.when(value.isNotNull(), F.lit(weight) * value).otherwise(F.lit(0.0))
        den = den + F.when(value.isNotNull(), F.lit(abs(weight))).otherwise(F.lit(0.0))
    return parts.select("entity_id", *weights.keys(),
                        F.when(den > 0, num / den).alias("composite_state"))


def region_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers, defaults, default rate and mean scorecard pd per region."""
    snap = snapshot.latest_snapshot(
        common.panel(spark, data_dir, ["region_code", "target"])).select(
        "entity_id", "region_code", "target")
    scored = snap.join(portfolio_scores(spark, data_dir).select("entity_id", "pd"), "entity_id",
                       "left")
    stats = scored.groupBy("region_code").agg(F.count(F.lit(1)).alias("borrowers"),
                                              F.sum("target").alias("defaults"),
                                              F.avg("pd").alias("mean_pd"))
    regions = read_table(spark, data_dir, "regions").select("region_code", "state")
    out = regions.join(stats, "region_code", "left")
    borrowers = F.coalesce("borrowers", F.lit(0)).cast("long")
    return out.select("region_code", "state", borrowers.alias("borrowers"),
                      F.coalesce("defaults", F.lit(0)).cast("long").alias("defaults"),
                      F.try_divide(F.col("defaults").cast("double"), F.col("borrowers"))
                       .alias("default_rate"),
                      "mean_pd")


def approx_distinct_borrowers(spark: SparkSession, data_dir: str, rsd: float = 0.01
                              ) -> DataFrame:
    """HyperLogLog estimate of distinct borrowers per region over the raw feed."""
    raw = read_table(spark, data_dir, "borrower_months")
    return raw.groupBy("region_code").agg(
        F.approx_count_distinct("entity_id", rsd).cast("long").alias("borrowers"))


def region_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch median and 90th percentile of the credit score per region."""
    snap = snapshot.latest_snapshot(common.panel(spark, data_dir, ["region_code"])).select(
        "entity_id", "region_code")
    scores = portfolio_scores(spark, data_dir).select("entity_id", "credit_score") \
        .where(F.col("credit_score").isNotNull())
    joined = snap.join(scores, "entity_id")
    q = F.percentile_approx("credit_score", [0.5, 0.9], 10000)
    agg = joined.groupBy("region_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("region_code", "n", F.col("_q")[0].cast("int").alias("p50"),
                      F.col("_q")[1].cast("int").alias("p90"))
