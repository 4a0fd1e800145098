"""Borrower dynamics: calibration of the state equations and state features.

Calibrations are no-intercept least-squares fits per cohort.  They need only
a few grouped sums (partial aggregation; a hot cohort costs nothing extra),
and the 2x2 solve is column arithmetic.

The month-to-month fits regress a change on terms that reproduce it exactly
(``x = value - prev`` against ``change = value - prev``; ``change`` against
``prev`` and ``value``), so any cohort with informative pairs gets kappa,
lambda and omega equal to 1.  ``calibrate_lagged`` fits the lagged form,
where the volatility change is driven by the previous month's absolute income
change, and is the informative calibration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.states import StateSpec, final_states
from lendscope.operators.snapshot import lag_delta

# Fallbacks of the calibrations: kappa without pairs / with a non-positive
# slope, lambda and omega with at most two pairs, and lower bounds.
KAPPA_NO_PAIRS = 0.1
KAPPA_NOT_POSITIVE = 0.01
LAMBDA_DEFAULT, OMEGA_DEFAULT = 0.2, 0.5
LAMBDA_FLOOR, OMEGA_FLOOR = 0.01, 0.0
SINGULAR_TOL = 1e-12


def _kappa() -> Column:
    """Slope of the volatility fit, bounded below, from n_pairs, sxx and sxy."""
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    return (F.when(F.col("n_pairs") == 0, F.lit(KAPPA_NO_PAIRS))
             .when((F.col("sxx") == 0) | (slope <= 0) | slope.isNull(), F.lit(KAPPA_NOT_POSITIVE))
             .otherwise(slope))


def calibrate_volatility(cohorted: DataFrame, signal: str = "income_volatility") -> DataFrame:
    """Per cohort: ``n_pairs`` and kappa from ``change ~ (value - prev)``."""
    pairs = lag_delta(cohorted, signal)
    x = F.col("value") - F.col("prev_value")
    stats = pairs.groupBy("cohort").agg(F.count(F.lit(1)).alias("n_pairs"),
                                       F.sum(x * F.col("change")).alias("sxy"),
                                       F.sum(x * x).alias("sxx"))
    return (cohorted.select("cohort").distinct()
            .join(stats, "cohort", "left")
            .select("cohort", F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
                    F.col("sxy"), F.col("sxx"))
            .select("cohort", "n_pairs", _kappa().alias("kappa")))


def solve_2x2(a11: Column, a12: Column, a22: Column, r1: Column, r2: Column,
              tol: float = SINGULAR_TOL) -> tuple[Column, Column]:
    """Least-squares solution of the symmetric system ``[a11 a12; a12 a22] b = r``.

    A singular system gets the minimum-norm solution: for a rank-one
    symmetric PSD matrix ``A = t * v v'`` (t its trace) the pseudo-inverse is
    ``A / t^2``; a zero matrix gives zero.
    """
    det = a11 * a22 - a12 * a12
    trace = a11 + a22
    regular = F.abs(det) > F.lit(tol) * F.greatest(a11 * a22, F.lit(1e-300))
    b1 = F.when(regular, (a22 * r1 - a12 * r2) / det) \
          .when(trace > 0, (a11 * r1 + a12 * r2) / (trace * trace)).otherwise(F.lit(0.0))
    b2 = F.when(regular, (a11 * r2 - a12 * r1) / det) \
          .when(trace > 0, (a12 * r1 + a22 * r2) / (trace * trace)).otherwise(F.lit(0.0))
    return b1, b2


def _recovery_sums(p: Column, r: Column, y: Column) -> list[Column]:
    """Sums of the recovery fit ``y ~ p + r``."""
    return [F.sum(p * p).alias("spp"), F.sum(p * r).alias("spr"), F.sum(r * r).alias("srr"),
            F.sum(p * y).alias("spy"), F.sum(r * y).alias("sry")]


def _recovery_rates(n_pairs: Column) -> list[Column]:
    """lambda_raw and omega_raw from the sums of the recovery fit."""
    b1, b2 = solve_2x2(F.col("spp"), F.col("spr"), F.col("srr"), F.col("spy"), F.col("sry"))
    few = n_pairs <= 2
    return [F.when(few, F.lit(LAMBDA_DEFAULT)).otherwise(-b1).alias("lambda_raw"),
            F.when(few, F.lit(OMEGA_DEFAULT)).otherwise(b2).alias("omega_raw")]


def calibrate_recovery(cohorted: DataFrame, signal: str = "recovery_rate") -> DataFrame:
    """Per cohort: ``change = b1*prev + b2*value``; lambda_raw = -b1, omega_raw = b2."""
    pairs = lag_delta(cohorted, signal)
    stats = pairs.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        *_recovery_sums(F.col("prev_value"), F.col("value"), F.col("change")))
    return (cohorted.select("cohort").distinct()
            .join(stats, "cohort", "left")
            .withColumn("n_pairs", F.coalesce("n_pairs", F.lit(0)).cast("long"))
            .select("cohort", "n_pairs", *_recovery_rates(F.col("n_pairs"))))


def calibrate(cohorted: DataFrame, volatility: str = "income_volatility",
              recovery: str = "recovery_rate") -> DataFrame:
    """One row per cohort with kappa, lambda and omega.

    Both fits come from one pass over the months: one window for the previous
    values of both signals and one aggregation for the sums.
    """
    w = Window.partitionBy("cohort", "entity_id").orderBy("month_offset")
    lagged = cohorted.select("cohort", F.col(volatility).alias("v"), F.lag(volatility).over(w).alias("pv"),
                             F.col(recovery).alias("r"), F.lag(recovery).over(w).alias("pr"))
    # A value counts only where its previous one is known, and the other way round.
    x = F.col("v") - F.col("pv")
    r, p = (F.when(F.col(c).isNotNull(), F.col(o)) for c, o in (("pr", "r"), ("r", "pr")))
    stats = lagged.groupBy("cohort").agg(
        F.count(x).alias("n_pairs"), F.sum(x * x).alias("sxy"), F.sum(x * x).alias("sxx"),
        F.count(F.col("r") - F.col("pr")).alias("n_recovery"), *_recovery_sums(p, r, r - p))
    return _bounded(stats.select("cohort", _kappa().alias("kappa"), *_recovery_rates(F.col("n_recovery"))))


def _bounded(fits: DataFrame) -> DataFrame:
    """kappa, lambda >= 0.01 and omega >= 0, defaults where a fit is missing."""
    return fits.select(
        "cohort",
        F.coalesce("kappa", F.lit(KAPPA_NO_PAIRS)).alias("kappa"),
        F.greatest(F.lit(LAMBDA_FLOOR), F.coalesce("lambda_raw", F.lit(LAMBDA_DEFAULT)))
         .alias("lambda"),
        F.greatest(F.lit(OMEGA_FLOOR), F.coalesce("omega_raw", F.lit(OMEGA_DEFAULT)))
         .alias("omega"))


MAX_COHORTS = 10_000


def params_lookup(dynamics: DataFrame) -> dict[str, Column]:
    """Map-literal lookups ``cohort -> kappa/lambda/omega`` of a small parameter table."""
    rows = dynamics.select("cohort", "kappa", "lambda", "omega").limit(MAX_COHORTS + 1).collect()
    if len(rows) > MAX_COHORTS:
        raise ValueError("dynamics table too large to inline")
    out = {}
    for name in ("kappa", "lambda", "omega"):
        pairs = []
        for r in rows:
            pairs += [F.lit(int(r["cohort"])), F.lit(float(r[name]))]
        out[name] = F.create_map(*pairs) if pairs else F.create_map()
    return out


def state_features(cohorted: DataFrame, dynamics: DataFrame,
                   volatility: str = "income_volatility",
                   recovery: str = "recovery_rate") -> DataFrame:
    """``state_volatility`` and ``state_recovery`` per borrower.

    Parameters come from the cohort of each borrower's earliest row; a state
    is NULL with fewer than two rows or a missing driver value.
    """
    lookup = params_lookup(dynamics)
    cohort = F.col("cohort")
    kappa = F.try_element_at(lookup["kappa"], cohort)
    specs = [
        StateSpec("state_volatility", F.col(volatility), kappa, kappa),
        StateSpec("state_recovery", F.col(recovery),
                  F.try_element_at(lookup["lambda"], cohort),
                  F.try_element_at(lookup["omega"], cohort)),
    ]
    return final_states(cohorted, specs)


def calibrate_lagged(cohorted: DataFrame, state: str = "income_volatility",
                     driver: str = "monthly_income") -> DataFrame:
    """kappa of ``s_t - s_(t-1) = kappa * (|I_(t-1) - I_(t-2)| - s_(t-1))`` per cohort."""
    w = Window.partitionBy("cohort", "entity_id").orderBy("month_offset")
    s, i = F.col(state), F.col(driver)
    lagged = cohorted.select(
        "cohort",
        (s - F.lag(s, 1).over(w)).alias("y"),
        (F.abs(F.lag(i, 1).over(w) - F.lag(i, 2).over(w)) - F.lag(s, 1).over(w)).alias("x"))
    pairs = lagged.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = pairs.groupBy("cohort").agg(F.count(F.lit(1)).alias("n_pairs"),
                                       F.sum(F.col("x") * F.col("y")).alias("sxy"),
                                       F.sum(F.col("x") * F.col("x")).alias("sxx"))
    return (cohorted.select("cohort").distinct().join(stats, "cohort", "left")
            .select("cohort", F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
                    F.when(F.col("sxx") != 0, F.col("sxy") / F.col("sxx")).alias("kappa")))
