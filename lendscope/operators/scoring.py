"""Model table and per-cohort linear scoring.

The model table is one row per borrower: its latest month's WoE values and
cohort, plus the two state features.  Both come out of one window pass and
one aggregation keyed by ``entity_id``, so the panel is shuffled once.

Coefficient tables are small model artifacts (cohorts x terms) and are
inlined as map literals, keeping scoring a projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions import scores
from lendscope.functions.states import StateSpec, final_states
from lendscope.operators.dynamics import params_lookup

MODEL_TERMS = ["month_offset", "woe_balance", "woe_region_code", "woe_utilization",
               "woe_days_past_due", "state_volatility", "state_recovery"]
MAX_COEF_ROWS = 100_000


def model_table(cohorted: DataFrame, dynamics: DataFrame,
                woe_columns: list[str] | None = None,
                volatility: str = "income_volatility",
                recovery: str = "recovery_rate",
                key: tuple[str, ...] = ("entity_id",)) -> DataFrame:
    """Latest row per borrower (month, target, WoE, cohort) plus state features.

    State parameters come from the cohort of the borrower's earliest row; the
    cohort column is the latest row's.
    """
    woe = woe_columns or [c for c in cohorted.columns if c.startswith("woe_")]
    lookup = params_lookup(dynamics)
    cohort = F.col("cohort")
    kappa = F.try_element_at(lookup["kappa"], cohort)
    specs = [
        StateSpec("state_volatility", F.col(volatility), kappa, kappa),
        StateSpec("state_recovery", F.col(recovery),
                  F.try_element_at(lookup["lambda"], cohort),
                  F.try_element_at(lookup["omega"], cohort)),
    ]
    latest = ["month_offset", "target", *woe, "cohort"]
    return final_states(cohorted, specs, list(key), latest=latest).select(
        *key, *latest, "state_volatility", "state_recovery")


def collect_coefficients(coefs: DataFrame) -> dict[int, dict[str, float]]:
    rows = coefs.select("cohort", "term", "coef").limit(MAX_COEF_ROWS + 1).collect()
    if len(rows) > MAX_COEF_ROWS:
        raise ValueError("coefficient table too large to inline")
    out: dict[int, dict[str, float]] = {}
    for r in rows:
        out.setdefault(int(r["cohort"]), {})[r["term"]] = float(r["coef"])
    return out


def linear_score(coefs: DataFrame | dict[int, dict[str, float]],
                 cohort: Column | None = None) -> Column:
    """Sum of coefficient x term value of the row's cohort model.

    ``intercept`` multiplies 1.  NULL when a used term is NULL or the cohort
    has no coefficients.
    """
    table = coefs if isinstance(coefs, dict) else collect_coefficients(coefs)
    cohort = F.col("cohort") if cohort is None else cohort
    terms = sorted({t for model in table.values() for t in model})
    raw = F.lit(0.0)
    for term in terms:
        pairs = []
        for c, model in sorted(table.items()):
            if term in model:
                pairs += [F.lit(c), F.lit(model[term])]
        coef = F.try_element_at(F.create_map(*pairs), cohort)
        value = F.lit(1.0) if term == "intercept" else F.col(term).cast("double")
        raw = raw + F.when(coef.isNull(), F.lit(0.0)).otherwise(coef * value)
    known = cohort.isin(*sorted(table)) if table else F.lit(False)
    return F.when(known, raw)


def score_by_cohort(table: DataFrame, coefs: DataFrame) -> DataFrame:
    """``raw`` linear score and ``pd`` clipped to [0, 1] per model-table row."""
    raw = linear_score(coefs)
    return table.select("entity_id", "cohort", raw.alias("raw")) \
                .withColumn("pd", scores.clip_probability(F.col("raw")))


def explain_scores(table: DataFrame, coefs: DataFrame) -> DataFrame:
    """What each term adds to a borrower's linear score against its cohort's average.

    One row per borrower with a score and term of its cohort's model, the
    intercept left out: value, contribution = coef * (value - cohort mean),
    rounded to 9 decimals, and rank from 1 for the term that raises the score
    most (equal ones by name).
    """
    models = collect_coefficients(coefs)
    terms = sorted({t for model in models.values() for t in model} - {"intercept"})
    scored = table.where(linear_score(models).isNotNull())
    # One row per cohort: a small table whatever the number of borrowers.
    means = scored.groupBy("cohort").agg(*[F.avg(F.col(t).cast("double")).alias(f"_mean_{t}") for t in terms])

    def entry(term: str) -> Column:
        known = [F.lit(v) for c, model in sorted(models.items()) if term in model for v in (c, model[term])]
        coef = F.try_element_at(F.create_map(*known), F.col("cohort"))
        value = F.col(term).cast("double")
        part = F.round(coef * (value - F.col(f"_mean_{term}")), 9) + F.lit(0.0)  # no negative zero
        return F.when(coef.isNotNull(), F.struct((-part).alias("order"), F.lit(term).alias("term"),
                                                 value.alias("value"), part.alias("contribution")))

    entries = F.array_sort(F.array_compact(F.array(*[entry(t) for t in terms])))
    return (scored.join(means, "cohort").select("entity_id", "cohort", F.posexplode(entries).alias("_i", "_e"))
            .select("entity_id", "cohort", "_e.term", "_e.value", "_e.contribution", (F.col("_i") + 1).alias("rank")))


def scorecard_scores(table: DataFrame, coefs: DataFrame) -> DataFrame:
    """Portfolio scores: cohort, states, pd, 300-900 score and band."""
    pd_col = scores.clip_probability(linear_score(coefs))
    return (table.select("entity_id", "cohort", "state_volatility", "state_recovery",
                         pd_col.alias("pd"))
                 .withColumn("credit_score", scores.credit_score(F.col("pd")))
                 .withColumn("risk_band", scores.risk_band(F.col("pd"))))
