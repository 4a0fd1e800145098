"""The full training run of the cohort scorecard, ending in the retrain decision.

Stages and the tables they publish (below the run folder):

1. clean panel and borrower snapshot;
2. optimal WoE bins of every candidate feature; true IV selection in
   [0.02, 0.5] (``bins``, ``selected_features``); fails if nothing is selected;
3. WoE panel of the selected features on every month (``woe_panel``);
4. k-means cohorts for k = 2..10, 10 seeded starts each, k by the best
   silhouette (``centroids``, ``k_selection``); every month gets its nearest
   cohort (``cohorted_panel``);
5. cohort dynamics from the month-to-month fits and the state features
   (``dynamics``, ``model_table``);
6. per-cohort elastic nets, scored out of fold over 5 stratified folds; the
   pooled AUC (``cohort_models``, ``oof_scores``);
7. drift baseline of the WoE features, live window of the highest ids, PSI
   report (``baseline``, ``psi_report``) and the retrain decision (``trigger``,
   JSON).

Each stage is written and read back, which also cuts the lineage before the
next, iterative stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope import session
from lendscope.operators import (binning, cohorts, dynamics, elasticnet, evaluation, monitoring,
                                 optimal_binning, scoring, snapshot)
from lendscope.plans import common
from lendscope.plans.modelling import cohort_models, score_with_models
from lendscope.plans.monitoring import feed_as_of
from lendscope.plans.scorecard import card_model_table
from lendscope.schemas import CANDIDATE_FEATURES
from lendscope.sources import stages

IV_LOW, IV_HIGH = 0.02, 0.5
K_RANGE = range(2, 11)
RESTARTS = 10
SEED = 42
N_FOLDS = 5


class NoFeatureSelected(ValueError):
    """No candidate feature has an Information Value inside the selection range."""


@dataclass(frozen=True)
class TrainingRun:
    """What one training run chose and how well it separates defaults.

    ``iv`` has every candidate feature with its Information Value and whether it
    was selected; ``scores`` the out-of-fold probabilities (entity_id, cohort,
    fold, pd, target and the WoE columns); ``auc`` is their pooled AUC.
    """
    card: stages.Scorecard
    iv: DataFrame
    woe_panel: DataFrame
    scores: DataFrame
    auc: float | None


def train(p: DataFrame, out: str, ks: range = K_RANGE, restarts: int = RESTARTS) -> TrainingRun:
    """Train a scorecard on the clean panel ``p``; every stage is written below ``out``."""
    p = stages.write_stage(p, f"{out}/panel")
    snap = snapshot.latest_snapshot(p)

    bins = stages.write_stage(
        optimal_binning.optimal_bins(optimal_binning.prebin(snap, CANDIDATE_FEATURES)),
        f"{out}/bins")
    iv = binning.select_by_iv(bins.groupBy("feature").agg(F.sum("iv").alias("iv")),
                              IV_LOW, IV_HIGH)
    iv = stages.write_stage(iv, f"{out}/selected_features")
    selected = sorted(r["feature"] for r in iv.where("selected").select("feature").collect())
    if not selected:
        raise NoFeatureSelected(f"no feature has IV in [{IV_LOW}, {IV_HIGH}]")
    bins = bins.where(F.col("feature").isin(selected))
    woe_cols = [f"woe_{f}" for f in selected]

    keep = ["entity_id", "month_offset", "target", "income_volatility", "recovery_rate"]
    woe_panel = stages.write_stage(binning.woe_transform(p, bins, tuple(keep), selected),
                                   f"{out}/woe_panel")
    points = snapshot.latest_snapshot(woe_panel).select("entity_id", *woe_cols)
    k_table, centres = cohorts.select_k(points, ks, woe_cols, restarts, SEED)
    stages.write_stage(k_table, f"{out}/k_selection")
    centroids = stages.write_stage(cohorts.centres_table(p.sparkSession, centres, woe_cols),
                                   f"{out}/centroids")
    cohorted = stages.write_stage(cohorts.assign_cohort(woe_panel, centres, woe_cols),
                                  f"{out}/cohorted_panel")

    params = stages.write_stage(dynamics.calibrate(cohorted), f"{out}/dynamics")
    model_table = stages.write_stage(scoring.model_table(cohorted, params, woe_cols),
                                     f"{out}/model_table")
    cases = snapshot.complete_cases(model_table)
    terms = ["month_offset", *woe_cols, "state_volatility", "state_recovery"]
    folds = stages.write_stage(evaluation.stratified_folds(cases, N_FOLDS, SEED, within="cohort"),
                               f"{out}/folds")
    models = stages.write_stage(cohort_models(cases, terms, folds), f"{out}/cohort_models")
    oof = stages.write_stage(
        score_with_models(cases.join(folds, "entity_id"), models, terms)
        .select("entity_id", "cohort", "fold", "pd", "target", *woe_cols), f"{out}/oof_scores")
    card = stages.Scorecard(
        bins=bins, centroids=centroids, dynamics=params, features=selected,
        coefs=models.where(F.col("fold") == elasticnet.ALL_FOLDS).select("cohort", "term", "coef"))
    return TrainingRun(card, iv, woe_panel, oof, evaluation.roc_auc(oof, "pd", "target").first()["auc"])


def train_risk_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     ks: range = K_RANGE, restarts: int = RESTARTS) -> DataFrame:
    """Run every training stage and return the retrain decision row."""
    out = out_dir or session.run_dir(spark, "train_risk_model")
    run = train(common.panel(spark, data_dir), out, ks, restarts)
    woe_cols = run.card.woe_columns
    w = session.materialize(snapshot.latest_snapshot(run.woe_panel).select("entity_id", *woe_cols))
    base = stages.write_stage(monitoring.baseline_distribution(w, woe_cols), f"{out}/baseline")
    live_ids = monitoring.live_window(w.select("entity_id"))
    live = monitoring.live_distribution(w.join(live_ids, "entity_id", "left_semi"), base,
                                        woe_cols)
    report = stages.write_stage(monitoring.psi_report(base, live).orderBy("rank"),
                                f"{out}/psi_report")
    trigger = monitoring.retrain_trigger(report, run.auc, feed_as_of(spark, data_dir))
    return stages.write_stage(trigger, f"{out}/trigger", fmt="json")


def score_panel(p: DataFrame, card: stages.Scorecard) -> DataFrame:
    """Scores of every borrower of the panel ``p`` under a trained ``card``.

    ``scorable`` tells whether the borrower has its behavioural states: at least
    two months and no month without income volatility or recovery rate.  ``pd``,
    ``credit_score`` and ``risk_band`` are NULL for others, and for borrowers
    whose cohort got no model.
    """
    scorable = F.col("state_volatility").isNotNull() & F.col("state_recovery").isNotNull()
    return scoring.scorecard_scores(card_model_table(p, card), card.coefs).select(
        "entity_id", scorable.alias("scorable"), "cohort", "pd", "credit_score", "risk_band")


def score_with_trained_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             ks: range = K_RANGE, restarts: int = RESTARTS) -> DataFrame:
    """Train a scorecard, save it, load it back and publish the portfolio's scores under it."""
    out = out_dir or session.run_dir(spark, "score_with_trained_model")
    run = train(common.panel(spark, data_dir), f"{out}/training", ks, restarts)
    stages.save_scorecard(run.card, f"{out}/scorecard")
    loaded = stages.load_scorecard(spark, f"{out}/scorecard")
    return stages.write_stage(score_panel(spark.read.parquet(f"{out}/training/panel"), loaded), f"{out}/scores")


def train_risk_model_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            ks: range = K_RANGE, restarts: int = RESTARTS) -> DataFrame:
    """Features, cohorts and folds of one training run, each with its borrowers, defaults and AUC.

    A feature's AUC is that of its WoE, of which lower values are riskier.
    """
    out = out_dir or session.run_dir(spark, "train_risk_model_report")
    run = train(common.panel(spark, data_dir), f"{out}/training", ks, restarts)
    stages.save_scorecard(run.card, f"{out}/scorecard")

    def item(kind: str, name: Column, score: Column) -> Column:
        return F.struct(F.lit(kind).alias("item"), name.cast("string").alias("name"), score.alias("pd"))

    items = F.explode(F.array(
        item("model", F.lit("all"), F.col("pd")), item("cohort", F.col("cohort"), F.col("pd")),
        item("fold", F.col("fold"), F.col("pd")),
        *[item("feature", F.lit(f), -F.col(f"woe_{f}")) for f in run.card.features]))
    rows = run.scores.select("target", items.alias("_i")).select("target", "_i.*")
    auc = evaluation.grouped_auc(rows, ["item", "name"]).select(
        "item", "name", (F.col("n_pos") + F.col("n_neg")).alias("borrowers"), F.col("n_pos").alias("defaults"), "auc")
    iv = run.iv.select(F.lit("feature").alias("item"), F.col("feature").alias("name"), "iv")
    return stages.write_stage(auc.join(iv, ["item", "name"], "left"), f"{out}/report")
