"""The boosted-tree challenger: out-of-fold AUC, final model and risk trajectories."""

from __future__ import annotations

import json

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope import session
from lendscope.functions import scores
from lendscope.operators import boosting, evaluation, fold_boosting, reporting, snapshot
from lendscope.plans import common
from lendscope.schemas import PANEL_COLUMNS
from lendscope.sources import stages
from lendscope.sources.tables import read_table

SEED = 42
N_FOLDS = 5
# Challenger features: every panel column but the key, the label and the load time.
FEATURES = [c for c in PANEL_COLUMNS if c not in ("entity_id", "target", "loaded_at")]


def _snapshot(spark, data_dir):
    return snapshot.latest_snapshot(common.panel(spark, data_dir))


def out_of_fold_scores(snap: DataFrame, seed: int = SEED) -> DataFrame:
    """``(entity_id, fold, target, pd)`` from early-stopped trees per held-out fold."""
    folds = evaluation.stratified_folds(snap, N_FOLDS, seed)
    return fold_boosting.out_of_fold(snap.join(folds, "entity_id"), FEATURES, N_FOLDS, seed=seed)


def boosted_out_of_fold(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Out-of-fold challenger probabilities; the pooled AUC is written as a report."""
    out = out_dir or session.run_dir(spark, "boosted_out_of_fold")
    oof = out_of_fold_scores(_snapshot(spark, data_dir))
    auc = evaluation.roc_auc(oof, "pd", "target")
    auc.coalesce(1).write.mode("overwrite").json(f"{out}/auc")
    return oof.select("entity_id", "fold", "pd")


def final_model(spark: SparkSession, data_dir: str, path: str,
                prepared: DataFrame | None = None) -> GBTClassificationModel:
    """Fit the final challenger on every borrower's latest row, save it, load it back."""
    if prepared is None:
        prepared = boosting.prepare(_snapshot(spark, data_dir), FEATURES)
    model = boosting.fit_full(prepared, SEED)
    model.write().overwrite().save(path)
    return GBTClassificationModel.load(path)


def saved_model(spark: SparkSession, data_dir: str, out: str, model_dir: str | None) -> GBTClassificationModel:
    """The model stored in ``model_dir``; without one, a new final model saved below ``out``."""
    if model_dir:
        return GBTClassificationModel.load(model_dir)
    return final_model(spark, data_dir, f"{out}/model")


def fit_boosted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """pd of each borrower's latest row from the saved (and reloaded) final model."""
    out = out_dir or session.run_dir(spark, "fit_boosted")
    # The prepared snapshot is used for fitting and for scoring: compute it once.
    prepared = session.materialize(boosting.prepare(_snapshot(spark, data_dir), FEATURES))
    model = final_model(spark, data_dir, f"{out}/model", prepared)
    return boosting.default_probability(model, prepared).select("entity_id", "pd")


def monthly_probabilities(model: GBTClassificationModel, p: DataFrame) -> DataFrame:
    """(entity_id, month_offset, pd) of every row of the panel ``p``, from that month's features."""
    return boosting.default_probability(model, boosting.prepare(p, FEATURES)) \
        .select("entity_id", "month_offset", "pd")


def risk_trajectory(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    model_dir: str | None = None) -> DataFrame:
    """pd of every panel month under the final model, from that month's features.

    ``model_dir`` names a saved model to score with; without it one is trained.
    """
    out = out_dir or session.run_dir(spark, "risk_trajectory")
    return monthly_probabilities(saved_model(spark, data_dir, out, model_dir), common.panel(spark, data_dir))


def refreshed_records(applicants: DataFrame, trajectories: DataFrame) -> DataFrame:
    """Applicant records whose history holds the given monthly probabilities, newest first.

    Applicants without a trajectory keep their stored history; other sections
    stay as they are.  ``source`` tells which of the two a record has.
    """
    entry = F.struct(scores.risk_band(F.col("pd")).alias("risk_band"), "month_offset", "pd")
    # One entry per borrower and month: at most the months of the panel.
    newest = trajectories.groupBy("entity_id").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("month_offset", entry.alias("entry"))), asc=False),
        lambda e: e["entry"]).alias("_new"))
    joined = applicants.join(newest, "entity_id", "left")
    kept = [F.coalesce("_new", "history").alias(c) if c == "history" else F.col(c) for c in applicants.columns]
    return joined.select(*kept, F.when(F.col("_new").isNotNull(), "model").otherwise("stored").alias("source"))


def publish_dashboard_records(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              model_dir: str | None = None) -> DataFrame:
    """Refresh every applicant's record with monthly probabilities from the saved tree model.

    The nested records are written as JSON (``records``); returned is one row per
    record with its source, length of history and latest entry.  ``model_dir``
    names a model saved earlier; publishing with it trains nothing.
    """
    out = out_dir or session.run_dir(spark, "publish_dashboard_records")
    people = read_table(spark, data_dir, "applicants")
    model = saved_model(spark, data_dir, out, model_dir)
    p = common.panel(spark, data_dir).join(people.select("entity_id"), "entity_id", "left_semi")
    records = stages.write_stage(refreshed_records(people, monthly_probabilities(model, p)), f"{out}/records", "json")
    latest = reporting.latest_entry()
    return records.select("entity_id", "source", F.coalesce(F.size("history"), F.lit(0)).alias("n_entries"),
                          latest["month_offset"].alias("month_offset"), latest["pd"].alias("pd"),
                          latest["risk_band"].alias("risk_band"), scores.credit_score(latest["pd"]).alias("credit_score"))


def benchmark_challenger(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         n_sample: int = 1000, top_n: int = 4, min_months: int = 15
                         ) -> DataFrame:
    """Challenger AUC, final model, and the most volatile sampled trajectories.

    Writes the out-of-fold AUC (``report``) and the final model (``model``);
    returns the monthly trajectories of the ``top_n`` most volatile of up to
    ``n_sample`` borrowers with more than ``min_months`` months.
    """
    out = out_dir or session.run_dir(spark, "benchmark_challenger")
    p = session.materialize(common.panel(spark, data_dir))
    snap = session.materialize(snapshot.latest_snapshot(p))
    oof = out_of_fold_scores(snap)
    auc_row = evaluation.roc_auc(oof, "pd", "target").first()
    model = final_model(spark, data_dir, f"{out}/model", boosting.prepare(snap, FEATURES))
    report = {"out_of_fold_auc": auc_row["auc"], "n_pos": auc_row["n_pos"],
              "n_neg": auc_row["n_neg"]}
    spark.createDataFrame([(json.dumps(report),)], "value string") \
         .coalesce(1).write.mode("overwrite").text(f"{out}/report")
    pool = snapshot.long_histories(p, min_months)
    drawn = snapshot.sample_entities(pool, n_sample, SEED)
    # At most n_sample ids: a bounded table, broadcast onto the panel.
    months = p.join(F.broadcast(drawn), "entity_id", "left_semi")
    traj = monthly_probabilities(model, months)
    vol = traj.groupBy("entity_id").agg(F.stddev_samp("pd").alias("volatility"))
    top = vol.orderBy(F.col("volatility").desc(), "entity_id").limit(top_n)
    # ``top`` has at most top_n rows, so the unpartitioned window is cheap.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("volatility").desc(), "entity_id")).cast("int"))
    return traj.join(F.broadcast(ranked), "entity_id").select(
        "rank", "entity_id", "month_offset", "pd", "volatility")
