"""Drift-monitoring jobs over the stored scorecard's WoE encoding.

W is one row per borrower with the WoE values of its latest clean month.  The
baseline is W's equal-width histogram; the live window is the borrowers with
the highest ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope import session
from lendscope.operators import monitoring
from lendscope.plans import common
from lendscope.sources import stages
from lendscope.sources.tables import read_table

LIVE_AUC = 0.74


def feed_as_of(spark: SparkSession, data_dir: str):
    """The latest load time of the feed: the point in time the data describes."""
    return read_table(spark, data_dir, "borrower_months").agg(F.max("loaded_at")).first()[0]


def _baseline(spark, data_dir):
    # W feeds several actions (live-window size and cut, edges, shares):
    # compute it once.
    w = session.materialize(common.latest_woe(spark, data_dir))
    return w, monitoring.baseline_distribution(w, common.WOE_COLUMNS)


def baseline_distribution(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Ten-bin baseline shares of each WoE feature; the edges are saved."""
    out = out_dir or session.run_dir(spark, "baseline_distribution")
    _, base = _baseline(spark, data_dir)
    return stages.write_stage(base, f"{out}/baseline")


def live_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live monitoring window: the highest borrower ids, at least 1000 or a tenth."""
    ids = session.materialize(common.panel(spark, data_dir, ["entity_id"]).select("entity_id")
                               .distinct())
    return monitoring.live_window(ids)


def _live(spark, data_dir):
    w, base = _baseline(spark, data_dir)
    ids = monitoring.live_window(w.select("entity_id"))
    live = w.join(ids, "entity_id", "left_semi")
    return base, monitoring.live_distribution(live, base, common.WOE_COLUMNS)


def live_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of the live window's WoE values on the baseline's edges."""
    return _live(spark, data_dir)[1]


def psi_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """PSI per WoE feature, largest first; the report is written."""
    out = out_dir or session.run_dir(spark, "psi_report")
    base, live = _live(spark, data_dir)
    report = monitoring.psi_report(base, live)
    return stages.write_stage(report.orderBy("rank"), f"{out}/psi_report")


def retrain_trigger(spark: SparkSession, data_dir: str, live_auc: float = LIVE_AUC,
                    as_of=None, out_dir: str | None = None) -> DataFrame:
    """The retrain decision from the PSI report and a given AUC, written as JSON."""
    out = out_dir or session.run_dir(spark, "retrain_trigger")
    base, live = _live(spark, data_dir)
    when = as_of if as_of is not None else feed_as_of(spark, data_dir)
    trigger = monitoring.retrain_trigger(monitoring.psi_report(base, live), live_auc, when)
    return stages.write_stage(trigger, f"{out}/trigger", fmt="json")


def drift_monitor(spark: SparkSession, data_dir: str, live_auc: float | None = None,
                  as_of=None, out_dir: str | None = None) -> DataFrame:
    """Baseline, live shares, PSI report and retrain decision in one run.

    ``live_auc`` defaults to the stored scorecard's AUC on the scored
    borrowers; ``as_of`` to the feed's latest load time.
    """
    from lendscope.plans.scorecard import roc_auc
    out = out_dir or session.run_dir(spark, "drift_monitor")
    w, base = _baseline(spark, data_dir)
    base = stages.write_stage(base, f"{out}/baseline")
    ids = monitoring.live_window(w.select("entity_id"))
    live = monitoring.live_distribution(w.join(ids, "entity_id", "left_semi"), base,
                                        common.WOE_COLUMNS)
    report = stages.write_stage(monitoring.psi_report(base, live).orderBy("rank"),
                                f"{out}/psi_report")
    if live_auc is None:
        live_auc = roc_auc(spark, data_dir).first()["auc"]
    when = as_of if as_of is not None else feed_as_of(spark, data_dir)
    trigger = monitoring.retrain_trigger(report, live_auc, when)
    return stages.write_stage(trigger, f"{out}/trigger", fmt="json")


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of the portfolio credit score between all borrowers and the live window.

    The baseline is the ten-bin equal-width histogram of every borrower's
    stored-scorecard credit score; the live shares are those of the live
    window (the highest ids) on the same edges.
    """
    from lendscope.plans.scorecard import portfolio_scores
    scored = session.materialize(portfolio_scores(spark, data_dir)
                                 .select("entity_id", F.col("credit_score").cast("double")
                                         .alias("credit_score")))
    base = monitoring.baseline_distribution(scored, ["credit_score"])
    ids = monitoring.live_window(scored.select("entity_id"))
    live = monitoring.live_distribution(scored.join(ids, "entity_id", "left_semi"), base,
                                        ["credit_score"])
    return monitoring.psi_report(base, live)
