"""Jobs over the clean panel and the stored scorecard artifacts.

Each job reads the tables it needs from ``data_dir`` and returns a DataFrame;
jobs with a publishing step write below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope import session
from lendscope.functions import scores
from lendscope.operators import binning, cohorts, dynamics, quantiles, scoring, snapshot, trend_binning
from lendscope.operators.evaluation import grouped_auc
from lendscope.operators.evaluation import roc_auc as auc_table
from lendscope.plans import common
from lendscope.schemas import CANDIDATE_FEATURES, PANEL_COLUMNS
from lendscope.sources import panel as panel_source
from lendscope.sources import stages
from lendscope.sources.tables import read_table


def ingest_borrower_months(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Validate the feed, quarantine invalid rows, publish the clean panel.

    Writes ``quarantine`` (invalid rows with a reason), ``panel`` (the clean
    table with per-month ``_copies`` and ``_versions`` audit columns) and
    ``counts`` (invalid rows, re-sends and superseded restatements dropped),
    and returns the published panel.  The feed is scanned twice: once for the
    quarantine, once for the de-duplicating aggregation that also yields the
    counts.
    """
    out = out_dir or session.run_dir(spark, "ingest_borrower_months")
    raw = read_table(spark, data_dir, "borrower_months")
    _, quarantine = panel_source.split_valid(raw)
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    invalid = spark.read.parquet(f"{out}/quarantine").count()
    audited = stages.write_stage(panel_source.audited_clean_panel(raw), f"{out}/panel")
    stages.write_json(panel_source.audit_counts(audited, invalid), f"{out}/counts")
    return audited.select(*PANEL_COLUMNS)


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrower-months of the raw feed restated with different values."""
    return panel_source.restatement_audit(read_table(spark, data_dir, "borrower_months"))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borrower's latest clean month."""
    return snapshot.latest_snapshot(common.panel(spark, data_dir))


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-scorecard WoE of the four scorecard features on every panel month."""
    p = common.panel(spark, data_dir, ["target", *common.SCORECARD_FEATURES])
    return common.encode(p, common.bins(spark, data_dir), ["entity_id", "month_offset", "target"])


def write_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the WoE stage (twice, to show the overwrite) and read it back."""
    out = out_dir or session.run_dir(spark, "write_stage")
    stage = woe_transform(spark, data_dir)
    stages.write_stage(stage, f"{out}/woe_panel")
    return stages.write_stage(stage, f"{out}/woe_panel")


def binning_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, event rate, WoE and IV per stored bin on the snapshot."""
    snap = snapshot.latest_snapshot(
        common.panel(spark, data_dir, ["target", *common.SCORECARD_FEATURES]))
    return binning.binning_table(snap, read_table(spark, data_dir, "scorecard_bins"))


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total IV per scorecard feature."""
    return binning.information_value(binning_table(spark, data_dir))


def select_by_iv(spark: SparkSession, data_dir: str, low: float = 0.02,
                 high: float = 0.5) -> DataFrame:
    """Scorecard features flagged by IV in ``[low, high]``."""
    return binning.select_by_iv(information_value(spark, data_dir), low, high)


def quintile_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """IV of every candidate feature over exact snapshot quintiles plus a missing bin."""
    snap = snapshot.latest_snapshot(common.panel(spark, data_dir))
    iv = quantiles.quantile_bin_iv(snap, CANDIDATE_FEATURES, 5)
    return binning.select_by_iv(iv)


def binning_trend_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE bins per feature that may take a peak or valley where it clearly beats a monotone trend."""
    snap = snapshot.latest_snapshot(common.panel(spark, data_dir))
    return trend_binning.trend_bins(quantiles.quantile_bin_counts(snap, CANDIDATE_FEATURES, 20))


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based deciles of every candidate feature on the snapshot."""
    snap = snapshot.latest_snapshot(common.panel(spark, data_dir))
    long = quantiles.unpivot_features(snap, CANDIDATE_FEATURES, ["entity_id"])
    return quantiles.approx_quantiles(long, DECILES)


def assign_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored cohort centre for every panel month."""
    return common.cohorted_panel(spark, data_dir).select("entity_id", "month_offset", "cohort")


def attach_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohorted panel with the two raw driver signals joined back."""
    cohorted = common.cohorted_panel(spark, data_dir).select("entity_id", "month_offset",
                                                             "cohort")
    signals = common.panel(spark, data_dir, ["income_volatility", "recovery_rate"])
    # The clean panel has one row per borrower and month.
    return snapshot.attach_signals(cohorted, signals, check_unique=False)


def _cohorted_signals(spark: SparkSession, data_dir: str, p: DataFrame | None = None
                      ) -> DataFrame:
    # One pass over P carries the signals with the cohort; no join needed.
    return common.cohorted_panel(
        spark, data_dir, keep=("entity_id", "month_offset", "target", "income_volatility",
                               "recovery_rate", "monthly_income"), p=p)


def lag_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous income volatility and its change per borrower within a cohort."""
    out = snapshot.lag_delta(_cohorted_signals(spark, data_dir), "income_volatility")
    return out.select("entity_id", "month_offset", "cohort", "value", "prev_value", "change")


def calibrate_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, the volatility mean-reversion rate kappa from month-to-month changes."""
    return dynamics.calibrate_volatility(_cohorted_signals(spark, data_dir))


def calibrate_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, the recovery decay and inflow rates from month-to-month changes."""
    return dynamics.calibrate_recovery(_cohorted_signals(spark, data_dir))


def dynamics_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dynamics row per cohort (kappa, lambda, omega) with lower bounds applied."""
    return dynamics.calibrate(_cohorted_signals(spark, data_dir))


def calibrate_lagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, kappa of the lagged volatility equation driven by past income change."""
    return dynamics.calibrate_lagged(_cohorted_signals(spark, data_dir))


def state_features(spark: SparkSession, data_dir: str, p: DataFrame | None = None
                   ) -> DataFrame:
    """State features per borrower under the stored cohort dynamics."""
    return dynamics.state_features(_cohorted_signals(spark, data_dir, p),
                                   read_table(spark, data_dir, "cohort_dynamics"))


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers and default rate per stored cohort on the snapshot."""
    snap = cohorts.assign_cohort(common.latest_woe(spark, data_dir),
                                 common.centres(spark, data_dir), common.WOE_COLUMNS)
    return cohorts.cohort_profile(snap, read_table(spark, data_dir, "cohort_centroids"))


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the snapshot under the stored cohort assignment."""
    snap = cohorts.assign_cohort(common.latest_woe(spark, data_dir),
                                 common.centres(spark, data_dir), common.WOE_COLUMNS)
    return cohorts.silhouette(snap, common.WOE_COLUMNS)


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest WoE row, cohort and state features per borrower."""
    return scoring.model_table(_cohorted_signals(spark, data_dir),
                               read_table(spark, data_dir, "cohort_dynamics"),
                               common.WOE_COLUMNS)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-table rows without missing values (one-month borrowers drop out)."""
    return snapshot.complete_cases(model_table(spark, data_dir))


def score_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borrower's cohort model applied to its model-table row, clipped to [0, 1]."""
    return scoring.score_by_cohort(model_table(spark, data_dir),
                                   read_table(spark, data_dir, "cohort_coefs"))


def stored_scorecard(spark: SparkSession, data_dir: str) -> stages.Scorecard:
    """The deployed scorecard: the four artifact tables of ``data_dir``."""
    return stages.Scorecard(
        bins=read_table(spark, data_dir, "scorecard_bins"),
        centroids=read_table(spark, data_dir, "cohort_centroids"),
        dynamics=read_table(spark, data_dir, "cohort_dynamics"),
        coefs=read_table(spark, data_dir, "cohort_coefs"),
        features=common.SCORECARD_FEATURES)


def card_model_table(p: DataFrame, card: stages.Scorecard) -> DataFrame:
    """The model table of the panel ``p`` under ``card``: the values that its linear models read."""
    keep = ("entity_id", "month_offset", "target", "income_volatility", "recovery_rate")
    encoded = binning.woe_transform(p, card.bins, keep, card.features)
    cohorted = cohorts.assign_cohort(encoded, card.centroids, card.woe_columns)
    return scoring.model_table(cohorted, card.dynamics, card.woe_columns)


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model term raises or lowers a borrower's score against its cohort's average."""
    card = stored_scorecard(spark, data_dir)
    p = common.panel(spark, data_dir, ["target", "income_volatility", "recovery_rate", *card.features])
    return scoring.explain_scores(session.materialize(card_model_table(p, card)), card.coefs)


def scorecard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed default for every month, from what was loaded by then.

    A month's scores use rows loaded before the month after next begins.
    """
    card = stored_scorecard(spark, data_dir)
    versions = panel_source.versions_in_time(read_table(spark, data_dir, "borrower_months"), months_to_load=2)
    keep = ("entity_id", "month_offset", "target", "income_volatility", "recovery_rate", "as_of")
    seen = snapshot.histories_in_time(versions)
    cohorted = cohorts.assign_cohort(binning.woe_transform(seen, card.bins, keep, card.features),
                                     card.centroids, card.woe_columns)
    table = scoring.model_table(cohorted, card.dynamics, card.woe_columns, key=("entity_id", "as_of"))
    pd_col = scores.clip_probability(scoring.linear_score(card.coefs))
    scored = session.materialize(table.select("month_offset", "target", pd_col.alias("pd")))
    months = scored.groupBy("month_offset").agg(F.count("*").alias("borrowers"), F.count("pd").alias("scored"),
                                                F.avg("pd").alias("mean_pd"))
    found = months.join(grouped_auc(scored, ["month_offset"]), "month_offset", "left")
    defaults = F.coalesce("n_pos", F.lit(0)).cast("long")
    return found.select("month_offset", "borrowers", "scored", defaults.alias("defaults"),
                        F.try_divide(defaults.cast("double"), "scored").alias("default_rate"), "mean_pd", "auc")


def portfolio_scores(spark: SparkSession, data_dir: str, card: stages.Scorecard | None = None
                     ) -> DataFrame:
    """Scores of every borrower under ``card`` (the stored artifacts by default)."""
    card = card or stored_scorecard(spark, data_dir)
    keep = ["entity_id", "month_offset", "target", "income_volatility", "recovery_rate"]
    p = common.panel(spark, data_dir, list(dict.fromkeys([*keep, *card.features])))
    return scoring.scorecard_scores(card_model_table(p, card), card.coefs)


def score_portfolio(spark: SparkSession, data_dir: str, out_dir: str | None = None
                    ) -> DataFrame:
    """Score every borrower with the stored scorecard and publish the scores."""
    out = out_dir or session.run_dir(spark, "score_portfolio")
    return stages.write_stage(portfolio_scores(spark, data_dir), f"{out}/scores")


def artifact_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Save the artifacts as one model, load it, and score with the loaded copy."""
    out = out_dir or session.run_dir(spark, "artifact_round_trip")
    stages.save_scorecard(stored_scorecard(spark, data_dir), f"{out}/scorecard")
    loaded = stages.load_scorecard(spark, f"{out}/scorecard")
    return portfolio_scores(spark, data_dir, loaded)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the stored scorecard's probabilities against observed defaults."""
    table = model_table(spark, data_dir)
    pd_col = scores.clip_probability(scoring.linear_score(read_table(spark, data_dir,
                                                                     "cohort_coefs")))
    scored = table.select("entity_id", "target", pd_col.alias("pd")).where(F.col("pd").isNotNull())
    return auc_table(session.materialize(scored), "pd", "target")


def entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full panel history of the applicants, newest month first."""
    ids = read_table(spark, data_dir, "applicants").select("entity_id")
    hist = snapshot.entity_history(common.panel(spark, data_dir), ids)
    return hist.select("entity_id", "position", *[c for c in PANEL_COLUMNS if c != "entity_id"])


def long_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers with more than 15 clean months: the trajectory pool."""
    return snapshot.long_histories(common.panel(spark, data_dir, ["entity_id"]), 15)


def sample_entities(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42
                    ) -> DataFrame:
    """A seeded sample of up to 1000 long-history borrowers."""
    pool = snapshot.long_histories(common.panel(spark, data_dir, ["entity_id"]), 15)
    return snapshot.sample_entities(pool, n, seed)


def cohort_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month cohort transitions under the stored centres.

    For consecutive panel months of one borrower, counts moves from cohort
    ``from_cohort`` to ``to_cohort`` (staying counts too) and each move's share
    of all moves out of ``from_cohort``.  The window is per borrower (bounded
    by the months on the panel); the transition counts aggregate map-side.
    """
    from pyspark.sql import Window
    cohorted = common.cohorted_panel(spark, data_dir).select("entity_id", "month_offset", "cohort")
    w = Window.partitionBy("entity_id").orderBy("month_offset")
    moves = cohorted.select(F.lag("cohort").over(w).alias("from_cohort"),
                            F.col("cohort").alias("to_cohort")) \
                    .where(F.col("from_cohort").isNotNull())
    counts = moves.groupBy("from_cohort", "to_cohort").agg(F.count(F.lit(1)).alias("moves"))
    out_of = Window.partitionBy("from_cohort")
    return counts.withColumn("share", F.col("moves") / F.sum("moves").over(out_of))
