"""A whole training run: its report, its saved model and the scores under it."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.operators import dynamics
from lendscope.plans import common, training
from lendscope.session import run_dir

KS, RESTARTS = range(2, 7), 2


@pytest.fixture(scope="module")
def run(spark, medium_dir):
    return training.train(common.panel(spark, medium_dir), run_dir(spark, "training-test"), KS, RESTARTS)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_out_of_fold_scores_separate_defaults(run):
    assert run.auc > 0.6
    folds = run.scores.groupBy("fold").agg(F.sum("target").alias("n")).collect()
    assert len(folds) == 5 and max(r.n for r in folds) - min(r.n for r in folds) <= 1
    assert run.scores.filter("pd < 0 or pd > 1 or pd is null").isEmpty()


def test_report_adds_up(spark, medium_dir):
    report = training.train_risk_model_report(spark, medium_dir, ks=KS, restarts=RESTARTS).collect()
    by_item = {kind: [r for r in report if r["item"] == kind] for kind in ("feature", "cohort", "fold", "model")}
    (model,) = by_item["model"]
    assert model.auc > 0.6 and model.name == "all" and len(by_item["fold"]) == 5 and len(by_item["cohort"]) >= 2
    for kind in ("cohort", "fold"):
        assert sum(r.borrowers for r in by_item[kind]) == model.borrowers
        assert sum(r.defaults for r in by_item[kind]) == model.defaults
    assert all(0.02 <= r.iv <= 0.5 and r.borrowers == model.borrowers for r in by_item["feature"])
    assert len(report) == sum(map(len, by_item.values())) and all(r.iv is None for r in report if r["item"] != "feature")


def test_one_pass_gives_both_calibrations(spark):
    rng = np.random.default_rng(6)
    data = [(c, e, m, *(None if rng.random() < 0.2 else float(rng.random()) for _ in "vr"))
            for c in range(3) for e in range(4) for m in range(6)] + [(9, 99, 0, 0.1, 0.2)]
    df = spark.createDataFrame(data, "cohort int, entity_id long, month_offset int, income_volatility double, "
                                     "recovery_rate double")
    both = {r.cohort: r for r in dynamics.calibrate(df).collect()}
    for r in dynamics.calibrate_volatility(df).collect():
        assert both[r.cohort].kappa == pytest.approx(r.kappa)
    for r in dynamics.calibrate_recovery(df).collect():
        assert both[r.cohort]["lambda"] == pytest.approx(max(0.01, r.lambda_raw))
        assert both[r.cohort].omega == pytest.approx(max(0.0, r.omega_raw))
