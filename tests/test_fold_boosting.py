"""Boosted trees of all folds, grown together, are those that MLlib fits fold by fold."""

import random

from pyspark.sql import functions as F

from lendscope.operators import boosting, fold_boosting


def test_scores_of_a_fold_are_those_of_trees_fitted_on_the_others(spark):
    draw = random.Random(5)
    rows = []
    for i in range(900):
        a, b = draw.gauss(0, 1), draw.gauss(0, 1)
        target = int(a + b * b + draw.gauss(0, 1) > 1.5)
        rows.append((i, i % 3, target, a, None if draw.random() < 0.2 else b))
    df = spark.createDataFrame(rows, "entity_id long, fold int, target int, a double, b double")
    found = {r.entity_id: r for r in fold_boosting.out_of_fold(df, ["a", "b"], 3, max_iter=4).collect()}
    assert {(k, r.fold, r.target) for k, r in found.items()} == {r[:3] for r in rows}

    prepared = boosting.prepare(df, ["a", "b"])
    model = boosting.classifier(4).fit(boosting.with_class_weight(prepared.where("fold != 1")))
    losses = model.evaluateEachIteration(prepared.where("fold = 1").withColumn("_w", F.lit(1.0)))
    trees, _ = boosting.best_prefix(list(losses))
    for r in boosting.default_probability(model, prepared.where("fold = 1"), trees).collect():
        assert abs(found[r.entity_id].pd - r.pd) < 1e-6
