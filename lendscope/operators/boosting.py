"""Class-balanced gradient-boosted trees (MLlib) for the challenger model.

MLlib's trees do not accept missing values, so each feature is imputed with a
sentinel below any real value and paired with a 0/1 missing flag: a split can
then isolate missing values on either side.  Positives are weighted by
negatives / positives of the training rows.

Early stopping keeps the number of trees after which the validation log loss
has not improved for ``patience`` rounds; ``fold_boosting`` applies it to the
models that leave one fold out.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING_SENTINEL = -1e12
MAX_ITER, MAX_DEPTH, STEP_SIZE = 100, 5, 0.1
PATIENCE = 10


def prepare(df: DataFrame, features: list[str], label: str = "target") -> DataFrame:
    """Add ``features`` (vector of imputed values and missing flags)."""
    cols = []
    for f in features:
        x = F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double"))
        cols += [F.coalesce(x, F.lit(MISSING_SENTINEL)).alias(f"_v_{f}"),
                 F.when(x.isNull(), 1.0).otherwise(0.0).alias(f"_m_{f}")]
    out = df.select("*", *cols)
    names = [f"_v_{f}" for f in features] + [f"_m_{f}" for f in features]
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(out)
    return assembled.drop(*names).withColumn("_label", F.col(label).cast("double"))


ROWS_PER_PARTITION = 200_000


def with_class_weight(df: DataFrame, label: str = "_label", key: str = "entity_id"
                      ) -> DataFrame:
    """Weight positives by negatives / positives (1 when a class is absent).

    Tree learning runs several jobs per tree, each touching every partition,
    so the training rows get about ``ROWS_PER_PARTITION`` rows per partition:
    many partitions for a large table, few for a small one.  Rows are hash
    partitioned and sorted by ``key``, so the layout (and with it MLlib's
    sampled split candidates) does not depend on upstream shuffle order: the
    same rows always give the same model.
    """
    counts = df.agg(F.sum(label).alias("pos"), F.count(F.lit(1)).alias("n")).first()
    pos, n = float(counts["pos"] or 0), float(counts["n"] or 0)
    ratio = (n - pos) / pos if pos > 0 and n > pos else 1.0
    parts = max(1, math.ceil(n / ROWS_PER_PARTITION))
    laid_out = (df.repartition(parts, key).sortWithinPartitions(key) if key in df.columns
                else df.coalesce(parts))
    return laid_out.withColumn(
        "_w", F.when(F.col(label) == 1, F.lit(ratio)).otherwise(F.lit(1.0)))


def classifier(max_iter: int = MAX_ITER, seed: int = 42) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="_label", weightCol="_w",
                         maxIter=max_iter, maxDepth=MAX_DEPTH, stepSize=STEP_SIZE, seed=seed,
                         subsamplingRate=1.0, featureSubsetStrategy="all")


def best_prefix(losses: list[float], patience: int = PATIENCE) -> tuple[int, bool]:
    """``(trees, stopped)``: trees at the best validation loss, and whether
    ``patience`` rounds without improvement followed it within ``losses``."""
    best, best_i = float("inf"), 0
    for i, loss in enumerate(losses):
        if loss < best:
            best, best_i = loss, i
        elif i - best_i >= patience:
            return best_i + 1, True
    return best_i + 1, False


def fit_full(train: DataFrame, seed: int = 42) -> GBTClassificationModel:
    """Final model on every row: 100 trees, depth 5, learning rate 0.1."""
    train = with_class_weight(train).cache()
    model = classifier(MAX_ITER, seed).fit(train)
    train.unpersist()
    return model


def default_probability(model: GBTClassificationModel, prepared: DataFrame,
                        n_trees: int | None = None) -> DataFrame:
    """Add ``pd``, the probability of default of the model's first ``n_trees`` trees.

    The full ensemble is scored by the model itself; a prefix is the logistic
    link of the weighted sum of its trees' outputs (the margin), each tree
    applied as a JVM-side projection.
    """
    drop = ["features", "rawPrediction", "probability", "prediction", "_label"]
    if n_trees is None or n_trees >= model.getNumTrees:
        scored = model.transform(prepared)
        return scored.withColumn("pd", vector_to_array("probability")[1]) \
                     .drop(*[c for c in drop if c in scored.columns])
    out = prepared
    margin = F.lit(0.0)
    for i, (tree, weight) in enumerate(zip(model.trees[:n_trees], model.treeWeights[:n_trees])):
        out = tree.copy().setPredictionCol(f"_tree{i}").transform(out)
        margin = margin + F.lit(float(weight)) * F.col(f"_tree{i}")
    out = out.withColumn("pd", 1.0 / (1.0 + F.exp(-2.0 * margin)))
    return out.drop(*[f"_tree{i}" for i in range(n_trees)], *[c for c in drop if c in out.columns])
