"""Cohort discovery: nearest-centre assignment, k-means fits and silhouettes.

Points are WoE vectors.  Each WoE feature takes one of its few bin values, so
there are far fewer distinct vectors than borrowers.  K-means and the exact
Euclidean silhouette run on the distinct vectors with their multiplicities as
weights.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.silhouettes import silhouettes
from lendscope.session import materialize

WOE_FEATURES = ["woe_balance", "woe_region_code", "woe_utilization", "woe_days_past_due"]
POINTS_PER_PARTITION = 200_000  # distinct vectors in one partition of a k-means fit
MAX_CENTRES = 10_000


def collect_centroids(centroids: DataFrame, features: list[str]) -> dict[int, list[float]]:
    """``{cohort: [centre per feature]}`` from a long (cohort, feature, center) table."""
    rows = centroids.select("cohort", "feature", "center").limit(MAX_CENTRES + 1).collect()
    if len(rows) > MAX_CENTRES:
        raise ValueError("centroid table too large to inline")
    centres: dict[int, dict[str, float]] = {}
    for r in rows:
        centres.setdefault(int(r["cohort"]), {})[r["feature"]] = float(r["center"])
    missing = [c for c, v in centres.items() if set(v) != set(features)]
    if missing:
        raise ValueError(f"cohorts {missing} lack a centre for some of {features}")
    return {c: [v[f] for f in features] for c, v in sorted(centres.items())}


def nearest_centre(centres: dict[int, list[float]], features: list[str]) -> Column:
    """Cohort whose centre is nearest (Euclidean); ties go to the smaller cohort."""
    options = []
    for cohort, centre in sorted(centres.items()):
        sq = sum((F.col(f) - F.lit(c)) * (F.col(f) - F.lit(c)) for f, c in zip(features, centre))
        options.append(F.struct(F.sqrt(sq).alias("d"), F.lit(cohort).alias("cohort")))
    best = options[0] if len(options) == 1 else F.least(*options)
    return best.getField("cohort").cast("int")


def assign_cohort(df: DataFrame, centroids: DataFrame | dict[int, list[float]],
                  features: list[str] = WOE_FEATURES) -> DataFrame:
    """Add ``cohort``: the nearest centre of every row (every month)."""
    centres = centroids if isinstance(centroids, dict) else collect_centroids(centroids, features)
    return df.withColumn("cohort", nearest_centre(centres, features))


def cohort_profile(snapshot: DataFrame, cohorts: DataFrame, target: str = "target") -> DataFrame:
    """Borrowers, defaults and default rate per cohort, empty cohorts included."""
    stats = snapshot.groupBy("cohort").agg(F.count(F.lit(1)).alias("borrowers"),
                                           F.sum(target).alias("defaults"))
    return (cohorts.select("cohort").distinct().join(stats, "cohort", "left")
            .select("cohort",
                    F.coalesce("borrowers", F.lit(0)).cast("long").alias("borrowers"),
                    F.coalesce("defaults", F.lit(0)).cast("long").alias("defaults"))
            .withColumn("default_rate",
                        F.try_divide(F.col("defaults").cast("double"), F.col("borrowers"))))


def weighted_points(points: DataFrame, features: list[str]) -> DataFrame:
    """Distinct vectors with their multiplicity ``w``."""
    return points.groupBy(*features).agg(F.count(F.lit(1)).alias("w"))


def silhouette(assigned: DataFrame, features: list[str] = WOE_FEATURES,
               cohort: str = "cohort") -> DataFrame:
    """Mean Euclidean silhouette of all points, duplicates included.

    Returns one row ``(silhouette, n_borrowers, n_cohorts)``.
    """
    found = silhouettes(assigned, features, [cohort])
    return assigned.sparkSession.createDataFrame(
        found, "silhouette double, n_borrowers bigint, n_cohorts int")


def training_points(points: DataFrame, features: list[str]) -> DataFrame:
    """Distinct vectors with weights, laid out by their values alone.

    Seeded k-means starts depend on the order of rows, so rows are dealt and
    sorted by vector: the same points always give the same centres.
    """
    distinct = materialize(weighted_points(points.select(*features), features))
    parts = max(1, math.ceil(distinct.count() / POINTS_PER_PARTITION))
    return (distinct.repartition(parts, *features).sortWithinPartitions(*features)
            .withColumn("features", array_to_vector(F.array(*[F.col(f).cast("double") for f in features])))
            .withColumn("w", F.col("w").cast("double")))


def best_fits(data: DataFrame, ks: list[int], restarts: int, seed: int, max_iter: int = 300,
              parallelism: int = 8) -> dict[int, tuple[dict[int, list[float]], float]]:
    """``{k: ({cohort: centre}, cost)}``: for each k the best of ``restarts`` seeded fits.

    ``data`` comes from ``training_points`` and should be cached.  Fits are
    independent Spark jobs and run concurrently.
    """
    def one(task):
        k, i = task
        km = KMeans(k=k, seed=seed + i, weightCol="w", maxIter=max_iter, tol=0.0,
                    initMode="k-means||", featuresCol="features")
        model = km.fit(data)
        return k, model.summary.trainingCost, i, [list(map(float, c)) for c in model.clusterCenters()]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fits = list(pool.map(one, [(k, i) for k in sorted(ks, reverse=True) for i in range(restarts)]))
    out = {}
    for k in ks:
        _, cost, _, centres = min((f for f in fits if f[0] == k), key=lambda f: (f[1], f[2]))
        out[k] = dict(enumerate(sorted(centres))), float(cost)
    return out


def fit_kmeans(points: DataFrame, k: int, features: list[str] = WOE_FEATURES,
               restarts: int = 10, seed: int = 42) -> tuple[dict[int, list[float]], float]:
    """Best of ``restarts`` seeded k-means fits on the distinct weighted points.

    Returns ``({cohort: centre}, cost)``, cohorts numbered 0..k-1 by the
    lexicographic order of their centre vectors, so labels are stable.
    """
    data = training_points(points, features).cache()
    try:
        return best_fits(data, [k], restarts, seed)[k]
    finally:
        data.unpersist()


def centres_table(spark, centres: dict[int, list[float]], features: list[str]) -> DataFrame:
    """Long ``(cohort, feature, center)`` table of fitted centres."""
    rows = [(c, f, float(v)) for c, vec in sorted(centres.items()) for f, v in zip(features, vec)]
    return spark.createDataFrame(rows, "cohort int, feature string, center double")


def select_k(points: DataFrame, ks: range = range(2, 11), features: list[str] = WOE_FEATURES,
             restarts: int = 10, seed: int = 42) -> tuple[DataFrame, dict[int, list[float]]]:
    """Silhouette of the best k-means fit for each k; the best k is ``chosen``.

    k values at or above the number of distinct points are skipped.  All fits
    share one table of distinct points, and one pass over pairs of its blocks
    scores every k.  Returns the ``(k, silhouette, chosen)`` table and the
    centres of the chosen k.
    """
    data = training_points(points, features).cache()
    n_distinct = data.count()
    candidates = [k for k in ks if k < n_distinct]
    if not candidates:
        data.unpersist()
        raise ValueError("too few distinct points to form two cohorts")
    fits = best_fits(data, candidates, restarts, seed)
    labelled = data.select(*features, "w", *[nearest_centre(fits[k][0], features).alias(f"cohort_{k}")
                                             for k in candidates])
    scores = [s for s, _, _ in silhouettes(labelled, features, [f"cohort_{k}" for k in candidates], "w")]
    data.unpersist()
    best = max(zip(candidates, scores), key=lambda t: (t[1] if t[1] is not None else float("-inf"), -t[0]))[0]
    table = points.sparkSession.createDataFrame([(k, s, k == best) for k, s in zip(candidates, scores)],
                                                "k int, silhouette double, chosen boolean")
    return table, fits[best][0]
