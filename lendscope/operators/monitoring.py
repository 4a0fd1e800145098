"""Drift monitoring: equal-width baselines, live windows, PSI and the retrain rule.

Histograms are grouped counts over the long (feature, value) form, so the
data is scanned once and only (feature, bin) cells are shuffled.  Bin edges
are tiny per-feature tables and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.evaluation import _range_buckets
from lendscope.operators.quantiles import unpivot_features

N_BINS = 10
PSI_EPS = 1e-6
PSI_LIMIT = 0.25
AUC_FLOOR = 0.75
# Reasons reported by the retrain rule, in this order.
REASON_PSI = "max_psi_exceeds_0.25"
REASON_AUC = "live_auc_below_0.75"


def baseline_distribution(df: DataFrame, features: list[str], n_bins: int = N_BINS,
                          key: str = "entity_id") -> DataFrame:
    """Equal-width histogram shares per feature: ``(feature, bin, lower, upper, share)``.

    Edges ``lo + j*(hi - lo)/n`` run from the minimum to the maximum (value
    +- 0.5 for a constant feature); the last edge is the maximum itself, and
    the last bin also holds it.  NULLs are ignored; a feature without values has
    all its bins, with share 0 and no edges.
    """
    long = unpivot_features(df, features, [key]).where(F.col("value").isNotNull())
    stats = long.groupBy("feature").agg(F.min("value").alias("mn"), F.max("value").alias("mx"),
                                        F.count(F.lit(1)).alias("total"))
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    stats = names.join(F.broadcast(stats), "feature", "left").fillna(0, ["total"])
    lo = F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn"))
    hi = F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx"))
    edges = stats.select("feature", "total", lo.alias("lo"), hi.alias("hi"))
    # One row per feature: broadcast.
    x = F.col("value")
    joined = long.join(F.broadcast(edges), "feature")
    guess = F.least(F.greatest(
        F.floor((x - F.col("lo")) / (F.col("hi") - F.col("lo")) * n_bins).cast("int"),
        F.lit(0)), F.lit(n_bins - 1))
    g = joined.withColumn("_g", guess)
    lower_g = F.col("lo") + F.col("_g") * (F.col("hi") - F.col("lo")) / F.lit(n_bins)
    upper_g = F.col("lo") + (F.col("_g") + 1) * (F.col("hi") - F.col("lo")) / F.lit(n_bins)
    binned = g.withColumn(
        "bin", F.when((x < lower_g) & (F.col("_g") > 0), F.col("_g") - 1)
                .when((x >= upper_g) & (F.col("_g") < n_bins - 1), F.col("_g") + 1)
                .otherwise(F.col("_g")))
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    dense = edges.select("feature", "total", "lo", "hi",
                         F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    out = dense.join(counts, ["feature", "bin"], "left")
    return out.select(
        "feature", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(n_bins)).alias("lower"),
        F.when(F.col("bin") == n_bins - 1, F.col("hi"))
         .otherwise(F.col("lo") + (F.col("bin") + 1) * (F.col("hi") - F.col("lo")) / F.lit(n_bins))
         .alias("upper"),
        F.when(F.col("total") > 0, F.coalesce("n", F.lit(0)) / F.col("total"))
         .otherwise(F.lit(0.0)).alias("share"))


MAX_EDGE_SORT = 1_000_000


def top_by(df: DataFrame, col: str, n: int, buckets: int = 1000,
           max_sort: int = MAX_EDGE_SORT) -> DataFrame:
    """Rows holding the ``n`` largest values of the unique column ``col``.

    Sketch-based range buckets are counted (a few hundred rows reach the
    driver), whole buckets above the cut are kept, and only the bucket that
    holds the cut is ordered; a cut bucket larger than ``max_sort`` rows is
    split again the same way instead of being sorted in one task.
    """
    if n <= 0:
        return df.limit(0)
    bucketed = _range_buckets(df.select(col).withColumn("_v", F.col(col).cast("double")),
                              "_v", buckets)
    counts = sorted(bucketed.groupBy("_bucket").count().collect(),
                    key=lambda r: r[0], reverse=True)
    need, cut = n, None
    for bucket, count in counts:
        if count >= need:
            cut = (bucket, need)
            break
        need -= count
    if cut is None:
        return df
    bucket, take = cut
    size = next(count for b, count in counts if b == bucket)
    above = bucketed.where(F.col("_bucket") > bucket).select(col)
    inside = bucketed.where(F.col("_bucket") == bucket).select(col)
    if size > max_sort and size < sum(c for _, c in counts):
        edge = top_by(inside, col, take, buckets, max_sort)
    else:
        edge = inside.orderBy(F.col(col).desc()).limit(take)
    return above.unionByName(edge)


def live_window(ids: DataFrame, min_rows: int = 1000, share: float = 0.1,
                key: str = "entity_id") -> DataFrame:
    """The ``max(min_rows, floor(share * n))`` largest distinct ids (all when fewer)."""
    distinct = ids.select(key).distinct()
    n = distinct.count()
    size = max(min_rows, int(share * n))
    if n <= size:
        return distinct
    return top_by(distinct, key, size)


def live_distribution(live: DataFrame, baseline: DataFrame, features: list[str],
                      key: str = "entity_id") -> DataFrame:
    """Shares of live values on the baseline's edges; out-of-range values dropped."""
    edges = baseline.groupBy("feature").agg(
        F.array_sort(F.collect_list(F.struct("bin", "lower", "upper"))).alias("_e"))
    first_lower = F.col("_e")[0]["lower"]
    last_upper = F.element_at("_e", -1)["upper"]
    long = unpivot_features(live, features, [key]).where(F.col("value").isNotNull())
    x = F.col("value")
    # One row per feature with its ten edges: broadcast.
    joined = long.join(F.broadcast(edges), "feature")
    kept = joined.where((x >= first_lower) & (x <= last_upper))
    inner = F.slice("_e", 2, 10_000)
    binned = kept.select("feature", F.size(F.filter(inner, lambda e: e["lower"] <= x))
                         .alias("bin"))
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    out = baseline.select("feature", "bin", "lower", "upper").join(counts, ["feature", "bin"],
                                                                   "left")
    total = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("feature"))
    return out.select("feature", "bin", "lower", "upper",
                      F.when(total > 0, F.coalesce("n", F.lit(0)) / total)
                       .otherwise(F.lit(0.0)).alias("share"))


def psi_report(baseline: DataFrame, live: DataFrame, eps: float = PSI_EPS) -> DataFrame:
    """PSI per feature, ``rank`` 1 for the largest (ties by feature name)."""
    e, a = F.col("e"), F.col("a")
    joined = baseline.select("feature", "bin", F.col("share").alias("e")).join(
        live.select("feature", "bin", F.col("share").alias("a")), ["feature", "bin"], "full")
    term = (F.coalesce(a, F.lit(0.0)) - F.coalesce(e, F.lit(0.0))) * F.log(
        (F.coalesce(a, F.lit(0.0)) + eps) / (F.coalesce(e, F.lit(0.0)) + eps))
    psi = joined.groupBy("feature").agg(F.sum(term).alias("psi"))
    w = Window.orderBy(F.col("psi").desc(), F.col("feature"))
    return psi.withColumn("rank", F.row_number().over(w).cast("int"))


def retrain_trigger(psi: DataFrame, live_auc: float | None, as_of) -> DataFrame:
    """One row: ``as_of, max_psi, live_auc, retrain, reasons``.

    Retrain when max PSI > 0.25 or the AUC < 0.75 (both strict; a NULL test is
    false).  ``as_of`` is a timestamp literal or column, never the clock.
    """
    auc = F.lit(live_auc).cast("double")
    as_of_col = as_of if hasattr(as_of, "alias") else F.lit(as_of)
    agg = psi.agg(F.max("psi").alias("max_psi"))
    psi_hit = F.coalesce(F.col("max_psi") > PSI_LIMIT, F.lit(False))
    auc_hit = F.coalesce(auc < AUC_FLOOR, F.lit(False))
    return agg.select(
        as_of_col.cast("timestamp").alias("as_of"), "max_psi", auc.alias("live_auc"),
        (psi_hit | auc_hit).alias("retrain"),
        F.array_compact(F.array(F.when(psi_hit, F.lit(REASON_PSI)),
                                F.when(auc_hit, F.lit(REASON_AUC)))).alias("reasons"))
