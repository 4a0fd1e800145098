"""Exact silhouettes of any number of points, for several clusterings at once.

Distinct points with their weights are dealt into blocks.  Every block visits
every other one, and each pair gives the distances of its points, summed by
cohort with one matrix product; clusterings of the same points share these
distances.  A task holds two blocks and the sums of one of them, however many
points a cohort has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.session import materialize, ship_package

BLOCK_POINTS = 4096
ROWS_AT_ONCE = 256


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distances between the columns of two arrays (features x points)."""
    squares = np.zeros((x.shape[1], y.shape[1]))
    for one, two in zip(x, y, strict=True):
        squares += np.subtract.outer(one, two) ** 2
    return np.sqrt(squares)


class _Target:
    """The points of one block and their summed distances to every cohort."""

    def __init__(self, points: np.ndarray, weight: np.ndarray, columns: np.ndarray, sizes: list[np.ndarray]):
        self.points, self.weight, self.columns, self.sizes = points, weight, columns, sizes
        self.sums = np.zeros((len(weight), sum(map(len, sizes))))

    def visit(self, points: np.ndarray, weight: np.ndarray, columns: np.ndarray) -> None:
        share = np.zeros((len(weight), self.sums.shape[1]))
        for own in columns:
            share[np.arange(len(weight)), own] = weight
        for at in range(0, len(self.weight), ROWS_AT_ONCE):
            rows = slice(at, at + ROWS_AT_ONCE)
            self.sums[rows] += _distances(self.points[:, rows], points) @ share

    def totals(self) -> Iterator[float]:
        """The weighted sum of silhouettes for every clustering."""
        first, at = 0, np.arange(len(self.weight))
        for own, size in zip(self.columns, self.sizes, strict=True):
            sums, own = self.sums[:, first:first + len(size)], own - first
            first += len(size)
            if len(size) < 2:
                yield 0.0
                continue
            inside = sums[at, own] / np.maximum(size[own] - 1, 1)
            means = sums / size
            means[at, own] = np.inf
            outside = means.min(axis=1)
            most = np.maximum(inside, outside)
            value = np.where((size[own] > 1) & (most > 0), (outside - inside) / np.where(most > 0, most, 1), 0.0)
            yield float(value @ self.weight)


def _visits(batches: Iterator[pa.RecordBatch], n_features: int, sizes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Blocks in the order of their targets; a target's own block comes first."""
    target = number = None
    for batch in batches:
        for row in range(batch.num_rows):
            at, visitor, weight, *rest = (c[row] for c in batch.columns)
            if visitor.as_py() and at.as_py() != number:
                continue  # no point fell into this target's own block
            values = [v.values.to_numpy(zero_copy_only=False) for v in rest]
            block = (np.array(values[:n_features]), weight.values.to_numpy(), np.array(values[n_features:]))
            if not visitor.as_py():
                if target:
                    yield _result(target)
                target, number = _Target(*block, sizes), at.as_py()
            target.visit(*block)
    if target:
        yield _result(target)


def _result(target: _Target) -> pa.RecordBatch:
    totals = list(target.totals())
    return pa.RecordBatch.from_arrays([pa.array(range(len(totals)), pa.int32()), pa.array(totals)],
                                      names=["clustering", "total"])


def silhouettes(points: DataFrame, features: list[str], clusterings: list[str], weight: str | None = None
                ) -> list[tuple[float | None, int, int]]:
    """(mean silhouette, points, cohorts) for each column of cohort numbers in ``clusterings``.

    Equal points are at distance 0 and all of them count; ``weight`` names a
    column with a row's number of points.  A point alone in its cohort, or at
    distance 0 from everything, has silhouette 0.  With fewer than two cohorts
    the mean is None.
    """
    spark = points.sparkSession
    ship_package(spark)
    w = F.sum(weight) if weight else F.count(F.lit(1))
    distinct = materialize(points.groupBy(*features, *clusterings).agg(w.cast("double").alias("_w")))
    # One row per clustering and cohort.
    found = (distinct.select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("cohort"))
                                                 for i, c in enumerate(clusterings)])).alias("own"), "_w")
             .groupBy("own").agg(F.sum("_w"), F.count("*")).orderBy("own").collect())
    cohorts = [{r[0]["cohort"]: r[1] for r in found if r[0]["i"] == i} for i in range(len(clusterings))]
    n_points, n_distinct = (sum(r[k] for r in found if r[0]["i"] == 0) for k in (1, 2))
    if not n_distinct:
        return [(None, 0, 0)] * len(clusterings)
    blocks = -(-n_distinct // BLOCK_POINTS)
    columns, first = [], 0
    for name, sizes in zip(clusterings, cohorts, strict=True):
        pairs = [F.lit(v) for i, cohort in enumerate(sizes, first) for v in (cohort, i)]
        columns.append(F.element_at(F.create_map(*pairs), F.col(name)))
        first += len(sizes)
    values = {"_w": F.col("_w"), **{f"_x{i}": F.col(f).cast("double") for i, f in enumerate(features)},
              **{f"_c{i}": c for i, c in enumerate(columns)}}
    packed = (distinct.groupBy(F.pmod(F.xxhash64(*features, *clusterings), F.lit(blocks)).alias("block"))
              .agg(F.collect_list(F.struct(*[c.alias(n) for n, c in values.items()])).alias("points"))
              .select("block", *[F.col(f"points.{n}").alias(n) for n in values]))
    visits = (materialize(packed).withColumn("target", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .select("target", (F.col("target") != F.col("block")).alias("visitor"), *values))
    totals = dict(visits.repartition(blocks, "target").sortWithinPartitions("target", "visitor")
                  .mapInArrow(partial(_visits, n_features=len(features),
                                      sizes=[np.array(list(s.values())) for s in cohorts]),
                              "clustering int, total double")
                  .groupBy("clustering").agg(F.sum("total")).collect())
    return [(totals[i] / n_points if len(sizes) > 1 else None, int(n_points), len(sizes))
            for i, sizes in enumerate(cohorts)]
