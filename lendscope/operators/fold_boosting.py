"""Out-of-fold scores of class-balanced boosted trees, all folds grown side by side.

Rows are cut into bins once and kept in memory as one share per partition: a
byte per feature and fold, and the margins reached so far.  For each level of the
trees one job adds up weights and gradients by fold, node, feature and bin; the
best splits follow from these sums, whose size does not depend on the rows.

The trees follow the same rules as those of ``boosting``: a regression tree on
the labels, then trees on the gradient of the log loss, of depth ``MAX_DEPTH``
and shrunk by ``STEP_SIZE``.  A missing value counts as lower than any other, or
stands alone on its side of a split.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.boosting import MAX_DEPTH, MAX_ITER, MISSING_SENTINEL, PATIENCE, STEP_SIZE, best_prefix
from lendscope.session import materialize, ship_package

BINS = 32  # of present values; bin 0 is for missing ones
CUT_ROWS = 50_000  # rows from which the bins' limits are taken, about
PIECE = 1 << 15  # rows summed at once, so that they stay in the processor's cache
LEAST_ROWS, MOST_ROWS = 50_000, 400_000  # in a share: at least so many if cores are few, never more
TREES_PER_CHECKPOINT = 25

Tree = list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # per level what ``best_splits`` returns


def cuts(values: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Limits between values: all of them, or those that part the weight into ``BINS`` about equal bins."""
    distinct, at = np.unique(np.where(np.isnan(values), MISSING_SENTINEL, values), return_inverse=True)
    middle = (distinct[1:] + distinct[:-1]) / 2
    if len(middle) < BINS:
        return middle
    up_to = np.cumsum(np.bincount(at, weight))
    between = (up_to[1:] + up_to[:-1]) / 2
    chosen, last = [], -1
    for share in np.arange(1, BINS) / BINS * up_to[-1]:
        last = max(last + 1, int(np.searchsorted(between, share, side="right")))
        if last == len(middle):
            break
        chosen.append(last)
    return middle[chosen]


def _pieces(begin: int, end: int) -> Iterator[slice]:
    for at in range(begin, end, PIECE):
        yield slice(at, min(at + PIECE, end))


def best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and last left bin of every node's best split, and the values of its two sides.

    ``sums`` holds weights and weighted gradients by feature, node and bin.  A
    node that no split improves sends all its rows to the left.
    """
    left = np.cumsum(sums, axis=-1)[..., :-1]
    right = np.cumsum(sums[..., ::-1], axis=-1)[..., ::-1][..., 1:]
    whole = sums[:, 0].sum(axis=-1)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - (whole[1] ** 2 / whole[0])[:, None]
        gain = np.where((left[0] > 0) & (right[0] > 0), gain / whole[0][:, None], 0.0)
        alone = np.where(whole[0] > 0, whole[1] / whole[0], 0.0)
    # Of equal splits the first counts: those between values, then those of missing ones.
    features, nodes, limits = gain.shape
    between = gain[..., 1:].transpose(1, 0, 2).reshape(nodes, -1)
    found = np.argmax(np.concatenate([between, gain[..., 0].T], axis=1), axis=1)
    feature = np.where(found < between.shape[1], found // (limits - 1), found - between.shape[1])
    last = np.where(found < between.shape[1], found % (limits - 1) + 1, 0)
    node = np.arange(nodes)
    splits = gain[feature, node, last] > 1e-15
    with np.errstate(divide="ignore", invalid="ignore"):
        values = np.stack([side[1, feature, node, last] / side[0, feature, node, last] for side in (left, right)], 1)
    values = np.where(splits[:, None], values, alone[:, None])
    return feature, np.where(splits, last, BINS), values


@dataclass
class _Share:
    """The rows of one partition, ordered by fold; ``ends`` are the folds' limits."""
    rows: pa.Table
    ends: np.ndarray
    sign: np.ndarray
    bins: np.ndarray  # by fold left out, feature and row
    margin: np.ndarray  # by fold left out and row


def _shares(batches: Iterator[pa.RecordBatch], limits: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    kept, binned = [], []
    for batch in batches:
        kept.append(batch.select([0, 1, 2]))
        values = [c.to_numpy(zero_copy_only=False) for c in batch.columns[3:]]
        binned.append(np.array([[np.where(np.isnan(v), 0, np.searchsorted(cut, v) + 1)
                                 for v, cut in zip(values, own, strict=True)] for own in limits], np.uint8))
    if not kept:
        return
    rows = pa.Table.from_batches(kept)
    order = np.argsort(rows.column(1).to_numpy(), kind="stable")
    rows = rows.take(pa.array(order)).combine_chunks()
    share = _Share(rows, np.searchsorted(rows.column(1).to_numpy(), np.arange(len(limits) + 1)),
                   2.0 * rows.column(2).to_numpy() - 1, np.concatenate(binned, axis=2)[:, :, order],
                   np.zeros((len(limits), len(order))))
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(share, protocol=5)], pa.binary())], names=["share"])


def _nodes(bins: np.ndarray, tree: Tree) -> np.ndarray:
    """The node that every row reaches."""
    flat, count = np.ascontiguousarray(bins).reshape(-1), bins.shape[1]
    node, row = np.zeros(count, np.int64), np.arange(count)
    for feature, last, _ in tree:
        right = flat.take((feature * count).take(node) + row) > last.astype(np.uint8).take(node)
        node = 2 * node + right
    return node


def _sums(share: _Share, trees: dict[int, Tree], ratios: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Sums for the next level of every fold's tree, and the losses of the folds' own rows so far."""
    level = max(len(t) for t in trees.values())
    features, size = share.bins.shape[1], (BINS + 1) << level
    sums, losses = np.zeros((len(trees), 2, features, size)), np.zeros(len(trees))
    for i, (k, tree) in enumerate(trees.items()):
        begin, end = share.ends[k], share.ends[k + 1]
        if not level:
            losses[i] = 2 * np.logaddexp(0, -2 * share.sign[begin:end] * share.margin[k, begin:end]).sum()
        for rows in (*_pieces(0, begin), *_pieces(end, len(share.sign))):
            bins, sign = share.bins[k][:, rows], share.sign[rows]
            weight = np.where(sign > 0, ratios[k], 1.0)
            gradient = weight * 4 * sign / (1 + np.exp(2 * sign * share.margin[k, rows]))
            first = _nodes(bins, tree) * (BINS + 1)
            for f in range(features):
                at = first + bins[f]
                sums[i, 0, f] += np.bincount(at, weight, size)
                sums[i, 1, f] += np.bincount(at, gradient, size)
    return sums.reshape(len(trees), 2, features, 1 << level, BINS + 1), losses


def _plus(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return a[0] + b[0], a[1] + b[1]


def _step(number: int) -> float:
    """The first tree stands for the labels themselves, half of the gradient at margin 0."""
    return STEP_SIZE if number else 0.5


def _grown(share: _Share, trees: dict[int, Tree], step: float) -> _Share:
    margin = share.margin.copy()
    for k, tree in trees.items():
        for rows in _pieces(0, margin.shape[1]):
            margin[k, rows] += step * tree[-1][2].reshape(-1)[_nodes(share.bins[k][:, rows], tree)]
    return replace(share, margin=margin)


def _scored(share: _Share, trees: list[list[Tree]]) -> Iterator[tuple]:
    """(key, fold, label, pd) of every row, by the trees that did not see its fold."""
    margin = np.zeros(len(share.sign))
    for k, own in enumerate(trees):
        held = slice(share.ends[k], share.ends[k + 1])
        for number, tree in enumerate(own):
            margin[held] += _step(number) * tree[-1][2].reshape(-1)[_nodes(share.bins[k][:, held], tree)]
    return zip(*(c.to_pylist() for c in share.rows.columns), (1 / (1 + np.exp(-2 * margin))).tolist(), strict=True)


def fold_trees(shares: RDD, ratios: list[float], max_iter: int, patience: int) -> list[list[Tree]]:
    """For every fold the trees up to the lowest loss on its own rows."""
    trees: list[list[Tree]] = [[] for _ in ratios]
    losses: list[list[float]] = [[] for _ in ratios]
    growing, before = list(range(len(ratios))), None
    shares = shares.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    for number in range(max_iter + 1):
        new: dict[int, Tree] = {k: [] for k in growing}
        for level in range(MAX_DEPTH):
            sums, lost = shares.map(partial(_sums, trees=new, ratios=ratios)).reduce(_plus)
            found = dict(zip(new, sums, strict=True))
            if not level and number:
                before.unpersist()
                for k, loss in zip(growing, lost, strict=True):
                    losses[k].append(float(loss))
                growing = [k for k in growing if not best_prefix(losses[k], patience)[1]]
                new = {k: [] for k in growing}
            if number == max_iter or not growing:
                shares.unpersist()
                return [own[:best_prefix(loss, patience)[0]] for own, loss in zip(trees, losses, strict=True)]
            for k, tree in new.items():
                tree.append(best_splits(found[k]))
        for k, tree in new.items():
            trees[k].append(tree)
        before = shares
        shares = before.map(partial(_grown, trees=new, step=_step(number))).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if number % TREES_PER_CHECKPOINT == TREES_PER_CHECKPOINT - 1:
            shares.checkpoint()
    return trees


def out_of_fold(df: DataFrame, features: list[str], n_folds: int, key: str = "entity_id", label: str = "target",
                seed: int = 42, max_iter: int = MAX_ITER, patience: int = PATIENCE) -> DataFrame:
    """``(key, fold, label, pd)``: every row scored by trees fitted on the other folds.

    ``df`` has its fold (0 to ``n_folds`` - 1) in ``fold``.  A fold's trees end
    after ``patience`` rounds without a lower loss on its own rows, and those up
    to the lowest loss count.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = materialize(df.select(key, "fold", label, *[F.col(f).cast("double").alias(f"_{f}") for f in features]))
    sizes = rows.groupBy("fold", label).count().toPandas()
    n = int(sizes["count"].sum())
    if not n:
        return rows.select(key, "fold", label, F.lit(None).cast("double").alias("pd"))
    drawn = rows if n <= CUT_ROWS else rows.where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(n)) < CUT_ROWS)
    sample = drawn.drop(key).toPandas()
    limits, ratios = [], []
    for k in range(n_folds):
        others = sizes[sizes["fold"] != k]
        pos = float(others.loc[others[label] == 1, "count"].sum())
        neg = float(others["count"].sum()) - pos
        ratios.append(neg / pos if pos and neg else 1.0)
        train = sample[sample["fold"] != k]
        weight = np.where(train[label] == 1, ratios[-1], 1.0)
        limits.append([cuts(train[f"_{f}"].to_numpy(float), weight) for f in features])
    parts = max(-(-n // MOST_ROWS), min(spark.sparkContext.defaultParallelism, -(-n // LEAST_ROWS)))
    shares = rows.repartition(parts).mapInArrow(partial(_shares, limits=limits), "share binary") \
        .rdd.map(lambda r: pickle.loads(r["share"])).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    trees = fold_trees(shares, ratios, max_iter, patience)
    types = dict(rows.dtypes)
    return materialize(spark.createDataFrame(
        shares.flatMap(partial(_scored, trees=trees)),
        f"{key} {types[key]}, fold {types['fold']}, {label} {types[label]}, pd double", verifySchema=False))
