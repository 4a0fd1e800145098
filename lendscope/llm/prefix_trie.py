"""The trie of all conversation beginnings, from their sorted order.

Conversations are range-partitioned and sorted as sequences of turn digests, so
all that share a beginning stand side by side.  With the number of turns that
neighbours share (LCP) in a sparse table of range minima, every beginning
binary-searches the first and last conversation that has it, independently of
all others; counts over its interval are differences of prefix sums.

Beginnings that cross from one partition into the next are known by the number
of turns shared there, two numbers per partition.  Their counts are sums over the
partitions; all others are complete at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from lendscope.session import materialize, run_dir, ship_package

DIGEST_BYTES = 16
#: Digests that one task holds on average.
TASK_BYTES = 16 << 20
_EDGE = "part int, first binary, last binary"
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_NODE = ("part int, owner int, depth int, crosses boolean, conv_id long, parent_owner int, parent_conv_id long, "
         + ", ".join(f"{c} long" for c in _SUMS) + ", ended array<long>")


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last sequence of a partition."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first = batch.column("path")[0] if first is None else first
            last = batch.column("path")[-1]
    if first is not None:
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          pa.array([first.as_py()], pa.binary()), pa.array([last.as_py()], pa.binary())],
                                         names=["part", "first", "last"])


@F.pandas_udf(IntegerType())
def _shared_turns(a: pd.Series, b: pd.Series) -> pd.Series:
    """Leading digests that two sequences share; -1 where there is no second one."""
    out = []
    for x, y in zip(a, b, strict=True):
        if y is None:
            out.append(-1)
            continue
        n = min(len(x), len(y))
        differ = np.flatnonzero(np.frombuffer(x, np.uint8, n) != np.frombuffer(y, np.uint8, n))
        out.append(int(differ[0] if len(differ) else n) // DIGEST_BYTES)
    return pd.Series(out)


class RangeMinima:
    """Sparse table: ``levels[k][i]`` is the minimum of the 2**k values from i on."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (half := 1 << (len(self.levels) - 1)) * 2 <= len(values):
            below = self.levels[-1]
            self.levels.append(np.minimum(below[:-half], below[half:]))

    def minimum(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Minima of the ranges ``begin:end``, none of them empty."""
        level = np.frexp((end - begin).astype(float))[1] - 1
        out = np.empty(len(begin), self.levels[0].dtype)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.levels[k][begin[own]], self.levels[k][end[own] - (1 << k)])
        return out

    def reach_right(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first place from ``at`` on whose value is below ``least``, or the number of values."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            table = self.levels[k]
            at[(at < len(table)) & (table[np.minimum(at, len(table) - 1)] >= least)] += 1 << k
        return at

    def reach_left(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last place up to ``at`` whose value is below ``least``, or -1."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            from_ = at - (1 << k) + 1
            at[(from_ >= 0) & (self.levels[k][np.maximum(from_, 0)] >= least)] -= 1 << k
        return at


def neighbour_lcp(digests: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Turns that each sequence shares with the one before; sequence i is ``digests[first[i]:first[i + 1]]``."""
    shared = np.zeros(max(len(first) - 2, 0), np.int64)
    most = np.minimum(np.diff(first)[:-1], np.diff(first)[1:])
    same = np.flatnonzero(most > 0)
    depth = 0
    while len(same):
        same = same[(digests[first[same] + depth] == digests[first[same + 1] + depth]).all(axis=1)]
        depth += 1
        shared[same] = depth
        same = same[most[same] > depth]
    return shared


def _owners(part: int, borders: list[tuple[int, int, int]]) -> np.ndarray:
    """For every depth that reaches into ``part`` from before, the partition where that beginning starts."""
    before = [b for b in borders if b[0] < part]
    depth = before[-1][2] if before else -1
    owners = np.empty(depth + 1, np.int64)
    for k in reversed(range(len(before))):
        # A beginning comes from further back if the whole partition has it.
        beyond = min(depth, before[k][1], before[k - 1][2]) if k else -1
        owners[beyond + 1:depth + 1] = before[k][0]
        depth = beyond
    return owners


def _nodes(batches: Iterator[pa.RecordBatch], borders: list[tuple[int, int, int]]) -> Iterator[pa.RecordBatch]:
    """All beginnings in one partition of sorted conversations.

    ``borders`` has, for every partition with conversations, its number, the turns
    that all of them share and those that its last one shares with the next partition.
    """
    rows = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
    if rows is None:
        return
    part = TaskContext.get().partitionId()
    ids = rows["conv_id"].to_numpy()
    sizes = rows["sizes"].combine_chunks()
    turns = sizes.value_lengths().to_numpy().astype(np.int64)
    first = np.concatenate([[0], np.cumsum(turns)])
    digests = np.frombuffer(b"".join(rows["path"].to_pylist()), np.uint64).reshape(-1, DIGEST_BYTES // 8)
    summed = np.concatenate([[0], np.cumsum(sizes.flatten().to_numpy())])
    n = len(ids)

    owners = _owners(part, borders)
    # Turns shared across every gap between neighbours, the partition's two ends included.
    gaps = np.concatenate([[len(owners) - 1], neighbour_lcp(digests, first), [next(b[2] for b in borders if b[0] == part)]])
    known = gaps[:-1].copy()  # turns at which no beginning starts to appear, as the one before has it
    known[0] = -1
    count = turns - known
    at = np.repeat(np.arange(n), count)
    depth = np.arange(len(at)) - np.repeat(np.cumsum(count) - count - known - 1, count)

    inner = RangeMinima(gaps[1:n]) if n > 1 else None  # gap i lies between conversations i and i + 1
    end = inner.reach_right(at, depth) + 1 if inner else np.ones(len(at), np.int64)
    above = np.maximum(depth - 1, 0)
    parent_at = inner.reach_left(at - 1, above) + 1 if inner else at
    parent = (np.cumsum(count) - count - known - 1)[parent_at] + above
    smallest = RangeMinima(ids).minimum(at, end)
    from_before = (at == 0) & (depth < len(owners))
    crosses = from_before | ((end == n) & (depth <= gaps[-1]))
    owner = np.full(len(at), part)
    owner[from_before] = owners[depth[from_before]]

    def total(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
        up_to = np.concatenate([[0], np.cumsum(values)])
        return up_to[end] - up_to[begin]

    whole = summed[first[1:]] - summed[first[:-1]]
    ahead = summed[first[at] + above] - summed[first[at]]  # bytes before a beginning's last turn
    fresh = summed[first[1:]] - summed[first[:-1] + np.maximum(gaps[:-1], 0)]  # bytes of turns new at a conversation
    stored = total(fresh, at) + np.where(from_before, 0, whole[at] - ahead - fresh[at])
    saved = total(whole, at) - (end - at) * ahead - stored
    counted = (depth > 0) & ~from_before
    children = np.bincount(parent[counted], minlength=len(at))
    leaves = total(gaps[1:] < turns, at)

    copy = np.concatenate([[False], (gaps[1:n] == turns[1:]) & (turns[1:] == turns[:-1])])
    heads = np.flatnonzero(~copy)
    ended = np.zeros(len(at), np.int64)
    ended[(np.cumsum(count) - 1)[heads]] = np.diff(heads, append=n)  # a head's deepest beginning is the whole
    root = depth == 0
    open_parent = crosses[parent]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(at), part, np.int32)), pa.array(owner.astype(np.int32)), pa.array(depth.astype(np.int32)),
         pa.array(crosses), pa.array(smallest),
         pa.array(owner[parent].astype(np.int32), mask=root | ~open_parent),
         pa.array(smallest[parent], mask=root | open_parent),
         *[pa.array(c.astype(np.int64)) for c in (end - at, children, leaves, saved)],
         pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(ended)]).astype(np.int32)), pa.array(ids))],
        names=[c.split()[0] for c in _NODE.split(", ")])


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``: one row per distinct beginning, known by its smallest conv_id and its depth.

    Columns: conv_id, depth (turns), parent_conv_id, n_convs (conversations that
    begin so), n_children, n_leaves (childless nodes below it, itself included)
    and saved_bytes (text bytes in its subtree that need not be stored again).

    ``endings``: the conversations that end at a node, ascending, in pieces:
    conv_id and depth of the node, piece, ended (array of conversation ids).
    """
    nodes: DataFrame
    endings: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Trie of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, NULL first, equal ones in an order that their
    content fixes.  NULL role or text counts as empty.  Turns without a conv_id
    belong to no conversation and are left out.  ``conversations`` (conv_id)
    adds conversations without turns; they end at the root.  Role and text are
    compared by a 128-bit digest.  Without conversations there are no nodes.
    Other columns are ignored.

    The digests of one conversation's turns, not their texts, have to fit in a row.
    """
    spark = turns.sparkSession
    ship_package(spark)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        "turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("digest"),
        F.octet_length(text).cast("long").alias("size")).alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    paths = materialize(rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes")))
    held = paths.agg(F.sum(F.length("path") + DIGEST_BYTES)).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-held // TASK_BYTES))
    key = ["path", "conv_id"]  # the id splits groups of equal conversations
    ranges = materialize(paths.repartitionByRange(parts, *key).sortWithinPartitions(*key))
    # One row per partition: its first and last conversation.
    borders = ranges.mapInArrow(_edges, _EDGE).select(
        "part", "first", "last", F.lead("first").over(Window.orderBy("part")).alias("next"))
    shared = sorted(tuple(r) for r in borders.select(
        "part", _shared_turns("first", "last"), _shared_turns("last", "next")).collect())
    folder = run_dir(spark, "prefix-trie")
    ranges.mapInArrow(partial(_nodes, borders=shared), _NODE).write.parquet(folder)
    found = spark.read.schema(_NODE).parquet(folder)

    crossing = (found.filter("crosses").groupBy("owner", "depth")
                .agg(F.min("conv_id").alias("conv_id"), F.min("parent_owner").alias("parent_owner"),
                     *[F.sum(c).alias(c) for c in _SUMS]))
    parents = crossing.select(F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("depth"),
                              F.col("conv_id").alias("open_parent"))
    nodes = (found.filter("not crosses").select("conv_id", "depth", "parent_owner", "parent_conv_id", *_SUMS)
             .unionByName(crossing.drop("owner"), allowMissingColumns=True)
             .join(parents, ["parent_owner", "depth"], "left")
             .select("conv_id", "depth", F.coalesce("parent_conv_id", "open_parent").alias("parent_conv_id"), *_SUMS))
    names = crossing.select("owner", "depth", F.col("conv_id").alias("node"))
    ended = found.filter(F.size("ended") > 0).select("owner", "depth", "crosses", "conv_id", "part", "ended")
    endings = (ended.filter("not crosses").withColumn("node", F.col("conv_id"))
               .unionByName(ended.filter("crosses").join(names, ["owner", "depth"]))
               .select(F.col("node").alias("conv_id"), "depth", F.col("part").alias("piece"), "ended"))
    return PrefixTrie(nodes, endings)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the pieces of each node, which follow one another."""
    node, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for own, ended in zip(zip(batch.column("conv_id").to_pylist(), batch.column("depth").to_pylist(), strict=True),
                              batch.column("ended"), strict=True):
            text = ",".join(map(str, ended.as_py())).encode()
            if own == node:
                state.update(b"," + text)
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = own, hashlib.sha256(text)
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(("conv_id", "depth", "ends_sha256"), d, strict=True))
                                              for d in done], _DIGESTS)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*node, state.hexdigest()), _DIGESTS.types,
                                                                            strict=True)], schema=_DIGESTS)


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("ends_sha256", pa.string())])


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """The nodes with ``ends_sha256``, a digest of the comma-joined ids of conversations that end there."""
    order = ["conv_id", "depth", "piece"]
    digests = (trie.endings.repartition("conv_id", "depth").sortWithinPartitions(*order)
               .mapInArrow(_digest, "conv_id long, depth int, ends_sha256 string"))
    return (trie.nodes.join(digests, ["conv_id", "depth"], "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))))
