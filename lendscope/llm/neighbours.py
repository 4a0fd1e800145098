"""Exact nearest neighbours by a block matrix join.

Queries and candidates are cut into blocks, and every pair of blocks is one
group.  Unit vectors are quantised to 8-bit integers; the product of two blocks
gives every cosine up to a bound that follows from the rounding errors.  Only
candidates that can still reach a query's best ones are computed in double
precision, and a heap per query keeps the nearest.
"""

from __future__ import annotations

import heapq
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lendscope.session import ship_package
from lendscope.sources.tables import read_table

QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 8192
TILE = 1024
_FOUND = "query_id long, vec_id long, score double"


def _quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integers from -127 to 127, their step per row, and the length of the rounding error."""
    step = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / step)
    return whole.astype(np.int8), step[:, 0], np.linalg.norm(unit - whole * step, axis=1)


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of one candidate block for every query of one query block."""
    if not len(queries) or not len(rows):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    # Of equal vectors only the k + 1 smallest ids can win; one of them may be the query itself.
    rows = rows.sort_values("id")
    rows = rows[rows.groupby(rows["vec"].map(bytes)).cumcount() <= k]
    ids, q_ids = rows["id"].to_numpy(), queries["id"].to_numpy()
    own = np.stack([np.frombuffer(v, np.float64) for v in rows["vec"]])
    asked = np.stack([np.frombuffer(v, np.float64) for v in queries["vec"]])
    size, q_size = np.linalg.norm(own, axis=1), np.linalg.norm(asked, axis=1)
    whole, step, error = _quantise(own / size[:, None])
    q_whole, q_step, q_error = _quantise(asked / q_size[:, None])
    heaps: list[list[tuple[float, int]]] = [[] for _ in q_ids]
    least = np.full(len(q_ids), -np.inf)
    for at in range(0, len(ids), TILE):
        part = slice(at, at + TILE)
        # Products of 8-bit integers are exact in single precision up to 1,040 dimensions.
        kind = np.float32 if own.shape[1] <= 1040 else np.float64
        tile = (q_whole.astype(kind) @ whole[part].T.astype(kind)) * q_step[:, None] * step[part]
        slack = q_error[:, None] + error[part] * (1 + q_error[:, None]) + 1e-6
        tile[q_ids[:, None] == ids[part]] = -np.inf
        if tile.shape[1] > k:  # the k-th best lower bound of this tile
            low = np.partition(tile - slack, -k, axis=1)[:, -k]
            bar = np.maximum(least, low)
        else:
            bar = least
        q, c = np.nonzero((tile + slack >= bar[:, None]) & (tile > -np.inf))
        for lo in range(0, len(q), 1 << 16):
            i, j = q[lo:lo + (1 << 16)], c[lo:lo + (1 << 16)] + at
            exact = np.einsum("ij,ij->i", asked[i], own[j]) / (q_size[i] * size[j])
            for a, score, vec_id in zip(i.tolist(), exact.tolist(), ids[j].tolist(), strict=True):
                entry, heap = (score, -vec_id), heaps[a]
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)
        least = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
    found = [(int(q), -v, s) for q, heap in zip(q_ids, heaps, strict=True) for s, v in heap]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each row of ``queries``.

    Columns: query_id, rank (from 1), vec_id, score.  Ties go to the smaller id
    and a query never finds its own id; with fewer candidates all are returned.
    Rows without an id, and vectors that are NULL, empty, zero or hold a NULL or
    non-finite component, take no part.  Of rows that repeat an id one is used.
    All vectors must have one length.  Other columns are ignored.
    """
    ship_package(vectors.sparkSession)

    def usable(table: DataFrame) -> DataFrame:
        value = F.col(vector_col).cast("array<double>")
        # Subtracting a number from itself gives 0 only if it is finite.
        fine = F.forall(value, lambda x: F.coalesce(x - x == 0, F.lit(False))) & F.exists(value, lambda x: x != 0)
        packed = _as_bytes(F.transform(value, lambda x: x + 0.0))
        return (table.filter(F.col(id_col).isNotNull() & fine)
                .select(F.col(id_col).cast("long").alias("id"), packed.alias("vec"))
                .groupBy("id").agg(F.min("vec").alias("vec")))

    rows, asked = usable(vectors), usable(queries)
    n_rows, n_asked = vectors.count(), queries.count()
    row_blocks, query_blocks = 1 + n_rows // CANDIDATE_BLOCK, 1 + n_asked // QUERY_BLOCK

    def block(n: int, of_all: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(of_all - 1)))

    own, other = block(row_blocks, query_blocks)
    rows = rows.select("id", "vec", own.alias("row_block"), other.alias("query_block"))
    own, other = block(query_blocks, row_blocks)
    asked = asked.select("id", "vec", own.alias("query_block"), other.alias("row_block"))
    cells = asked.groupBy("query_block", "row_block").cogroup(rows.groupBy("query_block", "row_block"))
    found = cells.applyInPandas(partial(_nearest, k=k), _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


@F.pandas_udf(BinaryType())
def _as_bytes(vectors: pd.Series) -> pd.Series:
    return vectors.map(lambda v: np.asarray(v, np.float64).tobytes())


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))
