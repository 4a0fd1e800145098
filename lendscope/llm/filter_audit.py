"""How the quality filters of a corpus interact, in every order of applying them.

One pass over the texts tells which of five filters each document fails.  Spark
counts documents by part and by failed set, so whatever the corpus holds, a part
becomes a table of 2 x 2 x 2 x 2 x 2 counts.  Every question about a step of some
order is then a contraction of that tensor: along each filter's axis it selects
the documents that pass, those that fail, or all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.session import ship_package
from lendscope.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: In the order of the tensor's axes: too short, repetitive, shouting, symbols, copy of an earlier text.
FILTERS = "ABCDE"
MEASURES = ("documents", "good", "toxic")
PARTS_AT_ONCE = 64
_PICKS = np.array([[1, 0], [0, 1], [1, 1]])  # passing documents, failing ones, all
_PASS, _FAIL, _ALL = range(3)
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in _COUNTS)


def text_failures(text: Column) -> Column:
    """Filters A to D that ``text`` fails, as a number whose lowest bit is D and highest A."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    failed = [n_words < 50, n_distinct * 100 < n_words * 65, capitals * 100 > F.length(text) * 5,
              text.rlike(r"[#$%&*|]")]
    return reduce(lambda bits, test: bits * 2 + test.cast("int"), failed, F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Documents by part and failed filters: part, failed (five bits, A highest), documents, good, toxic.

    A document fails E if a row of a smaller id has the same text, compared by
    SHA-256.  A row without an id comes after all that have one; rows that share
    the smallest id all pass.  NULL text counts as empty, a NULL part as ''.
    ``labels`` (doc_id, quality, toxic) may repeat an id; one mark is enough.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("failed"))
    # Rows without an id match no label; the salt keeps them from meeting in one task.
    rows = rows.withColumn("salt", F.when(F.col("id").isNull(), F.crc32("digest")).otherwise(0))
    marks = (labels.groupBy(F.col("doc_id").cast("long").alias("id"), F.lit(0).cast("long").alias("salt"))
             .agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                  F.max((F.col("toxic") == 1).cast("long")).alias("toxic")))
    marked = rows.join(marks.hint("merge"), ["id", "salt"], "left")
    sums = [F.sum(c).alias(c) for c in MEASURES]
    by_id = (marked.groupBy("id", "salt", "digest", "part", "failed")
             .agg(F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                  F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    # Copies are counted before they meet: what a text's task gets are a few rows for each part.
    copies = (by_id.groupBy("digest", "part", "failed")
              .agg(*sums, F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", *MEASURES)).alias("first")))
    copies = copies.withColumn("leads", F.struct("first.no_id", "first.id") == F.min(
        F.struct("first.no_id", "first.id")).over(Window.partitionBy("digest")))
    split = F.explode(F.array(
        F.struct((F.col("failed") * 2).alias("failed"),
                 *[F.when(F.col("leads"), F.col(f"first.{c}")).otherwise(0).alias(c) for c in MEASURES]),
        F.struct((F.col("failed") * 2 + 1).alias("failed"),
                 *[(F.col(c) - F.when(F.col("leads"), F.col(f"first.{c}")).otherwise(0)).alias(c)
                   for c in MEASURES])))
    return (copies.select("part", split.alias("cell")).select("part", "cell.*").filter("documents > 0")
            .groupBy("part", "failed").agg(*sums))


def contract(counts: np.ndarray, filters: str = FILTERS) -> tuple[list[tuple[str, int]], np.ndarray]:
    """Steps (order, step) and their counts for tensors of shape (parts, measures, 2, 2, ...).

    The counts have shape (parts, steps, 7) in the order kept, removed,
    redundant, unique_fails, good_lost, toxic_lost, shapley.
    """
    k = len(filters)
    orders = list(permutations(range(k)))
    steps = [(order, step) for order in orders for step in range(k)]
    picks = {name: np.full((len(steps), k), _ALL) for name in ("kept", "removed", "fails")}
    picks["only"] = np.full((len(steps), k), _PASS)
    for row, (order, step) in enumerate(steps):
        picks["kept"][row, list(order[:step + 1])] = _PASS
        picks["removed"][row, list(order[:step])] = _PASS
        for name in ("removed", "fails", "only"):
            picks[name][row, order[step]] = _FAIL
    axes = "abcdefgh"[:k]
    formula = f"pm{axes}," + ",".join(f"s{a}" for a in axes) + "->psm"
    kept, removed, fails, only = (
        np.einsum(formula, counts, *[_PICKS[picks[name][:, axis]] for axis in range(k)], optimize=True)
        for name in ("kept", "removed", "fails", "only"))
    own = np.array([order[step] for order, step in steps])
    shapley = np.zeros(removed.shape[:2], np.int64)
    for axis in range(k):
        shapley[:, own == axis] = removed[:, own == axis, 0].sum(axis=1)[:, None]
    names = [("".join(filters[i] for i in order), step + 1) for order, step in steps]
    return names, np.stack([kept[..., 0], removed[..., 0], fails[..., 0] - removed[..., 0], only[..., 0],
                            removed[..., 1], removed[..., 2], shapley], axis=-1)


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, PARTS_AT_ONCE):
            rows = batch.slice(at, PARTS_AT_ONCE).to_pydict()
            counts = np.zeros((len(rows["part"]), len(MEASURES), 2 ** len(FILTERS)), np.int64)
            for part, cells in enumerate(rows["cells"]):
                for cell in cells:
                    counts[part, :, cell["failed"]] = [cell[m] for m in MEASURES]
            names, found = contract(counts.reshape(*counts.shape[:2], *[2] * len(FILTERS)))
            orders, steps = zip(*names, strict=True)
            n = len(rows["part"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(rows["part"], len(names)), pa.string()), pa.array(orders * n, pa.string()),
                 pa.array(steps * n, pa.int32()), *[pa.array(found[..., i].ravel()) for i in range(len(_COUNTS))]],
                names=["part", "filter_order", "step", *_COUNTS])


def filter_audit(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of all 120 orders, from the rows of ``failure_counts``.

    Per part, filter_order and step (from 1): kept (documents left after it),
    removed (by it), redundant (failing it, but removed before), unique_fails
    (failing no other filter), good_lost and toxic_lost (labelled ones among the
    removed) and shapley (what its filter removes, summed over all orders).
    An empty table gives no rows.
    """
    ship_package(counts.sparkSession)
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *MEASURES)).alias("cells"))
    return cells.mapInArrow(_audit, _AUDIT)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters' interaction on all documents, by source."""
    return filter_audit(failure_counts(read_table(spark, data_dir, "documents"),
                                       read_table(spark, data_dir, "labels")))
