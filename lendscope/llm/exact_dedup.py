"""Exact duplicates by sorting the corpus on its content.

Texts are compared after deleting ASCII white space.  Rows are range-partitioned
on sampled splitters and sorted on disk by Spark, which places equal texts side
by side; one scan compares each full text with its neighbour.  The sort key ends
in the identifier, so even a text that a third of all rows share is spread over
many partitions; groups that cross a partition border are put together from at
most two rows per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.session import materialize, ship_package
from lendscope.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Characters of the normalised text that lead the sort key; the digest follows.
KEY_CHARS = 32
_SCHEMA = ("id long, keep_id long, group_size long, kept boolean, text_sha256 string, "
           "keep_chars long, part int, edge boolean")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group equal neighbours of sorted rows; the first row of a group stays."""
    part = TaskContext.get().partitionId()
    last_text = None
    open_ids: list[np.ndarray] = []  # ids of the group that may go on in the next batch
    head = None  # (id, characters, digest) of that group's first row
    first = True

    def close(edge: bool) -> pa.RecordBatch:
        ids = pa.concat_arrays(open_ids)
        n = len(ids)
        return pa.RecordBatch.from_arrays([
            ids, pa.array([head[0]] * n, pa.int64()), pa.array([n] * n, pa.int64()),
            pa.array([True] + [False] * (n - 1)), pa.array([head[2]] * n, pa.string()),
            pa.array([head[1]] * n, pa.int64()), pa.array([part] * n, pa.int32()),
            pa.array([edge] * n)], names=[c.split()[0] for c in _SCHEMA.split(", ")])

    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        ids, texts, chars, digests = (batch.column(c) for c in ("id", "norm", "chars", "digest"))
        new = np.ones(n, bool)
        new[1:] = ~pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last_text is None or texts[0].as_py() != last_text
        starts = np.flatnonzero(new)
        if new[0] and open_ids:
            yield close(first)
            open_ids, first = [], False
        if not new[0]:
            open_ids.append(ids[:starts[0]] if len(starts) else ids)
        if len(starts):
            if not new[0]:
                yield close(first)
                open_ids, first = [], False
            if first and len(starts) > 1:  # the partition's first group may continue an earlier one
                open_ids, head = [ids[:starts[1]]], (ids[0].as_py(), chars[0].as_py(), digests[0].as_py())
                yield close(True)
                open_ids, first, starts = [], False, starts[1:]
            if len(starts) > 1:
                lead, size = starts[:-1], np.diff(starts)
                at = pa.array(np.repeat(lead, size))
                rows = slice(int(starts[0]), int(starts[-1]))
                total = int(size.sum())
                yield pa.RecordBatch.from_arrays([
                    ids[rows], ids.take(at), pa.array(np.repeat(size, size)), pa.array(new[rows]),
                    digests[rows], chars.take(at), pa.array(np.full(total, part, np.int32)),
                    pa.array(np.zeros(total, bool))],
                    names=[c.split()[0] for c in _SCHEMA.split(", ")])
            k = int(starts[-1])
            open_ids, head = [ids[k:]], (ids[k].as_py(), chars[k].as_py(), digests[k].as_py())
        last_text = texts[n - 1].as_py()
    if open_ids:
        yield close(True)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Columns: ``id_col``, keep_id, group_size, kept, text_sha256 (digest of the
    normalised text).  Of equal texts the longest original stays, then the
    smallest id; a NULL id comes last.  A NULL text counts as empty, so all
    empty and blank texts form one group.  Repeated rows form a group of which
    one row is kept.  An empty table gives no rows; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    norm = F.translate(text, WHITE_SPACE, "")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), norm.alias("norm"),
                       F.length(text).cast("long").alias("chars"))
    rows = rows.withColumn("digest", F.sha2("norm", 256))
    key = [F.substring("norm", 1, KEY_CHARS), F.col("digest"), F.col("chars").desc(),
           F.col("id").asc_nulls_last()]
    found = materialize(rows.repartitionByRange(*key).sortWithinPartitions(*key)
                        .mapInArrow(_scan, _SCHEMA))
    # Groups at a partition's border: at most two heads per partition.
    best = F.min(F.struct(-F.col("keep_chars"), F.col("keep_id").isNull(), "keep_id", "part"))
    edges = (found.filter("edge and kept").groupBy("text_sha256")
             .agg(best.alias("best"), F.sum("group_size").alias("size"), F.count("*").alias("n"))
             .filter("n > 1")
             .select(F.col("text_sha256").alias("digest"), F.col("best.keep_id").alias("best_id"),
                     F.col("best.part").alias("best_part"), "size"))
    crosses = F.col("digest").isNotNull()
    return (found.join(F.broadcast(edges), F.col("edge") & (F.col("text_sha256") == F.col("digest")), "left")
            .select(F.col("id").alias(id_col),
                    F.when(crosses, F.col("best_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("size", "group_size").alias("group_size"),
                    (F.col("kept") & (~crosses | (F.col("part") == F.col("best_part")))).alias("kept"),
                    "text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row keeps; all columns stay.

    Rows are matched by their id and their text's digest.  Should several rows
    repeat an id and a text, the longest original among them stays.
    """
    found = exact_duplicates(docs, id_col, text_col)
    kept = found.filter("kept").select(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_digest"))
    digest = F.sha2(F.translate(F.coalesce(docs[text_col], F.lit("")), WHITE_SPACE, ""), 256)
    out = docs.join(kept, docs[id_col].cast("long").eqNullSafe(kept["_id"]) & (digest == kept["_digest"]),
                    "left_semi")
    if found.groupBy(id_col, "text_sha256").count().filter("count > 1").isEmpty():
        return out
    order = Window.partitionBy(id_col, digest).orderBy(F.length(text_col).desc_nulls_last())
    number = max(docs.columns, key=len) + "_n"  # a name that no column has
    return out.withColumn(number, F.row_number().over(order)).filter(F.col(number) == 1).drop(number)
