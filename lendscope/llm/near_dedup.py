"""Near-duplicate documents by DartMinHash signatures.

A document is the set of its five-word shingles.  Hashed darts fall into the
region that each weighted element spans; the earliest dart of each coordinate
forms the signature, and two signatures agree in a coordinate with the
probability of the sets' weighted Jaccard similarity.  Bands of coordinates
propose pairs, exact similarity decides them, and linked documents form classes.

Documents with the same shingle set are merged first, so copies cost one row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.similar_sets import similar_classes
from lendscope.llm.words import Words, mix, word_slices
from lendscope.session import materialize, run_dir, ship_package
from lendscope.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 6  # a pair at similarity 0.8 shares a band with probability 0.9993
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SETS = "id long, set_key binary, shingles binary, bands array<long>"


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(document, shingle) of every distinct shingle, in that order.

    A document of fewer than ``size`` words has one shingle of all its words.
    """
    n = len(words.hash)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    at, stop = np.arange(n), words.first[words.doc + 1]
    total = np.zeros(n, np.uint64)
    for k in range(size):
        there = at + k < stop
        nxt = words.hash[np.minimum(at + k, n - 1)] * np.uint64(2 * k + 3)
        total += np.where(there, mix(nxt), np.uint64(0))
    whole = (at + size <= stop) | (at == words.first[words.doc])
    key = np.unique((words.doc[whole].astype(np.uint64) << np.uint64(32))
                    | (mix(total[whole]) >> np.uint64(32)))
    return (key >> np.uint64(32)).astype(np.int64), key.astype(np.uint32)


def dart_signatures(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, n_docs: int,
                    size: int) -> np.ndarray:
    """Signatures (n_docs x size) of weighted sets given as (doc, element, weight > 0) rows.

    The weight axis is cut at 1, 2, 4, ...; in each cut an element's darts
    arrive in rank order as a Poisson process whose rate is the cut's width, all
    drawn from hashes of the element.  A dart counts if it lies below the weight.
    Documents without elements get zeros.
    """
    out = np.full(n_docs * size, np.iinfo(np.uint64).max)
    mass = np.bincount(doc, weight, n_docs)
    with np.errstate(divide="ignore"):
        limit = size * (math.log(size) + 3) / mass
    todo = mass > 0
    while todo.any():
        rows = todo[doc]
        low, width = 0.0, 1.0
        own_doc, own_element, own_weight = doc[rows], element[rows].astype(np.uint64), weight[rows]
        while len(own_doc):
            key = mix(own_element ^ mix(np.full(1, int(low), np.uint64)))
            d, w, rank, number = own_doc, own_weight, np.zeros(len(key)), np.uint64(0)
            while len(key):
                number += np.uint64(1)
                draw = mix(key + number * np.full(1, _GOLDEN))
                rank = rank - np.log1p(-(draw >> np.uint64(11)).astype(float) * 2.0 ** -53) / width
                near = rank < limit[d]
                key, d, w, rank, draw = key[near], d[near], w[near], rank[near], draw[near]
                more = mix(draw)
                hit = low + width * ((more >> np.uint64(40)).astype(float) * 2.0 ** -24) < w
                cell = d * size + ((more & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
                dart = ((rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32))
                        | (mix(more) >> np.uint64(32)))
                np.minimum.at(out, cell[hit], dart[hit])
            low, width = low + width, low + width
            own = own_weight > low
            own_doc, own_element, own_weight = own_doc[own], own_element[own], own_weight[own]
        todo &= (out.reshape(n_docs, size) == np.iinfo(np.uint64).max).any(axis=1)
        limit = np.where(todo, limit * 2, limit)
    signature = (out & np.uint64(0xFFFFFFFF)).reshape(n_docs, size)
    signature[mass == 0] = 0
    return signature


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per document and band."""
    parts = signature.reshape(len(signature), bands, rows)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(rows):
        key = mix(key * _GOLDEN + parts[:, :, k])
    return key.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end, words in word_slices(batch.column("text")):
            doc, shingle = shingle_sets(words)
            n = end - begin
            keys = band_keys(dart_signatures(doc, shingle, np.ones(len(doc)), n, bands * rows),
                             bands, rows)
            cut = np.searchsorted(doc, np.arange(n + 1))
            sets = [shingle[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)]
            some = np.flatnonzero(np.diff(cut))
            yield pa.RecordBatch.from_arrays([
                batch.column("id")[begin:end].take(pa.array(some)),
                pa.array([blake2b(sets[i], digest_size=16).digest() for i in some], pa.binary()),
                pa.array([sets[i] for i in some], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * bands),
                                         pa.array(keys[some].ravel())),
            ], names=["id", "set_key", "shingles", "bands"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY, bands: int = BANDS,
                    band_rows: int = BAND_ROWS) -> DataFrame:
    """The near-duplicate class of every document.

    Columns: ``id_col``, class_id (smallest id of the class), class_size (ids in
    it), kept (true for that smallest id).  Two documents are linked when the
    Jaccard similarity of their lower-case five-word shingles reaches
    ``similarity``; a class holds everything linked directly or in steps.

    A text that is NULL or has no words is in a class of its own.  Rows that
    repeat an id count once.  Rows without an id form no links and each come
    back with a NULL class, size 1 and kept.  An empty table gives no rows;
    other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    folder = run_dir(spark, "near-duplicates")
    (rows.filter("id is not null")
     .mapInArrow(partial(_sketch, bands=bands, rows=band_rows), _SETS)
     .write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")

    same = materialize(sets.select("id", "set_key").join(
        sets.groupBy("set_key").agg(F.min("id").alias("rep")), "set_key").select("id", "rep"))
    reps = same.select(F.col("rep").alias("id")).distinct()
    buckets = sets.select("id", "bands").join(reps, "id", "left_semi").distinct() \
        .select("id", F.explode("bands").alias("bucket"))
    labels = similar_classes(buckets, sets.select("id", F.col("shingles").alias("members")), similarity)

    classes = same.join(labels.withColumnRenamed("id", "rep"), "rep", "left") \
        .select("id", F.coalesce("label", "rep").alias("class_id"))
    classes = materialize(classes.groupBy("id").agg(F.min("class_id").alias("class_id")))
    sizes = classes.groupBy("class_id").agg(F.count("*").alias("class_size"))
    classes = classes.join(sizes, "class_id")
    return (rows.select("id").filter("id is not null").distinct().join(classes, "id", "left")
            .unionByName(rows.select("id").filter("id is null"), allowMissingColumns=True)
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
                    (F.col("class_id").isNull() | (F.col("class_id") == F.col("id"))).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document, the smallest id, of each near-duplicate class; all columns stay.

    Where rows share an id but not their text, each text is judged as a document
    of its own, so none is lost.  Repeated rows stay or go together, and rows
    without an id stay.
    """
    number, digest = (max(docs.columns, key=len) + end for end in ("_id", "_text"))  # names that no column has
    rows = docs.withColumn(number, F.col(id_col).cast("long"))
    text = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    shared = materialize(rows.groupBy(F.col(number).alias("_shared"))
                         .agg(F.min(text).alias("_first"), F.max(text).alias("_last")).filter("_shared is not null and _first < _last").drop("_last"))
    if not shared.isEmpty():
        # All texts but one of a shared id get ids of their own, from 2**62 on, so that given ids stay first.
        rows = rows.withColumn(digest, text).join(shared, F.col(number) == F.col("_shared"), "left").withColumn(
            number, F.when(F.col(digest) > F.col("_first"), F.shiftrightunsigned(F.xxhash64(number, digest), 2).bitwiseOR(F.lit(1 << 62)))
            .otherwise(F.col(number))).select(*docs.columns, number)
    gone = near_duplicates(rows, number, text_col).filter("not kept").select(F.col(number).alias("_gone"))
    return rows.join(gone, F.col(number) == F.col("_gone"), "left_anti").drop(number)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
