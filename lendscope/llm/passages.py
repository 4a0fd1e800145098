"""Repeated passages by exact comparison of all stretches of ``min_words`` words.

Every stretch of that length is assigned to a minimiser, the word k-gram with the
smallest hash near its beginning, so equal stretches have equal minimisers.  The
neighbouring stretches of one minimiser form a block.  Only blocks whose
minimiser occurs again can repeat anything.  Of equal blocks all but the earliest
are marked whole.  The earliest ones, where their minimiser has other blocks too,
are taken apart, and each of their stretches is marked if it stands earlier in
the corpus.  Marks that touch are joined, so passages of any length are covered
whole, whatever other documents share with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lendscope.llm.words import Words, mix, word_slices
from lendscope.session import run_dir, ship_package
from lendscope.sources.tables import read_table

MIN_WORDS = 50
SEED_WORDS, WINDOW = 10, 32  # a minimiser is chosen from the first 41 words of a stretch
_BLOCK = "doc long, seed long, block long, begin int, n int"
_STRETCH = "stretch long, doc long, begin int"
_BASE = 0x9E3779B97F4A7C15


def _hashes(words: Words, begin: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Hashes of the ``length`` words from each position on."""
    n = len(words.hash)
    power = np.cumprod(np.full(n, _BASE, np.uint64))
    back = np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hash * power)])
    return mix((total[begin + length] - total[begin]) * back[begin]).view(np.int64)


def blocks(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first word, stretches, minimiser hash, hash of all its words) of every block, in text order."""
    n, k = len(words.hash), SEED_WORDS
    if n < min_words:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    gram = np.zeros(n - k + 1, np.uint64)
    for i in range(k):
        gram = gram * np.uint64(_BASE) + words.hash[i:n - k + 1 + i]
    gram = mix(gram)
    begin = np.flatnonzero(words.doc[:n - min_words + 1] == words.doc[min_words - 1:])
    views = np.lib.stride_tricks.sliding_window_view(gram, WINDOW)
    seed = begin + views.argmin(axis=1)[begin]
    head = np.flatnonzero(np.diff(seed, prepend=-1))
    count = np.diff(head, append=len(seed))
    begin = begin[head]
    return begin, count, gram[seed[head]].view(np.int64), _hashes(words, begin, count + min_words - 1)


def _find_blocks(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, words in word_slices(batch.column("text")):
            begin, count, seed, block = blocks(words, min_words)
            own = words.doc[begin]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id")[first:end].take(pa.array(own)), pa.array(seed), pa.array(block),
                 pa.array((begin - words.first[own]).astype(np.int32)), pa.array(count.astype(np.int32))],
                names=["doc", "seed", "block", "begin", "n"])


def _stretches(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Every stretch of the chosen blocks of each text."""
    for batch in batches:
        chosen = batch.column("chosen")
        for first, end, words in word_slices(batch.column("text")):
            part = chosen[first:end]
            picks = part.flatten()
            count = picks.field("n").to_numpy()
            own = np.repeat(np.repeat(np.arange(end - first), part.value_lengths().to_numpy()), count)
            begin = np.repeat(picks.field("begin").to_numpy() - np.cumsum(count) + count, count) + np.arange(len(own))
            whole = words.first[own] + begin + min_words <= words.first[own + 1]  # rows may share an id
            own, begin = own[whole], begin[whole]
            yield pa.RecordBatch.from_arrays(
                [pa.array(_hashes(words, words.first[own] + begin, min_words)),
                 batch.column("id")[first:end].take(pa.array(own)), pa.array(begin.astype(np.int32))],
                names=["stretch", "doc", "begin"])


def _with_first(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` whose key occurs again, with ``first``, the earliest place (doc, begin) of that key."""
    firsts = rows.groupBy(key).agg(F.min(F.struct("doc", "begin")).alias("first"), F.count("*").alias("rows"))
    return rows.join(firsts.filter("rows > 1").drop("rows"), key)


def _beyond_first(begin: Column, first_stop: Column) -> Column:
    """Where a later copy begins to repeat: in the same document, not before the earliest copy ends."""
    return F.when(F.col("first.doc") == F.col("doc"), F.greatest(begin, first_stop)).otherwise(begin)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``min_words`` words or more that stand earlier in the corpus too.

    Columns: ``id_col``, begin_word and end_word (the passage in the document's
    words, end excluded), n_words, first_id (the earliest document it was
    matched with).  One row per maximal passage.  Documents are ordered by id and
    the earliest occurrence is never listed, so cutting all listed passages
    keeps one copy of everything, also of a text that repeats itself.  Words compare exactly; white space and ASCII
    punctuation between them do not count.

    NULL and short texts have no rows, nor have documents without an id.  Rows
    that repeat an id are compared like other documents but not with each other.
    ``min_words`` may not be below 41.  Other columns are ignored.
    """
    if min_words < SEED_WORDS + WINDOW - 1:
        raise ValueError(f"min_words must be at least {SEED_WORDS + WINDOW - 1}")
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "repeated-passages")
    texts = docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()) \
        .select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts.mapInArrow(partial(_find_blocks, min_words=min_words), _BLOCK).write.parquet(f"{folder}/blocks")
    found = spark.read.schema(_BLOCK).parquet(f"{folder}/blocks")
    common = (found.groupBy("seed")
              .agg(F.count("*").alias("rows"), (F.min("block") < F.max("block")).alias("mixed"))
              .filter("rows > 1").select("seed", "mixed"))
    found.join(common, "seed").drop("seed").write.parquet(f"{folder}/common")
    shared = spark.read.parquet(f"{folder}/common")
    later = F.struct("doc", "begin") > F.col("first")
    words = F.col("n") + min_words - 1
    copies = _with_first(shared, "block").filter(later).select(
        "doc", _beyond_first(F.col("begin"), F.col("first.begin") + words).alias("begin"),
        (F.col("begin") + words).alias("stop"), F.col("first.doc").alias("source"))
    chosen = (shared.filter("mixed").groupBy("block").agg(F.min(F.struct("doc", "begin", "n")).alias("first"))
              .groupBy("first.doc").agg(F.collect_set(F.struct("first.begin", "first.n")).alias("chosen")))
    (texts.join(chosen, F.col("id") == F.col("doc")).select("id", "text", "chosen")
     .mapInArrow(partial(_stretches, min_words=min_words), _STRETCH).write.parquet(f"{folder}/stretches"))
    again = _with_first(spark.read.schema(_STRETCH).parquet(f"{folder}/stretches"), "stretch").filter(later).select(
        "doc", _beyond_first(F.col("begin"), F.col("first.begin") + min_words).alias("begin"), (F.col("begin") + min_words).alias("stop"), F.col("first.doc").alias("source"))
    before = Window.partitionBy("doc").orderBy("begin", "stop")
    joined = (copies.unionByName(again)
              .withColumn("reach", F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("island", F.sum((F.coalesce("reach", F.lit(-1)) < F.col("begin")).cast("int"))
                          .over(before.rowsBetween(Window.unboundedPreceding, 0))))
    return (joined.groupBy("doc", "island")
            .agg(F.min("begin").alias("begin_word"), F.max("stop").alias("end_word"),
                 F.min("source").alias("first_id"))
            .select(F.col("doc").alias(id_col), "begin_word", "end_word",
                    (F.col("end_word") - F.col("begin_word")).alias("n_words"), "first_id"))


@F.pandas_udf(StringType())
def _cut(text: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for value, cuts in zip(text, spans, strict=True):
        if cuts is None or value is None:
            out.append(value)
            continue
        data = value.encode()
        _, _, words = next(word_slices(pa.array([value])))
        kept, at = [], 0
        for span in sorted(cuts, key=lambda s: s["begin_word"]):
            stop = span["end_word"]
            kept.append(data[at:words.start[span["begin_word"]]])
            at = words.start[stop] if stop < len(words.start) else len(data)
        out.append(b"".join([*kept, data[at:]]).decode())
    return pd.Series(out, dtype=object)


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated passage cut from all but its earliest document.

    All rows and columns stay; texts without a repeated passage are unchanged,
    and so are rows that share their id with another row.
    """
    shared = docs.groupBy(id_col).count().filter("count > 1")
    spans = repeated_passages(docs, id_col, text_col).join(shared, id_col, "left_anti") \
        .groupBy(F.col(id_col).alias("_id")) \
        .agg(F.collect_list(F.struct("begin_word", "end_word")).alias("_spans"))
    cut = _cut(docs[text_col], spans["_spans"]).alias(text_col)
    return docs.join(spans, docs[id_col] == spans["_id"], "left") \
        .select(*[cut if c == text_col else docs[c] for c in docs.columns])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
