"""Token totals by source, language and tokenizer version, maintained by signed changes.

The rollup is a log of document counts with a sign: an insert adds a row, a
delete takes one away, a revision does both.  Every batch also holds what it adds
to the totals, one row per group, so reading totals costs as much as there are
groups and batches, not documents.  A batch is written aside and published under
its name in one step; committing a name again changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.tokens import cached_tokenizer, tokenizer_path
from lendscope.session import run_dir, ship_package
from lendscope.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
_ENTRY = ["doc_id", "source", "lang", "tokenizer", "tokens"]
_GROUP = ["source", "lang", "tokenizer"]
_TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
_LOG = "doc_id long, source string, lang string, tokenizer string, tokens long, sign long"


def _count(batches: Iterator[pa.RecordBatch], path: str | None, default: str) -> Iterator[pa.RecordBatch]:
    tokenizer = cached_tokenizer(tokenizer_path(path, default))
    for batch in batches:
        tokens = [len(tokenizer.encode(text.as_py())) // 4 for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tokens, pa.int64())],
                                         names=["doc_id", "source", "lang", "tokens"])


def count_tokens(docs: DataFrame, version: str = TOKENIZER, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every whole text of ``docs`` (doc_id, source, lang, text); a NULL text has none."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang",
                       F.coalesce("text", F.lit("")).alias("text"))
    counted = rows.mapInArrow(partial(_count, path=tokenizer, default=TOKENIZER),
                              "doc_id long, source string, lang string, tokens long")
    return counted.withColumn("tokenizer", F.lit(version)).select(*_ENTRY)


class TokenRollup:
    """A rollup kept in ``folder``, which every executor must see."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def _read(self, part: str, schema: str) -> DataFrame:
        if not self._files.exists(self._path(f"{self.folder}/batches")):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/batches/*/{part}")

    def log(self) -> DataFrame:
        """All committed signed rows."""
        return self._read("documents", _LOG)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Publish signed rows as ``batch``; False if that batch was committed before.

        Rows that cancel out within the batch are not written.  One writer may
        commit to a folder at a time.
        """
        target = self._path(f"{self.folder}/batches/{batch}")
        if self._files.exists(target):
            return False
        aside = f"{self.folder}/aside/{uuid.uuid4().hex}"
        (changes.groupBy(*_ENTRY).agg(F.sum("sign").alias("sign")).filter("sign != 0")
         .write.parquet(f"{aside}/documents"))
        (self.spark.read.schema(_LOG).parquet(f"{aside}/documents").groupBy(*_GROUP)
         .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
         .write.parquet(f"{aside}/totals"))
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._path(aside), target):
            raise OSError(f"batch {batch!r} could not be published below {self.folder}")
        return True

    def snapshot_changes(self, counts: DataFrame, version: str = TOKENIZER) -> DataFrame:
        """What turns the rollup's documents of one tokenizer version into ``counts``.

        Both sides are compared as bags of rows, so repeated rows and rows
        without an id are counted as often as they stand there.
        """
        before = self.log().filter(F.col("tokenizer") == version).withColumn("sign", -F.col("sign"))
        return counts.withColumn("sign", F.lit(1).cast("long")).unionByName(before)

    def totals(self) -> DataFrame:
        """documents and tokens per source, lang and tokenizer; groups without documents are left out."""
        return (self._read("totals", _TOTALS).groupBy(*_GROUP)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .filter("documents != 0"))


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents, committed as the first batch of a new rollup."""
    rollup = TokenRollup(spark, run_dir(spark, "token-rollup"))
    rollup.commit("documents", rollup.snapshot_changes(count_tokens(read_table(spark, data_dir, "documents"))))
    return rollup.totals()
