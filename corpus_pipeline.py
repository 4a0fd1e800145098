"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and is written before
the next one reads it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import exact_dedup, near_dedup, packing, passages, toxicity
from lendscope.session import run_dir
from lendscope.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents, as learnt from the labelled documents of ``data_dir``."""
    return toxicity.drop_toxic(docs, toxicity.fit_on_labels(spark, data_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of every group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate class."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that an earlier document has too."""
    cut = passages.cut_repeated_passages(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))
    return cut


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all tokens in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each is written as Parquet and read again."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
