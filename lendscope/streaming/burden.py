"""Streaming debt burden from the obligation feed.

Re-sent records are dropped by a streaming de-duplication on
``obligation_id``; instalments then accumulate per borrower-month in a
streaming aggregation without a watermark, because records may arrive ten
months after their month and must still count.  Each batch's changed totals are
merged into a table with one row per borrower-month, which the static clean
panel is joined to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendscope.functions.formatting import normalize_kind
from lendscope.sources.obligations import debt_burden
from lendscope.streaming.keyed_table import KeyedTable


def totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Instalments per borrower-month; a later total always counts more of them."""
    return KeyedTable(spark, folder, "entity_id long, month_offset int, n_obligations long, obligations_total double",
                      ["entity_id", "month_offset"], ["n_obligations"], period="month_offset", buckets=4)


def monthly_totals_query(stream: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    distinct = stream.dropDuplicates(["obligation_id"]) \
                     .withColumn("kind", normalize_kind(F.col("kind")))
    totals = distinct.groupBy("entity_id", "month_offset").agg(
        F.count(F.lit(1)).alias("n_obligations"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("obligations_total"))
    return (totals.writeStream.outputMode("update")
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda batch, _: table.merge(batch))
                  .trigger(availableNow=True).start())


def read_burden(totals: DataFrame, panel: DataFrame) -> DataFrame:
    """Debt burden of every panel month from the current totals."""
    return debt_burden(panel, totals)
