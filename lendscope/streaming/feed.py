"""Structured Streaming ingestion of the borrower feed.

The feed arrives as files.  A streaming aggregation keyed by borrower-month
keeps, in the state store, the best version seen so far (latest load, then
the tie rule of the batch panel).  No watermark is set: rows can arrive a year
late and must still count, so the state is the panel itself.

Each micro-batch's changed keys are written by ``foreachBatch`` into a log
folder named after the batch id, replacing that folder if the batch is
replayed after a failure; the published table is the greatest version per key
across the log.  Together with the checkpoint this gives exactly-once results
under restarts and any split into micro-batches.

The borrower snapshot is a keyed table that each batch is merged into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendscope import schemas
from lendscope.operators import binning, cohorts
from lendscope.sources.panel import KEY, VERSION_ORDER, invalid_reason, latest_version, nan_to_null
from lendscope.streaming.keyed_table import KeyedTable

SNAPSHOT_ORDER = ["month_offset", *VERSION_ORDER]


def read_feed(spark: SparkSession, path: str, schema=schemas.BORROWER_MONTHS,
              glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``path``."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _best_version(stream: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    rest = [c for c in stream.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = stream.groupBy(*key).agg(F.max(packed).alias("_v"))
    return agg.select(*key, *[F.col(f"_v.{c}").alias(c) for c in order + rest])


def log_writer(log_dir: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")
    return write


def quarantine_query(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Invalid feed rows, with their reason, appended to a file sink."""
    bad = stream.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())
    return (bad.writeStream.format("parquet").option("path", out_dir)
               .option("checkpointLocation", checkpoint).outputMode("append")
               .trigger(availableNow=True).start())


def clean_panel_query(stream: DataFrame, log_dir: str, checkpoint: str,
                      transform=None) -> StreamingQuery:
    """Best version per borrower-month; changed keys go to the batch log."""
    valid = nan_to_null(stream.where(invalid_reason().isNull()).select(*schemas.PANEL_COLUMNS))
    best = _best_version(valid, KEY, VERSION_ORDER)
    return (best.writeStream.outputMode("update")
                .option("checkpointLocation", checkpoint)
                .foreachBatch(log_writer(log_dir, transform))
                .trigger(availableNow=True).start())


def snapshot_table(spark: SparkSession, folder: str) -> KeyedTable:
    """The latest clean month of every borrower: latest month, then latest load and the tie rule."""
    return KeyedTable(spark, folder, schemas.BORROWER_MONTHS, ["entity_id"], SNAPSHOT_ORDER)


def merge_query(stream: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Merge every batch's valid feed rows into ``table``; the stream itself keeps no state."""
    valid = nan_to_null(stream.where(invalid_reason().isNull()).select(*schemas.PANEL_COLUMNS))
    return (valid.writeStream.option("checkpointLocation", checkpoint)
                 .foreachBatch(lambda batch, _: table.merge(batch))
                 .trigger(availableNow=True).start())


def read_log(spark: SparkSession, log_dir: str, key: list[str], order: list[str],
             columns: list[str]) -> DataFrame:
    """The published table: the greatest version per key across all batches."""
    log = spark.read.parquet(log_dir).drop("batch_id")
    return latest_version(log.select(*columns), key, order).select(*columns)


def read_clean_panel(spark: SparkSession, log_dir: str) -> DataFrame:
    return read_log(spark, log_dir, KEY, VERSION_ORDER, schemas.PANEL_COLUMNS)


def woe_cohort_transform(bins: dict[str, list[binning.Bin]], centres: dict[int, list[float]],
                         features: list[str]):
    """Batch function adding the stored-scorecard WoE columns and cohort."""
    woe_cols = [f"woe_{f}" for f in features]

    def apply(batch: DataFrame) -> DataFrame:
        encoded = batch.select(*schemas.PANEL_COLUMNS,
                               *[binning.woe_value(F.col(f), bins[f]).alias(f"woe_{f}")
                                 for f in features])
        return cohorts.assign_cohort(encoded, centres, woe_cols)
    return apply


def run(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to drain their input."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")
