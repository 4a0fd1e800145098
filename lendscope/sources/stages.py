"""Writers for stage tables, reports and model artifacts.

A stage table is written as Parquet (or headered CSV) and read back with the
schema it was written with.  Writes overwrite: re-running a job replaces its
output instead of appending to it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendscope import schemas


def write_stage(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the read-back table."""
    writer = df.write.mode("overwrite")
    # Keep microseconds: the default timestamp format of text files stops at milliseconds.
    ts = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    if fmt == "csv":
        writer.option("header", True).option("timestampFormat", ts).csv(path)
        return (df.sparkSession.read.schema(df.schema).option("header", True)
                .option("timestampFormat", ts).csv(path))
    if fmt == "json":
        writer.option("timestampFormat", ts).json(path)
        return df.sparkSession.read.schema(df.schema).option("timestampFormat", ts).json(path)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write a (small) report as JSON lines, replacing ``path``."""
    df.coalesce(1).write.mode("overwrite").json(path)


@dataclass
class Scorecard:
    """A scorecard model: its features and the four tables that scoring reads."""
    bins: DataFrame
    centroids: DataFrame
    dynamics: DataFrame
    coefs: DataFrame
    features: list[str]

    @property
    def woe_columns(self) -> list[str]:
        return [f"woe_{f}" for f in self.features]


_PARTS = {
    "bins": schemas.SCORECARD_BINS,
    "centroids": schemas.COHORT_CENTROIDS,
    "dynamics": schemas.COHORT_DYNAMICS,
    "coefs": schemas.COHORT_COEFS,
}


def save_scorecard(card: Scorecard, path: str, extra: dict[str, DataFrame] | None = None) -> None:
    """Save the artifact tables as one model folder (one Parquet table each)."""
    for name in _PARTS:
        getattr(card, name).coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}")
    for name, df in (extra or {}).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}")
    spark = card.bins.sparkSession
    meta = {"format": "lendscope-scorecard", "version": 2, "parts": sorted(_PARTS), "features": card.features,
            "extra": sorted(extra or {})}
    spark.createDataFrame([(json.dumps(meta),)], "value string") \
         .coalesce(1).write.mode("overwrite").text(f"{path}/metadata")


def load_scorecard(spark: SparkSession, path: str) -> Scorecard:
    """Load a model folder written by ``save_scorecard``."""
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    if meta.get("format") != "lendscope-scorecard":
        raise ValueError(f"{path} does not hold a scorecard")
    parts = {name: spark.read.schema(schema).parquet(f"{path}/{name}")
             for name, schema in _PARTS.items()}
    return Scorecard(**parts, features=meta["features"])


