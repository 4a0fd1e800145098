"""Reading the input tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Known tables are read with their explicit schema; a
missing file or a missing role column raises a clear error before any job
starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from lendscope import schemas


class MissingInputError(FileNotFoundError):
    """An input table or one of its role columns is absent."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its explicit schema."""
    path = table_path(data_dir, name)
    try:
        stored = spark.read.parquet(path).schema
    except AnalysisException as exc:
        raise MissingInputError(f"input table {name!r} not found at {path}") from exc
    schema = schemas.TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    present = set(stored.fieldNames())
    missing = [c for c in schemas.ROLE_COLUMNS.get(name, []) if c not in present]
    if missing:
        raise MissingInputError(f"table {name!r} at {path} lacks role columns {missing}")
    return spark.read.schema(schema).parquet(path)


def read_feed(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a feed file or folder at ``path`` as table ``name`` with its explicit schema.

    ``fmt`` is ``parquet`` or ``csv`` (headered).  A missing path or a missing
    role column raises ``MissingInputError``.
    """
    schema = schemas.TABLE_SCHEMAS[name]
    try:
        if fmt == "csv":
            header = spark.read.option("header", True).csv(path).columns
        else:
            header = spark.read.parquet(path).schema.fieldNames()
    except AnalysisException as exc:
        raise MissingInputError(f"input {name!r} not found at {path}") from exc
    missing = [c for c in schemas.ROLE_COLUMNS.get(name, []) if c not in header]
    if missing:
        raise MissingInputError(f"{name!r} at {path} lacks role columns {missing}")
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).csv(path)
    return spark.read.schema(schema).parquet(path)
