"""A table with one row per key, kept current by merging batches into it.

Rows are dealt to buckets by their key.  A batch rewrites only the buckets that
it touches, into a new folder; a version file that lists every bucket's folder
then publishes the batch in one step.  A run that fails before that leaves the
last version as it was.

Of rows with the same key the greatest by ``order`` stays, so merging a batch
again, or batches in another order, gives the same table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendscope.sources.panel import latest_version


class KeyedTable:
    """The table kept in ``folder``, which every executor must see; one writer at a time.

    ``period`` names a key column, such as the month, whose values get buckets of
    their own, so that a batch leaves the periods that it has no rows for alone.
    Choose ``buckets`` so that one bucket suits one task; a table keeps the number
    that it was begun with.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str | StructType, key: list[str], order: list[str],
                 period: str | None = None, buckets: int = 16):
        self.folder, self.schema, self.key, self.order = folder.rstrip("/"), schema, key, order
        self.period, self.buckets = period, buckets
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self._written: set[str] = set()  # bucket folders of this object
        self._replaced: set[str] = set()  # those of them that the last merge replaced

    def _latest(self) -> tuple[int, dict]:
        """Number and content of the last published version; 0 if there is none."""
        versions = self._path(f"{self.folder}/versions")
        names = [f.getPath().getName() for f in self._files.listStatus(versions)] if self._files.exists(versions) else []
        number = max((int(name) for name in names if name.isdigit()), default=0)
        if not number:
            return 0, {"buckets": self.buckets, "folders": {}}
        stream = self._files.open(self._path(f"{self.folder}/versions/{number}"))
        try:
            return number, json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _publish(self, number: int, version: dict) -> None:
        aside = self._path(f"{self.folder}/aside/{uuid.uuid4().hex}")
        stream = self._files.create(aside)
        stream.write(bytearray(json.dumps(version).encode()))
        stream.close()
        target = self._path(f"{self.folder}/versions/{number}")
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(aside, target):
            raise OSError(f"version {number} of {self.folder} could not be published")

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.folder}/data/{f}" for f in folders])

    def read(self, spark: SparkSession) -> DataFrame:
        """The last published version; its files stay until the second merge after it."""
        return self._rows(spark, list(self._latest()[1]["folders"].values()))

    def merge(self, batch: DataFrame) -> None:
        """Insert the rows of new keys and replace rows that ``batch`` has greater ones for."""
        number, version = self._latest()
        part = F.pmod(F.xxhash64(*self.key), F.lit(version["buckets"])).cast("string")
        bucket = (F.concat_ws("_", F.col(self.period).cast("string"), part) if self.period else part).alias("_bucket")
        columns = [f.name for f in self._rows(batch.sparkSession, []).schema]
        changes = latest_version(batch.select(*columns), self.key, self.order).persist()
        try:
            touched = [r[0] for r in changes.select(bucket).distinct().collect()]
            if not touched:
                return
            before = [version["folders"][b] for b in touched if b in version["folders"]]
            rows = self._rows(batch.sparkSession, before).unionByName(changes)
            merged = latest_version(rows.select("*", bucket).repartition("_bucket"), ["_bucket", *self.key], self.order)
            name = uuid.uuid4().hex
            merged.write.partitionBy("_bucket").parquet(f"{self.folder}/data/{name}")
        finally:
            changes.unpersist()
        new = {b: f"{name}/_bucket={b}" for b in touched}
        self._publish(number + 1, {**version, "folders": version["folders"] | new})
        for folder in self._replaced:
            self._files.delete(self._path(f"{self.folder}/data/{folder}"), True)
        self._replaced = self._written & set(before)
        self._written = (self._written - self._replaced) | set(new.values())
