"""Session and shared-storage helpers.

Jobs write their stage tables, models and reports below one shared folder.
On a cluster that folder is the one named by ``spark.checkpoint.dir`` (it has
to be visible to every executor, so it can also cut lineage with
``DataFrame.checkpoint``).  Only when the session names none, as in a local
test run, do we create a folder of our own and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "lendscope",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or a directory already registered on the
    context).  When neither is set, a fresh folder is created and registered
    as the checkpoint directory, which is only appropriate for a single
    machine.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="lendscope-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run Python on executors (grouped pandas functions) reference
    this package's functions.  The package is zipped into the shared folder
    (or a driver-side folder when that is not a local path) and registered
    with ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import os
    import zipfile
    from pathlib import Path

    import lendscope

    root = Path(lendscope.__file__).resolve().parent
    base = shared_dir(spark)
    folder = base if "://" not in base or base.startswith("file:") else tempfile.mkdtemp()
    folder = folder.replace("file://", "").replace("file:", "")
    target = Path(folder) / "_packages" / app
    target.mkdir(parents=True, exist_ok=True)
    archive = target / "lendscope.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(root.rglob("*")):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, os.path.join("lendscope", path.relative_to(root).as_posix()))
    sc.addPyFile(str(archive))
    _SHIPPED.add(app)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and return the checkpointed copy.

    Used where a job runs several actions over one intermediate table: the
    table is computed once, survives executor loss, and its lineage is cut.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
