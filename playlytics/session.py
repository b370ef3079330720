"""Session helpers: building a session and locating shared output folders.

Tables written by the jobs go under an output root that is read from the
session: the setting ``spark.playlytics.output.dir`` when present, otherwise the
session's warehouse directory, which on a cluster names shared storage. Lineage
is cut with ``DataFrame.checkpoint`` into ``spark.checkpoint.dir``; a folder is
chosen under the output root only when the session names none.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.playlytics.output.dir"


def build_session(master: str | None = None, app_name: str = "playlytics", **conf: str) -> SparkSession:
    """Return a session tuned for these jobs: AQE on, UI off, UTC dates."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables, taken from the session."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        root = root.rstrip("/") + "/playlytics"
    return root.rstrip("/")


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for the stored table ``name`` of the input folder ``data_dir``.

    The whole input path counts, so outputs of two input folders never mix, whatever they are called.
    """
    whole = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir.removeprefix("file:"))
    tag = f"{os.path.basename(whole) or 'data'}-{hashlib.sha256(whole.encode()).hexdigest()[:12]}"
    return f"{output_root(spark)}/{tag}/{name}"


def new_version(path: str) -> str:
    """A fresh folder below ``path``; later versions sort after earlier ones."""
    return f"{path}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a new version of a stored table and return its folder.

    Earlier versions stay, so tables already returned can still be read. A version counts once its write
    has been committed as a whole.
    """
    version = new_version(path)
    df.write.partitionBy(*(partition_by or [])).parquet(version)
    return version


def written_versions(spark: SparkSession, path: str) -> list[str]:
    """The completely written versions of a stored table, oldest first."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/version-*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest completely written version of a stored table, if there is one."""
    return max(written_versions(spark, path), default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    target = conf_dir or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
