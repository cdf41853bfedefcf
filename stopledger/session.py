"""Session settings and the shared work folder.

Jobs that write intermediate or final tables put them under the shared folder that the
cluster names in ``spark.checkpoint.dir``, which every executor can reach, never under a
machine-local temporary folder.
"""

import uuid

from pyspark.sql import SparkSession


class MissingWorkFolderError(RuntimeError):
    """``spark.checkpoint.dir`` is not set, so there is no shared folder to write to."""


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "stopledger"):
    """A session with the settings the library assumes: UTC, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise MissingWorkFolderError("set spark.checkpoint.dir to a folder that every executor can reach")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared folder, so ``DataFrame.checkpoint`` works."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads; storage errors are raised."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder; nothing else writes there."""
    return f"{shared_folder(spark)}/stopledger/{job}/{uuid.uuid4().hex}"
