"""Session helpers: the shared work folder and a local session for tests.

Jobs that store intermediate or final tables write them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by every
executor, so a stored table survives the loss of the executors that wrote it.
Each run takes a new sub-folder, so lazy results that read a stored table stay
valid after the job function returns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example a distributed file system path)"
        )
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work folder for one run of a job."""
    return f"{work_dir(spark)}/fleetlens/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app_name: str = "fleetlens", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, adaptive execution on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
