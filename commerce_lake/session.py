"""Session-level settings the library reads: where shared working data lives."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_ROOT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by `spark.checkpoint.dir`.

    Every executor and the driver can reach it, so lake zones, streaming
    checkpoints and cut lineage written there survive the loss of any one
    machine. On a cluster the setting is required. Only a session running in
    local mode, where driver and executors share one machine, gets a scratch
    folder of its own when the setting is missing.
    """
    sc = spark.sparkContext
    root = spark.conf.get(WORK_ROOT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{WORK_ROOT_CONF} is not set: name a shared folder (HDFS, object store) for working data")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="commerce-lake-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A folder for one job's lake zones under the shared working folder.

    With `fresh`, the folder is new for this call, which keeps two calls of a
    demonstration job from sharing state.
    """
    base = f"{work_root(spark)}/commerce_lake/{job}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and read back from the shared working folder, which cuts its lineage.

    Asking for the working folder first gives local sessions their scratch
    folder when none is configured.
    """
    work_root(df.sparkSession)
    return df.checkpoint()
