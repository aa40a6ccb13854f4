"""Session settings and the shared work folder.

Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by every executor, so written
tables and checkpoints survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "orrery",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset; the launcher decides it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: a machine-local folder would not
    survive the loss of an executor.  A single-machine (``local``) session
    without the setting gets a fresh private folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for "
                "checkpoints and written tables")
        root = tempfile.mkdtemp(prefix="orrery-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/orrery/{job}/{uuid.uuid4().hex}"


def keep_for_reuse(df: DataFrame) -> DataFrame:
    """Keep a table that several jobs will reread.

    On a cluster it is written to the shared checkpoint folder (reliable
    ``checkpoint``), so losing an executor costs no recomputation of its
    lineage; a single-machine session keeps it in memory and local disk.
    """
    spark = df.sparkSession
    if spark.sparkContext.master.startswith("local"):
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    checkpoint_root(spark)
    return df.checkpoint(eager=True)
