"""Session helpers shared by the jobs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All times in the platform are UTC; dates and months are cut in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``.  Jobs that cut lineage or keep
    streaming state write there.  Where it is unset, a session that runs in one process
    gets a new temporary folder; on a cluster that is an error, since executors do not
    share their local disks.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        # Set programmatically with SparkContext.setCheckpointDir.
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir and re.fullmatch(r"local(\[[^,\]]*(,\s*\d+)?\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on the cluster file system) before running this job"
        )
    return conf_dir.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared work dir for one run of ``job``."""
    return f"{shared_work_dir(spark)}/{job}/{uuid.uuid4().hex}"
