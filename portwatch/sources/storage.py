"""Where jobs keep the tables and checkpoints they make.

Work files go under the folder the session names in ``spark.checkpoint.dir``,
which on a cluster is shared storage that survives the loss of an executor.
A local session without that setting gets a fresh temporary folder; a
cluster session without it is refused, since a machine-local folder would
not be visible to the other machines.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if the session is local and has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder for this cluster"
            )
        configured = tempfile.mkdtemp(prefix="portwatch-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
