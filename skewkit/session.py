"""Where jobs keep their outputs and checkpoints.

Jobs that must write (sorted part files, result tables, streaming progress)
put their output under the shared folder the cluster names in
``spark.checkpoint.dir``. That folder must be visible to every executor and
the driver, so a lost executor's work can be redone and lineage can be cut
with ``DataFrame.checkpoint``. Only a local-mode session without that setting
gets a private folder, because there the driver and executors share one disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder of this session, set up for checkpointing."""
    sc = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getConf().get(_CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    active = sc.getCheckpointDir()
    if active:
        return active.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_CONF} to a folder shared by the driver and all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skewkit-"))
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return f"{shared_dir(spark)}/skewkit-output/{job}-{uuid.uuid4().hex}"
