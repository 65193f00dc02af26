"""Where jobs keep stage tables, stream progress and checkpoints.

On a cluster this is the shared folder named by the session's
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh private folder, which is then recorded in the session (the setting
itself cannot change once the session runs).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Where a local session without the setting records its private folder.
FALLBACK_CONF = "cohortmap.local.work.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate tables and checkpoints."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(FALLBACK_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for "
                "stage tables and checkpoints")
        # A local session without the setting: a private folder, recorded so
        # every job of this session uses the same one.
        path = tempfile.mkdtemp(prefix="cohortmap-")
        spark.conf.set(FALLBACK_CONF, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
