"""Where jobs keep files they write: the cluster's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach;
jobs cut lineage there and keep their warehouses under it. Only when it is
unset and Spark runs in local mode (tests, a laptop) is a folder of our own
created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _configured(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder; in local mode without one, create and register one."""
    configured = _configured(spark)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="salesmart-")
    sc.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    if "://" not in root and not root.startswith("file:"):
        root = os.path.abspath(root)
    return f"{root}/salesmart/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The file-system path of a local ``file:`` or bare path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
