"""Session settings the jobs rely on: where reliable checkpoints and job outputs live."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_local_roots: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write materialised tables and checkpoints below it, so that lost
    executors never lose them.  The setting is read from the session.  Only a
    local-mode session (a test or a laptop) without the setting gets a fresh
    folder of its own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _local_roots.get(id(sc))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = _local_roots.setdefault(id(sc), tempfile.mkdtemp(prefix="impactlog-"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/impactlog/{name}/{uuid.uuid4().hex}"
