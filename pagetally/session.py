"""Where jobs put the files they write for themselves.

Jobs that must materialise something (a results table, a layout by project,
stream state) write below the shared folder the cluster names in
``spark.checkpoint.dir``. Every run takes a fresh sub-folder, so concurrent
runs never touch each other's files and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The session's checkpoint directory is used when the setting was applied at
    start-up, so ``DataFrame.checkpoint()`` and written tables land side by side.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path below the shared root, named for its purpose."""
    return f"{shared_root(spark)}/pagetally-{purpose}-{uuid.uuid4().hex}"
