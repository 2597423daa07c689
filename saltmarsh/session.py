"""Session helpers: shared scratch space and checkpointing.

Jobs that write intermediate or published tables need a folder every executor
can reach. That folder is the one the cluster names in ``spark.checkpoint.dir``
(or the SparkContext checkpoint directory). Only a local-mode session without
one gets a fresh temporary folder, because there the local disk *is* shared.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="saltmarsh-ckpt-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/saltmarsh/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_tasks(spark: SparkSession) -> int:
    """Number of tasks that the session gives a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Bytes up to which the session broadcasts a joined table by itself; negative for never."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used by iterative jobs so each round starts from stored data instead of a
    plan that grows with every round. A reliable checkpoint survives the loss
    of executors, unlike a local one.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
