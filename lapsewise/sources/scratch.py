"""Checkpointing of intermediate results so that they survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``. The setting is optional only in
local mode, which falls back to a temporary directory that is removed when the process exits.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from lapsewise.sources.files import join_path, resolve_filesystem

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_setup_lock = threading.Lock()


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared checkpoint directory, setting it up on first use."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
                or _get_local_checkpoint_dir(sc.master)
            )
    return sc.getCheckpointDir()


def _get_local_checkpoint_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="lapsewise-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the application's checkpoint directory."""
    return join_path(get_app_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving its partitions and their row order.

    The upstream shuffle files are never read again, but Spark keeps them until garbage collection happens to run.
    For large shuffles, set ``free_shuffles`` to reclaim the disk space immediately.
    """
    get_app_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if free_shuffles:
        df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


def materialize_rdd(spark: SparkSession, rdd: RDD) -> RDD:
    """Persist and eagerly checkpoint an RDD that is scanned repeatedly. It stays cached while it is referenced."""
    get_app_checkpoint_dir(spark)
    rdd.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    rdd.count()
    return rdd


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, for large results whose consumers benefit from column pruning.

    The table is written to a new directory, which is removed when the application exits.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    file_system, hadoop_path = resolve_filesystem(df.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
