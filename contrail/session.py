"""Session settings the jobs rely on and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume. Times are compared as UTC wall clock, and the
# streaming state store must be RocksDB so per-flyer state spills to disk.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of ``RECOMMENDED_CONF`` to a live session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints that jobs write.

    The cluster names it in ``spark.checkpoint.dir``; a checkpoint directory set
    on the context is used next, then the session's warehouse directory, which
    is shared storage on any cluster that keeps tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        context = spark_context(spark)
        if context is not None:
            root = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_contrail"
    return root.rstrip("/")


def spark_context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the scratch root for one job run."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _storage(spark: SparkSession, name: str):
    """A path and the file system that it lies in."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def was_written(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark job has written ``folder`` to its end."""
    path, storage = _storage(spark, f"{folder}/_SUCCESS")
    return storage.exists(path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the same run has made under ``new_run_dir``."""
    path, storage = _storage(spark, folder)
    storage.delete(path, True)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ensure_rocksdb_state(spark: SparkSession) -> None:
    """Stateful processors keep several state variables per key, which needs RocksDB state.

    The provider is chosen when a query first starts and is then fixed by its
    checkpoint; this switches a session still on the default provider.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, "") != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's reliable checkpoint folder, set under the scratch root only if unset."""
    context = spark_context(spark)
    if context is None:
        return scratch_root(spark)
    current = context.getCheckpointDir()
    if current:
        return current
    folder = new_run_dir(spark, "checkpoints")
    context.setCheckpointDir(folder)
    return folder
