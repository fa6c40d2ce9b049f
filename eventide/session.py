"""Session settings and the shared folder that holds checkpoints and job output."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (all event times are UTC),
# adaptive execution for skew and partition coalescing, and the RocksDB state
# store so streaming state lives on disk rather than on the JVM heap. Sorts and
# windows hold a shuffled partition in memory at many times its compressed size,
# so partitions are joined up to 16 MB only.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a live session and return it."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "eventide") -> SparkSession:
    """A session for local runs; on a cluster use the one the platform provides."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their stream checkpoints and output tables below it so that a
    lost executor or a restarted driver finds them again. The setting belongs
    to the cluster. Where it is unset, the folder given to
    ``SparkContext.setCheckpointDir`` is used; without either, jobs that need
    a shared folder fail.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root, unique to one run of a job."""
    return f"{checkpoint_root(spark)}/eventide/{name}-{uuid.uuid4().hex}"
