"""Session settings and shared working folders.

Jobs that persist intermediate state (incremental targets, type-2 history,
stream checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by every executor, unlike a
machine-local temporary directory, so a job survives the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on: zoneless UTC timestamps,
# adaptive execution with skew-join splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session with the recommended settings; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName("edumart")
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach, "
            "for example with spark.sparkContext.setCheckpointDir(path)"
        )
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/edumart/{label}-{uuid.uuid4().hex[:12]}"


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def cluster_conf(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings for a cluster run over about ``input_bytes`` of bronze data.

    Shuffles start with one partition per ``partition_bytes`` of input, which
    adaptive execution coalesces after each stage; scan splits are the same
    size, so a task's input fits in executor memory.  A shuffle partition four
    times the target (and four times the median) counts as skewed and is split.
    Dimension sides are broadcast only when their measured size, after the
    stage that produces them, is under 64 MB.  Streaming state lives in
    RocksDB, on local disk, instead of the executor heap.
    """
    partitions = max(200, input_bytes // partition_bytes)
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE,
    }
