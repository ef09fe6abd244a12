"""Session helpers: one place for the settings every job relies on."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings the jobs depend on for right answers (UTC calendar arithmetic) and
# for plans that hold at scale (adaptive execution, skew splitting).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Rankings of up to 10,000 rows per group forward no more than these from each task.
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    # Texts may be long, so what is handed to Python at once is bounded in bytes and not only in rows: these buffers lie
    # outside the executors' heap, once in the JVM and once in each Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # State of streams grows with the history, so it lies on disk and not in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "commitlens",
                  extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests; on a cluster, pass your own session instead."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the session settings the jobs need; safe to call on a shared session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def require_checkpoint_root(spark: SparkSession) -> str:
    """Checkpoint root for jobs that must cut lineage or keep stream state."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; streams and iterative jobs need a "
                           "shared checkpoint folder")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint root for tables a job writes for itself."""
    return os.path.join(require_checkpoint_root(spark), *parts)


def scale_settings(input_bytes: int, total_cores: int, shuffle_fraction: float = 0.1,
                   target_partition_bytes: int = 256 << 20) -> dict:
    """Settings for a cluster run over ``input_bytes`` of Parquet on ``total_cores`` cores.

    Shuffles carry projected, partially aggregated rows, not the input:
    ``shuffle_fraction`` estimates the share that crosses the network (keys and
    flags of commits, per-commit file statistics). Shuffle partitions start at
    that volume over the target size, and at least three waves of tasks, so
    map-by-reduce block counts stay manageable; adaptive execution then
    coalesces small partitions and splits skewed ones.
    """
    shuffle_bytes = int(input_bytes * shuffle_fraction)
    partitions = max(3 * total_cores, -(-shuffle_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }
