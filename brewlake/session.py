"""Session helpers: a local session for development, and shared-folder lookup.

Jobs never create or stop sessions themselves; the caller owns the session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(app_name: str = "brewlake", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs expect.

    Adaptive execution stays on so that joins and aggregations re-plan at
    run time (partition coalescing, broadcast conversion, skew splitting).
    Times are handled in UTC.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    Iterative jobs cut their lineage there and streaming jobs keep their
    progress there. It must be storage every executor can reach, so it is
    read from ``spark.checkpoint.dir`` and never invented here.
    """
    current = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    if not current:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cluster_settings(input_bytes: int, executor_cores: int = 4, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Suggested session settings for a job reading about ``input_bytes``.

    The shuffle starts wide enough that every partition stays near
    ``target_partition_bytes`` even before compression savings, and adaptive
    execution coalesces small ones and splits skewed join partitions at run
    time. Broadcasts stay size-checked by the planner's statistics. Apply the
    result to a session builder; nothing here changes a running session.
    """
    partitions = max(executor_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.session.timeZone": "UTC",
    }
