"""Session settings the jobs rely on, and the shared folder for streaming state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Event times are UTC instants; windows, dates and text output follow the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Streaming checkpoints and intermediate tables go below it, so they survive
    the loss of any executor. On a cluster it must be set by whoever owns the
    session; a local-mode session without one (a single machine, as in tests)
    gets a fresh scratch folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a folder shared by the cluster")
        import tempfile

        path = tempfile.mkdtemp(prefix="plantmetrics-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def allow_checkpoints(spark: SparkSession) -> None:
    """Lets ``DataFrame.checkpoint`` write below the shared folder if no folder is set for it yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a named job."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def scale_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for a run over ``input_bytes`` of landed telemetry on ``cores`` cores.

    Shuffle partitions start at one per ``target_partition_bytes`` of input (at
    least two waves of tasks), and adaptive execution coalesces small ones and
    splits skewed ones at run time, so a machine that sends a third of the
    readings does not make one task a third of the job. Input splits stay at
    128 MiB so the JSON parse spreads over all cores.
    """
    partitions = max(2 * cores, -(-int(input_bytes) // int(target_partition_bytes)))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> list[str]:
    """Applies the settings a running session accepts; returns the static ones it refused."""
    from pyspark.errors import AnalysisException

    refused = []
    for key, value in conf.items():
        try:
            spark.conf.set(key, value)
        except AnalysisException:
            refused.append(key)
    return refused
