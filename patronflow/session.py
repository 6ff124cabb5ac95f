"""Session set-up and shared storage locations.

Jobs that write intermediate or output tables put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never on a machine-local
disk. Only a local-mode session without that setting gets a private temporary
folder, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "patronflow") -> SparkSession:
    """A session configured the way the jobs expect (AQE on, UI off)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` (for example 100 TB).

    Scans split files into partitions of about ``target_partition_bytes``;
    the initial shuffle parallelism is sized for the input and AQE coalesces
    it down after the map-side aggregations have shrunk the data, and splits
    skewed partitions of joins. Streams keep their state in RocksDB so large
    de-duplication state spills to disk instead of the heap.
    """
    partitions = max(200, input_bytes // target_partition_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes * 2),
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.parquet.aggregatePushdown": "true",
    }


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="patronflow-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
