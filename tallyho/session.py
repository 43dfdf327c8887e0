"""Session construction and the shared working folder.

Jobs that persist intermediate tables (extracts, streaming state, staged
merges) write them below the folder named by ``spark.checkpoint.dir``.  On a
cluster that folder must be on shared storage, so it is always read from the
running session; only a local session may fall back to a fresh scratch folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state on disk rather than in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tallyho", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    The master and the number of shuffle partitions are only set when given, so
    those of ``spark-submit``, the cluster or a running session stand.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    settings = {**SESSION_DEFAULTS, **(extra or {})}
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


MB = 1024 * 1024


def cluster_settings(input_bytes: int, total_cores: int, target_partition_mb: int = 200) -> dict:
    """Session settings sized for a job reading ``input_bytes`` on ``total_cores``.

    The initial shuffle parallelism gives every shuffle partition about
    ``target_partition_mb`` of input (and at least three tasks per core), so
    partitions stay well inside executor memory; adaptive execution then
    coalesces small partitions at run time and splits skewed ones.  Scan
    splits stay at 128 MB.
    """
    by_size = -(-int(input_bytes) // (target_partition_mb * MB))
    partitions = max(3 * int(total_cores), by_size, 1)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MB),
        "spark.sql.files.maxPartitionBytes": str(128 * MB),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * MB),
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh scratch folder; a cluster session
    without one is a configuration error.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            configured = current.get()
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tallyho-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, "extracts", "rfm")``."""
    return "/".join([shared_dir(spark), "tallyho", *parts])


def source_key(root: str) -> str:
    """A short name for a folder of tables, so that results of different folders lie apart."""
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder that no earlier run has used."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system API (works for any scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = ["build_session", "cluster_settings", "shared_dir", "work_path", "fresh_work_path", "source_key",
           "path_exists"]
