"""Spark session settings and the shared storage folder used by jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every cardflow job relies on: UTC for timestamps, adaptive execution
# with skew-join splitting so one hot customer cannot pin a join to one task.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for very large inputs: start with many shuffle partitions and let
# adaptive execution merge them to ~256 MB, split skewed join partitions, and
# read files in 256 MB splits. Pass ``input_bytes`` to ``build_session`` to size
# the initial partitions to the data instead of the fixed 20,000.
LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


# Bytes one shuffle partition should hold before adaptive execution merges
# partitions: it can merge small ones but never splits a large one outside joins.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = SHUFFLE_PARTITION_BYTES,
                           minimum: int = 200) -> int:
    """Initial shuffle partitions so a full shuffle of ``input_bytes`` gives about
    ``partition_bytes`` per task: 100 TB gives about 400,000."""
    if input_bytes < 0 or partition_bytes <= 0:
        raise ValueError("input_bytes must be non-negative and partition_bytes positive")
    return max(minimum, -(-int(input_bytes) // int(partition_bytes)))


def build_session(app_name: str = "cardflow", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  large_data: bool = False, input_bytes: int | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``large_data`` adds the settings for cluster-scale inputs (``LARGE_DATA_CONF``).
    ``input_bytes``, the size of the largest table a job shuffles whole, sets the
    initial shuffle partitions from ``shuffle_partitions_for`` unless
    ``shuffle_partitions`` is given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if large_data:
        conf.update(LARGE_DATA_CONF)
    if input_bytes is not None and not shuffle_partitions:
        shuffle_partitions = shuffle_partitions_for(input_bytes)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for stored tables, stream progress and lineage cuts.

    It is the folder named by ``spark.checkpoint.dir`` (or the folder given to
    ``setCheckpointDir``), never the per-application sub-folder Spark adds, so a
    restarted job finds its earlier progress. On a local session with no such
    folder a fresh one is created and registered; on a cluster the setting is
    required, because a machine-local folder would not survive a lost executor.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cardflow jobs")
    fresh = tempfile.mkdtemp(prefix="cardflow-")
    spark.sparkContext.setCheckpointDir(fresh)
    return fresh


def warehouse_dir(spark: SparkSession) -> str:
    """Folder holding the stored warehouse tables.

    ``spark.cardflow.warehouse.dir`` wins when set; otherwise the tables live in
    a ``warehouse`` folder inside the shared folder.
    """
    explicit = spark.conf.get("spark.cardflow.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return shared_dir(spark) + "/warehouse"


def local_path(path: str) -> str | None:
    """``path`` on this machine's disk; None if it lies in another store.

    A path without a scheme belongs to the cluster's default store, which is the local disk only if
    nothing else is configured.
    """
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    spark = SparkSession.getActiveSession()
    store = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") if spark else None
    return path if (store or "file:").startswith("file:") else None


def join_path(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])
    return os.path.join(root, *parts)
