"""Stored tables that are replaced, versioned or logged without deleting anything.

Plain Parquet folders cannot be updated in place, and a job must never delete
data it did not write itself. Every write therefore goes to a fresh attempt
folder (``a=<time>-<random>``) and becomes visible only when a ``_COMMITTED``
marker is written into it. On top of that:

* a versioned table (``root/v=N/a=.../``) is replaced by committing version N+1;
  readers take the newest committed version, so a job can read version N while
  it writes N+1, and a rerun of the same version just adds another attempt;
* a batch log (``root/batch=N/a=.../``) holds one folder per stream micro-batch;
  a replayed batch commits a new attempt and readers take the newest per batch,
  so replays never double rows;
* a partition-versioned table (``root/<col>=<value>/.../v=N/a=.../``) versions
  each partition separately, so a merge rewrites only the partitions it touches.
"""

from __future__ import annotations

import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.session import join_path, local_path

_COMMIT = "_COMMITTED"


# ---------------------------------------------------------------- file system helpers

def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _list_dir(spark: SparkSession, path: str) -> list[str]:
    local = local_path(path)
    if local is not None:
        return os.listdir(local) if os.path.isdir(local) else []
    fs, hadoop_path = _hadoop_fs(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path)]


def _exists(spark: SparkSession, path: str) -> bool:
    local = local_path(path)
    if local is not None:
        return os.path.exists(local)
    fs, hadoop_path = _hadoop_fs(spark, path)
    return fs.exists(hadoop_path)


def mark_committed(spark: SparkSession, path: str) -> None:
    """Make the folder at ``path`` visible to readers."""
    marker = join_path(path, _COMMIT)
    local = local_path(marker)
    if local is not None:
        with open(local, "w", encoding="utf-8") as fh:
            fh.write("")
        return
    fs, hadoop_path = _hadoop_fs(spark, marker)
    fs.create(hadoop_path, True).close()


def _attempt_name() -> str:
    return f"a={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_attempt(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest committed attempt in ``folder``, or None.

    Attempts are tried newest first, so usually one marker is checked.
    """
    for name in sorted((n for n in _list_dir(spark, folder) if n.startswith("a=")), reverse=True):
        if _exists(spark, join_path(folder, name, _COMMIT)):
            return join_path(folder, name)
    return None


def write_attempt(spark: SparkSession, df: DataFrame, folder: str,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` into a fresh attempt folder under ``folder``, commit it, return its path."""
    path = join_path(folder, _attempt_name())
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    mark_committed(spark, path)
    return path


# Bytes of committed attempt folders already measured. A committed attempt never
# changes, so its size is measured once per process.
_ATTEMPT_BYTES: dict[str, int] = {}


def attempt_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files in a committed attempt folder."""
    if path not in _ATTEMPT_BYTES:
        local = local_path(path)
        if local is not None:
            size = sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(local) for f in files)
        else:
            fs, hadoop_path = _hadoop_fs(spark, path)
            size = fs.getContentSummary(hadoop_path).getLength()
        _ATTEMPT_BYTES[path] = int(size)
    return _ATTEMPT_BYTES[path]


def read_path(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# ---------------------------------------------------------------- versioned tables

def _version_numbers(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the version folders under ``root``, committed or not, ascending."""
    return sorted(int(m.group(1)) for m in (re.fullmatch(r"v=(\d+)", n) for n in _list_dir(spark, root)) if m)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` that have a committed attempt, ascending."""
    return [v for v in _version_numbers(spark, root)
            if latest_attempt(spark, join_path(root, f"v={v}")) is not None]


def version_path(spark: SparkSession, root: str, version: int) -> str:
    path = latest_attempt(spark, join_path(root, f"v={version}"))
    if path is None:
        raise FileNotFoundError(f"version {version} of {root} is not committed")
    return path


def store_version(spark: SparkSession, df: DataFrame, root: str, version: int,
                  partition_by: list[str] | None = None) -> str:
    """Commit ``df`` as version ``version`` of the table at ``root`` and return its path."""
    return write_attempt(spark, df, join_path(root, f"v={version}"), partition_by)


def store_new_version(spark: SparkSession, df: DataFrame, root: str,
                      partition_by: list[str] | None = None) -> tuple[int, str]:
    """Commit ``df`` as the next version of the table at ``root``; returns (version, path)."""
    current = _latest_committed(spark, root)
    version = current[0] + 1 if current else 1
    return version, store_version(spark, df, root, version, partition_by)


def _latest_committed(spark: SparkSession, root: str, at_most: int | None = None) -> tuple[int, str] | None:
    """(version, path) of the newest committed version (at most ``at_most``), trying the
    newest first, so a table with many versions costs one listing and a check or two."""
    for v in reversed(_version_numbers(spark, root)):
        if at_most is not None and v > at_most:
            continue
        path = latest_attempt(spark, join_path(root, f"v={v}"))
        if path is not None:
            return v, path
    return None


def latest_version_path(spark: SparkSession, root: str, at_most: int | None = None) -> str | None:
    found = _latest_committed(spark, root, at_most)
    return found[1] if found else None


def read_latest_version(spark: SparkSession, root: str) -> DataFrame:
    path = latest_version_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(path)


def store_table(spark: SparkSession, df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Replace the table at ``root`` with ``df`` (as its next version); returns the new path."""
    return store_new_version(spark, df, root, partition_by)[1]


def store_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Replace the tables stored together at ``root``; returns each one's new path.

    They are committed as one version, so readers never see tables of different runs. Each has its own folder
    ``table_name=<name>``. Files are packed with zstd, which halves random text like tokens.
    """
    current = _latest_committed(spark, root)
    path = join_path(root, f"v={current[0] + 1 if current else 1}", _attempt_name())
    paths = {name: join_path(path, f"table_name={name}") for name in tables}
    for name, df in tables.items():
        df.write.mode("errorifexists").option("compression", "zstd").parquet(paths[name])
    mark_committed(spark, path)
    return paths


# ---------------------------------------------------------------- batch logs

def write_batch(spark: SparkSession, df: DataFrame, log_root: str, batch_id: int) -> str:
    """Commit one micro-batch into its folder of a batch log; a replay adds a newer attempt."""
    return write_attempt(spark, df, join_path(log_root, f"batch={batch_id}"))


def batch_paths(spark: SparkSession, log_root: str, after: int | None = None,
                upto: int | None = None) -> list[tuple[int, str]]:
    """(batch number, newest committed attempt) of the batches in a batch log, ascending.

    ``after`` and ``upto`` bound the batch numbers (``after`` exclusive). The bounds
    are applied to the folder names first, so only the batches in range are
    looked into, however long the log has grown.
    """
    found = []
    for name in _list_dir(spark, log_root):
        m = re.fullmatch(r"batch=(\d+)", name)
        if not m:
            continue
        batch = int(m.group(1))
        if (after is not None and batch <= after) or (upto is not None and batch > upto):
            continue
        path = latest_attempt(spark, join_path(log_root, name))
        if path is not None:
            found.append((batch, path))
    return sorted(found)


def read_batch_log(spark: SparkSession, log_root: str, schema, after: int | None = None,
                   upto: int | None = None) -> DataFrame:
    """Rows of the batches in range (newest committed attempt each), with the ``batch`` number
    as a column; ``after`` and ``upto`` bound the batch numbers as in ``batch_paths``."""
    paths = [path for _, path in batch_paths(spark, log_root, after, upto)]
    if not paths:
        from pyspark.sql.types import LongType, StructField, StructType
        return spark.createDataFrame([], StructType(list(schema.fields) + [StructField("batch", LongType())]))
    df = spark.read.option("basePath", log_root).parquet(*paths)
    return df.drop("a").withColumn("batch", F.col("batch").cast("long"))


# ---------------------------------------------------------------- partition-versioned tables

def _dir_name(column: str, value) -> str:
    return f"{column}={value}"


def _partition_leaves(spark: SparkSession, root: str, partition_cols: list[str]) -> list[str]:
    level = [root]
    for col in partition_cols:
        nxt = []
        for path in level:
            nxt += [join_path(path, n) for n in _list_dir(spark, path) if n.startswith(f"{col}=")]
        level = nxt
    return level


def latest_partition_paths(spark: SparkSession, root: str, partition_cols: list[str],
                           at_most: int | None = None, only: set[str] | None = None) -> list[str]:
    """Newest committed attempt of the newest version (at most ``at_most``) of each partition."""
    paths = []
    for leaf in _partition_leaves(spark, root, partition_cols):
        if only is not None and leaf not in only:
            continue
        path = latest_version_path(spark, leaf, at_most)
        if path is not None:
            paths.append(path)
    return paths


def read_partition_versions(spark: SparkSession, root: str, partition_cols: list[str], schema: str,
                            at_most: int | None = None, only: set[str] | None = None) -> DataFrame:
    """The current rows of a partition-versioned table (empty with ``schema`` if none yet)."""
    paths = latest_partition_paths(spark, root, partition_cols, at_most, only)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", root).parquet(*paths).drop("v", "a")


def merge_into_partitions(spark: SparkSession, updates: DataFrame, root: str, version: int,
                          keys: list[str], partition_cols: list[str], schema: str) -> None:
    """Replace rows of ``updates``' keys, rewriting only the partitions the updates touch.

    The touched partitions are written as version ``version`` in one job, into a
    fresh attempt folder each, and then committed. The touched partition values
    (a handful per batch: one per month) are the only rows that reach the Spark driver.
    """
    touched = [tuple(r) for r in updates.select(*partition_cols).distinct().collect()]
    if not touched:
        return
    touched_paths = set()
    for values in touched:
        path = root
        for col, value in zip(partition_cols, values):
            path = join_path(path, _dir_name(col, value))
        touched_paths.add(path)
    previous = read_partition_versions(spark, root, partition_cols, schema, at_most=version - 1,
                                       only=touched_paths)
    cond = None
    for k in keys:
        c = previous[k].eqNullSafe(updates[k])
        cond = c if cond is None else cond & c
    merged = previous.join(updates, cond, "left_anti").unionByName(updates.select(*previous.columns))
    attempt = _attempt_name()[2:]
    (merged.withColumns({"v": F.lit(version), "a": F.lit(attempt)}).write.mode("append")
     .partitionBy(*partition_cols, "v", "a").parquet(root))
    for path in touched_paths:
        mark_committed(spark, join_path(path, f"v={version}", f"a={attempt}"))
