"""Streaming reads of landed tables and the storage layout of stream results."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from cardflow.session import join_path, shared_dir


def read_landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed Parquet table: a folder of files, or a single file.

    The schema comes from the files already there (only footers are read). New
    files that land in the folder are picked up by later micro-batches.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        parent, name = os.path.split(local)
        pattern = name[:-1] + f"[{name[-1]}]"
        return reader.option("basePath", parent).parquet(os.path.join(parent, pattern))
    return reader.parquet(path)


def stream_home(spark: SparkSession, job: str, source: str, root: str | None = None) -> str:
    """Folder holding one stream job's progress and results for one source.

    Progress must outlive the process, so it lives in the shared folder; the
    source path is part of the name so two sources never share progress.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    base = root or join_path(shared_dir(spark), "streams")
    return join_path(base, job, tag)
