"""Tables stored in buckets of one key, so that later joins and sums by that key move no rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardflow.session import join_path


def store_colocated(spark: SparkSession, tables: dict[str, DataFrame], key: str, root: str,
                    buckets: int | None = None) -> dict[str, DataFrame]:
    """Store ``tables`` below ``root``, each dealt into the same number of buckets by ``key``, and read them back.

    Rows are brought together by key before writing, so a bucket has few files. Every call writes to folders of its
    own. The tables are known to Spark's catalog for as long as it lasts, as only the catalog records the buckets.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    run, stored = uuid.uuid4().hex, {}
    for name, rows in tables.items():
        table = f"{name}_by_{key}_{run}"
        (rows.hint("rebalance", key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
         .option("path", join_path(root, run, name)).saveAsTable(table))
        stored[name] = spark.table(table)
    return stored
