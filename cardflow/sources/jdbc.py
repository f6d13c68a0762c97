"""JDBC source and sinks: partitioned reads, appends and size-declared exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.operators.aggregates import string_widths


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a database table; with a numeric partition column it is read by parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower is None or upper is None or not num_partitions:
            raise ValueError("a partitioned read needs lower, upper and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows, creating the table if it does not exist."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def column_types_clause(widths: dict[str, int], headroom: float = 0.0) -> str:
    """``createTableColumnTypes`` text declaring each string column as VARCHAR(width)."""
    parts = []
    for name, width in widths.items():
        size = max(1, int(width * (1 + headroom) + 0.999999) if headroom else int(width))
        parts.append(f"{name} VARCHAR({size})")
    return ", ".join(parts)


def write_jdbc_sized(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     widths: dict[str, int] | None = None, headroom: float = 0.0) -> dict[str, int]:
    """Create or replace ``table`` with every string column declared as VARCHAR(longest value).

    Widths are measured first with one aggregation (or taken from ``widths``), so
    the table is created with the right sizes instead of altered afterwards.
    """
    if widths is None:
        widths = {r["column_name"]: int(r["width"]) for r in string_widths(df).collect()}
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    if widths:
        writer = writer.option("createTableColumnTypes", column_types_clause(widths, headroom))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
    return widths


def refresh_jdbc_tables(tables: dict[str, DataFrame], url: str, properties: dict | None = None,
                        sized: bool = True) -> None:
    """Replace each named table in the database; the database itself is never dropped."""
    for name, df in tables.items():
        if sized:
            write_jdbc_sized(df, url, name, properties)
        else:
            df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", name) \
                .options(**(properties or {})).save()
