"""JSON-lines and CSV readers for landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON lines with a fixed schema (a StructType or a DDL string) or inferred.

    With a fixed schema a malformed line becomes a row of nulls, which key checks
    later drop; a JSON number read into a text field keeps its digits.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv_lookup(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a small CSV with a header row into typed columns."""
    return spark.read.schema(schema).option("header", True).csv(path)
