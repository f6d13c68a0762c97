"""Readers for the raw input tables of a source folder (one Parquet file or folder each)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.session import join_path, local_path


def table_path(source_dir: str, name: str) -> str:
    """Path of table ``name`` in ``source_dir``: ``name.parquet`` if present, else ``name``."""
    candidate = join_path(source_dir, f"{name}.parquet")
    local = local_path(candidate)
    if local is None or os.path.exists(local):
        return candidate
    return join_path(source_dir, name)


def read_parquet(spark: SparkSession, source_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def raw_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer master records, read with the fixed text schema (ssn is a number)."""
    return read_parquet(spark, source_dir, "cardholder_records", schemas.RAW_CUSTOMERS)


def raw_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Branch records, read with the fixed schema (branch_code is a number)."""
    return read_parquet(spark, source_dir, "branch_records", schemas.RAW_BRANCHES)


def raw_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed card transactions; numeric fields may be numbers or text and are typed later."""
    return read_parquet(spark, source_dir, "card_transactions")


def raw_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan applications; every column is kept, unknown ones pass through."""
    return read_parquet(spark, source_dir, "loan_applications")


def loan_applicants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who made each loan application."""
    return read_parquet(spark, source_dir, "loan_applicants")


def account_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet(spark, source_dir, "account_edits", schemas.ACCOUNT_EDITS)


def area_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet(spark, source_dir, "area_codes", schemas.AREA_CODES)


def state_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet(spark, source_dir, "state_names", schemas.STATE_NAMES)


def numeric_text_to_long(df: DataFrame, names) -> DataFrame:
    """Type the named columns as bigint whether they arrived as numbers or text."""
    present = [n for n in names if n in df.columns]
    return df.withColumns({n: F.col(n).try_cast("bigint") for n in present})
