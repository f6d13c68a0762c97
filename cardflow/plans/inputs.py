"""The raw and cleaned tables of one source folder, built lazily on first use."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardflow.plans import cleaning
from cardflow.sources import tables


class Inputs:
    """Lazy access to a source folder's tables, raw and cleaned.

    Nothing is read until a property is used, and every property is a lazy
    DataFrame, so a job only scans the tables and columns it needs.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    @cached_property
    def raw_customers(self) -> DataFrame:
        return tables.raw_customers(self.spark, self.source_dir)

    @cached_property
    def raw_branches(self) -> DataFrame:
        return tables.raw_branches(self.spark, self.source_dir)

    @cached_property
    def raw_transactions(self) -> DataFrame:
        return tables.raw_transactions(self.spark, self.source_dir)

    @cached_property
    def raw_loans(self) -> DataFrame:
        return tables.raw_loans(self.spark, self.source_dir)

    @cached_property
    def loan_applicants(self) -> DataFrame:
        return tables.loan_applicants(self.spark, self.source_dir)

    @cached_property
    def area_codes(self) -> DataFrame:
        return tables.area_codes(self.spark, self.source_dir)

    @cached_property
    def state_names(self) -> DataFrame:
        return tables.state_names(self.spark, self.source_dir)

    @cached_property
    def account_edits(self) -> DataFrame:
        return tables.account_edits(self.spark, self.source_dir)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw_customers, self.area_codes)

    @cached_property
    def branches(self) -> DataFrame:
        return cleaning.clean_branches(self.raw_branches)

    @cached_property
    def transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self.raw_transactions)

    @cached_property
    def transactions_with_arrival(self) -> DataFrame:
        return cleaning.clean_transactions(self.raw_transactions, keep_ingested=True)

    @cached_property
    def loans(self) -> DataFrame:
        return cleaning.clean_loans(self.raw_loans)

    def transactions_in_month(self, year: int, month: int) -> DataFrame:
        """Cleaned transactions of one month, with the month test pushed into the raw scan."""
        return cleaning.clean_transactions(cleaning.raw_month_filter(self.raw_transactions, year, month))
