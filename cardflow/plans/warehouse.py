"""Loading the warehouse, refreshing the chart datasets and sizing a database export."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators.aggregates import string_widths
from cardflow.plans import reports
from cardflow.session import join_path
from cardflow.sources.warehouse import latest_version_path, read_latest_version, store_table

TABLE_NAMES = ["customers", "branches", "transactions", "loans"]
# Transactions are stored by calendar month so month requests read one folder.
MONTH_PARTITION = "txn_month"


def with_month_partition(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn(MONTH_PARTITION, F.date_format("txn_date", "yyyy-MM"))


def by_month(transactions: DataFrame) -> DataFrame:
    """Transactions with their month column, shuffled so that each task holds few months.

    Written partitioned by month straight from the scan, every task would write a
    file into every month it meets, so files multiply as tasks times months
    whenever landed files mix months. The rebalance hint brings a month's rows
    together in one pass over the input, and adaptive execution splits large months.
    """
    return with_month_partition(transactions).hint("rebalance", MONTH_PARTITION)


def store_cleaned(spark: SparkSession, name: str, df: DataFrame, target_dir: str) -> str:
    """Replace stored table ``name`` under ``target_dir`` (a new committed version); returns its path."""
    root = join_path(target_dir, name)
    if name == "transactions":
        return store_table(spark, by_month(df), root, [MONTH_PARTITION])
    return store_table(spark, df, root)


def read_stored(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """The current version of stored table ``name`` (the month folder column dropped)."""
    df = read_latest_version(spark, join_path(target_dir, name))
    return df.drop(MONTH_PARTITION) if MONTH_PARTITION in df.columns else df


def is_stored(spark: SparkSession, target_dir: str) -> bool:
    """Whether all four tables have a committed version under ``target_dir``."""
    return all(latest_version_path(spark, join_path(target_dir, name)) for name in TABLE_NAMES)


def run_concurrently(tasks: dict[str, callable], max_workers: int = 8) -> dict:
    """Run independent Spark jobs from several threads so small ones share the cluster."""
    with ThreadPoolExecutor(max_workers=min(max_workers, max(1, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def load_warehouse(spark: SparkSession, tables: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Replace the stored tables with ``tables`` and return rows written per table.

    Each table gets a new committed version, never appended to an earlier one,
    so a rerun gives the same tables.
    The four writes run as concurrent jobs; counts come from reading the written
    files back (Parquet footers).
    """
    def task(name):
        return lambda: (store_cleaned(spark, name, tables[name], target_dir),
                        read_stored(spark, target_dir, name).count())[1]
    counts = run_concurrently({name: task(name) for name in TABLE_NAMES})
    return spark.createDataFrame([(n, counts[n]) for n in TABLE_NAMES], "table_name string, row_count bigint")


CHART_DATASETS = ["transaction_count_by_type", "customer_count_by_state", "top_customers",
                  "self_employed_approval", "married_outcomes_by_gender", "top_months",
                  "branch_totals_for_type"]


def chart_datasets(customers: DataFrame, transactions: DataFrame, loans: DataFrame,
                   state_names: DataFrame) -> dict[str, DataFrame]:
    """The seven chart datasets with default parameters."""
    return {
        "transaction_count_by_type": reports.transaction_count_by_type(transactions),
        "customer_count_by_state": reports.customer_count_by_state(customers, state_names),
        "top_customers": reports.top_customers(transactions, customers),
        "self_employed_approval": reports.self_employed_approval(loans),
        "married_outcomes_by_gender": reports.married_outcomes_by_gender(loans),
        "top_months": reports.top_months(transactions),
        "branch_totals_for_type": reports.branch_totals_for_type(transactions),
    }


def refresh_chart_datasets(spark: SparkSession, warehouse_dir: str, state_names: DataFrame,
                           charts_dir: str) -> DataFrame:
    """Compute the chart datasets from the stored tables, store each, and return row counts."""
    stored = {n: read_stored(spark, warehouse_dir, n) for n in TABLE_NAMES}
    datasets = chart_datasets(stored["customers"], stored["transactions"], stored["loans"], state_names)
    def task(name):
        root = join_path(charts_dir, name)
        return lambda: (store_table(spark, datasets[name], root), read_latest_version(spark, root).count())[1]
    counts = run_concurrently({name: task(name) for name in CHART_DATASETS})
    return spark.createDataFrame([(n, counts[n]) for n in CHART_DATASETS], "dataset string, row_count bigint")


def export_widths(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and string column, the longest value in characters (at least 1)."""
    parts = [string_widths(tables[n]).select(F.lit(n).alias("table_name"), "column_name", "width")
             for n in TABLE_NAMES if n in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
