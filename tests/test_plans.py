"""Physical plans: filters reach the scan, aggregates combine before shuffles, top-k stays small."""

from cardflow import jobs
from cardflow.plans import reports
from cardflow.plans.inputs import Inputs
from conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ssn_filter_reaches_parquet(spark):
    plan = plan_of(jobs.account_by_ssn(spark, data_dir("sf0.01")))
    assert "EqualTo(cust_ssn,900000007)" in plan and "EqualTo(ssn,900000007)" in plan


def test_month_request_prunes_raw_scan(spark):
    t = Inputs(spark, data_dir("sf0.01"))
    plan = plan_of(t.transactions_in_month(2022, 11))
    assert "EqualTo(year,2022)" in plan and "EqualTo(month,11)" in plan


def test_top_customers_aggregates_before_shuffle_and_keeps_k(spark):
    t = Inputs(spark, data_dir("sf0.01"))
    plan = plan_of(reports.top_customers(t.transactions, t.customers))
    assert "TakeOrderedAndProject" in plan
    assert "partial_sum" in plan


def test_loan_shares_scan_once(spark):
    t = Inputs(spark, data_dir("sf0.01"))
    for df in (reports.self_employed_approval(t.loans), reports.married_outcomes_by_gender(t.loans)):
        assert plan_of(df).count("FileScan parquet") == 1


def test_transaction_scan_reads_only_needed_columns(spark):
    t = Inputs(spark, data_dir("sf0.01"))
    plan = plan_of(reports.transaction_count_by_type(t.transactions))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "transaction_type" in scan and "credit_card_no" not in scan and "transaction_value" not in scan


def test_running_balance_window_splits_by_day(spark):
    plan = plan_of(jobs.running_card_balance(spark, data_dir("sf0.01")))
    assert "hashpartitioning(card_no" in plan and "txn_date" in plan


def test_string_widths_scan_each_table_once(spark):
    t = Inputs(spark, data_dir("sf0.01"))
    from cardflow.operators.aggregates import string_widths
    for df, table in ((t.branches, "branch_records"), (t.loans, "loan_applications")):
        plan = plan_of(string_widths(df))
        assert plan.count("FileScan parquet") == 1 and table in plan


def test_month_partitioned_write_keeps_files_few(spark, tmp_path):
    import glob
    from cardflow.plans import warehouse
    from cardflow.plans.cleaning import clean_transactions
    t = Inputs(spark, data_dir("sf0.01"))
    # Twelve input partitions that each hold rows of every month.
    mixed = t.raw_transactions.repartition(12)
    cleaned = clean_transactions(mixed)
    months = warehouse.with_month_partition(cleaned).select(warehouse.MONTH_PARTITION).distinct().count()
    path = warehouse.store_cleaned(spark, "transactions", cleaned, str(tmp_path))
    files = glob.glob(f"{path}/{warehouse.MONTH_PARTITION}=*/*.parquet")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(files) <= tasks + months < 12 * months
    assert spark.read.parquet(path).count() == cleaned.count()
