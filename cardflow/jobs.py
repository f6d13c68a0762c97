"""Runnable jobs: each takes a Spark session and a source folder and returns a DataFrame.

A source folder holds the raw tables as Parquet (``cardholder_records``,
``branch_records``, ``card_transactions``, ``loan_applications``,
``account_edits``, ``area_codes``, ``state_names``). Jobs that store results
write under the warehouse folder of the session (see ``cardflow.session``),
in a sub-folder named after the source, and return what they stored.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.plans import (analytics, approximate, changes, cleaning, identities, model, quality, reports,
                            requests, sequences, timelines, warehouse)
from cardflow.plans.inputs import Inputs
from cardflow.session import join_path, warehouse_dir
from cardflow.sources.colocated import store_colocated
from cardflow.sources.http_json import document_fields, read_http_json
from cardflow.sources.tables import table_path
from cardflow.sources.views import STATE_SPENDING_SQL, register_views, run_sql
from cardflow.sources.warehouse import read_path, store_table, store_tables
from cardflow.streaming import alerts
from cardflow.streaming import jobs as streams
from cardflow.streaming.sources import stream_home


def target_for(spark: SparkSession, source_dir: str) -> str:
    """Warehouse sub-folder for the tables loaded from ``source_dir``."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return join_path(warehouse_dir(spark), tag)


# ---------------------------------------------------------------- loads

def load_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customer records and store them as the customers table."""
    t = Inputs(spark, source_dir)
    return read_path(spark, warehouse.store_cleaned(spark, "customers", t.customers, target_for(spark, source_dir)))


def load_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean branch records and store them as the branches table."""
    t = Inputs(spark, source_dir)
    return read_path(spark, warehouse.store_cleaned(spark, "branches", t.branches, target_for(spark, source_dir)))


def load_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean landed transactions and store them partitioned by month."""
    t = Inputs(spark, source_dir)
    target = target_for(spark, source_dir)
    path = warehouse.store_cleaned(spark, "transactions", t.transactions, target)
    return read_path(spark, path).drop(warehouse.MONTH_PARTITION)


def load_loans(spark: SparkSession, source_dir: str, urls: list[str] | None = None) -> DataFrame:
    """Type loan applications and store them as the loans table.

    With ``urls``, the applications are fetched as JSON documents by the executors
    (a failed fetch fails the job with its status) instead of read from the folder.
    """
    loans = cleaning.clean_loans(loan_documents(spark, urls)) if urls else Inputs(spark, source_dir).loans
    return read_path(spark, warehouse.store_cleaned(spark, "loans", loans, target_for(spark, source_dir)))


# Field names of a loan application document, as sent.
LOAN_DOCUMENT_FIELDS = ["Application_ID", "Gender", "Married", "Dependents", "Education", "Self_Employed",
                        "Credit_History", "Property_Area", "Income", "Application_Status"]


def loan_documents(spark: SparkSession, urls: list[str]) -> DataFrame:
    """Raw loan applications from JSON documents, with field names lower-cased.

    Fields beyond the known ones are found by a first look at the documents and kept as text.
    """
    names = LOAN_DOCUMENT_FIELDS + [f for f in document_fields(spark, urls) if f not in LOAN_DOCUMENT_FIELDS]
    schema = ", ".join(f"`{f}` {'bigint' if f == 'Credit_History' else 'string'}" for f in names)
    raw = read_http_json(spark, urls, schema)
    return raw.select(*[F.col(f"`{f}`").alias(f.lower()) for f in names])


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the four loads, replace the stored tables and report rows written per table."""
    t = Inputs(spark, source_dir)
    tables = {"customers": t.customers, "branches": t.branches, "transactions": t.transactions,
              "loans": t.loans}
    return warehouse.load_warehouse(spark, tables, target_for(spark, source_dir))


def cleaning_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose value became null in cleaning, stored beside the cleaned tables."""
    t = Inputs(spark, source_dir)
    root = join_path(target_for(spark, source_dir), "cleaning_exceptions")
    return read_path(spark, store_table(spark, cleaning.cleaning_exceptions(
        t.raw_customers, t.area_codes, t.raw_branches, t.raw_transactions), root))


def state_area_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.state_area_codes(Inputs(spark, source_dir).area_codes)


def customer_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.customer_key_violations(Inputs(spark, source_dir).customers)


def branch_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.branch_key_violations(Inputs(spark, source_dir).branches)


def transaction_id_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.transaction_id_repeats(Inputs(spark, source_dir).transactions)


def customer_latest_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.customer_latest_records(Inputs(spark, source_dir).customers)


def database_export_sized(spark: SparkSession, source_dir: str, url: str | None = None,
                          properties: dict | None = None) -> DataFrame:
    """Widths of every string column of the four cleaned tables; with ``url``, also export
    each table to that database with its string columns sized to those widths."""
    t = Inputs(spark, source_dir)
    tables = {"customers": t.customers, "branches": t.branches, "transactions": t.transactions,
              "loans": t.loans}
    widths = warehouse.export_widths(tables)
    if url:
        from cardflow.sources.jdbc import write_jdbc_sized
        measured = widths.collect()
        for name, df in tables.items():
            write_jdbc_sized(df, url, name, properties,
                             {r["column_name"]: r["width"] for r in measured if r["table_name"] == name})
    return widths


# ---------------------------------------------------------------- requests

def _example(t: Inputs) -> dict:
    return requests.example_customer(t.customers)


def transactions_by_zip_month(spark: SparkSession, source_dir: str, zip_code: int | None = None,
                              year: int = requests.EXAMPLE_YEAR, month: int = requests.EXAMPLE_MONTH,
                              limit: int | None = None) -> DataFrame:
    """A month's transactions by customers in a ZIP (by default the example customer's ZIP).

    ``limit`` cuts this and the other listings to so many rows, for display.
    """
    t = Inputs(spark, source_dir)
    zip_code = _example(t)["zip"] if zip_code is None else zip_code
    return requests.capped(requests.transactions_by_zip_month(t.transactions_in_month(year, month), t.customers,
                                                              zip_code, year, month), limit)


def totals_by_type(spark: SparkSession, source_dir: str, text: str = requests.EXAMPLE_TYPE_TEXT,
                   exact: bool = False) -> DataFrame:
    return requests.totals_by_type(Inputs(spark, source_dir).transactions, text, exact)


def totals_by_branch_state(spark: SparkSession, source_dir: str, text: str = requests.EXAMPLE_STATE_TEXT,
                           exact: bool = False) -> DataFrame:
    t = Inputs(spark, source_dir)
    return requests.totals_by_branch_state(t.transactions, t.branches, t.state_names, text, exact)


def account_by_ssn(spark: SparkSession, source_dir: str, ssn: int = requests.EXAMPLE_SSN,
                   distinct: bool = False, limit: int | None = None) -> DataFrame:
    t = Inputs(spark, source_dir)
    return requests.capped(requests.account_by_ssn(t.transactions, t.customers, ssn, distinct), limit)


def account_by_name(spark: SparkSession, source_dir: str, first: str | None = None,
                    middle: str | None = None, last: str | None = None, distinct: bool = False) -> DataFrame:
    """Account rows of everyone with a full name (by default the example customer's name)."""
    t = Inputs(spark, source_dir)
    if first is None:
        first, middle, last = _example(t)["name"]
    return requests.account_by_name(t.transactions, t.customers, first, middle, last, distinct)


def monthly_bill(spark: SparkSession, source_dir: str, card: str | None = None,
                 year: int = requests.EXAMPLE_YEAR, month: int = requests.EXAMPLE_MONTH) -> DataFrame:
    """One card's bill for a month (by default the example customer's card)."""
    t = Inputs(spark, source_dir)
    card = _example(t)["card"] if card is None else card
    return requests.monthly_bill(t.transactions_in_month(year, month), card, year, month)


def monthly_bills_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.monthly_bills_all(Inputs(spark, source_dir).transactions)


def transactions_between_by_ssn(spark: SparkSession, source_dir: str, start=requests.EXAMPLE_START,
                                end=requests.EXAMPLE_END, ssn: int = requests.EXAMPLE_SSN,
                                limit: int | None = None) -> DataFrame:
    t = Inputs(spark, source_dir)
    return requests.capped(requests.transactions_between_by_ssn(t.transactions, t.customers, start, end, ssn), limit)


def transactions_between_by_name(spark: SparkSession, source_dir: str, start=requests.EXAMPLE_START,
                                 end=requests.EXAMPLE_END, first: str | None = None,
                                 middle: str | None = None, last: str | None = None,
                                 limit: int | None = None) -> DataFrame:
    """Transactions between two dates of everyone with a full name (default: the example customer's)."""
    t = Inputs(spark, source_dir)
    if first is None:
        first, middle, last = _example(t)["name"]
    return requests.capped(requests.transactions_between_by_name(t.transactions, t.customers, start, end, first, middle, last),
                           limit)


def transaction_types_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.transaction_types_list(Inputs(spark, source_dir).transactions)


def branch_states_with_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Inputs(spark, source_dir)
    return requests.branch_states_with_transactions(t.transactions, t.branches, t.state_names)


def zip_months_with_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Inputs(spark, source_dir)
    return requests.zip_months_with_transactions(t.transactions, t.customers)


# ---------------------------------------------------------------- reports

def transaction_count_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.transaction_count_by_type(Inputs(spark, source_dir).transactions)


def customer_count_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Inputs(spark, source_dir)
    return reports.customer_count_by_state(t.customers, t.state_names)


def top_customers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    t = Inputs(spark, source_dir)
    return reports.top_customers(t.transactions, t.customers, k)


def self_employed_approval(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.self_employed_approval(Inputs(spark, source_dir).loans)


def married_outcomes_by_gender(spark: SparkSession, source_dir: str, within_group: bool = False) -> DataFrame:
    return reports.married_outcomes_by_gender(Inputs(spark, source_dir).loans, within_group)


def top_months(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    return reports.top_months(Inputs(spark, source_dir).transactions, k)


def branch_totals_for_type(spark: SparkSession, source_dir: str, txn_type: str = "Healthcare") -> DataFrame:
    return reports.branch_totals_for_type(Inputs(spark, source_dir).transactions, txn_type)


def histogram_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = reports.transaction_count_by_type(Inputs(spark, source_dir).transactions)
    return reports.histogram_bins(counts)


def state_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Inputs(spark, source_dir)
    return reports.state_tiers(reports.customer_count_by_state(t.customers, t.state_names), t.state_names)


def amount_histogram(spark: SparkSession, source_dir: str, bins: int = 10) -> DataFrame:
    return reports.amount_histogram(Inputs(spark, source_dir).transactions, bins)


def chart_datasets_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute and store the seven chart datasets from the stored tables; loads them first if none are stored."""
    target = target_for(spark, source_dir)
    if not warehouse.is_stored(spark, target):
        load_warehouse(spark, source_dir)
    state_names = Inputs(spark, source_dir).state_names
    return warehouse.refresh_chart_datasets(spark, target, state_names, join_path(target, "charts"))


# ---------------------------------------------------------------- customer edits

def validate_customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every edit with its clean value or rejection reason; rejected edits are stored."""
    t = Inputs(spark, source_dir)
    checked = changes.validate_customer_changes(t.account_edits, t.customers).drop("submitted_at")
    store_table(spark, checked.where("reject_reason IS NOT NULL"),
                join_path(target_for(spark, source_dir), "rejected_edits"))
    return checked


def apply_customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all accepted edits and store the result as a new customers version."""
    t = Inputs(spark, source_dir)
    updated = changes.apply_customer_changes(t.customers, t.account_edits)
    return read_path(spark, store_table(spark, updated, join_path(target_for(spark, source_dir), "customer_versions")))


def customer_as_of(spark: SparkSession, source_dir: str,
                   instant=dt.datetime(2022, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)) -> DataFrame:
    t = Inputs(spark, source_dir)
    return changes.customer_as_of(t.customers, t.account_edits, instant)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every customer row; the history table is stored."""
    t = Inputs(spark, source_dir)
    root = join_path(target_for(spark, source_dir), "customer_history")
    return read_path(spark, store_table(spark, changes.customer_history(t.customers, t.account_edits), root))


def edit_rejection_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Inputs(spark, source_dir)
    return changes.edit_rejection_summary(changes.validate_customer_changes(t.account_edits, t.customers))


def customer_contact_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.customer_contact_quality(Inputs(spark, source_dir).customers)


def card_mismatch_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Inputs(spark, source_dir)
    return quality.card_mismatch_transactions(t.transactions, t.customers)


def orphan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Inputs(spark, source_dir)
    return quality.orphan_transactions(t.transactions, t.customers, t.branches)


def transaction_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.transaction_corrections(Inputs(spark, source_dir).transactions_with_arrival)


# ---------------------------------------------------------------- analytics

def customer_spend_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_spend_summary(Inputs(spark, source_dir).transactions)


def top_customers_by_state(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    t = Inputs(spark, source_dir)
    return analytics.top_customers_by_state(t.transactions, t.customers, k)


def monthly_type_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_type_totals(Inputs(spark, source_dir).transactions)


def month_over_month_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.month_over_month_by_type(analytics.monthly_type_totals(Inputs(spark, source_dir).transactions))


def branch_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Inputs(spark, source_dir)
    return analytics.branch_monthly_totals(t.transactions, t.branches)


def state_spend_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Inputs(spark, source_dir)
    return analytics.state_spend_by_month(t.transactions, t.customers)


def running_card_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.running_card_balance(Inputs(spark, source_dir).transactions)


def inactive_customers(spark: SparkSession, source_dir: str, as_of=dt.date(2022, 12, 31), days: int = 90) -> DataFrame:
    t = Inputs(spark, source_dir)
    return analytics.inactive_customers(t.transactions, t.customers, as_of, days)


def branch_rank_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.branch_rank_by_type(Inputs(spark, source_dir).transactions)


def approval_rate_by_attribute(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approval_rate_by_attribute(Inputs(spark, source_dir).loans)


def type_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Inputs(spark, source_dir)
    return analytics.type_share_by_state(t.transactions, t.branches)


def top_branches(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    t = Inputs(spark, source_dir)
    return analytics.top_branches(t.transactions, t.branches, k)


def late_arrivals(spark: SparkSession, source_dir: str, lateness_days: int = 3) -> DataFrame:
    return analytics.late_arrivals(Inputs(spark, source_dir).transactions_with_arrival, lateness_days)


# ---------------------------------------------------------------- approximate and sampled

def approx_distinct_cards_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_distinct_cards_by_branch(Inputs(spark, source_dir).transactions)


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_distinct_customers_by_month(Inputs(spark, source_dir).transactions)


def approx_amount_quantiles_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_amount_quantiles_by_type(Inputs(spark, source_dir).transactions)


def approx_frequent_cards(spark: SparkSession, source_dir: str, share_pct: float = 1.0) -> DataFrame:
    return approximate.approx_frequent_cards(Inputs(spark, source_dir).transactions, share_pct)


def sample_transactions_by_type(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                                seed: int = 42) -> DataFrame:
    return approximate.sample_transactions_by_type(Inputs(spark, source_dir).transactions, fraction, seed)


def loan_approval_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.loan_approval_model(Inputs(spark, source_dir).loans)


# ---------------------------------------------------------------- streams

def _stream_paths(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    home = stream_home(spark, job, source)
    return join_path(home, "table"), join_path(home, "checkpoint")


def stream_transaction_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    source = table_path(source_dir, "card_transactions")
    table, checkpoint = _stream_paths(spark, "transaction_ingest", source)
    return streams.ingest_transactions(spark, source, table, checkpoint)


def latest_transaction_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    source = table_path(source_dir, "card_transactions")
    table, checkpoint = _stream_paths(spark, "latest_transactions", source)
    return streams.upsert_latest_transactions(spark, source, table, checkpoint)


def type_totals_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    source = table_path(source_dir, "card_transactions")
    table, checkpoint = _stream_paths(spark, "type_totals", source)
    return streams.type_totals(spark, source, table, checkpoint)


def daily_type_totals_stream(spark: SparkSession, source_dir: str, lateness_days: int = 3) -> DataFrame:
    source = table_path(source_dir, "card_transactions")
    table, checkpoint = _stream_paths(spark, f"daily_type_totals_l{lateness_days}", source)
    return streams.daily_type_totals(spark, source, table, checkpoint, lateness_days)


def monthly_bills_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    source = table_path(source_dir, "card_transactions")
    table, checkpoint = _stream_paths(spark, "monthly_bills", source)
    return streams.monthly_bills(spark, source, table, checkpoint)


def customer_edits_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    source = table_path(source_dir, "account_edits")
    table, checkpoint = _stream_paths(spark, "customer_edits", source)
    return streams.apply_edit_stream(spark, source, Inputs(spark, source_dir).customers, table, checkpoint)


def silent_cards_stream(spark: SparkSession, source_dir: str, silence_days: int = 90, lateness_days: int = 3) -> DataFrame:
    """Raise an alert for each card that falls silent."""
    source = table_path(source_dir, "card_transactions")
    table, checkpoint = _stream_paths(spark, f"silent_card_days_s{silence_days}_l{lateness_days}", source)
    return alerts.silent_cards(spark, source, table, checkpoint, silence_days, lateness_days)


def spending_after_edits_stream(spark: SparkSession, source_dir: str, days: int = 3, lateness_days: int = 3) -> DataFrame:
    """Spending in the days after a customer record was changed."""
    edits, source = table_path(source_dir, "account_edits"), table_path(source_dir, "card_transactions")
    table, checkpoint = _stream_paths(spark, f"daily_spending_after_edits_d{days}_l{lateness_days}", source)
    return alerts.spending_after_edits(spark, edits, source, Inputs(spark, source_dir).customers, table, checkpoint, days, lateness_days)


# ---------------------------------------------------------------- further analytics

def card_spend_spikes(spark: SparkSession, source_dir: str, window_days: int = 30, factor: float = 3.0,
                      min_active_days: int = 5) -> DataFrame:
    return analytics.card_spend_spikes(Inputs(spark, source_dir).transactions, window_days, factor, min_active_days)


def branch_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.branch_weekday_profile(Inputs(spark, source_dir).transactions)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_cohorts(Inputs(spark, source_dir).transactions)


def card_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.card_statements(Inputs(spark, source_dir).transactions)


def loan_approval_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Inputs(spark, source_dir)
    return analytics.loan_approval_by_state(t.loans, t.loan_applicants, t.customers)


def daily_landing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Inputs(spark, source_dir)
    return quality.daily_landing_report(t.raw_transactions, t.transactions_with_arrival)


def linked_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return identities.linked_customers(Inputs(spark, source_dir).customers)


def masked_warehouse(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Store customers and transactions with tokens for people and cards; returns the transactions.

    Runs with the same secret give the same tokens. Without one, a random secret serves this
    run alone. The secret is never stored with the copy. Both tables lie in one stored table, split by ``table_name``,
    so readers always see tokens of the same run.
    """
    t = Inputs(spark, source_dir)
    secret = secrets.token_hex(32) if secret is None else secret
    root = join_path(target_for(spark, source_dir), "masked")
    people, spent = identities.masked_customers(t.customers, secret), identities.masked_transactions(t.transactions, secret)
    stored = store_tables(spark, {"customers": people, "transactions": spent}, root)
    return read_path(spark, stored["transactions"])


def sql_over_warehouse(spark: SparkSession, source_dir: str, text: str | None = None, **values) -> DataFrame:
    """Answer a SQL question over ``customers``, ``branches`` and ``transactions`` with bound ``:name`` values.

    Without a question: spending by customer home state and branch state in 2022.
    """
    t = Inputs(spark, source_dir)
    register_views({"customers": t.customers, "branches": t.branches, "transactions": t.transactions})
    if text is None:
        text, values = STATE_SPENDING_SQL, {"start": dt.date(2022, 1, 1), "end": dt.date(2022, 12, 31), **values}
    return run_sql(spark, text, **values)


def customer_history_update(spark: SparkSession, source_dir: str,
                            cut=dt.datetime(2022, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Store the customer history up to ``cut``, then bring it up to date with all later edits."""
    t = Inputs(spark, source_dir)
    root = join_path(target_for(spark, source_dir), "updated_customer_history")
    earlier = F.col("submitted_at") <= F.lit(cut)
    stored = read_path(spark, store_table(spark, changes.customer_history(t.customers, t.account_edits.where(earlier)), root))
    updated = changes.extend_customer_history(stored, t.customers, t.account_edits, t.account_edits.where(~earlier))
    return read_path(spark, store_table(spark, updated, root))


# ---------------------------------------------------------------- what was true when

def transaction_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transaction with its customer's details as they were on its day."""
    t = Inputs(spark, source_dir)
    history = changes.customer_history(quality.customer_latest_records(t.customers), t.account_edits)
    return timelines.transaction_customer_versions(t.transactions, history)


def shared_identity_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """When two customers held the same card number or phone at the same time."""
    t = Inputs(spark, source_dir)
    return timelines.shared_identity_periods(changes.customer_history(t.customers, t.account_edits))


def similar_customers(spark: SparkSession, source_dir: str, edits: int = 2) -> DataFrame:
    return identities.similar_customers(Inputs(spark, source_dir).customers, edits)


def card_bursts(spark: SparkSession, source_dir: str, quiet_days: int = 7) -> DataFrame:
    return timelines.card_bursts(Inputs(spark, source_dir).transactions, quiet_days)


def warehouse_changes(spark: SparkSession, source_dir: str,
                      before=dt.datetime(2022, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc),
                      after=dt.datetime(2022, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Customers and transactions added, changed or removed between two instants."""
    t = Inputs(spark, source_dir)
    return timelines.warehouse_changes(t.customers, t.account_edits, t.transactions_with_arrival, before, after)


def bill_adjustments(spark: SparkSession, source_dir: str, issue_day: int = 5) -> DataFrame:
    """Bills that late or corrected transactions changed after they were issued."""
    return timelines.bill_adjustments(Inputs(spark, source_dir).transactions_with_arrival, issue_day)


def spending_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Inputs(spark, source_dir)
    return analytics.spending_cube(t.transactions, t.customers)


def frequent_type_orders(spark: SparkSession, source_dir: str, percent: float = 25) -> DataFrame:
    return sequences.frequent_type_orders(Inputs(spark, source_dir).transactions, percent)


def customer_overview(spark: SparkSession, source_dir: str, buckets: int | None = None) -> DataFrame:
    """Store all that is known of each customer side by side, in buckets of ssn, and sum it up per customer."""
    t = Inputs(spark, source_dir)
    parts = analytics.customer_parts(t.customers, t.transactions, t.loans, t.loan_applicants, t.account_edits)
    root = join_path(target_for(spark, source_dir), "by_customer")
    return analytics.customer_overview(store_colocated(spark, parts, "ssn", root, buckets))
