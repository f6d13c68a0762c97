"""Account requests: listings, totals and bills for given parameters.

Parameters are checked in Python before any plan is built (a bad parameter
raises ``ValueError``); a request with no match returns an empty DataFrame.
Values are bound as literals, never pasted into SQL text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import (exact_sum, format_amount, in_month, lower_case, month_range,
                                round_total, title_case, to_date_param)
from cardflow.operators.joins import sized_broadcast
from cardflow.operators.relational import filter_contains

# Example parameters used when a request runs without explicit ones: the busiest
# customer, a late-2022 month and period, a type and a state fragment. The ZIP,
# name and card of the example come from that customer's own records
# (see ``example_customer``).
EXAMPLE_SSN = 900000007
EXAMPLE_YEAR = 2022
EXAMPLE_MONTH = 11
EXAMPLE_START = dt.date(2022, 11, 1)
EXAMPLE_END = dt.date(2022, 12, 31)
EXAMPLE_TYPE_TEXT = "Gas"
EXAMPLE_STATE_TEXT = "L"


def example_customer(customers: DataFrame, ssn: int = EXAMPLE_SSN) -> dict:
    """ZIP, card and full name of a customer, to serve as request parameters.

    ZIP and card are the smallest non-null values among the customer's rows; the
    name is the smallest (first, middle, last) among rows with all three parts.
    One aggregate computes all three, and one row reaches the Spark driver. A
    customer who lacks any of them is no example, and ``ValueError`` says so.
    """
    complete = (F.col("first_name").isNotNull() & F.col("middle_name").isNotNull()
                & F.col("last_name").isNotNull())
    name = F.when(complete, F.struct("first_name", "middle_name", "last_name"))
    found = customers.where(F.col("ssn") == F.lit(ssn)).agg(
        F.min("zip").alias("zip"), F.min("card_no").alias("card"), F.min(name).alias("name")).first()
    if None in (found["zip"], found["card"], found["name"]):
        raise ValueError(f"customer {ssn} has no ZIP, card or full name on file; give the request's parameters")
    return {"zip": found["zip"], "card": found["card"], "name": tuple(found["name"])}


def _check_int(name: str, value, low: int, high: int) -> int:
    if isinstance(value, bool) or not isinstance(value, int) or not low <= value <= high:
        raise ValueError(f"{name} must be an integer in [{low}, {high}], got {value!r}")
    return value


def _check_text(name: str, value) -> str:
    if not isinstance(value, str) or value == "":
        raise ValueError(f"{name} must be non-empty text")
    return value


def _newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("txn_date").desc_nulls_last(), F.col("txn_id").asc_nulls_last())


def capped(listing: DataFrame, limit: int | None) -> DataFrame:
    """A listing cut to its first ``limit`` rows in its own order, for display."""
    return listing if limit is None else listing.limit(limit)


def transactions_by_zip_month(transactions: DataFrame, customers: DataFrame, zip_code: int,
                              year: int, month: int) -> DataFrame:
    """A month's transactions by customers living in a ZIP, newest first."""
    _check_int("zip", zip_code, 0, 2**63 - 1)
    month_range(year, month)
    residents = customers.where(F.col("zip") == F.lit(zip_code)).select("ssn", "zip")
    txns = transactions.where(in_month("txn_date", year, month))
    joined = txns.join(sized_broadcast(residents), "ssn")
    return _newest_first(joined.select("txn_date", "zip", "txn_type", "txn_id", "amount"))


def totals_by_type(transactions: DataFrame, text: str, exact: bool = False) -> DataFrame:
    """Count and exact total per transaction type matching ``text`` (substring unless exact)."""
    _check_text("text", text)
    kept = filter_contains(transactions, "txn_type", text, exact)
    agg = kept.groupBy("txn_type").agg(F.count(F.lit(1)).alias("n"), exact_sum("amount").alias("total"))
    return agg.select("txn_type", "n", "total", format_amount("total").alias("total_text"))


def totals_by_branch_state(transactions: DataFrame, branches: DataFrame, state_names: DataFrame,
                           text: str, exact: bool = False) -> DataFrame:
    """Count and exact total of transactions at branches whose state matches ``text``.

    Transactions are first reduced to one row per branch code, so the join sees
    one row per code however many transactions a branch has.
    """
    per_branch = transactions.where(F.col("branch_code").isNotNull()).groupBy("branch_code") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    states = filter_contains(branches, "state", text, exact).select("branch_code", "state")
    joined = per_branch.join(sized_broadcast(states), "branch_code")
    per_state = joined.groupBy("state").agg(F.sum("n").cast("bigint").alias("n"),
                                            exact_sum("total").alias("total"))
    names = sized_broadcast(state_names.select(F.col("state_code").alias("state"), "state_name"))
    out = per_state.join(names, "state", "left")
    return out.select("state", F.coalesce("state_name", "state").alias("state_name"), "n", "total",
                      format_amount("total").alias("total_text"))


def _account_rows(transactions: DataFrame, matched: DataFrame, distinct: bool) -> DataFrame:
    people = matched.select("ssn", "first_name", "middle_name", "last_name")
    joined = transactions.select("ssn", "branch_code", "card_no").join(sized_broadcast(people), "ssn")
    out = joined.select("ssn", "first_name", "middle_name", "last_name", "branch_code", "card_no")
    return out.distinct() if distinct else out


def account_by_ssn(transactions: DataFrame, customers: DataFrame, ssn: int,
                   distinct: bool = False) -> DataFrame:
    """Account details, one row per (customer row, transaction) pair, for one SSN."""
    _check_int("ssn", ssn, 0, 10 ** 18)
    return _account_rows(transactions.where(F.col("ssn") == F.lit(ssn)),
                         customers.where(F.col("ssn") == F.lit(ssn)), distinct)


def name_match(customers: DataFrame, first: str, middle: str, last: str) -> DataFrame:
    """Customers whose names equal the inputs normalised the way loading normalises names."""
    for name, value in (("first", first), ("middle", middle), ("last", last)):
        if not isinstance(value, str):
            raise ValueError(f"{name} name must be text")
    return customers.where((F.col("first_name") == title_case(F.lit(first)))
                           & (F.col("middle_name") == lower_case(F.lit(middle)))
                           & (F.col("last_name") == title_case(F.lit(last))))


def account_by_name(transactions: DataFrame, customers: DataFrame, first: str, middle: str, last: str,
                    distinct: bool = False) -> DataFrame:
    """Account details for every customer with that full name (namesakes included)."""
    return _account_rows(transactions, name_match(customers, first, middle, last), distinct)


def monthly_bill(transactions: DataFrame, card: str, year: int, month: int) -> DataFrame:
    """One card's total for one month, rounded half up to cents; no row if nothing matched."""
    if not isinstance(card, str) or not card.isascii() or not card.isdigit() or not 1 <= len(card) <= 16:
        raise ValueError("card must be 1-16 digits")
    month_range(year, month)
    rows = transactions.where((F.col("card_no") == F.lit(card)) & in_month("txn_date", year, month))
    return rows.groupBy("card_no").agg(round_total(F.sum("amount")).alias("monthly_bill"))


def monthly_bills_all(transactions: DataFrame) -> DataFrame:
    """Every card's bill for every month with activity."""
    rows = transactions.where(F.col("card_no").isNotNull() & F.col("txn_date").isNotNull())
    return (rows.groupBy("card_no", F.year("txn_date").alias("year"), F.month("txn_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), round_total(F.sum("amount")).alias("monthly_bill")))


def _between(transactions: DataFrame, start, end) -> DataFrame:
    lo, hi = to_date_param(start), to_date_param(end)
    return transactions.where(F.col("txn_date").between(F.lit(lo), F.lit(hi)))


def _listing(txns: DataFrame, people: DataFrame) -> DataFrame:
    people = people.select("ssn", "first_name", "middle_name", "last_name")
    joined = txns.select("txn_date", "ssn", "txn_type", "amount", "txn_id").join(sized_broadcast(people), "ssn")
    return _newest_first(joined.select("txn_date", "ssn", "first_name", "middle_name", "last_name",
                                       "txn_type", "amount", "txn_id"))


def transactions_between_by_ssn(transactions: DataFrame, customers: DataFrame, start, end,
                                ssn: int) -> DataFrame:
    """A customer's transactions between two dates (both included), newest first."""
    _check_int("ssn", ssn, 0, 10 ** 18)
    txns = _between(transactions, start, end).where(F.col("ssn") == F.lit(ssn))
    return _listing(txns, customers.where(F.col("ssn") == F.lit(ssn)))


def transactions_between_by_name(transactions: DataFrame, customers: DataFrame, start, end,
                                 first: str, middle: str, last: str) -> DataFrame:
    """Transactions between two dates of every customer with that full name, newest first."""
    return _listing(_between(transactions, start, end), name_match(customers, first, middle, last))


def transaction_types_list(transactions: DataFrame) -> DataFrame:
    """Distinct non-null transaction types, compared exactly."""
    return transactions.select("txn_type").where(F.col("txn_type").isNotNull()).distinct()


def branch_states_with_transactions(transactions: DataFrame, branches: DataFrame,
                                    state_names: DataFrame) -> DataFrame:
    """Branch states with at least one transaction, named in full where a name exists."""
    used_codes = transactions.select("branch_code").where(F.col("branch_code").isNotNull()).distinct()
    states = (branches.select("branch_code", "state")
              .join(used_codes, "branch_code", "left_semi")
              .select("state").where(F.col("state").isNotNull()).distinct())
    names = sized_broadcast(state_names.select(F.col("state_code").alias("state"), "state_name"))
    return states.join(names, "state", "left").select(
        "state", F.coalesce("state_name", "state").alias("state_name"))


def zip_months_with_transactions(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """(zip, year, month) combinations that have transactions, with the joined row count.

    Transactions are counted per (ssn, year, month) before the join, so the busiest
    customer costs one row per month instead of one per transaction.
    """
    per_ssn = (transactions.where(F.col("txn_date").isNotNull() & F.col("ssn").isNotNull())
               .groupBy("ssn", F.year("txn_date").alias("year"), F.month("txn_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("c")))
    homes = customers.where(F.col("zip").isNotNull()).select("ssn", "zip")
    joined = per_ssn.join(homes, "ssn")
    return joined.groupBy("zip", "year", "month").agg(F.sum("c").cast("bigint").alias("n"))
