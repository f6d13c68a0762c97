"""Spending analytics over the cleaned tables: summaries, monthly totals, rankings,
running balances, inactivity, shares and lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import day_key, exact_sum, round_total, share_text, to_date_param, utc_date
from cardflow.operators.aggregates import value_of_latest
from cardflow.operators.joins import sized_broadcast
from cardflow.operators.ranking import top_k, top_k_per_group
from cardflow.operators.relational import month_key
from cardflow.schemas import TOTAL_TYPE

# Attributes whose approval rates are reported, in report order.
LOAN_ATTRIBUTES = ["gender", "married", "dependents", "education", "self_employed", "credit_history",
                   "property_area", "income"]


def _ym(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("txn_date"), "month": F.month("txn_date")})


def customer_spend_summary(transactions: DataFrame) -> DataFrame:
    """Per ssn: count, total, first and last dates, distinct branches and types.

    Rows are summed per branch and type first. There are few branches and types, so each customer's are held as sets.
    """
    parts = transactions.where(F.col("ssn").isNotNull()).groupBy("ssn", "branch_code", "txn_type").agg(
        F.count(F.lit(1)).alias("c"), F.sum("amount").alias("s"),
        F.min("txn_date").alias("first"), F.max("txn_date").alias("last"))
    return parts.groupBy("ssn").agg(
        F.sum("c").alias("n"), exact_sum("s").alias("total"),
        F.min("first").alias("first_date"), F.max("last").alias("last_date"),
        *[F.size(F.collect_set(c)).cast("bigint").alias(name) for c, name in (("branch_code", "n_branches"), ("txn_type", "n_types"))])


def _spend_per_ssn(transactions: DataFrame) -> DataFrame:
    return (transactions.where(F.col("ssn").isNotNull()).groupBy("ssn")
            .agg(exact_sum("amount").alias("total")).where(F.col("total").isNotNull()))


def top_customers_by_state(transactions: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-spending customers within each customer state.

    Ranking is split by a hash of the ssn first, so one very large state is ranked
    by many tasks before a small final ranking per state.
    """
    pairs = customers.select("state", "ssn").where(F.col("ssn").isNotNull()).distinct()
    scored = pairs.join(_spend_per_ssn(transactions), "ssn")
    ranked = top_k_per_group(scored, ["state"], [F.col("total").desc(), F.col("ssn").asc()], k,
                             salt_on=F.col("ssn"))
    return ranked.select("state", "rank", "ssn", "total")


def monthly_type_totals(transactions: DataFrame) -> DataFrame:
    """Rows and exact total per (year, month, type); a null type is its own group."""
    rows = _ym(transactions.where(F.col("txn_date").isNotNull()))
    return rows.groupBy("year", "month", "txn_type").agg(F.count(F.lit(1)).alias("n"),
                                                         exact_sum("amount").alias("total"))


def month_over_month_by_type(monthly: DataFrame) -> DataFrame:
    """Each type's monthly total beside the previous calendar month's and the change in %."""
    rows = monthly.where(F.col("txn_type").isNotNull() & F.col("total").isNotNull()) \
        .select("txn_type", "year", "month", "total", (F.col("year") * 12 + F.col("month")).alias("__idx"))
    month_before = Window.partitionBy("txn_type").orderBy("__idx").rangeBetween(-1, -1)
    joined = rows.withColumn("prev_total", F.max("total").over(month_before))
    change = F.when(F.col("prev_total") != 0,
                    F.lit(100.0) * (F.col("total") - F.col("prev_total")).cast("double")
                    / F.col("prev_total").cast("double"))
    return joined.select("txn_type", "year", "month", "total", "prev_total", change.alias("change_pct"))


def branch_state(branches: DataFrame) -> DataFrame:
    """One state per branch code: from the row with the greatest last_updated, then smallest state."""
    return value_of_latest(branches, "branch_code", "last_updated", "state")


def branch_monthly_totals(transactions: DataFrame, branches: DataFrame) -> DataFrame:
    """Rows and total per (branch, year, month), with the branch's current state."""
    rows = _ym(transactions.where(F.col("branch_code").isNotNull() & F.col("txn_date").isNotNull()))
    totals = rows.groupBy("branch_code", "year", "month").agg(F.count(F.lit(1)).alias("n"),
                                                              exact_sum("amount").alias("total"))
    out = totals.join(sized_broadcast(branch_state(branches)), "branch_code", "left")
    return out.select("branch_code", "year", "month", "state", "n", "total")


def home_state(customers: DataFrame) -> DataFrame:
    """One home state per ssn: the newest record's state, ties to the smallest state."""
    return value_of_latest(customers.where(F.col("ssn").isNotNull()), "ssn", "last_updated", "state")


def state_spend_by_month(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Spending per customer home state and month; every transaction counts once.

    Transactions are reduced to (ssn, year, month) before joining home states.
    """
    per_ssn = (_ym(transactions.where(F.col("txn_date").isNotNull() & F.col("ssn").isNotNull()))
               .groupBy("ssn", "year", "month")
               .agg(F.count(F.lit(1)).alias("c"), F.sum("amount").alias("s")))
    joined = per_ssn.join(home_state(customers), "ssn")
    return joined.groupBy("state", "year", "month").agg(F.sum("c").cast("bigint").alias("n"),
                                                        exact_sum("s").alias("total"))


# Width of the transaction-id ranges a card's day is split into for running totals.
# A piece then holds at most this many distinct ids however busy the card is, and
# the window over per-piece totals sees at most one row per piece.
RUNNING_CHUNK_IDS = 1 << 20


def running_card_balance(transactions: DataFrame, chunk_ids: int = RUNNING_CHUNK_IDS) -> DataFrame:
    """Each transaction with its card's running total within the calendar month.

    Rows are ordered by (txn_date, txn_id) within a card and month. The running
    sum is computed in pieces so that no card, however busy, lands in one task:
    every day is split into contiguous txn_id ranges of ``chunk_ids`` ids; a small
    window over per-chunk totals gives each chunk its opening balance, and the
    row-level running sum runs per (card, day, chunk). Rows equal in
    (txn_date, txn_id) share one running total that includes them all.
    """
    rows = (transactions.where(F.col("card_no").isNotNull() & F.col("txn_date").isNotNull())
            .select("card_no", "txn_date", "txn_id", "amount")
            .withColumn("__chunk", F.floor(F.col("txn_id") / F.lit(chunk_ids))))
    chunks = rows.groupBy("card_no", "txn_date", "__chunk").agg(F.sum("amount").alias("__piece"))
    before = Window.partitionBy("card_no", F.trunc("txn_date", "month")).orderBy("txn_date", "__chunk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    opening = chunks.select("card_no", "txn_date", "__chunk", F.sum("__piece").over(before).alias("__open"))
    within = Window.partitionBy("card_no", "txn_date", "__chunk").orderBy("txn_id") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.withColumn("__run", F.sum("amount").over(within)).join(opening, ["card_no", "txn_date", "__chunk"])
    total = F.when(F.col("__open").isNull() & F.col("__run").isNull(), F.lit(None)) \
        .otherwise(F.coalesce("__open", F.lit(0)) + F.coalesce("__run", F.lit(0)))
    return running.select("card_no", "txn_date", "txn_id", "amount", total.cast(TOTAL_TYPE).alias("running_total"))


def inactive_customers(transactions: DataFrame, customers: DataFrame, as_of=dt.date(2022, 12, 31),
                       days: int = 90) -> DataFrame:
    """Customers with no transaction in the ``days`` ending at ``as_of``, with their last date."""
    if not isinstance(days, int) or days < 1:
        raise ValueError("days must be a positive integer")
    end = to_date_param(as_of)
    start = end - dt.timedelta(days=days - 1)
    last = (transactions.where(F.col("ssn").isNotNull() & (F.col("txn_date") <= F.lit(end)))
            .groupBy("ssn").agg(F.max("txn_date").alias("last_txn_date")))
    people = customers.select("ssn").where(F.col("ssn").isNotNull()).distinct()
    joined = people.join(last, "ssn", "left")
    return joined.where(F.col("last_txn_date").isNull() | (F.col("last_txn_date") < F.lit(start)))


def branch_rank_by_type(transactions: DataFrame) -> DataFrame:
    """Dense rank of branches by total within each type (1 = largest, null totals last)."""
    totals = (transactions.where(F.col("txn_type").isNotNull() & F.col("branch_code").isNotNull())
              .groupBy("txn_type", "branch_code").agg(exact_sum("amount").alias("total")))
    w = Window.partitionBy("txn_type").orderBy(F.col("total").desc_nulls_last())
    return totals.withColumn("rank", F.dense_rank().over(w).cast("int"))


def approval_rate_by_attribute(loans: DataFrame) -> DataFrame:
    """Approval rate for every value of every applicant attribute, in one scan."""
    pairs = ", ".join(f"'{a}', CAST({a} AS STRING)" for a in LOAN_ATTRIBUTES)
    long = loans.selectExpr(f"stack({len(LOAN_ATTRIBUTES)}, {pairs}) AS (attribute, value)", "status")
    agg = long.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(F.col("status") == "Y", F.lit(False))).alias("n_approved"))
    return agg.withColumn("approval_pct", F.col("n_approved") * F.lit(100.0) / F.col("n"))


def type_share_by_state(transactions: DataFrame, branches: DataFrame) -> DataFrame:
    """Each type's share of spending within each branch state.

    Transactions are totalled per (branch, type) first; the state window then runs
    over those small totals.
    """
    per_branch = (transactions.where(F.col("txn_type").isNotNull() & F.col("amount").isNotNull()
                                     & F.col("branch_code").isNotNull())
                  .groupBy("branch_code", "txn_type").agg(F.sum("amount").alias("s")))
    joined = per_branch.join(sized_broadcast(branches.select("branch_code", "state")), "branch_code")
    per_state = joined.groupBy("state", "txn_type").agg(exact_sum("s").alias("total"))
    state_total = F.sum("total").over(Window.partitionBy("state"))
    share = F.when(state_total != 0, F.col("total").cast("double") * F.lit(100.0) / state_total.cast("double"))
    return per_state.withColumn("share_pct", share)


def top_branches(transactions: DataFrame, branches: DataFrame, k: int = 10) -> DataFrame:
    """The k branch codes with the highest totals, with their current state."""
    totals = (transactions.where(F.col("branch_code").isNotNull()).groupBy("branch_code")
              .agg(exact_sum("amount").alias("total"), F.count(F.lit(1)).alias("n")))
    ranked = top_k(totals, [F.col("total").desc_nulls_last(), F.col("branch_code").asc()], k)
    named = ranked.join(sized_broadcast(branch_state(branches)), "branch_code", "left")
    return named.select("rank", "branch_code", "state", "n", "total").orderBy("rank")


def late_arrivals(transactions_with_arrival: DataFrame, lateness_days: int = 3) -> DataFrame:
    """Transactions that landed more than ``lateness_days`` calendar days after their date."""
    rows = transactions_with_arrival.where(F.col("txn_date").isNotNull() & F.col("ingested_at").isNotNull())
    lag = F.datediff(utc_date(F.col("ingested_at")), F.col("txn_date"))
    return rows.select("txn_id", "txn_date", "ingested_at", lag.cast("int").alias("lag_days")) \
        .where(F.col("lag_days") > F.lit(lateness_days))


def card_spend_spikes(transactions: DataFrame, window_days: int = 30, factor: float = 3.0,
                      min_active_days: int = 5) -> DataFrame:
    """Days on which a card spent more than ``factor`` times its trailing daily average.

    The trailing average is the card's total over the ``window_days`` calendar days
    before the day, divided by ``window_days`` (days without spending count as 0).
    Only cards with spending on at least ``min_active_days`` of those days are
    judged, so a card with a thin history is not flagged by its first purchases.
    Transactions are totalled per (card, day) first, so the window runs over at
    most one row per card and day however busy the card is.
    """
    if window_days < 1 or factor <= 0 or min_active_days < 1:
        raise ValueError("window_days and min_active_days must be positive and factor above 0")
    daily = (transactions.where(F.col("card_no").isNotNull() & F.col("txn_date").isNotNull()
                                & F.col("amount").isNotNull())
             .groupBy("card_no", "txn_date").agg(F.sum("amount").alias("day_total")))
    trailing = Window.partitionBy("card_no").orderBy(F.unix_date("txn_date")).rangeBetween(-window_days, -1)
    avg = (F.coalesce(F.sum("day_total").over(trailing), F.lit(0)).cast("double") / F.lit(float(window_days)))
    scored = daily.withColumns({"trailing_avg": avg, "__active": F.count(F.lit(1)).over(trailing)})
    return scored.where((F.col("trailing_avg") > 0) & (F.col("__active") >= F.lit(min_active_days))
                        & (F.col("day_total").cast("double") > F.lit(factor) * F.col("trailing_avg"))).select(
        "card_no", "txn_date", F.col("day_total").cast(TOTAL_TYPE).alias("day_total"), "trailing_avg",
        (F.col("day_total").cast("double") / F.col("trailing_avg")).alias("ratio"))


def branch_weekday_profile(transactions: DataFrame) -> DataFrame:
    """Transactions and exact total per branch and ISO weekday (1 = Monday), for staffing."""
    rows = transactions.where(F.col("branch_code").isNotNull() & F.col("txn_date").isNotNull())
    day = (F.weekday("txn_date") + 1).cast("int")
    return rows.groupBy("branch_code", day.alias("weekday"), F.date_format("txn_date", "EEEE").alias("weekday_name")) \
        .agg(F.count(F.lit(1)).alias("n"), exact_sum("amount").alias("total"))


def customer_cohorts(transactions: DataFrame) -> DataFrame:
    """Monthly activity of customers grouped by the month of their first transaction.

    Per (cohort month, activity month): active customers, rows and exact total.
    Transactions are reduced to (ssn, month) first; each customer's cohort is the
    smallest of its months.
    """
    per_month = (transactions.where(F.col("ssn").isNotNull() & F.col("txn_date").isNotNull())
                 .groupBy("ssn", F.trunc("txn_date", "month").alias("m"))
                 .agg(F.count(F.lit(1)).alias("c"), F.sum("amount").alias("s")))
    joined = per_month.withColumn("cohort", F.min("m").over(Window.partitionBy("ssn")))
    return joined.groupBy(F.year("cohort").alias("cohort_year"), F.month("cohort").alias("cohort_month"),
                          F.year("m").alias("year"), F.month("m").alias("month")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("c").cast("bigint").alias("n"),
        exact_sum("s").alias("total"))


def card_statements(transactions: DataFrame) -> DataFrame:
    """Every card's monthly statement, line by line, with each line's share of the bill.

    A statement is numbered in pieces, a day's range of transaction ids each. Small sums per
    piece give its first number and the bill, so a busy card's month is spread over many tasks.
    """
    rows = (transactions.where(F.col("card_no").isNotNull() & F.col("txn_date").isNotNull())
            .withColumns({"month_key": month_key(F.year("txn_date"), F.month("txn_date")),
                          "__ids": F.floor(F.col("txn_id") / F.lit(RUNNING_CHUNK_IDS))}))
    piece = ["card_no", "month_key", "txn_date", "__ids"]
    statement = Window.partitionBy("card_no", "month_key")
    earlier = statement.orderBy("txn_date", "__ids").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*piece).agg(F.count(F.lit(1)).alias("__n"), F.sum("amount").alias("__sum"))
    sums = sums.select(*piece, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
                       round_total(F.sum("__sum").over(statement)).alias("monthly_bill"))
    within = Window.partitionBy(*piece).orderBy(*[F.col(c).asc_nulls_first() for c in ("txn_id", "amount", "txn_type")])
    numbered = rows.withColumn("__line", F.row_number().over(within)).join(sums, piece)
    return numbered.select("card_no", "month_key", (F.col("__before") + F.col("__line")).alias("line_no"),
                           day_key("txn_date").alias("day_key"), "txn_id", "txn_type", "amount", "monthly_bill",
                           share_text("amount", "monthly_bill").alias("share_text"))


def loan_approval_by_state(loans: DataFrame, applicants: DataFrame, customers: DataFrame) -> DataFrame:
    """Loan approval rate per home state of the applicant; loans of unknown applicants form the null state.

    Loans are summed per applicant first, so someone with very many loans costs one row in the join.
    """
    who = applicants.groupBy("application_id").agg(F.max("ssn").alias("ssn"))
    per_ssn = (loans.join(who, "application_id", "left").groupBy("ssn")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "Y").alias("n_approved")))
    per_state = (per_ssn.join(home_state(customers), "ssn", "left").groupBy(F.col("state").alias("home_state"))
                 .agg(F.sum("n").alias("n"), F.sum("n_approved").alias("n_approved")))
    return per_state.withColumn("approval_pct", F.lit(100.0) * F.col("n_approved") / F.col("n"))


def spending_cube(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Count, total and distinct customers for every mix of home state, type and month, subtotals included.

    Transactions are reduced to one row per customer, type and month, then to one sketch of customers per finest
    group. All subtotals merge these sketches, so no customer list is ever held. A sketch's count is exact for
    small groups and within 5 % for large ones.
    """
    used = transactions.where(F.col("txn_date").isNotNull() & F.col("ssn").isNotNull())
    per_ssn = (used.groupBy("ssn", "txn_type", F.trunc("txn_date", "month").alias("period"))
               .agg(F.count("*").alias("rows"), F.sum("amount").alias("spent")))
    finest = (per_ssn.join(home_state(customers), "ssn").groupBy("state", "txn_type", "period")
              .agg(F.sum("rows").alias("rows"), F.sum("spent").alias("spent"), F.hll_sketch_agg("ssn", 14).alias("people")))
    split = lambda name: F.grouping(name) == 0
    return (finest.cube("state", "txn_type", "period")
            .agg(split("state").alias("by_state"), split("txn_type").alias("by_type"), split("period").alias("by_month"),
                 F.sum("rows").alias("n"), exact_sum("spent").alias("total"),
                 F.hll_sketch_estimate(F.hll_union_agg("people")).cast("double").alias("customers"))
            .where("n > 0")
            .select("by_state", "by_type", "by_month", "state", "txn_type", F.year("period").alias("year"),
                    F.month("period").alias("month"), "n", "total", "customers"))


def customer_parts(customers: DataFrame, transactions: DataFrame, loans: DataFrame, applicants: DataFrame,
                   edits: DataFrame) -> dict[str, DataFrame]:
    """All that is known of each customer, as tables that each have an ssn; ``people`` lists every ssn once."""
    parts = {
        "customers": customers, "transactions": transactions,
        "loans": loans.join(applicants.select("application_id", "ssn").distinct(), "application_id"), "edits": edits,
    }
    parts = {name: rows.where(F.col("ssn").isNotNull()) for name, rows in parts.items()}
    known = None
    for rows in parts.values():
        ssns = rows.select("ssn").distinct()
        known = ssns if known is None else known.union(ssns)
    return {**parts, "people": known.distinct()}


def customer_overview(parts: dict[str, DataFrame]) -> DataFrame:
    """Counts and total per customer over ``customer_parts``. Where these are stored in buckets of ssn, nothing is shuffled."""
    approved = F.when(F.col("status") == "Y", F.col("application_id"))
    sums = [
        parts["customers"].groupBy("ssn").agg(F.count("*").alias("n_records")),
        parts["transactions"].groupBy("ssn").agg(F.count("*").alias("n_transactions"), exact_sum("amount").alias("total")),
        parts["loans"].select("ssn", "application_id", approved.alias("approved")).distinct().groupBy("ssn")
        .agg(F.size(F.collect_set("application_id")).cast("long").alias("n_loans"),
             F.size(F.collect_set("approved")).cast("long").alias("n_approved")),
        parts["edits"].select("ssn", "seq").distinct().groupBy("ssn").agg(F.count("seq").alias("n_edits")),
    ]
    found = parts["people"]
    for part in sums:
        found = found.join(part, "ssn", "left")
    counts = ["n_records", "n_transactions", "n_loans", "n_approved", "n_edits"]
    return found.na.fill(0, counts).select("ssn", "n_records", "n_transactions", "total", "n_loans", "n_approved", "n_edits")
