"""Data-quality reports: duplicate keys, contact formats, card mismatches, orphans,
re-sent transaction ids and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import exact_sum, is_card_number, is_email_shaped, is_formatted_phone, utc_date
from cardflow.operators.aggregates import duplicate_keys, latest_per_key
from cardflow.operators.joins import sized_broadcast
from cardflow.operators.partitions import dealt_by
from cardflow.schemas import CUSTOMER_COLUMNS

# Order used to pick one current record per customer after last_updated.
CUSTOMER_TIE_ORDER = ["street_address", "card_no", "phone", "email", "zip", "first_name",
                      "middle_name", "last_name", "city", "state", "country"]
# Order used to pick the current version of a re-sent transaction.
VERSION_ORDER = ["ingested_at", "amount", "txn_type", "card_no", "txn_date", "ssn", "branch_code"]


def customer_key_violations(customers: DataFrame) -> DataFrame:
    return duplicate_keys(customers.where(F.col("ssn").isNotNull()), "ssn")


def branch_key_violations(branches: DataFrame) -> DataFrame:
    return duplicate_keys(branches.where(F.col("branch_code").isNotNull()), "branch_code")


def customer_latest_records(customers: DataFrame) -> DataFrame:
    """One current record per customer: greatest last_updated, then the fixed tie order."""
    best = latest_per_key(customers, "ssn", ["last_updated"] + CUSTOMER_TIE_ORDER,
                          [c for c in CUSTOMER_COLUMNS if c != "ssn"])
    return best.select(*CUSTOMER_COLUMNS)


def customer_contact_quality(customers: DataFrame) -> DataFrame:
    """Per customer row, whether phone, e-mail, ZIP and card pass the format rules."""
    return customers.select(
        "ssn",
        is_formatted_phone("phone").alias("phone_ok"),
        is_email_shaped("email").alias("email_ok"),
        F.coalesce(F.col("zip").between(1, 99999), F.lit(False)).alias("zip_ok"),
        is_card_number("card_no").alias("card_ok"))


def card_mismatch_transactions(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions of known customers whose card is none of that customer's cards on file.

    Each task holds only its customers' cards and lets the transactions pass unsorted, however many one customer has.
    """
    on_file = customers.where(F.col("ssn").isNotNull()).groupBy("ssn") \
        .agg(F.min("card_no").alias("card_on_file"), F.collect_set("card_no").alias("__cards"))
    known = transactions.select("txn_id", "ssn", "card_no").join(on_file.hint("shuffle_hash"), "ssn")
    mismatched = known.where(~F.coalesce(F.array_contains("__cards", F.col("card_no")), F.lit(False)))
    return mismatched.select("txn_id", "ssn", F.col("card_no").alias("txn_card_no"), "card_on_file")


def orphan_transactions(transactions: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Transactions whose customer or branch reference is null or unknown."""
    cust_keys = customers.select("ssn").where(F.col("ssn").isNotNull()).distinct() \
        .withColumn("__c", F.lit(True))
    branch_keys = sized_broadcast(branches.select("branch_code").where(F.col("branch_code").isNotNull())
                                  .distinct().withColumn("__b", F.lit(True)))
    flagged = (transactions.select("txn_id", "ssn", "branch_code")
               .join(cust_keys, "ssn", "left").join(branch_keys, "branch_code", "left")
               .select("txn_id", "ssn", "branch_code",
                       F.col("__c").isNull().alias("missing_customer"),
                       F.col("__b").isNull().alias("missing_branch")))
    return flagged.where(F.col("missing_customer") | F.col("missing_branch"))


def transaction_id_repeats(transactions: DataFrame) -> DataFrame:
    """Ids sent more than once, with the number of distinct versions among the copies.

    Rows are shuffled once, by id; both groupings then work within a task. Nulls
    compare equal in both.
    """
    content = ["card_no", "txn_date", "ssn", "branch_code", "txn_type", "amount"]
    per_version = (dealt_by(transactions, transactions.count(), "txn_id").groupBy("txn_id", *content)
                   .agg(F.count(F.lit(1)).alias("c")))
    per_id = per_version.groupBy("txn_id").agg(F.sum("c").cast("bigint").alias("n"),
                                               F.count(F.lit(1)).alias("n_versions"))
    return per_id.where(F.col("n") > 1)


def latest_transactions(transactions_with_arrival: DataFrame) -> DataFrame:
    """One row per transaction id: the newest version by arrival, ties by the fixed order."""
    best = latest_per_key(transactions_with_arrival, "txn_id", VERSION_ORDER, VERSION_ORDER)
    return best.select("txn_id", "card_no", "txn_date", "ssn", "branch_code", "txn_type", "amount",
                       "ingested_at")


def transaction_corrections(transactions_with_arrival: DataFrame) -> DataFrame:
    """Ids whose re-sent versions changed the amount, with first and latest amounts.

    One aggregation per id: the first version is the least (ingested_at, amount)
    and the latest the greatest version tuple; two or more distinct amounts (null
    counting as one) show as min < max, or a null next to a value.
    """
    t = transactions_with_arrival
    latest = F.struct(*[F.col(c).alias(c) for c in VERSION_ORDER])
    first = F.struct(F.col("ingested_at").alias("ingested_at"), F.col("amount").alias("amount"))
    per_id = t.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("amount").alias("__nn"),
        F.min("amount").alias("__lo"), F.max("amount").alias("__hi"),
        F.min(first).alias("__first"), F.max(latest).alias("__latest"),
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("latest_ingested_at"))
    changed = (F.col("__lo") < F.col("__hi")) | ((F.col("__nn") > 0) & (F.col("__nn") < F.col("n")))
    return per_id.where(changed).select(
        "txn_id", F.col("__first.amount").alias("first_amount"), F.col("__latest.amount").alias("latest_amount"),
        "first_ingested_at", "latest_ingested_at", "n")


def landing_days(transactions: DataFrame, n_rows: int) -> DataFrame:
    """Every day on which each transaction id landed, with the first of them.

    ``n_rows`` is the number of transactions, or more. One shuffle by id serves both.
    """
    days = dealt_by(transactions.select("txn_id", utc_date("ingested_at").alias("day")), n_rows, "txn_id").distinct()
    return days.withColumn("first_day", F.min("day").over(Window.partitionBy("txn_id")))


def daily_landing_report(raw_transactions: DataFrame, transactions: DataFrame) -> DataFrame:
    """What landed on each day: rows, ids, re-sent ids, and rows without id, date or amount.

    ``transactions`` are the cleaned rows with their arrival. Days on which nothing landed
    appear with zeros. Only ids and days are shuffled; all else is added up per day where it is read.
    """
    day = utc_date("ingested_at").alias("day")
    landed = raw_transactions.groupBy(day).agg(F.count(F.lit(1)).alias("n_rows"))
    content = transactions.groupBy(day).agg(
        F.count(F.lit(1)).alias("n_with_id"), F.count_if(F.col("txn_date").isNull()).alias("n_no_date"),
        F.count_if(F.col("amount").isNull()).alias("n_no_amount"), exact_sum("amount").alias("total"))
    ids = landing_days(transactions, raw_transactions.count()).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_ids"), F.count_if(F.col("day") > F.col("first_day")).alias("n_resent"))
    found = content.join(ids, "day")
    # One row per day is left here; each day also stands for the empty days up to the next one.
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), F.col("day"))
    days = (landed.join(found, "day", "left").withColumn("until", until)
            .withColumn("landed_on", F.explode(F.sequence("day", "until"))))
    here = F.col("landed_on") == F.col("day")
    count = lambda c: F.when(here, F.coalesce(c, F.lit(0))).otherwise(F.lit(0)).cast("long")
    return days.select("landed_on", count(F.col("n_rows")).alias("n_rows"),
                       count(F.col("n_rows") - F.coalesce("n_with_id", F.lit(0))).alias("n_no_id"),
                       *[count(F.col(c)).alias(c) for c in ("n_ids", "n_resent", "n_no_date", "n_no_amount")],
                       F.when(here, F.col("total")).alias("total"))
