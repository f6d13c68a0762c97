"""Questions about what was true when: versions, periods, bursts of use, and changes between two instants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import exact_sum, is_card_number, is_formatted_phone, utc_date
from cardflow.operators.aggregates import latest_per_key
from cardflow.operators.partitions import dealt_by
from cardflow.plans.changes import customer_as_of
from cardflow.plans.quality import VERSION_ORDER

BEGINNING, END = -(1 << 63), (1 << 63) - 1  # stand for periods without a start or an end, in microseconds


def transaction_customer_versions(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Each transaction with its customer's details as they were at the end of its day (UTC).

    ``history`` holds one chain of versions per ssn. Versions and transactions meet once per customer and day, so the
    search for the version in force handles at most one row per day of the calendar, however busy the
    customer is. The transactions are then joined by customer and day, which spreads busy customers over tasks.
    """
    used = transactions.where(F.col("txn_date").isNotNull() & F.col("ssn").isNotNull())
    starts = history.where(F.col("valid_from").isNotNull()).groupBy("ssn", utc_date(F.col("valid_from")).alias("txn_date")) \
        .agg(F.max("valid_from").alias("started"), F.lit(False).alias("used"))
    days = (starts.unionByName(used.select("ssn", "txn_date").distinct()
                               .withColumns({"started": F.lit(None).cast("timestamp"), "used": F.lit(True)}))
            .groupBy("ssn", "txn_date").agg(F.max("started").alias("started"), F.max("used").alias("used")))
    so_far = Window.partitionBy("ssn").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = days.withColumn("in_force", F.max("started").over(so_far)).where("used").select("ssn", "txn_date", "in_force")
    details = history.select(F.col("ssn").alias("of"), F.col("card_no").alias("card_on_file"), "street_address", "city", "state",
                             "zip", "valid_from")
    daily = in_force.join(details, (F.col("ssn") == F.col("of")) & F.col("in_force").eqNullSafe(F.col("valid_from"))) \
        .drop("of", "in_force")
    return used.join(daily, ["ssn", "txn_date"]).select(
        "txn_id", "txn_date", "ssn", "card_no", "txn_type", "amount", "card_on_file", "street_address", "city", "state",
        "zip", "valid_from")


def unbroken_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Periods (start, end) that touch or overlap within ``keys``, joined into the longest unbroken ones."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begun = periods.distinct().withColumn("fresh", F.when(before >= F.col("start"), 0).otherwise(1))
    run = F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (begun.withColumn("run", run).groupBy(*keys, "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run"))


def shared_identity_periods(history: DataFrame) -> DataFrame:
    """Pairs of customers who held the same card number or phone at the same time, and when.

    Periods are dealt into the calendar months they cover, between the first and the last change of who holds a value.
    Two periods are compared only in the month in which the later one starts, so each pair is found once, and a value
    that passes from hand to hand is not compared over its whole past.
    """
    held = history.select(
        "ssn", F.coalesce(F.unix_micros("valid_from"), F.lit(BEGINNING)).alias("start"),
        F.coalesce(F.unix_micros("valid_to"), F.lit(END)).alias("end"),
        F.explode(F.array(
            F.struct(F.lit("card_no").alias("field"), F.when(is_card_number("card_no"), F.col("card_no")).alias("value")),
            F.struct(F.lit("phone").alias("field"), F.when(is_formatted_phone("phone"), F.col("phone")).alias("value"))
        )).alias("held")).select("ssn", "start", "end", "held.field", "held.value").where("value is not null and start < end")
    changes = [F.when(F.col("start") > BEGINNING, F.col("start")), F.when(F.col("end") < END, F.col("end"))]
    shared = (held.groupBy("field", "value")
              .agg(F.min("ssn").alias("least"), F.max("ssn").alias("most"), F.coalesce(F.min(F.least(*changes)), F.lit(0)).alias("first"),
                   F.coalesce(F.max(F.greatest(*changes)), F.lit(0)).alias("last"))
              .where("least < most").drop("least", "most"))
    periods = unbroken_periods(held.join(shared, ["field", "value"]), ["field", "value", "first", "last", "ssn"])

    def month(micros) -> Column:
        day = F.timestamp_micros(F.greatest("first", F.least(micros, F.col("last"))))
        return F.year(day) * 12 + F.month(day)

    dealt = periods.withColumn("month", F.explode(F.sequence(month(F.col("start")), month(F.col("end")))))
    other = dealt.select("field", "value", "month", F.col("ssn").alias("ssn_b"), F.col("start").alias("start_b"), F.col("end").alias("end_b"))
    start, end = F.greatest("start", "start_b"), F.least("end", "end_b")
    return (dealt.join(other, ["field", "value", "month"])
            .where((F.col("ssn") < F.col("ssn_b")) & (start < end) & (F.col("month") == month(start)))
            .select("field", "value", F.col("ssn").alias("ssn_a"), "ssn_b",
                    F.when(start > BEGINNING, F.timestamp_micros(start)).alias("held_from"),
                    F.when(end < END, F.timestamp_micros(end)).alias("held_to")))


def card_bursts(transactions: DataFrame, quiet_days: int = 7) -> DataFrame:
    """Each card's use, split where more than ``quiet_days`` pass without any.

    Transactions are added up per card and day first, so a burst is put together from at most one row per day.
    Few are of the same card and day, so they are shuffled before they are added up.
    """
    n_rows = transactions.count()
    used = transactions.where(F.col("card_no").isNotNull() & F.col("txn_date").isNotNull()).select("card_no", "txn_date", "amount")
    days = (dealt_by(used, n_rows, "card_no", "txn_date").groupBy("card_no", "txn_date")
            .agg(F.count("*").alias("rows"), F.sum("amount").alias("spent")))
    # Days lie whole days apart, so half a day more keeps the last allowed day in the burst.
    burst = F.session_window(F.col("txn_date").cast("timestamp"), f"{24 * quiet_days + 12} hours")
    return (dealt_by(days, n_rows, "card_no").groupBy("card_no", burst.alias("burst"))
            .agg(F.min("txn_date").alias("first_date"), F.max("txn_date").alias("last_date"), F.count("*").alias("active_days"),
                 F.sum("rows").alias("n"), exact_sum("spent").alias("total")).drop("burst"))


def warehouse_changes(customers: DataFrame, edits: DataFrame, transactions: DataFrame, before, after) -> DataFrame:
    """Rows added and removed between two instants, per table and key.

    ``transactions`` carry ``ingested_at``. Every customer row counts +1 where it stands at ``after`` and -1 where it
    stands at ``before``, so equal rows cancel copy by copy. A transaction has one version at each instant, and both
    are found in one pass over the table.
    """
    people = None
    for instant, sign in ((before, -1), (after, 1)):
        rows = customer_as_of(customers, edits, instant).withColumn("sign", F.lit(sign))
        people = rows if people is None else people.unionByName(rows)
    columns = [c for c in people.columns if c != "sign"]
    moved = (people.groupBy(*columns).agg(F.sum("sign").alias("surplus")).where("surplus <> 0")
             .groupBy(F.lit("customers").alias("table_name"), F.col("ssn").alias("record_key"))
             .agg(F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("n_removed"),
                  F.sum(F.greatest("surplus", F.lit(0))).alias("n_added")))
    version = F.struct(*VERSION_ORDER)
    at = lambda instant: F.max(F.when(F.col("ingested_at") <= F.lit(instant), version))
    content = lambda name: F.when(F.col(name).isNotNull(), F.struct(*[F.col(f"{name}.{c}") for c in VERSION_ORDER if c != "ingested_at"]))
    versions = (transactions.groupBy("txn_id").agg(at(before).alias("old"), at(after).alias("new"))
                .where(~content("old").eqNullSafe(content("new"))))
    changed = versions.select(F.lit("transactions").alias("table_name"), F.col("txn_id").alias("record_key"),
                              F.col("old").isNotNull().cast("bigint").alias("n_removed"), F.col("new").isNotNull().cast("bigint").alias("n_added"))
    return moved.unionByName(changed)


def bill_adjustments(transactions: DataFrame, issue_day: int = 5) -> DataFrame:
    """Card bills that late or corrected transactions changed after they were issued.

    A month's bills are issued at midnight UTC on day ``issue_day`` of the next month, from the versions of the
    transactions that had landed before. ``transactions`` carry ``ingested_at``.
    """
    version = F.struct(*VERSION_ORDER)
    issued_at = F.date_add(F.add_months("billed", 1), issue_day - 1).cast("timestamp")
    months = transactions.where("txn_date is not null").select("txn_id", F.trunc("txn_date", "month").alias("billed")).distinct()
    issued = (months.join(transactions, "txn_id").where(F.col("ingested_at") < issued_at)
              .groupBy("txn_id", "billed").agg(F.max(version).alias("v"))
              .where(F.trunc("v.txn_date", "month") == F.col("billed"))
              .select("v.card_no", "billed", F.col("v.amount").alias("issued"), F.lit(None).cast("decimal(18,2)").alias("current")))
    current = (latest_per_key(transactions, "txn_id", VERSION_ORDER, VERSION_ORDER).where("txn_date is not null")
               .select("card_no", F.trunc("txn_date", "month").alias("billed"), F.lit(None).cast("decimal(18,2)").alias("issued"),
                       F.col("amount").alias("current")))
    zero = F.lit(0).cast("decimal(28,2)")
    bills = (issued.unionByName(current).where("card_no is not null").groupBy("card_no", "billed")
             .agg(F.coalesce(exact_sum("issued"), zero).alias("issued_bill"), F.coalesce(exact_sum("current"), zero).alias("current_bill")))
    return bills.where("issued_bill <> current_bill").select(
        "card_no", F.year("billed").alias("year"), F.month("billed").alias("month"), "issued_bill", "current_bill",
        (F.col("current_bill") - F.col("issued_bill")).cast("decimal(28,2)").alias("adjustment"))
