"""Streams that watch cards and accounts over days: alerts for silent cards, and spending after record changes.

Both keep only what can still matter. Landed files may be out of order by up to ``DISORDER_DAYS``; rows that
land within that time of the newest one are never dropped, whatever the order of the files. What is kept is
stored anew with every batch, as the version after the batch's number, so a replayed batch starts from the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions import exact_sum, utc_date, utc_midnight_micros
from cardflow.plans.changes import accepted_changes, validate_customer_changes
from cardflow.plans.cleaning import clean_transactions
from cardflow.session import join_path
from cardflow.sources.warehouse import latest_version_path, read_batch_log, read_path, store_version, write_batch
from cardflow.streaming.jobs import run_to_end
from cardflow.streaming.sources import read_landed_stream

DISORDER_DAYS = 30
# Earlier than any date, in days since 1970.
NO_DAY = -1_000_000


def _kept(spark: SparkSession, root: str, schema: str, upto: int | None = None) -> DataFrame:
    """What the batches before number ``upto`` (or all) left to keep."""
    path = latest_version_path(spark, root, upto)
    return spark.createDataFrame([], schema) if path is None else read_path(spark, path)


def _day(instant: str) -> Column:
    return F.unix_date(utc_date(F.col(instant)))


def _landed_in_time(lateness_days: int) -> Column:
    return F.coalesce(F.unix_micros("ingested_at") < utc_midnight_micros(F.col("txn_date"), lateness_days + 1), F.lit(False))


USES_SCHEMA, CLOCK_SCHEMA = "card_no string, day int", "today int"


def silent_cards(spark: SparkSession, source: str, table_path: str, checkpoint: str, silence_days: int = 90,
                 lateness_days: int = 3, max_files_per_trigger: int | None = None) -> DataFrame:
    """Cards that fell silent: (card_no, last_used, silent_on), one row for each time.

    A card's days of use are kept until they are settled, that is until everything has landed that could still count
    within ``silence_days`` after them. A settled day without a later use in that time is an alert, appended to the log
    of alerts even if the card never returns. The days whose time is up but which files out of order
    could still change are judged when the result is read. Uses that land more than ``lateness_days`` after their day don't count.
    """
    uses_root, clock_root, log_root = (join_path(table_path, part) for part in ("uses", "clock", "alerts"))
    landed = read_landed_stream(spark, source, max_files_per_trigger)
    # Every landed row moves the clock on, so rows without an id lose their date here instead of being left out.
    number = F.col("transaction_id").try_cast("bigint")
    dated = landed.withColumns({"month": F.when(number.isNotNull(), F.col("month")), "transaction_id": F.coalesce(number, F.lit(0))})
    used = clean_transactions(dated, keep_ingested=True).select(
        F.when(_landed_in_time(lateness_days), F.col("card_no")).alias("card_no"), F.unix_date("txn_date").alias("day"), _day("ingested_at").alias("today"))

    def judged(uses: DataFrame, today: int) -> DataFrame:
        """``uses`` with whether their time is up on day ``today``, and whether a use follows in that time."""
        following = F.lead("day").over(Window.partitionBy("card_no").orderBy("day"))
        return uses.select("card_no", "day", (F.col("day") + silence_days + lateness_days + 1 <= today).alias("settled"),
                           F.coalesce(following <= F.col("day") + silence_days, F.lit(False)).alias("followed"))

    def watch(batch: DataFrame, batch_id: int) -> None:
        clock = _kept(spark, clock_root, CLOCK_SCHEMA, batch_id).unionByName(batch.select("today")).agg(F.max("today").alias("today"))
        today = read_path(spark, store_version(spark, clock.coalesce(1), clock_root, batch_id + 1)).first().today
        uses = _kept(spark, uses_root, USES_SCHEMA, batch_id).unionByName(batch.where("card_no is not null").select("card_no", "day")).distinct()
        days = judged(uses, (NO_DAY if today is None else today) - DISORDER_DAYS).where("not settled or not followed")
        checked = read_path(spark, write_batch(spark, days, join_path(table_path, "checked"), batch_id))
        write_batch(spark, checked.where("settled").select("card_no", "day"), log_root, batch_id)
        store_version(spark, checked.where("not settled").select("card_no", "day"), uses_root, batch_id + 1)

    run_to_end(used.writeStream.foreachBatch(watch), checkpoint)
    today = _kept(spark, clock_root, CLOCK_SCHEMA).agg(F.max("today")).first()[0]
    due = judged(_kept(spark, uses_root, USES_SCHEMA), NO_DAY if today is None else today).where("settled and not followed")
    alerts = read_batch_log(spark, log_root, spark.createDataFrame([], USES_SCHEMA).schema).select("card_no", "day").unionByName(due.select("card_no", "day"))
    return alerts.select("card_no", F.date_from_unix_date("day").alias("last_used"),
                         F.date_from_unix_date(F.col("day") + silence_days).alias("silent_on"))


EDITS_SCHEMA = "seq bigint, ssn bigint, field string, submitted_at timestamp"
SPENT_SCHEMA = "ssn bigint, txn_date date, n bigint, total decimal(28,2)"
CLOCKS_SCHEMA = "edited_until int, spent_until int"


def spending_after_edits(spark: SparkSession, edits_source: str, transactions_source: str, customers: DataFrame, table_path: str,
                         checkpoint: str, days: int = 3, lateness_days: int = 3, max_files_per_trigger: int | None = None) -> DataFrame:
    """Spending within ``days`` days after each accepted edit of a customer record: (seq, ssn, field, submitted_at, n, total).

    Edits and transactions are two streams, and either may run ahead. Transactions are added up per customer and day, so
    a busy customer with many edits costs one row per edit and day, never one per edit and transaction. Each side's rows
    are kept only until the other stream's clock has passed everything they could match. What each batch
    adds to an edit is logged, and added up when read.
    """
    edits_root, spent_root, clock_root, log_root = (join_path(table_path, part) for part in ("edits", "spent", "clocks", "found"))
    edits = read_landed_stream(spark, edits_source, max_files_per_trigger).select(
        F.lit(True).alias("is_edit"), "seq", "ssn", "field", "new_value", "submitted_at")
    landed = clean_transactions(read_landed_stream(spark, transactions_source, max_files_per_trigger), keep_ingested=True)
    spent = landed.where(_landed_in_time(lateness_days)).select(F.lit(False).alias("is_edit"), "ssn", "txn_date", "amount", "ingested_at")
    known = customers.select("ssn").where(F.col("ssn").isNotNull()).distinct()

    def match(batch: DataFrame, batch_id: int) -> None:
        before = _kept(spark, clock_root, CLOCKS_SCHEMA, batch_id).agg(F.max("edited_until").alias("edited_until"), F.max("spent_until").alias("spent_until"))
        moved = batch.select(F.when(F.col("is_edit"), _day("submitted_at")).alias("edited_until"), _day("ingested_at").alias("spent_until"))
        clocks = before.unionByName(moved).agg(F.max("edited_until").alias("edited_until"), F.max("spent_until").alias("spent_until"))
        now = read_path(spark, store_version(spark, clocks.coalesce(1), clock_root, batch_id + 1)).first()
        # New rows of a stream aren't older than these days.
        edited_before, edited_until, spent_until = (
            (NO_DAY if day is None else day) - DISORDER_DAYS for day in (before.first().edited_until, now.edited_until, now.spent_until))

        old_edits = _kept(spark, edits_root, EDITS_SCHEMA, batch_id)
        new_edits = batch.where("is_edit").select("seq", "ssn", "field", "new_value", "submitted_at")
        accepted = (accepted_changes(validate_customer_changes(new_edits, known)).select("seq", "ssn", "field", "submitted_at")
                    .where(_day("submitted_at") >= edited_before))
        # Copies of an edit count once, whenever they land.
        both = (old_edits.withColumn("is_new", F.lit(False)).unionByName(accepted.withColumn("is_new", F.lit(True)))
                .groupBy("seq", "submitted_at").agg(F.min(F.struct("is_new", "ssn", "field")).alias("first")).select("seq", "submitted_at", "first.*"))
        edits_now = read_path(spark, write_batch(spark, both, join_path(table_path, "checked"), batch_id))

        old_spent = _kept(spark, spent_root, SPENT_SCHEMA, batch_id)
        new_spent = (batch.where("not is_edit and ssn is not null").groupBy("ssn", "txn_date")
                     .agg(F.count(F.lit(1)).alias("n"), exact_sum("amount").alias("total")))
        per_day = edits_now.withColumn("txn_date", F.explode(F.sequence(utc_date("submitted_at"), F.date_add(utc_date("submitted_at"), days))))
        found = (per_day.join(new_spent, ["ssn", "txn_date"])
                 .unionByName(per_day.where("is_new").join(old_spent, ["ssn", "txn_date"]))
                 .groupBy("seq", "ssn", "field", "submitted_at").agg(F.sum("n").alias("n"), exact_sum("total").alias("total")))
        write_batch(spark, found, log_root, batch_id)

        last_landing = _day("submitted_at") + days + lateness_days + 1
        store_version(spark, edits_now.where((last_landing >= spent_until) | (_day("submitted_at") >= edited_until)).drop("is_new"),
                      edits_root, batch_id + 1)
        open_day = F.unix_date("txn_date") >= edited_until
        recent = (batch.where("not is_edit and ssn is not null").where(open_day).groupBy("ssn", "txn_date")
                  .agg(F.count(F.lit(1)).alias("n"), exact_sum("amount").alias("total")))
        store_version(spark, old_spent.where(open_day).unionByName(recent), spent_root, batch_id + 1)

    run_to_end(edits.unionByName(spent, allowMissingColumns=True).writeStream.foreachBatch(match), checkpoint)
    schema = spark.createDataFrame([], f"{EDITS_SCHEMA}, n bigint, total decimal(28,2)").schema
    return (read_batch_log(spark, log_root, schema).groupBy("seq", "ssn", "field", "submitted_at")
            .agg(F.sum("n").alias("n"), exact_sum("total").alias("total")))
