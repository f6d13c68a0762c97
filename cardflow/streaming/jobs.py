"""Structured Streaming jobs over landed transactions and customer edits.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off, and writes its results from ``foreachBatch`` in a layout that
makes a replayed batch harmless:

* small results (totals per type) are a new committed version per batch;
* month-keyed results (daily totals, monthly bills) rewrite only the month
  partitions a batch touched, as a new version of those partitions;
* results keyed by random ids (latest transaction per id, winning customer
  edits) append one log folder per batch and fold the log into a compacted
  base once the log has grown to a set share of the base, so a batch never
  rewrites the whole table and each row is rewritten a bounded number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions import exact_sum, round_total, utc_midnight_micros
from cardflow.operators.aggregates import latest_per_key
from cardflow.plans import changes as change_plans
from cardflow.plans.cleaning import clean_transactions
from cardflow.plans.quality import VERSION_ORDER
from cardflow.plans.warehouse import MONTH_PARTITION, with_month_partition
from cardflow.session import join_path
from cardflow.sources.warehouse import (attempt_bytes, batch_paths, latest_version_path, merge_into_partitions,
                                        read_batch_log, read_partition_versions, read_path, store_table, store_version,
                                        write_batch)
from cardflow.streaming.sources import read_landed_stream


def run_to_end(writer, checkpoint: str) -> None:
    """Start a stream, let it consume everything that has landed, and stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _commit_version(spark: SparkSession, df: DataFrame, root: str, batch_id: int) -> str:
    """Commit the result of batch ``batch_id`` as version ``batch_id + 1``."""
    return store_version(spark, df, root, batch_id + 1)


def read_current(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest committed version of a stream result (empty before the first batch)."""
    path = latest_version_path(spark, root)
    return spark.createDataFrame([], schema) if path is None else read_path(spark, path)


# ---------------------------------------------------------------- transactions

TRANSACTIONS_SCHEMA = ("card_no string, txn_date date, ssn bigint, branch_code bigint, txn_type string, "
                       "amount decimal(18,2), txn_id bigint, ingested_at timestamp")


# Files a batch may write into one month's folder, however many tasks it has.
FILES_PER_MONTH = 8


def ingest_transactions(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean newly landed transactions and append them to the stored table, exactly once.

    The file sink records every committed batch in its own log, so a restart
    neither loses nor repeats rows. The table is partitioned by transaction month;
    rows are dealt by month and a hash of their id first, so files stay few.
    """
    cleaned = clean_transactions(read_landed_stream(spark, source, max_files_per_trigger), keep_ingested=True)
    dealt = with_month_partition(cleaned).repartition(MONTH_PARTITION, F.pmod(F.xxhash64("txn_id"), F.lit(FILES_PER_MONTH)))
    writer = (dealt.writeStream.format("parquet").outputMode("append")
              .partitionBy(MONTH_PARTITION).option("path", table_path))
    run_to_end(writer, checkpoint)
    return read_path(spark, table_path).drop(MONTH_PARTITION).select(*[
        c.split(" ")[0] for c in TRANSACTIONS_SCHEMA.split(", ")])


def _base_upto(spark: SparkSession, base_root: str, upto: int | None) -> tuple[str | None, int]:
    """Newest compacted base covering batches up to ``upto``, and the last batch it covers."""
    path = latest_version_path(spark, base_root, None if upto is None else upto + 1)
    if path is None:
        return None, -1
    version = int(path.rstrip("/").split("/v=")[-1].split("/")[0])
    return path, version - 1


# Share of the base's size the batches after it must reach before they are folded
# into a new base. The base then grows by this factor at each fold, so a row is
# rewritten about (1 + r) / r times over the table's life (5 for 0.25) instead of
# once every few batches, and a view reads at most this share on top of the base.
COMPACT_RATIO = 0.25


def compaction_due(spark: SparkSession, base_root: str, log_root: str, batch_id: int,
                   compact_every: int | None = None, compact_ratio: float = COMPACT_RATIO) -> bool:
    """Whether batch ``batch_id`` should fold the log into a new base.

    With ``compact_every`` the rule is every that many batches. Otherwise it is
    size-based: the bytes of the committed batches after the newest base (up to
    ``batch_id``) must reach ``compact_ratio`` times the base's bytes. Before
    any base exists, a lone batch is not folded: it already holds one row per
    key, so folding it would only copy it. Folder sizes come from the file
    system, so no data is read to decide.
    """
    if compact_every is not None:
        return (batch_id + 1) % compact_every == 0
    base, covered = _base_upto(spark, base_root, batch_id)
    pending = [attempt_bytes(spark, path) for _, path in batch_paths(spark, log_root, covered, batch_id)]
    if base is None:
        return len(pending) >= 2
    return sum(pending) > 0 and sum(pending) >= compact_ratio * attempt_bytes(spark, base)


LATEST_SCHEMA = ("txn_id bigint, card_no string, txn_date date, ssn bigint, branch_code bigint, "
                 "txn_type string, amount decimal(18,2), ingested_at timestamp")


def latest_transactions_view(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """Current row per transaction id: the newest compacted base plus every later batch.

    ``upto`` limits the view to batches at or before that batch id.
    """
    cols = [c.split(" ")[0] for c in LATEST_SCHEMA.split(", ")]
    base_root, log_root = join_path(root, "base"), join_path(root, "log")
    base, covered = _base_upto(spark, base_root, upto)
    later = read_batch_log(spark, log_root, spark.createDataFrame([], LATEST_SCHEMA).schema,
                           covered, upto).select(*cols)
    rows = later if base is None else read_path(spark, base).select(*cols).unionByName(later)
    return latest_per_key(rows, "txn_id", VERSION_ORDER, VERSION_ORDER).select(*cols)


def upsert_latest_transactions(spark: SparkSession, source: str, root: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, compact_every: int | None = None,
                               compact_ratio: float = COMPACT_RATIO) -> DataFrame:
    """Keep one current row per transaction id as corrections land.

    Each micro-batch is reduced to its newest version per id and written into its
    own log folder, so a batch costs work in proportion to its size whatever the
    table size. The log is folded into a new base version when it reaches
    ``compact_ratio`` of the base's size (or every ``compact_every`` batches, if
    given). The current table is the newest version per id over the base and
    the later batches; a replayed batch rewrites the same folders.
    """
    cleaned = clean_transactions(read_landed_stream(spark, source, max_files_per_trigger), keep_ingested=True)
    cols = [c.split(" ")[0] for c in LATEST_SCHEMA.split(", ")]
    log_root, base_root = join_path(root, "log"), join_path(root, "base")

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch.select(*cols), "txn_id", VERSION_ORDER, VERSION_ORDER).select(*cols)
        write_batch(spark, newest, log_root, batch_id)
        if compaction_due(spark, base_root, log_root, batch_id, compact_every, compact_ratio):
            _commit_version(spark, latest_transactions_view(spark, root, batch_id), base_root, batch_id)

    run_to_end(cleaned.writeStream.foreachBatch(merge), checkpoint)
    return latest_transactions_view(spark, root)


TYPE_TOTALS_SCHEMA = "txn_type string, n bigint, total decimal(28,2)"


def type_totals(spark: SparkSession, source: str, root: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count and total per type; the state store keeps the totals between batches."""
    cleaned = clean_transactions(read_landed_stream(spark, source, max_files_per_trigger))
    totals = cleaned.groupBy("txn_type").agg(F.count(F.lit(1)).alias("n"), exact_sum("amount").alias("total"))

    def store(batch: DataFrame, batch_id: int) -> None:
        _commit_version(spark, batch, root, batch_id)

    run_to_end(totals.writeStream.outputMode("complete").foreachBatch(store), checkpoint)
    return read_current(spark, root, TYPE_TOTALS_SCHEMA)


DAILY_SCHEMA = "txn_date date, txn_type string, n bigint, total decimal(28,2)"


def daily_type_totals(spark: SparkSession, source: str, root: str, checkpoint: str, lateness_days: int = 3,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-day, per-type totals; a row counts only if it landed before its day closed.

    A day closes at midnight UTC ``lateness_days + 1`` days after it starts; later
    rows are left out by that rule alone, so the result does not depend on how the
    stream is cut into batches. Changed totals are merged into the stored table,
    which is partitioned by month so a batch rewrites only the months it touched.
    """
    cleaned = clean_transactions(read_landed_stream(spark, source, max_files_per_trigger), keep_ingested=True)
    on_time = cleaned.where(F.col("txn_date").isNotNull() & (
        F.unix_micros("ingested_at") < utc_midnight_micros(F.col("txn_date"), lateness_days + 1)))
    totals = on_time.groupBy("txn_date", "txn_type").agg(F.count(F.lit(1)).alias("n"),
                                                          exact_sum("amount").alias("total"))
    stored_schema = DAILY_SCHEMA + ", txn_month string"

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("txn_month", F.date_format("txn_date", "yyyy-MM"))
        merge_into_partitions(spark, updates, root, batch_id + 1, ["txn_date", "txn_type"], ["txn_month"],
                              stored_schema)

    run_to_end(totals.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    current = read_partition_versions(spark, root, ["txn_month"], stored_schema)
    return current.select("txn_date", "txn_type", "n", "total")


BILLS_SCHEMA = "card_no string, year int, month int, n bigint, monthly_bill decimal(28,2)"


def monthly_bills(spark: SparkSession, source: str, root: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Every card's monthly bill, kept current; late rows of any age update their month.

    The stored bills are partitioned by (year, month); each batch rewrites only the
    months it changed, as a new committed version of those partitions.
    """
    cleaned = clean_transactions(read_landed_stream(spark, source, max_files_per_trigger))
    rows = cleaned.where(F.col("card_no").isNotNull() & F.col("txn_date").isNotNull())
    bills = (rows.groupBy("card_no", F.year("txn_date").alias("year"), F.month("txn_date").alias("month"))
             .agg(F.count(F.lit(1)).alias("n"), round_total(F.sum("amount")).alias("monthly_bill")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_partitions(spark, batch, root, batch_id + 1, ["card_no", "year", "month"], ["year", "month"],
                              BILLS_SCHEMA)

    run_to_end(bills.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return read_partition_versions(spark, root, ["year", "month"], BILLS_SCHEMA).select(
        "card_no", "year", "month", "n", "monthly_bill")


# ---------------------------------------------------------------- customer edits

WINNERS_SCHEMA = "ssn bigint, field string, seq bigint, clean_value string, submitted_at timestamp"
WINNER_COLUMNS = ["ssn", "field", "seq", "clean_value", "submitted_at"]


def _fold_winners(edits: DataFrame) -> DataFrame:
    """Per (ssn, field): the value of the greatest seq, and the newest submission time seen."""
    return edits.groupBy("ssn", "field").agg(
        F.max_by("clean_value", "seq").alias("clean_value"), F.max("seq").alias("seq"),
        F.max("submitted_at").alias("submitted_at")).select(*WINNER_COLUMNS)


def edit_winners_view(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """Winning accepted edit per (ssn, field): the newest compacted winners plus later batches."""
    base_root, log_root = join_path(root, "winners"), join_path(root, "accepted")
    base, covered = _base_upto(spark, base_root, upto)
    later = read_batch_log(spark, log_root, spark.createDataFrame([], WINNERS_SCHEMA).schema,
                           covered, upto).select(*WINNER_COLUMNS)
    pool = later if base is None else read_path(spark, base).select(*WINNER_COLUMNS).unionByName(later)
    return _fold_winners(pool)


def apply_edit_stream(spark: SparkSession, edits_source: str, customers: DataFrame, root: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      compact_every: int | None = None, compact_ratio: float = COMPACT_RATIO) -> DataFrame:
    """Apply customer edits as they arrive and keep the customers table current.

    Each batch is validated once against the customers table and stored. Rejected
    edits go to a log with their reasons, and accepted edits to a log of their own,
    so a batch costs work in proportion to its size. When the accepted log reaches
    ``compact_ratio`` of the stored winners' size (or every ``compact_every``
    batches, if given), it is folded into the winning edit per (ssn, field)
    (greatest seq, newest submission time alongside). Every run ends by storing a
    new version of the customers table, the winners applied to the loaded customers,
    so copies, batch boundaries and restarts change nothing. Returns that version.
    """
    edits = read_landed_stream(spark, edits_source, max_files_per_trigger) \
        .select("seq", "ssn", "field", "new_value", "submitted_at")
    known = customers.select("ssn").where(F.col("ssn").isNotNull()).distinct()
    winners_root = join_path(root, "winners")

    def process(batch: DataFrame, batch_id: int) -> None:
        checked = read_path(spark, write_batch(spark, change_plans.validate_customer_changes(batch, known),
                                               join_path(root, "checked"), batch_id))
        write_batch(spark, checked.where(F.col("reject_reason").isNotNull()).drop("submitted_at"),
                    join_path(root, "rejected"), batch_id)
        accepted = checked.where(F.col("reject_reason").isNull()) \
            .select("ssn", "field", "seq", "clean_value", "submitted_at")
        write_batch(spark, _fold_winners(accepted), join_path(root, "accepted"), batch_id)
        if compaction_due(spark, winners_root, join_path(root, "accepted"), batch_id, compact_every,
                          compact_ratio):
            _commit_version(spark, edit_winners_view(spark, root, batch_id), winners_root, batch_id)

    run_to_end(edits.writeStream.foreachBatch(process), checkpoint)
    current = change_plans.apply_changes(customers, edit_winners_view(spark, root))
    return read_path(spark, store_table(spark, current, join_path(root, "customers")))
