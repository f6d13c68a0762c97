"""Streams: results equal the batch answer however the input is split and restarted."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from cardflow.plans import changes, quality, requests
from cardflow.plans.cleaning import clean_customers, clean_transactions
from cardflow.plans.inputs import Inputs
from cardflow.sources.warehouse import read_latest_version
from cardflow.streaming import alerts
from cardflow.streaming import jobs as streams
from compare import compare
from conftest import data_dir
from helpers import area_codes_df, customers_df, raw_customer, raw_txn, same_rows, txns_df


def land_in_parts(spark, df, order_col, folder, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order and return the file names."""
    staging = os.path.join(folder, "staging")
    df.repartitionByRange(parts, order_col).write.parquet(staging)
    return staging, sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))


def arrive(staging, landing, names):
    os.makedirs(landing, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(staging, n), os.path.join(landing, n))


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("landing"))
    source = Inputs(spark, data_dir("sf0.01"))
    staging, names = land_in_parts(spark, source.raw_transactions, "ingested_at", base, 5)
    return {"base": base, "staging": staging, "names": names, "inputs": source}


def run_twice(landed, job, tmp_path, **kw):
    """Run a stream over the first files, stop, let the rest arrive, and run again."""
    landing = str(tmp_path / "landing")
    root, ck = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    arrive(landed["staging"], landing, landed["names"][:2])
    job(landing, root, ck, **kw)
    arrive(landed["staging"], landing, landed["names"][2:])
    job(landing, root, ck, **kw)
    return job(landing, root, ck, **kw)  # a rerun with nothing new changes nothing


def test_ingest_exactly_once(spark, landed, tmp_path):
    out = run_twice(landed, lambda s, r, c: streams.ingest_transactions(spark, s, r, c, 1), tmp_path)
    expect = clean_transactions(landed["inputs"].raw_transactions, keep_ingested=True)
    assert same_rows(out, expect)


@pytest.mark.parametrize("compact_every", [1, 2, 100, None])
def test_latest_upsert(spark, landed, tmp_path, compact_every):
    out = run_twice(landed, lambda s, r, c: streams.upsert_latest_transactions(spark, s, r, c, 1, compact_every),
                    tmp_path)
    expect = quality.latest_transactions(landed["inputs"].transactions_with_arrival)
    assert same_rows(out, expect)


def test_type_totals(spark, landed, tmp_path):
    out = run_twice(landed, lambda s, r, c: streams.type_totals(spark, s, r, c, 1), tmp_path)
    tx = landed["inputs"].transactions
    expect = tx.groupBy("txn_type").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(28,2)").alias("total"))
    assert same_rows(out, expect)


def test_daily_totals_with_lateness(spark, landed, tmp_path):
    out = run_twice(landed, lambda s, r, c: streams.daily_type_totals(spark, s, r, c, 3, 1), tmp_path)
    tx = landed["inputs"].transactions_with_arrival
    on_time = tx.where(F.col("txn_date").isNotNull()
                       & (F.col("ingested_at") < F.to_timestamp(F.date_add("txn_date", 4))))
    expect = on_time.groupBy("txn_date", "txn_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(28,2)").alias("total"))
    assert same_rows(out.select(*expect.columns), expect)


def test_monthly_bills(spark, landed, tmp_path):
    out = run_twice(landed, lambda s, r, c: streams.monthly_bills(spark, s, r, c, 1), tmp_path)
    expect = requests.monthly_bills_all(landed["inputs"].transactions)
    assert same_rows(out.select(*expect.columns), expect)


@pytest.mark.parametrize("compact_every", [1, 3, None])
def test_edit_stream_matches_bulk(spark, tmp_path, compact_every):
    source = Inputs(spark, data_dir("sf0.01"))
    staging, names = land_in_parts(spark, source.account_edits, "seq", str(tmp_path), 4)
    landing = str(tmp_path / "edits")
    root, ck = str(tmp_path / "state"), str(tmp_path / "ck")
    arrive(staging, landing, names[:1])
    streams.apply_edit_stream(spark, landing, source.customers, root, ck, 1, compact_every)
    arrive(staging, landing, names[1:])
    out = streams.apply_edit_stream(spark, landing, source.customers, root, ck, 1, compact_every)
    expect = changes.apply_customer_changes(source.customers, source.account_edits)
    assert same_rows(out, expect)
    from cardflow.sources.warehouse import read_batch_log
    rejected = read_batch_log(spark, os.path.join(root, "rejected"),
                              changes.validate_customer_changes(source.account_edits, source.customers)
                              .drop("submitted_at").schema).drop("batch")
    checked = changes.validate_customer_changes(source.account_edits, source.customers)
    assert same_rows(rejected, checked.where("reject_reason IS NOT NULL").drop("submitted_at"))


@pytest.mark.parametrize("files", [1, 3])
def test_every_run_stores_the_customers_table(spark, tmp_path, files):
    people = clean_customers(customers_df(spark, [raw_customer(1), raw_customer(2)]), area_codes_df(spark))
    at = dt.datetime(2022, 1, 2)
    edits = spark.createDataFrame(
        [(1, 1, "cust_city", "Ghent", at), (2, 1, "cust_city", "Bruges", at), (3, 2, "cust_zip", "bad", at),
         (4, 9, "cust_city", "Ghent", at)], "seq long, ssn long, field string, new_value string, submitted_at timestamp")
    staging, _ = land_in_parts(spark, edits, "seq", str(tmp_path), files)
    root = str(tmp_path / "state")
    returned = streams.apply_edit_stream(spark, staging, people, root, str(tmp_path / "ck"), 1)
    stored = read_latest_version(spark, os.path.join(root, "customers"))
    assert {r.ssn: r.city for r in stored.collect()} == {1: "Bruges", 2: "Town"}
    assert same_rows(returned, stored)


def test_compaction_is_size_based(spark, tmp_path):
    from cardflow.sources.warehouse import store_version, write_batch
    base_root, log_root = str(tmp_path / "base"), str(tmp_path / "log")
    rows = spark.range(2000).selectExpr("id AS txn_id", "CAST(id * 7 AS STRING) AS note")
    # No base yet: a lone batch is left as it is, a second one starts the base.
    write_batch(spark, rows.limit(10), log_root, 0)
    assert not streams.compaction_due(spark, base_root, log_root, 0)
    write_batch(spark, rows.limit(10), str(tmp_path / "other"), 0)
    write_batch(spark, rows.limit(10), str(tmp_path / "other"), 1)
    assert streams.compaction_due(spark, base_root, str(tmp_path / "other"), 1)
    store_version(spark, rows, base_root, 1)
    # A small batch after a large base waits; enough batches together are folded.
    write_batch(spark, rows.limit(10), log_root, 1)
    assert not streams.compaction_due(spark, base_root, log_root, 1, compact_ratio=0.9)
    assert streams.compaction_due(spark, base_root, log_root, 1, compact_ratio=0.0)
    for batch in range(2, 12):
        write_batch(spark, rows, log_root, batch)
    assert streams.compaction_due(spark, base_root, log_root, 11, compact_ratio=0.9)
    # A fixed batch count overrides the size rule.
    assert not streams.compaction_due(spark, base_root, log_root, 11, compact_every=5)
    assert streams.compaction_due(spark, base_root, log_root, 9, compact_every=5)


def test_a_use_in_a_file_out_of_order_prevents_the_alert(spark, tmp_path):
    at = lambda day: dt.datetime(2021, 1, 1, 12) + dt.timedelta(days=day)
    use = lambda card, day: raw_txn(day, at(day).year, at(day).month, at(day).day, card, ingested=at(day))
    landing = str(tmp_path / "landing")
    for i, row in enumerate((use("A", 0), use("B", 110), use("B", 111), use("A", 90))):
        txns_df(spark, [row]).coalesce(1).write.mode("append").parquet(landing)
        found = alerts.silent_cards(spark, landing, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
        days = [(r.card_no, r.last_used.isoformat()) for r in found.collect()]
        assert days == ([("A", "2021-01-01")] if i in (1, 2) else [])


def test_a_busy_customer_costs_one_row_per_edit(spark, tmp_path):
    people = clean_customers(customers_df(spark, [raw_customer(1)]), area_codes_df(spark))
    edits, spent = str(tmp_path / "edits"), str(tmp_path / "spent")
    spark.createDataFrame([(i, 1, "cust_city", f"Ghent {'ab'[i % 2]}", dt.datetime(2021, 1, 14, 9)) for i in (1, 2, 3, 3)],
                          "seq long, ssn long, field string, new_value string, submitted_at timestamp").write.parquet(edits)
    txns_df(spark, [raw_txn(i, d=15 + i % 2, ingested=dt.datetime(2021, 1, 17)) for i in range(40)]).write.parquet(spent)
    table = str(tmp_path / "table")
    found = alerts.spending_after_edits(spark, edits, spent, people, table, str(tmp_path / "checkpoint"))
    assert sorted((r.seq, r.n, int(r.total)) for r in found.collect()) == [(1, 40, 400), (2, 40, 400), (3, 40, 400)]
    assert spark.read.option("recursiveFileLookup", True).parquet(os.path.join(table, "found")).count() == 3
