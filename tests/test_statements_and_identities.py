"""Hand-computed answers for statements, landings, linked customers, masked copies and SQL questions."""

import datetime as dt
import hashlib
import hmac
from decimal import Decimal

from pyspark.sql import functions as F

from cardflow.functions.money import share_text
from cardflow.sources.warehouse import latest_version_path, store_tables
from cardflow import jobs
from cardflow.functions import share_text
from cardflow.operators import partitions
from cardflow.plans import analytics, cleaning, identities, quality
from cardflow.sources.views import register_views, run_sql
from conftest import data_dir
from helpers import area_codes_df, customers_df, raw_customer, raw_txn, txns_df


def test_share_text_rounds_the_exact_quotient(spark):
    cases = [("12.50", "100.00", "12.50%"), ("1.00", "3.00", "33.33%"), ("-3.10", "100.00", "-3.10%"),
             ("0.01", "200.00", "0.01%"), ("-0.01", "1000.00", "0.00%"), ("12.50", "1.00", "1250.00%"),
             ("5.00", "-20.00", "-25.00%"), ("9999999999999999.99", "0.01", "99999999999999999900.00%"),
             ("5.00", "0.00", None), (None, "1.00", None), ("1.00", None, None)]
    rows = [(i, a and Decimal(a), b and Decimal(b)) for i, (a, b, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "i int, a decimal(18,2), b decimal(28,2)")
    found = {r["i"]: r["s"] for r in df.select("i", share_text("a", "b").alias("s")).collect()}
    assert [found[i] for i in range(len(cases))] == [text for _, _, text in cases]


def test_statement_lines_follow_date_and_id(spark):
    rows = [raw_txn(3 << 20, d=2, value=10.0), raw_txn(5, d=2, value=30.0), raw_txn(9, d=1, value=60.0),
            raw_txn(5, d=2, value=30.0), raw_txn(6, m=2, value=None), raw_txn(7, card=None), raw_txn(8, m=None)]
    found = analytics.card_statements(cleaning.clean_transactions(txns_df(spark, rows))).orderBy("month_key", "line_no")
    assert [(r.month_key, r.line_no, r.day_key, r.txn_id, r.share_text) for r in found.collect()] == [
        ("202101", 1, "20210101", 9, "46.15%"), ("202101", 2, "20210102", 5, "23.08%"), ("202101", 3, "20210102", 5, "23.08%"),
        ("202101", 4, "20210102", 3 << 20, "7.69%"), ("202102", 1, "20210215", 6, None)]


def test_landing_report_fills_empty_days(spark):
    first, last = dt.datetime(2021, 1, 16, 12), dt.datetime(2021, 1, 18, 1)
    raw = txns_df(spark, [raw_txn(1, ingested=first), raw_txn(1, ingested=first), raw_txn(None, ingested=first),
                          raw_txn(1, ingested=last, value=None), raw_txn(2, ingested=last, m=2, d=30, value=-4.0)])
    clean = cleaning.clean_transactions(raw, keep_ingested=True)
    found = quality.daily_landing_report(raw, clean).orderBy("landed_on").collect()
    assert [tuple(r)[1:] for r in found] == [
        (3, 1, 1, 0, 0, 0, Decimal("20.00")), (0, 0, 0, 0, 0, 0, None), (2, 0, 2, 1, 1, 1, Decimal("-4.00"))]
    assert [r.landed_on.day for r in found] == [16, 17, 18]


def test_no_task_gets_more_ids_than_it_should_hold(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    rows = spark.range(8000).selectExpr("id txn_id", "'c' card_no", "date'2021-01-15' txn_date", "id ssn", "id branch_code", "'Gas' txn_type",
                                        "cast(1 as decimal(18,2)) amount", "timestamp'2021-01-16 12:00:00' ingested_at")
    twice = rows.unionByName(rows)
    for found in (quality.landing_days(twice, 16000), quality.transaction_id_repeats(twice)):
        held = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(held) == 8000 and max(held) <= 100


def test_links_carry_on_and_malformed_values_never_link(spark):
    card = "40000000000000{:02d}".format
    people = [raw_customer(5, credit_card_no=card(5), cust_phone="5550101", cust_email="a@b.co"),
              raw_customer(3, credit_card_no=card(3), cust_phone="5550102", cust_email="a@b.co"),
              raw_customer(9, credit_card_no=card(3), cust_phone="5550103", cust_email="c@d.co"),
              raw_customer(9, credit_card_no=card(3), cust_phone="5550103", cust_email="c@d.co"),
              raw_customer(1, credit_card_no="123", cust_phone=None, cust_email="none"),
              raw_customer(2, credit_card_no="123", cust_phone=None, cust_email="none")]
    found = identities.linked_customers(cleaning.clean_customers(customers_df(spark, people), area_codes_df(spark)))
    assert sorted(map(tuple, found.collect())) == [(3, 3, 3), (5, 3, 3), (9, 3, 3)]


def test_tokens_are_keyed_digests(spark):
    secret = "made up for this test"
    df = spark.createDataFrame([(7,), (None,)], "ssn bigint")
    tokens = identities.with_token_key(df, secret).select(identities.keyed_token(F.col("ssn"), "ssn"))
    found = [r[0] for r in tokens.collect()]
    key = hashlib.sha256(secret.encode()).digest()
    assert found == [hmac.new(key, b"ssn:7", "sha256").hexdigest(), None]
    plans = tokens._jdf.queryExecution().toString().lower() + tokens._jdf.queryExecution().analyzed().toJSON().lower()
    for pad in (0, 0x36, 0x5C):
        padded = bytes(k ^ pad for k in key)
        assert padded.hex()[:16] not in plans and str(list(padded[:4]))[1:-1] not in plans


def test_masked_copy_keeps_rows_and_joins(spark):
    source = data_dir("odd")
    masked = jobs.masked_warehouse(spark, source, secret="made up for this test")
    plain = jobs.Inputs(spark, source).transactions
    assert masked.columns == ["customer_token", "card_token", "txn_date", "branch_code", "txn_type", "amount", "txn_id"]
    assert masked.count() == plain.count()
    distinct = [F.count_distinct(c) for c in ("customer_token", "card_token")]
    assert tuple(masked.agg(*distinct).first()) == tuple(plain.agg(F.count_distinct("ssn"), F.count_distinct("card_no")).first())


def test_question_values_are_bound(spark):
    register_views({"branches": spark.createDataFrame([("O'Neil ' OR 1=1",), ("other",)], "name string")})
    assert run_sql(spark, "SELECT name FROM branches WHERE name = :name", name="O'Neil ' OR 1=1").count() == 1


def test_shares_of_enormous_amounts_stay_exact(spark):
    rows = spark.sql("select cast(p as decimal(18,2)) p, cast(w as decimal(28,2)) w from values "
                     "('1.25', '10.00'), ('-0.01', '3.00'), ('0.01', '-999999999999.99'), ('1000000000000.00', '3.00'), "
                     "('999999999999.99', '0.01'), ('5.00', '0.00') as t(p, w)")
    found = [r[0] for r in rows.select(share_text("p", "w")).collect()]
    assert found == ["12.50%", "-0.33%", "0.00%", "33333333333333.33%", "9999999999999900.00%", None]


def test_tables_stored_together_are_packed_and_committed_at_once(spark, tmp_path):
    tables = {"a": spark.range(3), "b": spark.range(5)}
    paths = store_tables(spark, tables, str(tmp_path))
    assert [spark.read.parquet(paths[name]).count() for name in "ab"] == [3, 5]
    assert spark.read.parquet(latest_version_path(spark, str(tmp_path))).groupBy("table_name").count().count() == 2
    assert all(".zstd." in f.name for f in tmp_path.rglob("part-*"))
