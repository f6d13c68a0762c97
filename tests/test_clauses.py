"""Small rules of the queries, with answers worked out by hand on made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardflow.functions.dates import parse_instant
from cardflow.plans.analytics import month_over_month_by_type
from cardflow.plans.cleaning import raw_month_filter
from cardflow.plans.requests import totals_by_branch_state, transactions_by_zip_month
from cardflow.sources.http_json import document_records


def test_instants_without_seconds_or_offset_minutes(spark):
    texts = ["2021-07-18T06:19Z", "2021-07-18T06:19:50-04", "2021-07-18T06:19+02", "2021-07-18 06:19", "2021-07-18T06:19:50.5-04:00", "2021-07-18"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, t string").orderBy("i").select(
        F.date_format(parse_instant("t"), "HH:mm:ss").alias("t")).collect()
    assert [r.t for r in rows] == ["06:19:00", "10:19:50", "04:19:00", "06:19:00", "10:19:50", None]


def test_text_date_parts_match_or_are_skipped(spark):
    raw = spark.createDataFrame([("2022", "11"), ("n/a", "11"), ("2022", None), ("2021", "11")], "year string, month string")
    assert raw_month_filter(raw, 2022, 11).count() == 1


def test_change_of_one_cent_in_a_large_total(spark):
    rows = [("Gas", 2022, 1, Decimal("100000000000000.00")), ("Gas", 2022, 2, Decimal("100000000000000.01"))]
    found = month_over_month_by_type(spark.createDataFrame(rows, "txn_type string, year int, month int, total decimal(28,2)"))
    assert found.where("month = 2").first().change_pct == pytest.approx(1e-14, rel=1e-9)


def test_empty_state_text_keeps_every_state_and_long_zips_are_accepted(spark):
    txns = spark.createDataFrame([(dt.date(2022, 11, 2), 7, 1, "Gas", 5, Decimal("2.00"))],
                                 "txn_date date, ssn long, branch_code long, txn_type string, txn_id long, amount decimal(18,2)")
    branches = spark.createDataFrame([(1, "PL")], "branch_code long, state string")
    names = spark.createDataFrame([("PL", "Plains")], "state_code string, state_name string")
    assert totals_by_branch_state(txns, branches, names, "").count() == 1
    people = spark.createDataFrame([(7, 123456)], "ssn long, zip int")
    assert transactions_by_zip_month(txns, people, 123456, 2022, 11).count() == 1


def test_document_elements_that_are_not_objects_fail():
    with pytest.raises(ValueError, match="element 1"):
        document_records([{"a": 1}, 5])
