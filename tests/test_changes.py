"""Customer edits: rejection reasons, last edit wins, repeatable application, history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.plans import changes, cleaning
from helpers import area_codes_df, customers_df, raw_customer, same_rows

T0 = dt.datetime(2022, 1, 1, 12, 0, 0)


def edits_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ACCOUNT_EDITS)


def setup(spark):
    cust = cleaning.clean_customers(customers_df(spark, [raw_customer(1), raw_customer(1), raw_customer(2)]),
                                    area_codes_df(spark))
    edits = edits_df(spark, [
        (1, 99, "first_name", "Zed", T0),                      # unknown customer
        (2, 1, "ssn", "5", T0),                                # not editable
        (3, 1, "credit_card_no", "400000000000000", T0),       # 15 digits
        (4, 1, "cust_zip", "123456", T0),
        (5, 1, "cust_phone", "212-555-0100", T0),
        (6, 1, "cust_email", "a@b", T0),
        (7, 1, "cust_city", None, T0),
        (8, 1, "first_name", "  jOHN  ", T0 + dt.timedelta(hours=1)),
        (9, 1, "first_name", "\tmary ann ", T0 + dt.timedelta(hours=2)),
        (10, 1, "cust_zip", "00042", T0 + dt.timedelta(hours=1)),
        (10, 1, "cust_zip", "00042", T0 + dt.timedelta(hours=1)),
        (11, 2, "middle_name", " KAI ", T0 + dt.timedelta(hours=3)),
    ])
    return cust, edits


def test_rejection_reasons(spark):
    cust, edits = setup(spark)
    got = {r["seq"]: (r["reject_reason"], r["clean_value"])
           for r in changes.validate_customer_changes(edits, cust).collect()}
    assert got[1][0] == "unknown_ssn" and got[2][0] == "field_not_editable" and got[3][0] == "invalid_card"
    assert got[4][0] == "invalid_zip" and got[5][0] == "invalid_phone" and got[6][0] == "invalid_email"
    assert got[7][0] == "missing_value"
    assert got[8] == (None, "John") and got[9] == (None, "Mary Ann") and got[10] == (None, "42")
    assert got[11] == (None, "kai")


def test_apply_last_edit_wins_and_one_timestamp(spark):
    cust, edits = setup(spark)
    out = changes.apply_customer_changes(cust, edits).collect()
    assert len(out) == 3
    ones = [r for r in out if r["ssn"] == 1]
    assert all(r["first_name"] == "Mary Ann" and r["zip"] == 42 for r in ones)
    assert all(r["last_updated"] == T0 + dt.timedelta(hours=2) for r in ones)
    two = [r for r in out if r["ssn"] == 2][0]
    assert two["middle_name"] == "kai" and two["first_name"] == "Ada"


def test_apply_twice_is_the_same(spark):
    cust, edits = setup(spark)
    once = changes.apply_customer_changes(cust, edits)
    twice = changes.apply_customer_changes(once, edits)
    assert same_rows(once, twice)


def test_rejected_edits_leave_table_unchanged(spark):
    cust, edits = setup(spark)
    bad = edits.where(F.col("seq") <= 7)
    assert same_rows(changes.apply_customer_changes(cust, bad), cust)


def test_as_of_and_history_agree(spark):
    cust, edits = setup(spark)
    before = changes.customer_as_of(cust, edits, T0 - dt.timedelta(days=1))
    assert same_rows(before, cust)
    hist = changes.customer_history(cust, edits)
    current = hist.where("is_current").drop("valid_from", "valid_to", "is_current")
    assert same_rows(current, changes.apply_customer_changes(cust, edits))
    mid = T0 + dt.timedelta(hours=1)
    at_mid = hist.where(F.col("valid_from") == F.lit(mid)).drop("valid_from", "valid_to", "is_current")
    expect = changes.customer_as_of(cust, edits, mid).where("ssn = 1")
    assert same_rows(at_mid, expect)
    ones = hist.where("ssn = 1").collect()
    assert len(ones) == 2 * 3  # two customer rows, each: original + two edit instants


def test_optional_width_limit(spark):
    cust, edits = setup(spark)
    got = {r["seq"]: r["reject_reason"]
           for r in changes.validate_customer_changes(edits, cust, {"first_name": 4}).collect()}
    assert got[8] is None and got[9] == "too_long" and got[11] is None


def test_history_across_days_matches_as_of(spark):
    cust = cleaning.clean_customers(customers_df(spark, [raw_customer(1), raw_customer(2)]), area_codes_df(spark))
    day = dt.timedelta(days=1)
    edits = edits_df(spark, [
        (1, 1, "cust_city", "Alpha", T0),
        (2, 1, "first_name", "bob", T0 + day),
        (3, 1, "cust_city", "Beta", T0 + day),
        (4, 1, "cust_city", "Gamma", T0 + 3 * day),
        (6, 1, "cust_zip", "12", T0 + 3 * day),
        (5, 1, "cust_zip", "99", T0 + 3 * day),            # lower seq at the same instant loses
        (7, 2, "cust_email", "x@y.zz", T0 + 2 * day),
    ])
    hist = changes.customer_history(cust, edits)
    instants = sorted({r["valid_from"] for r in hist.collect() if r["valid_from"] is not None})
    assert instants == [T0, T0 + day, T0 + 2 * day, T0 + 3 * day]
    for at in instants:
        version = hist.where(F.col("valid_from") == F.lit(at)).drop("valid_from", "valid_to", "is_current")
        ssns = [r["ssn"] for r in version.collect()]
        expect = changes.customer_as_of(cust, edits, at).where(F.col("ssn").isin(ssns))
        assert same_rows(version, expect)
    ones = sorted((r["valid_from"] or dt.datetime.min, r["valid_to"]) for r in hist.where("ssn = 1").collect())
    assert ones == [(dt.datetime.min, T0), (T0, T0 + day), (T0 + day, T0 + 3 * day), (T0 + 3 * day, None)]
    last = hist.where("ssn = 1 AND is_current").first()
    assert (last["city"], last["zip"], last["first_name"]) == ("Gamma", 12, "Bob")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extended_history_equals_full_history(spark, folder):
    from cardflow.plans.inputs import Inputs
    from conftest import data_dir
    t = Inputs(spark, data_dir(folder))
    edits = t.account_edits
    cut = edits.approxQuantile("seq", [0.5], 0.0)[0]
    stored = changes.customer_history(t.customers, edits.where(F.col("seq") < cut))
    extended = changes.extend_customer_history(stored, t.customers, edits, edits.where(F.col("seq") >= cut))
    assert same_rows(extended, changes.customer_history(t.customers, edits))
