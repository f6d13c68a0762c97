"""Cleaners on small rows: one row out per keyed row in, odd values become null."""

import datetime as dt


from cardflow import schemas
from cardflow.plans import cleaning
from helpers import area_codes_df, customers_df, raw_customer, raw_txn, txns_df


def test_customers_cleaning_rules(spark):
    raw = customers_df(spark, [
        raw_customer(1, first_name="mARY ann", last_name="o'NEIL"),
        raw_customer(2, apt_no=None, cust_zip="abc", cust_phone="555-0100", cust_state="ZZ"),
        raw_customer(None),
        raw_customer(3, apt_no=None, street_name=None, last_updated="yesterday"),
        raw_customer(3, apt_no=None, street_name=None, last_updated="yesterday"),
    ])
    out = {r["ssn"]: r for r in cleaning.clean_customers(raw, area_codes_df(spark)).collect()}
    assert cleaning.clean_customers(raw, area_codes_df(spark)).count() == 4
    assert out[1]["first_name"] == "Mary Ann" and out[1]["last_name"] == "O'neil" and out[1]["middle_name"] == "lee"
    assert out[1]["phone"] == "(917)555-0100" and out[1]["zip"] == 7501 and out[1]["street_address"] == "12,Oak Lane"
    assert out[1]["last_updated"] is not None
    assert out[2]["phone"] is None and out[2]["zip"] is None and out[2]["street_address"] == "Oak Lane"
    assert out[3]["street_address"] == "" and out[3]["last_updated"] is None


def test_branch_zip_default_and_phone(spark):
    raw = spark.createDataFrame([
        (1, "B", "S", "C", "PL", None, "2125550100", "2021-01-04T11:32:47.000-04:00"),
        (2, "B", "S", "C", "PL", "07501", "212555010", "2021-01-04T11:32:47.000Z"),
        (3, "B", "S", "C", "PL", "abc", None, None),
        (None, "B", "S", "C", "PL", "1", "2125550100", None)], schemas.RAW_BRANCHES)
    out = {r["branch_code"]: r for r in cleaning.clean_branches(raw).collect()}
    assert set(out) == {1, 2, 3}
    assert (out[1]["zip"], out[2]["zip"], out[3]["zip"]) == (99999, 7501, None)
    assert (out[1]["phone"], out[2]["phone"]) == ("(212)555-0100", None)


def test_transactions_keep_repeats_and_bad_dates(spark):
    raw = txns_df(spark, [raw_txn(1), raw_txn(1), raw_txn(2, m=2, d=30), raw_txn(None), raw_txn(3, value=None),
                          raw_txn(4, value=12.345)])
    out = cleaning.clean_transactions(raw)
    assert out.columns == schemas.TRANSACTION_COLUMNS
    rows = out.orderBy("txn_id").collect()
    assert [r["txn_id"] for r in rows] == [1, 1, 2, 3, 4]
    assert rows[2]["txn_date"] is None and rows[0]["txn_date"] == dt.date(2021, 1, 15)
    assert rows[3]["amount"] is None and str(rows[4]["amount"]) == "12.35"


def test_transactions_accept_text_numbers(spark):
    raw = spark.createDataFrame([("7", "2021", "3", "9", "c", "11", "5", "Gas", 1.5)],
                                "transaction_id string, year string, month string, day string, credit_card_no string, "
                                "cust_ssn string, branch_code string, transaction_type string, transaction_value double")
    row = cleaning.clean_transactions(raw).first()
    assert (row["txn_id"], row["ssn"], row["branch_code"], row["txn_date"]) == (7, 11, 5, dt.date(2021, 3, 9))


def test_loans_dependents_and_passthrough(spark):
    raw = spark.createDataFrame([("L1", "Male", "Yes", "3+", "Graduate", "No", 1, "Urban", "low", "Y", "x"),
                                 ("L2", None, None, "+", None, None, None, None, None, None, None),
                                 ("L3", "Female", "No", "0", "Graduate", "Yes", 0, "Rural", "high", "N", None),
                                 ("L3", "Female", "No", None, "Graduate", "Yes", 0, "Rural", "high", "N", None)],
                                "application_id string, gender string, married string, dependents string, "
                                "education string, self_employed string, credit_history bigint, property_area string, "
                                "income string, application_status string, extra string")
    out = cleaning.clean_loans(raw)
    assert out.columns == schemas.LOAN_COLUMNS + ["extra"]
    assert [r["dependents"] for r in out.collect()] == [3, None, 0, None]


def test_cleaning_exceptions_report(spark):
    raw_c = customers_df(spark, [raw_customer(1, cust_phone="123", cust_zip=None), raw_customer(2)])
    raw_b = spark.createDataFrame([(5, "B", "S", "C", "PL", "n/a", "1", "bad")], schemas.RAW_BRANCHES)
    raw_t = txns_df(spark, [raw_txn(9, m=2, d=30), raw_txn(10, m=None)])
    rows = {(r["table_name"], r["record_key"], r["column_name"]): r["raw_value"]
            for r in cleaning.cleaning_exceptions(raw_c, area_codes_df(spark), raw_b, raw_t).collect()}
    assert rows == {("customers", 1, "phone"): "123", ("branches", 5, "zip"): "n/a",
                    ("branches", 5, "phone"): "1", ("branches", 5, "last_updated"): "bad",
                    ("transactions", 9, "txn_date"): "2021-2-30", ("transactions", 10, "txn_date"): "2021--15"}


def test_cleaners_stay_in_generated_code(spark):
    raw = customers_df(spark, [raw_customer(1)])
    plan = cleaning.clean_customers(raw, area_codes_df(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    tx = cleaning.clean_transactions(txns_df(spark, [raw_txn(1)]))
    tplan = tx._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in tplan and "Python" not in tplan
