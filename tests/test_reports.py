"""Reports and requests on small built rows with hand-computed answers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardflow.operators import binning
from cardflow.plans import analytics, cleaning, quality, reports, requests
from helpers import area_codes_df, customers_df, raw_customer, raw_txn, txns_df


def counts_df(spark, values):
    return spark.createDataFrame([(f"t{i}", v) for i, v in enumerate(values)], "txn_type string, n bigint")


def test_histogram_edges_and_ends(spark):
    rows = reports.histogram_bins(counts_df(spark, [0, 3, 6, 9])).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [1, 1, 2]
    assert [r["label"] for r in rows] == ["Low (0-3)", "Middle (3-6)", "High (6-9)"]


def test_histogram_single_value_widens(spark):
    rows = reports.histogram_bins(counts_df(spark, [5, 5, 5])).orderBy("bin").collect()
    assert (rows[0]["lo"], rows[2]["hi"]) == (4.5, 5.5)
    assert [r["n"] for r in rows] == [0, 3, 0]


def test_amount_histogram_counts_add_up(spark):
    raw = txns_df(spark, [raw_txn(i, value=None if v is None else float(v)) for i, v in enumerate([1, 2, 2, 3, 10, None, -4])])
    rows = reports.amount_histogram(cleaning.clean_transactions(raw), 7).orderBy("bin").collect()
    assert len(rows) == 7 and sum(r["n"] for r in rows) == 6
    assert rows[0]["lo"] == -4.0 and rows[-1]["hi"] == 10.0 and rows[-1]["n"] == 1


def test_bin_index_matches_edge_rule(spark):
    edges = binning.equal_width_edges(0.0, 1.0, 10)
    values = [e for e in edges] + [0.05, 0.95, 0.3]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(binning.bin_index(F.col("v"), edges)).collect()]
    expect = []
    for v in values:
        b = next((i for i in range(1, 11) if edges[i - 1] <= v < edges[i]), 10)
        expect.append(b)
    assert got == expect


def test_state_tiers_edges(spark):
    counts = spark.createDataFrame([("A", 1), ("B", 4), ("C", 7), ("D", 11)], "state_name string, n bigint")
    names = spark.createDataFrame([("A", "AA"), ("E", "EE")], "state_name string, state_code string")
    rows = {r["state_name"]: r for r in reports.state_tiers(counts, names).collect()}
    assert [rows[k]["tier"] for k in "ABCD"] == ["LOW", "MIDDLE", "HIGH", "HIGH"]
    assert (rows["A"]["lo"], rows["A"]["hi"], rows["D"]["lo"], rows["D"]["hi"]) == (1, 4, 7, 12)
    assert rows["E"]["n"] is None and rows["E"]["tier"] is None


def test_no_self_employed_gives_null(spark):
    loans = spark.createDataFrame([("No", "Y"), ("No", "N")], "self_employed string, status string")
    assert [r["pct"] for r in reports.self_employed_approval(loans).collect()] == [None, None]


def test_married_shares(spark):
    loans = spark.createDataFrame([("Male", "Yes", "Y"), ("Male", "Yes", "N"), ("Female", "No", "Y"),
                                   ("Male", "Yes", None)], "gender string, married string, status string")
    got = {(r["gender"], r["status"]): r["pct"] for r in reports.married_outcomes_by_gender(loans).collect()}
    assert got == {("Male", "N"): 25.0, ("Male", "Y"): 25.0, ("Female", "N"): 0.0, ("Female", "Y"): 0.0}
    within = {(r["gender"], r["status"]): r["pct"]
              for r in reports.married_outcomes_by_gender(loans, within_group=True).collect()}
    assert within[("Male", "Y")] == pytest.approx(100 / 3) and within[("Female", "Y")] is None


def test_top_months_pool_years(spark):
    raw = txns_df(spark, [raw_txn(1, y=2021, m=1, value=5.0), raw_txn(2, y=2022, m=1, value=6.0),
                          raw_txn(3, y=2021, m=2, value=10.0)])
    rows = reports.top_months(cleaning.clean_transactions(raw), 3).collect()
    assert [(r["rank"], r["month_name"], r["total"]) for r in rows] == [(1, "January", Decimal("11.00")),
                                                                      (2, "February", Decimal("10.00"))]


def test_top_customers_tie_goes_to_lower_key(spark):
    raw_c = customers_df(spark, [raw_customer(s) for s in (1, 2, 3)] + [raw_customer(4, middle_name=None)])
    raw_t = txns_df(spark, [raw_txn(i, ssn=s, value=v) for i, (s, v) in
                            enumerate([(1, 5.0), (2, 5.0), (3, 9.0), (4, 1.0), (99, 100.0)])])
    cust = cleaning.clean_customers(raw_c, area_codes_df(spark))
    rows = reports.top_customers(cleaning.clean_transactions(raw_t), cust, 2).collect()
    assert [(r["rank"], r["ssn"]) for r in rows] == [(2, 1), (1, 3)]
    everyone = reports.top_customers(cleaning.clean_transactions(raw_t), cust, 10).collect()
    assert {r["ssn"]: r["customer_name"] for r in everyone}[4] is None and len(everyone) == 4


def test_branch_leader_flag(spark):
    raw = txns_df(spark, [raw_txn(1, branch=5, ttype="Healthcare", value=3.0),
                          raw_txn(2, branch=2, ttype="Healthcare", value=3.0),
                          raw_txn(3, branch=None, ttype="Healthcare", value=3.0),
                          raw_txn(4, branch=7, ttype="Gas", value=99.0)])
    rows = reports.branch_totals_for_type(cleaning.clean_transactions(raw)).collect()
    assert [(r["branch_code"], r["is_top"]) for r in rows] == [(2, True), (5, False), (None, False)]


def test_type_substring_and_exact(spark):
    raw = txns_df(spark, [raw_txn(1, ttype="Gas"), raw_txn(2, ttype="Gas Station"), raw_txn(3, ttype="gas")])
    tx = cleaning.clean_transactions(raw)
    assert {r["txn_type"] for r in requests.totals_by_type(tx, "Gas").collect()} == {"Gas", "Gas Station"}
    assert {r["txn_type"] for r in requests.totals_by_type(tx, "Gas", exact=True).collect()} == {"Gas"}
    with pytest.raises(ValueError):
        requests.totals_by_type(tx, "")


def test_date_range_ends_included(spark):
    raw_c = customers_df(spark, [raw_customer(1)])
    raw_t = txns_df(spark, [raw_txn(1, d=9), raw_txn(2, d=10), raw_txn(3, d=20), raw_txn(4, d=21)])
    cust = cleaning.clean_customers(raw_c, area_codes_df(spark))
    tx = cleaning.clean_transactions(raw_t)
    rows = requests.transactions_between_by_ssn(tx, cust, dt.date(2021, 1, 10), "2021-01-20", 1).collect()
    assert [r["txn_id"] for r in rows] == [3, 2]
    assert requests.transactions_between_by_ssn(tx, cust, "2021-01-20", "2021-01-10", 1).count() == 0


def test_account_rows_repeat_per_transaction(spark):
    raw_c = customers_df(spark, [raw_customer(1), raw_customer(2)])
    raw_t = txns_df(spark, [raw_txn(i, ssn=1, branch=4) for i in range(3)])
    cust = cleaning.clean_customers(raw_c, area_codes_df(spark))
    tx = cleaning.clean_transactions(raw_t)
    assert requests.account_by_ssn(tx, cust, 1).count() == 3
    assert requests.account_by_ssn(tx, cust, 1, distinct=True).count() == 1
    assert requests.account_by_ssn(tx, cust, 2).count() == 0
    assert requests.account_by_name(tx, cust, "ADA", "lee", "AMES").count() == 3


def test_bad_request_parameters(spark):
    tx = cleaning.clean_transactions(txns_df(spark, [raw_txn(1)]))
    cust = cleaning.clean_customers(customers_df(spark, [raw_customer(1)]), area_codes_df(spark))
    with pytest.raises(ValueError):
        requests.transactions_by_zip_month(tx, cust, 7501, 2021, 13)
    with pytest.raises(ValueError):
        requests.monthly_bill(tx, "4000 0000", 2021, 1)
    assert requests.monthly_bill(tx, "4000000000000001", 2021, 1).first()["monthly_bill"] == Decimal("10.00")


def test_relational_helpers(spark):
    from cardflow.operators import relational
    df = spark.createDataFrame([(1, "Gas", 2021, 3), (2, "Gas Station", 2021, 11), (3, None, 2022, 1)],
                               "id int, t string, y int, m int")
    assert relational.filter_equals(df, {"t": "Gas", "y": 2021}).count() == 1
    assert relational.filter_contains(df, "t", "Gas").count() == 2
    assert relational.filter_between(df, "id", 3, 1).count() == 0
    top = relational.limit_rows(df, [F.col("id").desc()], 2).collect()
    assert [r["id"] for r in top] == [3, 2]
    keys = [r[0] for r in df.select(relational.month_key("y", "m")).collect()]
    assert keys == ["202103", "202111", "202201"]


def test_running_balance_chunks_agree(spark):
    from cardflow.plans import analytics
    raw = txns_df(spark, [raw_txn(i, d=1 + i % 3, card="c1", value=None if i == 0 else float(i)) for i in range(40)]
                  + [raw_txn(7, d=2, card="c1", value=100.0), raw_txn(99, y=2021, m=2, d=1, card="c1", value=1.0)])
    tx = cleaning.clean_transactions(raw)
    whole = analytics.running_card_balance(tx, chunk_ids=1 << 30)
    pieces = analytics.running_card_balance(tx, chunk_ids=4)
    key = lambda r: (r["txn_date"], r["txn_id"], str(r["amount"]), str(r["running_total"]))
    assert sorted(whole.collect(), key=key) == sorted(pieces.collect(), key=key)
    first = [r for r in whole.collect() if r["txn_id"] == 0][0]
    assert first["running_total"] is None
    feb = [r for r in whole.collect() if r["txn_id"] == 99][0]
    assert feb["running_total"] == Decimal("1.00")


def test_keys_exist_and_lookup_replacement(spark):
    from cardflow.operators import joins
    keys = spark.createDataFrame([(1,), (2,), (None,)], "ssn bigint")
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "ssn bigint, x string")
    got = {r["ssn"]: r["found"] for r in joins.keys_exist(keys, df, "ssn").collect()}
    assert got == {1: True, 2: False, None: False}
    states = spark.createDataFrame([("PL",), ("ZZ",), (None,)], "state string")
    names = spark.createDataFrame([("PL", "Plandia")], "code string, name string")
    out = [r["state"] for r in joins.replace_from_lookup(states, "state", names, "code", "name").collect()]
    assert sorted(out, key=str) == sorted(["Plandia", "ZZ", None], key=str)


def test_example_customer_is_never_swapped(spark):
    rows = [raw_customer(5, middle_name=None), raw_customer(7, cust_zip="1234"), raw_customer(3, cust_zip=None)]
    cust = cleaning.clean_customers(customers_df(spark, rows), area_codes_df(spark))
    assert requests.example_customer(cust, 7) == {"zip": 1234, "card": "4000000000000001", "name": ("Ada", "lee", "Ames")}
    for ssn in (1, 3, 5):  # not on file, without a ZIP, without a full name
        with pytest.raises(ValueError):
            requests.example_customer(cust, ssn)


def test_a_busy_customer_is_neither_sorted_nor_multiplied(spark, capsys):
    spent = spark.createDataFrame([(1, 1, "A", 5, "Gas", None, None), (2, 1, "B", 6, "Gas", None, None), (3, 2, "A", None, None, None, None)],
                                  "txn_id long, ssn long, card_no string, branch_code long, txn_type string, amount decimal(18,2), txn_date date")
    people = spark.createDataFrame([(1, "A")], "ssn long, card_no string")
    mismatched, summary = quality.card_mismatch_transactions(spent, people), analytics.customer_spend_summary(spent)
    assert [tuple(r) for r in mismatched.collect()] == [(2, 1, "B", "A")]
    assert sorted((r.ssn, r.n, r.n_branches, r.n_types) for r in summary.collect()) == [(1, 2, 2, 1), (2, 1, 0, 0)]
    mismatched.explain()
    summary.explain()
    plans = capsys.readouterr().out
    assert "ShuffledHashJoin" in plans and "SortMergeJoin" not in plans and "Expand" not in plans
