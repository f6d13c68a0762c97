"""Properties over generated inputs (values are made up by Hypothesis for the test)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardflow import functions as cf
from cardflow.operators import binning
from cardflow.plans import cleaning
from helpers import area_codes_df, customers_df, raw_customer

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

text_or_none = st.one_of(st.none(), st.text(alphabet="0123456789 -()abcXYZé\t", max_size=12))


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 50)), text_or_none, text_or_none,
                               st.sampled_from(["PL", "DL", "ZZ", "", None])), max_size=20))
def test_customer_cleaning_keeps_one_row_per_keyed_row(spark, rows):
    raw = customers_df(spark, [raw_customer(ssn, cust_phone=phone, cust_zip=zip_code, cust_state=state)
                               for ssn, phone, zip_code, state in rows])
    out = cleaning.clean_customers(raw, area_codes_df(spark))
    assert out.count() == sum(1 for r in rows if r[0] is not None)
    phones = out.where(F.col("phone").isNotNull())
    assert phones.where(~cf.is_formatted_phone("phone")).count() == 0


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=40),
       bins=st.integers(1, 12))
def test_histogram_counts_add_up(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    hist = binning.histogram(df, "v", bins).collect()
    assert len(hist) == bins
    assert sum(r["n"] for r in hist) == sum(1 for v in values if v is not None)


@SETTINGS
@given(lo=st.floats(-1e5, 1e5, allow_nan=False), width=st.floats(0.001, 1e5, allow_nan=False),
       bins=st.integers(1, 20), picks=st.lists(st.floats(0, 1), min_size=1, max_size=20))
def test_bin_index_agrees_with_edges(spark, lo, width, bins, picks):
    edges = binning.equal_width_edges(lo, lo + width, bins)
    values = [edges[0] + p * (edges[-1] - edges[0]) for p in picks] + edges
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(binning.bin_index(F.col("v"), edges)).collect()]
    for v, b in zip(values, got):
        expect = next((i for i in range(1, bins + 1) if edges[i - 1] <= v < edges[i]), None)
        if expect is None and edges[0] <= v <= edges[-1]:
            expect = bins
        assert b == expect, (v, b, expect)
