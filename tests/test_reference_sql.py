"""Every query with an exact answer against its DuckDB reference SQL."""

import pytest

from cardflow import jobs
from cardflow.plans import reference_sql
from compare import compare
from conftest import data_dir

NEWEST_FIRST = [("txn_date", True), ("txn_id", False)]
# Queries whose rows come in a defined order, with that order as (column, descending) keys.
ORDERED = {
    "transactions_by_zip_month": NEWEST_FIRST,
    "transactions_between_by_ssn": NEWEST_FIRST,
    "transactions_between_by_name": NEWEST_FIRST,
    "top_customers": [("rank", True)],
    "top_months": [("rank", False)],
    "top_branches": [("rank", False)],
    "transaction_count_by_type": [("n", True)],
    "customer_count_by_state": [("n", True)],
    "branch_totals_for_type": [("total", True)],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference(spark, name, folder):
    source = data_dir(folder)
    df = getattr(jobs, name)(spark, source)
    problems = compare(df, source, reference_sql.statement(name), order=ORDERED.get(name))
    assert not problems, problems
