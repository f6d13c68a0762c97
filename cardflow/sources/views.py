"""SQL access: register tables as temporary views and run SQL with bound parameters.

Values are always passed as named parameters (``:name``), never pasted into
the text, so a name such as O'Neil needs no escaping and the optimizer sees
literals it can push down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Expose each DataFrame to SQL under its name; returns the names registered."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def run_sql(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run SQL text with named parameters bound as literals."""
    return spark.sql(text, args=params or None)


# A monthly bill as SQL over registered ``transactions``: card and month are bound.
MONTHLY_BILL_SQL = """
SELECT card_no, CAST(round(sum(amount), 2) AS DECIMAL(28,2)) AS monthly_bill
FROM transactions
WHERE card_no = :card AND txn_date >= make_date(:year, :month, 1)
  AND txn_date < add_months(make_date(:year, :month, 1), 1)
GROUP BY card_no
"""

# Spending by customer home state and branch state between two dates, over registered ``customers``,
# ``branches`` and ``transactions``. A customer's or branch's state is that of its newest record.
STATE_SPENDING_SQL = """
WITH homes AS (
  SELECT ssn, min(struct(coalesce(-unix_micros(last_updated), 9223372036854775807) AS age, state)).state AS home_state
  FROM customers GROUP BY ssn
), sites AS (
  SELECT branch_code, min(struct(coalesce(-unix_micros(last_updated), 9223372036854775807) AS age, state)).state AS branch_state
  FROM branches GROUP BY branch_code
), spent AS (
  SELECT ssn, branch_code, count(*) AS n, sum(amount) AS total
  FROM transactions WHERE txn_date BETWEEN :start AND :end GROUP BY ssn, branch_code
)
SELECT home_state, branch_state, sum(n) AS n, CAST(sum(total) AS DECIMAL(28,2)) AS total
FROM spent JOIN homes USING (ssn) JOIN sites USING (branch_code)
GROUP BY home_state, branch_state
"""
