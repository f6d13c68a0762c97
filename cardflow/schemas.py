"""Raw input schemas and the column order of the cleaned tables."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, LongType, StringType, StructField, StructType,
                               TimestampType)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


# Customer master records: the key is a number, everything else arrives as text.
RAW_CUSTOMERS = StructType([StructField("ssn", LongType(), True)] + _text(
    "first_name", "middle_name", "last_name", "credit_card_no", "street_name", "apt_no",
    "cust_city", "cust_state", "cust_country", "cust_zip", "cust_phone", "cust_email",
    "last_updated"))

# Branch records: the code is a number, everything else arrives as text.
RAW_BRANCHES = StructType([StructField("branch_code", LongType(), True)] + _text(
    "branch_name", "branch_street", "branch_city", "branch_state", "branch_zip",
    "branch_phone", "last_updated"))

# Requested customer edits.
ACCOUNT_EDITS = StructType([
    StructField("seq", LongType(), True),
    StructField("ssn", LongType(), True),
    StructField("field", StringType(), True),
    StructField("new_value", StringType(), True),
    StructField("submitted_at", TimestampType(), True),
])

AREA_CODES = StructType([StructField("area_code", LongType(), True),
                         StructField("region", StringType(), True)])

STATE_NAMES = StructType([StructField("state_name", StringType(), True),
                          StructField("state_code", StringType(), True)])

# Raw transaction fields that carry numbers; they may arrive as numbers or text.
TRANSACTION_NUMERIC_FIELDS = ("transaction_id", "year", "month", "day", "cust_ssn", "branch_code")

CUSTOMER_COLUMNS = ["ssn", "first_name", "middle_name", "last_name", "card_no", "street_address",
                    "city", "state", "country", "zip", "phone", "email", "last_updated"]
BRANCH_COLUMNS = ["branch_code", "name", "street", "city", "state", "zip", "phone", "last_updated"]
TRANSACTION_COLUMNS = ["card_no", "txn_date", "ssn", "branch_code", "txn_type", "amount", "txn_id"]
LOAN_COLUMNS = ["application_id", "gender", "married", "dependents", "education", "self_employed",
                "credit_history", "property_area", "income", "status"]

# Money columns are exact decimals so totals never depend on partitioning.
AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

EDIT_RESULT = StructType(ACCOUNT_EDITS.fields[:4] + [
    StructField("clean_value", StringType(), True),
    StructField("reject_reason", StringType(), True),
])

FLAG = BooleanType()
