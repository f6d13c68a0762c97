"""Cleaning raw records into the typed customers, branches, transactions and loans tables.

Each cleaner is one projection over its input (plus one lookup join for
customers), so it runs as a single map-only stage in generated code: no row is
added, none is dropped except rows without a key, and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.functions import (date_from_parts, digits_to_int, format_phone_ten,
                                format_phone_with_area, lower_case, parse_instant,
                                street_address, title_case, to_cents)
from cardflow.operators.aggregates import invert_lookup
from cardflow.operators.joins import sized_broadcast
from cardflow.sources.tables import numeric_text_to_long


def state_area_codes(area_codes: DataFrame) -> DataFrame:
    """One area code per state: the largest code listed for the region."""
    return (invert_lookup(area_codes, "area_code", "region")
            .select(F.col("region").alias("state_code"), F.col("area_code").cast("bigint")))


def _with_area_code(raw_customers: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Keyed raw customer rows with ``__area``, their state's area code (null if none)."""
    codes = sized_broadcast(state_area_codes(area_codes)
                            .select(F.col("state_code").alias("__state"), F.col("area_code").alias("__area")))
    rows = raw_customers.where(F.col("ssn").isNotNull())
    return rows.join(codes, rows["cust_state"] == codes["__state"], "left")


def clean_customers(raw: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Typed customers: one row per raw record with an ssn, repeats kept."""
    joined = _with_area_code(raw, area_codes)
    return joined.select(
        F.col("ssn").cast("bigint").alias("ssn"),
        title_case("first_name").alias("first_name"),
        lower_case("middle_name").alias("middle_name"),
        title_case("last_name").alias("last_name"),
        F.col("credit_card_no").alias("card_no"),
        street_address("apt_no", "street_name").alias("street_address"),
        F.col("cust_city").alias("city"),
        F.col("cust_state").alias("state"),
        F.col("cust_country").alias("country"),
        digits_to_int("cust_zip").alias("zip"),
        format_phone_with_area(F.col("__area"), F.col("cust_phone")).alias("phone"),
        F.col("cust_email").alias("email"),
        parse_instant("last_updated").alias("last_updated"),
    )


# Default for a branch with no ZIP at all.
MISSING_BRANCH_ZIP = 99999


def clean_branches(raw: DataFrame) -> DataFrame:
    """Typed branches: one row per raw record with a code, repeats kept."""
    rows = raw.where(F.col("branch_code").isNotNull())
    return rows.select(
        F.col("branch_code").cast("bigint").alias("branch_code"),
        F.col("branch_name").alias("name"),
        F.col("branch_street").alias("street"),
        F.col("branch_city").alias("city"),
        F.col("branch_state").alias("state"),
        F.when(F.col("branch_zip").isNull(), F.lit(MISSING_BRANCH_ZIP))
         .otherwise(digits_to_int("branch_zip")).alias("zip"),
        format_phone_ten("branch_phone").alias("phone"),
        parse_instant("last_updated").alias("last_updated"),
    )


def clean_transactions(raw: DataFrame, keep_ingested: bool = False) -> DataFrame:
    """Typed transactions: one row per landed row with an id, repeats and corrections kept."""
    typed = numeric_text_to_long(raw, schemas.TRANSACTION_NUMERIC_FIELDS)
    rows = typed.where(F.col("transaction_id").isNotNull())
    cols = [
        F.col("credit_card_no").cast("string").alias("card_no"),
        date_from_parts("year", "month", "day").alias("txn_date"),
        F.col("cust_ssn").alias("ssn"),
        F.col("branch_code").alias("branch_code"),
        F.col("transaction_type").cast("string").alias("txn_type"),
        to_cents("transaction_value").alias("amount"),
        F.col("transaction_id").alias("txn_id"),
    ]
    if keep_ingested:
        cols.append(F.col("ingested_at"))
    return rows.select(*cols)


def raw_month_filter(raw: DataFrame, year: int, month: int) -> DataFrame:
    """Keep raw transactions whose date parts name the month; Parquet skips other row groups.

    Parts that are text are read as numbers, and text that is no number matches no month.
    """
    kinds = dict(raw.dtypes)
    part = lambda name: F.col(name).try_cast("bigint") if kinds[name] == "string" else F.col(name)
    return raw.where((part("year") == F.lit(year)) & (part("month") == F.lit(month)))


def clean_loans(raw: DataFrame) -> DataFrame:
    """Typed loans: nothing dropped; dependents and credit history become integers."""
    dependents = F.regexp_replace(F.col("dependents").cast("string"), r"^([0-9]+)\+", "$1").try_cast("int")
    named = {
        "application_id": F.col("application_id"),
        "gender": F.col("gender"),
        "married": F.col("married"),
        "dependents": dependents,
        "education": F.col("education"),
        "self_employed": F.col("self_employed"),
        "credit_history": F.col("credit_history").try_cast("int"),
        "property_area": F.col("property_area"),
        "income": F.col("income"),
        "status": F.col("application_status"),
    }
    known = set(named) | {"application_status"}
    extra = [c for c in raw.columns if c not in known]
    return raw.select(*[expr.alias(name) for name, expr in named.items()], *extra)


def cleaning_exceptions(raw_customers: DataFrame, area_codes: DataFrame, raw_branches: DataFrame,
                        raw_transactions: DataFrame) -> DataFrame:
    """Kept rows whose value was present raw but became null when cleaned.

    Columns table_name, record_key, column_name, raw_value; one row per
    (cleaned row, column), built from the same projections as the cleaners.
    """
    # The cleaners are projections, so raw and clean values sit side by side here.
    cust_side = _with_area_code(raw_customers, area_codes).select(
        F.col("ssn").alias("record_key"),
        F.array(
            F.struct(F.lit("phone").alias("c"), F.col("cust_phone").alias("raw"),
                     format_phone_with_area(F.col("__area"), F.col("cust_phone")).isNull().alias("bad")),
            F.struct(F.lit("zip").alias("c"), F.col("cust_zip").alias("raw"),
                     digits_to_int("cust_zip").isNull().alias("bad")),
            F.struct(F.lit("last_updated").alias("c"), F.col("last_updated").alias("raw"),
                     parse_instant("last_updated").isNull().alias("bad")),
        ).alias("checks"))
    br_raw = raw_branches.where(F.col("branch_code").isNotNull())
    br_side = br_raw.select(
        F.col("branch_code").alias("record_key"),
        F.array(
            F.struct(F.lit("phone").alias("c"), F.col("branch_phone").alias("raw"),
                     format_phone_ten("branch_phone").isNull().alias("bad")),
            F.struct(F.lit("zip").alias("c"), F.col("branch_zip").alias("raw"),
                     digits_to_int("branch_zip").isNull().alias("bad")),
            F.struct(F.lit("last_updated").alias("c"), F.col("last_updated").alias("raw"),
                     parse_instant("last_updated").isNull().alias("bad")),
        ).alias("checks"))
    tx = numeric_text_to_long(raw_transactions, schemas.TRANSACTION_NUMERIC_FIELDS) \
        .where(F.col("transaction_id").isNotNull())
    any_part = F.col("year").isNotNull() | F.col("month").isNotNull() | F.col("day").isNotNull()
    parts_text = F.concat_ws("-", F.coalesce(F.col("year").cast("string"), F.lit("")),
                             F.coalesce(F.col("month").cast("string"), F.lit("")),
                             F.coalesce(F.col("day").cast("string"), F.lit("")))
    tx_side = tx.select(
        F.col("transaction_id").alias("record_key"),
        F.array(F.struct(F.lit("txn_date").alias("c"), F.when(any_part, parts_text).alias("raw"),
                         date_from_parts("year", "month", "day").isNull().alias("bad"))).alias("checks"))

    def explode(df: DataFrame, table: str) -> DataFrame:
        one = df.select("record_key", F.explode("checks").alias("x"))
        return one.where(F.col("x.raw").isNotNull() & F.col("x.bad")).select(
            F.lit(table).alias("table_name"), F.col("record_key").cast("bigint"),
            F.col("x.c").alias("column_name"), F.col("x.raw").alias("raw_value"))

    return (explode(cust_side, "customers").unionByName(explode(br_side, "branches"))
            .unionByName(explode(tx_side, "transactions")))
