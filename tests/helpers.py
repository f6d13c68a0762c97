"""Small made-up raw tables for edge-case tests (all names, cards and phones are invented)."""

from cardflow import schemas

CUSTOMER_FIELDS = [f.name for f in schemas.RAW_CUSTOMERS.fields]


def raw_customer(ssn, **kw):
    row = {"ssn": ssn, "first_name": "ada", "middle_name": "LEE", "last_name": "ames",
           "credit_card_no": "4000000000000001", "street_name": "Oak Lane", "apt_no": "12", "cust_city": "Town",
           "cust_state": "PL", "cust_country": "Land", "cust_zip": "07501", "cust_phone": "5550100",
           "cust_email": "a@b.co", "last_updated": "2021-07-18T06:19:50.000-04:00"}
    row.update(kw)
    return tuple(row[f] for f in CUSTOMER_FIELDS)


def customers_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_CUSTOMERS)


def area_codes_df(spark, rows=((212, "PL"), (917, "PL"), (301, "DL"))):
    return spark.createDataFrame(list(rows), schemas.AREA_CODES)


TXN_DDL = ("transaction_id bigint, year bigint, month bigint, day bigint, credit_card_no string, cust_ssn bigint, "
           "branch_code bigint, transaction_type string, transaction_value double, ingested_at timestamp")


def raw_txn(tid, y=2021, m=1, d=15, card="4000000000000001", ssn=1, branch=1, ttype="Gas", value=10.0,
            ingested=None):
    import datetime as dt
    return (tid, y, m, d, card, ssn, branch, ttype, value,
            ingested or dt.datetime(2021, 1, 16, 12, 0, 0))


def txns_df(spark, rows):
    return spark.createDataFrame(rows, TXN_DDL)


def same_rows(a, b) -> bool:
    """Equal as multisets of rows (order ignored, nulls allowed)."""
    from collections import Counter
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
