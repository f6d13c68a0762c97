"""Column expressions on small rows built here, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from cardflow import functions as cf


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_title_and_lower_case(spark):
    df = one_col(spark, ["mARY ann", "diaz-soto", "o'NEIL", " nikolai ", "élodie", None])
    got = [r[0] for r in df.select(cf.title_case("v")).collect()]
    assert got == ["Mary Ann", "Diaz-soto", "O'neil", " Nikolai ", "Élodie", None]
    assert [r[0] for r in one_col(spark, ["RAY", None]).select(cf.lower_case("v")).collect()] == ["ray", None]


def test_strip_space_unicode(spark):
    df = one_col(spark, ["\t Ann ", " x y\n", "", None])
    assert [r[0] for r in df.select(cf.strip_space("v")).collect()] == ["Ann", "x y", "", None]


def test_street_address(spark):
    df = spark.createDataFrame([("12", "Oak Lane"), (None, "Oak Lane"), (None, None)], "apt string, street string")
    assert [r[0] for r in df.select(cf.street_address("apt", "street")).collect()] == ["12,Oak Lane", "Oak Lane", ""]


def test_full_name_null_part(spark):
    df = spark.createDataFrame([("A", None, "C"), ("A", "b", "C")], "f string, m string, l string")
    assert [r[0] for r in df.select(cf.full_name("f", "m", "l")).collect()] == [None, "A\nb\nC"]


def test_phone_formats(spark):
    df = spark.createDataFrame([(917, "5550100"), (None, "5550100"), (917, "555010"), (917, "555-0100"),
                                (917, None), (917, "5550100\n")], "a bigint, p string")
    got = [r[0] for r in df.select(cf.format_phone_with_area("a", "p")).collect()]
    assert got == ["(917)555-0100", None, None, None, None, None]
    ten = one_col(spark, ["2125550100", "212555010", "21255501000", None])
    assert [r[0] for r in ten.select(cf.format_phone_ten("v")).collect()] == ["(212)555-0100", None, None, None]


def test_phone_and_email_checks(spark):
    phones = one_col(spark, ["(212)555-0100", "(212) 555-0100", "2125550100", "(212)555-0100\n", None])
    assert [r[0] for r in phones.select(cf.is_formatted_phone("v")).collect()] == [True, False, False, False, False]
    mails = one_col(spark, ["a@b.co", "x a@b.co y", "a@b", "a_@b.co", None])
    assert [r[0] for r in mails.select(cf.is_email_shaped("v")).collect()] == [True, True, False, False, False]


def test_digits_to_int(spark):
    df = one_col(spark, ["07501", "7501", "abc", "12345-6789", "N/A", "", "99999999999", None])
    assert [r[0] for r in df.select(cf.digits_to_int("v")).collect()] == [7501, 7501, None, None, None, None, None, None]


def test_date_from_parts(spark):
    df = spark.createDataFrame([(2018, 2, 30), (2020, 2, 29), (2021, 4, 31), (2021, None, 1), (2021, 13, 1),
                                (2021, 12, 31)], "y bigint, m bigint, d bigint")
    got = [r[0] for r in df.select(cf.date_from_parts("y", "m", "d")).collect()]
    assert got == [None, dt.date(2020, 2, 29), None, None, None, dt.date(2021, 12, 31)]
    text = spark.createDataFrame([("2021", "7", "04"), ("x", "1", "1")], "y string, m string, d string")
    assert [r[0] for r in text.select(cf.date_from_parts("y", "m", "d")).collect()] == [dt.date(2021, 7, 4), None]


def test_parse_instant(spark):
    df = one_col(spark, ["2021-07-18T06:19:50.000-04:00", "2021-07-18T10:19:50Z", "2021-07-18T10:19:50.000+00:00",
                         "2021/03/04 10:00", "2022-13-01T00:00:00Z", "yesterday", None])
    got = df.select(F.date_format(cf.parse_instant("v"), "yyyy-MM-dd HH:mm:ss")).collect()
    assert [r[0] for r in got] == ["2021-07-18 10:19:50"] * 3 + [None] * 4


def test_month_name_and_keys(spark):
    df = spark.createDataFrame([(1,), (12,), (13,)], "m int")
    assert [r[0] for r in df.select(cf.month_name("m")).collect()] == ["January", "December", None]
    d = spark.createDataFrame([(dt.date(2021, 3, 4),)], "d date")
    assert d.select(cf.day_key("d")).first()[0] == "20210304"
    k = one_col(spark, ["20210304", "2021034", "20211304"])
    assert [r[0] for r in k.select(cf.parse_day_key("v")).collect()] == [dt.date(2021, 3, 4), None, None]


def test_money(spark):
    df = spark.createDataFrame([(1234.5,), (0.125,), (-2.345,), (None,)], "v double")
    cents = [r[0] for r in df.select(cf.to_cents("v")).collect()]
    assert [str(c) if c is not None else None for c in cents] == ["1234.50", "0.13", "-2.35", None]
    text = df.select(cf.format_amount(cf.to_cents("v"))).collect()
    assert [r[0] for r in text] == ["1,234.50", "0.13", "-2.35", None]
    pct = spark.createDataFrame([(12.345,), (None,)], "v double").select(cf.format_percent("v")).collect()
    assert [r[0] for r in pct] == ["12.35%", None]


def test_month_range_rejects_bad_month():
    import pytest
    with pytest.raises(ValueError):
        cf.month_range(2021, 13)
    assert cf.month_range(2021, 12) == (dt.date(2021, 12, 1), dt.date(2022, 1, 1))


def test_shuffle_partitions_follow_input_size():
    import pytest
    from cardflow.session import shuffle_partitions_for
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(256 * 1024 * 1024 * 1000) == 1000
    assert shuffle_partitions_for(256 * 1024 * 1024 * 1000 + 1) == 1001
    assert shuffle_partitions_for(100 * 1024 ** 4) == 409600
    with pytest.raises(ValueError):
        shuffle_partitions_for(-1)
