from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from stratalake.functions.coerce import coerce_date, coerce_number, email_domain, normalize_code


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_numbers_coerce_like_the_warehouse(spark):
    values = ["7", " 7 ", "\t12\r", "1e3", "000123", "2345.50", "2.5", "-2.5", "9" * 38, "+4"]
    got = _one(spark, coerce_number, values)
    assert got == [Decimal(7), Decimal(7), Decimal(12), Decimal(1000), Decimal(123), Decimal(2346),
                   Decimal(3), Decimal(-3), Decimal("9" * 38), Decimal(4)]


def test_bad_numbers_are_null(spark):
    values = ["", None, "x", "N/A", "1,000", "9" * 39, "9" * 38 + ".5", "1 000"]
    assert _one(spark, coerce_number, values) == [None] * len(values)


def test_dates(spark):
    values = ["2024-02-29", " 2024-01-05 ", "2023-02-29", "2024", "2024-01-05 junk", "2023/05/01", "", None,
              "19/10/2023"]
    assert _one(spark, coerce_date, values) == [date(2024, 2, 29), date(2024, 1, 5)] + [None] * 7


def test_codes_and_domains(spark):
    assert _one(spark, normalize_code, [" us", "in ", "", None]) == ["US", "IN", "", None]
    got = _one(spark, email_domain, ["a@MAILBOX.TEST ", "no-at", "x@", "a@b@Corp.test", None])
    assert got == ["mailbox.test", None, None, "corp.test", None]


def test_numbers_with_line_breaks_and_vanishing_exponents(spark):
    rows = {"12\n": None, "12\r": 12, "1e-999999999": 0, "5e-99999999999999": 0, "123e-2": 1, "15e-1": 2, "0e-40": 0}
    df = spark.createDataFrame([(k,) for k in rows], "t string").select("t", coerce_number("t").alias("n"))
    assert {r.t: None if r.n is None else int(r.n) for r in df.collect()} == rows


def test_dates_at_the_ends_of_the_calendar(spark):
    texts = ["0000-01-01", "0001-01-01", "1582-10-10", "1900-02-29", "9999-12-31", "2024-00-10", "2024-13-01"]
    dates = spark.createDataFrame([(t,) for t in texts], "t string").select(coerce_date("t").cast("string")).collect()
    assert [d[0] for d in dates] == ["0000-01-01", "0001-01-01", "1582-10-10", None, "9999-12-31", None, None]
