"""Value rules: trimming, date-like test, date and amount readings."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions import cleaning as C


def _eval(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_strips_unicode_white_space(spark):
    values = [None, "  a b  ", " x ", "\ttab\n", " y ", "inner kept", ""]
    assert _eval(spark, values, C.clean_text) == ["", "a b", "x", "tab", "y", "inner kept", ""]


def test_clean_twice_is_same(spark):
    values = ["  a  ", "  b", "c"]
    once = _eval(spark, values, C.clean_text)
    assert _eval(spark, once, C.clean_text) == once


@pytest.mark.parametrize(
    "text,expected",
    [
        ("010124", True), ("12", True), ("08/01/2023", True), ("2023-02-01", True),
        ("2024-03-05 00:00:00", True), ("1/2", False), ("Report", False), ("12a", False),
        ("1-2-", False), ("a-1-2 x", False),
    ],
)
def test_date_like(spark, text, expected):
    assert _eval(spark, [text], C.date_like) == [expected]


LEDGER_DATES = [
    ("2024-03-05 00:00:00", "05/03/2024"), ("2024-3-5", "05/03/2024"), ("5-3-2024", "05/03/2024"),
    ("5-3-24", "5-3-24"), ("5/3/24", "05/03/2024"), ("2024/03/05", "2024/03/2005"),
    ("05032024", "05/03/2024"), ("050350", "05/03/2050"), ("050351", "05/03/2051"),
    ("50324", "05/03/2024"), ("1124", "01/01/2024"), ("310224", "31/02/2024"), ("", ""), ("Report", "Report"),
]


def test_ledger_dates(spark):
    got = _eval(spark, [t for t, _ in LEDGER_DATES], C.normalize_ledger_date)
    assert got == [e for _, e in LEDGER_DATES]


def test_party_dates(spark):
    df = spark.createDataFrame(
        [("050350", "s"), ("050351", "s"), ("310224", "s"), ("2023-01-05 00:00:00", "d"), ("06/01/2023", "s"), ("50324", "n")],
        "v string, k string",
    )
    got = [r[0] for r in df.select(C.normalize_party_date(F.col("v"), F.col("k"))).collect()]
    assert got == ["05/03/2050", "05/03/1951", "31/02/2024", "05/01/2023", None, None]


AMOUNTS = [
    ("2.345.678,90", "2345678.90", "2345678.90"), ("-1 234,5", "-1234.50", "-1234.50"),
    ("2.345.678", "2345678.00", "2345678.00"), ("1234.56", "1234.56", "123456.00"),
    ("1,234.56", "1.23", "1.23"), ("12,50 €", "12.50", "0.00"), ("(50)", "50.00", "0.00"),
    ("50-", "0.00", "0.00"), ("1e3", "13.00", "1000.00"), ("-", "0.00", "0.00"), ("", "0.00", "0.00"),
    ("0.125", "0.13", "125.00"), ("1 200,50", "1200.50", "0.00"),
]


def test_ledger_amounts(spark):
    got = _eval(spark, [a for a, _, _ in AMOUNTS], C.ledger_amount)
    assert got == [Decimal(e) for _, e, _ in AMOUNTS]


def test_party_amounts_text_and_numbers(spark):
    df = spark.createDataFrame([(a, "s") for a, _, _ in AMOUNTS] + [("1234.56", "n"), ("1200.5", "n")], "v string, k string")
    got = [r[0] for r in df.select(C.party_amount(F.col("v"), F.col("k"))).collect()]
    assert got == [Decimal(e) for _, _, e in AMOUNTS] + [Decimal("1234.56"), Decimal("1200.50")]


def test_account_classes(spark):
    got = _eval(spark, ["411000", "512", "X01", "", "0123", "9"], C.account_class)
    assert got == ["Classe 4 - Tiers", "Classe 5 - Trésorerie", "Autre", "Autre", "Autre", "Classe 9 - Analytique"]


def test_day_first_dates(spark):
    import datetime as dt

    got = _eval(spark, ["01/12/2024", "31/02/2024", "1/2/2024", "01/12/24", "", None], C.day_first_date)
    assert got == [dt.date(2024, 12, 1), None, dt.date(2024, 2, 1), None, None, None]


def test_a_ledger_amount_passes_one_pattern(spark):
    texts = {"1 234,50": "1234.50", "1.234.567": "1234567.00", " -12.345 €": "-12.35", "1,2,3": "0.00", "-": "0.00", ".": "0.00", "7.": "7.00", ".5": "0.50", "5-": "0.00"}
    amounts = spark.createDataFrame([(t,) for t in texts], "t string").select("t", C.ledger_amount(F.col("t")).alias("amount"))
    assert {r.t: str(r.amount) for r in amounts.collect()} == texts
    expression = str(C.ledger_amount(F.col("t")))
    assert expression.count("regexp_replace") == 1 and "rlike" not in expression.lower()
