from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, DecimalType, DoubleType, IntegerType

from starloom.functions.money import cents, discounted_price, register_discount_function
from starloom.functions.names import clean_headers
from starloom.functions.parsing import parse_as
from starloom.functions.text import email_domain, fold_ascii, full_name
from starloom.functions.times import parse_instant, utc_year
from tests.support import assert_rows, make_df, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Yield a helper that checks a column function against a dict of inputs and expected outputs."""

    def assert_outputs(column_fn, dtype, cases):
        input_df = make_df(spark, f"value {dtype}", [(value,) for value in cases])
        assert_rows(
            input_df.select("value", column_fn(col("value")).alias("out")),
            cases.items(),
        )

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_outputs


def parse_utc(text):
    return datetime.fromisoformat(f"{text}+00:00")


def test_email_domain(check):
    # These email addresses are fake test data.
    cases = {
        "a@b.test": "b.test",
        "a@b@c@d": "b",
        "a@": "",
        "plain": None,
        "": None,
        None: None,
    }
    check(email_domain, "string", cases)


def test_full_name_is_null_if_either_part_is_null(spark):
    names_df = make_df(
        spark, "first string, last string", [("Ada", "Lee"), ("Ada", None), ("", "Lee")]
    )
    assert_rows(
        names_df.select(full_name("first", "last")), [("Ada Lee",), (None,), (" Lee",)]
    )


def test_fold_ascii_lowercases_only_ascii_letters(check):
    check(fold_ascii, "string", {" AbÉ ": "abÉ", "\tX": "\tx", None: None})


def test_parses_iso_timestamps_to_utc(check):
    cases = {
        "2023-04-05": parse_utc("2023-04-05T00:00:00"),
        "2023-4-5": parse_utc("2023-04-05T00:00:00"),
        "2023-04": parse_utc("2023-04-01T00:00:00"),
        " 2023-03-12 02:30:00 ": parse_utc("2023-03-12T02:30:00"),
        "2023-04-05T10:30": parse_utc("2023-04-05T10:30:00"),
        "2023-04-05T10:30Z": parse_utc("2023-04-05T10:30:00"),
        "2023-04-05 10:30+05:30": parse_utc("2023-04-05T05:00:00"),
        "2023-04-05T10:30:15.250Z": parse_utc("2023-04-05T10:30:15.250"),
        "2022-12-31T22:00:00-05:00": parse_utc("2023-01-01T03:00:00"),
    }
    check(parse_instant, "string", cases)


def test_invalid_timestamps_parse_to_null(check):
    invalid_inputs = [
        "05.04.2023",
        "2023-02-30",
        "n/a",
        "",
        "12:30",
        "T12:30",
        "now",
        "2023",
        None,
    ]
    invalid_inputs += [
        "2023-04-05 25:00:00",
        "2023-04-05 10:30:00 CET",
        "2023-04-05\n",
        "0000-01-01",
    ]
    check(parse_instant, "string", dict.fromkeys(invalid_inputs))


def test_extracts_year_in_utc(check):
    cases = {
        parse_utc("2023-01-01T00:00:00"): 2023,
        parse_utc("1969-12-31T23:59:59.500"): 1969,
        None: None,
    }
    check(utc_year, "timestamp", cases)


def test_discount_matches_decimal_arithmetic(check):
    def reference_discounted_price(price):
        discounted = Decimal(repr(price)) * Decimal("0.9")
        return float(discounted.quantize(Decimal("0.01"), ROUND_HALF_UP))

    prices = [price_cents / 100 for price_cents in range(-1100, 1100, 5)] + [
        1.005,
        0.0055,
        123456789.125,
    ]
    cases = {price: reference_discounted_price(price) for price in prices}
    assert cases[10.05] == 9.05
    check(discounted_price, "double", {**cases, 1e300: 1e300 * 0.9, None: None})


def test_cents_rounds_decimal_representation_half_up(check):
    amounts = [
        1.005,
        2.675,
        -1.005,
        0.004,
        0.1 + 0.2,
        19.99,
        -0.0,
        1e15 + 0.25,
        9.87654321e20,
    ]
    cases = {
        amount: Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    }
    check(cents, "double", {**cases, None: None})


def test_sql_discount_replaces_existing_function_and_does_not_round(spark):
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION rebate(price DOUBLE) RETURNS DOUBLE RETURN 0"
    )
    register_discount_function(spark, "rebate")
    assert spark.sql("SELECT rebate(10.05)").first()[0] == pytest.approx(9.045)


def test_integer_parsing_is_strict(check):
    valid_cases = {
        " 3 ": 3,
        "+4": 4,
        "007": 7,
        "-2147483648": -(2**31),
        "0" * 30 + "1": 1,
    }
    invalid_inputs = [
        "",
        " ",
        "+",
        "2.5",
        "2.",
        "1e3",
        "2147483648",
        "\t3",
        "3\n",
        "٣",
        "1 2",
        None,
    ]
    check(
        lambda text: parse_as(text, IntegerType()),
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_double_and_decimal_parsing_is_strict(check):
    valid_cases = {"12.50": 12.5, " -1e3 ": -1000.0, ".5": 0.5, "5.": 5.0}
    invalid_inputs = [
        "",
        ".",
        "12,50",
        "NaN",
        "Infinity",
        "1e999",
        "1.5f",
        "1d",
        "0x1p3",
        None,
    ]
    check(
        lambda text: parse_as(text, DoubleType()),
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )
    decimal_cases = {"1.5": Decimal("1.5"), "100": None}
    check(lambda text: parse_as(text, DecimalType(3, 1)), "string", decimal_cases)


def test_date_parsing_is_strict(check):
    invalid_inputs = [
        "2023-02-29",
        "2024-1-5",
        "2024-01",
        "2024-01-05 10:00",
        "0000-01-01",
        "today",
    ]
    cases = {" 2024-02-29 ": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs)
    check(lambda text: parse_as(text, DateType()), "string", cases)


def test_headers_are_cleaned():
    headers = [" Unit Cost (Est.) ", "In/Out", "a - b", "Buyer's", "Paid (=Y/N)"]
    assert clean_headers(headers) == [
        "Unit_Cost_Est",
        "In_Out",
        "a___b",
        "Buyers",
        "Paid_Y_N",
    ]


def test_header_collision_error_reports_both_headers():
    with pytest.raises(ValueError, match="'a b' and 'A-b'"):
        clean_headers(["a b", "c", "A-b"])


def test_rejects_header_that_is_empty_after_cleaning():
    with pytest.raises(ValueError, match="empty name"):
        clean_headers(["(.)"])
