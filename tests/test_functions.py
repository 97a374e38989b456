from __future__ import annotations

import json
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation
from random import Random

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros

from tallychain.functions import amounts, calldata, dates, parsing, text


@pytest.fixture(params=["spark", "cluster"])
def session(request):
    return request.getfixturevalue(request.param)


def assert_column_mapping(
    session, column_fn, expected: dict, data_type: str = "string"
) -> None:
    input_df = session.createDataFrame(
        [(value,) for value in expected], f"given {data_type}"
    )
    assert (
        dict(input_df.coalesce(1).select("given", column_fn(col("given"))).collect())
        == expected
    )


def test_parses_integers(session):
    valid = {
        "5": 5,
        "+5": 5,
        "-0": 0,
        " \t12\v": 12,
        "0" * 40 + "7": 7,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        None,
        "",
        " ",
        "5.0",
        "1e3",
        "1_000",
        "٣",
        "5\x00",
        "5\u2028",
        "- 5",
        str(2**63),
    ]
    assert_column_mapping(session, parsing.to_long, valid | dict.fromkeys(invalid))


def test_parses_epoch_seconds(session):
    max_seconds = parsing.MAX_EPOCH_SECONDS
    expected = {
        "0": 0,
        f" +{max_seconds} ": max_seconds,
        str(max_seconds + 1): None,
        "-1": None,
        "1.5": None,
    }
    assert_column_mapping(session, parsing.to_epoch_seconds, expected)


def test_parses_amounts(session):
    valid = {
        "9" * 38: 10**38 - 1,
        " 1.5e+18 ": 15 * 10**17,
        "2.5": 3,
        "-2.5": -3,
        "2.49": 2,
    }
    valid |= {
        ".5": 1,
        "5.": 5,
        "1e00002": 100,
        "0e99": 0,
        "4e-400": 0,
        "1e-999999999": 0,
    }
    invalid = [
        None,
        "",
        ".",
        "e5",
        "nan",
        "inf",
        "0x1f",
        "٣",
        "1d",
        "1e38",
        "1e999999999",
    ]
    invalid += ["9" * 38 + ".5", "9" * 50_000 + "x"]
    assert_column_mapping(session, parsing.to_amount, valid | dict.fromkeys(invalid))


def test_to_amount_matches_python_decimal_on_random_input(spark):
    rng = Random(0)
    tokens = ["0", "1", "5", "49", "9" * 19, ".", "e", "E", "-", "+", " "]
    raw_values = {
        "".join(rng.choices(tokens, k=rng.randrange(1, 7))) for _ in range(4_000)
    }

    def parse_decimal(raw_value: str) -> Decimal | None:
        # Decimal rejects very large exponents, so clamp them to 1000, which gives the same result.
        raw_value = re.sub(r"([eE][+-]?)0*[1-9][0-9]{3,}", r"\g<1>1000", raw_value)
        try:
            return Decimal(raw_value).quantize(1, ROUND_HALF_UP, Context(prec=38))
        except InvalidOperation:
            return None

    assert_column_mapping(
        spark,
        parsing.to_amount,
        {raw_value: parse_decimal(raw_value) for raw_value in raw_values},
    )


def test_parses_finite_doubles_and_booleans(session):
    doubles = {"3e+20": 3e20, "-1": -1.0, "1e999": None, "NaN": None, "1d": None}
    assert_column_mapping(session, parsing.to_finite_double, doubles)
    booleans = {
        "tRue": True,
        "FALSE": False,
        "": None,
        "t": None,
        " true": None,
        "falſe": None,
    }
    assert_column_mapping(session, parsing.to_flag, booleans)


def test_split_fields_ignores_quotes_and_keeps_empty_fields(spark):
    assert_column_mapping(
        spark, parsing.split_fields, {'a,"b,c",,': ["a", '"b', 'c"', "", ""], "": [""]}
    )


def test_months_use_utc(session):
    expected = {0: "1970-01", 1483228799: "2016-12", 1483228800: "2017-01", None: None}
    assert_column_mapping(
        session,
        dates.utc_month,
        expected | {parsing.MAX_EPOCH_SECONDS: "9999-12"},
        "long",
    )


def test_month_start_accepts_only_valid_months(session):
    invalid = [
        "2017-13",
        "2017-00",
        "2017-1",
        "0000-01",
        "2017-01-01",
        " 2017-01",
        None,
    ]
    assert_column_mapping(
        session,
        dates.month_start,
        {"2017-02": date(2017, 2, 1)} | dict.fromkeys(invalid),
    )


def test_timestamp_ntz_is_interpreted_as_utc(session):
    expected = {
        datetime(2017, 3, 12, 2, 30, 0, 900_000): 1_489_285_800,
        datetime(1969, 12, 31, 23, 59, 59, 500_000): -1,
    }
    assert_column_mapping(session, dates.whole_epoch_seconds, expected, "timestamp_ntz")

    def round_trip(timestamp):
        return dates.utc_timestamp(timestamp_micros(dates.epoch_micros(timestamp)))

    assert_column_mapping(
        session,
        round_trip,
        {timestamp: timestamp for timestamp in expected},
        "timestamp_ntz",
    )


def test_extracts_normalized_url_host(spark):
    expected = {
        "HTTPS://WWW.Example.test:8080/a?b": "example.test",
        "www.www.a.test#x": "www.a.test",
        "http://http://a.test": "http",
        "ftp://a.test": "ftp",
        "ÜBER.test": "Über.test",
        "/path": "",
    }
    assert_column_mapping(spark, text.url_host, expected)


def test_address_normalization_only_trims_spaces_and_lowercases_ascii(spark):
    assert_column_mapping(
        spark, text.fold_address, {"  0xAb ": "0xab", "\t0xAb": "\t0xab", "ÄB": "Äb"}
    )


def test_to_json_array_preserves_types_nesting_and_precision(spark):
    df = spark.createDataFrame(
        [('a"é', Decimal(10**37 + 1), 2.5)], "t string, d decimal(38,0), x double"
    )
    encoded = df.select(
        text.to_json_array("t", ("d", ("x", lit(None).cast("long"))))
    ).first()[0]
    assert json.loads(encoded) == ['a"é', [10**37 + 1, [2.5, None]]]


def test_scale_value_preserves_small_amounts(spark):
    expected = {Decimal(1): 1e-20, Decimal(3 * 10**20): 3.0}
    assert_column_mapping(spark, amounts.scale_value, expected, amounts.AMOUNT_TYPE)


def test_sum_of_products_handles_intermediate_values_over_38_digits(session):
    rows = [
        (10**12, Decimal(10**35 + 7)),
        (-(10**12), Decimal(10**35)),
        (3, Decimal(-5)),
    ]
    df = session.createDataFrame(rows, "weight long, amount decimal(38,0)")
    assert (
        df.select(amounts.sum_of_products("weight", "amount")).first()[0]
        == 7 * 10**12 - 15
    )


def test_word_to_amount_is_exact_up_to_38_digits(session):
    numbers = [0, 2**64 - 1, 2**64, 10**38 - 1, 10**38, 2**128 - 1, 2**128, 2**256 - 1]
    expected = {
        f"{number:064X}": number if number < 10**38 else None for number in numbers
    }
    assert_column_mapping(session, calldata.word_to_amount, expected)


def test_extracts_function_selector(spark):
    expected = {
        "0xA9059CBB00": "0xa9059cbb",
        "0xa9059cb": "",
        "0Xa9059cbb": "",
        "0x": "",
        "": "",
    }
    assert_column_mapping(spark, calldata.selector, expected)
