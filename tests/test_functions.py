"""Test column expressions. The malformed strings are synthetic test data."""

import math
import random
import re
import struct
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerward.functions import numbers, text, times
from ledgerward.functions.categories import Bands, bucket_start, encode
from ledgerward.session import create_local_df
from tests.helpers import session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def apply(request, spark):
    """Yield a function that evaluates a column expression on given values, with ANSI mode on and off."""

    def evaluate(expression, values, data_type="string"):
        df = create_local_df(spark, zip(values), f"value {data_type}")
        return [result for (result,) in df.select(expression(F.col("value"))).collect()]

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def test_tidy_trims_only_spaces(apply):
    assert apply(text.tidy, [" a b ", "  ", "\ta", None]) == ["a b", None, "\ta", None]


def test_contains_text_is_literal_and_case_insensitive(apply):
    matches = apply(
        lambda c: text.contains_text(c, F.lit(" A.% ")), ["ba.%", "abc", None]
    )
    assert matches == [True, False, None]


def test_splits_and_unquotes_csv_fields(apply):
    long_field = 'x""' * 20_000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        'a,"cut, short': ["a", "cut, short"],
        '"ends in a doubled quote""': ['ends in a doubled quote"'],
        f'"{long_field}",z': [long_field.replace('""', '"'), "z"],
    }
    fields = apply(lambda line: F.transform(text.split_csv(line), text.unquote), cases)
    assert fields == list(cases.values())


def test_parse_short_time(apply):
    valid = {
        "1/2/09 6:17": datetime(2009, 1, 2, 6, 17),
        " 01/02/99 06:17 ": datetime(2099, 1, 2, 6, 17),
        "2/29/24 23:59": datetime(2024, 2, 29, 23, 59),
        "3/12/23 2:30": datetime(2023, 3, 12, 2, 30),
    }
    invalid = [
        "2/29/23 1:00",
        "13/1/23 1:00",
        "1/1/23 24:00",
        "1/1/23",
        "1/1/23 1:00\n",
        "",
        None,
    ]
    assert apply(times.parse_short_time, valid) == list(valid.values())
    assert apply(times.parse_short_time, invalid) == [None] * len(invalid)


def test_epoch_round_trip_floors_to_second(apply):
    timestamps = [
        datetime(2023, 3, 12, 2, 30, 5, 999_000),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    actual = apply(
        lambda c: times.from_epoch_seconds(times.to_epoch_seconds(c)),
        timestamps,
        "timestamp_ntz",
    )
    assert actual == [timestamp.replace(microsecond=0) for timestamp in timestamps]


def test_parse_decimal_accepts_only_plain_notation(apply):
    invalid = ["NaN", "1e5", "12d", "+1", ".5", "5.", "27,4", "1\n", ""]
    assert (
        apply(numbers.parse_decimal, [" -1.50 ", "007", *invalid])
        == [-1.5, 7.0] + [None] * 9
    )


def test_parse_integer_part_is_exact_and_returns_null_on_overflow(apply):
    values = ["9007199254740993.0", " -54.9 ", "9223372036854775808"]
    parsed = apply(lambda c: numbers.parse_integer_part(c, "bigint"), values)
    assert parsed == [9007199254740993, -54, None]


def test_plain_decimal_round_trips_exactly(apply):
    rng = random.Random(1)
    random_doubles = struct.unpack("400d", rng.randbytes(3200))
    mid_range_values = [rng.random() * 10 ** rng.randrange(-9, 20) for _ in range(200)]
    values = [
        0.0,
        1e7,
        -1.25e-7,
        5e-324,
        *mid_range_values,
        *filter(math.isfinite, random_doubles),
    ]
    formatted = apply(numbers.plain_decimal, values, "double")
    assert all(re.fullmatch(r"-?\d+\.\d+", number) for number in formatted)
    assert list(map(float, formatted)) == values


def test_divide_to_one_decimal_rounds_half_away_from_zero(apply):
    totals = range(-45, 46)
    expected = [
        float((Decimal(n) / 20).quantize(Decimal("0.1"), ROUND_HALF_UP)) for n in totals
    ]
    assert (
        apply(lambda c: numbers.divide_to_one_decimal(c, F.lit(20)), totals, "bigint")
        == expected
    )


def test_whole_mean_truncates_inputs_and_result(apply):
    assert apply(numbers.whole_mean, [100.9, 101.9, None], "double") == [100]
    assert apply(numbers.whole_mean, [-100.9, -101.9], "double") == [-100]


def test_bands_have_inclusive_upper_bounds(apply):
    bands = Bands({"low": 6, "high": 12}, above=0)
    values = [0.0, 0.1, 6.0, 6.1, 12.0, 12.1, math.nan, None]
    expected = [None, "low", "low", "high", "high", None, None, None]
    assert apply(bands.label, values, "double") == expected


def test_bucket_start_rounds_down(apply):
    assert apply(lambda c: bucket_start(c, 5), [-1, 0, 4, 5], "int") == [-5, 0, 0, 5]


def test_encode_requires_exact_match(apply):
    assert (
        apply(lambda c: encode(c, {"F": 0, "M": 1}), ["M", "m", "F ", None])
        == [1] + [None] * 3
    )
