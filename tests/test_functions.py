import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, transform

from staranise.functions.csv_fields import parse_field, split_fields, unquote
from staranise.functions.dates import (
    DAY_FIRST,
    ISO,
    parse_mixed_date,
    quarter_index,
    quarter_label,
    year_quarter,
)
from staranise.functions.keys import surrogate_key
from staranise.functions.numbers import (
    divide_if_positive,
    nearest_int,
    round_half_away,
    to_cents,
    to_dollars,
)
from staranise.functions.ranges import Range
from staranise.functions.text import (
    blank_to_null,
    lower_ascii,
    trim_spaces,
    upper_letterwise,
)
from tests.support import create_df


@pytest.fixture
def assert_maps(spark):
    """Return a helper that asserts an expression over column ``x`` maps each input to its expected value."""

    def check(expression, data_type, expected):
        input_df = create_df(spark, f"x {data_type}", [(value,) for value in expected])
        assert dict(input_df.select("x", expression.alias("y")).collect()) == expected

    return check


def test_trim_spaces_strips_only_unicode_space_separators(assert_maps):
    cases = {
        "  a  b ": "a  b",
        "  　é  ": "é",
        "\ta\n": "\ta\n",
        " \t a": "\t a",
        "​a": "​a",
        " ": "",
        None: None,
    }
    assert_maps(trim_spaces("x"), "string", cases)


def test_blank_text_becomes_null(assert_maps):
    assert_maps(
        blank_to_null("x"),
        "string",
        {"": None, " 　": None, "\t": "\t", " Steam ": "Steam"},
    )


def test_upper_letterwise_preserves_length(assert_maps):
    cases = {
        "peru": "PERU",
        "Straße": "STRAẞE",
        "île": "ÎLE",
        "ﬁord": "ﬁORD",
        "ᾳς": "ᾼΣ",
        "𐐨": "𐐀",
        None: None,
    }
    assert_maps(upper_letterwise("x"), "string", cases)


def test_lower_ascii_preserves_non_ascii_letters(assert_maps):
    assert_maps(lower_ascii("x"), "string", {"ÎLE Ltd": "Île ltd"})


def test_mixed_format_dates_are_parsed_month_first(assert_maps):
    cases = dict.fromkeys(
        ["3/7/24", "03/07/2024", "7-Mar-24", "07-MAR-24", "\t3/7/24 "], date(2024, 3, 7)
    )
    assert_maps(parse_mixed_date("x"), "string", cases)


def test_two_digit_years_pivot_at_69(assert_maps):
    cases = {
        "1/1/68": date(2068, 1, 1),
        "1/1/69": date(1969, 1, 1),
        "29-Feb-72": date(1972, 2, 29),
    }
    assert_maps(parse_mixed_date("x"), "string", cases)


def test_unparseable_dates_return_null_without_raising(assert_maps):
    invalid_dates = [
        "2024-03-07",
        "2/30/2024",
        "13/1/2024",
        "7-March-24",
        "7-Mar-2024",
        "3/7/24x",
        "1/1/024",
        "",
        None,
    ]
    assert_maps(parse_mixed_date("x"), "string", dict.fromkeys(invalid_dates))


def test_quarters_are_consecutive_across_years(assert_maps):
    assert_maps(year_quarter("x"), "date", {date(2023, 12, 31): "2023-Q4", None: None})
    assert_maps(
        quarter_label(quarter_index("x") + 1),
        "date",
        {date(2023, 12, 31): "2024-Q1", None: None},
    )


def test_round_half_away_uses_binary_float_value(assert_maps):
    cases = {
        1.005: 1.0,
        2.675: 2.68,
        0.125: 0.13,
        -0.125: -0.13,
        -0.001: 0.0,
        1e300: 1e300,
        None: None,
    }
    assert_maps(round_half_away("x", 2), "double", cases)


def test_nearest_int_rounds_half_to_even(assert_maps):
    assert_maps(
        nearest_int("x"),
        "double",
        {2.5: 2, 3.5: 4, -2.5: -2, 2147483647.4: 2147483647, 3e9: None},
    )


def test_division_returns_null_unless_divisor_is_positive(assert_maps):
    assert_maps(
        divide_if_positive(lit(1), "x"), "int", {4: 0.25, 0: None, -4: None, None: None}
    )


def test_summing_in_cents_is_exact(spark):
    amounts_df = create_df(
        spark, "x double", [(0.1,), (0.2,), (-19.99,), (19.99,), (None,)]
    )
    assert amounts_df.agg(to_dollars(F.sum(to_cents("x")))).first()[0] == 0.3


def test_surrogate_key_is_null_if_any_input_is_null(assert_maps):
    expected = {
        date(2024, 5, 5): hashlib.md5(b"7|2024-05-05|2").hexdigest(),
        None: None,
    }
    assert_maps(surrogate_key(lit(7), "x", lit(2)), "date", expected)


def test_null_neither_passes_nor_fails_range_check(spark):
    valid_range = Range(("a", "b"), at_least=0, at_most=1)
    df = create_df(
        spark,
        "name string, a int, b int",
        [("bounds", 0, 1), ("null", None, 1), ("both", None, 2)],
    )
    assert [row.name for row in df.filter(valid_range.kept()).collect()] == ["bounds"]
    assert [row.name for row in df.filter(valid_range.broken()).collect()] == ["both"]


def test_lines_are_split_at_unquoted_commas(assert_maps):
    long_field = 'a,""' * 20_000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"""",x': ['"', "x"],
        f'"{long_field}",1': [long_field.replace('""', '"'), "1"],
    }
    assert_maps(transform(split_fields("x"), unquote), "string", cases)


def test_parse_field_is_stricter_than_cast(assert_maps):
    invalid = dict.fromkeys(["+1", " 1", "1e3", "NaN", "1.", ".5", "1\n", "٣"])
    assert_maps(
        parse_field("x", "int", ISO),
        "string",
        {"007": 7, "-3": -3, "2.5": None, "3000000000": None, **invalid},
    )
    assert_maps(
        parse_field("x", "double", ISO),
        "string",
        {"2.5": 2.5, "-7": -7.0, "9" * 400: None, **invalid},
    )
    assert_maps(
        parse_field("x", "date", DAY_FIRST),
        "string",
        {"08/05/2024": date(2024, 5, 8), "31/4/2024": None},
    )
