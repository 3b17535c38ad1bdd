import calendar
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from furrow.functions import periods, sphere, statistics, text
from furrow.sources.tables import create_small_dataframe
from tests.support import collect_tuples


def apply(spark, column_fn, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"cell {data_type}"
    )
    return [value for (value,) in collect_tuples(df.select(column_fn(F.col("cell"))))]


def reference_parse_number(value):
    value = value.strip(text.WHITE_SPACE)
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value
    )
    return float(value) if is_decimal and math.isfinite(float(value)) else None


def test_to_number_parses_only_finite_decimal_strings(spark):
    valid_cases = {
        "177": 177,
        ".5": 0.5,
        "5.": 5,
        "+1e2": 100,
        "-3.25": -3.25,
        "\xa0 7\t\n": 7,
        "0" * 400 + "1": 1,
    }
    invalid_values = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "Infinity",
        "12d",
        "1F",
        "0x1p3",
        "1,5",
        "7 8",
        "1e",
        "1e999",
        "9" * 400,
    ]
    invalid_values += ["\x011", "1\x01", "\u0661\u0662", "1_000"]
    assert apply(spark, text.to_number, [*valid_cases, *invalid_values]) == [
        *valid_cases.values(),
        *[None] * len(invalid_values),
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text("0123456789+-.eEdfxp \t\xa0\x00\x7f", max_size=6),
        min_size=50,
        max_size=200,
    )
)
def test_fast_paths_match_reference_parser(spark, values):
    expected_numbers = [reference_parse_number(value) for value in values]
    expected_ints = [
        None if number is None or abs(number) >= 2**31 else int(number)
        for number in expected_numbers
    ]
    assert apply(spark, text.to_number, values) == expected_numbers
    assert apply(spark, text.to_int, values) == expected_ints


def test_to_number_preserves_only_finite_doubles(spark):
    values = [1e-7, 0.1 + 0.2, 1e300, math.nan, math.inf]
    assert apply(spark, text.to_number, values, "double") == [*values[:3], None, None]


def test_to_int_truncates_and_returns_null_on_overflow(spark):
    cases = {
        "2020.0": 2020,
        "2020.9": 2020,
        "-0.5": 0,
        "04": 4,
        "2e3": 2000,
        "2147483647.5": 2**31 - 1,
    }
    assert apply(spark, text.to_int, [*cases, "2147483648", "n/a"]) == [
        *cases.values(),
        None,
        None,
    ]


def test_strict_to_int_raises_only_on_fractional_values(spark):
    assert apply(
        spark, lambda col: text.to_int(col, strict=True), ["2020.0", "n/a"]
    ) == [2020, None]
    with pytest.raises(Exception, match="found 2020.5"):
        apply(spark, lambda col: text.to_int(col, strict=True), ["2020.5"])


def test_normalize_key_trims_and_uppercases_unicode(spark):
    cases = {
        "iowa": "IOWA",
        " new  york\t": "NEW  YORK",
        "straße": "STRASSE",
        "érié": "ÉRIÉ",
        "~a~": "~A~",
        "x": "X",
    }
    cases |= {f"{space}a{space}": "A" for space in text.WHITE_SPACE} | {
        f"b{space}": "B" for space in text.WHITE_SPACE
    }
    cases |= {"\u200ba": "\u200bA", "": None, text.WHITE_SPACE: None, None: None}
    assert apply(spark, text.normalize_key, cases) == list(cases.values())


def test_days_in_month_matches_calendar(spark):
    months = [
        (year, month)
        for year in (1900, 2000, 2020, 2021, 2100)
        for month in range(1, 13)
    ]
    df = create_small_dataframe(
        spark,
        [*months, (2020, 0), (2020, 13), (2_000_000_000, 2)],
        "year int, month int",
    )
    day_counts = [
        days
        for (days,) in collect_tuples(
            df.select(periods.days_in_month(F.col("year"), F.col("month")))
        )
    ]
    assert day_counts == [
        *(calendar.monthrange(*month)[1] for month in months),
        None,
        None,
        29,
    ]


def test_period_key_zero_pads_month(spark):
    assert apply(
        spark, lambda month: periods.period_key(F.lit(2020), month), [4, 12], "int"
    ) == ["202004", "202012"]


def test_great_circle_distance_handles_date_line_and_antipode(spark):
    def distance_from_179_east(lon):
        return sphere.great_circle_km(F.lit(0.0), F.lit(179.0), F.lit(0.0), lon)

    km_per_degree = math.radians(sphere.EARTH_RADIUS_KM)
    assert apply(
        spark, distance_from_179_east, [179.0, -179.0, -1.0], "double"
    ) == pytest.approx([0, 2 * km_per_degree, 180 * km_per_degree])


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(100, 110), (150, 150), (200, 180)], (10, math.sqrt(500 / 3), 0.9)),
        ([(5, 5), (5, 5)], (0, 0, 1)),
        ([(5, 6), (5, 6)], (1, 1, 0)),
        ([(5, 7)], (2, 2, None)),
        ([], (None, None, None)),
    ],
)
def test_error_metrics(spark, pairs, expected):
    metrics = (
        statistics.mean_absolute_error,
        statistics.root_mean_squared_error,
        statistics.r_squared,
    )
    df = create_small_dataframe(spark, pairs, "actual double, prediction double")
    metrics_df = df.agg(
        *(metric(F.col("actual"), F.col("prediction")) for metric in metrics)
    )
    assert tuple(metrics_df.first()) == pytest.approx(expected)


def test_correlation_with_constant_is_null(spark):
    df = create_small_dataframe(
        spark,
        [(1, 2, 7), (2, 4, 7), (3, 6, 7)],
        "x double, twice double, constant double",
    )
    correlations_df = df.agg(
        *(
            statistics.correlation(F.col("x"), F.col(name), 1e-9)
            for name in ("twice", "constant")
        )
    )
    assert tuple(correlations_df.first()) == pytest.approx((1, None))
