"""Test cleaning, season aggregation and panel construction against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from furrow.columns import YIELD_COL
from furrow.operators import features, panel, seasons, weather, yields
from furrow.operators.rows import MissingColumnsError
from furrow.settings import YearRange
from furrow.sources.tables import create_small_dataframe
from tests.support import (
    ARCHIVE_SCHEMA,
    EXPORT_SCHEMA,
    MONTHLY_WEATHER_SCHEMA,
    YIELD_SCHEMA,
    assert_same_rows,
    collect_tuples,
)


@pytest.fixture
def export(spark):
    rows = [
        ("2020", " iowa ", "(D)"),
        ("2020", "Iowa", "177"),
        ("2020", "IOWA", "20.5"),
        ("2021", "IOWA", " 1,204.5 "),
        ("n/a", "OHIO", "160"),
        ("2020.0", "ohio", "171"),
        ("2020", "ELSEWHERE", "0"),
        ("2020", None, "150"),
    ]
    return create_small_dataframe(
        spark,
        [(line_no, *row) for line_no, row in enumerate(rows, 1)][::-1],
        EXPORT_SCHEMA,
    )


@pytest.fixture
def archive(spark):
    monthly_readings = zip(
        range(3, 10), [0, 10, 16, 22, 25, 23, 18], [9, 1, 2, 3, 4, 3, 2]
    )
    rows = [("IOWA", "2020", *map(str, reading)) for reading in monthly_readings] + [
        ("IOWA", "2021", "4", "12", None),
        ("OHIO", "2020", "4", "10", "2"),
        ("ohio", "2020", "04", "10", "2"),
        ("OHIO", "2020", "5", None, "3"),
        ("OHIO", "2020", "6", "22", "3,41"),
    ]
    return create_small_dataframe(spark, rows, ARCHIVE_SCHEMA)


def test_clean_yields_keeps_first_valid_row_per_key(export):
    expected = [
        (2020, "IOWA", 177.0),
        (2021, "IOWA", 1204.5),
        (2020, "OHIO", 171.0),
        (2020, "ELSEWHERE", 0.0),
    ]
    assert_same_rows(yields.clean_yields(export), expected)


def test_cleaning_is_idempotent(export):
    cleaned_df = yields.get_first_valid_yields(export)
    assert_same_rows(
        yields.get_first_valid_yields(cleaned_df.withColumnRenamed(YIELD_COL, "value")),
        cleaned_df,
    )


def test_rejected_rows_preserve_raw_values(export):
    expected = [
        (1, "2020", " iowa ", "(D)", "bad_value", None),
        (3, "2020", "IOWA", "20.5", "duplicate", 2),
        (5, "n/a", "OHIO", "160", "bad_year", None),
        (8, "2020", None, "150", "missing_state", None),
    ]
    assert_same_rows(yields.get_rejected_rows(export), expected)


def test_missing_columns_fail_fast(export, archive):
    with pytest.raises(MissingColumnsError, match="value"):
        yields.clean_yields(export.drop("value"))
    with pytest.raises(MissingColumnsError, match="t2m"):
        weather.get_complete_rows(archive.drop("t2m"))


def test_raw_rates_complete_rates_and_season_totals_differ(archive):
    expected_raw = [
        ("IOWA", 2020, 19.0, 15.0),
        ("IOWA", 2021, 12.0, 0.0),
        ("OHIO", 2020, 14.0, 7.0),
    ]
    complete_df = weather.get_complete_rows(archive)
    assert_same_rows(
        seasons.aggregate_season_rates(weather.parse_weather(archive)), expected_raw
    )
    assert_same_rows(
        seasons.aggregate_season_rates(complete_df),
        [("IOWA", 2020, 19.0, 15.0), ("OHIO", 2020, 10.0, 4.0)],
    )
    assert_same_rows(
        seasons.season_totals(complete_df),
        [("IOWA", 2020, 19.0, 459.0), ("OHIO", 2020, 10.0, 120.0)],
    )


def test_complete_seasons_requires_every_season_month(archive):
    measured_df = weather.filter_measured_rows(weather.get_complete_rows(archive))
    assert_same_rows(
        seasons.complete_seasons(measured_df), [("IOWA", 2020, 19.0, 459.0)]
    )
    assert_same_rows(
        seasons.complete_seasons(measured_df, [4]),
        [("IOWA", 2020, 10.0, 30.0), ("OHIO", 2020, 10.0, 60.0)],
    )


@pytest.mark.parametrize("months", [[], [0], [4, 13], [4, 4]])
def test_season_requires_distinct_calendar_months(archive, months):
    with pytest.raises(ValueError, match="distinct months"):
        seasons.filter_season_months(archive, months)


def test_panel_inner_joins_yields_and_weather(export, archive):
    expected = [(2020, "IOWA", 177.0, 19.0, 459.0), (2020, "OHIO", 171.0, 10.0, 120.0)]
    yields_df = yields.clean_yields(export)
    totals_df = seasons.season_totals(weather.get_complete_rows(archive))
    assert_same_rows(panel.join_panel(yields_df, totals_df), expected)
    assert_same_rows(
        panel.finish_panel(panel.build_partial_panel(export, archive)), expected
    )
    expected_unmatched = [
        ("IOWA", 2021, "year_without_weather"),
        ("ELSEWHERE", 2020, "state_without_weather"),
    ]
    assert_same_rows(
        panel.find_unmatched_keys(yields_df, totals_df), expected_unmatched
    )


def test_duplicate_archive_rows_change_only_source_row_counts(archive):
    def build_monthly_series(df):
        return weather.monthly_series(
            weather.filter_measured_rows(weather.get_complete_rows(df))
        )

    expected = build_monthly_series(archive).withColumn(
        "source_rows", 2 * F.col("source_rows")
    )
    assert_same_rows(build_monthly_series(archive.union(archive)), expected)


def test_gaps_span_years_and_extend_to_range_boundaries(spark):
    rows = [
        ("A", 2000, 3, 1.0, 1.0),
        ("A", 2000, 10, 1.0, 1.0),
        ("A", 2001, 2, 1.0, 1.0),
        ("B", 1999, 1, 1.0, 1.0),
    ]
    expected = [
        ("A", "200001", "200002", 2),
        ("A", "200004", "200009", 6),
        ("A", "200011", "200101", 3),
        ("A", "200103", "200112", 10),
        ("B", "200001", "200112", 24),
    ]
    assert_same_rows(
        weather.find_longest_gaps(
            create_small_dataframe(spark, rows, MONTHLY_WEATHER_SCHEMA),
            YearRange(2000, 2001),
        ),
        expected,
    )


def test_gaps_are_filled_from_baseline_years_only(spark):
    rows = [
        ("A", 2000, 1, 1.0, 2.0),
        ("A", 2001, 1, 3.0, 4.0),
        ("A", 2002, 1, 99.0, 99.0),
    ]
    filled_df = weather.fill_gaps(
        create_small_dataframe(spark, rows, MONTHLY_WEATHER_SCHEMA),
        YearRange(2002, 2003),
        YearRange(2000, 2001),
    )
    expected_missing = [
        ("A", year, month, None, None, "missing")
        for year in (2002, 2003)
        for month in range(2, 13)
    ]
    assert_same_rows(
        filled_df,
        [(*rows[2], "observed"), ("A", 2003, 1, 2.0, 3.0, "normal"), *expected_missing],
    )


def test_lag_features_exclude_current_year(spark):
    rows = [(2000, "A", 10.0), (2001, "A", 20.0), (2006, "A", 60.0), (2012, "A", 1.0)]
    expected = [
        ("A", 2000, 10.0, None, 0, None, None),
        ("A", 2001, 20.0, 10.0, 1, 10.0, 10.0),
        ("A", 2006, 60.0, None, 1, 20.0, 15.0),
        ("A", 2012, 1.0, None, 0, None, 30.0),
    ]
    assert_same_rows(
        features.with_yield_lag_features(
            create_small_dataframe(spark, rows, YIELD_SCHEMA)
        ),
        expected,
    )


def test_years_outside_both_ranges_are_labeled_train_but_unused(spark):
    df = create_small_dataframe(
        spark, [(year,) for year in (1999, 2019, 2020, 2025, 2026)], "year int"
    )
    expected = [
        ("unused", "TRAIN"),
        ("train", "TRAIN"),
        ("test", "TEST"),
        ("test", "TEST"),
        ("unused", "TRAIN"),
    ]
    assert collect_tuples(panel.label_split(df).drop("year")) == expected
    assert [collect_tuples(split_df) for split_df in panel.split_by_time(df)] == [
        [(2019,)],
        [(2020,), (2025,)],
    ]
    with pytest.raises(ValueError, match="overlap"):
        panel.split_by_time(df, YearRange(2000, 2020), YearRange(2020, 2025))
