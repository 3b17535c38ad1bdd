"""Join yields and seasons into the panel, one row per state and year, and split it into train and test sets by year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY, PANEL_COLUMNS, RAIN_COL, TEMP_COL, YIELD_COL
from furrow.operators.seasons import filter_season_months
from furrow.operators.weather import get_complete_rows, monthly_rain_mm
from furrow.operators.yields import get_valid_yields
from furrow.settings import GROWING_MONTHS, TEST_YEARS, TRAIN_YEARS, YearRange


def join_panel(yields: DataFrame, seasons: DataFrame) -> DataFrame:
    """Inner-join yields and seasons on state and year.

    Both sides come from aggregations on the join key, so the join needs no additional shuffle.
    """
    return yields.join(seasons, STATE_YEAR_KEY).select(PANEL_COLUMNS)


def find_unmatched_keys(yields: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return the keys that ``join_panel`` drops, and whether the other side is missing the year or the entire state."""
    all_keys = yields.select(*STATE_YEAR_KEY, F.lit(True).alias("has_yield")).join(
        seasons.select(*STATE_YEAR_KEY, F.lit(True).alias("has_weather")),
        STATE_YEAR_KEY,
        "full",
    )
    state_window = Window.partitionBy("state")
    reason = (
        F.when(F.count("has_weather").over(state_window) == 0, "state_without_weather")
        .when(F.count("has_yield").over(state_window) == 0, "state_without_yield")
        .when(F.col("has_weather").isNull(), "year_without_weather")
        .when(F.col("has_yield").isNull(), "year_without_yield")
    )
    return all_keys.select(*STATE_YEAR_KEY, reason.alias("reason")).dropna(
        subset="reason"
    )


def build_partial_panel(
    export: DataFrame,
    weather_archive: DataFrame,
    months: Sequence[int] = GROWING_MONTHS,
) -> DataFrame:
    """Build partial aggregates per state and year from raw rows, so that later rows can be merged incrementally.

    Keys that are still missing a yield or weather are included. Both inputs may be streaming DataFrames.
    """
    yields = get_valid_yields(export).select(*STATE_YEAR_KEY, "line_no", YIELD_COL)
    weather = filter_season_months(get_complete_rows(weather_archive), months).select(
        *STATE_YEAR_KEY,
        F.lit(1).alias("month_rows"),
        F.col("t2m").alias("temp_sum"),
        monthly_rain_mm().alias(RAIN_COL),
    )
    return (
        yields.unionByName(weather, allowMissingColumns=True)
        .groupBy(STATE_YEAR_KEY)
        .agg(*_partial_merge_aggs())
    )


def add_to_partial_panel(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new and stored partial aggregates for the keys in ``new``.

    ``was_complete`` indicates whether the stored row already had both a yield and weather.
    """
    matched = (
        stored.select(new.columns)
        .join(new, STATE_YEAR_KEY, "left_semi")
        .withColumn("was_complete", _has_yield_and_weather())
    )
    combined = matched.unionByName(new.withColumn("was_complete", F.lit(False)))
    return combined.groupBy(STATE_YEAR_KEY).agg(
        *_partial_merge_aggs(), F.bool_or("was_complete").alias("was_complete")
    )


def finish_panel(partial: DataFrame, *more_columns: Column) -> DataFrame:
    """Finalize partial aggregates into panel rows, keeping only the keys that have both a yield and weather."""
    panel = partial.filter(_has_yield_and_weather()).withColumn(
        TEMP_COL, F.col("temp_sum") / F.col("month_rows")
    )
    return panel.select(*PANEL_COLUMNS, *more_columns)


def _partial_merge_aggs() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("month_rows", "temp_sum", RAIN_COL)]
    return [
        F.min("line_no").alias("line_no"),
        F.min_by(YIELD_COL, "line_no").alias(YIELD_COL),
        *sums,
    ]


def _has_yield_and_weather() -> Column:
    return F.col(YIELD_COL).isNotNull() & F.col("month_rows").isNotNull()


def split_label(test: YearRange = TEST_YEARS) -> Column:
    """Return the display label: ``TEST`` for test years and ``TRAIN`` for all others, even if not used for training."""
    return F.when(test.holds(), "TEST").when(F.col("year").isNotNull(), "TRAIN")


def label_split(
    panel: DataFrame, train: YearRange = TRAIN_YEARS, test: YearRange = TEST_YEARS
) -> DataFrame:
    """Add the ``used_for`` (train, test or unused) and ``split_label`` columns."""
    _require_disjoint_years(train, test)
    used_for = (
        F.when(train.holds(), "train").when(test.holds(), "test").otherwise("unused")
    )
    return panel.withColumns({"used_for": used_for, "split_label": split_label(test)})


def split_by_time(
    panel: DataFrame, train: YearRange = TRAIN_YEARS, test: YearRange = TEST_YEARS
) -> tuple[DataFrame, DataFrame]:
    """Split the panel into training and test DataFrames by year."""
    _require_disjoint_years(train, test)
    return panel.filter(train.holds()), panel.filter(test.holds())


def _require_disjoint_years(train: YearRange, test: YearRange) -> None:
    if train.overlaps(test):
        raise ValueError(f"The training years {train} overlap the test years {test}.")
