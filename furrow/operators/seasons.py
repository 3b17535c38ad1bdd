"""Aggregate monthly weather to one row per state and growing season.

The raw aggregates apply no quality checks: duplicates and fill values are included, and a single month is enough to
produce a season. ``complete_seasons`` is the validated alternative.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY, RAIN_COL, TEMP_COL
from furrow.operators.weather import (
    count_distinct_months,
    is_measured,
    monthly_mean_aggs,
    monthly_rain_mm,
)
from furrow.settings import GROWING_MONTHS, TRAIN_YEARS, YearRange

_MIN_DEVIATION = 1e-6


def filter_season_months(
    weather: DataFrame, months: Sequence[int] = GROWING_MONTHS
) -> DataFrame:
    """Filter weather rows to the season's months."""
    if (
        not months
        or not set(months) <= set(range(1, 13))
        or len(set(months)) < len(months)
    ):
        raise ValueError(
            f"A season needs distinct months from 1 to 12, not {list(months)}."
        )
    return weather.filter(F.col("month").isin(*months))


def season_totals(
    weather: DataFrame, months: Sequence[int] = GROWING_MONTHS
) -> DataFrame:
    """Compute each season's mean temperature (not weighted by days) and total rainfall in millimeters."""
    return (
        filter_season_months(weather, months)
        .groupBy(STATE_YEAR_KEY)
        .agg(*_raw_season_aggs())
    )


def aggregate_season_rates(
    weather: DataFrame,
    months: Sequence[int] = GROWING_MONTHS,
    keys: Sequence[str] = tuple(STATE_YEAR_KEY),
) -> DataFrame:
    """Compute each season's mean temperature and the sum of its daily rain rates.

    Incomplete rows are allowed. Nulls are ignored per measure, and a season with no rain rates sums to 0.
    """
    rate_sum = F.coalesce(F.sum("prectotcorr"), F.lit(0.0))
    return (
        filter_season_months(weather, months)
        .groupBy(*keys)
        .agg(F.avg("t2m").alias(TEMP_COL), rate_sum.alias(RAIN_COL))
    )


def aggregate_seasons_to_date(
    weather: DataFrame, months: Sequence[int] = GROWING_MONTHS
) -> DataFrame:
    """Compute ``season_totals`` plus row and month counts and the latest load time. Supports streaming input."""
    return (
        filter_season_months(weather, months)
        .groupBy(STATE_YEAR_KEY)
        .agg(
            *_raw_season_aggs(),
            F.count("*").alias("month_rows"),
            count_distinct_months(F.col("month")).alias("months_seen"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def compare_aggregation_methods(
    parsed_weather: DataFrame, months: Sequence[int] = GROWING_MONTHS
) -> DataFrame:
    """Aggregate seasons over all rows and over complete rows in one pass, reporting rain in both units."""
    is_complete = F.col("t2m").isNotNull() & F.col("prectotcorr").isNotNull()
    return (
        filter_season_months(parsed_weather.dropna(subset=STATE_YEAR_KEY), months)
        .groupBy(STATE_YEAR_KEY)
        .agg(
            F.count("*").alias("month_rows"),
            F.count_if(is_complete).alias("complete_rows"),
            F.avg("t2m").alias("raw_temp"),
            F.coalesce(F.sum("prectotcorr"), F.lit(0.0)).alias("raw_rain"),
            F.avg(F.when(is_complete, F.col("t2m"))).alias("complete_temp"),
            F.sum(F.when(is_complete, F.col("prectotcorr"))).alias("rate_rain"),
            F.sum(F.when(is_complete, monthly_rain_mm())).alias("total_rain_mm"),
        )
    )


def temp_columns(months: Sequence[int]) -> list[str]:
    """Return the temperature column names that ``pivot_months`` produces for these months."""
    return [f"temp_{month}" for month in months]


def rain_columns(months: Sequence[int]) -> list[str]:
    """Return the rain column names that ``pivot_months`` produces for these months."""
    return [f"rain_{month}" for month in months]


def pivot_months(
    measurements: DataFrame, months: Sequence[int], year: Column | None = None
) -> DataFrame:
    """Pivot to one row per state and year, with each month's temperature and rainfall in mm (null if missing).

    Duplicate months are averaged in the same aggregation. Pass ``year`` to override the year a month is grouped under.
    """
    mean_aggs = [
        *monthly_mean_aggs(F.col("t2m"), months),
        *monthly_mean_aggs(F.col("rain_mm"), months),
    ]
    return (
        filter_season_months(measurements, months)
        .withColumn("rain_mm", monthly_rain_mm())
        .groupBy("state", "year" if year is None else year)
        .agg(*mean_aggs)
        .toDF(*STATE_YEAR_KEY, *temp_columns(months), *rain_columns(months))
    )


def complete_seasons(
    measurements: DataFrame, months: Sequence[int] = GROWING_MONTHS
) -> DataFrame:
    """Aggregate the seasons in which every month was measured. Duplicates are averaged so each month counts once."""
    monthly_df = filter_season_months(measurements, months).withColumn(
        "rain_mm", monthly_rain_mm()
    )
    return (
        monthly_df.groupBy(STATE_YEAR_KEY)
        .agg(*_complete_season_aggs(months, F.col("month")))
        .dropna(subset=TEMP_COL)
    )


def aggregate_raw_and_complete_seasons(
    weather: DataFrame, months: Sequence[int] = GROWING_MONTHS
) -> DataFrame:
    """Compute ``season_totals`` and a ``complete`` struct of ``complete_seasons`` values (or nulls) in one pass."""
    measured_month = F.when(is_measured(), F.col("month"))
    monthly_df = filter_season_months(weather, months).withColumns(
        {"rain_mm": monthly_rain_mm(), "measured_month": measured_month}
    )
    complete_struct = F.struct(*_complete_season_aggs(months, F.col("measured_month")))
    return monthly_df.groupBy(STATE_YEAR_KEY).agg(
        *_raw_season_aggs(), complete_struct.alias("complete")
    )


def compute_season_anomalies(
    seasons: DataFrame, baseline: YearRange = TRAIN_YEARS, min_years: int = 5
) -> DataFrame:
    """Add temperature and rainfall z-scores for each season, relative to its state's baseline seasons."""
    state_window = Window.partitionBy("state")
    baseline_years = F.count_if(baseline.holds()).over(state_window)

    def z_score(name: str) -> Column:
        baseline_value = F.when(baseline.holds(), F.col(name))
        stddev = F.stddev_samp(baseline_value).over(state_window)
        is_defined = (baseline_years >= min_years) & (stddev >= _MIN_DEVIATION)
        return F.when(
            is_defined,
            (F.col(name) - F.avg(baseline_value).over(state_window)) / stddev,
        )

    return seasons.withColumns(
        {
            "baseline_years": baseline_years,
            "temp_z": z_score(TEMP_COL),
            "rain_z": z_score(RAIN_COL),
        }
    )


def _raw_season_aggs() -> list[Column]:
    return [F.avg("t2m").alias(TEMP_COL), F.sum(monthly_rain_mm()).alias(RAIN_COL)]


def _complete_season_aggs(months: Sequence[int], month: Column) -> list[Column]:
    """Build the mean temperature and total rainfall aggregates. Both are null if any month is missing."""
    temp_sum, rain_sum = (
        sum(monthly_mean_aggs(F.col(name), months, month))
        for name in ("t2m", "rain_mm")
    )
    return [(temp_sum / len(months)).alias(TEMP_COL), rain_sum.alias(RAIN_COL)]
