"""Correlations between yield and weather."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY, RAIN_COL, TEMP_COL, YIELD_COL
from furrow.functions.periods import explode_months
from furrow.functions.statistics import correlation
from furrow.operators.seasons import pivot_months, rain_columns, temp_columns
from furrow.operators.trends import with_trend
from furrow.settings import ALL_MONTHS, TRAIN_YEARS, YearRange

# Centering a constant series leaves floating-point noise far below this tolerance, which must not count as variance.
_STDDEV_TOLERANCE = 1e-9


def compute_detrended_correlations(
    panel: DataFrame, min_years: int = 5, min_stddev: float = 0.001
) -> DataFrame:
    """Correlate season temperature and rainfall with detrended yield for each state."""

    def correlate_with_residual(name: str) -> Column:
        return F.when(
            F.count("*") >= min_years,
            correlation(F.col("residual"), F.col(name), min_stddev),
        )

    return (
        with_trend(panel)
        .groupBy("state")
        .agg(
            F.count("*").alias("year_count"),
            correlate_with_residual(TEMP_COL).alias("temp_corr"),
            correlate_with_residual(RAIN_COL).alias("rain_corr"),
        )
    )


def compute_season_window_correlations(
    yields: DataFrame, observations: DataFrame, years: YearRange = TRAIN_YEARS
) -> DataFrame:
    """Compute the pooled within-state correlation of weather and yield for every window of consecutive months.

    Only years with all twelve months are included. Monthly values are centered on their state mean once, which also
    centers any sum of them, and each window sum is the difference of two prefix sums. Correlation is scale-invariant,
    so the temperature sum is used in place of the mean.
    """
    temp_cols = temp_columns(ALL_MONTHS)
    rain_cols = rain_columns(ALL_MONTHS)
    joined = yields.filter(years.holds()).join(
        pivot_months(observations, ALL_MONTHS).dropna(subset=temp_cols), STATE_YEAR_KEY
    )
    state_window = Window.partitionBy("state")
    centered = joined.select(
        *(
            (F.col(name) - F.avg(name).over(state_window)).alias(name)
            for name in [YIELD_COL, *temp_cols, *rain_cols]
        )
    )

    def prefix_sums(names: list[str]) -> Column:
        sums = [F.lit(0.0)]
        for name in names:
            sums.append(sums[-1] + F.col(name))
        return F.array(*sums)

    def explode_windows(df: DataFrame) -> DataFrame:
        with_first_month = df.withColumn("first_month", explode_months())
        return with_first_month.withColumn(
            "last_month", F.explode(F.sequence("first_month", F.lit(12)))
        )

    def window_sum(name: str) -> Column:
        return F.col(name)[F.col("last_month")] - F.col(name)[F.col("first_month") - 1]

    window_keys = ["first_month", "last_month"]
    correlations = (
        explode_windows(
            centered.select(
                YIELD_COL,
                prefix_sums(temp_cols).alias("temps"),
                prefix_sums(rain_cols).alias("rains"),
            )
        )
        .select(
            *window_keys,
            YIELD_COL,
            window_sum("temps").alias("temp"),
            window_sum("rains").alias("rain")
        )
        .groupBy(window_keys)
        .agg(
            F.count("*").alias("row_count"),
            correlation(F.col(YIELD_COL), F.col("temp"), _STDDEV_TOLERANCE).alias(
                "temp_corr"
            ),
            correlation(F.col(YIELD_COL), F.col("rain"), _STDDEV_TOLERANCE).alias(
                "rain_corr"
            ),
        )
    )
    all_windows = explode_windows(yields.sparkSession.range(1, numPartitions=1)).select(
        window_keys
    )
    return all_windows.join(correlations, window_keys, "left").fillna(0, "row_count")
