"""Fit a linear yield trend over time for each state."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.columns import YIELD_COL

# Trends are reported as a slope and an intercept at this year.
BASE_YEAR = 2000

_MAX_STEPS = 1000
_RELATIVE_TOLERANCE = 1e-15


def with_trend(yields: DataFrame) -> DataFrame:
    """Add the state's least-squares ``slope`` and ``level_2000`` and the row's ``residual``; null for single-year states."""
    state_window = Window.partitionBy("state")
    year_offset = F.col("year").cast("double") - BASE_YEAR
    slope = F.try_divide(
        F.covar_pop(year_offset, YIELD_COL).over(state_window),
        F.var_pop(year_offset).over(state_window),
    )
    intercept = F.avg(YIELD_COL).over(state_window) - slope * F.avg(year_offset).over(
        state_window
    )
    trend_df = yields.withColumns({"slope": slope, "level_2000": intercept})
    return trend_df.withColumn(
        "residual",
        F.col(YIELD_COL) - F.col("level_2000") - F.col("slope") * year_offset,
    )


def fit_least_squares_trends(yields: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares trend per state and report its RMSE; null for states with fewer than ``min_years`` years."""
    has_enough_years = F.count("*") >= min_years
    return (
        with_trend(yields)
        .groupBy("state")
        .agg(
            F.count("*").alias("year_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.when(has_enough_years, F.max("slope")).alias("slope"),
            F.when(has_enough_years, F.max("level_2000")).alias("level_2000"),
            # Residuals have zero mean, so their standard deviation is the RMSE, and is exactly 0 for a constant series.
            F.when(has_enough_years, F.stddev_pop("residual")).alias("rmse"),
        )
    )


def fit_robust_trends(
    yields: DataFrame, threshold: float = 15.0, min_years: int = 5
) -> DataFrame:
    """Fit a trend per state by minimizing the Huber loss, which is linear for residuals beyond ``threshold``.

    The fit needs many iterations over a few rows per state, and iterating in Spark would cost one job per iteration.
    Instead, each state is collected into one row and a vectorized UDF fits whole batches of states at once.
    """

    @F.arrow_udf("slope double, level_2000 double, total_loss double")
    def fit(series: pa.Array) -> pa.Array:
        years, values = (
            field.to_numpy().astype(float) for field in series.flatten().flatten()
        )
        fit_results = _fit_huber_lines(
            series.value_lengths().to_numpy(), years - BASE_YEAR, values, threshold
        )
        return pa.StructArray.from_arrays(
            fit_results, ["slope", "level_2000", "total_loss"]
        )

    state_series = yields.groupBy("state").agg(
        F.count("*").alias("year_count"),
        F.sort_array(F.collect_list(F.struct("year", YIELD_COL))).alias("series"),
    )
    fitted_df = state_series.filter(
        F.col("year_count") >= max(min_years, 2)
    ).withColumn("line", fit("series"))
    return fitted_df.select("state", "year_count", "line.*")


def _fit_huber_lines(
    lengths: np.ndarray, x: np.ndarray, y: np.ndarray, threshold: float
) -> list[np.ndarray]:
    """Return the slope, intercept and Huber loss for each of the series concatenated in ``x`` and ``y``.

    Uses damped Newton steps. At damping 1 this is iteratively reweighted least squares, which never increases the loss
    but can converge slowly. As damping approaches 0, outliers stop contributing to the Hessian and the step reaches
    the minimum. Each series decreases its damping after a step that reduces the loss, and otherwise raises it towards 1.
    """
    series_ids = np.repeat(np.arange(len(lengths)), lengths)

    def sum_by_series(values: np.ndarray) -> np.ndarray:
        return np.bincount(series_ids, values, len(lengths))

    def compute_loss(intercept: np.ndarray, slope: np.ndarray) -> np.ndarray:
        abs_residual = np.abs(y - intercept[series_ids] - slope[series_ids] * x)
        return sum_by_series(
            np.where(
                abs_residual <= threshold,
                abs_residual**2 / 2,
                threshold * (abs_residual - threshold / 2),
            )
        )

    x_mean = sum_by_series(x) / lengths
    x = x - x_mean[series_ids]
    intercept = sum_by_series(y) / lengths
    slope = sum_by_series(x * y) / sum_by_series(x * x)
    loss = compute_loss(intercept, slope)
    damping = np.ones(len(lengths))
    is_active = np.ones(len(lengths), bool)

    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(_MAX_STEPS):
            residual = y - intercept[series_ids] - slope[series_ids] * x
            clipped = np.clip(residual, -threshold, threshold)
            weight = np.where(
                clipped == residual, 1.0, damping[series_ids] * clipped / residual
            )
            weighted_x_mean = sum_by_series(weight * x) / sum_by_series(weight)
            dx = x - weighted_x_mean[series_ids]
            intercept_step, slope_step = sum_by_series(clipped) / sum_by_series(
                weight
            ), sum_by_series(clipped * dx) / sum_by_series(weight * dx**2)

            new_intercept, new_slope = (
                intercept + intercept_step - slope_step * weighted_x_mean,
                slope + slope_step,
            )
            new_loss = compute_loss(new_intercept, new_slope)
            improved = is_active & (new_loss < loss)
            intercept[improved], slope[improved], loss[improved] = (
                new_intercept[improved],
                new_slope[improved],
                new_loss[improved],
            )

            expected_decrease = intercept_step * sum_by_series(
                clipped
            ) + slope_step * sum_by_series(clipped * dx)
            is_active &= (improved | (damping < 1)) & (
                expected_decrease > _RELATIVE_TOLERANCE * loss
            )
            if not is_active.any():
                return [slope, intercept - slope * x_mean, loss]
            damping = np.clip(np.where(improved, damping / 4, damping * 8), 1e-12, 1)
            active_mask = is_active[series_ids]
            series_ids, x, y = series_ids[active_mask], x[active_mask], y[active_mask]
    raise ArithmeticError(
        f"{is_active.sum()} Huber fits have not converged after {_MAX_STEPS} steps."
    )
