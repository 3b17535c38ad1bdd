"""Aggregate expressions that return null or a documented value for edge cases instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_absolute_error(actual: Column, prediction: Column) -> Column:
    """Compute the mean absolute error (MAE)."""
    return F.avg(F.abs(actual - prediction))


def root_mean_squared_error(actual: Column, prediction: Column) -> Column:
    """Compute the root mean squared error (RMSE)."""
    return F.sqrt(F.avg((actual - prediction) ** 2))


def r_squared(actual: Column, prediction: Column) -> Column:
    """Compute R-squared, or null for fewer than two rows. Constant actuals give 1 for a perfect fit, otherwise 0."""
    mse = F.avg((actual - prediction) ** 2)
    return (
        F.when(F.count(actual) < 2, None)
        .when(F.min(actual) == F.max(actual), (mse == 0).cast("double"))
        .otherwise(1 - F.try_divide(mse, F.var_pop(actual)))
    )


def correlation(x: Column, y: Column, min_stddev: float) -> Column:
    """Compute the Pearson correlation, or null if either sample standard deviation is below ``min_stddev``."""
    stddev_x = F.stddev_samp(x)
    stddev_y = F.stddev_samp(y)
    meets_min_stddev = (stddev_x >= min_stddev) & (stddev_y >= min_stddev)
    return F.when(
        meets_min_stddev, F.try_divide(F.covar_samp(x, y), stddev_x * stddev_y)
    )
