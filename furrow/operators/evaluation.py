"""Evaluate predictions from any model. Inputs must have ``actual``, ``prediction`` and ``residual`` columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY
from furrow.functions.statistics import (
    mean_absolute_error,
    r_squared,
    root_mean_squared_error,
)
from furrow.operators.ordering import with_row_index
from furrow.operators.rows import with_group_labels
from furrow.session import checkpoint
from furrow.settings import SEED

# Round before sorting so that floating-point noise from the tree summation order does not break ties.
_PREDICTION_DECIMALS = 9


def error_metric_aggs() -> list[Column]:
    """Return aggregate expressions for ``mae``, ``rmse`` and ``r2``."""
    metrics = {
        "mae": mean_absolute_error,
        "rmse": root_mean_squared_error,
        "r2": r_squared,
    }
    return [
        metric(F.col("actual"), F.col("prediction")).alias(name)
        for name, metric in metrics.items()
    ]


def compute_pooled_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row of overall metrics, with the range of actual values for drawing a scatter plot's diagonal."""
    return predictions.agg(
        F.count("*").alias("test_rows"),
        *error_metric_aggs(),
        F.min("actual").alias("actual_min"),
        F.max("actual").alias("actual_max"),
    )


def compute_metrics_by_group(predictions: DataFrame) -> DataFrame:
    """Compute bias and error metrics per state, per year and overall."""
    return (
        with_group_labels(predictions, {name: F.col(name) for name in STATE_YEAR_KEY})
        .groupBy("group_kind", "group_name")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg("residual").alias("bias"),
            *error_metric_aggs(),
        )
    )


def build_scatter_grid(predictions: DataFrame, cell_width: int = 10) -> DataFrame:
    """Build a 2D histogram of actual versus predicted values, with the endpoints of the plot's diagonal."""

    def floor_to_cell(name: str) -> Column:
        remainder = F.col(name) % cell_width
        return (
            F.col(name) - remainder - F.when(remainder < 0, cell_width).otherwise(0)
        ).alias(f"{name}_from")

    cells = checkpoint(
        predictions.groupBy(floor_to_cell("actual"), floor_to_cell("prediction")).agg(
            F.count("*").alias("points"),
            F.min("actual").alias("lowest"),
            F.max("actual").alias("highest"),
        )
    )
    return cells.select(
        "actual_from",
        "prediction_from",
        "points",
        cells.agg(F.min("lowest")).scalar().alias("diagonal_min"),
        cells.agg(F.max("highest")).scalar().alias("diagonal_max"),
    )


def summarize_residuals_by_bin(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Summarize residuals in equal-frequency prediction bins to reveal systematic bias."""
    # Checkpoint because the sort reads its input twice, first to sample the range boundaries.
    ranked, row_count = with_row_index(
        checkpoint(predictions),
        [F.round("prediction", _PREDICTION_DECIMALS), *STATE_YEAR_KEY],
        "position",
    )
    bin_no = (
        F.call_function("div", F.col("position") * num_bins, F.lit(max(row_count, 1)))
        + 1
    )
    return ranked.groupBy(bin_no.cast("int").alias("bin_no")).agg(
        F.count("*").alias("test_rows"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("residual").alias("mean_residual"),
        F.avg(F.abs("residual")).alias("mae"),
    )


def sample_by_year(
    predictions: DataFrame, rows_per_year: int = 100, seed: int = SEED
) -> DataFrame:
    """Sample up to ``rows_per_year`` rows from each year; ``weight`` is the number of input rows each one represents.

    Rows are selected by a hash of their key, so the sample is independent of storage order. Each task keeps only its
    local top rows per year before the shuffle.
    """
    predictions = checkpoint(predictions)
    sample_window = Window.partitionBy("year").orderBy(
        F.xxhash64(F.lit(seed), *STATE_YEAR_KEY), "state"
    )
    sampled = predictions.withColumn(
        "draw_no", F.row_number().over(sample_window)
    ).filter(F.col("draw_no") <= rows_per_year)
    weights = predictions.groupBy("year").agg(
        (F.count("*") / F.least(F.count("*"), F.lit(rows_per_year))).alias("weight")
    )
    return sampled.join(weights, "year").select(*predictions.columns, "weight")
