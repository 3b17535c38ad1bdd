"""Train and evaluate models on time-based splits. No model is trained on the year it predicts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY, YIELD_COL
from furrow.functions.statistics import mean_absolute_error
from furrow.models.trained import (
    TrainedModel,
    TrainingSet,
    boosted_trees,
    linear_model,
    random_forest,
)
from furrow.operators.evaluation import error_metric_aggs
from furrow.operators.panel import split_by_time
from furrow.operators.seasons import pivot_months, rain_columns, temp_columns
from furrow.session import checkpoint, run_concurrently
from furrow.settings import GROWING_MONTHS, TEST_YEARS, TRAIN_YEARS, YearRange
from furrow.sources.tables import create_small_dataframe

REGRESSORS = {
    "random_forest": random_forest,
    "boosted_trees": boosted_trees,
    "linear": linear_model,
}
DEPTHS = (3, 6, 9, 12)

# Number of final training years held out for hyperparameter tuning.
VALIDATION_YEARS = 4


def materialize_train_test_split(
    panel: DataFrame, train: YearRange, test: YearRange
) -> tuple[DataFrame, DataFrame]:
    """Split the panel into training and test sets, checkpointing it so that it is computed only once."""
    return split_by_time(
        checkpoint(panel.filter(train.holds() | test.holds())), train, test
    )


def predict(model: TrainedModel, panel: DataFrame) -> DataFrame:
    """Return the ``actual`` and predicted yield for each panel row."""
    return model.score_panel(panel).select(
        *STATE_YEAR_KEY, F.col(YIELD_COL).alias("actual"), "prediction"
    )


def evaluate_on_panel(model: TrainedModel, panel: DataFrame) -> Row:
    """Compute the model's metrics on the panel, plus the baseline MAE of always predicting the mean training yield."""
    baseline = mean_absolute_error(F.col("actual"), F.lit(model.target.mean)).alias(
        "baseline_mae"
    )
    return (
        predict(model, panel)
        .agg(F.count("*").alias("rows"), baseline, *error_metric_aggs())
        .first()
    )


def compare_regressors(
    panel: DataFrame, train: YearRange = TRAIN_YEARS, test: YearRange = TEST_YEARS
) -> DataFrame:
    """Fit each of ``REGRESSORS`` on the same encoded training set and return their test metrics."""
    spark = panel.sparkSession
    train_df, test_df = materialize_train_test_split(panel, train, test)
    training_set = TrainingSet.of(train_df)

    def evaluate_regressor(name: str) -> tuple:
        return (
            name,
            training_set.target.rows,
            *evaluate_on_panel(training_set.fit(REGRESSORS[name]()), test_df),
        )

    names = (
        list(REGRESSORS) if training_set.target.rows and not test_df.isEmpty() else []
    )
    return create_small_dataframe(
        spark,
        run_concurrently(spark, evaluate_regressor, names),
        "model_name string, train_rows long, test_rows long, baseline_mae double, mae double, rmse double, r2 double",
    )


def tune_depth(
    panel: DataFrame,
    model_path: str,
    depths: Sequence[int] = DEPTHS,
    train: YearRange = TRAIN_YEARS,
    test: YearRange = TEST_YEARS,
) -> DataFrame:
    """Tune the forest's max depth on the validation years, then refit on all training years, save and evaluate."""
    spark = panel.sparkSession
    schema = "max_depth int, fit_rows long, validation_rows long, validation_mae double, chosen boolean, test_mae double"
    train_df, test_df = materialize_train_test_split(panel, train, test)
    fit_df, validation_df = _split_by_year(train_df, train.last - VALIDATION_YEARS)
    fit_set, training_set = run_concurrently(spark, TrainingSet.of, [fit_df, train_df])
    if not 0 < fit_set.target.rows < training_set.target.rows or test_df.isEmpty():
        return create_small_dataframe(spark, [], schema)

    def evaluate_depth(depth: int) -> Row:
        return evaluate_on_panel(
            fit_set.fit(random_forest(max_depth=depth)), validation_df
        )

    metrics_by_depth = dict(
        zip(depths, run_concurrently(spark, evaluate_depth, depths))
    )
    best_depth = min(depths, key=lambda depth: (metrics_by_depth[depth].mae, depth))
    model = training_set.fit(random_forest(max_depth=best_depth))
    model.save(model_path)
    test_mae = evaluate_on_panel(model, test_df).mae
    rows = [
        (
            depth,
            fit_set.target.rows,
            metrics.rows,
            metrics.mae,
            depth == best_depth,
            test_mae if depth == best_depth else None,
        )
        for depth, metrics in metrics_by_depth.items()
    ]
    return create_small_dataframe(spark, rows, schema)


def rolling_backtest(
    panel: DataFrame, first_year: int = TRAIN_YEARS.first, test: YearRange = TEST_YEARS
) -> DataFrame:
    """Run an expanding-window backtest, predicting each test year with a forest trained on all prior years."""
    panel = checkpoint(panel.filter(YearRange(first_year, test.last).holds()))

    def backtest_year(year: int) -> DataFrame:
        training_set = TrainingSet.of(panel.filter(F.col("year") < year))
        test_df = panel.filter(F.col("year") == year)
        if training_set.target.rows:
            test_df = training_set.fit(random_forest()).score_panel(test_df)
        else:
            test_df = test_df.withColumn("prediction", F.lit(None).cast("double"))
        return test_df.select(
            *STATE_YEAR_KEY,
            F.col(YIELD_COL).alias("actual"),
            F.lit(training_set.target.rows).cast("long").alias("train_rows"),
            F.lit(training_set.target.mean).cast("double").alias("train_mean"),
            "prediction",
        )

    return reduce(
        DataFrame.union, run_concurrently(panel.sparkSession, backtest_year, list(test))
    )


def in_season_forecasts(
    yields: DataFrame,
    monthly_weather: DataFrame,
    through_months: Sequence[int] = (5, 7, 9),
    months: Sequence[int] = GROWING_MONTHS,
    train: YearRange = TRAIN_YEARS,
    test: YearRange = TEST_YEARS,
) -> DataFrame:
    """Forecast yields for complete test seasons with linear models that use only the weather up to each cutoff month."""
    spark = yields.sparkSession
    train_df, test_df = materialize_train_test_split(
        yields.join(pivot_months(monthly_weather, months).dropna(), STATE_YEAR_KEY),
        train,
        test,
    )

    def get_feature_cols(cutoff_month: int) -> list[str]:
        observed_months = [month for month in months if month <= cutoff_month]
        return ["year", *temp_columns(observed_months), *rain_columns(observed_months)]

    training_set = TrainingSet.of(train_df, get_feature_cols(max(months)))
    if not training_set.target.rows:
        return create_small_dataframe(
            spark,
            [],
            "state string, year int, through_month int, actual double, prediction double",
        )

    def forecast(cutoff_month: int) -> DataFrame:
        predictions = predict(
            training_set.fit(linear_model(), get_feature_cols(cutoff_month)), test_df
        )
        return predictions.select(
            *STATE_YEAR_KEY,
            F.lit(cutoff_month).alias("through_month"),
            "actual",
            "prediction",
        )

    return reduce(DataFrame.union, run_concurrently(spark, forecast, through_months))


def prediction_intervals(
    panel: DataFrame,
    coverage: float = 0.9,
    train: YearRange = TRAIN_YEARS,
    test: YearRange = TEST_YEARS,
) -> DataFrame:
    """Predict test-year yields with prediction intervals at the target ``coverage``.

    The bounds are residual quantiles of a second forest on the final training years, which are held out for
    calibration. Its forecast horizon matches the main model's, so the intervals account for the same amount of drift.
    Falls back to the training residuals if the training years cannot be split this way.
    """
    spark = panel.sparkSession
    train_df, test_df = materialize_train_test_split(panel, train, test)
    fit_df, validation_df = _split_by_year(
        train_df, train.last - (test.last - train.last)
    )

    def fit_forest(df: DataFrame) -> TrainedModel | None:
        training_set = TrainingSet.of(df)
        return training_set.fit(random_forest()) if training_set.target.rows else None

    model, calibration_model = run_concurrently(spark, fit_forest, [train_df, fit_df])
    if model is None:
        schema = "state string, year int, actual double, prediction double, lower_bound double, upper_bound double"
        return create_small_dataframe(spark, [], schema)
    can_split = (
        calibration_model is not None
        and calibration_model.target.rows < model.target.rows
    )
    calibration_df = (
        predict(calibration_model, validation_df)
        if can_split
        else predict(model, train_df)
    )
    quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]
    lower_residual, upper_residual = calibration_df.agg(
        F.percentile_approx(F.col("actual") - F.col("prediction"), quantiles)
    ).first()[0]
    return predict(model, test_df).withColumns(
        {
            "lower_bound": F.col("prediction") + min(lower_residual, 0.0),
            "upper_bound": F.col("prediction") + max(upper_residual, 0.0),
        }
    )


def _split_by_year(df: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    return df.filter(F.col("year") <= year), df.filter(F.col("year") > year)
