"""Queries that train new models. Each returns an empty DataFrame if there is no training data."""

from pyspark.sql import DataFrame, SparkSession

from furrow.jobs.modeling import train_and_verify
from furrow.models import experiments, inspection
from furrow.models.trained import TrainingSet, random_forest
from furrow.plans.dataset import Dataset
from furrow.session import checkpoint, make_scratch_path
from furrow.settings import TRAIN_YEARS
from furrow.sources.tables import create_small_dataframe


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the training years, save and reload it, and predict the test years."""
    return train_and_verify(
        Dataset(spark, data_dir).panel(), make_scratch_path(spark, "forest")
    )


def retrained_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new random forest and return its most important features."""
    training_set = TrainingSet.of(
        checkpoint(Dataset(spark, data_dir).panel().filter(TRAIN_YEARS.holds()))
    )
    if not training_set.target.rows:
        return create_small_dataframe(spark, [], inspection.RANKING_SCHEMA)
    return inspection.top_features(training_set.fit(random_forest()))


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation error for four tree depths and the test error of the best forest after refitting."""
    return experiments.tune_depth(
        Dataset(spark, data_dir).panel(), make_scratch_path(spark, "tuned-forest")
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test year with a forest trained only on prior years, simulating annual retraining."""
    return experiments.rolling_backtest(Dataset(spark, data_dir).panel())


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a random forest, boosted trees and a linear model on the same holdout set of complete seasons."""
    return experiments.compare_regressors(Dataset(spark, data_dir).screened_panel())


def in_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast test-year yields from the weather data available at the end of May, July and September."""
    dataset = Dataset(spark, data_dir)
    return experiments.in_season_forecasts(dataset.yields(), dataset.measured_weather())


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test-year predictions with nominal 90% prediction intervals."""
    return experiments.prediction_intervals(Dataset(spark, data_dir).panel())
