"""Queries that build model features and measure how well they explain yield."""

from pyspark.sql import DataFrame, SparkSession

from furrow.columns import STATE_YEAR_KEY
from furrow.models.fixed_effects import fit_weather_response
from furrow.operators import correlations, features, panel, profiling
from furrow.plans.dataset import Dataset


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each panel row to a split by year and add the split's display label."""
    return panel.label_split(Dataset(spark, data_dir).panel())


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the panel as sparse vectors of one-hot encoded training states and the three numeric features."""
    return features.encode_sparse_features(Dataset(spark, data_dir).panel())


def lagged_yield_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build yield lag features for each panel row from prior years only, including years without weather data."""
    dataset = Dataset(spark, data_dir)
    return features.with_yield_lag_features(dataset.yields()).join(
        dataset.seasons(), STATE_YEAR_KEY, "left_semi"
    )


def monthly_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each yield with temperature and rainfall per growing month and the preceding winter's rainfall."""
    dataset = Dataset(spark, data_dir)
    return features.build_monthly_feature_matrix(
        dataset.yields(), dataset.measured_weather()
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure yield and weather drift between the training and test years."""
    return profiling.drift(Dataset(spark, data_dir).panel())


def weather_yield_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each state's detrended yield with seasonal temperature and rainfall."""
    return correlations.compute_detrended_correlations(
        Dataset(spark, data_dir).screened_panel()
    )


def season_window_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate yield with weather over every window of consecutive months to validate the April-September season."""
    dataset = Dataset(spark, data_dir)
    return correlations.compute_season_window_correlations(
        dataset.yields(), dataset.measured_weather()
    )


def weather_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of year, temperature and rainfall on yield in bushels, with state fixed effects."""
    return fit_weather_response(Dataset(spark, data_dir).screened_panel())
