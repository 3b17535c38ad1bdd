"""Batch queries for what-if scenarios."""

from pyspark.sql import DataFrame, SparkSession

from furrow.models import scoring
from furrow.operators.scenarios import (
    ScenarioDefaults,
    attach_observations,
    find_closest_seasons,
)
from furrow.plans.dataset import Dataset


def scenario_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each request's missing inputs from its state's history and flag requests outside the panel's range."""
    dataset = Dataset(spark, data_dir)
    return ScenarioDefaults.from_panel(dataset.panel()).fill(dataset.requests())


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each request's missing inputs and predict its yield with the saved forest."""
    dataset = Dataset(spark, data_dir)
    return scoring.score_requests(
        dataset.forest(),
        dataset.requests(),
        ScenarioDefaults.from_panel(dataset.panel()),
    )


def lookup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the observed weather and actual yield for each requested state and year."""
    dataset = Dataset(spark, data_dir)
    return attach_observations(dataset.requests(), dataset.panel())


def analog_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar historical season in each request's state, with its actual yield."""
    dataset = Dataset(spark, data_dir)
    return find_closest_seasons(
        dataset.requests(), dataset.yields(), dataset.complete_weather()
    )


def what_if_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each state's yield over a grid of warmer, cooler, wetter and drier seasons."""
    dataset = Dataset(spark, data_dir)
    return scoring.what_if_grid(dataset.forest(), dataset.panel())
