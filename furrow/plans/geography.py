"""Geospatial queries over state locations."""

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import climate, locations, neighbors, seasons
from furrow.plans.dataset import Dataset
from furrow.sources.tables import read_table


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which yield states have coordinates, which lack them, and which locations have no yields."""
    dataset = Dataset(spark, data_dir)
    return locations.compute_location_coverage(
        dataset.table("locations"), dataset.yields()
    )


def keys_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yield states included in the weather download, with their coordinates."""
    return Dataset(spark, data_dir).wanted_locations()


def keys_uncovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yield states excluded from the weather download because they have no coordinates."""
    dataset = Dataset(spark, data_dir)
    return locations.find_states_without_coordinates(
        dataset.table("locations"), dataset.yield_states()
    )


def match_unknown_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match yield states without coordinates to known locations to catch likely misspellings."""
    dataset = Dataset(spark, data_dir)
    return locations.suggest_locations(
        dataset.table("locations"), dataset.yield_states()
    )


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's three nearest neighbors for imputing missing weather."""
    return neighbors.find_nearest_neighbors(read_table(spark, data_dir, "locations"))


def neighbor_weather_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute seasonal weather from neighboring locations for yields without a complete season."""
    dataset = Dataset(spark, data_dir)
    return neighbors.impute_seasons_from_neighbors(
        dataset.yields(), dataset.complete_seasons(), dataset.table("locations")
    )


def drought_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighboring states that were dry in the same season into drought regions."""
    anomalies_df = seasons.compute_season_anomalies(
        Dataset(spark, data_dir).complete_seasons()
    )
    return climate.find_drought_regions(
        anomalies_df, nearest_locations(spark, data_dir)
    )
