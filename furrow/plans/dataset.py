"""Access to the input tables in a data directory and the derived tables shared by many queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from furrow.columns import WEATHER_COLUMNS
from furrow.models.saved_forest import SavedForest, load_forest
from furrow.operators import (
    locations,
    panel,
    responses,
    scenarios,
    seasons,
    weather,
    yields,
)
from furrow.sources.tables import read_table


@dataclass(frozen=True)
class Dataset:
    """Builds lazy query plans over a data directory. Nothing is computed until an action runs."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    def yields(self) -> DataFrame:
        """Return cleaned yields, deduplicated by state and year."""
        return yields.clean_yields(self.table("yield_raw"))

    def yield_states(self) -> DataFrame:
        """Return the distinct states that have a valid yield."""
        return (
            yields.get_valid_yields(self.table("yield_raw")).select("state").distinct()
        )

    def complete_weather(self) -> DataFrame:
        """Return the typed weather archive rows with no missing values."""
        return weather.get_complete_rows(self.table("weather_monthly"))

    def measured_weather(self) -> DataFrame:
        """Return the complete archive rows with a valid calendar month and no fill values."""
        return weather.filter_measured_rows(self.complete_weather())

    def monthly_series(self) -> DataFrame:
        """Return one measured weather row per state and month."""
        return weather.monthly_series(self.measured_weather())

    def seasons(self) -> DataFrame:
        """Aggregate all complete weather rows by season, with rainfall in millimeters."""
        return seasons.season_totals(self.complete_weather())

    def complete_seasons(self) -> DataFrame:
        """Return weather aggregates for seasons with measurements in every month."""
        return seasons.complete_seasons(self.measured_weather())

    def panel(self) -> DataFrame:
        """Build the modeling panel by joining yields with seasonal weather."""
        return panel.join_panel(self.yields(), self.seasons())

    def screened_panel(self) -> DataFrame:
        """Build the panel from complete seasons only."""
        return panel.join_panel(self.yields(), self.complete_seasons())

    def wanted_locations(self) -> DataFrame:
        """Return the download targets: the locations of states that have yields."""
        return locations.wanted_locations(self.table("locations"), self.yield_states())

    def downloaded_months(self) -> DataFrame:
        """Return the monthly weather rows from the latest download."""
        return responses.ingest_months(
            self.wanted_locations(), self.table("weather_payloads")
        ).select(WEATHER_COLUMNS)

    def requests(self) -> DataFrame:
        """Return normalized, deduplicated what-if requests."""
        return scenarios.deduplicate_requests(self.table("scenarios"))

    def forest(self) -> SavedForest:
        """The saved forest."""
        return load_forest(self.table("forest_nodes"))
