"""Queries that build and summarize the panel of yields and seasonal weather.

``jobs.preparation`` saves, profiles and splits panels for any season, with configurable input and output paths.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY
from furrow.functions.periods import to_local_timestamp
from furrow.jobs import inputs, preparation, updates
from furrow.operators import panel, profiling, seasons
from furrow.plans.dataset import Dataset
from furrow.session import make_scratch_path
from furrow.sources.stored_table import StoredTable
from furrow.sources.tables import table_path


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modeling panel: yield, mean seasonal temperature and seasonal rainfall (mm) per state and year."""
    return Dataset(spark, data_dir).panel()


def saved_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the modeling panel as sorted CSV with a header and read it back as downstream tools would receive it."""
    output_dir = make_scratch_path(spark, "panel")
    preparation.save_panel(
        spark,
        table_path(data_dir, "yield_raw"),
        table_path(data_dir, "weather_monthly"),
        output_dir,
    )
    return inputs.read_panel(spark, output_dir)


def panel_rate_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel with rainfall as the sum of monthly rates, not weighted by days per month."""
    dataset = Dataset(spark, data_dir)
    return panel.join_panel(
        dataset.yields(), seasons.aggregate_season_rates(dataset.complete_weather())
    )


def screened_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel from complete seasons only, so fill values and duplicate months cannot distort it."""
    return Dataset(spark, data_dir).screened_panel()


def panel_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched yield and season keys dropped by the panel join, with the reason."""
    dataset = Dataset(spark, data_dir)
    return panel.find_unmatched_keys(dataset.yields(), dataset.seasons())


def incremental_panel_refresh(
    spark: SparkSession, data_dir: str, last_built: datetime = datetime(2025, 9, 1)
) -> DataFrame:
    """Store a panel built from rows loaded before ``last_built``, then refresh it incrementally with newer rows."""
    dataset = Dataset(spark, data_dir)
    raw_yields_df = dataset.table("yield_raw")
    archive_df = dataset.table("weather_monthly")
    is_initial_load = F.col("loaded_at") < to_local_timestamp(last_built)
    table = StoredTable(spark, make_scratch_path(spark, "panel"), STATE_YEAR_KEY)
    updates.ingest_new_loads(
        table, raw_yields_df.filter(is_initial_load), archive_df.filter(is_initial_load)
    )
    updates.ingest_new_loads(table, raw_yields_df, archive_df)
    return updates.read_refreshed_panel(table)


def panel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's summary counts and the value ranges that bound what-if inputs."""
    return profiling.panel_overview(build_panel(spark, data_dir))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rate-sum panel: its shape, plus summary statistics and missing values per column."""
    return profiling.profile(panel_rate_sum(spark, data_dir))


def state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all states, numbered alphabetically, with their yield summary, mean weather and test years."""
    return profiling.state_snapshot(build_panel(spark, data_dir))


def yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's yield time series, ordered by year."""
    return profiling.yield_series(build_panel(spark, data_dir))


def yearly_yield_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize yields by year across states, with the top state and the like-for-like year-over-year change."""
    return profiling.yearly_summary(build_panel(spark, data_dir))
