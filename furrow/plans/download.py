"""Queries over weather API responses.

``jobs.download`` fetches over HTTP and saves the ingested tables for any year range and season.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.columns import MONTH_KEY, RAIN_COL, TEMP_COL, YIELD_COL
from furrow.functions.periods import to_local_timestamp
from furrow.jobs import download, full_refresh, handoff, updates
from furrow.operators import responses, seasons, weather
from furrow.plans.dataset import Dataset
from furrow.session import checkpoint, run_concurrently, make_scratch_path
from furrow.settings import GROWING_MONTHS
from furrow.sources.csv_files import read_csv, with_line_numbers
from furrow.sources.stored_table import StoredTable
from furrow.sources.tables import table_path
from furrow.sources.weather_service import (
    FetchSettings,
    fetch_responses,
    replay_transport,
    with_recorded_responses,
)


def fetch_point_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and store weather for each target location, replaying recorded responses instead of calling the API."""
    dataset = Dataset(spark, data_dir)
    locations_df = with_recorded_responses(
        dataset.wanted_locations(), dataset.table("weather_payloads")
    )
    fetch_settings = FetchSettings(requests_per_second=None, requests_per_commit=None)
    fetched_df = fetch_responses(
        locations_df,
        make_scratch_path(spark, "responses"),
        replay_transport,
        fetch_settings,
    )
    return fetched_df.select("state", "lat", "lon", "body", "error")


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full monthly series for each target state whose latest response is usable."""
    return Dataset(spark, data_dir).downloaded_months()


def ingest_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target states whose download failed, with the failure reason."""
    dataset = Dataset(spark, data_dir)
    return responses.failed_states(
        dataset.wanted_locations(), dataset.table("weather_payloads")
    )


def season_agg_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw downloaded months by season, ignoring nulls independently for each measure."""
    dataset = Dataset(spark, data_dir)
    df = responses.ingest_months(
        dataset.wanted_locations(),
        dataset.table("weather_payloads"),
        months=GROWING_MONTHS,
    )
    return seasons.aggregate_season_rates(df)


def reconcile_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the download with the archive by state, for review before any data is overwritten."""
    dataset = Dataset(spark, data_dir)
    return weather.reconcile_weather(
        dataset.downloaded_months(), dataset.monthly_series()
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years to refetch per target state to backfill months missing from both archive and download."""
    dataset = Dataset(spark, data_dir)
    locations_df = checkpoint(dataset.wanted_locations())
    download_df = weather.filter_measured_rows(
        responses.ingest_months(locations_df, dataset.table("weather_payloads"))
    )
    existing_keys_df = (
        dataset.measured_weather()
        .select(MONTH_KEY)
        .union(download_df.select(MONTH_KEY))
    )
    return weather.find_years_to_refetch(locations_df, existing_keys_df)


def upsert_weather_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly series, upsert the download and return the table. Missing values never overwrite data."""
    dataset = Dataset(spark, data_dir)
    table = StoredTable(spark, make_scratch_path(spark, "monthly-series"), MONTH_KEY)
    updates.initialize_from_archive(table, dataset.table("weather_monthly"))
    updates.upsert_download(table, dataset.downloaded_months())
    return table.read()


def resume_weather_ingest(
    spark: SparkSession, data_dir: str, stopped_at: datetime = datetime(2026, 11, 5)
) -> DataFrame:
    """Simulate resuming an ingestion interrupted at ``stopped_at``, and report which run completed each state."""
    dataset = Dataset(spark, data_dir)
    locations_df = checkpoint(dataset.wanted_locations())
    payloads_df = dataset.table("weather_payloads")
    table = StoredTable(spark, make_scratch_path(spark, "ingested-months"), MONTH_KEY)
    download.ingest_missing_states(
        table,
        locations_df,
        payloads_df.filter(F.col("fetched_at") < to_local_timestamp(stopped_at)),
    )
    download.ingest_missing_states(table, locations_df, payloads_df)
    return download.summarize_ingestion(table, locations_df)


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw yields and responses to the scored panel, and summarize each stage's output."""
    paths = (
        table_path(data_dir, name)
        for name in ("yield_raw", "locations", "weather_payloads", "forest_nodes")
    )
    return full_refresh.refresh_all(
        spark, *paths, output=make_scratch_path(spark, "full-refresh")
    )["stages"]


def export_handoff_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five CSV tables used by downstream scripts, then read them back and return all records."""
    paths = (
        table_path(data_dir, name)
        for name in ("yield_raw", "locations", "weather_payloads")
    )
    output_dir = make_scratch_path(spark, "handoff")

    def read_exported_table(name: str) -> DataFrame:
        records_df = with_line_numbers(
            read_csv(spark, f"{output_dir}/{name}.csv", keep_split=True)
        )
        header = records_df.drop("line_no").columns

        def resolve_column(data_type: str, *aliases: str) -> Column:
            return next(
                (F.col(alias) for alias in aliases if alias in header), F.lit(None)
            ).cast(data_type)

        return records_df.select(
            F.lit(name).alias("table_name"),
            F.col("line_no").alias("record_no"),
            F.lit(",".join(header)).alias("header_line"),
            resolve_column("string", "State").alias("state"),
            resolve_column("int", "Year").alias("year"),
            resolve_column("int", "Month").alias("month"),
            resolve_column("double", YIELD_COL).alias(YIELD_COL),
            resolve_column("double", "T2M", TEMP_COL).alias("temperature"),
            resolve_column("double", "PRECTOTCORR", RAIN_COL).alias("rain"),
        )

    table_names = list(handoff.export_handoff_files(spark, *paths, output_dir))
    return reduce(
        DataFrame.union, run_concurrently(spark, read_exported_table, table_names)
    )
