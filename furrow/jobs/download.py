"""Download monthly weather data and ingest the responses into tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.columns import EXPORT_HEADERS, STATE_YEAR_KEY, MONTH_KEY, WEATHER_COLUMNS
from furrow.jobs import Report
from furrow.jobs.inputs import read_yields
from furrow.operators import locations, profiling, responses, seasons
from furrow.session import checkpoint
from furrow.settings import GROWING_MONTHS, WEATHER_YEARS, YearRange
from furrow.sources import weather_service
from furrow.sources.csv_files import write_csv
from furrow.sources.folders import Folder
from furrow.sources.stored_table import StoredTable
from furrow.sources.tables import read_path
from furrow.sources.weather_service import FetchSettings


def fetch_weather(
    spark: SparkSession,
    locations_path: str,
    output: str,
    yields_path: str | None = None,
    endpoint: str = FetchSettings.endpoint,
    years: YearRange = WEATHER_YEARS,
    variables: Sequence[str] = FetchSettings.variables,
    requests_per_second: float = FetchSettings.requests_per_second,
    connections: int = FetchSettings.connections,
    requests_per_commit: int = FetchSettings.requests_per_commit,
    replay_path: str | None = None,
    only_failed: bool = False,
) -> Report:
    """Fetch monthly weather for each target location and append the responses to a Parquet table."""
    targets = locations.wanted_locations(
        read_path(spark, locations_path), _read_yield_states(spark, yields_path)
    )
    if only_failed and Folder(spark, output).names():
        targets = targets.join(
            responses.failed_states(targets, spark.read.parquet(output)),
            "state",
            "left_semi",
        )
    transport = weather_service.http_transport
    if replay_path:
        targets = weather_service.with_recorded_responses(
            targets, spark.read.parquet(replay_path)
        )
        transport = weather_service.replay_transport
        requests_per_second = None
    settings = FetchSettings(
        endpoint,
        years,
        tuple(variables),
        requests_per_second=requests_per_second,
        connections=connections,
        requests_per_commit=requests_per_commit,
    )
    payloads = weather_service.fetch_responses(targets, output, transport, settings)
    return {
        "landed": payloads.agg(
            F.count("*").alias("responses"), F.count("error").alias("request_errors")
        )
    }


def ingest_responses(
    spark: SparkSession,
    locations_path: str,
    payloads_path: str,
    output: str,
    yields_path: str | None = None,
    years: YearRange = WEATHER_YEARS,
    months: Sequence[int] = GROWING_MONTHS,
    handoff_headers: bool = False,
) -> Report:
    """Flatten raw responses into monthly and seasonal CSVs, and write CSVs of the failed and skipped states."""
    all_locations = read_path(spark, locations_path)
    payloads = spark.read.parquet(payloads_path)
    states = _read_yield_states(spark, yields_path)
    targets = locations.wanted_locations(all_locations, states)

    monthly_df = checkpoint(
        responses.ingest_months(targets, payloads, years).select(WEATHER_COLUMNS)
    )
    rate_sums = checkpoint(seasons.aggregate_season_rates(monthly_df, months))
    failed_states = checkpoint(responses.failed_states(targets, payloads))
    skipped_states = locations.find_states_without_coordinates(
        all_locations, targets if states is None else states
    )
    headers = EXPORT_HEADERS if handoff_headers else {}
    write_csv(
        monthly_df.withColumnsRenamed(headers),
        f"{output}/monthly.csv",
        sort_by=MONTH_KEY,
    )
    write_csv(
        rate_sums.withColumnsRenamed(headers),
        f"{output}/seasons.csv",
        sort_by=STATE_YEAR_KEY,
    )
    write_csv(failed_states, f"{output}/failed_states.csv", sort_by=["state"])
    write_csv(skipped_states, f"{output}/skipped_states.csv", sort_by=["state"])
    return {
        "months": profiling.table_shape(monthly_df),
        "seasons": profiling.table_shape(rate_sums),
        "failed states": failed_states.orderBy("state"),
        "states without coordinates": skipped_states.orderBy("state"),
    }


def resume_ingest(
    spark: SparkSession,
    locations_path: str,
    payloads_path: str,
    table_path: str,
    yields_path: str | None = None,
    years: YearRange = WEATHER_YEARS,
) -> Report:
    """Incrementally ingest the target states missing from a stored monthly table. Safe to rerun."""
    targets = locations.wanted_locations(
        read_path(spark, locations_path), _read_yield_states(spark, yields_path)
    )
    table = StoredTable(spark, table_path, MONTH_KEY)
    ingest_missing_states(table, targets, spark.read.parquet(payloads_path), years)
    return {
        "states": summarize_ingestion(table, targets)
        .groupBy("outcome")
        .count()
        .orderBy("outcome")
    }


def ingest_missing_states(
    table: StoredTable,
    targets: DataFrame,
    payloads: DataFrame,
    years: YearRange = WEATHER_YEARS,
) -> None:
    """Ingest the target states that have no rows in the table.

    Each run commits atomically, and a state is complete if and only if it has rows. The data and progress metadata
    therefore stay consistent, and no state is duplicated or partially written.
    """
    progress = table.progress()
    if progress.get("years", str(years)) != str(years):
        raise ValueError(
            f"The table at {table.path} holds the years {progress['years']}, not {years}."
        )
    run_no = progress.get("runs", 0) + 1
    if progress:
        ingested_states = table.read().filter(
            (F.col("year") == years.first) & (F.col("month") == 1)
        )
        targets = targets.join(ingested_states, "state", "left_anti")
    monthly_df = responses.ingest_months(targets, payloads, years).withColumn(
        "run_no", F.lit(run_no)
    )
    table.append(monthly_df, {"runs": run_no, "years": str(years)})


def summarize_ingestion(table: StoredTable, targets: DataFrame) -> DataFrame:
    """Return each target state's ingestion outcome (first run, restart or failed) and statistics on its rows."""
    state_stats = (
        table.read()
        .groupBy("state")
        .agg(
            F.min("run_no").alias("run_no"),
            F.max("response_id").alias("response_id"),
            F.count("*").alias("month_rows"),
            F.avg("t2m").alias("mean_t2m"),
        )
    )
    outcome = (
        F.when(F.col("run_no") == 1, "first_run")
        .when(F.col("run_no") > 1, "restart")
        .otherwise("failed")
    )
    states = targets.join(state_stats, "state", "left").fillna(0, "month_rows")
    return states.select(
        "state", outcome.alias("outcome"), "response_id", "month_rows", "mean_t2m"
    )


def _read_yield_states(
    spark: SparkSession, yields_path: str | None
) -> DataFrame | None:
    return (
        checkpoint(read_yields(spark, yields_path).select("state").distinct())
        if yields_path
        else None
    )
