"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from furrow.jobs.live import start_stream
from furrow.session import make_scratch_path


def stream_clean_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the cleaned yields from export rows that may arrive out of order."""
    return _run_stream_to_completion(spark, "yields", data_dir)


def stream_season_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update season-to-date temperature and rainfall as monthly rows arrive."""
    return _run_stream_to_completion(spark, "seasons", data_dir)


def stream_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the panel from yield and weather records that arrive months apart."""
    return _run_stream_to_completion(spark, "panel", data_dir)


def stream_ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update seasonal weather from each state's latest usable response."""
    return _run_stream_to_completion(spark, "downloaded-seasons", data_dir)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses and failures per hour for a running download."""
    return _run_stream_to_completion(spark, "fetch-health", data_dir)


def stream_score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each what-if request once, as it arrives."""
    return _run_stream_to_completion(spark, "answers", data_dir)


def _run_stream_to_completion(
    spark: SparkSession, stream: str, data_dir: str
) -> DataFrame:
    return start_stream(
        spark, stream, data_dir, make_scratch_path(spark, stream)
    ).result()
