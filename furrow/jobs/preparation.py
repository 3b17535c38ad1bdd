"""Data preparation jobs that build panel datasets from the raw yield export and monthly weather data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.columns import EXPORT_HEADERS, STATE_YEAR_KEY, MONTH_KEY, RAIN_COL
from furrow.jobs import Report
from furrow.jobs.inputs import (
    read_deliveries,
    read_export,
    read_modeling_panel,
    read_panel,
    read_yields,
)
from furrow.operators import deliveries, panel, profiling, seasons, weather, yields
from furrow.session import checkpoint
from furrow.settings import GROWING_MONTHS, TEST_YEARS, TRAIN_YEARS, YearRange
from furrow.sources.csv_files import write_csv
from furrow.sources.tables import read_path, write_parquet


def clean_export(
    spark: SparkSession,
    export_path: str,
    output: str,
    quarantine: str | None = None,
    strict: bool = False,
    handoff_headers: bool = False,
) -> Report:
    """Clean the yield export and write a sorted CSV, optionally quarantining rejected rows with their reasons."""
    export_df = read_export(spark, export_path)
    cleaned_df = checkpoint(yields.clean_yields(export_df, strict))
    _write_sorted_csv(cleaned_df, output, handoff_headers)
    report = _build_preview_report(
        "yields", cleaned_df, STATE_YEAR_KEY, preview_rows=10
    )
    if quarantine:
        rejected_df = write_parquet(yields.get_rejected_rows(export_df), quarantine)
        report["quarantined rows"] = (
            rejected_df.groupBy("reason").count().orderBy("reason")
        )
    return report


def clean_archive(spark: SparkSession, weather_path: str, output: str) -> Report:
    """Cast the monthly weather columns, drop incomplete rows, add rainfall in millimeters and write Parquet."""
    cleaned_df = weather.with_monthly_rain(
        weather.get_complete_rows(read_path(spark, weather_path))
    )
    return _build_preview_report("months", write_parquet(cleaned_df, output), MONTH_KEY)


def scan_deliveries(spark: SparkSession, files_path: str, output: str) -> Report:
    """Load delivered CSV files into ``output/records`` and write the accepted and rejected file lists alongside."""
    files_df = read_deliveries(spark, files_path)
    checked_df = checkpoint(deliveries.check_headers(files_df))
    records_df = write_parquet(deliveries.scan_records(files_df), f"{output}/records")
    write_parquet(checked_df.filter("accepted"), f"{output}/accepted")
    rejected_df = write_parquet(
        checked_df.filter(~F.col("accepted")).drop("accepted"), f"{output}/rejected"
    )
    return {
        "records": records_df.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("file_id").alias("file_count"),
        ),
        "rejected files": rejected_df.orderBy("file_name"),
    }


def save_panel(
    spark: SparkSession,
    yields_path: str,
    weather_path: str,
    output: str,
    months: Sequence[int] = GROWING_MONTHS,
    handoff_headers: bool = False,
) -> Report:
    """Build the modeling panel, with rainfall in millimeters, and write it as a sorted CSV."""
    monthly_df = weather.get_complete_rows(read_path(spark, weather_path))
    panel_df = checkpoint(
        panel.join_panel(
            read_yields(spark, yields_path), seasons.season_totals(monthly_df, months)
        )
    )
    _write_sorted_csv(panel_df, output, handoff_headers)
    return {
        "panel": profiling.table_shape(
            panel_df,
            F.min(RAIN_COL).alias("min_rain"),
            F.max(RAIN_COL).alias("max_rain"),
        )
    }


def save_rate_sum_panel(
    spark: SparkSession,
    yields_path: str,
    weather_path: str,
    output: str,
    months: Sequence[int] = GROWING_MONTHS,
    handoff_headers: bool = False,
) -> Report:
    """Write ``output/seasons.csv`` and ``output/panel.csv`` with rain as a sum of daily rates, and report each step."""
    monthly_df = weather.get_complete_rows(read_path(spark, weather_path))
    yields_df = checkpoint(read_yields(spark, yields_path))
    rate_sums_df = checkpoint(seasons.aggregate_season_rates(monthly_df, months))
    panel_df = checkpoint(panel.join_panel(yields_df, rate_sums_df))
    _write_sorted_csv(rate_sums_df, f"{output}/seasons.csv", handoff_headers)
    _write_sorted_csv(panel_df, f"{output}/panel.csv", handoff_headers)
    return {
        **_build_preview_report("yields", yields_df, STATE_YEAR_KEY),
        **_build_preview_report("months", monthly_df, MONTH_KEY),
        **_build_preview_report("seasons", rate_sums_df, STATE_YEAR_KEY),
        **_build_preview_report("panel", panel_df, STATE_YEAR_KEY, preview_rows=10),
    }


def profile_panel(spark: SparkSession, panel_path: str) -> Report:
    """Profile a saved panel: shape, states, years, summary statistics and missing values."""
    return {"profile": profiling.profile(read_panel(spark, panel_path))}


def describe_state(
    spark: SparkSession, panel_path: str, state: str, test_years: YearRange = TEST_YEARS
) -> Report:
    """Report the summary and yield time series for one state."""
    panel_df = read_modeling_panel(spark, panel_path)
    return {
        "snapshot": profiling.state_snapshot(panel_df, test_years, state),
        "trend": profiling.yield_series(panel_df, state).orderBy("year"),
    }


def save_split(
    spark: SparkSession,
    panel_path: str,
    output: str,
    train_years: YearRange = TRAIN_YEARS,
    test_years: YearRange = TEST_YEARS,
) -> Report:
    """Split a panel by year and write the splits to ``output/train`` and ``output/test``."""
    splits = zip(
        ("train", "test"),
        panel.split_by_time(
            read_modeling_panel(spark, panel_path), train_years, test_years
        ),
    )
    return {
        name: profiling.table_shape(write_parquet(df, f"{output}/{name}"))
        for name, df in splits
    }


def _write_sorted_csv(df: DataFrame, path: str, handoff_headers: bool) -> None:
    write_csv(
        df.withColumnsRenamed(EXPORT_HEADERS if handoff_headers else {}),
        path,
        sort_by=STATE_YEAR_KEY,
    )


def _build_preview_report(
    title: str, df: DataFrame, sort_cols: Sequence[str], preview_rows: int = 5
) -> Report:
    return {
        title: profiling.table_shape(df),
        f"first {title}": profiling.first_rows(df, sort_cols, preview_rows),
    }
