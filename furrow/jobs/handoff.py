"""Export the yield, weather and panel tables as CSV files for downstream scripts and dashboards."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from furrow.columns import EXPORT_HEADERS, MONTH_KEY, WEATHER_COLUMNS
from furrow.jobs import Report
from furrow.jobs.inputs import read_yields
from furrow.operators import locations, panel, profiling, responses, seasons
from furrow.session import checkpoint, run_concurrently
from furrow.settings import GROWING_MONTHS, WEATHER_YEARS, YearRange
from furrow.sources.csv_files import write_csv, write_single_csv
from furrow.sources.tables import read_path


def export_handoff_files(
    spark: SparkSession,
    yields_path: str,
    locations_path: str,
    payloads_path: str,
    output: str,
    years: YearRange = WEATHER_YEARS,
    months: Sequence[int] = GROWING_MONTHS,
    single_files: bool = False,
) -> Report:
    """Export yields, monthly and seasonal weather, and both panels as sorted CSVs with headers like Year and State."""
    yields_df = checkpoint(read_yields(spark, yields_path))
    targets = locations.wanted_locations(read_path(spark, locations_path), yields_df)
    ingested_df = responses.ingest_months(
        targets, spark.read.parquet(payloads_path), years
    )
    monthly_df = checkpoint(ingested_df.select(WEATHER_COLUMNS))
    tables = {
        "clean_yield": yields_df,
        "ingest_weather": monthly_df,
        "season_agg_raw": seasons.aggregate_season_rates(monthly_df, months),
        "panel_rate_sum": panel.join_panel(
            yields_df, seasons.aggregate_season_rates(monthly_df.dropna(), months)
        ),
        "build_panel": panel.join_panel(
            yields_df, seasons.season_totals(monthly_df.dropna(), months)
        ),
    }
    write = write_single_csv if single_files else write_csv

    def export_table(name: str) -> None:
        sort_columns = [
            EXPORT_HEADERS[key] for key in MONTH_KEY if key in tables[name].columns
        ]
        write(
            tables[name].withColumnsRenamed(EXPORT_HEADERS),
            f"{output}/{name}.csv",
            sort_columns,
        )

    run_concurrently(spark, export_table, list(tables))
    return {name: profiling.table_shape(df) for name, df in tables.items()}
