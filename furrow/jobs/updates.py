"""Merge new data into stored tables. An interrupted merge leaves the previous table readable and is safe to retry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY, MONTH_KEY, WEATHER_COLUMNS
from furrow.jobs import Report
from furrow.jobs.inputs import read_deliveries, read_yields
from furrow.operators import deliveries, panel, profiling, weather
from furrow.session import checkpoint
from furrow.settings import GROWING_MONTHS
from furrow.sources.load_ledger import prepare_incremental_load
from furrow.sources.stored_table import StoredTable
from furrow.sources.tables import read_path

# Above this many affected years, an IN filter no longer helps, so the full table is scanned.
_MAX_LISTED_YEARS = 1_000


def merge_yield_files(
    spark: SparkSession, yields_path: str, files_path: str, table_path: str
) -> Report:
    """Merge delivered revision files into the yields table, initializing it from ``yields_path`` on the first run."""
    table = StoredTable(spark, table_path, STATE_YEAR_KEY)
    if not table.exists():
        table.replace(deliveries.init_revised_yields(read_yields(spark, yields_path)))
    rejected_table = upsert_deliveries(table, read_deliveries(spark, files_path))
    revised_count = F.count("source_file_id").alias("revised_rows")
    return {
        "yields": profiling.table_shape(table.read(), revised_count),
        "rejected files": rejected_table.read(),
    }


def upsert_deliveries(table: StoredTable, files_df: DataFrame) -> StoredTable:
    """Upsert yields from the latest file for each state and year, and return the table of rejected files."""
    rejected_table = StoredTable(
        table.spark, f"{table.path}/rejected_files", ["file_id"]
    )
    rejected_table.upsert(deliveries.get_rejected_files(files_df))
    table.upsert(
        deliveries.get_newer_revisions(
            table.read(), deliveries.extract_delivered_yields(files_df)
        )
    )
    return rejected_table


def merge_weather_download(
    spark: SparkSession, weather_path: str, download_path: str, table_path: str
) -> Report:
    """Merge ingested months into the monthly weather table, initializing it from the archive on the first run."""
    table = StoredTable(spark, table_path, MONTH_KEY)
    if not table.exists():
        initialize_from_archive(table, read_path(spark, weather_path))
    upsert_download(table, weather.parse_weather(read_path(spark, download_path)))
    return {"months": table.read().groupBy("origin").count().orderBy("origin")}


def initialize_from_archive(table: StoredTable, archive_df: DataFrame) -> None:
    """Initialize the monthly weather table from the raw archive."""
    monthly_df = weather.monthly_series(
        weather.filter_measured_rows(weather.get_complete_rows(archive_df))
    )
    table.replace(monthly_df.select(*WEATHER_COLUMNS, F.lit("archive").alias("origin")))


def upsert_download(table: StoredTable, download_df: DataFrame) -> None:
    """Upsert the downloaded months that have valid measurements. Expects one row per month.

    A download covers nearly every stored month, so the table is fully rewritten, which avoids merge-on-read.
    """
    table.replace(
        weather.merge_download(table.read(), download_df.dropna(subset=MONTH_KEY))
    )


def refresh_panel(
    spark: SparkSession,
    export_path: str,
    weather_path: str,
    table_path: str,
    months: Sequence[int] = GROWING_MONTHS,
) -> Report:
    """Incrementally update a stored panel with the rows loaded since its last refresh."""
    table = StoredTable(spark, table_path, STATE_YEAR_KEY)
    ingest_new_loads(
        table, spark.read.parquet(export_path), spark.read.parquet(weather_path), months
    )
    return {
        "rows": read_refreshed_panel(table)
        .groupBy("refresh_status")
        .count()
        .orderBy("refresh_status")
    }


def ingest_new_loads(
    table: StoredTable,
    export_df: DataFrame,
    archive_df: DataFrame,
    months: Sequence[int] = GROWING_MONTHS,
) -> None:
    """Ingest unprocessed rows from two file scans, including late-arriving rows with older timestamps.

    The table stores additive sums and counts, so previously ingested rows are not reparsed and only the affected
    year partitions are read. The load ledgers are committed together with the data, so an interrupted or repeated
    refresh never double-counts rows. If a previously ingested file has been modified or deleted, the panel is fully
    rebuilt from the current inputs.
    """
    progress = table.progress()
    if progress.get("months", list(months)) != list(months):
        raise ValueError(
            f"The panel at {table.path} covers the months {progress['months']}, not {list(months)}."
        )
    scans = (export_df, archive_df)
    ledger_dir = f"{table.path}/ledgers"
    ledgers = progress.get("ledgers")
    loads = [
        prepare_incremental_load(scan, ledger, ledger_dir)
        for scan, ledger in zip(scans, ledgers or ())
    ]
    needs_full_refresh = not loads or any(load.is_rewritten for load in loads)
    if needs_full_refresh:
        loads = [prepare_incremental_load(scan, None, ledger_dir) for scan in scans]

    refresh_no = progress.get("refresh_no", 0) + 1
    new_progress = {
        "ledgers": [load.ledger for load in loads],
        "months": list(months),
        "refresh_no": refresh_no,
    }
    partial_df = panel.build_partial_panel(*(load.rows for load in loads), months)
    if needs_full_refresh:
        metadata_cols = {"was_complete": F.lit(False), "refresh_no": F.lit(refresh_no)}
        table.replace(
            partial_df.withColumns(metadata_cols), new_progress, partition_by=["year"]
        )
        return
    partial_df, stored_df = checkpoint(partial_df), table.read()
    affected_years = [
        row.year
        for row in partial_df.select("year").distinct().take(_MAX_LISTED_YEARS + 1)
    ]
    if len(affected_years) <= _MAX_LISTED_YEARS:
        stored_df = stored_df.filter(F.col("year").isin(affected_years))
    table.upsert(
        panel.add_to_partial_panel(stored_df, partial_df).withColumn(
            "refresh_no", F.lit(refresh_no)
        ),
        new_progress,
    )


def read_refreshed_panel(table: StoredTable) -> DataFrame:
    """Read the stored panel with each row's ``refresh_status`` from the latest refresh."""
    status = (
        F.when(F.col("refresh_no") < table.progress()["refresh_no"], "kept")
        .when(F.col("was_complete"), "refreshed")
        .otherwise("inserted")
    )
    return panel.finish_panel(table.read(), status.alias("refresh_status"))
