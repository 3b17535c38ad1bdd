"""Run the streaming jobs on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from furrow.jobs import Report
from furrow.models.saved_forest import load_forest
from furrow.operators import panel, seasons, weather, yields
from furrow.settings import GROWING_MONTHS
from furrow.sources.tables import read_table, table_path
from furrow.streaming import jobs
from furrow.streaming.feeds import LiveTable, read_feed

STREAMS = (
    "yields",
    "seasons",
    "panel",
    "downloaded-seasons",
    "fetch-health",
    "answers",
)


def start_stream(
    spark: SparkSession,
    stream: str,
    data_dir: str,
    path: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    months: Sequence[int] = GROWING_MONTHS,
    keep_versions: int | None = None,
) -> LiveTable:
    """Start one of ``STREAMS``, or resume its previous run at ``path``. Resuming requires the same season months."""

    def source(table: str) -> DataFrame:
        return read_feed(spark, table_path(data_dir, table), table, files_per_batch)

    options = {"every": every, "keep_versions": keep_versions}
    match stream:
        case "yields":
            return jobs.maintain_yields(source("yield_raw"), path, **options)
        case "seasons":
            return jobs.maintain_seasons(
                source("weather_monthly"), path, months=months, **options
            )
        case "panel":
            return jobs.maintain_panel(
                source("yield_raw"),
                source("weather_monthly"),
                path,
                months=months,
                **options,
            )
        case "downloaded-seasons":
            return jobs.maintain_downloaded_seasons(
                source("weather_payloads"), path, months=months, **options
            )
        case "fetch-health":
            return jobs.maintain_fetch_health(
                source("weather_payloads"), path, **options
            )
        case "answers":
            forest = load_forest(read_table(spark, data_dir, "forest_nodes"))
            static_panel = panel.join_panel(
                yields.clean_yields(read_table(spark, data_dir, "yield_raw")),
                seasons.season_totals(
                    weather.get_complete_rows(
                        read_table(spark, data_dir, "weather_monthly")
                    ),
                    months,
                ),
            )
            return jobs.maintain_answers(
                source("scenarios"), forest, static_panel, path, **options
            )
    raise ValueError(f"There is no stream {stream!r}; choose from {STREAMS}.")


def follow_stream(
    spark: SparkSession,
    stream: str,
    data_dir: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    months: Sequence[int] = GROWING_MONTHS,
    keep_versions: int | None = None,
) -> Report:
    """Incrementally update a stored table as new files arrive in a data directory."""
    live_table = start_stream(
        spark, stream, data_dir, output, every, files_per_batch, months, keep_versions
    )
    live_table.wait()
    return {
        stream: (
            live_table.table.read().groupBy().count()
            if live_table.table.exists()
            else "No rows have arrived yet."
        )
    }
