"""Streaming jobs. Each stores its table and checkpoint under ``path`` and resumes when restarted with the same path.

If ``keep_versions`` is set, a job deletes the superseded directories that it wrote; see ``StoredTable``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from furrow.columns import STATE_YEAR_KEY
from furrow.models.base import YieldModel
from furrow.models.scoring import score_requests
from furrow.operators import panel, responses, seasons, weather, yields
from furrow.operators.rows import keep_last, deduplicate_within_batches
from furrow.operators.scenarios import ScenarioDefaults, normalize_requests
from furrow.session import checkpoint
from furrow.settings import GROWING_MONTHS, WEATHER_YEARS, YearRange
from furrow.sources.stored_table import StoredTable
from furrow.streaming.feeds import LiveTable, start, upsert_into


def maintain_yields(
    export: DataFrame,
    path: str,
    every: str | None = None,
    keep_versions: int | None = None,
) -> LiveTable:
    """Maintain the first valid yield per state and year. A late row with a lower ``line_no`` replaces the stored one."""
    table = StoredTable(
        export.sparkSession, path, STATE_YEAR_KEY, keep_versions=keep_versions
    )
    return upsert_into(table, yields.get_first_valid_yields(export), every)


def maintain_seasons(
    weather_df: DataFrame,
    path: str,
    months: Sequence[int] = GROWING_MONTHS,
    every: str | None = None,
    keep_versions: int | None = None,
) -> LiveTable:
    """Maintain season-to-date temperature and rainfall aggregates."""
    season_to_date_df = seasons.aggregate_seasons_to_date(
        weather.get_complete_rows(weather_df), months
    )
    table = StoredTable(
        weather_df.sparkSession, path, STATE_YEAR_KEY, keep_versions=keep_versions
    )
    return upsert_into(table, season_to_date_df, every)


def maintain_panel(
    export: DataFrame,
    weather_df: DataFrame,
    path: str,
    months: Sequence[int] = GROWING_MONTHS,
    every: str | None = None,
    keep_versions: int | None = None,
) -> LiveTable:
    """Maintain the panel, regardless of the order in which yield and weather rows arrive.

    Both streams feed one aggregation, which stores only a few values per state and year. A stream-stream join would
    have to buffer every input row.
    """
    table = StoredTable(
        export.sparkSession, path, STATE_YEAR_KEY, keep_versions=keep_versions
    )
    return upsert_into(
        table,
        panel.build_partial_panel(export, weather_df, months),
        every,
        panel.finish_panel,
    )


def maintain_downloaded_seasons(
    payloads: DataFrame,
    path: str,
    years: YearRange = WEATHER_YEARS,
    months: Sequence[int] = GROWING_MONTHS,
    every: str | None = None,
    keep_versions: int | None = None,
) -> LiveTable:
    """Maintain season aggregates from each state's latest valid response.

    Failed or invalid responses are written to ``path/failures`` as Parquet.
    """

    def aggregate_seasons(series_df: DataFrame) -> DataFrame:
        return seasons.aggregate_season_rates(
            responses.explode_series(series_df, years, months),
            months,
            [*STATE_YEAR_KEY, "response_id"],
        )

    latest_df = keep_last(
        responses.parse_valid_series(payloads, years, months),
        ["state"],
        ["response_id"],
    )
    table = StoredTable(
        payloads.sparkSession, path, STATE_YEAR_KEY, keep_versions=keep_versions
    )
    live_table = upsert_into(table, latest_df, every, aggregate_seasons)
    failures_df = (
        responses.with_failure_reason(payloads).dropna(subset="reason").drop("body")
    )
    failure_writer = failures_df.writeStream.format("parquet").option(
        "path", f"{path}/failures"
    )
    failure_query = start(
        payloads.sparkSession, failure_writer, f"{path}/failure_stream", every
    )
    return LiveTable(live_table.table, [*live_table.queries, failure_query])


def maintain_fetch_health(
    payloads: DataFrame,
    path: str,
    every: str | None = None,
    keep_versions: int | None = None,
) -> LiveTable:
    """Maintain hourly response and failure counts."""
    table = StoredTable(
        payloads.sparkSession, path, ["hour_start"], keep_versions=keep_versions
    )
    return upsert_into(table, responses.count_hourly_outcomes(payloads), every)


def maintain_answers(
    scenarios: DataFrame,
    model: YieldModel,
    static_panel_df: DataFrame,
    path: str,
    every: str | None = None,
    keep_versions: int | None = None,
) -> LiveTable:
    """Append exactly one prediction per scenario request, dropping duplicates no matter how late they arrive."""
    defaults = ScenarioDefaults.from_panel(static_panel_df)
    table = StoredTable(
        scenarios.sparkSession, path, ["scenario_id"], keep_versions=keep_versions
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Even a batch committed before a restart must be consumed, so that its IDs enter the deduplication state.
        batch_df = checkpoint(batch_df)
        if batch_id > table.progress().get("batch_no", -1):
            predictions_df = score_requests(
                model, normalize_requests(batch_df), defaults
            )
            columns = [
                "scenario_id",
                "requested_at",
                *STATE_YEAR_KEY,
                "in_range",
                "prediction",
            ]
            table.append(predictions_df.select(columns), {"batch_no": batch_id})

    deduped_df = deduplicate_within_batches(scenarios, "scenario_id").dropDuplicates(
        ["scenario_id"]
    )
    return LiveTable(
        table,
        [
            start(
                table.spark,
                deduped_df.writeStream.foreachBatch(score_batch),
                f"{path}/stream",
                every,
            )
        ],
    )
