"""Run the end-to-end pipeline from the raw export and downloaded responses to the scored panel."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.columns import RAIN_COL, WEATHER_COLUMNS, YIELD_COL
from furrow.jobs import Report
from furrow.jobs.inputs import read_export, read_model
from furrow.models import scoring
from furrow.operators import locations, panel, profiling, responses, seasons, yields
from furrow.operators.rows import require_columns
from furrow.session import run_concurrently
from furrow.settings import GROWING_MONTHS, TEST_YEARS, WEATHER_YEARS, YearRange
from furrow.sources.folders import Folder
from furrow.sources.tables import read_path, write_parquet

# Stages included in the run summary, mapped to the column to average.
SUMMARIZED_STAGES = {
    "clean_yield": YIELD_COL,
    "ingest_weather": "t2m",
    "season_agg_raw": RAIN_COL,
    "panel_rate_sum": RAIN_COL,
    "build_panel": RAIN_COL,
    "score_holdout": "prediction",
}


class PipelineRun:
    """A resumable pipeline run that writes each stage's output to a Parquet directory named after the stage.

    A stage is complete once it has a completion marker for this run, written after its data. Output without a marker
    is stale or partially written, and is overwritten without being read.
    """

    def __init__(
        self, spark: SparkSession, output: str, settings: Mapping[str, Any], fresh: bool
    ) -> None:
        self._spark = spark
        self._output = output
        self._tables: dict[str, DataFrame] = {}
        runs_dir = Folder(spark, f"{output}/_runs")
        run_ids = runs_dir.names()
        if fresh or not run_ids or runs_dir.read_note(run_ids[-1]) != settings:
            run_ids.append(f"{len(run_ids):06d}")
            runs_dir.add_note(run_ids[-1], settings)
        self._finished = Folder(spark, f"{output}/_finished/{run_ids[-1]}")

    def __getitem__(self, stage: str) -> DataFrame:
        """Return the materialized output of a completed stage."""
        return self._tables[stage]

    def finish(self, **stages: Callable[[], DataFrame]) -> None:
        """Materialize the stages concurrently, reusing completed ones. Stages must not depend on each other."""

        def materialize_stage(stage: str) -> DataFrame:
            path = f"{self._output}/{stage}"
            if stage in self._finished.names():
                return self._spark.read.parquet(path)
            stage_df = write_parquet(stages[stage](), path)
            self._finished.add_note(stage, {"columns": stage_df.columns})
            return stage_df

        self._tables.update(
            zip(stages, run_concurrently(self._spark, materialize_stage, list(stages)))
        )


def refresh_all(
    spark: SparkSession,
    export_path: str,
    locations_path: str,
    payloads_path: str,
    model_path: str,
    output: str,
    years: YearRange = WEATHER_YEARS,
    months: Sequence[int] = GROWING_MONTHS,
    test_years: YearRange = TEST_YEARS,
    fresh: bool = False,
) -> Report:
    """Clean, ingest, join and score, writing every stage. Resume the last run if inputs and settings are unchanged."""
    raw_yields = read_export(spark, export_path)
    all_locations = locations.parse_locations(read_path(spark, locations_path))
    payloads = require_columns(
        spark.read.parquet(payloads_path),
        responses.RESPONSE_COLUMNS,
        "The response table",
    )
    model = read_model(spark, model_path)

    paths = export_path, locations_path, payloads_path, model_path
    fingerprints = {path: Folder(spark, path).fingerprint() for path in paths}
    settings = {
        "inputs": fingerprints,
        "years": str(years),
        "months": list(months),
        "test_years": str(test_years),
    }
    run = PipelineRun(spark, output, settings, fresh)

    run.finish(clean_yield=lambda: yields.clean_yields(raw_yields))
    yields_df = run["clean_yield"]
    targets = locations.wanted_locations(all_locations, yields_df)
    run.finish(
        ingest_weather=lambda: responses.ingest_months(targets, payloads, years).select(
            WEATHER_COLUMNS
        ),
        failed_states=lambda: responses.failed_states(targets, payloads),
        skipped_states=lambda: locations.find_states_without_coordinates(
            all_locations, yields_df
        ),
    )
    complete_weather = run["ingest_weather"].dropna()
    run.finish(
        season_agg_raw=lambda: seasons.aggregate_season_rates(
            run["ingest_weather"], months
        ),
        panel_rate_sum=lambda: panel.join_panel(
            yields_df, seasons.aggregate_season_rates(complete_weather, months)
        ),
        build_panel=lambda: panel.join_panel(
            yields_df, seasons.season_totals(complete_weather, months)
        ),
    )
    run.finish(
        score_holdout=lambda: scoring.score_holdout(
            model, run["build_panel"], test_years
        )
    )

    summaries = (
        run[stage].agg(
            F.lit(stage).alias("stage"),
            *profiling.headline(),
            F.avg(measure).alias("measure_mean"),
        )
        for stage, measure in SUMMARIZED_STAGES.items()
    )
    return {"stages": reduce(DataFrame.union, summaries)}
