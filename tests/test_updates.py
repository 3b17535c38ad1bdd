"""Tests that jobs updating stored tables are resumable, idempotent and incremental."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY, MONTH_KEY
from furrow.functions.periods import to_local_timestamp
from furrow.jobs import download, full_refresh, updates
from furrow.operators import deliveries, panel, seasons
from furrow.operators.rows import MissingColumnsError
from furrow.plans.dataset import Dataset
from furrow.settings import YearRange
from furrow.sources.folders import PART_PREFIX, Folder
from furrow.sources.stored_table import StoredTable
from furrow.sources.tables import table_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_tuples,
    run_reference_sql,
    write_table,
)


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def count_rows_in_last_write(table):
    return table.spark.read.parquet(
        str(max(Path(table.path, "data").iterdir()))
    ).count()


def test_upsert_deliveries_handles_out_of_order_and_replayed_files(
    spark, data, tmp_path
):
    table = StoredTable(spark, str(tmp_path), STATE_YEAR_KEY)
    table.replace(deliveries.init_revised_yields(data.yields()))
    files_df = data.table("yield_files")
    for batch_df in (
        files_df.filter("file_id IN (4, 5)"),
        files_df.filter("file_id NOT IN (4, 5)"),
        files_df,
    ):
        rejected_table = updates.upsert_deliveries(table, batch_df)
    assert count_rows_in_last_write(table) == 0
    merged_df = table.read().drop("source_received_at", "source_file_path")
    assert_matches_sql(merged_df, "upsert_yield_files", data.data_dir)
    assert_same_rows(
        rejected_table.read().select("file_name"),
        [("case.csv",), ("empty.csv",), ("null.csv",)],
    )


def test_upsert_download_is_idempotent(spark, data, tmp_path):
    table = StoredTable(spark, str(tmp_path), MONTH_KEY)
    updates.initialize_from_archive(table, data.table("weather_monthly"))
    for _ in range(2):
        updates.upsert_download(table, data.downloaded_months())
        assert_matches_sql(table.read(), "upsert_weather_download", data.data_dir)


def test_refresh_includes_late_arriving_rows_regardless_of_timestamp(
    spark, tmp_path, monkeypatch
):
    today = datetime(2025, 9, 2)
    yesterday = datetime(2025, 9, 1)
    plans = []
    original_add = panel.add_to_partial_panel
    monkeypatch.setattr(
        panel,
        "add_to_partial_panel",
        lambda *args: plans.append(get_physical_plan(args[0])) or original_add(*args),
    )
    export_path = write_table(
        spark,
        tmp_path,
        "yield_raw",
        [(n, f"202{n}", "A", "100", today) for n in (0, 1)],
    )

    def write_and_refresh(part, *readings):
        rows = [
            ("A", "2020", month, t2m, "1", timestamp)
            for month, t2m, timestamp in readings
        ]
        archive_path = write_table(spark, tmp_path, "weather_monthly", rows, part)
        updates.refresh_panel(spark, export_path, archive_path, f"{tmp_path}/t")
        return collect_tuples(
            updates.read_refreshed_panel(
                StoredTable(spark, f"{tmp_path}/t", STATE_YEAR_KEY)
            )
        )

    assert write_and_refresh("a b", ("4", "10", today)) == [
        (2020, "A", 100, 10, 30, "inserted")
    ]
    assert write_and_refresh("c", ("5", "20", today), ("6", "30", yesterday)) == [
        (2020, "A", 100, 20, 91, "refreshed")
    ]
    assert re.search(r"PartitionFilters: \[[^\]]*year#\d+ = 2020", plans[0])
    assert write_and_refresh("a b", ("4", "40", today), ("7", "10", today)) == [
        (2020, "A", 100, 25, 122, "inserted")
    ]


def test_resumed_ingest_is_idempotent(spark, data, tmp_path):
    table = StoredTable(spark, str(tmp_path), MONTH_KEY)
    locations_df = data.wanted_locations()
    payloads_df = data.table("weather_payloads")
    for batch_df in (
        payloads_df.filter(F.col("fetched_at") < to_local_timestamp("2026-11-05")),
        payloads_df,
        payloads_df,
    ):
        download.ingest_missing_states(table, locations_df, batch_df)
    assert count_rows_in_last_write(table) == 0
    assert_matches_sql(
        download.summarize_ingestion(table, locations_df),
        "resume_weather_ingest",
        data.data_dir,
    )
    with pytest.raises(ValueError, match="holds the years"):
        download.ingest_missing_states(
            table, locations_df, payloads_df, YearRange(2010, 2012)
        )


def test_full_refresh_resumes_after_failure_and_restarts_with_fresh_flag(
    spark, data, tmp_path, monkeypatch
):
    table_names = "yield_raw", "locations", "weather_payloads", "forest_nodes"
    input_paths = [table_path(data.data_dir, name) for name in table_names]

    def run_refresh(**kwargs):
        return full_refresh.refresh_all(spark, *input_paths, str(tmp_path), **kwargs)[
            "stages"
        ]

    def get_part_files(stage):
        return {part.name for part in (tmp_path / stage).glob("part-*")}

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(seasons, "season_totals")
        run_refresh()
    completed_files = get_part_files("ingest_weather")
    # Simulate a partial write left by the interrupted stage.
    (tmp_path / "build_panel").mkdir()
    (tmp_path / "build_panel" / f"{PART_PREFIX}-00000.parquet").write_text(
        "half a file"
    )

    assert_matches_sql(run_refresh(), "refresh_all", data.data_dir)
    assert get_part_files("ingest_weather") == completed_files
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "failed_states")),
        "ingest_failures",
        data.data_dir,
    )
    states_without_coordinates = (
        run_reference_sql("location_coverage", data.data_dir)
        .filter("status = 'no_coordinates'")
        .select("state")
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "skipped_states")),
        states_without_coordinates.fetchall(),
    )

    assert_matches_sql(run_refresh(fresh=True), "refresh_all", data.data_dir)
    assert not get_part_files("ingest_weather") & completed_files


def test_pipeline_run_restarts_when_input_changes(spark, tmp_path):
    def run_and_count_rows():
        path = table_path(str(tmp_path), "locations")
        run = full_refresh.PipelineRun(
            spark,
            str(tmp_path / "out"),
            {path: Folder(spark, path).fingerprint()},
            fresh=False,
        )
        run.finish(copy=lambda: spark.read.parquet(path))
        return run["copy"].count()

    for part in (1, 2):
        write_table(spark, tmp_path, "locations", [(f"S{part}", 0.0, 0.0)], part)
        assert run_and_count_rows() == part


def test_full_refresh_validates_all_inputs_before_writing(spark, data, tmp_path):
    input_paths = [
        table_path(data.data_dir, name)
        for name in ("yield_raw", "locations", "weather_payloads", "scenarios")
    ]
    with pytest.raises(MissingColumnsError, match="The saved forest"):
        full_refresh.refresh_all(spark, *input_paths, str(tmp_path))
    assert not list(tmp_path.iterdir())
