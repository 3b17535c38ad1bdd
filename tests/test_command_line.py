"""End-to-end CLI tests that run jobs on CSV and Parquet inputs and check saved outputs and printed reports."""

import csv

import pytest

from furrow import cli
from furrow.columns import STATE_YEAR_KEY, YIELD_COL
from furrow.jobs.inputs import read_panel
from furrow.operators.rows import MissingColumnsError
from furrow.operators.weather import parse_weather
from furrow.sources.stored_table import StoredTable
from furrow.sources.tables import read_path, table_path
from tests import awkward_data
from tests.support import (
    TABLE_SCHEMAS,
    assert_matches_sql,
    assert_same_rows,
    read_csv_lines,
    run_reference_sql,
    write_table,
)


@pytest.fixture
def furrow(spark, capsys):
    """Provide a CLI runner that takes options as keyword arguments and returns stdout with spaces removed."""

    def run_command(command, *flags, **options):
        option_args = [
            arg
            for name, value in options.items()
            for arg in (f"--{name.replace('_', '-')}", str(value))
        ]
        cli.main([command, *flags, *option_args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture(scope="module")
def paths(awkward_dir):
    return {name: table_path(awkward_dir, name) for name in TABLE_SCHEMAS}


@pytest.fixture(scope="module")
def panel_csv(awkward_dir, tmp_path_factory):
    panel = run_reference_sql("build_panel", awkward_dir)
    path = tmp_path_factory.mktemp("panel") / "panel.csv"
    return save_csv(path, ["Year", "State", *panel.columns[2:]], panel.fetchall())


def save_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])
    return path


def test_every_command_prints_help(capsys):
    for command in cli.COMMANDS:
        with pytest.raises(SystemExit) as exc_info:
            cli.main([command, "--help"])
        assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_csv_missing_required_column_is_rejected(furrow, paths, tmp_path):
    invalid_csv = save_csv(tmp_path / "wrong.csv", ["Year", "Region", "Yield"], [])
    with pytest.raises(
        MissingColumnsError,
        match=r"\['state', 'value'\]; it has \['Year', 'Region', 'Yield'\]",
    ):
        furrow("clean-yield", export=invalid_csv, output=tmp_path / "out")
    with pytest.raises(MissingColumnsError, match=YIELD_COL):
        furrow(
            "panel-rate-sum",
            yields=invalid_csv,
            weather=paths["weather_monthly"],
            output=tmp_path / "out",
        )


def test_rate_sum_panel_is_saved_with_seasons_and_profiled(
    spark, furrow, paths, awkward_dir, tmp_path
):
    report = furrow(
        "panel-rate-sum",
        yields=paths["yield_raw"],
        weather=paths["weather_monthly"],
        output=tmp_path,
    )
    assert all(
        f"first{title}:" in report for title in ("yields", "months", "seasons", "panel")
    )
    assert_matches_sql(
        read_panel(spark, str(tmp_path / "panel.csv")), "panel_rate_sum", awkward_dir
    )
    assert any(
        line.startswith("ELK,") for line in read_csv_lines(tmp_path / "seasons.csv")
    )
    profile_df = cli.COMMANDS["profile"](spark, str(tmp_path / "panel.csv"))["profile"]
    assert_matches_sql(profile_df, "profile_report", awkward_dir)


def test_replayed_download_is_ingested_and_merged(
    spark, furrow, paths, awkward_dir, tmp_path
):
    sources = {"locations": paths["locations"], "yields": paths["yield_raw"]}
    replay_options = {
        "replay": paths["weather_payloads"],
        "output": tmp_path / "landed",
    }
    assert "|9|2|" in furrow(
        "fetch-weather", "--only-failed", **sources, **replay_options
    )
    assert "|14|4|" in furrow(
        "fetch-weather", "--only-failed", **sources, **replay_options
    )
    report = furrow(
        "ingest-weather",
        **sources,
        payloads=tmp_path / "landed",
        output=tmp_path / "ingested",
    )
    assert "|GORSE|missing_variable|" in report and "|STRASSE|" in report
    monthly_path = str(tmp_path / "ingested" / "monthly.csv")
    expected = run_reference_sql("ingest_weather", awkward_dir)
    assert_same_rows(
        parse_weather(read_path(spark, monthly_path)).select(expected.columns),
        expected.fetchall(),
    )
    assert len(read_csv_lines(tmp_path / "ingested" / "seasons.csv")) == 1 + 4 * 26

    furrow(
        "merge-weather",
        weather=paths["weather_monthly"],
        download=monthly_path,
        table=tmp_path / "series",
    )
    series_table = StoredTable(
        spark, str(tmp_path / "series"), [*STATE_YEAR_KEY, "month"]
    )
    assert_matches_sql(series_table.read(), "upsert_weather_download", awkward_dir)


def test_ingest_without_yields_targets_all_locations_and_tolerates_all_failing(
    spark, furrow, paths, tmp_path
):
    sources = {
        "locations": paths["locations"],
        "payloads": write_table(spark, tmp_path, "weather_payloads", []),
    }
    furrow("ingest-weather", **sources, output=tmp_path / "out", years="2020-2021")
    assert read_csv_lines(tmp_path / "out" / "monthly.csv") == [
        "state,year,month,t2m,prectotcorr"
    ]
    assert len(read_csv_lines(tmp_path / "out" / "failed_states.csv")) == 1 + len(
        awkward_data.LOCATIONS
    )
    assert f"|failed|{len(awkward_data.LOCATIONS)}|" in furrow(
        "resume-ingest", **sources, table=tmp_path / "table"
    )


def test_deliveries_are_scanned_and_merged(spark, furrow, paths, awkward_dir, tmp_path):
    assert "|case.csv|Year|State|" in furrow(
        "scan-files", files=paths["yield_files"], output=tmp_path / "scan"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "scan" / "records")),
        "scan_yield_files",
        awkward_dir,
    )
    sources = {"yields": paths["yield_raw"], "files": paths["yield_files"]}
    report = furrow("merge-yield-files", **sources, table=tmp_path / "table")
    assert "|1999|2031|3|" in report and "empty.csv" in report


def test_refresh_panel_inserts_only_on_first_run(furrow, paths, tmp_path):
    options = {
        "export": paths["yield_raw"],
        "weather": paths["weather_monthly"],
        "table": tmp_path,
    }
    assert "inserted" in furrow("refresh-panel", **options)
    assert "inserted" not in furrow("refresh-panel", **options)


def test_named_query_can_be_printed_or_saved(furrow, awkward_dir, tmp_path):
    assert "|1|state=ALDER|" in furrow(
        "query", name="feature_importance", data_dir=awkward_dir
    )
    furrow(
        "query",
        name="feature_importance",
        data_dir=awkward_dir,
        output=tmp_path / "ranking.csv",
    )
    assert len(read_csv_lines(tmp_path / "ranking.csv")) == 5


@pytest.mark.usefixtures("spread_out")
def test_single_file_export_matches_job_output_with_handoff_headers(
    furrow, paths, tmp_path
):
    sources = {
        "yields": paths["yield_raw"],
        "locations": paths["locations"],
        "payloads": paths["weather_payloads"],
    }
    (tmp_path / "clean_yield.csv").write_text(
        f"Year,State,{YIELD_COL}\n1900,EARLIER,1.0\n"
    )
    furrow("export-handoff", "--single-files", **sources, output=tmp_path)
    furrow(
        "clean-yield",
        "--handoff-headers",
        export=paths["yield_raw"],
        output=tmp_path / "parts",
    )
    assert (tmp_path / "clean_yield.csv").read_text(
        encoding="utf-8"
    ).splitlines() == read_csv_lines(tmp_path / "parts")
    assert (
        (tmp_path / "ingest_weather.csv")
        .read_bytes()
        .startswith(b"State,Year,Month,T2M,PRECTOTCORR\n")
    )
