"""Check that final streaming output matches the batch result regardless of arrival order or restarts."""

import random
from pathlib import Path

import pytest

from furrow.jobs.live import follow_stream, start_stream
from tests import awkward_data
from tests.support import write_table

# Maps each stream to its incremental source tables and the SQL query that defines its expected final output.
STREAMS = {
    "yields": (["yield_raw"], "stream_clean_yield"),
    "seasons": (["weather_monthly"], "stream_season_weather"),
    "panel": (["yield_raw", "weather_monthly"], "stream_panel"),
    "downloaded-seasons": (["weather_payloads"], "stream_ingest_weather"),
    "fetch-health": (["weather_payloads"], "stream_fetch_health"),
    "answers": (["scenarios"], "stream_score_scenarios"),
}


def test_running_stream_picks_up_new_files(spark, tmp_path):
    Path(tmp_path, "yield_raw.parquet").mkdir()
    stream_args = spark, "yields", str(tmp_path), str(tmp_path / "table")
    assert follow_stream(*stream_args) == {"yields": "No rows have arrived yet."}

    stream = start_stream(*stream_args, every="100 milliseconds")
    try:
        for part, (line_no, value, expected) in enumerate(
            [(5, "50", 50.0), (9, "90", 50.0), (1, "10", 10.0)]
        ):
            write_table(
                spark,
                tmp_path,
                "yield_raw",
                [(line_no, "2020", "A", value, awkward_data.OLD)],
                part,
            )
            stream.queries[0].processAllAvailable()
            assert [
                row.corn_yield_bu_acre for row in stream.table.read().collect()
            ] == [expected]
    finally:
        stream.queries[0].stop()
