"""Tests for fetching and parsing weather responses. All responses are synthetic, and no test uses the network."""

import io
import json
import time
import urllib.error
import urllib.request
from pathlib import Path

import pytest

from furrow.jobs.download import fetch_weather
from furrow.operators import responses
from furrow.settings import YearRange
from furrow.sources import weather_service
from furrow.sources.tables import create_small_dataframe
from furrow.sources.weather_service import (
    FetchSettings,
    Request,
    fetch_responses,
    http_transport,
)
from tests.support import (
    TABLE_SCHEMAS,
    assert_same_rows,
    make_response_body,
    collect_tuples,
    write_table,
)

RESPONSE_SCHEMA = "state string, response_id long, body string, error string"
ONE_YEAR = YearRange(2020, 2020)
VALID_BODY = make_response_body({"202004": 1}, {})


def make_locations_df(spark, count):
    return create_small_dataframe(
        spark,
        [(f"S{n}", float(n), -float(n)) for n in range(count)],
        TABLE_SCHEMAS["locations"],
    )


def test_body_must_be_valid_json_with_both_variables(spark):
    bodies_by_reason = {
        None: [
            VALID_BODY,
            f" {VALID_BODY}\n",
            make_response_body({}, {}),
            VALID_BODY.replace('"202004": 1', '"202004": 1, "202004": 2'),
        ],
        "bad_json": [
            *(None, "", " ", "<html></html>", VALID_BODY[:-1], VALID_BODY[:40]),
            *(
                VALID_BODY + suffix
                for suffix in ("}", "]", "]}", ",", " x", VALID_BODY, f",{VALID_BODY}")
            ),
            *(
                VALID_BODY + suffix
                for suffix in (
                    '],"x":[1',
                    '],"closed":true} <html>',
                    f'],"documents":[{{}},{VALID_BODY}',
                    ",{}]}",
                )
            ),
            *(
                VALID_BODY.replace(": 1", entry)
                for entry in (": NaN", ": 01", ": 1,", ': "a\nb"', ": +1")
            ),
            VALID_BODY.replace('"', "'"),
            VALID_BODY[:-1] + ', "extra": [1, oops]}',
        ],
        "missing_variable": [
            *(
                "null",
                "42",
                '"text"',
                "[]",
                f"[{VALID_BODY}]",
                "{}",
                '{"properties": 5}',
                VALID_BODY.replace("T2M", "t2m"),
            ),
            *(
                make_response_body(temperatures, {})
                for temperatures in (None, 5, "", "{}", [], [{}])
            ),
        ],
    }
    cases = [
        (body, reason) for reason, bodies in bodies_by_reason.items() for body in bodies
    ]
    payloads_df = create_small_dataframe(
        spark,
        [("A", n, body, None) for n, (body, _) in enumerate(cases)],
        RESPONSE_SCHEMA,
    )
    assert (
        collect_tuples(
            responses.with_failure_reason(payloads_df)
            .orderBy("response_id")
            .select("body", "reason")
        )
        == cases
    )
    assert_same_rows(
        responses.parse_valid_series(payloads_df, ONE_YEAR).select("response_id"),
        [(0,), (1,), (2,), (3,)],
    )


def test_invalid_entry_does_not_affect_other_entries(spark):
    temperatures = {
        "202004": 10.5,
        "202005": "x",
        "202006": -999.0,
        "202007": " 7 ",
        "202008": {"a": 1},
        "202013": 9,
    }
    payloads_df = create_small_dataframe(
        spark,
        [("A", 1, make_response_body(temperatures, {"202004": 2}), None)],
        RESPONSE_SCHEMA,
    )
    values_by_month = {4: (10.5, 2.0), 6: (-999.0, None), 7: (7.0, None)}
    expected = [
        ("A", 2020, month, 1, *values_by_month.get(month, (None, None)))
        for month in range(1, 13)
    ]
    assert_same_rows(
        responses.ingest_months(payloads_df.select("state"), payloads_df, ONE_YEAR),
        expected,
    )


def test_uses_only_latest_response_per_state(spark):
    rows = [
        ("A", 1, VALID_BODY, None),
        ("A", 2, VALID_BODY, ""),
        ("B", 3, "", None),
        ("B", 4, VALID_BODY, None),
        ("D", 5, VALID_BODY, None),
    ]
    payloads_df = create_small_dataframe(spark, rows, RESPONSE_SCHEMA)
    states_df = create_small_dataframe(spark, ["A", "B", "C"], "state string")
    assert collect_tuples(
        responses.ingest_months(states_df, payloads_df, ONE_YEAR)
        .select("state")
        .distinct()
    ) == [("B",)]
    expected_failures = [
        ("A", "request_error", 2, ""),
        ("C", "no_response", None, None),
    ]
    assert_same_rows(responses.failed_states(states_df, payloads_df), expected_failures)


def test_requests_each_location_once_and_records_errors_per_row(spark, tmp_path):
    log_path = str(tmp_path / "requests.log")

    def transport(request):
        with open(log_path, "a") as log_file:
            log_file.write(request.location["state"] + "\n")
        if request.query["latitude"] == 1:
            raise TimeoutError("timed out")
        return json.dumps([request.endpoint, request.timeout_seconds, request.query])

    settings = FetchSettings(
        endpoint="https://weather.example/point", requests_per_second=None
    )
    responses_df = fetch_responses(
        make_locations_df(spark, 3), str(tmp_path / "landed"), transport, settings
    )
    assert_same_rows(
        responses_df.select("state", "error"),
        [("S0", None), ("S1", "timed out"), ("S2", None)],
    )
    assert responses_df.filter("state = 'S1'").first().body is None
    query = {"latitude": 2, "longitude": -2, "start": 2000, "end": 2025}
    query |= {"community": "AG", "parameters": "T2M,PRECTOTCORR", "format": "JSON"}
    assert json.loads(responses_df.filter("state = 'S2'").first().body) == [
        settings.endpoint,
        40,
        query,
    ]
    assert sorted(Path(log_path).read_text().split()) == ["S0", "S1", "S2"]


def test_rate_limit_applies_across_connections(spark, tmp_path):
    settings = FetchSettings(requests_per_second=20, connections=3)
    responses_df = fetch_responses(
        make_locations_df(spark, 30),
        str(tmp_path / "landed"),
        lambda _: str(time.time()),
        settings,
    )
    request_times = sorted(
        float(body) for (body,) in collect_tuples(responses_df.select("body"))
    )
    assert all(
        later - earlier >= 0.9
        for earlier, later in zip(request_times, request_times[20:])
    )


def test_interrupted_download_resumes_after_committed_chunks(
    spark, tmp_path, monkeypatch
):
    locations_path = write_table(
        spark, tmp_path, "locations", collect_tuples(make_locations_df(spark, 40))
    )
    output_path = str(tmp_path / "landed")
    original_chunks = weather_service._chunks
    body = VALID_BODY

    def interrupt_after_first_chunk(*args):
        yield next(original_chunks(*args))
        raise KeyboardInterrupt

    def download():
        fetch_options = {
            "requests_per_second": 500,
            "connections": 2,
            "requests_per_commit": 15,
        }
        fetch_weather(
            spark, locations_path, output_path, **fetch_options, only_failed=True
        )

    monkeypatch.setattr(weather_service, "http_transport", lambda _: body)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(weather_service, "_chunks", interrupt_after_first_chunk)
        download()
    partial_rows = sorted(
        collect_tuples(spark.read.parquet(output_path).select("response_id", "state"))
    )
    download()
    all_rows = sorted(
        collect_tuples(spark.read.parquet(output_path).select("response_id", "state"))
    )
    assert 0 < len(partial_rows) < 40 and all_rows[: len(partial_rows)] == partial_rows
    assert (
        len(all_rows)
        == len(dict(all_rows))
        == len({state for _, state in all_rows})
        == 40
    )


def test_http_transport_sends_query_once_and_raises_on_error_status(monkeypatch):
    calls = []

    def urlopen(url, timeout):
        calls.append((url, timeout))
        if len(calls) > 1:
            raise urllib.error.HTTPError(url, 429, "slow down", {}, io.BytesIO())
        return io.BytesIO("é".encode())

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    request = Request(
        "https://weather.example/point", {"latitude": 1.5, "parameters": "A,B"}, 40, {}
    )
    assert http_transport(request) == "é"
    with pytest.raises(urllib.error.HTTPError, match="429"):
        http_transport(request)
    assert (
        calls
        == [("https://weather.example/point?latitude=1.5&parameters=A%2CB", 40)] * 2
    )
