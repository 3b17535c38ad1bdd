"""Download monthly weather, with one request per location."""

import math
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from furrow.operators.responses import NO_RESPONSE, VARIABLES, get_latest_responses
from furrow.operators.rows import require_columns
from furrow.session import checkpoint
from furrow.settings import WEATHER_YEARS, YearRange
from furrow.sources.folders import Folder

# NASA POWER's public monthly point API.
DEFAULT_ENDPOINT = "https://power.larc.nasa.gov/api/temporal/monthly/point"

_RESPONSES_PER_BATCH = 256
_LANDING_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "state": pa.string(),
        "lat": pa.float64(),
        "lon": pa.float64(),
        "body": pa.string(),
        "error": pa.string(),
        "fetched_at": pa.timestamp("us"),
    }
)


@dataclass(frozen=True)
class FetchSettings:
    """Request parameters and rate limits for a download.

    ``requests_per_second`` is a job-wide rate limit, divided evenly among ``connections`` tasks; None disables it.
    Responses are committed in chunks of roughly ``requests_per_commit``, or all at once if that is None.
    """

    endpoint: str = DEFAULT_ENDPOINT
    years: YearRange = WEATHER_YEARS
    variables: tuple[str, ...] = tuple(VARIABLES.values())
    timeout_seconds: float = 40.0
    requests_per_second: float | None = 4.0
    connections: int = 4
    requests_per_commit: int | None = 2_000


@dataclass(frozen=True)
class Request:
    """An API request and its associated location row."""

    endpoint: str
    query: Mapping[str, Any]
    timeout_seconds: float
    location: Mapping[str, Any]


# A transport returns the response body or raises on failure. It runs on the executors.
Transport = Callable[[Request], str | None]


def http_transport(request: Request) -> str:
    """Send the request over HTTP without retries. Raise on an error status."""
    url = f"{request.endpoint}?{urllib.parse.urlencode(request.query)}"
    with urllib.request.urlopen(url, timeout=request.timeout_seconds) as response:
        return response.read().decode("utf-8")


def replay_transport(request: Request) -> str | None:
    """Replay the response that ``with_recorded_responses`` joined to the location, without network access."""
    if request.location["recorded_error"] is not None:
        raise ConnectionError(request.location["recorded_error"])
    return request.location["recorded_body"]


def with_recorded_responses(locations: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join each location to its latest recorded response, so that ``replay_transport`` can simulate a download."""
    return locations.join(get_latest_responses(payloads), "state", "left").select(
        *locations.columns,
        F.col("body").alias("recorded_body"),
        F.when(F.col("response_id").isNull(), NO_RESPONSE)
        .otherwise(F.col("error"))
        .alias("recorded_error"),
    )


def fetch_responses(
    locations: DataFrame,
    landing_path: str,
    transport: Transport = http_transport,
    settings: FetchSettings = FetchSettings(),
) -> DataFrame:
    """Fetch each location's series, append the responses to the table at ``landing_path``, and return that table.

    A failed request is recorded in its row's ``error`` column. Callers only read persisted rows, so no downstream
    action or executor loss can resend a request. An interrupted job keeps its committed chunks, and a retried task
    repeats only its partition of one chunk. Each new ``response_id`` is unique and greater than all existing ones.
    """
    locations = require_columns(
        locations, ["state", "lat", "lon"], "The location table"
    )
    spark = locations.sparkSession
    schema = from_arrow_schema(_LANDING_SCHEMA, prefer_timestamp_ntz=True)
    interval_seconds = (
        settings.connections / settings.requests_per_second
        if settings.requests_per_second
        else 0.0
    )
    max_response_id = 0
    if Folder(spark, landing_path).exists():
        max_response_id = (
            spark.read.schema(schema)
            .parquet(landing_path)
            .agg(F.max("response_id"))
            .first()[0]
            or 0
        )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate_limiter = _throttle(interval_seconds)
        for batch in batches:
            for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                location_rows = batch.slice(offset, _RESPONSES_PER_BATCH).to_pylist()
                responses = [
                    _fetch_response(row, transport, settings)
                    for row, _ in zip(location_rows, rate_limiter)
                ]
                yield pa.RecordBatch.from_pylist(responses, _LANDING_SCHEMA)

    requests_df = locations.withColumn(
        "response_id", F.monotonically_increasing_id() + (max_response_id + 1)
    )
    for chunk_df in _chunks(requests_df, settings.requests_per_commit):
        partitioned_df = (
            chunk_df.repartition(settings.connections, "state")
            if interval_seconds
            else chunk_df
        )
        partitioned_df.mapInArrow(fetch_partition, schema).write.mode("append").parquet(
            landing_path
        )
    return spark.read.schema(schema).parquet(landing_path)


def _chunks(locations: DataFrame, size: int | None) -> Iterator[DataFrame]:
    if size is None:
        yield locations
        return
    locations = checkpoint(locations)
    num_chunks = max(math.ceil(locations.count() / size), 1)
    for chunk_index in range(num_chunks):
        yield locations.filter(
            F.pmod(F.xxhash64("response_id"), F.lit(num_chunks)) == chunk_index
        )


def _throttle(interval_seconds: float) -> Iterator[None]:
    """Yield at most once every ``interval_seconds``. Time spent in the caller counts toward the interval."""
    last_yield_time = time.monotonic()
    while True:
        wait_seconds = last_yield_time + interval_seconds - time.monotonic()
        if wait_seconds > 0:
            time.sleep(wait_seconds)
        last_yield_time = time.monotonic()
        yield


def _fetch_response(
    location: Mapping[str, Any], transport: Transport, settings: FetchSettings
) -> dict[str, Any]:
    # API query parameters; the AG community selects agricultural units.
    query = {
        "latitude": location["lat"],
        "longitude": location["lon"],
        "start": settings.years.first,
        "end": settings.years.last,
        "community": "AG",
        "parameters": ",".join(settings.variables),
        "format": "JSON",
    }
    try:
        body, error = (
            transport(
                Request(settings.endpoint, query, settings.timeout_seconds, location)
            ),
            None,
        )
    except Exception as exc:
        body, error = None, str(exc)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return {**location, "body": body, "error": error, "fetched_at": now}
