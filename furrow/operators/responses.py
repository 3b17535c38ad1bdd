"""Parse the weather API's JSON responses into monthly rows, and classify invalid responses by failure reason."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.text import to_number
from furrow.operators.rows import keep_last, require_columns, with_columns_once
from furrow.settings import ALL_MONTHS, WEATHER_YEARS, YearRange

# Maps each output column to the API's variable name for temperature or precipitation.
VARIABLES = {"t2m": "T2M", "prectotcorr": "PRECTOTCORR"}

RESPONSE_COLUMNS = ["state", "response_id", "body", "error"]

NO_RESPONSE = "no_response"
REQUEST_ERROR = "request_error"
BAD_JSON = "bad_json"
MISSING_VARIABLE = "missing_variable"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}


def get_latest_responses(payloads: DataFrame) -> DataFrame:
    """Return the response with the highest ``response_id`` for each state, whether or not it is valid."""
    payloads = require_columns(payloads, RESPONSE_COLUMNS, "The response table")
    return keep_last(payloads.select(RESPONSE_COLUMNS), ["state"], ["response_id"])


def with_failure_reason(responses: DataFrame) -> DataFrame:
    """Add ``reason``: the first check that a response fails, or null if it is valid. Monthly entries are not parsed."""
    parsed = _parse_responses(responses, periods=[])
    is_valid_json = _is_single_document(
        F.col("untyped"), F.col("untyped.documents"), _sentinel_json()
    )
    # A schema mismatch also fails the typed parse, so reparse failures as strings to tell it apart from malformed JSON.
    reparsed = with_columns_once(
        parsed, {"untyped": F.when(~_is_valid_response(), _parse_envelope("string"))}
    )
    reason = (
        F.when(F.col("response_id").isNull(), NO_RESPONSE)
        .when(F.col("error").isNotNull(), REQUEST_ERROR)
        .when(_is_valid_response(), None)
        .when(is_valid_json, MISSING_VARIABLE)
        .otherwise(BAD_JSON)
    )
    return reparsed.select(*responses.columns, reason.alias("reason"))


def parse_valid_series(
    responses: DataFrame,
    years: YearRange = WEATHER_YEARS,
    months: Sequence[int] = ALL_MONTHS,
) -> DataFrame:
    """Parse valid responses into a string array per variable, with one entry per year and month.

    Entries are read as strings, so a malformed one does not affect the others. Unrequested periods are ignored.
    """
    periods = [f"{year}{month:02d}" for year in years for month in months]
    valid_responses = _parse_responses(responses, periods).filter(_is_valid_response())
    with_variables = valid_responses.select(
        "state", "response_id", _parsed_variables().alias("variables")
    )
    series_columns = (
        F.array(f"variables.{variable}.*").alias(name)
        for name, variable in VARIABLES.items()
    )
    return with_variables.select("state", "response_id", *series_columns)


def explode_series(
    series: DataFrame,
    years: YearRange = WEATHER_YEARS,
    months: Sequence[int] = ALL_MONTHS,
) -> DataFrame:
    """Explode ``parse_valid_series`` output into typed monthly rows. Both calls must use the same years and months."""
    entries = series.select(
        "state",
        "response_id",
        F.posexplode(F.arrays_zip(*VARIABLES)).alias("index", "entry"),
    )
    monthly_rows = entries.select(
        "state",
        (years.first + F.floor(F.col("index") / len(months))).cast("int").alias("year"),
        F.get(F.lit(list(months)), F.col("index") % len(months)).alias("month"),
        "response_id",
        "entry.*",
    )
    return with_columns_once(
        monthly_rows, {name: to_number(F.col(name)) for name in VARIABLES}
    )


def ingest_months(
    requested_states: DataFrame,
    payloads: DataFrame,
    years: YearRange = WEATHER_YEARS,
    months: Sequence[int] = ALL_MONTHS,
) -> DataFrame:
    """Return a row per year and month, even without data, for each requested state whose latest response is valid."""
    responses = get_latest_responses(payloads).join(
        requested_states.select("state"), "state"
    )
    return explode_series(parse_valid_series(responses, years, months), years, months)


def failed_states(requested_states: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the requested states for which ``ingest_months`` produces no rows, with the failure reason."""
    responses = requested_states.select("state").join(
        get_latest_responses(payloads), "state", "left"
    )
    return (
        with_failure_reason(responses)
        .dropna(subset="reason")
        .select("state", "reason", "response_id", "error")
    )


def count_hourly_outcomes(payloads: DataFrame) -> DataFrame:
    """Count responses by outcome in one-hour tumbling windows. Also supports streaming DataFrames."""
    reason = F.col("reason")
    grouped_by_hour = with_failure_reason(payloads).groupBy(
        F.window("fetched_at", "1 hour")
    )
    count_aggs = {
        "responses": F.count("*"),
        "request_errors": F.count_if(reason == REQUEST_ERROR),
        "bad_json": F.count_if(reason == BAD_JSON),
        "missing_variable": F.count_if(reason == MISSING_VARIABLE),
        "usable": F.count_if(reason.isNull()),
    }
    hourly_counts = grouped_by_hour.agg(
        *(count.alias(name) for name, count in count_aggs.items())
    )
    return hourly_counts.select(F.col("window.start").alias("hour_start"), *count_aggs)


def _parse_responses(responses: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Parse each body into the ``parsed`` column.

    Periods are struct fields, which the parser resolves by hash lookup; a map would need a linear scan for each month.
    """
    period_fields = ",".join(f"`{period}`:string" for period in periods)
    variable_fields = ",".join(
        f"{variable}:struct<{period_fields}>" for variable in VARIABLES.values()
    )
    document_type = (
        f"struct<properties:struct<parameter:struct<{variable_fields}>>,seal:string>"
    )
    return with_columns_once(responses, {"parsed": _parse_envelope(document_type)})


def _body_hash() -> Column:
    return F.xxhash64("body").cast("string")


def _sentinel_json() -> Column:
    return F.concat(F.lit('{"seal":"'), _body_hash(), F.lit('"}'))


def _parse_envelope(document_type: str) -> Column:
    """Parse the body of a successful request between two sentinels, since ``from_json`` ignores trailing text.

    The sentinels contain a hash of the body, so a body that closes the envelope or opens another cannot forge them.
    """
    envelope = F.concat(
        F.lit('{"documents":['),
        _sentinel_json(),
        F.lit(","),
        "body",
        F.lit(","),
        _sentinel_json(),
        F.lit("]}"),
    )
    schema = f"documents array<{document_type}>, unread string"
    return F.when(
        F.col("error").isNull(), F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)
    )


def _is_single_document(envelope: Column, elements: Column, sentinel: Column) -> Column:
    has_sentinels = F.get(elements, 0).eqNullSafe(sentinel) & F.get(
        elements, 2
    ).eqNullSafe(F.get(elements, 0))
    return envelope["unread"].isNull() & has_sentinels & (F.size(elements) == 3)


def _parsed_variables() -> Column:
    return F.get("parsed.documents", 1)["properties"]["parameter"]


def _is_valid_response() -> Column:
    is_valid = _is_single_document(
        F.col("parsed"), F.col("parsed.documents.seal"), _body_hash()
    )
    for variable in VARIABLES.values():
        is_valid &= _parsed_variables()[variable].isNotNull()
    return is_valid
