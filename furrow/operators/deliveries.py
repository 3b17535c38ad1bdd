"""Parse delivered CSV files of revised yields. Each input row holds one file, with its CSV columns in any order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY, YIELD_COL
from furrow.functions.csv_text import (
    extract_data_records,
    extract_header,
    split_fields,
    unquote,
)
from furrow.operators.ordering import MAX_GROUP_ROWS, split_large_groups, with_sequence
from furrow.operators.rows import (
    keep_first,
    keep_last,
    require_columns,
    with_columns_once,
)
from furrow.operators.yields import get_valid_yields

# Maps each output column to its required CSV header. Header names must match exactly.
REQUIRED_HEADERS = {"year": "Year", "state": "State", "value": "Value"}

# Field values that are parsed as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "null", "NULL")

# Timestamp ties are broken by path for files read from a directory. Files from a table have no path, so use their ID.
_ARRIVAL_ORDER = ["received_at", "file_path", "file_id"]


def check_headers(files: DataFrame) -> DataFrame:
    """Check each file for the required headers and report the missing and found columns."""
    return _with_header(
        require_columns(files, ["file_id", "file_name", "content"], "The file table")
    ).select(
        "file_id",
        "file_name",
        (F.size("missing") == 0).alias("accepted"),
        F.array_join("missing", "|").alias("missing_columns"),
        F.array_join("header", "|").alias("found_columns"),
    )


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that ``scan_records`` skips, with their missing columns."""
    return check_headers(files).filter(~F.col("accepted")).drop("accepted")


def scan_records(
    files: DataFrame,
    file_columns: Sequence[str] = ("file_id",),
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Parse accepted files into one row per record: ``file_columns``, ``record_no`` and the three string fields."""
    files = require_columns(files, [*file_columns, "content"], "The file table")
    header_positions = {
        f"{name}_at": F.array_position("header", header).cast("int")
        for name, header in REQUIRED_HEADERS.items()
    }
    records = (
        _with_header(files)
        .filter(F.size("missing") == 0)
        .withColumns(header_positions)
        .select(
            *file_columns,
            *header_positions,
            F.posexplode(extract_data_records(F.col("content"))).alias(
                "index", "record"
            ),
        )
        .withColumn("fields", split_fields(F.col("record")))
        .withColumns(
            {
                name: unquote(F.try_element_at("fields", f"{name}_at"))
                for name in REQUIRED_HEADERS
            }
        )
    )
    return records.select(
        *file_columns,
        (F.col("index").cast("long") + 1).alias("record_no"),
        *(
            F.when(~F.col(name).isin(*missing_tokens), F.col(name)).alias(name)
            for name in REQUIRED_HEADERS
        ),
    )


def extract_delivered_yields(files: DataFrame) -> DataFrame:
    """Return the first valid record per state and year in each file."""
    records = get_valid_yields(
        scan_records(_ensure_path_column(files), _ARRIVAL_ORDER)
    ).select(*STATE_YEAR_KEY, *_ARRIVAL_ORDER, "record_no", YIELD_COL)
    return keep_first(records, [*STATE_YEAR_KEY, *_ARRIVAL_ORDER], ["record_no"]).drop(
        "record_no"
    )


def build_revision_history(
    deliveries: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history: one row per yield version, with its validity period. Only changes add a version.

    Any number of files may revise the same state and year. Groups over ``max_group_rows`` are split across tasks.
    """
    deliveries = split_large_groups(
        _ensure_path_column(deliveries), STATE_YEAR_KEY, _ARRIVAL_ORDER, max_group_rows
    )
    ordered = with_sequence(
        deliveries, STATE_YEAR_KEY, _ARRIVAL_ORDER, F.col(YIELD_COL), "delivery"
    )
    changes = ordered.filter(~F.col(YIELD_COL).eqNullSafe(F.col("delivery.previous")))
    versions = with_sequence(
        changes,
        STATE_YEAR_KEY,
        _ARRIVAL_ORDER,
        F.struct("received_at", "delivery.position"),
        "version",
    )
    next_version_position = F.coalesce(
        "version.next.position", F.col("delivery.length") + 1
    )
    return versions.select(
        *STATE_YEAR_KEY,
        F.col("version.position").alias("version_no"),
        YIELD_COL,
        "file_id",
        F.col("received_at").alias("valid_from"),
        F.col("version.next.received_at").alias("valid_to"),
        (next_version_position - F.col("delivery.position")).alias("deliveries"),
    )


def init_revised_yields(yields: DataFrame) -> DataFrame:
    """Initialize the revised yields table from clean yields, with null source file columns."""
    return yields.select(
        *STATE_YEAR_KEY,
        YIELD_COL,
        F.lit(None).cast("long").alias("source_file_id"),
        F.lit(None).cast("timestamp_ntz").alias("source_received_at"),
        F.lit(None).cast("string").alias("source_file_path"),
        F.col(YIELD_COL).alias("export_yield"),
    )


def get_newer_revisions(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the rows to upsert into the revised yields table from ``deliveries``.

    A delivery applies only if its file is newer than the row's source file, so replays and out-of-order files are safe.
    """
    current = _ensure_path_column(current, "source_file_path")
    source_arrival_key = F.struct(
        *(F.col(f"source_{name}").alias(name) for name in _ARRIVAL_ORDER)
    )
    return (
        keep_last(_ensure_path_column(deliveries), STATE_YEAR_KEY, _ARRIVAL_ORDER)
        .join(current.drop(YIELD_COL), STATE_YEAR_KEY, "left")
        .filter(
            F.col("source_file_id").isNull()
            | (F.struct(*_ARRIVAL_ORDER) > source_arrival_key)
        )
        .withColumns({f"source_{name}": F.col(name) for name in _ARRIVAL_ORDER})
        .select(current.columns)
    )


def _ensure_path_column(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    return df if path_col in df.columns else df.withColumn(path_col, F.lit(""))


def _with_header(files: DataFrame) -> DataFrame:
    required = F.array(*map(F.lit, REQUIRED_HEADERS.values()))
    header_names = F.transform(split_fields(extract_header(F.col("content"))), unquote)
    return with_columns_once(files, {"header": header_names}).withColumn(
        "missing", F.array_except(required, "header")
    )
