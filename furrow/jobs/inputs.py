"""Read job inputs from Parquet or CSV with a header. Columns are resolved by name, and missing ones fail the job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.columns import (
    PANEL_COLUMNS,
    PANEL_MEASURES,
    RAIN_COL,
    TEMP_COL,
    YIELD_COL,
    YIELD_COLUMNS,
)
from furrow.functions.text import normalize_key, to_int, to_number
from furrow.models.base import YieldModel
from furrow.models.saved_forest import load_forest
from furrow.models.trained import TrainedModel
from furrow.operators.rows import require_columns
from furrow.operators.scenarios import REQUEST_COLUMNS
from furrow.operators.yields import EXPORT_COLUMNS, clean_yields
from furrow.sources.csv_files import read_delivery_folder, with_line_numbers
from furrow.sources.csv_records import SPLIT_COLUMNS
from furrow.sources.folders import list_input_files
from furrow.sources.tables import read_path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw yield export, deriving ``line_no`` from file order if the column is missing."""
    return _with_file_line_numbers(
        read_path(spark, path, keep_split=True), EXPORT_COLUMNS, "The yield export"
    )


def read_yields(spark: SparkSession, path: str) -> DataFrame:
    """Read and clean yields from either a raw export or a previously cleaned table."""
    df = read_path(spark, path, keep_split=True)
    if "value" in map(str.lower, df.columns):
        return clean_yields(
            _with_file_line_numbers(df, EXPORT_COLUMNS, "The yield export")
        )
    yields_df = _with_file_line_numbers(df, YIELD_COLUMNS, "The yield table")
    return clean_yields(yields_df.withColumn("value", to_number(F.col(YIELD_COL))))


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved panel and restore its column types, keeping rows with missing values."""
    panel = require_columns(read_path(spark, path), PANEL_COLUMNS, "The panel")
    measure_exprs = {name: to_number(F.col(name)) for name in PANEL_MEASURES}
    return _parse_string_columns(
        panel, {"year": to_int(F.col("year")), **measure_exprs}
    )


def read_modeling_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved panel, dropping rows with missing values."""
    return read_panel(spark, path).select(PANEL_COLUMNS).dropna()


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read what-if requests. An empty value means the default should be used."""
    requests = require_columns(
        read_path(spark, path), REQUEST_COLUMNS, "The request table"
    )
    measure_exprs = {name: to_number(F.col(name)) for name in (TEMP_COL, RAIN_COL)}
    integer_exprs = {
        "scenario_id": F.col("scenario_id").cast("long"),
        "year": to_int(F.col("year")),
    }
    return _parse_string_columns(requests, {**integer_exprs, **measure_exprs})


def read_backtest_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read backtest requests, normalize state and year, and deduplicate. Weather columns are not required."""
    requests = require_columns(
        read_path(spark, path), ["scenario_id", "state", "year"], "The request table"
    )
    state = normalize_key(F.col("state")).alias("state")
    year = to_int(F.col("year")).alias("year")
    return requests.select(F.col("scenario_id").cast("long"), state, year).distinct()


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered files from a CSV directory or a Parquet table with one file per row."""
    files = list_input_files(spark.read.text(path, recursiveFileLookup=True))
    is_parquet = files.agg(F.bool_and(F.col("file_path").endswith(".parquet"))).first()[
        0
    ]
    return spark.read.parquet(path) if is_parquet else read_delivery_folder(spark, path)


def read_model(spark: SparkSession, path: str) -> YieldModel:
    """Load a model from a saved model directory or a forest's node table, without refitting."""
    if TrainedModel.is_saved_at(spark, path):
        return TrainedModel.load(spark, path)
    return load_forest(spark.read.parquet(path))


def _with_file_line_numbers(
    df: DataFrame, columns: Sequence[str], table_label: str
) -> DataFrame:
    require_columns(df.drop(*SPLIT_COLUMNS), columns, table_label)
    if "line_no" in df.columns:
        return df.select(*columns, F.col("line_no").cast("long"))
    return with_line_numbers(df.select(*columns, *SPLIT_COLUMNS))


def _parse_string_columns(
    df: DataFrame, parse_exprs: Mapping[str, Column]
) -> DataFrame:
    """Apply the parsing expressions only to columns that were read as strings."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {name: expr for name, expr in parse_exprs.items() if dtypes[name] == "string"}
    )
