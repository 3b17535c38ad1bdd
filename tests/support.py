"""Helpers for building test tables and comparing results."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from furrow.plans import sql
from furrow.sources.tables import create_small_dataframe

TABLE_SCHEMAS = {
    "yield_raw": "line_no long, year string, state string, value string, loaded_at timestamp_ntz",
    "yield_files": "file_id long, file_name string, received_at timestamp_ntz, content string",
    "locations": "state string, lat double, lon double",
    "weather_payloads": "response_id long, state string, body string, error string, fetched_at timestamp_ntz",
    "weather_monthly": (
        "state string, year string, month string, t2m string, prectotcorr string, loaded_at timestamp_ntz"
    ),
    "scenarios": (
        "scenario_id long, state string, year int, avg_temp_growing double, total_rain_growing double,"
        " requested_at timestamp_ntz"
    ),
    "forest_nodes": (
        "node_id long, tree_no int, node_depth int, feature string, threshold double, left_id long, right_id long,"
        " samples long, impurity double, node_mean double"
    ),
}

EXPORT_SCHEMA = "line_no long, year string, state string, value string"
ARCHIVE_SCHEMA = (
    "state string, year string, month string, t2m string, prectotcorr string"
)
YIELD_SCHEMA = "year int, state string, corn_yield_bu_acre double"
MONTHLY_WEATHER_SCHEMA = (
    "state string, year int, month int, t2m double, prectotcorr double"
)
PANEL_SCHEMA = f"{YIELD_SCHEMA}, avg_temp_growing double, total_rain_growing double"

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def write_table(spark, data_dir, table_name, rows, part=0):
    """Write one Parquet part file to an input table under `data_dir` and return the table path."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_small_dataframe(spark, rows, TABLE_SCHEMAS[table_name]).toArrow(),
        table_dir / f"part-{part}.parquet",
    )
    return str(table_dir)


def make_response_body(temperatures, rain_rates):
    """Build a weather API response body from temperatures and rain rates keyed by period."""
    return json.dumps(
        {"properties": {"parameter": {"T2M": temperatures, "PRECTOTCORR": rain_rates}}}
    )


def read_csv_lines(csv_dir):
    """Return the CSV header followed by the data lines of all part files in filename order."""
    parts = [
        part.read_text(encoding="utf-8").splitlines()
        for part in sorted(Path(csv_dir).glob("part-*.csv"))
    ]
    return parts[0][:1] + [line for lines in parts for line in lines[1:]]


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_tuples(data):
    """Collect a DataFrame or an iterable of rows into a list of tuples."""
    if isinstance(data, DataFrame):
        return list(zip(*(column.to_pylist() for column in data.toArrow())))
    return [tuple(row) for row in data]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within `tolerance`."""

    def sort_key(row):
        exact_key = [
            (
                value is None,
                "" if value is None or isinstance(value, float) else str(value),
            )
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return repr(left) == repr(right) or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right

    actual = sorted(collect_tuples(actual), key=sort_key)
    expected = sorted(collect_tuples(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def run_reference_sql(name, data_dir):
    """Run the reference SQL for a query or intermediate table in DuckDB."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection.sql(sql.build_statement(name))


def assert_matches_sql(result_df, name, data_dir):
    """Assert that a DataFrame has the same columns, types and rows as the reference SQL result."""
    expected = run_reference_sql(name, data_dir)
    expected_types = [
        _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
        for duckdb_type in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())
