"""Read and write whole tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow.sources.csv_files import read_csv
from furrow.sources.csv_records import with_file_split
from furrow.sources.folders import Folder, create_output_writer

_CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the path has a CSV extension, checking the files in it if the extension is not recognized."""
    if path.lower().endswith((".parquet", *_CSV_EXTENSIONS)):
        return not path.lower().endswith(".parquet")
    return any(
        name.lower().endswith(_CSV_EXTENSIONS) for name in Folder(spark, path).names()
    )


def read_path(spark: SparkSession, path: str, keep_split: bool = False) -> DataFrame:
    """Read Parquet, or CSV with a header. ``keep_split`` adds the split columns that ``with_line_numbers`` requires."""
    if is_csv(spark, path):
        return read_csv(spark, path, keep_split)
    return (
        with_file_split(spark.read.parquet(path))
        if keep_split
        else spark.read.parquet(path)
    )


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory and read it back, truncating the DataFrame's lineage."""
    create_output_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted coefficients, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
