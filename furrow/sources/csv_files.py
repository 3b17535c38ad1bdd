"""Readers and writers for CSV files with headers, the external input and output format of the jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.csv_text import split_fields, unquote
from furrow.operators.ordering import with_running_totals
from furrow.session import checkpoint, make_scratch_path
from furrow.sources.csv_records import SPLIT_COLUMNS, read_records
from furrow.sources.folders import Folder, list_input_files, create_output_writer

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, keep_split: bool = False) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, as string columns named by the header.

    Large files are split across tasks regardless of line endings and quoting. Empty or missing fields are null, and
    extra fields are ignored. ``keep_split`` adds the file split columns required by ``with_line_numbers``.
    """
    headers_df, records_df = read_records(spark, path)
    names_df = headers_df.select(
        F.transform(_fields(F.col("record")), unquote).alias("names")
    )
    schemas = (
        names_df.groupBy(F.lower(F.to_json("names")))
        .agg(F.min("names").alias("names"))
        .take(2)
    )
    if len(schemas) > 1:
        raise ValueError(
            f"The files at {path} have different headers: {schemas[0].names} and {schemas[1].names}."
        )
    columns: dict[str, Column] = {}
    for index, name in enumerate(schemas[0].names if schemas else []):
        name = (
            name
            if name and name.lower() not in map(str.lower, columns)
            else f"{name}_c{index}"
        )
        columns[name] = F.nullif(unquote(F.get("fields", index)), F.lit("")).alias(name)
    return records_df.withColumn("fields", _fields(F.col("record"))).select(
        *columns.values(), *(SPLIT_COLUMNS * keep_split)
    )


def with_line_numbers(rows: DataFrame) -> DataFrame:
    """Replace ``SPLIT_COLUMNS`` in freshly read rows with ``line_no``, a 1-based index across files in name order.

    Records are numbered within each file split and then offset, so only the per-split counts need sorting.
    """
    indexed_df = checkpoint(rows.withColumn("_id", F.monotonically_increasing_id()))
    counts_df = indexed_df.groupBy(SPLIT_COLUMNS).agg(
        F.count("*").alias("records"), F.max("_id").alias("last_id")
    )
    offsets_df = with_running_totals(
        counts_df, by=[], order=SPLIT_COLUMNS, counts=["records"]
    ).select(
        *SPLIT_COLUMNS, (F.col("records_so_far") - F.col("last_id")).alias("_shift")
    )
    numbered_df = indexed_df.join(offsets_df, SPLIT_COLUMNS).withColumn(
        "line_no", F.col("_id") + F.col("_shift")
    )
    return numbered_df.drop(*SPLIT_COLUMNS, "_id", "_shift")


def write_csv(rows: DataFrame, path: str, sort_by: Sequence[str] = ()) -> None:
    """Overwrite a directory with CSV part files with headers. ``sort_by`` sorts globally across parts in name order."""
    create_output_writer(rows.orderBy(*sort_by) if sort_by else rows, path).options(
        header=True, **_DIALECT
    ).csv(path)


def write_single_csv(rows: DataFrame, path: str, sort_by: Sequence[str]) -> None:
    """Write one sorted CSV with a header, for consumers that need a single file. Column names must not need quoting.

    Sorting and formatting are distributed, but a single process concatenates the part files, so prefer ``write_csv``
    for large tables. An existing file is overwritten only if it has the same header.
    """
    parts_dir = make_scratch_path(rows.sparkSession, "csv-parts")
    rows.orderBy(*sort_by).write.options(**_DIALECT).csv(parts_dir)
    Folder(rows.sparkSession, parts_dir).concatenate(
        path, heading=",".join(rows.columns) + "\n"
    )


def read_delivery_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read a directory or glob into the delivered files schema, with one row per non-hidden file.

    Compressed files are decompressed, and no file name filter is applied. ``received_at`` is the modification time in
    UTC, with ``file_path`` as the tiebreaker. ``file_id`` is a hash of that path, so it is stable as more files
    arrive. A zero-byte file produces a row with null content and timestamp.
    """
    raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    files_df = raw_df.select(
        "value", "_metadata.file_path", "_metadata.file_modification_time"
    )
    files_df = files_df.withColumn("file_path", _decode_uri("file_path"))
    # Spark lists empty files but does not scan them. Add them back so they are reported as rejected.
    empty_df = (
        list_input_files(raw_df)
        .select(_decode_uri("file_path").alias("file_path"))
        .join(files_df, "file_path", "left_anti")
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return files_df.unionByName(empty_df, allowMissingColumns=True).select(
        F.xxhash64("file_path").alias("file_id"),
        F.substring_index("file_path", "/", -1).alias("file_name"),
        F.timestamp_add(
            "MICROSECOND", F.unix_micros("file_modification_time"), epoch
        ).alias("received_at"),
        F.col("value").alias("content"),
        "file_path",
    )


def _fields(record: Column) -> Column:
    return F.when(record.contains('"'), split_fields(record)).otherwise(
        F.split(record, ",")
    )


def _decode_uri(uri_col: str) -> Column:
    return F.url_decode(F.replace(F.col(uri_col), F.lit("+"), F.lit("%2B")))
