"""Track which rows of a growing Parquet input a job has ingested.

Rows can arrive long after their timestamp, so a single high-water mark cannot separate old rows from new. The ledger
stores one row per file: its size, its modification time, and the latest ``loaded_at`` ingested from it.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.rows import require_columns
from furrow.sources.folders import Folder, list_input_files

_FILE_VERSION_COLUMNS = ["file_size", "file_modification_time"]


@dataclass(frozen=True)
class IncrementalLoad:
    """The rows added since the previous ledger, and the path of the updated ledger that includes them.

    ``is_rewritten`` is true if a previously ingested file has since been modified or deleted.
    """

    rows: DataFrame
    ledger: str
    is_rewritten: bool


def prepare_incremental_load(
    scan_df: DataFrame, ledger_path: str | None, ledger_dir: str
) -> IncrementalLoad:
    """Compare a file scan with its ledger and write a new ledger, which takes effect once the caller commits it."""
    spark = scan_df.sparkSession
    scan_df = require_columns(scan_df, ["loaded_at"], "An input of the refresh")
    metadata_df = scan_df.select(
        "loaded_at",
        *(f"_metadata.{name}" for name in ["file_path", *_FILE_VERSION_COLUMNS]),
    )
    high_water_mark = F.coalesce(
        F.max("loaded_at"), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    current_df = metadata_df.groupBy("file_path", *_FILE_VERSION_COLUMNS).agg(
        high_water_mark.alias("mark")
    )
    new_ledger_path = f"{ledger_dir}/{uuid.uuid4().hex}"
    if ledger_path is None:
        current_df.write.parquet(new_ledger_path)
        return IncrementalLoad(scan_df, new_ledger_path, is_rewritten=False)

    ingested_df = spark.read.schema(current_df.schema).parquet(ledger_path)
    combined_df = ingested_df.withColumn("taken_to", F.col("mark")).unionByName(
        current_df, allowMissingColumns=True
    )
    high_water_mark_aggs = F.max("mark").alias("mark"), F.max("taken_to").alias(
        "taken_to"
    )
    combined_df.groupBy("file_path", *_FILE_VERSION_COLUMNS).agg(
        *high_water_mark_aggs
    ).write.parquet(new_ledger_path)
    new_ledger_df = spark.read.parquet(new_ledger_path)

    has_modified_files = (
        not new_ledger_df.groupBy("file_path")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    )
    unlisted_files = ingested_df.join(
        list_input_files(scan_df), "file_path", "left_anti"
    ).toLocalIterator()
    is_rewritten = has_modified_files or any(
        not Folder.of_uri(spark, row.file_path).exists() for row in unlisted_files
    )

    pending_df = new_ledger_df.filter(~F.col("mark").eqNullSafe(F.col("taken_to")))
    min_mtime_micros = pending_df.agg(
        F.min(F.unix_micros("file_modification_time"))
    ).first()[0]
    # Spark pushes this filter down to the file listing, so older files are never opened.
    recent_df = scan_df.filter(
        F.unix_micros("_metadata.file_modification_time") >= F.lit(min_mtime_micros)
    )
    new_rows_df = (
        recent_df.withColumn("file_path", F.col("_metadata.file_path"))
        .join(pending_df.select("file_path", "taken_to"), "file_path")
        .filter(F.col("taken_to").isNull() | (F.col("loaded_at") > F.col("taken_to")))
    )
    return IncrementalLoad(
        new_rows_df.drop("file_path", "taken_to"), new_ledger_path, is_rewritten
    )
