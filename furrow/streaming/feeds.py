"""Read the input tables as streams, and write a stream's updates to a stored table."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from furrow.session import default_settings, is_local
from furrow.sources.stored_table import StoredTable

# Input schemas for the streaming jobs, declared explicitly so that a job can start before its first file arrives.
FEED_SCHEMAS = {
    "yield_raw": "line_no long, year string, state string, value string",
    "weather_monthly": (
        "state string, year string, month string, t2m string, prectotcorr string, loaded_at timestamp_ntz"
    ),
    "weather_payloads": "response_id long, state string, body string, error string, fetched_at timestamp_ntz",
    "scenarios": (
        "scenario_id long, state string, year int, avg_temp_growing double, total_rain_growing double,"
        " requested_at timestamp_ntz"
    ),
}

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table in ``FEED_SCHEMAS`` as a Parquet stream, from a growing directory or a single file."""
    reader = spark.readStream.schema(FEED_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark treats a plain path as a directory, but a glob pattern can also match a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    escaped_name = re.sub(r"([^\w.-])", r"\\\1", name)
    return reader.parquet(f"{parent}{separator}{{{escaped_name}}}")


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the streaming queries that write to it."""

    table: StoredTable
    queries: list[StreamingQuery]

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            for query in self.queries:
                query.stop()

    def result(self) -> DataFrame:
        """Wait for all queries to terminate, then read the table."""
        self.wait()
        return self.table.read()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a query from ``checkpoint_path``.

    ``interval`` sets a processing-time trigger. Without one, the query processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = dict(_STATE_STORE_SETTINGS)
    if is_local(spark):
        # Spark never coalesces state store partitions, and the default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, defaults):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def upsert_into(
    table: StoredTable,
    aggregated_df: DataFrame,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveTable:
    """Upsert the updated groups of a streaming aggregation into ``table``, applying ``transform`` to each micro-batch.

    A micro-batch holds each group's full value rather than an increment, so replaying it after a restart is idempotent.
    """
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda df, _: table.upsert(transform(df))
    )
    return LiveTable(
        table, [start(table.spark, writer, f"{table.path}/stream", interval)]
    )
