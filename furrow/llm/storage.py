"""Helpers for making tables, files and models accessible to all executors."""

import os
import pickle
import re
from urllib.parse import quote, urlsplit

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from furrow.session import default_settings, make_scratch_path

# Tasks process a few megabytes at a time. Larger batches would just be buffered in both the JVM and Python.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4000k"}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch directory and read it back, so it is computed only once.

    Unlike a checkpoint, the result supports column pruning and gives Spark size statistics for join planning.
    """
    path = make_scratch_path(df.sparkSession, label)
    with default_settings(df.sparkSession, _SMALL_BATCH_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI (local mount, HDFS or object store) to a PyArrow file system and path that tasks can open."""
    if not urlsplit(uri).scheme:
        return LocalFileSystem(), os.path.abspath(uri)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object and its code via cloudpickle, so executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
