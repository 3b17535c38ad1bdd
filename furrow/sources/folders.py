"""Utilities for JSON metadata files and directory listings on any Hadoop-compatible file system."""

import json
import re
import uuid
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

# File name prefix that distinguishes this library's part files from those of other Spark jobs.
PART_PREFIX = "part-furrow"
# Matches everything a completed or interrupted write leaves behind: part files, Spark markers and their checksums.
_OUTPUT_ENTRY_PATTERN = re.compile(rf"\.?({PART_PREFIX}.*|_SUCCESS|_temporary)(\.crc)?")


class Folder:
    """A directory on a local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> "Folder":
        """Create an instance from a percent-encoded directory or file URI, the format Spark uses for scanned files."""
        return cls(spark, unquote(uri))

    def exists(self, name: str | None = None) -> bool:
        """Check whether the directory, or the named entry in it, exists without listing its contents."""
        return self._files.exists(
            self._new_path(self._path, name) if name else self._path
        )

    def names(self, with_hidden: bool = False) -> list[str]:
        """Return sorted entry names, by default excluding hidden ones that Spark skips. A file returns its own name."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(
            name for name in names if with_hidden or not name.startswith((".", "_"))
        )

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def fingerprint(self) -> list[int | None]:
        """Return the recursive file count and a hash of paths, sizes and modification times, for change detection."""
        if not self._files.globStatus(self._path):
            return []
        files_df = self._spark.read.format("binaryFile").load(
            self._path.toString(), recursiveFileLookup=True
        )
        return list(
            files_df.agg(
                F.count("*"),
                F.bit_xor(F.xxhash64("path", "length", "modificationTime")),
            ).first()
        )

    def concatenate(self, target_path: str, heading: str) -> None:
        """Write ``heading`` and then the directory's files to one file. An existing target must start with ``heading``."""
        target = Folder(self._spark, target_path)
        header = heading.encode()
        if target.exists() and not (
            target._files.isFile(target._path)
            and target._first_bytes(len(header)) == header
        ):
            raise FileExistsError(
                f"Will not overwrite {target_path}, which is not an earlier output of this kind."
            )
        with closing(target._files.create(target._path, True)) as stream:
            stream.write(header)
            for name in self.names():
                with closing(
                    self._files.open(self._new_path(self._path, name))
                ) as part_stream:
                    part_stream.transferTo(stream)

    def _first_bytes(self, num_bytes: int) -> bytes:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories that the caller created during this run."""
        self._files.delete(self._path, True)

    def read_note(self, name: str) -> Any:
        """Read a JSON metadata file."""
        with closing(self._files.open(self._new_path(self._path, name))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def add_note(self, name: str, content: Any) -> None:
        """Atomically write a new JSON metadata file. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, f".{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(content).encode())
        target_path = self._new_path(self._path, name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} exists already. Is another job writing to this folder?"
            )


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every file in a scan, including empty files, from Spark's cached file listing."""
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uris_ds = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uris_ds.toDF(), spark).select(
        F.regexp_replace("value", r"^(\w+:)///", "$1/").alias("file_path")
    )


def create_output_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Create a writer that overwrites this library's previous output. Raise if the path contains anything else."""
    names = Folder(df.sparkSession, path).names(with_hidden=True)
    unexpected_names = [
        name for name in names if not _OUTPUT_ENTRY_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"Will not overwrite {path}: {unexpected_names[0]!r} is not part of an earlier output."
        )
    return df.write.mode("overwrite").option("mapreduce.output.basename", PART_PREFIX)
